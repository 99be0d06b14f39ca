"""Workbooks exported as grids: one row per sheet row with its text cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class EmptyWorkbookError(ValueError):
    pass


def grid_rows(sheet_rows: DataFrame) -> DataFrame:
    """All grid rows once, null cells as empty text."""
    return sheet_rows.dropDuplicates(["book", "tab_no", "row_no"]).select(
        "book",
        "tab_no",
        "tab",
        "row_no",
        F.transform(F.coalesce("cells", F.array().cast("array<string>")), lambda c: F.coalesce(c, F.lit(""))).alias("cells"),
    )


def grid_scan(sheet_rows: DataFrame, book: str) -> DataFrame:
    """The rows of one workbook; an error when the workbook has no rows at all."""
    rows = grid_rows(sheet_rows.where(F.col("book") == book))
    if rows.isEmpty():
        raise EmptyWorkbookError(f"workbook {book!r} has no rows")
    return rows


def blank_row(cells: str = "cells") -> F.Column:
    """True when the joined cells are empty after stripping, or there are no cells."""
    from ..functions.text import strip_text

    return F.coalesce(strip_text(F.array_join(F.col(cells), "")) == F.lit(""), F.lit(True))


def drop_blank_rows(grid: DataFrame) -> DataFrame:
    return grid.where(~blank_row())
