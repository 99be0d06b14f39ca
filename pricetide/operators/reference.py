"""Discovering the plant reference tab and header, and loading one row per resource key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import canonical_names, canonical_names_py
from ..functions.text import resource_key, strip_text
from ..settings import ATTRIBUTES, DIM_COLUMNS, RunSettings
from ..sources.grid import blank_row, grid_rows


class ReferenceHeaderError(ValueError):
    pass


def first_rows(grid: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` rows with the smallest row_no of every tab."""
    top = Window.partitionBy("book", "tab_no").orderBy("row_no")
    return grid.withColumn("_r", F.row_number().over(top)).where(F.col("_r") <= n).drop("_r")


def header_score(grid: DataFrame, n: int = 10) -> DataFrame:
    """Canonical header names and how many of the six reference columns they name."""
    required = F.array(*[F.lit(c) for c in DIM_COLUMNS])
    return (
        first_rows(grid, n)
        .withColumn("canonical", canonical_names(F.col("cells")))
        .withColumn("score", F.size(F.array_intersect("canonical", required)).cast("int"))
    )


def best_header_row(scored: DataFrame) -> DataFrame:
    """Per tab, the highest-scoring of its first rows; the earliest row wins ties."""
    best = Window.partitionBy("book", "tab_no").orderBy(F.col("score").desc(), F.col("row_no").asc())
    return (
        scored.withColumn("_r", F.row_number().over(best))
        .where("_r = 1")
        .select("book", "tab_no", "tab", F.col("row_no").alias("header_row_no"), "score", "canonical")
    )


def best_tab(best_rows: DataFrame, min_score: int = 4) -> DataFrame:
    """Per workbook, the tab with the best header; the earliest tab wins ties."""
    best = Window.partitionBy("book").orderBy(F.col("score").desc(), F.col("tab_no").asc())
    return (
        best_rows.withColumn("_r", F.row_number().over(best))
        .where("_r = 1")
        .drop("_r")
        .withColumn("ok", F.col("score") >= F.lit(min_score))
    )


def reference_header(grid: DataFrame, settings: RunSettings):
    """The chosen (tab_no, header_row_no, canonical names) of the reference workbook.

    Only the single winning header row reaches the driver.
    """
    book = grid.where(F.col("book") == settings.reference_book)
    chosen = best_tab(best_header_row(header_score(book, settings.header_search_rows)), settings.min_header_score)
    row = chosen.first()
    if row is None:
        raise ReferenceHeaderError(f"workbook {settings.reference_book!r} has no tabs with rows")
    if not row["ok"]:
        raise ReferenceHeaderError(
            f"no reference header found: best score {row['score']} below {settings.min_header_score}"
        )
    return row["tab_no"], row["header_row_no"], list(row["canonical"])


def promote_header(grid: DataFrame, book: str, tab_no: int, header_row_no: int, names: list[str]) -> DataFrame:
    """Rows below the header as named text columns; missing cells are empty text."""
    rows = grid.where((F.col("book") == book) & (F.col("tab_no") == tab_no) & (F.col("row_no") > header_row_no))
    fields = [F.coalesce(F.get(F.col("cells"), i), F.lit("")).alias(name) for i, name in enumerate(names)]
    return rows.select("row_no", *fields, F.col("cells").alias("_cells"))


def reference_rows(sheet_rows: DataFrame, settings: RunSettings) -> DataFrame:
    """Non-blank data rows of the reference tab, fields stripped, with a non-empty key."""
    grid = grid_rows(sheet_rows)
    tab_no, header_row_no, names = reference_header(grid, settings)
    missing = [c for c in DIM_COLUMNS if c not in names]
    if missing:
        raise ReferenceHeaderError(f"reference header lacks columns: {', '.join(missing)}")
    rows = promote_header(grid, settings.reference_book, tab_no, header_row_no, names)
    if rows.isEmpty():
        raise ReferenceHeaderError("the reference header has no rows below it")
    rows = rows.where(~blank_row("_cells"))
    stripped = rows.select("row_no", *[strip_text(c).alias(c) for c in DIM_COLUMNS])
    keyed = stripped.withColumn("resource_key", resource_key("resource_name"))
    return keyed.where(F.col("resource_key") != "")


def dedup_dimension(rows: DataFrame) -> DataFrame:
    """The topmost row per resource key wins whole."""
    first = Window.partitionBy("resource_key").orderBy("row_no")
    return rows.withColumn("_r", F.row_number().over(first)).where("_r = 1").drop("_r")


def load_dimension(sheet_rows: DataFrame, settings: RunSettings) -> DataFrame:
    """One clean attribute row per resource key from the plant reference workbook."""
    return dedup_dimension(reference_rows(sheet_rows, settings)).select("resource_key", *DIM_COLUMNS)


def dimension_conflicts(rows: DataFrame) -> DataFrame:
    """Keys listed more than once, the winning row and whether the copies disagree."""
    attrs = F.struct(*[F.col(c) for c in ATTRIBUTES])
    return (
        rows.groupBy("resource_key")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("row_no").alias("kept_row_no"),
            (F.countDistinct(attrs) > 1).alias("differing"),
        )
        .where("copies >= 2")
    )
