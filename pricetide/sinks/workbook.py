"""Appending price rows to a workbook tab in the layout that the tab already has."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..functions.ordering import number_rows
from ..functions.text import is_blank, strip_text
from ..functions.time import format_timestamp, parse_interval
from ..settings import PRICE_KEY
from ..sources.grid import grid_rows
from .store import try_read_parquet


class TabLayoutError(ValueError):
    """The tab's header lacks columns that new rows are compared by."""


@dataclass
class WorkbookTab:
    """One tab of a workbook: the exported grid (read only) plus the rows appended under ``root``."""

    spark: SparkSession
    root: str
    grid: DataFrame
    book: str
    tab: str

    def _exported(self) -> DataFrame:
        return grid_rows(self.grid).where((F.col("book") == self.book) & (F.col("tab") == self.tab)).select("row_no", "cells")

    def rows(self) -> DataFrame:
        """``row_no`` and ``cells`` of every row, the header included."""
        exported = self._exported()
        appended = try_read_parquet(self.spark, f"{self.root}/appended")
        return exported if appended is None else exported.unionByName(appended.drop("part"))

    def _top(self) -> Row | None:
        """The header row. Appended rows always lie below it, so they are not searched."""
        return self._exported().orderBy("row_no").first()

    def header(self) -> list[str]:
        top = self._top()
        return [] if top is None else list(top["cells"])

    def read(self) -> DataFrame:
        """The rows below the header as text columns; missing cells are empty."""
        top = self._top()
        number, names = (None, []) if top is None else (top["row_no"], top["cells"])
        cell = lambda i: F.coalesce(F.get("cells", i), F.lit(""))
        return self.rows().where(F.col("row_no") > F.lit(number)).select("row_no", *(cell(i).alias(name) for i, name in enumerate(names)))

    def append_unseen(self, prices: DataFrame) -> int:
        """Append the prices whose time, resource and commodity no row of the tab has; returns how many.

        Names and commodities are compared without outer white space. Rows with an unreadable
        time or a blank name or commodity match nothing. Columns that the tab lacks are left
        out, and those that prices lack stay empty.
        """
        names = self.header()
        if missing := [c for c in PRICE_KEY if c not in names]:
            raise TabLayoutError(f"tab {self.tab!r} of {self.book!r} has no columns {', '.join(missing)}")
        old = self.read().where(~is_blank("resource_name") & ~is_blank("commodity_type"))
        seen = old.select(parse_interval("time_interval").alias("time_interval"), *(strip_text(c).alias(c) for c in PRICE_KEY[1:])).where("time_interval is not null")
        stripped = {f"_{c}": strip_text(c) for c in PRICE_KEY[1:]}
        on = [F.col("_new.time_interval") == F.col("_seen.time_interval"), *(F.col(f"_new._{c}") == F.col(f"_seen.{c}") for c in PRICE_KEY[1:])]
        new = prices.withColumns(stripped).alias("_new").join(seen.alias("_seen"), on, "left_anti")

        def text(name: str) -> Column:
            if name not in prices.columns:
                return F.lit("")
            return F.coalesce(format_timestamp(name) if name == "time_interval" else F.col(f"`{name}`").cast("string"), F.lit(""))

        # Sorting reads its input twice, so the comparison is done once before it.
        numbered = number_rows(materialize(new), [F.col(c) for c in PRICE_KEY], "_place")
        bottom = self.rows().agg(F.max("row_no")).first()[0]
        placed = numbered.select((F.col("_place") + F.lit(bottom)).alias("row_no"), F.array(*(text(name) for name in names)).alias("cells"))
        part = f"{self.root}/appended/part={uuid.uuid4().hex}"
        placed.write.parquet(part)
        return self.spark.read.schema(placed.schema).parquet(part).count()
