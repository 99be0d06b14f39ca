"""Keeping the published table up to date by rewriting only the days that changed.

A day has changed when its stored prices differ from those it was published with, or when a
plant that has prices on it was added, edited or removed in the reference. Finding such days
reads three narrow columns of the price table; only their rows are enriched and written again.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..functions.text import resource_key, strip_text
from ..operators.analytics import day_of
from ..operators.enrich import publish_enriched
from ..settings import ATTRIBUTES
from ..sinks.days import DayTable
from ..sinks.store import VersionedTable


@dataclass
class Publication:
    """The published table by day, and the plant reference of its last update, under ``root``."""

    spark: SparkSession
    root: str
    table: DayTable = field(init=False)
    reference: VersionedTable = field(init=False)

    def __post_init__(self):
        self.table = DayTable(self.spark, f"{self.root}/published_days")
        self.reference = VersionedTable(self.spark, f"{self.root}/published_reference")

    def read(self) -> DataFrame | None:
        rows = self.table.read()
        return None if rows is None else rows.drop("day")


def changed_plants(old: DataFrame | None, new: DataFrame) -> DataFrame:
    """Resource keys whose attributes differ between two references; a missing row has blank ones."""
    def filled(dim: DataFrame, name: str) -> DataFrame:
        return dim.select("resource_key", F.concat_ws("\x1f", *(F.coalesce(c, F.lit("")) for c in ATTRIBUTES)).alias(name))

    if old is None:
        return new.select("resource_key")
    blank = F.lit("\x1f" * (len(ATTRIBUTES) - 1))
    both = filled(old, "old").join(filled(new, "new"), "resource_key", "full")
    return both.where(F.coalesce("old", blank) != F.coalesce("new", blank)).select("resource_key")


def publish_changes(publication: Publication, prices: DataFrame, dim: DataFrame) -> DataFrame:
    """Bring the publication up to date with the price table and plant reference.

    Returns one row per published day: its rows, and whether it was rewritten. If an update
    fails, readers keep the old version and the next update finds the same days again.
    """
    dim = materialize(dim)
    plants = changed_plants(publication.reference.read(), dim).withColumn("changed", F.lit(1))
    keyed = prices.select(day_of().alias("day"), "time_interval", "resource_name", "marginal_price", resource_key(strip_text("resource_name")).alias("resource_key"))
    content = F.bit_xor(F.xxhash64("time_interval", "resource_name", "marginal_price"))
    per_key = keyed.groupBy("day", "resource_key").agg(F.count(F.lit(1)).alias("rows"), content.alias("mark"))
    per_day = per_key.join(plants, "resource_key", "left").groupBy("day").agg(F.sum("rows").alias("rows"), F.bit_xor("mark").alias("mark"), F.max("changed").alias("changed"))
    found, old = {row["day"]: row for row in per_day.collect()}, publication.table.days()
    stale = {day: None for day in old if day not in found}
    for day, row in found.items():
        if row["changed"] or day not in old or (old[day].rows, old[day].mark) != (row["rows"], row["mark"]):
            stale[day] = row["mark"]
    if stale:
        dated = [day for day in stale if day is not None]
        affected = F.lit(False) if None not in stale else F.col("time_interval").isNull()
        if dated:
            within = F.col("time_interval").between(F.lit(min(dated)).cast("timestamp_ntz"), F.date_add(F.lit(max(dated)), 1).cast("timestamp_ntz"))
            affected = affected | (within & day_of().isin(dated))
        publication.table.replace(publish_enriched(prices.where(affected), dim).withColumn("day", day_of()), stale)
    publication.reference.write(dim)
    report = [(day, row["rows"], day in stale) for day, row in found.items()]
    return publication.spark.createDataFrame(report, "day DATE, rows BIGINT, rewritten BOOLEAN")
