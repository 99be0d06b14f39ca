"""Spells of high prices per resource, followed as files land.

Late lines may extend or join spells while they are at most ``late_days`` older than the
newest market day seen. So the running state keeps single intervals for those days only; what
is older in a spell that may still grow is one row, and a spell out of reach of late lines
leaves the state for good.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.materialize import materialize
from ..settings import RunSettings
from .deliveries import BatchTables, start_delivery_stream, valid_lines

SPELL_COLUMNS = ("resource_name", "first_interval", "last_interval", "intervals", "peak_price")


@dataclass(frozen=True)
class SpellRule:
    """What counts as a high price, how far apart a spell's intervals may be, and how late lines may come."""

    least_price: float = 3000.0
    gap_hours: int = 6
    late_days: int = 7


def accepted_intervals(files: DataFrame, feed_rows: DataFrame, newest: date | None, rule: SpellRule, settings: RunSettings) -> DataFrame:
    """High intervals that are not too late for their own file, as spells of one interval.

    ``newest`` is the greatest market day before these files. The files of a batch are few, so
    their running greatest day is one small window.
    """
    landed = Window.orderBy("landed_at", "file_id").rowsBetween(Window.unboundedPreceding, 0)
    seen = F.greatest(F.max("file_date").over(landed), F.lit(newest).cast("date"))
    lines = valid_lines(materialize(files.withColumn("seen", seen)), feed_rows, settings)
    high = lines.where((F.col("marginal_price") >= rule.least_price) & (F.to_date("time_interval") >= F.date_sub("seen", rule.late_days)))
    time = F.col("time_interval")
    return high.select("resource_name", time.alias("first_interval"), time.alias("last_interval"), F.lit(1).cast("long").alias("intervals"), F.col("marginal_price").alias("peak_price"))


def chain(pieces: DataFrame, gap_hours: int) -> DataFrame:
    """Number the spell of each piece; repeats of one interval become one piece with the highest price."""
    span = ["resource_name", "first_interval", "last_interval"]
    single = pieces.groupBy(*span).agg(F.max("intervals").alias("intervals"), F.max("peak_price").alias("peak_price"))
    in_time = Window.partitionBy("resource_name").orderBy("first_interval")
    opens = F.col("first_interval") > F.lag("last_interval").over(in_time) + F.expr(f"INTERVAL {gap_hours} HOURS")
    return single.withColumn("opens", F.coalesce(opens, F.lit(True)).cast("int")).withColumn("spell", F.sum("opens").over(in_time)).drop("opens")


def joined(chained: DataFrame, *more) -> DataFrame:
    """One row per spell, or per spell and ``more``."""
    return chained.groupBy("resource_name", "spell", *more).agg(
        F.min("first_interval").alias("first_interval"), F.max("last_interval").alias("last_interval"),
        F.sum("intervals").alias("intervals"), F.max("peak_price").alias("peak_price"),
    )


def start_spell_stream(spark: SparkSession, catalog_path: str, feed_rows: DataFrame, tables: BatchTables, checkpoint: str, settings: RunSettings,
                       rule: SpellRule = SpellRule(), entries_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Keep the spells of high prices in ``tables`` up to date as files land; read them with ``read_spells``."""

    def update(files: DataFrame, batch: int) -> None:
        last, state = tables.last(), tables.latest("state")
        newest = None if last is None else date.fromisoformat(last["note"])
        files = materialize(files)
        pieces = accepted_intervals(files, feed_rows, newest, rule, settings)
        chained = materialize(chain(pieces if state is None else pieces.unionByName(state), rule.gap_hours))
        newest = max(day for day in (newest, files.agg(F.max("file_date")).first()[0]) if day is not None)
        late_from = F.lit(newest - timedelta(days=rule.late_days)).cast("timestamp_ntz")
        spells = joined(chained)
        growing = F.col("last_interval") >= late_from - F.expr(f"INTERVAL {rule.gap_hours} HOURS")
        own_interval = F.when(F.col("first_interval") >= late_from, F.col("first_interval")).alias("own_interval")
        kept = joined(chained.join(spells.where(growing).select("resource_name", "spell"), ["resource_name", "spell"], "left_semi"), own_interval)
        tables.commit(
            batch,
            {"state": kept.select(*SPELL_COLUMNS), "growing": spells.where(growing).select(*SPELL_COLUMNS), "ended": spells.where(~growing).select(*SPELL_COLUMNS)},
            newest.isoformat(),
        )

    return start_delivery_stream(spark, catalog_path, checkpoint, tables, update, entries_per_batch, available_now)


def read_spells(tables: BatchTables) -> DataFrame | None:
    """All spells so far: those that can no longer change and those that may still grow."""
    ended, growing = tables.every("ended"), tables.latest("growing")
    return None if ended is None else ended.unionByName(growing)
