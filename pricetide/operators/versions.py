"""Every price the feed has shown, with the time span in which it was current.

A delivery of a file is current from its landing until the next delivery of the same file,
which hides it whole. Of the current lines of a price key the cleaning's tie rule picks one.
So a key's price can change when any file that holds the key lands or is replaced.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..settings import PRICE_KEY, RunSettings
from ..sources.feed import file_lines
from .clean import drop_invalid_rows, typed_lines


def delivery_spans(feed_files: DataFrame, min_bytes: int = 301) -> DataFrame:
    """Usable deliveries with the span in which each is its file's latest copy (``until`` null: still)."""
    copies = Window.partitionBy("folder", "file_name").orderBy("landed_at", "file_id")
    spans = feed_files.withColumn("until", F.lead("landed_at").over(copies))
    return spans.where((F.col("byte_size") >= min_bytes) & (F.col("until").isNull() | (F.col("landed_at") < F.col("until"))))


def _current_line(lines: Column, at: Column) -> Column:
    """The line that wins among those current at an instant, or null."""
    return F.array_min(F.filter(lines, lambda x: (x["since"] <= at) & (x["until"].isNull() | (at < x["until"]))))


def price_versions(feed_files: DataFrame, feed_rows: DataFrame, settings: RunSettings) -> DataFrame:
    """One row per price key and unbroken span in which the same file's line was current.

    A key's lines are first cut to the best one of each delivery. Those few, at most one for
    every delivery of the days concerned, are then compared at each instant when one of them
    appears or goes.
    """
    files = materialize(delivery_spans(feed_files, settings.min_file_bytes).select("file_id", "file_date", "folder", "header", "landed_at", "until"))
    spans = files.select("file_id", F.col("landed_at").alias("since"), "until")
    lines = typed_lines(file_lines(feed_rows, files, unique=False), extra_time_formats=settings.extra_time_formats)
    dealt = drop_invalid_rows(lines).repartition(*PRICE_KEY)
    line = F.struct(F.isnull("region_name").alias("no_region"), "region_name", "file_date", "folder", "line_no", "file_id", "marginal_price")
    best = dealt.groupBy(*PRICE_KEY, "file_id").agg(F.min(line).alias("line")).join(spans, "file_id")
    fields = [F.col(f"line.{c}") for c in ("no_region", "region_name", "file_date", "folder", "line_no", "file_id", "marginal_price")]
    keys = best.groupBy(*PRICE_KEY).agg(F.collect_list(F.struct(*fields, "since", "until")).alias("lines"))
    ends = F.filter(F.transform("lines", lambda x: x["until"]), lambda at: at.isNotNull())
    moments = F.array_sort(F.array_distinct(F.concat(F.transform("lines", lambda x: x["since"]), ends)))
    states = F.transform(moments, lambda at: F.struct(at.alias("at"), _current_line(F.col("lines"), at).alias("line")))
    before = lambda i: F.get(F.col("states"), i - 1)["line"]["file_id"]
    changes = F.filter("states", lambda state, i: (i == 0) | ~state["line"]["file_id"].eqNullSafe(before(i)))
    spans_of_key = F.transform(
        "changes",
        lambda state, i: F.struct(
            state["at"].alias("known_from"), F.get(F.col("changes"), i + 1)["at"].alias("known_to"), state["line"]["region_name"].alias("region_name"),
            state["line"]["marginal_price"].alias("marginal_price"), state["line"]["file_id"].alias("file_id"),
        ),
    )
    found = keys.withColumn("states", states).withColumn("changes", changes).select(*PRICE_KEY, F.inline(spans_of_key))
    return found.where(F.col("file_id").isNotNull())


def prices_known_at(versions: DataFrame, instant: datetime | Column) -> DataFrame:
    """The prices that were current at an instant, as a run at that time would have cleaned them."""
    at = instant if isinstance(instant, Column) else F.lit(instant)
    return versions.where((F.col("known_from") <= at) & (F.col("known_to").isNull() | (F.col("known_to") > at))).drop("known_from", "known_to")
