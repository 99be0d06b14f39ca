"""Looking after the stored price history: corrections, late deliveries, restoring from the workbook."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.text import battery_flag, strip_text
from ..functions.time import parse_interval, parse_pattern, truncate_to_second, wall_clock
from ..settings import CLEAN_COLUMNS, PRICE_KEY, RunSettings
from ..sources.feed import file_lines
from .clean import drop_invalid_rows, parse_price, typed_lines
from .keys import drop_blank_keys
from .price_grid import load_main


def correct_prices(stored: DataFrame, clean: DataFrame, stamp: str) -> DataFrame:
    """One row per stored key with the feed's latest price; ``old_price`` tells what changed.

    Of several rows with one key the first ingested stays. ``old_price`` and ``changed`` follow
    the clean columns. Keys that only the feed has are not added.
    """
    keyed = drop_blank_keys(stored).withColumns({
        "time_interval": truncate_to_second("time_interval"),
        "resource_name": strip_text("resource_name"),
        "is_battery": battery_flag(strip_text("resource_name")),
    })
    order = ("ingested_at_utc", "marginal_price", "region_name", "resource_type", "source", "source_url")
    first = Window.partitionBy(*PRICE_KEY).orderBy(*(F.col(c).asc_nulls_last() for c in order))
    kept = keyed.repartition(*PRICE_KEY).withColumn("_rank", F.row_number().over(first)).where("_rank = 1").drop("_rank")
    feed = clean.select(*PRICE_KEY, F.col("marginal_price").alias("feed_price"))
    both = kept.join(feed, list(PRICE_KEY), "left").withColumn("old_price", F.col("marginal_price"))
    both = both.withColumn("changed", F.col("feed_price").isNotNull() & ~F.col("feed_price").eqNullSafe(F.col("old_price")))
    both = both.withColumns({
        "marginal_price": F.when(F.col("changed"), F.col("feed_price")).otherwise(F.col("old_price")),
        "ingested_at_utc": F.when(F.col("changed"), F.lit(stamp)).otherwise(F.col("ingested_at_utc")),
    })
    return both.select(*CLEAN_COLUMNS, "old_price", "changed")


def late_files(feed_files: DataFrame, feed_rows: DataFrame, stored: DataFrame, settings: RunSettings) -> DataFrame:
    """Per delivered file: valid lines, those stored before the day it landed, and its new keys.

    Every delivery counts, also copies that a later one replaced.
    """
    ingested = F.to_date(parse_pattern(F.col("ingested_at_utc"), "yyyy-MM-dd HH:mm:ss"))
    known = drop_blank_keys(stored).groupBy(
        truncate_to_second("time_interval").alias("time_interval"), strip_text("resource_name").alias("resource_name"), "commodity_type"
    ).agg(F.min(ingested).alias("first_stored"))
    files = feed_files.where(F.col("byte_size") >= settings.min_file_bytes)
    valid = drop_invalid_rows(typed_lines(file_lines(feed_rows, files, unique=False), extra_time_formats=settings.extra_time_formats))
    # Copies of a line share its key, so one shuffle by key serves the distinct, the counts and the join.
    lines = valid.select("file_id", "line_no", *PRICE_KEY).repartition(*PRICE_KEY).distinct()
    keys = lines.groupBy("file_id", *PRICE_KEY).agg(F.count(F.lit(1)).alias("n"))
    landed = feed_files.select("file_id", F.to_date(wall_clock("landed_at")).alias("landed_day"))
    keys = keys.join(known, list(PRICE_KEY), "left").join(landed, "file_id")
    before = F.coalesce(F.col("first_stored") < F.col("landed_day"), F.lit(False))
    counts = keys.groupBy("file_id").agg(
        F.sum("n").alias("valid_lines"),
        F.sum(F.when(before, F.col("n")).otherwise(0)).alias("already_appended"),
        F.count(F.when(~before, 1)).alias("new_keys"),
    )
    names = ("valid_lines", "already_appended", "new_keys")
    return feed_files.select("file_id", "file_name", "file_date", "landed_at").join(counts, "file_id", "left").fillna(0, subset=list(names))


def restored_prices(sheet_rows: DataFrame, tabs: list[tuple[int, str]], settings: RunSettings) -> DataFrame | None:
    """Typed prices from the named price tabs, one row per key: the first tab's first row wins.

    ``tabs`` holds (number, name) of readable tabs, whatever their layout; None without any.
    Text loses outer white space, and empty text or a column that a tab lacks becomes null.
    """
    rows = None
    for tab_no, tab in tabs:
        table = load_main(sheet_rows, settings, tab)
        cells = [F.nullif(strip_text(c), F.lit("")).alias(c) if c in table.columns else F.lit(None).cast("string").alias(c) for c in CLEAN_COLUMNS]
        part = table.select(F.lit(tab_no).alias("tab_no"), "row_no", *cells)
        rows = part if rows is None else rows.unionByName(part)
    if rows is None:
        return None
    typed = rows.withColumns({
        "time_interval": parse_interval("time_interval", settings.extra_time_formats),
        "marginal_price": parse_price("marginal_price"),
        "is_battery": battery_flag("resource_name"),
    }).dropna(subset=[*PRICE_KEY, "marginal_price"])
    first = Window.partitionBy(*PRICE_KEY).orderBy("tab_no", "row_no")
    return typed.withColumn("_rank", F.row_number().over(first)).where("_rank = 1").select(*CLEAN_COLUMNS)
