"""Replaying a period of nightly ingests in one pass.

Run ``D`` (at ``D`` 23:00 UTC) sees the latest copy of each file landed by then, scans
the window ``[D - (max_days - 1), D]`` with its early stop, cleans those lines and
appends the keys not yet stored. Because the stored table only grows with appended
keys, a key is appended exactly by the earliest run whose cleaned window contains it,
with the row that run's cleaning keeps. So instead of one full job per run:

1. map every file to the runs that see it (a bounded explode: at most ``max_days``
   runs per file), pick each run's current copies, coverage and early stop;
2. give every valid line the first run that sees its file, and every key the
   smallest such run;
3. keep, per key, the winning line among the files of that run, drop stored keys,
   and write all appended rows at once, one batch directory per run. The run log lists
   every run with its stamp and count, also runs that append nothing.

The result equals running the nightly ingest day after day.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..operators.clean import ARRIVAL, add_provenance, drop_invalid_rows, typed_lines
from ..operators.keys import drop_blank_keys, latest_interval, stored_key_columns
from ..settings import CLEAN_COLUMNS, PRICE_KEY, RunSettings
from ..sinks.metadata import MetadataTable
from ..sinks.store import PriceStore, VersionedTable
from .ingest import batch_id, stored_near
from ..sources.feed import bind_fields, line_counts, named_fields


@dataclass
class ReplayResult:
    appended: DataFrame
    per_run: DataFrame
    members: DataFrame
    valid: DataFrame


def run_membership(spark: SparkSession, feed_files: DataFrame, feed_rows: DataFrame, settings: RunSettings,
                   first_day: date, last_day: date) -> DataFrame:
    """(run_day, file_id) for every admitted file a run reads after its early stop."""
    span = settings.max_days - 1
    runs = F.sequence(
        F.greatest(F.col("file_date"), F.lit(first_day)),
        F.least(F.date_add("file_date", span), F.lit(last_day)),
    )
    seen = (
        feed_files.where(F.col("file_date") <= F.lit(last_day))
        .where(F.date_add("file_date", span) >= F.lit(first_day))
        .withColumn("run_day", F.explode(runs))
    )
    run_instant = F.make_timestamp_ltz(F.year("run_day"), F.month("run_day"), F.dayofmonth("run_day"), F.lit(23), F.lit(0), F.lit(0), F.lit("UTC"))
    seen = seen.where(F.col("landed_at") <= run_instant)
    latest = Window.partitionBy("run_day", "folder", "file_name").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    current = seen.withColumn("_c", F.row_number().over(latest)).where("_c = 1").drop("_c")
    counted = current.join(line_counts(feed_rows), "file_id", "left").fillna(0, subset=["lines"])
    counted = counted.withColumn(
        "reason",
        F.when(F.col("byte_size") < F.lit(settings.min_file_bytes), F.lit("small")).when(F.col("lines") == 0, F.lit("no_rows")),
    ).withColumn("admitted", F.col("reason").isNull())
    per_day = counted.groupBy("run_day", F.col("file_date").alias("day")).agg(
        F.sum(F.col("admitted").cast("int")).alias("files")
    )
    spine = spark.createDataFrame(
        [(first_day + timedelta(days=i),) for i in range((last_day - first_day).days + 1)], "run_day DATE"
    ).select("run_day", F.explode(F.sequence(F.date_sub("run_day", span), F.col("run_day"))).alias("day"))
    cov = spine.join(per_day, ["run_day", "day"], "left").withColumn(
        "missing", (F.coalesce(F.col("files"), F.lit(0)) == 0).cast("int")
    )
    walk = Window.partitionBy("run_day").orderBy(F.col("day").desc())
    limit = settings.missing_limit
    cov = cov.withColumn("_hit", (F.sum("missing").over(walk.rowsBetween(-(limit - 1), 0)) >= limit).cast("int"))
    cov = cov.withColumn("cut", F.max("_hit").over(walk.rowsBetween(Window.unboundedPreceding, 0)) == 1)
    kept = cov.where((F.col("missing") == 0) & ~F.col("cut")).select("run_day", F.col("day").alias("file_date"))
    return counted.where("admitted").join(kept, ["run_day", "file_date"], "left_semi").select(
        "run_day", "file_id", "file_date", "folder", "header"
    )


def replay_daily_runs(spark: SparkSession, feed_files: DataFrame, feed_rows: DataFrame, store: PriceStore,
                      metadata: MetadataTable | None, settings: RunSettings, first_day: date, last_day: date,
                      run_log: VersionedTable | None = None, keep_valid: bool = False) -> ReplayResult:
    """Append what the nightly runs from ``first_day`` to ``last_day`` would have appended.

    With ``keep_valid`` the valid lines are written once, for callers that also read them.
    """
    members = materialize(run_membership(spark, feed_files, feed_rows, settings, first_day, last_day))
    files = members.groupBy("file_id", "file_date", "folder", "header").agg(F.min("run_day").alias("first_run"))
    lines = bind_fields(
        feed_rows.select("file_id", "line_no", *[c for c in feed_rows.columns if c not in ("file_id", "line_no")])
        .join(files.select("file_id", "file_date", "folder", named_fields().alias("named")), "file_id")
    )
    valid = drop_invalid_rows(typed_lines(lines, extra_time_formats=settings.extra_time_formats))
    valid = materialize(valid) if keep_valid else valid
    key_run = Window.partitionBy(*PRICE_KEY)
    dated = valid.join(files.select("file_id", "first_run"), "file_id").withColumn("run_day", F.min("first_run").over(key_run))
    in_run = dated.join(members.select("run_day", "file_id"), ["run_day", "file_id"], "left_semi")
    order = [F.col("region_name").asc_nulls_last()] + [F.col(c).asc() for c in ARRIVAL]
    winners = in_run.withColumn("_r", F.row_number().over(Window.partitionBy(*PRICE_KEY).orderBy(*order))).where("_r = 1")
    winners = materialize(winners)
    stored = stored_key_columns(stored_near(store, winners), strip_commodity=False).select(*PRICE_KEY)
    new = winners.join(stored, list(PRICE_KEY), "left_anti")
    stamped = add_provenance(new, settings).withColumn(
        "ingested_at_utc",
        F.concat(F.date_format("run_day", "yyyy-MM-dd"), F.lit(" 23:00:00")),
    ).withColumn("batch", F.concat(F.lit("run-"), F.date_format("run_day", "yyyyMMdd"), F.lit("T230000")))
    attempt = f"replay{uuid.uuid4().hex[:8]}"
    out = (
        stamped.select(*[F.col(c) for c in CLEAN_COLUMNS], "batch")
        .withColumn("attempt", F.lit(attempt))
        .withColumn("interval_date", F.to_date("time_interval"))
        .repartitionByRange("batch", "time_interval")
    )
    out.write.mode("append").partitionBy("batch", "attempt", "interval_date").parquet(store.batches_path)
    appended = store.read_batches().where(F.col("attempt") == F.lit(attempt)).drop("attempt")
    runs = [settings.at(first_day + timedelta(days=i)) for i in range((last_day - first_day).days + 1)]
    stamps = spark.createDataFrame([(batch_id(s), s.ingested_at_text, s.market_time_text) for s in runs], "batch STRING, last_updated_utc STRING, last_updated_pht STRING")
    counts = appended.groupBy("batch").agg(F.count(F.lit(1)).alias("appended"))
    per_run = stamps.join(counts, "batch", "left").fillna(0, subset=["appended"])
    if run_log is not None:
        run_log.write(per_run.coalesce(1))
    if metadata is not None and runs:
        metadata.upsert([("last_updated_utc", runs[-1].ingested_at_text), ("last_updated_pht", runs[-1].market_time_text)])
    return ReplayResult(appended.drop("batch"), per_run, members, valid)


def replay_run_log(spark: SparkSession, result: ReplayResult, feed_rows: DataFrame, stored_before: DataFrame,
                   settings: RunSettings, first_day: date, last_day: date) -> DataFrame:
    """One row per replayed run: rows fetched, cleaned and appended, and the latest interval before it.

    A run's clean rows are the keys with a valid line in any file that it reads. Keys are
    counted by the set of files that hold them; there are few such sets, so only they, and
    not the keys, are repeated for every run.
    """
    runs = spark.range((last_day - first_day).days + 1).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("run_day"))
    landed = feed_rows.select("file_id", "line_no").distinct().groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))
    fetched = result.members.join(landed, "file_id").groupBy("run_day").agg(F.sum("lines").alias("fetched"))
    sets = result.valid.groupBy(*PRICE_KEY).agg(F.sort_array(F.collect_set("file_id")).alias("files")).groupBy("files").agg(F.count(F.lit(1)).alias("n"))
    read = materialize(sets).withColumn("file_id", F.explode("files")).join(result.members.select("run_day", "file_id"), "file_id")
    clean = read.select("run_day", "files", "n").distinct().groupBy("run_day").agg(F.sum("n").alias("clean"))
    run_day = F.to_date(F.substring("ingested_at_utc", 1, 10)).alias("run_day")
    appended = result.appended.groupBy(run_day).agg(F.count(F.lit(1)).alias("appended"))
    latest = drop_blank_keys(result.appended).groupBy(run_day).agg(F.max("time_interval").alias("latest"))
    log = runs.join(fetched, "run_day", "left").join(clean, "run_day", "left").join(appended, "run_day", "left").join(latest, "run_day", "left")
    earlier = Window.orderBy("run_day").rowsBetween(Window.unboundedPreceding, -1)
    start = F.lit(latest_interval(stored_before).first()["latest"]).cast("timestamp_ntz")
    counts = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("fetched", "clean", "appended")]
    return log.select("run_day", *counts, F.greatest(F.max("latest").over(earlier), start).alias("latest_before"))
