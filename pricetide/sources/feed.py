"""The landed feed: a catalog of delivered daily files and the data lines of each file.

A *current* file is the latest-landed copy of a ``(folder, file_name)`` visible at the
run time. A file is *admitted* when it is larger than the minimum size and has at
least one data line. Fields bind by header name: a field a file's header does not
name (lower-cased, not trimmed) is null for every line of that file.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..settings import FEED_FIELDS, FILE_NAME_PREFIX, FILE_NAME_SUFFIX, RAW_COLUMNS, RunSettings

LINE_COLUMNS = ("file_id", "line_no", "file_date", "folder") + FEED_FIELDS


def header_names(header: Column | str = "header") -> Column:
    """Header fields split on commas and lower-cased, outer spaces kept."""
    h = F.col(header) if isinstance(header, str) else header
    return F.transform(F.split(h, ",", -1), F.lower)


def current_files(feed_files: DataFrame, run_time=None) -> DataFrame:
    """Latest-landed copy per (folder, file_name) among files landed by ``run_time``."""
    files = feed_files if run_time is None else feed_files.where(F.col("landed_at") <= F.lit(run_time))
    latest = Window.partitionBy("folder", "file_name").orderBy(F.col("landed_at").desc(), F.col("file_id").desc())
    return files.withColumn("_copy", F.row_number().over(latest)).where("_copy = 1").drop("_copy")


def line_counts(feed_rows: DataFrame) -> DataFrame:
    """Number of landed lines per file (map-side combined; only ``file_id`` is read)."""
    return feed_rows.groupBy("file_id").agg(F.count(F.lit(1)).alias("lines"))


def admit_files(files: DataFrame, feed_rows: DataFrame, min_bytes: int = 301) -> DataFrame:
    """Each file with ``admitted`` and the first reason it is not: small, no_rows."""
    counted = files.join(line_counts(feed_rows), "file_id", "left").fillna(0, subset=["lines"])
    reason = (
        F.when(F.col("byte_size") < F.lit(min_bytes), F.lit("small"))
        .when(F.col("lines") == 0, F.lit("no_rows"))
    )
    return counted.withColumn("reason", reason).withColumn("admitted", F.col("reason").isNull())


def file_name_of(day: Column) -> Column:
    return F.concat(F.lit(FILE_NAME_PREFIX), F.date_format(day, "yyyyMMdd"), F.lit(FILE_NAME_SUFFIX))


def day_spine(spark: SparkSession, end_day: date, start_day: date | None = None, max_days: int = 30) -> DataFrame:
    """Every day from the window start to ``end_day`` inclusive, with its daily file name.

    Without ``start_day`` the window holds ``max_days`` days. A start after the end gives
    no days.
    """
    start = start_day if start_day is not None else date.fromordinal(end_day.toordinal() - (max_days - 1))
    days = spark.range(1).select(
        F.explode(
            F.when(
                F.lit(start) <= F.lit(end_day),
                F.sequence(F.lit(start), F.lit(end_day), F.expr("INTERVAL 1 DAY")),
            ).otherwise(F.array().cast("array<date>"))
        ).alias("day")
    )
    return days.withColumn("file_name", file_name_of(F.col("day")))


def day_coverage(spine: DataFrame, admitted: DataFrame) -> DataFrame:
    """Per window day: admitted files, found or missing, and why it is missing."""
    per_day = admitted.groupBy(F.col("file_date").alias("day")).agg(
        F.count(F.lit(1)).alias("_current"),
        F.sum(F.col("admitted").cast("int")).alias("files"),
        F.sum((F.col("reason") == "small").cast("int")).alias("_small"),
    )
    cov = spine.select("day").join(per_day, "day", "left")
    files = F.coalesce(F.col("files"), F.lit(0)).cast("bigint")
    reason = (
        F.when(files > 0, F.lit(None).cast("string"))
        .when(F.coalesce(F.col("_current"), F.lit(0)) == 0, F.lit("no_file"))
        .when(F.col("_small") == F.col("_current"), F.lit("small"))
        .otherwise(F.lit("no_rows"))
    )
    return cov.select(
        "day",
        files.alias("files"),
        F.when(files > 0, F.lit("found")).otherwise(F.lit("missing")).alias("status"),
        reason.alias("reason"),
    )


def missing_streak_cutoff(coverage: DataFrame, missing_limit: int, partition: list[str] | None = None) -> DataFrame:
    """Mark days cut by the first streak of ``missing_limit`` missing days, walking back from the end.

    The coverage frame has one row per window day (bounded by the window length), so
    the walk is one small window per run.
    """
    if missing_limit < 1:
        raise ValueError("missing_limit must be at least 1")
    part = partition or []
    walk = Window.partitionBy(*part).orderBy(F.col("day").desc())
    missing = (F.col("status") == "missing").cast("int")
    streak = F.sum(missing).over(walk.rowsBetween(-(missing_limit - 1), 0))
    hit = (streak >= missing_limit).cast("int")
    return (
        coverage.withColumn("_hit", hit)
        .withColumn("cut", F.max("_hit").over(walk.rowsBetween(Window.unboundedPreceding, 0)) == 1)
        .drop("_hit")
    )



def named_fields(header: Column | str = "header") -> Column:
    """For every feed field whether the header names it, found once per file and not per line."""
    names = header_names(header)
    return F.struct(*(F.array_contains(names, f).alias(f) for f in FEED_FIELDS))


def bind_fields(lines: DataFrame) -> DataFrame:
    """Null every field that the file's header does not name (``named`` column)."""
    fields = [F.when(F.col(f"named.{f}"), F.col(f)).alias(f) for f in FEED_FIELDS]
    return lines.select("file_id", "line_no", "file_date", "folder", *fields)


def file_lines(feed_rows: DataFrame, files: DataFrame, unique: bool = True) -> DataFrame:
    """Lines of ``files`` with their file's date and folder, fields bound by header name.

    Only lines between the lowest and highest wanted file id are scanned, and lines of other
    files go before any shuffle, so the cost follows the window and not the whole history.

    With ``unique`` the at-least-once landing repeats of a (file_id, line_no) count once. They
    are dealt by that number first, so no task holds the distinct lines of a whole input split.
    Deduplication by price key makes the repeats harmless for cleaning, so cleaning
    passes ``unique=False`` and saves a shuffle.
    """
    chosen = files.select("file_id", "file_date", "folder", named_fields().alias("named"))
    ids = chosen.agg(F.min("file_id").alias("low"), F.max("file_id").alias("high")).first()
    rows = feed_rows.select("file_id", "line_no", *FEED_FIELDS).where(F.col("file_id").between(F.lit(ids["low"]), F.lit(ids["high"])))
    lines = bind_fields(rows.join(chosen, "file_id"))
    return lines.repartition("file_id", "line_no").distinct() if unique else lines


@dataclass
class FeedWindow:
    """Lines of a scan window plus its day coverage report."""

    lines: DataFrame
    coverage: DataFrame
    files: DataFrame

    def stopped_at(self) -> date | None:
        """The day where the backwards walk stopped (the newest cut day), if any."""
        row = self.coverage.where("cut").agg(F.max("day").alias("d")).first()
        return row["d"] if row else None


def admitted_files(feed_files: DataFrame, feed_rows: DataFrame, settings: RunSettings) -> DataFrame:
    """Current files with their admission (reason) and landed line counts.

    One row per file, materialised once: the line counts scan ``feed_rows`` and are
    reused by the size check, the coverage report and the line scan.
    """
    return materialize(admit_files(current_files(feed_files, settings.run_time), feed_rows, settings.min_file_bytes))


def fetch_window(
    spark: SparkSession,
    feed_files: DataFrame,
    feed_rows: DataFrame,
    settings: RunSettings,
    early_stop: bool = True,
    unique: bool = True,
) -> FeedWindow:
    """Lines of every admitted file of the found days of the window.

    With ``early_stop`` (the nightly default, only when no start day is given) the walk
    from the end day back stops at the first streak of ``missing_limit`` missing days.
    """
    spine = day_spine(spark, settings.end_day, settings.start_day, settings.max_days)
    files = admitted_files(feed_files, feed_rows, settings)
    coverage = day_coverage(spine, files)
    if early_stop and settings.start_day is None:
        coverage = missing_streak_cutoff(coverage, settings.missing_limit)
    else:
        coverage = coverage.withColumn("cut", F.lit(False))
    kept_days = coverage.where((F.col("status") == "found") & ~F.col("cut")).select(F.col("day").alias("file_date"))
    chosen = files.where("admitted").join(kept_days, "file_date", "left_semi")
    return FeedWindow(file_lines(feed_rows, chosen, unique=unique), coverage, chosen)


def backfill_window(spark: SparkSession, feed_files: DataFrame, feed_rows: DataFrame, settings: RunSettings, unique: bool = True) -> FeedWindow:
    """Every admitted file of ``[start_day, end_day]``; missing days never stop the scan."""
    return fetch_window(spark, feed_files, feed_rows, settings, early_stop=False, unique=unique)


def total_lines(files: DataFrame) -> int:
    """Landed lines of admitted files, copies included."""
    return files.agg(F.sum("lines")).first()[0] or 0


def admitted_lines(feed_files: DataFrame, feed_rows: DataFrame, settings: RunSettings, unique: bool = True) -> DataFrame:
    """Lines of all admitted current files, every day."""
    files = admitted_files(feed_files, feed_rows, settings).where("admitted")
    return file_lines(feed_rows, files, unique=unique)


def headed_files(feed_files: DataFrame, settings: RunSettings) -> DataFrame:
    """Current files that carry a non-empty header."""
    return current_files(feed_files, settings.run_time).where(F.coalesce(F.col("header"), F.lit("")) != "")


def lowercase_columns(files: DataFrame) -> DataFrame:
    """One row per header position (1-based) with the lower-cased, untrimmed name."""
    return files.select("file_id", F.posexplode(header_names("header")).alias("_p", "name")).select(
        "file_id", (F.col("_p") + 1).cast("int").alias("position"), "name"
    )


def check_feed_headers(files: DataFrame, required: tuple[str, ...] = RAW_COLUMNS) -> DataFrame:
    """Per file: header names, required names it lacks and names outside the required set."""
    req = F.array(*[F.lit(c) for c in required])
    cols = header_names("header")
    return files.select(
        "file_id",
        cols.alias("columns"),
        F.filter(req, lambda r: ~F.array_contains(cols, r)).alias("missing"),
        F.filter(cols, lambda c: ~F.array_contains(req, c)).alias("extras"),
    ).withColumn("valid", F.size("missing") == 0)


def header_drift(files: DataFrame) -> DataFrame:
    """Files grouped by exact header text, with the first and last day each spelling was used."""
    return files.groupBy(F.col("header").alias("signature")).agg(
        F.count(F.lit(1)).alias("files"),
        F.min("file_date").alias("first_day"),
        F.max("file_date").alias("last_day"),
    )


# DuckDB statement of the current feed (run at 2026-01-05 23:00 UTC) as CTEs: current
# copies, admitted files, and their unique lines with fields bound by header name.
CURRENT_LINES_SQL = """
cur AS (
  SELECT * FROM feed_files
  WHERE landed_at <= TIMESTAMPTZ '2026-01-05 23:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY landed_at DESC, file_id DESC) = 1
),
adm AS (
  SELECT c.file_id, c.file_date, c.folder, list_transform(string_split(c.header, ','), lambda x: lower(x)) AS names
  FROM cur c
  WHERE c.byte_size > 300 AND c.file_id IN (SELECT file_id FROM feed_rows)
),
lines AS (
  SELECT DISTINCT r.file_id, r.line_no, a.file_date, a.folder,
    CASE WHEN list_contains(a.names, 'time_interval') THEN r.time_interval END AS time_interval,
    CASE WHEN list_contains(a.names, 'region_name') THEN r.region_name END AS region_name,
    CASE WHEN list_contains(a.names, 'commodity_type') THEN r.commodity_type END AS commodity_type,
    CASE WHEN list_contains(a.names, 'resource_type') THEN r.resource_type END AS resource_type,
    CASE WHEN list_contains(a.names, 'marginal_price') THEN r.marginal_price END AS marginal_price,
    CASE WHEN list_contains(a.names, 'resource_name') THEN r.resource_name END AS resource_name,
    CASE WHEN list_contains(a.names, 'mkt_type') THEN r.mkt_type END AS mkt_type
  FROM feed_rows r JOIN adm a USING (file_id)
)
"""
