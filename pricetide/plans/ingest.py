"""The ingest stage of the nightly run: fetch the window, clean it, append unseen keys."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.materialize import materialize
from ..operators.clean import clean_prices
from ..operators.keys import latest_interval, new_rows_anti_join
from ..settings import RAW_COLUMNS, RunSettings
from ..sinks.metadata import MetadataTable
from ..sinks.store import PriceStore
from ..sources.feed import FeedWindow, backfill_window, fetch_window, header_names, total_lines


@dataclass
class IngestResult:
    batch: str
    appended: DataFrame
    window: FeedWindow
    counts: dict = field(default_factory=dict)


def batch_id(settings: RunSettings, kind: str = "run") -> str:
    """Batch name of a run: the same run time always maps to the same batch."""
    return f"{kind}-{settings.run_time.strftime('%Y%m%dT%H%M%S')}"


def stored_near(store: PriceStore, clean: DataFrame) -> DataFrame:
    """Stored rows within the time range of the new rows."""
    bounds = clean.agg(F.min("time_interval").alias("lo"), F.max("time_interval").alias("hi")).first()
    if bounds is None or bounds["lo"] is None:
        return store.read().limit(0)
    return store.read(between=(bounds["lo"], bounds["hi"] + timedelta(seconds=1)))


class MissingColumnsError(ValueError):
    """No fetched file names some required feed columns."""

    def __init__(self, missing: list[str]):
        super().__init__(f"no fetched file has the required columns: {', '.join(missing)}")
        self.missing = missing


def require_feed_columns(files: DataFrame, required: tuple[str, ...] = RAW_COLUMNS) -> None:
    """Raise if a required column is in no header of ``files``; without files there is nothing to check."""
    named = files.select(F.explode(header_names("header")).alias("name")).where(F.col("name").isin(*required)).distinct()
    seen = {row["name"] for row in named.collect()}
    missing = [c for c in required if c not in seen]
    if missing and not files.isEmpty():
        raise MissingColumnsError(missing)


def ingest_lines(
    spark: SparkSession,
    window: FeedWindow,
    store: PriceStore,
    metadata: MetadataTable | None,
    settings: RunSettings,
    batch: str,
) -> IngestResult:
    """Clean a window's lines and append the rows whose key is not yet stored.

    Stops with ``MissingColumnsError`` before anything is written if the feed has lost a
    required column. The reported latest interval is that of the table before the run.
    """
    require_feed_columns(window.files)
    latest = latest_interval(store.read()).first()["latest"]
    fetched = window.lines.select("file_id", "line_no").distinct().count()
    clean = materialize(clean_prices(window.lines, settings, expected=total_lines(window.files)))
    clean_count = clean.count()
    new = new_rows_anti_join(clean, stored_near(store, clean), clean_count)
    appended = store.append(new, batch, clean_count)
    rows = store.read_attempt(*store.last_attempt)
    if metadata is not None:
        metadata.upsert([("last_updated_utc", settings.ingested_at_text), ("last_updated_pht", settings.market_time_text)])
    counts = {
        "fetched": fetched,
        "clean": clean_count,
        "appended": appended,
        "latest_stored_interval": latest,
    }
    log_run(spark, store, settings, batch, counts, window.stopped_at())
    return IngestResult(batch, rows, window, counts)


RUN_LOG_SCHEMA = (
    "batch STRING, run_time_utc STRING, end_day DATE, stopped_at DATE, fetched BIGINT, clean BIGINT, "
    "appended BIGINT, latest_stored_interval TIMESTAMP_NTZ"
)


def log_run(spark: SparkSession, store: PriceStore, settings: RunSettings, batch: str, counts: dict, stopped_at) -> None:
    """Append the run's counts (one row) to the store's run log."""
    row = (batch, settings.ingested_at_text, settings.end_day, stopped_at, counts["fetched"], counts["clean"],
           counts["appended"], counts["latest_stored_interval"])
    spark.createDataFrame([row], RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{store.root}/run_log")


def incremental_ingest(
    spark: SparkSession,
    feed_files: DataFrame,
    feed_rows: DataFrame,
    store: PriceStore,
    metadata: MetadataTable | None,
    settings: RunSettings,
) -> IngestResult:
    """Nightly ingest: window with early stop, clean, append only unseen keys, stamp the run.

    A repeat of the same run appends nothing; a rerun after an interrupted run appends
    only the keys the interrupted attempt did not write.
    """
    window = fetch_window(spark, feed_files, feed_rows, settings, unique=False)
    return ingest_lines(spark, window, store, metadata, settings, batch_id(settings))


def backfill_ingest(
    spark: SparkSession,
    feed_files: DataFrame,
    feed_rows: DataFrame,
    store: PriceStore,
    metadata: MetadataTable | None,
    settings: RunSettings,
) -> IngestResult:
    """Load a fixed date range (no early stop) appending only unseen keys."""
    window = backfill_window(spark, feed_files, feed_rows, settings, unique=False)
    return ingest_lines(spark, window, store, metadata, settings, batch_id(settings, "backfill"))


def replay_daily_runs(
    spark: SparkSession,
    feed_files: DataFrame,
    feed_rows: DataFrame,
    store: PriceStore,
    metadata: MetadataTable | None,
    settings: RunSettings,
    first_day: date,
    last_day: date,
) -> list[IngestResult]:
    """Re-run the nightly ingest for each day in order, each run at that day's 23:00 UTC.

    Every run sees only the files landed by its own run time and the table left by the
    runs before it.
    """
    results = []
    day = first_day
    while day <= last_day:
        results.append(incremental_ingest(spark, feed_files, feed_rows, store, metadata, settings.at(day)))
        day += timedelta(days=1)
    return results
