"""Job entry points: each takes a Spark session and the folder holding the input tables
(``feed_files``, ``feed_rows``, ``stored_prices``, ``sheet_rows``, ``run_metadata`` as
parquet) and returns the job's result as a DataFrame.

Jobs that write (append, overwrite, metadata, reports, exports) write into a fresh
folder under the cluster's shared ``spark.checkpoint.dir``; the input folder is only
read. The stored price table starts from ``stored_prices`` and grows by batches.
Runs use ``RunSettings()`` (the run at 2026-01-05 23:00 UTC) unless settings are given.
"""

from __future__ import annotations

from .functions.materialize import materialize
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .functions.codes import decode_commodity, decode_region
from .functions.columns import alias_names, canonical_names, normalize_names, unique_names
from .functions.export import sanitize_for_export as sanitize_frame
from .functions.text import battery_flag as battery_expr, resource_key as resource_key_expr, strip_text as strip_expr, title_case as title_expr
from .functions.time import format_timestamp as format_expr, parse_interval as parse_expr, wall_clock
from .functions.ordering import number_rows
from .operators import analytics, clean, enrich, episodes, forecast, history, keys, levels, matching, price_grid, reference, versions
from .plans import ingest, publish, replay, summaries
from .settings import CLEAN_COLUMNS, DIM_COLUMNS, DISPLAY_NAMES, FEED_FIELDS, MAIN_REQUIRED, PRICE_KEY, PUBLISHED_COLUMNS, RAW_COLUMNS, REPORTED_TIME_FORMATS, RunSettings
from .sinks.days import DayTable
from .sinks.metadata import MetadataTable, read_ordered_pairs, upsert_metadata as upsert_expr
from .sinks.store import CLEAN_SCHEMA, PriceStore, VersionedTable, new_workspace
from .sinks.workbook import WorkbookTab
from .sources import feed, grid
from .streaming.enrich import start_enrich_stream


class Tables:
    """The input tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    @property
    def feed_files(self) -> DataFrame:
        return self.read("feed_files")

    @property
    def feed_rows(self) -> DataFrame:
        return self.read("feed_rows")

    @property
    def stored_prices(self) -> DataFrame:
        return self.read("stored_prices")

    @property
    def sheet_rows(self) -> DataFrame:
        return self.read("sheet_rows")


class Workspace:
    """Writable tables of one run: price store, metadata, published outputs."""

    def __init__(self, spark: SparkSession, tables: Tables, root: str | None = None):
        self.root = root or new_workspace(spark)
        self.store = PriceStore(spark, f"{self.root}/prices", snapshot=tables.path("stored_prices"))
        self.metadata = MetadataTable(spark, f"{self.root}/metadata", seed_path=tables.path("run_metadata"))
        self.outputs = publish.Outputs(spark, self.root)


def _settings(settings: RunSettings | None) -> RunSettings:
    return settings or RunSettings()


# ---- feed window and files -------------------------------------------------------------

def day_spine(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s = _settings(settings)
    return feed.day_spine(spark, s.end_day, s.start_day, s.max_days)


def admit_files(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    files = feed.admitted_files(t.feed_files, t.feed_rows, s)
    return files.select("file_id", "folder", "file_date", "admitted", "reason")


def day_coverage(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    spine = feed.day_spine(spark, s.end_day, s.start_day, s.max_days)
    return feed.day_coverage(spine, feed.admitted_files(t.feed_files, t.feed_rows, s))


def missing_streak_cutoff(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    spine = feed.day_spine(spark, s.end_day, None, s.max_days)
    cov = feed.missing_streak_cutoff(feed.day_coverage(spine, feed.admitted_files(t.feed_files, t.feed_rows, s)), s.missing_limit)
    return cov.where((F.col("status") == "found") & ~F.col("cut")).select("day")


def _window_output(lines: DataFrame) -> DataFrame:
    return lines.select("file_id", "line_no", "file_date", "folder", *FEED_FIELDS)


def _write_coverage(spark: SparkSession, window: feed.FeedWindow) -> None:
    """Day coverage report of a scan window (found or missing, reason, cut days)."""
    report = VersionedTable(spark, f"{new_workspace(spark, 'reports')}/day_coverage")
    report.write(window.coverage.coalesce(1))


def fetch_window(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Lines of the look-back window; writes the day coverage report, cut days marked."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    window = feed.fetch_window(spark, t.feed_files, t.feed_rows, s)
    _write_coverage(spark, window)
    return _window_output(window.lines)


BACKFILL = dict(start_day=date(2025, 10, 1), end_day=date(2025, 12, 31))


def _backfill_settings(settings: RunSettings | None) -> RunSettings:
    from dataclasses import replace

    return settings or replace(RunSettings(), **BACKFILL)


def backfill_window(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Lines of a fixed date range; writes the range's day coverage report."""
    s, t = _backfill_settings(settings), Tables(spark, tables_dir)
    window = feed.backfill_window(spark, t.feed_files, t.feed_rows, s)
    _write_coverage(spark, window)
    return _window_output(window.lines)


def union_days(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    lines = feed.admitted_lines(t.feed_files, t.feed_rows, s)
    numbered = number_rows(lines, [F.col("file_date"), F.col("folder"), F.col("line_no")], "seq")
    return numbered.select("seq", "file_id", "line_no", *FEED_FIELDS)


def lowercase_columns(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    return feed.lowercase_columns(feed.headed_files(t.feed_files, s))


def check_feed_headers(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    return feed.check_feed_headers(feed.headed_files(t.feed_files, s))


def header_drift(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    return feed.header_drift(feed.headed_files(t.feed_files, s))


def dual_clock(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    return t.feed_files.select(
        "file_id",
        format_expr(wall_clock("landed_at")).alias("utc"),
        format_expr(wall_clock("landed_at", s.market_offset_hours)).alias("local"),
    )


# ---- cleaning --------------------------------------------------------------------------

def _typed(spark: SparkSession, t: Tables, s: RunSettings) -> DataFrame:
    """Typed lines of the whole current feed, landing copies included; jobs drop those from what they keep."""
    return clean.typed_lines(feed.admitted_lines(t.feed_files, t.feed_rows, s, unique=False), extra_time_formats=s.extra_time_formats)


def _clean(spark: SparkSession, t: Tables, s: RunSettings, keep_arrival: bool = False, reuse: bool = False) -> DataFrame:
    """Clean prices of the whole current feed; ``reuse`` materialises them for multi-pass jobs."""
    files = feed.admitted_files(t.feed_files, t.feed_rows, s).where("admitted")
    lines = feed.file_lines(t.feed_rows, files, unique=False)
    rows = clean.clean_prices(lines, s, keep_arrival, feed.total_lines(files))
    return materialize(rows) if reuse else rows


def clean_prices(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return _clean(spark, Tables(spark, tables_dir), _settings(settings))


def drop_invalid_rows(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return clean.drop_invalid_rows(_typed(spark, Tables(spark, tables_dir), _settings(settings))).select("file_id", "line_no").distinct()


def quarantine_invalid_rows(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Lines cleaning drops with the first failing rule; written with their raw cells."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    raw = feed.admitted_lines(t.feed_files, t.feed_rows, s, unique=False)
    raw = raw.withColumns({f"raw_{f}": F.col(f) for f in FEED_FIELDS})
    typed = clean.typed_lines(raw, FEED_FIELDS_RAW, s.extra_time_formats)
    bad = clean.quarantine_invalid_rows(typed)
    table = VersionedTable(spark, f"{new_workspace(spark, 'reports')}/quarantine")
    table.write(bad.select("file_id", "line_no", "file_date", "folder", "reason", *FEED_FIELDS_RAW).distinct())
    return table.read().select("file_id", "line_no", "reason")


FEED_FIELDS_RAW = tuple(f"raw_{f}" for f in FEED_FIELDS)


def dedup_prices(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    typed = _typed(spark, Tables(spark, tables_dir), _settings(settings))
    return clean.dedup_prices(clean.drop_invalid_rows(typed)).select(*PRICE_KEY, "file_id", "line_no")


def key_conflicts(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    typed = _typed(spark, Tables(spark, tables_dir), _settings(settings))
    return clean.key_conflicts(clean.drop_invalid_rows(typed))


def late_rows(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return clean.late_rows(_typed(spark, Tables(spark, tables_dir), _settings(settings))).distinct()


def sort_clean(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    rows = _clean(spark, Tables(spark, tables_dir), _settings(settings), keep_arrival=True, reuse=True)
    numbered = number_rows(rows, clean.sort_clean(rows))
    return numbered.select("pos", "time_interval", "resource_name", "commodity_type", "region_name")


def add_provenance(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return clean_prices(spark, tables_dir, settings).select(*PRICE_KEY, "source", "source_url", "ingested_at_utc")


def align_to_target(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    target = grid.grid_rows(t.sheet_rows).where((F.col("book") == s.price_book) & (F.col("tab") == s.price_tab))
    header = target.orderBy("row_no").first()["cells"]
    rows = _clean(spark, t, s)
    aligned = enrich_align(rows, list(header))
    back = {v: k for k, v in enrich.DISPLAY_NAMES.items()}
    return aligned.select([F.col(f"`{c}`").alias(back.get(c, c)) for c in aligned.columns])


def enrich_align(rows: DataFrame, target_columns: list[str]) -> DataFrame:
    """Project rows onto target column names by exact name; absent ones are empty text."""
    present = set(rows.columns)
    return rows.select([F.col(f"`{c}`") if c in present else F.lit("").alias(c) for c in target_columns])


# ---- scalar functions over distinct values ------------------------------------------------

def parse_interval(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    raw = Tables(spark, tables_dir).feed_rows.select(F.col("time_interval").alias("raw")).where("raw IS NOT NULL").distinct()
    return raw.select("raw", parse_expr("raw").alias("parsed"))


def decode_codes(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    rows = Tables(spark, tables_dir).feed_rows
    region = rows.select(F.lit("region").alias("field"), F.col("region_name").alias("code"))
    commodity = rows.select(F.lit("commodity").alias("field"), F.col("commodity_type").alias("code"))
    codes = region.unionByName(commodity).where("code IS NOT NULL").distinct()
    return codes.select(
        "field", "code",
        F.when(F.col("field") == "region", decode_region("code")).otherwise(decode_commodity("code")).alias("decoded"),
    )


def title_case(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    rows = Tables(spark, tables_dir).feed_rows
    texts = rows.select(F.col("resource_type").alias("text")).unionByName(
        rows.select(decode_commodity("commodity_type").alias("text"))
    ).where("text IS NOT NULL").distinct()
    return texts.select("text", title_expr("text").alias("titled"))


def battery_flag(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    names = Tables(spark, tables_dir).feed_rows.select("resource_name").where("resource_name IS NOT NULL").distinct()
    return names.select("resource_name", battery_expr("resource_name").alias("is_battery"))


def strip_text(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    names = Tables(spark, tables_dir).feed_rows.select(F.col("resource_name").alias("text")).where("text IS NOT NULL").distinct()
    return names.select("text", strip_expr("text").alias("stripped"))


def resource_key(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    feed_names = t.feed_rows.select(F.col("resource_name").alias("text"))
    sheet = grid.grid_rows(t.sheet_rows).where((F.col("book") == s.reference_book) & (F.col("tab") == "Units"))
    sheet_names = sheet.select(F.get("cells", 0).alias("text"))
    texts = feed_names.unionByName(sheet_names).where("text IS NOT NULL").distinct()
    return texts.select("text", resource_key_expr("text").alias("resource_key"))


def format_timestamp(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    times = Tables(spark, tables_dir).stored_prices.select("time_interval").where("time_interval IS NOT NULL").distinct()
    return times.select("time_interval", format_expr("time_interval").alias("text"))


def sanitize_for_export(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return sanitize_frame(Tables(spark, tables_dir).stored_prices.select(*CLEAN_COLUMNS))


# ---- stored table keys -------------------------------------------------------------------

def drop_blank_keys(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return keys.drop_blank_keys(Tables(spark, tables_dir).stored_prices.select(*CLEAN_COLUMNS))


def existing_keys(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return keys.existing_keys(Tables(spark, tables_dir).stored_prices)


def latest_interval(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return keys.latest_interval(Tables(spark, tables_dir).stored_prices)


def new_rows_anti_join(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    return keys.new_rows_anti_join(_clean(spark, t, s), t.stored_prices)


def price_revisions(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    return keys.price_revisions(_clean(spark, t, s), t.stored_prices)


# ---- analytics -----------------------------------------------------------------------------

def daily_price_stats(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return analytics.daily_price_stats(clean_prices(spark, tables_dir, settings))


def hourly_price_profile(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return analytics.hourly_price_profile(clean_prices(spark, tables_dir, settings))


def top_price_intervals(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return analytics.top_price_intervals(clean_prices(spark, tables_dir, settings))


def battery_share(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return analytics.battery_share(clean_prices(spark, tables_dir, settings))


def price_spikes(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return analytics.price_spikes(_clean(spark, Tables(spark, tables_dir), _settings(settings), reuse=True))


def approx_price_quantiles(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return analytics.approx_price_quantiles(clean_prices(spark, tables_dir, settings))


def approx_distinct_resources(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return analytics.approx_distinct_resources(clean_prices(spark, tables_dir, settings))


def resource_activity(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return analytics.resource_activity(clean_prices(spark, tables_dir, settings))


FORECAST_CUTOFF = datetime(2025, 12, 17)
ANOMALY_SCORE_FROM = datetime(2025, 12, 1)


def price_forecast(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None,
                   cutoff: datetime = FORECAST_CUTOFF, horizon_days: int = 14) -> DataFrame:
    """Forecasts for the horizon's (region, commodity, hour) triples that carry prices."""
    rows = _clean(spark, Tables(spark, tables_dir), _settings(settings), reuse=True)
    fc = forecast.price_forecast(spark, rows, cutoff, horizon_days * 24)
    horizon = rows.where(F.col("time_interval") >= forecast.ntz_literal(cutoff))
    present = forecast.hourly_means(horizon).select("region_name", "commodity_type", "hour_start")
    return fc.join(present, ["region_name", "commodity_type", "hour_start"], "left_semi")


def price_anomaly_model(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None,
                        score_from: datetime = ANOMALY_SCORE_FROM) -> DataFrame:
    """Per-resource robust price model learnt before ``score_from``; every later price scored."""
    rows = _clean(spark, Tables(spark, tables_dir), _settings(settings), reuse=True)
    since = forecast.ntz_literal(score_from)
    model = forecast.fit_anomaly_model(rows.where(F.col("time_interval") < since))
    return forecast.score_anomalies(model, rows.where(F.col("time_interval") >= since))


# ---- workbooks -----------------------------------------------------------------------------

def grid_scan(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None, book: str | None = None) -> DataFrame:
    s = _settings(settings)
    return grid.grid_scan(Tables(spark, tables_dir).sheet_rows, book or s.reference_book)


def drop_blank_rows(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return grid.drop_blank_rows(grid.grid_rows(Tables(spark, tables_dir).sheet_rows)).select("book", "tab_no", "row_no")


def _first_rows(spark: SparkSession, tables_dir: str, s: RunSettings) -> DataFrame:
    return reference.first_rows(grid.grid_rows(Tables(spark, tables_dir).sheet_rows), s.header_search_rows)


def normalize_columns(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    rows = _first_rows(spark, tables_dir, _settings(settings))
    return rows.select("book", "tab_no", "row_no", normalize_names(F.col("cells")).alias("names"))


def unique_columns(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    rows = _first_rows(spark, tables_dir, _settings(settings))
    return rows.select("book", "tab_no", "row_no", unique_names(normalize_names(F.col("cells"))).alias("names"))


def alias_columns(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    rows = _first_rows(spark, tables_dir, _settings(settings))
    return rows.select("book", "tab_no", "row_no", canonical_names(F.col("cells")).alias("canonical"))


def _scored(spark: SparkSession, tables_dir: str, s: RunSettings) -> DataFrame:
    return reference.header_score(grid.grid_rows(Tables(spark, tables_dir).sheet_rows), s.header_search_rows)


def header_score(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return _scored(spark, tables_dir, _settings(settings)).select("book", "tab_no", "row_no", "score")


def best_header_row(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    best = reference.best_header_row(_scored(spark, tables_dir, _settings(settings)))
    return best.select("book", "tab_no", "tab", "header_row_no", "score")


def best_tab(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s = _settings(settings)
    tabs = reference.best_tab(reference.best_header_row(_scored(spark, tables_dir, s)), s.min_header_score)
    return tabs.select("book", "tab_no", "tab", "score", "ok")


def promote_header(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s = _settings(settings)
    g = grid.grid_rows(Tables(spark, tables_dir).sheet_rows)
    tab_no, header_row_no, names = reference.reference_header(g, s)
    return reference.promote_header(g, s.reference_book, tab_no, header_row_no, names).drop("_cells")


def load_dimension(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return reference.load_dimension(Tables(spark, tables_dir).sheet_rows, _settings(settings))


def dedup_dimension(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    rows = reference.reference_rows(Tables(spark, tables_dir).sheet_rows, _settings(settings))
    return reference.dedup_dimension(rows).select("resource_key", "row_no")


def dimension_conflicts(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return reference.dimension_conflicts(reference.reference_rows(Tables(spark, tables_dir).sheet_rows, _settings(settings)))


def repair_header(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s = _settings(settings)
    return price_grid.repair_header(grid.grid_rows(Tables(spark, tables_dir).sheet_rows), s).select("book", "tab_no", "tab", "layout")


def fit_row_width(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s = _settings(settings)
    return price_grid.fit_headerless_tabs(grid.grid_rows(Tables(spark, tables_dir).sheet_rows), s)


def load_main(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None, tab: str | None = None) -> DataFrame:
    return price_grid.load_main(Tables(spark, tables_dir).sheet_rows, _settings(settings), tab)


def drop_stale_columns(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return enrich.drop_stale_columns(load_main(spark, tables_dir, settings))


def _published_grid(spark: SparkSession, tables_dir: str, s: RunSettings) -> DataFrame:
    t = Tables(spark, tables_dir)
    main = enrich.drop_stale_columns(price_grid.load_main(t.sheet_rows, s), enrich.STALE_BEFORE_JOIN)
    dim = reference.load_dimension(t.sheet_rows, s)
    joined = enrich.fill_blank_attributes(main.join(dim.select("resource_key", *enrich.ATTRIBUTES), "resource_key", "left"))
    return enrich.drop_stale_columns(joined, enrich.STALE_AFTER_JOIN)


def publish_columns(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Published layout of the stored price tab, written with display headers and read back."""
    s = _settings(settings)
    shaped = enrich.publish_columns(_published_grid(spark, tables_dir, s), display=True)
    table = VersionedTable(spark, f"{new_workspace(spark)}/published_grid")
    table.write(shaped)
    return enrich.internal_names(table.read())


def sort_published(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    rows = enrich.publish_columns(_published_grid(spark, tables_dir, _settings(settings)), display=False)
    numbered = number_rows(rows, enrich.published_order())
    return numbered.select("pos", "time_interval", "region_name", "commodity_type", "resource_name")


def require_columns(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Three schema checks: the feed's header union, the reference header, the price tab."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    names = feed.lowercase_columns(feed.headed_files(t.feed_files, s)).select("name").distinct()
    seen = {r["name"] for r in names.collect()}
    checks = [("feed", [c for c in RAW_COLUMNS if c not in seen])]
    g = grid.grid_rows(t.sheet_rows)
    try:
        _, _, dim_names = reference.reference_header(g, s)
    except reference.ReferenceHeaderError:
        dim_names = []
    checks.append(("dimension", [c for c in DIM_COLUMNS if c not in dim_names]))
    try:
        main_names = price_grid.load_main(t.sheet_rows, s).columns
    except price_grid.PriceGridError:
        main_names = []
    checks.append(("main", [c for c in MAIN_REQUIRED if c not in main_names]))
    return spark.createDataFrame([(c, not m, m) for c, m in checks], "check STRING, ok BOOLEAN, missing ARRAY<STRING>")


# ---- enrichment and publishing ---------------------------------------------------------------

def _dimension(t: Tables, s: RunSettings) -> DataFrame:
    return materialize(reference.load_dimension(t.sheet_rows, s))


def enrich_left_join(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    out = enrich.enrich_left_join(t.stored_prices.select(*CLEAN_COLUMNS), _dimension(t, s))
    return out.select(*CLEAN_COLUMNS, *enrich.ATTRIBUTES)


def fill_blank_attributes(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    return enrich.fill_blank_attributes(enrich_left_join(spark, tables_dir, settings))


def _publish_stored(spark: SparkSession, t: Tables, s: RunSettings) -> DataFrame:
    return enrich.publish_enriched(t.stored_prices.select(*CLEAN_COLUMNS), _dimension(t, s))


def incomplete_rows(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    return enrich.incomplete_rows(_publish_stored(spark, t, s)).select(*PRICE_KEY)


def unpriced_resources(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    return enrich.unpriced_resources(_dimension(t, s), t.stored_prices)


def publish_enriched(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Publish the stored history: published table, unmatched report, metadata."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    ws = Workspace(spark, t)
    result = publish.publish_run(spark, ws.store, t.sheet_rows, ws.metadata, ws.outputs, s)
    return result.published.select(*PUBLISHED_COLUMNS)


def unmatched_resources(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    ws = Workspace(spark, t)
    return publish.publish_run(spark, ws.store, t.sheet_rows, None, ws.outputs, s).unmatched


def unmatched_top50(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    unmatched = enrich.unmatched_resources(_publish_stored(spark, t, s))
    return enrich.unmatched_top(unmatched, s.unmatched_log_limit)


def export_csv(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Write the published table as one headed CSV to the export folder and read it back."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    ws = Workspace(spark, t)
    result = publish.publish_run(spark, ws.store, t.sheet_rows, None, ws.outputs, s)
    path = f"{ws.outputs.exports}/published_csv"
    if not publish.export_csv(ws.outputs.published.read(), path):
        return spark.createDataFrame([], ", ".join(f"{c} STRING" for c in PUBLISHED_COLUMNS))
    return publish.read_export(spark, path)


def overwrite_table(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Replace an older published version, then rewrite it from itself; read back the result."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    table = VersionedTable(spark, f"{new_workspace(spark)}/published")
    fresh = enrich.publish_enriched(t.stored_prices.select(*CLEAN_COLUMNS), _dimension(t, s), display=True)
    table.write(fresh.drop("source_url"))
    table.write(fresh)
    table.write(table.read())
    return enrich.internal_names(table.read())


# ---- metadata ------------------------------------------------------------------------------------

def upsert_metadata(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    meta = MetadataTable(spark, f"{new_workspace(spark)}/metadata", seed_path=t.path("run_metadata"))
    return meta.upsert([("last_updated_utc", s.ingested_at_text), ("last_updated_pht", s.market_time_text)])


# ---- whole runs ---------------------------------------------------------------------------------

def incremental_ingest(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    ws = Workspace(spark, t)
    return ingest.incremental_ingest(spark, t.feed_files, t.feed_rows, ws.store, ws.metadata, s).appended


def backfill_ingest(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _backfill_settings(settings), Tables(spark, tables_dir)
    ws = Workspace(spark, t)
    return ingest.backfill_ingest(spark, t.feed_files, t.feed_rows, ws.store, ws.metadata, s).appended


def append_table(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    ws = Workspace(spark, t)
    ingest.incremental_ingest(spark, t.feed_files, t.feed_rows, ws.store, ws.metadata, s)
    return ws.store.read()


REPLAY_FIRST, REPLAY_LAST = date(2025, 12, 1), date(2026, 1, 5)


def replay_daily_runs(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    s, t = _settings(settings), Tables(spark, tables_dir)
    ws = Workspace(spark, t)
    log = VersionedTable(spark, f"{ws.root}/run_log")
    return replay.replay_daily_runs(spark, t.feed_files, t.feed_rows, ws.store, ws.metadata, s, REPLAY_FIRST, REPLAY_LAST, log).appended.drop("batch")


def replay_run_log(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Replay the nightly runs and list what each fetched, cleaned and appended."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    ws = Workspace(spark, t)
    result = replay.replay_daily_runs(spark, t.feed_files, t.feed_rows, ws.store, ws.metadata, s, REPLAY_FIRST, REPLAY_LAST, keep_valid=True)
    return replay.replay_run_log(spark, result, t.feed_rows, t.stored_prices, s, REPLAY_FIRST, REPLAY_LAST)


def append_to_workbook(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Append unseen feed prices to the workbook's price tab, in its own layout, and read the tab back."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    tab = WorkbookTab(spark, f"{new_workspace(spark)}/workbook", t.sheet_rows, s.price_book, s.price_tab)
    tab.append_unseen(_clean(spark, t, s))
    rows = enrich.internal_names(tab.read().drop("row_no"))
    return rows.withColumn("marginal_price", clean.parse_price("marginal_price"))


def replay_daily_runs_sequential(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """The same replay as one nightly ingest per day (slower; kept as the reference path)."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    ws = Workspace(spark, t)
    ingest.replay_daily_runs(spark, t.feed_files, t.feed_rows, ws.store, ws.metadata, s, REPLAY_FIRST, REPLAY_LAST)
    return ws.store.read_batches().drop("batch", "attempt")


def run_nightly(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None):
    """Ingest, then publish the table ingest leaves. Nothing is published if ingest fails."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    ws = Workspace(spark, t)
    ingested = ingest.incremental_ingest(spark, t.feed_files, t.feed_rows, ws.store, ws.metadata, s)
    published = publish.publish_run(spark, ws.store, t.sheet_rows, ws.metadata, ws.outputs, s)
    counts = {**ingested.counts, **published.counts}
    return ws, ingested, published, counts


def daily_run(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    _, _, published, _ = run_nightly(spark, tables_dir, settings)
    return published.published.select(*PUBLISHED_COLUMNS)


def run_counts(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    _, _, _, c = run_nightly(spark, tables_dir, settings)
    row = (c["fetched"], c["clean"], c["appended"], c["loaded"], c["dimension"], c["prepared"], c["unmatched"])
    return spark.createDataFrame(
        [row], "fetched BIGINT, clean BIGINT, appended BIGINT, loaded BIGINT, dimension BIGINT, prepared BIGINT, unmatched BIGINT"
    )


def publish_metadata(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    ws, _, _, _ = run_nightly(spark, tables_dir, settings)
    return ws.metadata.read().select("pos", "label", "value")


def stream_enrich(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Enrich the stored table as a stream against a fixed dimension; read back the sink."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    root = new_workspace(spark)
    dim = _dimension(t, s)
    query = start_enrich_stream(spark, t.path("stored_prices"), dim, f"{root}/published_stream", f"{root}/checkpoints/enrich")
    query.awaitTermination()
    return spark.read.parquet(f"{root}/published_stream").select(*PUBLISHED_COLUMNS)


def price_gap_report(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Holes in each resource's prices below the day level, one row per gap."""
    return analytics.price_gaps(_clean(spark, Tables(spark, tables_dir), _settings(settings)))


def time_format_report(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Which time formats each daily file uses, so that a changed feed format is noticed."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    lines = feed.admitted_lines(t.feed_files, t.feed_rows, s, unique=False)
    return clean.time_formats_used(lines, REPORTED_TIME_FORMATS + s.extra_time_formats)


def plant_price_drilldown(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Monthly prices by fuel, operator and plant with subtotals, for the dashboard."""
    return analytics.plant_price_drilldown(_publish_stored(spark, Tables(spark, tables_dir), _settings(settings)))


def correct_price_history(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Replace the price table by one row per key with the feed's revised prices.

    Also writes each changed price with its old value, and the rows whose key is incomplete.
    """
    s, t = _settings(settings), Tables(spark, tables_dir)
    root = new_workspace(spark)
    stored = t.stored_prices.select(*CLEAN_COLUMNS)
    corrected = materialize(history.correct_prices(stored, _clean(spark, t, s), s.ingested_at_text))
    changes = corrected.where("changed").select(*PRICE_KEY, "old_price", F.col("marginal_price").alias("new_price"))
    VersionedTable(spark, f"{root}/price_changes").write(changes)
    VersionedTable(spark, f"{root}/incomplete_keys").write(keys.blank_keys(stored))
    table = VersionedTable(spark, f"{root}/prices")
    table.write(corrected.select(*CLEAN_COLUMNS))
    return table.read()


def late_file_report(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """What late and repeated deliveries add to a table that nightly runs have filled."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    ws = Workspace(spark, t)
    replay.replay_daily_runs(spark, t.feed_files, t.feed_rows, ws.store, ws.metadata, s, REPLAY_FIRST, REPLAY_LAST)
    return history.late_files(t.feed_files, t.feed_rows, ws.store.read(), s)


def restore_price_table(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Rebuild the price table from all readable price tabs of the workbook; lists the others."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    root = new_workspace(spark)
    tabs = materialize(price_grid.repair_header(grid.grid_rows(t.sheet_rows), s).select("book", "tab_no", "tab", "layout"))
    VersionedTable(spark, f"{root}/unreadable_tabs").write(tabs.where("layout = 'ERROR'"))
    readable = [(r["tab_no"], r["tab"]) for r in tabs.where("layout != 'ERROR'").orderBy("tab_no").collect()]
    restored = history.restored_prices(t.sheet_rows, readable, s)
    table = VersionedTable(spark, f"{root}/prices")
    table.write(spark.createDataFrame([], CLEAN_SCHEMA) if restored is None else restored)
    return table.read()


def suggest_resource_matches(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Similarly spelled reference resources for every stored name without a reference row."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    dim = _dimension(t, s)
    return matching.suggest_matches(matching.unreferenced_keys(t.stored_prices, dim), dim)


def price_versions(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Every price the feed has shown and when it was current; see ``versions.prices_known_at``."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    return materialize(versions.price_versions(t.feed_files, t.feed_rows, s))


def spike_overlaps(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Spells of price spikes of different resources in one region that coincide."""
    return episodes.overlapping_episodes(episodes.spike_episodes(price_spikes(spark, tables_dir, settings)))


def price_level_shifts(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Days on which the usual price of a region and commodity moved to a new lasting level."""
    return levels.price_level_shifts(_clean(spark, Tables(spark, tables_dir), _settings(settings), reuse=True))


def rolling_market_summary(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Trailing 30-day price percentiles and resource counts from stored day summaries."""
    table = DayTable(spark, f"{new_workspace(spark)}/day_summaries")
    summaries.renew_summaries(table, _clean(spark, Tables(spark, tables_dir), _settings(settings), reuse=True))
    return summaries.trailing_summary(table.read())


def hourly_price_series(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """A price for every full hour of each resource and commodity, for trend lines and models."""
    return analytics.hourly_series(clean_prices(spark, tables_dir, settings))


def flagship(spark: SparkSession, tables_dir: str, settings: RunSettings | None = None) -> DataFrame:
    """Every valid reserve price once, with its plant, fuel and owner (no writes)."""
    s, t = _settings(settings), Tables(spark, tables_dir)
    prices = _clean(spark, t, s)
    return enrich.publish_enriched(prices, _dimension(t, s))


# ---- DuckDB statements of what jobs return -------------------------------------------------
# Each runs over the input tables registered as views under their names, at the run of
# 2026-01-05 23:00 UTC; they are the independent checks the tests compare the jobs with.

_FEED_SQL = "WITH " + feed.CURRENT_LINES_SQL
_CLEAN_SQL = _FEED_SQL + "," + clean.TYPED_LINES_SQL
_WS = clean._WS_RE2


def _strip(x: str) -> str:
    return clean._strip_sql(x)


def _key(x: str) -> str:
    return f"regexp_replace(upper(coalesce({x}, '')), '{_WS}+', '', 'g')"


CLEAN_PRICES_SQL = _CLEAN_SQL + clean.CLEAN_PRICES_SQL

DROP_INVALID_ROWS_SQL = _CLEAN_SQL + "SELECT file_id, line_no FROM valid"

QUARANTINE_INVALID_ROWS_SQL = _CLEAN_SQL + """
SELECT file_id, line_no,
  CASE WHEN time_interval IS NULL THEN 'bad_time'
       WHEN coalesce(resource_name, '') = '' THEN 'no_resource'
       WHEN commodity_type IS NULL THEN 'no_commodity'
       ELSE 'bad_price' END AS reason
FROM typed
WHERE time_interval IS NULL OR coalesce(resource_name, '') = '' OR commodity_type IS NULL OR marginal_price IS NULL
"""

DEDUP_PRICES_SQL = _CLEAN_SQL + "SELECT time_interval, resource_name, commodity_type, file_id, line_no FROM clean"

KEY_CONFLICTS_SQL = _CLEAN_SQL + """
SELECT time_interval, resource_name, commodity_type, count(*) AS lines,
  count(DISTINCT marginal_price) AS prices, count(DISTINCT region_name) AS regions
FROM valid GROUP BY ALL HAVING count(*) >= 2
"""

LATE_ROWS_SQL = _CLEAN_SQL + """
SELECT file_id, line_no, file_date, CAST(time_interval AS DATE) AS interval_date,
  CAST(file_date - CAST(time_interval AS DATE) AS INTEGER) AS days_late
FROM typed WHERE time_interval IS NOT NULL AND CAST(time_interval AS DATE) <> file_date
"""

DAILY_PRICE_STATS_SQL = _CLEAN_SQL + """
SELECT CAST(time_interval AS DATE) AS day, region_name, commodity_type, count(*) AS rows,
  min(marginal_price) AS min_price, max(marginal_price) AS max_price, avg(marginal_price) AS mean_price
FROM clean GROUP BY ALL
"""

HOURLY_PRICE_PROFILE_SQL = _CLEAN_SQL + """
SELECT region_name, commodity_type, CAST(hour(time_interval) AS INTEGER) AS hour, count(*) AS rows,
  avg(marginal_price) AS mean_price
FROM clean GROUP BY ALL
"""

BATTERY_SHARE_SQL = _CLEAN_SQL + """
SELECT CAST(time_interval AS DATE) AS day, region_name, count(*) AS rows,
  count(*) FILTER (WHERE is_battery) AS battery_rows,
  count(*) FILTER (WHERE is_battery) / count(*) AS share
FROM clean GROUP BY ALL
"""

RESOURCE_ACTIVITY_SQL = _CLEAN_SQL + """
SELECT resource_name, min(time_interval) AS first_interval, max(time_interval) AS last_interval,
  count(*) AS rows, count(DISTINCT commodity_type) AS commodities, bool_or(is_battery) AS is_battery
FROM clean GROUP BY ALL
"""

TOP_PRICE_INTERVALS_SQL = _CLEAN_SQL + """
SELECT region_name, commodity_type,
  CAST(row_number() OVER (PARTITION BY region_name, commodity_type
       ORDER BY marginal_price DESC, time_interval, resource_name) AS INTEGER) AS rank,
  time_interval, resource_name, marginal_price
FROM clean WHERE region_name IS NOT NULL
QUALIFY rank <= 10
"""

PRICE_SPIKES_SQL = _CLEAN_SQL + """,
priced AS (SELECT *, CAST(time_interval AS DATE) AS day FROM clean WHERE region_name IS NOT NULL),
med AS (SELECT day, region_name, commodity_type, median(marginal_price) AS day_median FROM priced GROUP BY ALL)
SELECT time_interval, resource_name, commodity_type, region_name, marginal_price, day_median,
  marginal_price / day_median AS ratio
FROM priced JOIN med USING (day, region_name, commodity_type)
WHERE day_median > 0 AND marginal_price > 3 * day_median
"""

APPROX_DISTINCT_RESOURCES_SQL = _CLEAN_SQL + """
SELECT CAST(time_interval AS DATE) AS day, count(DISTINCT resource_name) AS resources FROM clean GROUP BY ALL
"""

ADD_PROVENANCE_SQL = _CLEAN_SQL + """
SELECT time_interval, resource_name, commodity_type, source, source_url, ingested_at_utc FROM clean
"""

SORT_CLEAN_SQL = _CLEAN_SQL + """
SELECT row_number() OVER (ORDER BY time_interval, region_name ASC NULLS LAST, file_date, folder, line_no) AS pos,
  time_interval, resource_name, commodity_type, region_name
FROM clean
"""

_STORED_KEYS_SQL = f"""
stored_keys AS (
  SELECT DISTINCT date_trunc('second', time_interval) AS time_interval, {_strip('resource_name')} AS resource_name,
    commodity_type
  FROM stored_prices
  WHERE time_interval IS NOT NULL AND coalesce({_strip('resource_name')}, '') <> ''
    AND coalesce({_strip('commodity_type')}, '') <> ''
)
"""

NEW_ROWS_ANTI_JOIN_SQL = _CLEAN_SQL + "," + _STORED_KEYS_SQL + """
SELECT time_interval, region_name, commodity_type, resource_type, resource_name, marginal_price,
  is_battery, source, source_url, ingested_at_utc
FROM clean ANTI JOIN stored_keys USING (time_interval, resource_name, commodity_type)
"""

DROP_BLANK_KEYS_SQL = f"""
SELECT time_interval, region_name, commodity_type, resource_type, resource_name, marginal_price,
  is_battery, source, source_url, ingested_at_utc
FROM stored_prices
WHERE time_interval IS NOT NULL AND coalesce({_strip('resource_name')}, '') <> ''
  AND coalesce({_strip('commodity_type')}, '') <> ''
"""

EXISTING_KEYS_SQL = f"""
SELECT DISTINCT date_trunc('second', time_interval) AS time_interval, {_strip('resource_name')} AS resource_name,
  {_strip('commodity_type')} AS commodity_type
FROM stored_prices
WHERE time_interval IS NOT NULL AND coalesce({_strip('resource_name')}, '') <> ''
  AND coalesce({_strip('commodity_type')}, '') <> ''
"""

LATEST_INTERVAL_SQL = f"""
SELECT max(time_interval) AS latest FROM stored_prices
WHERE time_interval IS NOT NULL AND coalesce({_strip('resource_name')}, '') <> ''
  AND coalesce({_strip('commodity_type')}, '') <> ''
"""

PRICE_REVISIONS_SQL = _CLEAN_SQL + f""",
old AS (
  SELECT DISTINCT date_trunc('second', time_interval) AS time_interval, {_strip('resource_name')} AS resource_name,
    {_strip('commodity_type')} AS commodity_type, marginal_price AS stored_price
  FROM stored_prices
  WHERE time_interval IS NOT NULL AND coalesce({_strip('resource_name')}, '') <> ''
    AND coalesce({_strip('commodity_type')}, '') <> ''
)
SELECT o.time_interval, o.resource_name, o.commodity_type, o.stored_price, c.marginal_price AS new_price
FROM old o JOIN clean c USING (time_interval, resource_name, commodity_type)
WHERE o.stored_price IS DISTINCT FROM c.marginal_price
"""

ADMIT_FILES_SQL = """
WITH cur AS (
  SELECT * FROM feed_files WHERE landed_at <= TIMESTAMPTZ '2026-01-05 23:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY landed_at DESC, file_id DESC) = 1
)
SELECT file_id, folder, file_date,
  byte_size > 300 AND file_id IN (SELECT file_id FROM feed_rows) AS admitted,
  CASE WHEN byte_size <= 300 THEN 'small' WHEN file_id NOT IN (SELECT file_id FROM feed_rows) THEN 'no_rows' END AS reason
FROM cur
"""

DAY_SPINE_SQL = """
SELECT CAST(d AS DATE) AS day, 'MP_RESERVE_' || strftime(d, '%Y%m%d') || '.csv' AS file_name
FROM range(DATE '2025-12-07', DATE '2026-01-06', INTERVAL 1 DAY) t(d)
"""

_COVERAGE_SQL = """
cur AS (
  SELECT * FROM feed_files WHERE landed_at <= TIMESTAMPTZ '2026-01-05 23:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY landed_at DESC, file_id DESC) = 1
),
files AS (
  SELECT *, byte_size > 300 AND file_id IN (SELECT file_id FROM feed_rows) AS admitted FROM cur
),
spine AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-12-07', DATE '2026-01-06', INTERVAL 1 DAY) t(d)),
coverage AS (
  SELECT s.day,
    count(f.file_id) FILTER (WHERE f.admitted) AS files,
    count(f.file_id) AS current_files,
    count(f.file_id) FILTER (WHERE f.byte_size <= 300) AS small_files
  FROM spine s LEFT JOIN files f ON f.file_date = s.day GROUP BY s.day
)
"""

DAY_COVERAGE_SQL = "WITH " + _COVERAGE_SQL + """
SELECT day, files, CASE WHEN files > 0 THEN 'found' ELSE 'missing' END AS status,
  CASE WHEN files > 0 THEN NULL WHEN current_files = 0 THEN 'no_file'
       WHEN small_files = current_files THEN 'small' ELSE 'no_rows' END AS reason
FROM coverage
"""

MISSING_STREAK_CUTOFF_SQL = "WITH " + _COVERAGE_SQL + """,
walk AS (
  SELECT day, files,
    sum(CASE WHEN files = 0 THEN 1 ELSE 0 END) OVER (ORDER BY day DESC ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS streak
  FROM coverage
),
cut AS (SELECT *, max(CASE WHEN streak >= 10 THEN 1 ELSE 0 END) OVER (ORDER BY day DESC ROWS UNBOUNDED PRECEDING) AS cut FROM walk)
SELECT day FROM cut WHERE files > 0 AND cut = 0
"""

UNION_DAYS_SQL = _FEED_SQL + """
SELECT row_number() OVER (ORDER BY file_date, folder, line_no) AS seq, file_id, line_no,
  time_interval, region_name, commodity_type, resource_type, marginal_price, resource_name, mkt_type
FROM lines
"""

_HEADED_SQL = """
WITH cur AS (
  SELECT * FROM feed_files WHERE landed_at <= TIMESTAMPTZ '2026-01-05 23:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY folder, file_name ORDER BY landed_at DESC, file_id DESC) = 1
), headed AS (SELECT * FROM cur WHERE coalesce(header, '') <> '')
"""

HEADER_DRIFT_SQL = _HEADED_SQL + """
SELECT header AS signature, count(*) AS files, min(file_date) AS first_day, max(file_date) AS last_day
FROM headed GROUP BY header
"""

LOWERCASE_COLUMNS_SQL = _HEADED_SQL + """
SELECT file_id, CAST(generate_subscripts(string_split(header, ','), 1) AS INTEGER) AS position,
  lower(unnest(string_split(header, ','))) AS name
FROM headed
"""

DUAL_CLOCK_SQL = """
SELECT file_id,
  strftime(timezone('UTC', landed_at), '%Y-%m-%d %H:%M:%S') AS utc,
  strftime(timezone('UTC', landed_at) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS local
FROM feed_files
"""

PARSE_INTERVAL_SQL = f"""
SELECT raw, {clean._parse_time_sql(_strip('raw'))} AS parsed
FROM (SELECT DISTINCT time_interval AS raw FROM feed_rows WHERE time_interval IS NOT NULL)
"""

DECODE_CODES_SQL = """
SELECT DISTINCT 'region' AS field, region_name AS code,
  CASE region_name WHEN 'CLUZ' THEN 'Luzon' WHEN 'CVIS' THEN 'Visayas' WHEN 'CMIN' THEN 'Mindanao' ELSE region_name END AS decoded
FROM feed_rows WHERE region_name IS NOT NULL
UNION
SELECT DISTINCT 'commodity', commodity_type,
  CASE commodity_type WHEN 'Dr' THEN 'Dispatchable' WHEN 'Rd' THEN 'Regulating Down' WHEN 'Ru' THEN 'Regulating Up'
    WHEN 'Fr' THEN 'Contingency' ELSE commodity_type END
FROM feed_rows WHERE commodity_type IS NOT NULL
"""

TITLE_CASE_SQL = f"""
WITH texts AS (
  SELECT resource_type AS text FROM feed_rows
  UNION
  SELECT CASE commodity_type WHEN 'Dr' THEN 'Dispatchable' WHEN 'Rd' THEN 'Regulating Down'
    WHEN 'Ru' THEN 'Regulating Up' WHEN 'Fr' THEN 'Contingency' ELSE commodity_type END FROM feed_rows
)
SELECT text, {clean._title_sql('text')} AS titled FROM texts WHERE text IS NOT NULL
"""

BATTERY_FLAG_SQL = """
SELECT DISTINCT resource_name, contains(upper(resource_name), '_BAT') AS is_battery
FROM feed_rows WHERE resource_name IS NOT NULL
"""

STRIP_TEXT_SQL = f"""
SELECT DISTINCT resource_name AS text, {_strip('resource_name')} AS stripped
FROM feed_rows WHERE resource_name IS NOT NULL
"""

RESOURCE_KEY_SQL = f"""
WITH texts AS (
  SELECT resource_name AS text FROM feed_rows
  UNION
  SELECT cells[1] FROM sheet_rows WHERE book = 'plant_reference' AND tab = 'Units'
)
SELECT text, {_key('text')} AS resource_key FROM texts WHERE text IS NOT NULL
"""

FORMAT_TIMESTAMP_SQL = """
SELECT DISTINCT time_interval, strftime(time_interval, '%Y-%m-%d %H:%M:%S') AS text
FROM stored_prices WHERE time_interval IS NOT NULL
"""

SANITIZE_FOR_EXPORT_SQL = """
SELECT coalesce(strftime(time_interval, '%Y-%m-%d %H:%M:%S'), '') AS time_interval,
  coalesce(region_name, '') AS region_name, coalesce(commodity_type, '') AS commodity_type,
  coalesce(resource_type, '') AS resource_type, coalesce(resource_name, '') AS resource_name,
  CASE WHEN isfinite(marginal_price) THEN marginal_price END AS marginal_price, is_battery,
  coalesce(source, '') AS source, coalesce(source_url, '') AS source_url, coalesce(ingested_at_utc, '') AS ingested_at_utc
FROM stored_prices
"""

CHECK_FEED_HEADERS_SQL = _HEADED_SQL + """,
named AS (SELECT file_id, list_transform(string_split(header, ','), lambda x: lower(x)) AS columns FROM headed)
SELECT file_id, columns,
  list_filter(['time_interval', 'region_name', 'commodity_type', 'resource_type', 'marginal_price', 'resource_name'],
              lambda r: NOT list_contains(columns, r)) AS missing,
  list_filter(columns, lambda c: NOT list_contains(['time_interval', 'region_name', 'commodity_type', 'resource_type',
              'marginal_price', 'resource_name'], c)) AS extras,
  len(list_filter(['time_interval', 'region_name', 'commodity_type', 'resource_type', 'marginal_price', 'resource_name'],
              lambda r: NOT list_contains(columns, r))) = 0 AS valid
FROM named
"""

DROP_BLANK_ROWS_SQL = f"""
SELECT DISTINCT book, tab_no, row_no FROM sheet_rows
WHERE coalesce({_strip("array_to_string(list_transform(cells, lambda c: coalesce(c, '')), '')")}, '') <> ''
"""

_KEPT_DAYS_SQL = _COVERAGE_SQL + """,
walk AS (
  SELECT day, files,
    sum(CASE WHEN files = 0 THEN 1 ELSE 0 END) OVER (ORDER BY day DESC ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS streak
  FROM coverage
),
kept AS (
  SELECT day FROM (
    SELECT *, max(CASE WHEN streak >= 10 THEN 1 ELSE 0 END) OVER (ORDER BY day DESC ROWS UNBOUNDED PRECEDING) AS cut FROM walk
  ) WHERE files > 0 AND cut = 0
)
"""

_WINDOW_LINES_SQL = (
    "WITH " + _KEPT_DAYS_SQL + ","
    + feed.CURRENT_LINES_SQL.replace("cur AS (", "cur_lines AS (", 1).replace("FROM cur c", "FROM cur_lines c")
    .replace("\nlines AS (", "\nall_lines AS (")
    + ", lines AS (SELECT * FROM all_lines WHERE file_date IN (SELECT day FROM kept))"
)

FETCH_WINDOW_SQL = _WINDOW_LINES_SQL + """
SELECT file_id, line_no, file_date, folder, time_interval, region_name, commodity_type, resource_type,
  marginal_price, resource_name, mkt_type
FROM lines
"""

INCREMENTAL_INGEST_SQL = _WINDOW_LINES_SQL + "," + clean.TYPED_LINES_SQL + "," + _STORED_KEYS_SQL + """
SELECT time_interval, region_name, commodity_type, resource_type, resource_name, marginal_price,
  is_battery, source, source_url, ingested_at_utc
FROM clean ANTI JOIN stored_keys USING (time_interval, resource_name, commodity_type)
"""

BACKFILL_WINDOW_SQL = _FEED_SQL + """
SELECT file_id, line_no, file_date, folder, time_interval, region_name, commodity_type, resource_type,
  marginal_price, resource_name, mkt_type
FROM lines WHERE file_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'
"""


# Plant reference in DuckDB: header cells normalised and mapped to canonical names; each
# canonical column is its first occurrence in the header (later repeats get suffixes).
def _normalize_sql(c: str) -> str:
    slug = f"regexp_replace(regexp_replace(lower({c}), '[^a-z0-9]+', '_', 'g'), '^_+|_+$', '', 'g')"
    return f"CASE WHEN {slug} = '' THEN 'col' ELSE {slug} END"


def _alias_sql(n: str) -> str:
    from .settings import REFERENCE_ALIASES

    arms = " ".join(
        f"WHEN {n} IN ({', '.join(repr(a) for a in aliases)}) THEN '{canonical}'"
        for canonical, aliases in REFERENCE_ALIASES.items()
    )
    return f"CASE {arms} ELSE {n} END"


_SIX = "['resource_name', 'plant_name', 'unit_generator', 'location', 'fuel', 'operator_owner']"

_REFERENCE_SQL = f"""
grid AS (
  SELECT DISTINCT book, tab_no, tab, row_no, list_transform(cells, lambda c: coalesce(c, '')) AS cells FROM sheet_rows
),
first_rows AS (
  SELECT * FROM grid QUALIFY row_number() OVER (PARTITION BY book, tab_no ORDER BY row_no) <= 10
),
canon AS (
  SELECT *, list_transform(cells, lambda c: {_alias_sql(_normalize_sql('c'))}) AS names FROM first_rows
),
scored AS (
  SELECT *, CAST(len(list_distinct(list_filter(names, lambda n: list_contains({_SIX}, n)))) AS INTEGER) AS score FROM canon
),
best_rows AS (
  SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY book, tab_no ORDER BY score DESC, row_no) = 1
),
best_tabs AS (
  SELECT * FROM best_rows QUALIFY row_number() OVER (PARTITION BY book ORDER BY score DESC, tab_no) = 1
),
ref_rows AS (
  SELECT g.row_no, g.cells, b.names
  FROM grid g JOIN best_tabs b ON g.book = b.book AND g.tab_no = b.tab_no AND g.row_no > b.row_no
  WHERE b.book = 'plant_reference'
    AND coalesce({_strip("array_to_string(g.cells, '')")}, '') <> ''
),
ref_fields AS (
  SELECT row_no,
    {', '.join(f"{_strip(f'coalesce(cells[list_position(names, {c!r})], {chr(39)}{chr(39)})')} AS {c}" for c in DIM_COLUMNS)}
  FROM ref_rows
),
ref_keyed AS (
  SELECT *, {_key('resource_name')} AS resource_key FROM ref_fields WHERE {_key('resource_name')} <> ''
),
dim AS (
  SELECT * FROM ref_keyed QUALIFY row_number() OVER (PARTITION BY resource_key ORDER BY row_no) = 1
)
"""

HEADER_SCORE_SQL = "WITH " + _REFERENCE_SQL + "SELECT book, tab_no, row_no, score FROM scored"

BEST_HEADER_ROW_SQL = "WITH " + _REFERENCE_SQL + """
SELECT book, tab_no, tab, row_no AS header_row_no, score FROM best_rows
"""

BEST_TAB_SQL = "WITH " + _REFERENCE_SQL + "SELECT book, tab_no, tab, score, score >= 4 AS ok FROM best_tabs"

LOAD_DIMENSION_SQL = "WITH " + _REFERENCE_SQL + f"""
SELECT resource_key, {', '.join(DIM_COLUMNS)} FROM dim
"""

DEDUP_DIMENSION_SQL = "WITH " + _REFERENCE_SQL + "SELECT resource_key, row_no FROM dim"

DIMENSION_CONFLICTS_SQL = "WITH " + _REFERENCE_SQL + """
SELECT resource_key, count(*) AS copies, min(row_no) AS kept_row_no,
  count(DISTINCT (plant_name, unit_generator, location, fuel, operator_owner)) > 1 AS differing
FROM ref_keyed GROUP BY resource_key HAVING count(*) >= 2
"""

_ENRICHED_SQL = "WITH " + _REFERENCE_SQL + f""",
enriched AS (
  SELECT p.*, d.plant_name, d.unit_generator, d.location, d.fuel, d.operator_owner
  FROM stored_prices p LEFT JOIN dim d ON {_key('p.resource_name')} = d.resource_key
),
published AS (
  SELECT p.time_interval, {_strip('p.resource_name')} AS resource_name, coalesce(d.plant_name, '') AS plant_name,
    p.marginal_price, coalesce(d.unit_generator, '') AS unit_generator, coalesce(d.fuel, '') AS fuel,
    p.commodity_type, coalesce(d.operator_owner, '') AS operator_owner, p.region_name,
    coalesce(d.location, '') AS location, p.ingested_at_utc, p.source, p.source_url
  FROM stored_prices p LEFT JOIN dim d ON {_key(_strip('p.resource_name'))} = d.resource_key
),
incomplete AS (
  SELECT * FROM published
  WHERE {' OR '.join(f"{_strip(c)} = ''" for c in ('plant_name', 'unit_generator', 'fuel', 'operator_owner', 'location'))}
)
"""

ENRICH_LEFT_JOIN_SQL = _ENRICHED_SQL + """
SELECT time_interval, region_name, commodity_type, resource_type, resource_name, marginal_price, is_battery,
  source, source_url, ingested_at_utc, plant_name, unit_generator, location, fuel, operator_owner
FROM enriched
"""

FILL_BLANK_ATTRIBUTES_SQL = _ENRICHED_SQL + """
SELECT time_interval, region_name, commodity_type, resource_type, resource_name, marginal_price, is_battery,
  source, source_url, ingested_at_utc, coalesce(plant_name, '') AS plant_name, coalesce(unit_generator, '') AS unit_generator,
  coalesce(location, '') AS location, coalesce(fuel, '') AS fuel, coalesce(operator_owner, '') AS operator_owner
FROM enriched
"""

PUBLISH_ENRICHED_SQL = _ENRICHED_SQL + "SELECT * FROM published"

INCOMPLETE_ROWS_SQL = _ENRICHED_SQL + "SELECT time_interval, resource_name, commodity_type FROM incomplete"

UNMATCHED_RESOURCES_SQL = _ENRICHED_SQL + "SELECT DISTINCT resource_name FROM incomplete"

UNMATCHED_TOP50_SQL = _ENRICHED_SQL + """
SELECT CAST(row_number() OVER (ORDER BY resource_name) AS INTEGER) AS rank, resource_name
FROM (SELECT DISTINCT resource_name FROM incomplete) ORDER BY resource_name LIMIT 50
"""

UNPRICED_RESOURCES_SQL = "WITH " + _REFERENCE_SQL + f"""
SELECT resource_key, resource_name FROM dim
WHERE resource_key NOT IN (SELECT {_key('resource_name')} FROM stored_prices)
"""

NORMALIZE_COLUMNS_SQL = "WITH " + _REFERENCE_SQL + f"""
SELECT book, tab_no, row_no, list_transform(cells, lambda c: {_normalize_sql('c')}) AS names FROM first_rows
"""

_LAYOUT_SQL = f"""
price_grid AS (
  SELECT DISTINCT book, tab_no, tab, row_no, list_transform(cells, lambda c: coalesce(c, '')) AS cells
  FROM sheet_rows WHERE book = 'price_store'
),
first_row AS (
  SELECT * FROM price_grid QUALIFY row_number() OVER (PARTITION BY book, tab_no ORDER BY row_no) = 1
),
layouts AS (
  SELECT book, tab_no, tab,
    CASE
      WHEN list_has_all(list_transform(cells, lambda c: {_normalize_sql('c')}),
                        ['time_interval', 'region_name', 'commodity_type', 'resource_name', 'marginal_price']) THEN 'HEADER'
      WHEN len(cells) = 10 THEN 'CLEAN'
      WHEN len(cells) = 13 AND lower({_strip('cells[11]')}) = 'mktop' AND starts_with(lower({_strip('cells[12]')}), 'http') THEN 'LEGACY'
      WHEN len(cells) = 13 THEN 'PUBLISHED'
      ELSE 'ERROR' END AS layout
  FROM first_row
)
"""

REPAIR_HEADER_SQL = "WITH " + _LAYOUT_SQL + "SELECT book, tab_no, tab, layout FROM layouts"

FIT_ROW_WIDTH_SQL = "WITH " + _LAYOUT_SQL + """
SELECT g.book, g.tab_no, g.row_no,
  list_resize(g.cells, CASE WHEN l.layout = 'CLEAN' THEN 10 ELSE 13 END, '') AS cells
FROM price_grid g JOIN layouts l USING (book, tab_no)
WHERE l.layout IN ('CLEAN', 'LEGACY', 'PUBLISHED')
"""

SPIKE_OVERLAPS_SQL = f"""
WITH spikes AS (SELECT DISTINCT region_name, resource_name, time_interval AS t FROM ({PRICE_SPIKES_SQL})),
opened AS (
  SELECT *, CASE WHEN t - lag(t) OVER (PARTITION BY region_name, resource_name ORDER BY t) <= INTERVAL 3 HOUR THEN 0 ELSE 1 END AS opens
  FROM spikes
),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY region_name, resource_name ORDER BY t) AS episode FROM opened),
episodes AS (
  SELECT region_name, resource_name, min(t) AS first_spike, max(t) AS last_spike
  FROM numbered GROUP BY region_name, resource_name, episode
)
SELECT a.region_name, a.resource_name AS resource_a, a.first_spike AS start_a, a.last_spike AS end_a,
  b.resource_name AS resource_b, b.first_spike AS start_b, b.last_spike AS end_b
FROM episodes a JOIN episodes b ON a.region_name = b.region_name AND a.resource_name < b.resource_name
  AND a.first_spike <= b.last_spike AND b.first_spike <= a.last_spike
"""

HOURLY_PRICE_SERIES_SQL = _CLEAN_SQL + """,
spans AS (SELECT resource_name, commodity_type, min(time_interval) AS first_time, max(time_interval) AS last_time FROM clean GROUP BY ALL),
hours AS (
  SELECT resource_name, commodity_type, unnest(generate_series(
    date_trunc('hour', first_time + INTERVAL 1 HOUR - INTERVAL 1 SECOND), last_time, INTERVAL 1 HOUR)) AS hour_start
  FROM spans
)
SELECT h.resource_name, h.commodity_type, h.hour_start, c.marginal_price, c.time_interval AS priced_at
FROM hours h ASOF JOIN clean c
  ON h.resource_name = c.resource_name AND h.commodity_type = c.commodity_type AND h.hour_start >= c.time_interval
"""

_TAB_HEADERS = {c: DISPLAY_NAMES.get(c, c) for c in PUBLISHED_COLUMNS} | {"notes": "notes"}

APPEND_TO_WORKBOOK_SQL = _CLEAN_SQL + f""",
tab_grid AS (SELECT DISTINCT row_no, cells FROM sheet_rows WHERE book = 'price_store' AND tab = 'data'),
header AS (SELECT cells AS names, row_no AS top FROM tab_grid ORDER BY row_no LIMIT 1),
old AS (
  SELECT {', '.join(f"coalesce(cells[list_position(names, '{shown}')], '') AS {name}" for name, shown in _TAB_HEADERS.items())}
  FROM tab_grid, header WHERE row_no > top
),
seen AS (
  SELECT {clean._parse_time_sql(_strip('time_interval'))} AS time_interval, {_strip('resource_name')} AS resource_name,
    {_strip('commodity_type')} AS commodity_type
  FROM old WHERE {_strip('resource_name')} <> '' AND {_strip('commodity_type')} <> ''
),
new AS (
  SELECT * FROM clean c WHERE NOT EXISTS (SELECT 1 FROM seen s WHERE s.time_interval = c.time_interval
    AND s.resource_name = c.resource_name AND s.commodity_type = {_strip('c.commodity_type')})
)
SELECT * REPLACE (CASE WHEN regexp_matches({_strip('marginal_price')}, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$')
    THEN TRY_CAST({_strip('marginal_price')} AS DOUBLE) END AS marginal_price)
FROM old
UNION ALL
SELECT strftime(time_interval, '%Y-%m-%d %H:%M:%S'), resource_name, '', marginal_price, '', '', commodity_type, '',
  coalesce(region_name, ''), '', ingested_at_utc, source, source_url, ''
FROM new
"""
