"""Each job against an independent DuckDB statement of what it returns."""

import pytest

from pricetide import jobs
from frames import diff, duck, duck_rows, spark_rows

CHECKED = [
    "clean_prices", "drop_invalid_rows", "quarantine_invalid_rows", "dedup_prices", "key_conflicts",
    "late_rows", "daily_price_stats", "hourly_price_profile", "battery_share", "resource_activity",
    "top_price_intervals", "price_spikes", "approx_distinct_resources", "add_provenance", "sort_clean",
    "new_rows_anti_join", "drop_blank_keys", "existing_keys", "latest_interval", "price_revisions",
    "admit_files", "day_spine", "day_coverage", "missing_streak_cutoff", "union_days", "header_drift",
    "lowercase_columns", "dual_clock", "parse_interval", "decode_codes", "title_case", "battery_flag",
    "strip_text", "resource_key", "format_timestamp", "sanitize_for_export", "check_feed_headers",
    "drop_blank_rows", "fetch_window", "backfill_window",
    "header_score", "best_header_row", "best_tab", "load_dimension", "dedup_dimension", "dimension_conflicts",
    "enrich_left_join", "fill_blank_attributes", "publish_enriched", "incomplete_rows", "unmatched_resources",
    "unmatched_top50", "unpriced_resources", "normalize_columns", "repair_header", "fit_row_width",
    "spike_overlaps", "hourly_price_series",
]


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_sql(spark, sf001, con, name):
    got = spark_rows(getattr(jobs, name)(spark, sf001))
    want = duck_rows(con, getattr(jobs, f"{name.upper()}_SQL"))
    assert got == want, diff(got, want)


def test_incremental_ingest_matches_sql(spark, sf001, con):
    got = spark_rows(jobs.incremental_ingest(spark, sf001))
    want = duck_rows(con, jobs.INCREMENTAL_INGEST_SQL)
    assert got == want, diff(got, want)


def test_repeat_ingest_appends_nothing(spark, sf001):
    from pricetide.plans import ingest

    t = jobs.Tables(spark, sf001)
    ws = jobs.Workspace(spark, t)
    first = ingest.incremental_ingest(spark, t.feed_files, t.feed_rows, ws.store, ws.metadata, jobs.RunSettings())
    assert first.counts["appended"] > 0
    again = ingest.incremental_ingest(spark, t.feed_files, t.feed_rows, ws.store, ws.metadata, jobs.RunSettings())
    assert again.counts["appended"] == 0
    assert again.appended.count() == 0
    assert ws.store.read().count() == t.stored_prices.count() + first.counts["appended"]
