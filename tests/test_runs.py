"""Whole runs: what they refuse, report, prune and leave behind."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pricetide import jobs
from pricetide.functions.time import parse_interval
from pricetide.operators import analytics, forecast
from pricetide.plans import ingest, replay
from pricetide.settings import RunSettings
from pricetide.sinks.store import VersionedTable


@pytest.fixture
def run(spark, sf0001):
    tables = jobs.Tables(spark, sf0001)
    return tables, jobs.Workspace(spark, tables)


def test_a_renamed_price_column_stops_the_run_unchanged(spark, run):
    tables, space = run
    files = tables.feed_files.withColumn("header", F.regexp_replace("header", "(?i)marginal_price", "clearing_price"))
    prices, metadata = space.store.read().count(), space.metadata.read().collect()
    with pytest.raises(ingest.MissingColumnsError, match="marginal_price"):
        ingest.incremental_ingest(spark, files, tables.feed_rows, space.store, space.metadata, RunSettings())
    assert space.store.read().count() == prices and space.metadata.read().collect() == metadata


def test_reports_after_ingest_replay_and_ingest(spark, run):
    tables, space = run
    latest = lambda: space.store.read().agg(F.max("time_interval").alias("t")).first().t
    before = latest()
    log = VersionedTable(spark, f"{space.root}/replays")
    replayed = replay.replay_daily_runs(spark, tables.feed_files, tables.feed_rows, space.store, space.metadata, RunSettings(), date(2025, 12, 1), date(2025, 12, 9), log)
    assert latest() > before
    listed = log.read().orderBy("batch").collect()
    assert [r.last_updated_utc[:10] for r in listed] == [f"2025-12-0{d}" for d in range(1, 10)]
    assert sum(r.appended for r in listed) == replayed.appended.count() > 0
    between = latest()
    first = ingest.incremental_ingest(spark, tables.feed_files, tables.feed_rows, space.store, space.metadata, RunSettings())
    assert first.counts["latest_stored_interval"] == between and first.counts["appended"] > 0
    again = ingest.incremental_ingest(spark, tables.feed_files, tables.feed_rows, space.store, space.metadata, RunSettings())
    assert again.counts["latest_stored_interval"] == latest() and again.counts["appended"] == 0
    plan = space.store.read(between=(datetime(2025, 12, 3), datetime(2025, 12, 4)))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(interval_date" in plan


@pytest.mark.parametrize("text", ["2025-11-05 00:05:60", "11/5/2025 12:05:60 AM"])
def test_second_sixty_is_unreadable(spark, text):
    assert spark.range(1).select(parse_interval(F.lit(text)).alias("t")).first().t is None


def test_price_gaps(spark):
    times = ["2025-11-05 23:50:00", "2025-11-05 23:54:59", "2025-11-06 00:05:00", "2025-11-06 00:10:00", "2025-11-06 00:20:00"]
    rows = spark.createDataFrame([("A", "Dr", t) for t in times] + [("B", "Dr", times[0])], "resource_name string, commodity_type string, t string")
    gaps = analytics.price_gaps(rows.withColumn("time_interval", F.col("t").cast("timestamp_ntz"))).orderBy("gap_start").collect()
    assert [(str(g.gap_start), str(g.gap_end), g.missing) for g in gaps] == [("2025-11-05 23:55:00", "2025-11-06 00:00:00", 2), ("2025-11-06 00:15:00", "2025-11-06 00:15:00", 1)]


def test_a_planted_price_is_an_anomaly(spark):
    columns = "time_interval string, resource_name string, commodity_type string, region_name string, marginal_price double"
    train = spark.createDataFrame([("t", "A", "Dr", "Luzon", float(p)) for p in [10, 10, 11, 12, 13, 14, 14]], columns)
    new = spark.createDataFrame([("t", "A", "Dr", "Luzon", 12.5), ("u", "A", "Dr", "Luzon", 500.0), ("v", "B", "Dr", "Luzon", 500.0)], columns)
    model = forecast.fit_anomaly_model(train)
    assert model.first().expected_price == 12 and model.first().train_rows == 7
    assert {r.time_interval: r.is_anomaly for r in forecast.score_anomalies(model, new).collect()} == {"t": False, "u": True, "v": False}
