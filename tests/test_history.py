"""Corrections, late files, restored tabs, time formats and the drill-down, on hand-worked rows."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from pricetide import jobs
from pricetide.functions.time import parse_interval, parse_pattern
from pricetide.operators import analytics, clean, history
from pricetide.settings import REPORTED_TIME_FORMATS, RunSettings
from pricetide.sinks.store import CLEAN_SCHEMA

T = datetime(2025, 11, 5, 0, 5)


def price_row(name, price, ingested="2025-11-06 23:00:00", time=T, commodity="Dr"):
    return (time, "Luzon", commodity, "Gen", name, price, False, "s", "u", ingested)


def test_corrections_keep_one_row_per_key(spark):
    stored = spark.createDataFrame([price_row(" A_BAT ", 1.0), price_row("A_BAT", 2.0, "2025-11-07 23:00:00"), price_row("B", 5.0), price_row(" ", 7.0), price_row("C", 3.0)], CLEAN_SCHEMA)
    feed = spark.createDataFrame([price_row("A_BAT", 4.0), price_row("B", 5.0), price_row("D", 9.0)], CLEAN_SCHEMA)
    once = history.correct_prices(stored, feed, "2026-01-05 23:00:00")
    rows = {r.resource_name: (r.marginal_price, r.old_price, r.ingested_at_utc[:10], r.is_battery) for r in once.collect()}
    assert rows == {"A_BAT": (4.0, 1.0, "2026-01-05", True), "B": (5.0, 5.0, "2025-11-06", False), "C": (3.0, 3.0, "2025-11-06", False)}
    assert not history.correct_prices(once, feed, "later").where("changed").count()


def test_late_files_count_what_was_stored_before(spark):
    header = "TIME_INTERVAL,REGION_NAME,COMMODITY_TYPE,RESOURCE_TYPE,MARGINAL_PRICE,RESOURCE_NAME"
    files = spark.createDataFrame(
        [(1, "f1", "a", date(2025, 11, 5), 999, header, "2025-11-08 01:00:00"), (2, "f2", "a", date(2025, 11, 5), 300, header, "2025-11-08 01:00:00")],
        "file_id long, file_name string, folder string, file_date date, byte_size long, header string, landed string",
    ).withColumn("landed_at", F.to_timestamp(F.concat("landed", F.lit("+00:00"))))
    line = lambda f, n, name, price="1": (f, n, "2025-11-05 00:05:00", "CLUZ", "Dr", "Gen", price, name, None)
    rows = spark.createDataFrame(
        [line(1, 1, "A"), line(1, 1, "A"), line(1, 2, "A"), line(1, 3, "B"), line(1, 4, "B"), line(1, 5, "C"), line(1, 6, "D", "junk"), line(2, 1, "A")],
        "file_id long, line_no long, time_interval string, region_name string, commodity_type string, resource_type string, marginal_price string, resource_name string, mkt_type string",
    )
    stored = spark.createDataFrame([price_row("A", 9.0, "2025-11-07 23:59:59", commodity="Dispatchable"), price_row("B", 9.0, "2025-11-08 00:00:00", commodity="Dispatchable"), price_row("C", 9.0, "soon", commodity="Dispatchable")], CLEAN_SCHEMA)
    found = history.late_files(files, rows, stored, RunSettings()).orderBy("file_id").collect()
    assert [(r.valid_lines, r.already_appended, r.new_keys) for r in found] == [(5, 2, 2), (0, 0, 0)]


@pytest.mark.parametrize(("text", "used"), [
    (" 2025-11-05 7:05:00 ", "yyyy-MM-dd H:mm:ss"), ("11/5/2025 12:05:00 am", "M/d/yyyy h:mm:ss a"), ("11/5/2025 13:05:00", "M/d/yyyy H:mm:ss"),
    ("11/5/2025 13:05", "M/d/yyyy H:mm"), ("11/5/2025", "M/d/yyyy"), ("13/5/2025", "unreadable"), ("11/5/2025 13:05:00 PM", "unreadable"), ("", "unreadable"), (None, "unreadable"),
])
def test_time_formats(spark, text, used):
    lines = spark.createDataFrame([(1, 1, date(2025, 11, 5), text), (1, 1, date(2025, 11, 5), text), (1, 2, date(2025, 11, 5), text)], "file_id long, line_no long, file_date date, time_interval string")
    assert [(r.format, r.lines) for r in clean.time_formats_used(lines, REPORTED_TIME_FORMATS).collect()] == [(used, 2)]


def test_cleaning_reads_extra_formats(spark):
    text = F.lit("5.11.2025 00:05")
    row = spark.range(1).select(parse_interval(text).alias("plain"), parse_interval(text, ("d.M.yyyy HH:mm",)).alias("extra")).first()
    assert row.plain is None and row.extra == T
    with pytest.raises(ValueError, match="needs y, M and d"):
        parse_pattern(text, "HH:mm")


def test_drilldown_levels_add_up(spark):
    columns = "time_interval timestamp_ntz, commodity_type string, fuel string, operator_owner string, plant_name string, resource_name string, marginal_price double"
    rows = [(T, "Dr", "Coal", "X", "P1", "a 1", 2.0), (T, "Dr", "Coal", "X", "P1", "A1", 4.0), (T, "Dr", "Coal", "Y", "P2", "B", float("nan")), (T, "Dr", "", "", "", "C", float("inf"))]
    found = analytics.plant_price_drilldown(spark.createDataFrame(rows, columns)).collect()
    by_group = {(r.level, r.fuel, r.operator_owner, r.plant_name): (r["rows"], r.resources, r.mean_price, r.max_price) for r in found}
    assert {r.month for r in found} == {date(2025, 11, 1)}
    assert by_group[0, None, None, None] == (4, 3, 3.0, 4.0) and by_group[1, "Coal", None, None] == (3, 2, 3.0, 4.0)
    assert by_group[2, "Coal", "Y", None] == (1, 1, None, None) and by_group[3, "", "", ""] == (1, 1, None, None)
    assert all(sum(v[0] for k, v in by_group.items() if k[0] == level) == 4 for level in range(4))


def test_restored_tabs_share_one_table(spark):
    clean_cells = ["2025-11-05 00:05:00", "Luzon", "Dr", "Gen", " A_BAT ", "1.5", "false", "MKTOP", "", "x"]
    header = ["Time interval", "Region name", "Commodity type", "Resource name", "Marginal price"]
    grid = [(1, "one", 1, clean_cells), (1, "one", 2, ["junk", *clean_cells[1:]]), (2, "two", 1, header), (2, "two", 2, ["11/5/2025 12:05:00 AM", "", "Dr", "A_BAT", "9"]), (2, "two", 3, ["11/5/2025 12:05:00 AM", "", "Dr", "B", "9"])]
    sheet = spark.createDataFrame([("price_store", *r) for r in grid], "book string, tab_no int, tab string, row_no long, cells array<string>")
    rows = {r.resource_name: r for r in history.restored_prices(sheet, [(1, "one"), (2, "two")], RunSettings()).collect()}
    assert set(rows) == {"A_BAT", "B"} and rows["A_BAT"].marginal_price == 1.5 and rows["A_BAT"].is_battery and rows["A_BAT"].source_url is None
    assert rows["B"].time_interval == T and rows["B"].region_name is None


@pytest.mark.parametrize("job", [jobs.correct_price_history, jobs.restore_price_table])
def test_rebuilt_tables_hold_each_key_once(spark, sf0001, job):
    table = job(spark, sf0001)
    assert table.columns == CLEAN_SCHEMA.names
    assert table.count() == table.select("time_interval", "resource_name", "commodity_type").distinct().count() > 0
