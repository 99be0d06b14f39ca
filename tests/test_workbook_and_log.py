"""Appending to a workbook tab, and the log of replayed runs against running them one by one."""

from datetime import date, datetime

import pytest

from pricetide import jobs
from pricetide.plans import ingest, replay
from pricetide.settings import RunSettings
from pricetide.sinks.store import new_workspace
from pricetide.sinks import workbook
from pricetide.sinks.workbook import TabLayoutError, WorkbookTab

GRID = "book string, tab_no int, tab string, row_no long, cells array<string>"


def test_new_prices_take_the_tabs_layout(spark):
    """An invented tab with a short, a blank, a repeated and an unreadable row."""
    cells = [
        ["notes", "commodity_type", "time_interval", "resource_name", "Plant name", "marginal_price"],
        ["old", " Dispatchable ", "11/5/2025 12:05:00 AM", "R1 ", "Plant", "1"], ["short"], [""] * 6, ["old", "Dispatchable", "2025-11-05 00:05:00", "R1", "", "2"],
        ["bad", "Dispatchable", "soon", "R2", "", "3"],
    ]
    grid = spark.createDataFrame([("b", 0, "data", 3 * i, row) for i, row in enumerate(cells)] + [("b", 1, "keyless", 0, ["time_interval"])], GRID)
    at = datetime(2025, 11, 5, 0, 5)
    prices = spark.createDataFrame(
        [(at, "R1", "Dispatchable", 9.0, "Luzon"), (at, "r1", "Dispatchable", 0.5, "Luzon"), (at, "R2", "Dispatchable", 1e9, None)],
        "time_interval timestamp_ntz, resource_name string, commodity_type string, marginal_price double, region_name string",
    )
    tab = WorkbookTab(spark, new_workspace(spark), grid, "b", "data")
    assert tab.append_unseen(prices) == 2 and tab.append_unseen(prices) == 0
    found = [list(row)[1:] for row in tab.read().orderBy("row_no").collect()]
    old = [row + [""] * (6 - len(row)) for row in cells[1:]]
    assert found == old + [["", "Dispatchable", "2025-11-05 00:05:00", "R2", "", "1.0E9"], ["", "Dispatchable", "2025-11-05 00:05:00", "r1", "", "0.5"]]
    with pytest.raises(TabLayoutError, match="resource_name, commodity_type"):
        WorkbookTab(spark, new_workspace(spark), grid, "b", "keyless").append_unseen(prices)


def test_the_header_is_found_without_the_appended_rows(spark, monkeypatch):
    grid = spark.createDataFrame([("b", 0, "data", 2, ["x"]), ("b", 0, "data", 1, ["time_interval"])], GRID)
    monkeypatch.setattr(workbook, "try_read_parquet", None)
    assert WorkbookTab(spark, new_workspace(spark), grid, "b", "data").header() == ["time_interval"]


def test_the_log_equals_single_runs(spark, sf0001):
    tables, first, last = jobs.Tables(spark, sf0001), date(2025, 12, 1), date(2025, 12, 5)
    replayed, single = jobs.Workspace(spark, tables), jobs.Workspace(spark, tables)
    result = replay.replay_daily_runs(spark, tables.feed_files, tables.feed_rows, replayed.store, None, RunSettings(), first, last)
    log = replay.replay_run_log(spark, result, tables.feed_rows, tables.stored_prices, RunSettings(), first, last)
    runs = ingest.replay_daily_runs(spark, tables.feed_files, tables.feed_rows, single.store, None, RunSettings(), first, last)
    want = [tuple(run.counts[c] for c in ("fetched", "clean", "appended", "latest_stored_interval")) for run in runs]
    assert [tuple(row)[1:] for row in log.orderBy("run_day").collect()] == want and sum(w[2] for w in want) > 0


def test_the_log_lists_runs_without_files(spark, sf0001):
    tables, day = jobs.Tables(spark, sf0001), date(2020, 1, 1)
    result = replay.replay_daily_runs(spark, tables.feed_files, tables.feed_rows, jobs.Workspace(spark, tables).store, None, RunSettings(), day, day)
    (row,) = replay.replay_run_log(spark, result, tables.feed_rows, tables.stored_prices.limit(0), RunSettings(), day, day).collect()
    assert tuple(row) == (day, 0, 0, 0, None)


def test_the_log_does_not_parse_the_lines_again(spark, sf0001):
    tables, day = jobs.Tables(spark, sf0001), date(2025, 12, 1)
    run = jobs.Workspace(spark, tables)
    result = replay.replay_daily_runs(spark, tables.feed_files, tables.feed_rows, run.store, None, RunSettings(), day, day, keep_valid=True)
    numbers = tables.feed_rows.select("file_id", "line_no")
    (row,) = replay.replay_run_log(spark, result, numbers, tables.stored_prices, RunSettings(), day, day).collect()
    assert 0 < row.clean <= row.fetched
