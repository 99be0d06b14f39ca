"""Physical plans: built-in expressions only, pushed filters, pruned scans, bounded broadcasts."""

from __future__ import annotations

import re

from pricetide import jobs
from pricetide.operators import enrich, keys
from pricetide.plans.ingest import stored_near
from pricetide.sinks.store import PriceStore, new_workspace
from pricetide.sources import feed


def plan_of(df, capsys) -> str:
    capsys.readouterr()
    df.explain(mode="formatted")
    return capsys.readouterr().out


def test_cleaning_runs_without_python(spark, sf0001, capsys):
    plan = plan_of(jobs.clean_prices(spark, sf0001), capsys)
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas", plan)


def test_catalog_scan_pushes_the_run_time_cut(spark, sf0001, capsys):
    t = jobs.Tables(spark, sf0001)
    catalog = feed.admit_files(feed.current_files(t.feed_files, jobs.RunSettings().run_time), t.feed_rows)
    plan = plan_of(catalog, capsys)
    assert "LessThanOrEqual(landed_at" in plan
    assert re.search(r"ReadSchema: struct<file_id:bigint>", plan)


def test_feed_scan_reads_only_needed_columns(spark, sf0001, capsys):
    plan = plan_of(jobs.clean_prices(spark, sf0001), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    line_scans = [s for s in schemas if "marginal_price" in s]
    assert line_scans and all("landed_at" not in s and "header" not in s for s in line_scans)


def test_dimension_join_is_broadcast(spark, sf0001, capsys):
    t = jobs.Tables(spark, sf0001)
    dim = jobs.load_dimension(spark, sf0001)
    plan = plan_of(enrich.publish_enriched(t.stored_prices, dim), capsys)
    assert "BroadcastHashJoin" in plan and "LeftOuter" in plan


def test_stored_side_is_pruned_to_the_new_rows_time_range(spark, sf0001, capsys):
    t = jobs.Tables(spark, sf0001)
    new = jobs.clean_prices(spark, sf0001)
    plan = plan_of(keys.new_rows_anti_join(new, stored_near(PriceStore(spark, f"{new_workspace(spark)}/prices", snapshot=t.path("stored_prices")), new)), capsys)
    assert re.search(r"PushedFilters: \[[^\]]*GreaterThanOrEqual\(time_interval", plan)
    assert "LeftAnti" in plan


def test_window_picks_its_files_before_the_first_shuffle_of_lines(spark, sf0001):
    t = jobs.Tables(spark, sf0001)
    window = feed.fetch_window(spark, t.feed_files, t.feed_rows, jobs.RunSettings())
    plan = window.lines._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.splitlines() if "FileScan" in line and "marginal_price" in line)
    assert "GreaterThanOrEqual(file_id" in scan and "LessThanOrEqual(file_id" in scan
    above = plan[: plan.index(scan)]
    assert above.rindex("Join") > above.rindex("Exchange hashpartitioning")
