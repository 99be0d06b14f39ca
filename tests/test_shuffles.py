"""How much work the cleaning, reports and export leave to one task, read from plans and written files."""

from datetime import date, datetime

from pyspark.sql import functions as F

from pricetide.functions import ordering
from pricetide.operators import analytics, clean, keys
from pricetide.plans import publish
from pricetide.settings import PUBLISHED_COLUMNS, RunSettings
from pricetide.sinks.store import PriceStore, new_workspace


def lines(spark):
    """Invented feed lines: one landed twice, one late, one with an unreadable price."""
    row = (1, 1, date(2025, 11, 2), "north/", "2025-11-02 00:05:00", "CLUZ", "Dr", "GEN", "10", "R1")
    late = (1, 2, date(2025, 11, 2), "north/", "11/1/2025 12:05:00 AM", "CLUZ", "Dr", "GEN", "12", "R1")
    bad = (1, 3, date(2025, 11, 2), "north/", "2025-11-02 00:05:00", "CLUZ", "Dr", "GEN", "n/a", "R1")
    again = (2, 1, date(2025, 11, 2), "south/", "2025-11-01 00:05:00", "CVIS", "Dr", "GEN", "12", " R1")
    return spark.createDataFrame([row, row, late, bad, again], (
        "file_id long, line_no long, file_date date, folder string, time_interval string, region_name string, "
        "commodity_type string, resource_type string, marginal_price string, resource_name string"
    )).repartition(2)


def plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_lines_are_sorted_only_after_the_shuffle_by_key(spark, capsys):
    shown = plan(clean.clean_prices(lines(spark), RunSettings()), capsys)
    above, below = shown.split("Exchange hashpartitioning", 1)
    assert "Sort [" in above and "Sort [" not in below


def test_a_longer_history_is_dealt_to_more_tasks(spark, capsys, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    few, many = (clean.clean_prices(lines(spark), RunSettings(), expected=n) for n in (50, 171))
    assert ", 8), REPARTITION_BY_COL" in plan(few, capsys)
    assert ", 18), REPARTITION_BY_NUM" in plan(many, capsys)
    assert sorted(few.collect()) == sorted(many.collect())


def test_revisions_compare_prices_before_dropping_repeats(spark, capsys):
    at = datetime(2025, 11, 1, 0, 5)
    schema = "time_interval timestamp_ntz, resource_name string, commodity_type string, marginal_price double"
    stored = spark.createDataFrame([(at, " R1", "Dispatchable", p) for p in (1.0, 1.0, 2.0, 3.0)], schema)
    found = keys.price_revisions(spark.createDataFrame([(at, "R1", "Dispatchable", 3.0)], schema), stored)
    assert "HashAggregate" not in plan(found, capsys).split("Join", 1)[1]
    assert sorted(tuple(r)[3:] for r in found.collect()) == [(1.0, 3.0), (2.0, 3.0)]


def test_prices_meet_their_medians_without_a_shuffle(spark, capsys):
    prices = [(datetime(2025, 11, 1, 0, 5), f"R{price:.0f}", "Dispatchable", "CLUZ", price) for price in (1.0, 2.0, 9.0)]
    schema = "time_interval timestamp_ntz, resource_name string, commodity_type string, region_name string, marginal_price double"
    spikes = analytics.price_spikes(spark.createDataFrame(prices, schema))
    assert "Exchange hashpartitioning" not in plan(spikes, capsys)
    assert [(r.resource_name, r.day_median, r.ratio) for r in spikes.collect()] == [("R9", 2.0, 4.5)]


def test_times_are_not_split_once_for_every_field(spark, capsys):
    assert "split(" not in plan(clean.typed_lines(lines(spark)).select("time_interval"), capsys)


def test_reports_parse_each_field_once(spark, capsys):
    typed = clean.typed_lines(lines(spark))
    for report in (clean.late_rows(typed), clean.quarantine_invalid_rows(typed)):
        assert not [step for step in plan(report, capsys).splitlines() if "Filter" in step and "RLIKE" in step]
    assert {r.line_no for r in clean.late_rows(typed).collect()} == {1, 2}
    assert [(r.line_no, r.reason) for r in clean.quarantine_invalid_rows(typed).collect()] == [(3, "bad_price")]


def test_conflicts_count_a_line_that_landed_twice_once(spark, capsys):
    found = clean.key_conflicts(clean.drop_invalid_rows(clean.typed_lines(lines(spark))))
    assert [tuple(r) for r in found.collect()] == [(datetime(2025, 11, 1, 0, 5), "R1", "Dispatchable", 2, 1, 2)]


def test_large_exports_are_split_into_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(publish, "EXPORT_ROWS_PER_FILE", 2)
    rows = spark.range(5).coalesce(1).select(*(F.concat(F.lit("a\n"), F.col("id").cast("string")).alias(c) for c in PUBLISHED_COLUMNS))
    assert publish.export_csv(rows, str(tmp_path / "export"))
    assert len(list((tmp_path / "export").glob("part-*.csv"))) == 3
    assert {r.resource_name for r in publish.read_export(spark, str(tmp_path / "export")).collect()} == {f"a\n{i}" for i in range(5)}


def test_a_long_backfill_is_compared_and_stored_by_more_tasks(spark, capsys, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 10)
    cleaned = clean.clean_prices(lines(spark), RunSettings())
    new = keys.new_rows_anti_join(cleaned, cleaned.limit(0), 171)
    assert ", 18), REPARTITION_BY_NUM" in plan(new, capsys)
    many = cleaned.limit(1).drop("time_interval").crossJoin(spark.range(171).select(F.timestamp_add("MINUTE", "id", F.lit(datetime(2025, 11, 1)).cast("timestamp_ntz")).alias("time_interval")))
    store = PriceStore(spark, new_workspace(spark))
    assert store.append(many, "backfill", 171) == 171
    assert store.read_batches().select(F.input_file_name()).distinct().count() > 8
