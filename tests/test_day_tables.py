"""Day summaries and day-wise publishing: what they store, rewrite and return."""

import math
from datetime import date

import pytest
from pyspark.sql import functions as F

from pricetide import jobs
from pricetide.operators.enrich import publish_enriched
from pricetide.operators.reference import load_dimension
from pricetide.plans.publish_changes import Publication, publish_changes
from pricetide.plans.summaries import day_summaries, renew_summaries, trailing_summary
from pricetide.settings import RunSettings
from pricetide.sinks.days import DayTable
from pricetide.sinks.store import new_workspace


@pytest.fixture(scope="module")
def prices(spark, sf001):
    return jobs.clean_prices(spark, sf001).cache()


def test_trailing_figures_stay_within_their_error(spark, prices):
    rows = [(r.region_name, r.commodity_type, r.time_interval.date(), r.resource_name, r.marginal_price) for r in prices.where("region_name is not null").collect()]
    groups = {}
    for region, commodity, day, name, price in rows:
        groups.setdefault((region, commodity), {}).setdefault(day, []).append((name, price))
    found, errors = {tuple(r[:3]): r for r in trailing_summary(day_summaries(prices)).collect()}, []
    assert set(found) == {(*group, day) for group, days in groups.items() for day in days}
    for (region, commodity, day), row in found.items():
        window = [line for d, lines in groups[region, commodity].items() if 0 <= (day - d).days < 30 for line in lines]
        names, values = len({name for name, _ in window}), sorted(price for _, price in window)
        assert row.rows == len(window) and abs(row.resources - names) <= max(1, 0.1 * names)
        errors.append((row.resources - names) / names)
        for q, value in ((0.5, row.p50), (0.95, row.p95)):
            ranks = [i for i, v in enumerate(values, 1) if v == value]
            assert ranks and min(abs(r - q * len(values)) for r in ranks) <= 0.02 * len(values) + 1
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) <= 0.05


def test_only_given_days_are_summed_up_again(spark, prices):
    table = DayTable(spark, new_workspace(spark))
    renew_summaries(table, prices)
    before, late = table.days(), date(2025, 12, 3)
    more = prices.unionByName(prices.where(F.to_date("time_interval") == late))
    renew_summaries(table, more, [late])
    after = table.days()
    assert {day for day in before if before[day] != after[day]} == {late} and set(before) == set(after)
    total = lambda day: table.read().where(F.col("day") == day).agg(F.sum("rows")).first()[0]
    assert total(late) == more.where((F.to_date("time_interval") == late) & F.col("region_name").isNotNull()).count()


def test_a_failed_replacement_leaves_the_old_days(spark):
    table = DayTable(spark, new_workspace(spark))
    day = date(2025, 12, 1)
    rows = spark.createDataFrame([(day, 1), (None, 2)], "day date, n int")
    table.replace(rows, {day: 5, None: None})
    with pytest.raises(Exception, match="broken"):
        table.replace(rows.withColumn("n", F.raise_error(F.lit("broken")).cast("int")), {day: 6})
    with pytest.raises(ValueError, match="not among"):
        table.replace(rows, {day: 6})
    assert sorted(table.read().collect(), key=lambda r: r.n) == [(1, day), (2, None)] and table.days()[day].mark == 5
    table.replace(rows.limit(0), {day: None})
    assert [r.n for r in table.read().collect()] == [2]


def test_updates_equal_a_full_publish(spark, sf0001):
    tables = jobs.Tables(spark, sf0001)
    stored, dim = tables.stored_prices.select(*jobs.CLEAN_COLUMNS), load_dimension(tables.sheet_rows, RunSettings()).cache()
    publication = Publication(spark, new_workspace(spark))
    texts = lambda df: sorted(map(str, df.collect()))

    def update(prices, reference):
        report = {r.day: (r.rows, r.rewritten) for r in publish_changes(publication, prices, reference).collect()}
        published = publish_enriched(prices, reference)
        assert texts(publication.read().select(*published.columns)) == texts(published)
        assert sum(rows for rows, _ in report.values()) == prices.count()
        return {day for day, (_, rewritten) in report.items() if rewritten}

    days = lambda df: {r[0] for r in df.select(F.to_date("time_interval")).distinct().collect()}
    assert update(stored, dim) == days(stored)
    assert update(stored, dim) == set()
    more = stored.unionByName(stored.where(F.to_date("time_interval") == "2025-11-03")).unionByName(stored.limit(1).withColumn("time_interval", F.lit(None).cast("timestamp_ntz")))
    assert update(more, dim) == {date(2025, 11, 3), None}
    corrected = more.withColumn("marginal_price", F.when(F.to_date("time_interval") == "2025-11-04", 1.5).otherwise(F.col("marginal_price")))
    assert update(corrected, dim) == {date(2025, 11, 4)}
    matched = corrected.withColumn("resource_key", F.upper(F.trim("resource_name"))).join(dim.where("plant_name != ''").select("resource_key"), "resource_key")
    key = matched.groupBy("resource_key").count().orderBy("count", "resource_key").first().resource_key
    edited = dim.withColumn("fuel", F.when(F.col("resource_key") == key, "Wind and sun").otherwise(F.col("fuel")))
    own_days = days(matched.where(F.col("resource_key") == key))
    assert own_days <= update(corrected, edited) < days(corrected)
    assert own_days <= update(corrected, edited.where(F.col("resource_key") != key)) < days(corrected)
