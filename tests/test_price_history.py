"""Price versions, coinciding spells, level shifts and hourly series against slower, plainer ways."""

import itertools
import random
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricetide import jobs
from pricetide.operators import analytics, levels, versions
from pricetide.operators.clean import clean_prices
from pricetide.plans.ingest import incremental_ingest
from pricetide.settings import PRICE_KEY, RunSettings
from pricetide.sources.feed import admitted_lines

NOON = datetime(2025, 11, 3, 12)


@pytest.fixture(scope="module")
def deliveries(spark):
    """Invented deliveries of three daily files: revised, emptied, too small, and sharing prices."""
    draw = random.Random(8)
    header = "TIME_INTERVAL,REGION_NAME,COMMODITY_TYPE,RESOURCE_TYPE,MARGINAL_PRICE,RESOURCE_NAME"
    files, lines = [], []
    for file_id in range(1, 19):
        day = draw.choice([1, 2, 3])
        landed = datetime(2025, 11, 5, tzinfo=timezone.utc) + timedelta(hours=draw.randint(0, 12))
        size = 100 if file_id % 7 == 0 else 5000
        files.append((file_id, f"MP_RESERVE_2025110{day}.csv", draw.choice(["north/", "south/"]), datetime(2025, 11, day).date(), size, header, landed))
        for line_no in range(1, 1 if file_id % 5 == 0 else draw.randint(2, 25)):
            minute = draw.choice([0, 5, 10, 15])
            row = (file_id, line_no, f"2025-11-01 00:{minute:02}:00", draw.choice(["CLUZ", "CVIS", None]), draw.choice(["Dr", "Ru"]), "GEN", draw.choice(["10", "20.5", "n/a"]), draw.choice(["R1", "R2", " "]), None)
            lines += [row] * draw.choice([1, 1, 2])
    return (
        spark.createDataFrame(files, "file_id long, file_name string, folder string, file_date date, byte_size long, header string, landed_at timestamp"),
        spark.createDataFrame(lines, "file_id long, line_no long, time_interval string, region_name string, commodity_type string, resource_type string, marginal_price string, resource_name string, mkt_type string"),
    )


def test_versions_repeat_every_past_run(spark, deliveries):
    files, lines = deliveries
    found = versions.price_versions(files, lines, RunSettings()).cache()
    columns = [*PRICE_KEY, "region_name", "marginal_price", "file_id"]
    for hour in (-1, *range(0, 13, 2), 100):
        at = datetime(2025, 11, 5, tzinfo=timezone.utc) + timedelta(hours=hour)
        settings = RunSettings(run_time=at)
        run = clean_prices(admitted_lines(files, lines, settings), settings, keep_arrival=True).select(*columns)
        assert sorted(map(str, versions.prices_known_at(found, at).select(*columns).collect())) == sorted(map(str, run.collect()))
    spans = {}
    for row in found.orderBy("known_from").collect():
        spans.setdefault(tuple(row[c] for c in PRICE_KEY), []).append(row)
    for a, b in itertools.chain.from_iterable(map(itertools.pairwise, spans.values())):
        assert a.known_to < b.known_from or a.known_to == b.known_from and a.file_id != b.file_id
    assert max(map(len, spans.values())) > 2


def test_levels_equal_the_best_of_all_splits():
    draw = np.random.default_rng(3)
    for _ in range(40):
        values = np.repeat(draw.normal(0, 3, 3), draw.integers(1, 4, 3)) + draw.normal(0, 0.4, 1)
        splits = [[0, *starts] for n in range(len(values)) for starts in itertools.combinations(range(1, len(values)), n)]
        spread = lambda starts: sum(((part - part.mean()) ** 2).sum() for part in np.split(values, starts[1:])) + levels.SHIFT_COST * (len(starts) - 1)
        assert np.isclose(spread(levels.level_starts(values)), min(map(spread, splits)))


def test_a_planted_shift_is_found_and_flat_series_have_none(spark):
    rows = []
    for day in range(40):
        for name, price in (("Luzon", 100.0 if day < 25 else 900.0), ("Visayas", 100.0 + day % 3), ("Elsewhere", 10.0 ** (day // 20))):
            rows += [(NOON + timedelta(days=day, minutes=m), name, "Dispatchable", p) for m, p in enumerate([price, price, -5.0 if day == 7 else price])]
    rows += [(NOON + timedelta(days=60), "Visayas", "Dispatchable", 0.0)]
    frame = spark.createDataFrame(rows, "time_interval timestamp_ntz, region_name string, commodity_type string, marginal_price double")
    (shift,) = levels.price_level_shifts(frame).collect()
    assert (shift.region_name, shift.shift_day) == ("Luzon", (NOON + timedelta(days=25)).date())
    assert np.allclose([shift.level_before, shift.level_after], [100, 900])


def test_hourly_series(spark):
    draw = random.Random(2)
    rows = {(name, NOON + timedelta(minutes=5 * draw.choice([0, 3, 12, 13, 24, 200, 360]))): float(draw.randint(-5, 9)) for name in "abc" for _ in range(6)}
    rows |= {("short", NOON + timedelta(minutes=5)): 1.0, ("short", NOON + timedelta(minutes=50)): 2.0}
    want = set()
    for name in {name for name, _ in rows}:
        times = sorted(time for owner, time in rows if owner == name)
        hour = NOON
        while hour <= times[-1]:
            if hour >= times[0]:
                last = max(time for time in times if time <= hour)
                want.add((name, "Dr", hour, rows[name, last], last))
            hour += timedelta(hours=1)
    frame = spark.createDataFrame([(n, "Dr", t, p) for (n, t), p in rows.items()], "resource_name string, commodity_type string, time_interval timestamp_ntz, marginal_price double")
    found = [tuple(row) for row in analytics.hourly_series(frame).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_a_line_of_an_early_year_is_ingested(spark, sf0001):
    tables = jobs.Tables(spark, sf0001)
    space = jobs.Workspace(spark, tables)
    early = F.when(F.col("line_no") == 1, "0025-11-05 00:05:00").otherwise(F.col("time_interval"))
    result = incremental_ingest(spark, tables.feed_files, tables.feed_rows.withColumn("time_interval", early), space.store, None, RunSettings())
    assert result.appended.where(F.year("time_interval") == 25).count() > 0
