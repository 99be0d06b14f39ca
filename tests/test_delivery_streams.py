"""The streams over delivered files: any batching, late lines, restarts and repeated batches."""

import random
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from pricetide.settings import RunSettings
from pricetide.sinks.store import new_workspace
from pricetide.streaming import board, spells
from pricetide.streaming.deliveries import CATALOG_SCHEMA, BatchTables

HEADER = "time_interval,region_name,commodity_type,resource_type,marginal_price,resource_name"
LINES = "file_id long, line_no long, time_interval string, region_name string, commodity_type string, resource_type string, marginal_price string, resource_name string, mkt_type string"


@pytest.fixture(scope="module")
def feed():
    """Invented deliveries of thirty market days, some late, repeated, too small or without a price column."""
    draw = random.Random(12)
    files, lines = [], []
    for file_id in range(1, 41):
        day = date(2025, 11, 1) + timedelta(days=max(0, file_id * 3 // 4 - draw.choice([0, 0, 0, 4, 9])))
        landed = datetime(2025, 11, 2, tzinfo=timezone.utc) + timedelta(hours=18 * file_id // 2 * 2)
        header = HEADER if file_id % 13 else HEADER.replace("marginal_price", "price")
        files.append((file_id, f"MP_RESERVE_{day:%Y%m%d}.csv", "", day, 100 if file_id % 11 == 0 else 999, header, landed))
        for line_no in range(1, 30):
            time = datetime(day.year, day.month, day.day) + timedelta(hours=draw.choice([0, 1, 3, 9, 12, 18, 20, 23, -30, -170, -200]))
            row = (file_id, line_no, str(time), draw.choice(["CLUZ", "CVIS", None]), draw.choice(["Dr", "Ru"]), "GEN", draw.choice(["10", "2999.9", "3000", "4000", "9000", "x"]), draw.choice(["A", "a", " A", "B"]), None)
            lines += [row] * draw.choice([1, 1, 2])
    return files, lines


def cleaned(lines, file_id):
    """A file's valid lines as (time, region, commodity, price, name, line_no), the smallest region first."""
    names = {"CLUZ": "Luzon", "CVIS": "Visayas", None: None}
    codes = {"Dr": "Dispatchable", "Ru": "Regulating Up"}
    rows = {(datetime.fromisoformat(r[2]), names[r[3]], codes[r[4]], float(r[6]), r[7].strip(), r[1]) for r in lines if r[0] == file_id and r[6] != "x"}
    return sorted(rows, key=lambda r: (r[1] is None, r[1] or "", r[5]))


def usable(files):
    return [f for f in sorted(files, key=lambda f: (f[6], f[0])) if f[4] > 300 and "marginal_price" in f[5]]


def expected_board(files, lines):
    table = {}
    for file in usable(files):
        own = {}
        for time, region, commodity, price, name, _ in cleaned(lines, file[0]):
            own.setdefault((name, commodity, time), (region, price))
        for (name, commodity, time), (region, price) in own.items():
            if (name, commodity) not in table or time >= table[name, commodity][0]:
                table[name, commodity] = time, region, price, file[0]
    return {(*key, *row) for key, row in table.items()}


def expected_spells(files, lines):
    high, newest, good = {}, date.min, {f[0] for f in usable(files)}
    for file in sorted(files, key=lambda f: (f[6], f[0])):
        newest = max(newest, file[3])
        for time, _, _, price, name, _ in cleaned(lines, file[0]) if file[0] in good else []:
            if price >= 3000 and time.date() >= newest - timedelta(days=7):
                high.setdefault(name, {}).setdefault(time, []).append(price)
    out = set()
    for name, prices in high.items():
        spell = []
        for time in [*sorted(prices), datetime.max]:
            if spell and time - spell[-1] > timedelta(hours=6):
                out.add((name, spell[0], spell[-1], len(spell), max(max(prices[t]) for t in spell)))
                spell = []
            spell.append(time)
    return out


def append(spark, root, files):
    """Add deliveries to the catalog, in landing order."""
    spark.createDataFrame(files, CATALOG_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/catalog")


@pytest.mark.parametrize("kind", ["board", "spells"])
def test_batches_restarts_and_repeats_end_the_same(spark, feed, kind, monkeypatch):
    files, lines = feed
    rows = spark.createDataFrame(lines, LINES).cache()
    start, read = {"board": (board.start_board_stream, board.read_board), "spells": (spells.start_spell_stream, spells.read_spells)}[kind]
    expected = {"board": expected_board, "spells": expected_spells}[kind]
    root = new_workspace(spark)
    tables = BatchTables(spark, f"{root}/tables")
    assert read(tables) is None
    ordered = sorted(files, key=lambda f: (f[6], f[0]))
    run = lambda: start(spark, f"{root}/catalog", rows, tables, f"{root}/checkpoint", RunSettings()).awaitTermination()
    for part in (ordered[:1], ordered[1:16]):
        append(spark, root, part)
    run()
    assert {tuple(r) for r in read(tables).collect()} == expected(ordered[:16], lines)

    append(spark, root, ordered[16:30])
    commit = BatchTables.commit

    def commit_and_fail(self, *args, **kwargs):
        commit(self, *args, **kwargs)
        raise RuntimeError("stopped after writing")

    monkeypatch.setattr(BatchTables, "commit", commit_and_fail)
    with pytest.raises(Exception, match="stopped after writing"):
        run()
    monkeypatch.setattr(BatchTables, "commit", commit)
    append(spark, root, ordered[30:])
    run()
    found = [tuple(r) for r in read(tables).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(files, lines)
    assert tables.last().batch == 3
    if kind == "spells":
        newest = max(f[3] for f in files)
        state = tables.latest("state").where(F.col("last_interval") < F.lit(newest - timedelta(days=8)).cast("timestamp_ntz"))
        assert state.count() == 0 and tables.every("ended").count() > 0
