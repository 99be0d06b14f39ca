"""Golden cases on small hand-built tables. All names, codes and prices are made up for the tests."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from pricetide.functions.export import sanitize_for_export
from pricetide.operators import clean, enrich, keys, price_grid, reference
from pricetide.settings import RunSettings
from pricetide.sinks.metadata import upsert_metadata
from pricetide.sinks.store import PriceStore, new_workspace
from pricetide.sources import feed

UTC = timezone.utc
FILES_SCHEMA = "file_id BIGINT, file_name STRING, folder STRING, file_date DATE, byte_size BIGINT, header STRING, landed_at TIMESTAMP"
ROWS_SCHEMA = ("file_id BIGINT, line_no BIGINT, time_interval STRING, region_name STRING, commodity_type STRING, "
               "resource_type STRING, marginal_price STRING, resource_name STRING, mkt_type STRING")
HEADER = "TIME_INTERVAL,REGION_NAME,COMMODITY_TYPE,RESOURCE_TYPE,MARGINAL_PRICE,RESOURCE_NAME"
RUN = RunSettings(run_time=datetime(2026, 1, 5, 23, 0, tzinfo=UTC), end_day=date(2026, 1, 5))

# Eleven made-up feed lines of one day covering ties, nulls, unknown codes and junk.
G1 = [
    ("2026-01-05 00:05:00", "CVIS", "Ru", "GEN", "10.0", "ALPHA_G01"),
    ("2026-01-05 00:05:00", "CLUZ", "Ru", "GEN", "20.0", "ALPHA_G01"),
    ("2026-01-05 00:05:00", "CLUZ", "Ru", "GEN", "30.0", "ALPHA_G01"),
    ("2026-01-05 00:05:00", "CLUZ", "Fr", "bess_unit", None, "BETA_bat"),
    ("2026-01-05 00:05:00", "CMIN", "Fr", "bess_unit", "0.0", "BETA_bat"),
    ("2026-01-05 00:10:00", "CXXX", "RU", "GEN", "-5.5", "GAMMAXBAT"),
    ("EOF", None, None, None, None, None),
    ("2026-01-05 00:10:00", "CVIS", None, "GEN", "7.0", "DELTA_G01"),
    ("2026-01-05 00:10:00", None, "Dr", None, "8.0", "ALPHA_G01"),
    ("2026-01-05 00:10:00", "CVIS", "Dr", "GEN", "9.0", "ALPHA_G01"),
    ("2026-01-05 00:10:00", "CLUZ", "Rd", "GEN", "4.0", None),
]


def feed_tables(spark, days, header=HEADER, lines=G1, byte_size=5000):
    files, rows = [], []
    for i, d in enumerate(days):
        fid = 100 + i
        files.append((fid, f"MP_RESERVE_{d:%Y%m%d}.csv", "landing/", d, byte_size, header,
                      datetime(d.year, d.month, d.day, 12, tzinfo=UTC)))
        for n, line in enumerate(lines, start=1):
            rows.append((fid, n, *line, None))
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(rows, ROWS_SCHEMA)


def cleaned(spark, files, rows, settings=RUN):
    return clean.clean_prices(feed.admitted_lines(files, rows, settings, unique=False), settings)


def test_cleaning_keeps_the_expected_rows(spark):
    files, rows = feed_tables(spark, [date(2026, 1, 5)])
    got = {(r.region_name, r.commodity_type, r.resource_type, r.resource_name, r.marginal_price, r.is_battery)
           for r in cleaned(spark, files, rows).collect()}
    assert got == {
        ("Luzon", "Regulating Up", "Gen", "ALPHA_G01", 20.0, False),
        ("Mindanao", "Contingency", "Bess_Unit", "BETA_bat", 0.0, True),
        ("CXXX", "Ru", "Gen", "GAMMAXBAT", -5.5, False),
        ("Visayas", "Dispatchable", "Gen", "ALPHA_G01", 9.0, False),
    }


def test_quarantine_gives_the_first_failing_rule(spark):
    files, rows = feed_tables(spark, [date(2026, 1, 5)])
    typed = clean.typed_lines(feed.admitted_lines(files, rows, RUN))
    got = {r.line_no: r.reason for r in clean.quarantine_invalid_rows(typed).collect()}
    assert got == {4: "bad_price", 7: "bad_time", 8: "no_commodity", 11: "no_resource"}


def test_header_binding_nulls_fields_the_header_lacks(spark):
    files, rows = feed_tables(spark, [date(2026, 1, 5)], header=HEADER.replace("MARGINAL_PRICE", "MARGINAL_PRICE "))
    assert cleaned(spark, files, rows).count() == 0


# Valid files exist for January 1, 2, 6, 9 and 10, 2026 (G4).
WINDOW_DAYS = [date(2026, 1, d) for d in (1, 2, 6, 9, 10)]


@pytest.mark.parametrize(
    "settings, expected",
    [
        (RunSettings(end_day=date(2026, 1, 10), max_days=10, missing_limit=3), {6, 9, 10}),
        (RunSettings(end_day=date(2026, 1, 10), max_days=10, missing_limit=4), {1, 2, 6, 9, 10}),
        (RunSettings(start_day=date(2026, 1, 1), end_day=date(2026, 1, 10), missing_limit=3), {1, 2, 6, 9, 10}),
        (RunSettings(end_day=date(2026, 1, 13), missing_limit=3), set()),
        (RunSettings(start_day=date(2026, 1, 10), end_day=date(2026, 1, 1)), set()),
    ],
)
def test_date_window(spark, settings, expected):
    files, rows = feed_tables(spark, WINDOW_DAYS)
    settings = RunSettings(
        run_time=datetime(2026, 1, 20, tzinfo=UTC), end_day=settings.end_day, start_day=settings.start_day,
        max_days=settings.max_days, missing_limit=settings.missing_limit,
    )
    window = feed.fetch_window(spark, files, rows, settings)
    assert {r.file_date.day for r in window.lines.select("file_date").distinct().collect()} == expected


def test_small_and_empty_files_are_missing(spark):
    files, rows = feed_tables(spark, [date(2026, 1, 5)], byte_size=300)
    admitted = feed.admit_files(files, rows).collect()
    assert [(r.admitted, r.reason) for r in admitted] == [(False, "small")]
    files2, rows2 = feed_tables(spark, [date(2026, 1, 5)], byte_size=301)
    assert [r.admitted for r in feed.admit_files(files2, rows2).collect()] == [True]
    files3, _ = feed_tables(spark, [date(2026, 1, 5)], byte_size=900)
    empty = spark.createDataFrame([], ROWS_SCHEMA)
    assert [(r.admitted, r.reason) for r in feed.admit_files(files3, empty).collect()] == [(False, "no_rows")]


def test_reordered_header_binds_by_name(spark):
    header = "RESOURCE_NAME,MARGINAL_PRICE,REGION_NAME,TIME_INTERVAL,COMMODITY_TYPE,RESOURCE_TYPE"
    files, rows = feed_tables(spark, [date(2026, 1, 5)], header=header)
    assert cleaned(spark, files, rows).count() == 4


def test_missing_limit_below_one_is_rejected():
    with pytest.raises(ValueError):
        RunSettings(missing_limit=0)


# ---- appends (G5) ----------------------------------------------------------------------

def store_with(spark, rows_df):
    store = PriceStore(spark, f"{new_workspace(spark, 'tests')}/prices")
    if rows_df is not None:
        store.append(rows_df, "seed")
    return store


def test_incremental_append_cases(spark):
    files, rows = feed_tables(spark, [date(2026, 1, 5)])
    g1 = cleaned(spark, files, rows)
    empty_store = store_with(spark, None)
    assert empty_store.append(keys.new_rows_anti_join(g1, empty_store.read()), "run1") == 4
    assert empty_store.append(keys.new_rows_anti_join(g1, empty_store.read()), "run1") == 0

    stored = store_with(spark, g1)
    revised = g1.where("resource_name = 'ALPHA_G01' AND region_name = 'Luzon'").withColumn("marginal_price", F.lit(99.0))
    assert keys.new_rows_anti_join(revised, stored.read()).count() == 0
    renamed = revised.withColumn("resource_name", F.lit("alpha_g01"))
    assert keys.new_rows_anti_join(renamed, stored.read()).count() == 1
    padded_stored = store_with(spark, g1.withColumn("resource_name", F.concat("resource_name", F.lit(" "))))
    assert keys.new_rows_anti_join(g1, padded_stored.read()).count() == 0
    prices = {r.marginal_price for r in stored.read().where("resource_name = 'ALPHA_G01' AND region_name = 'Luzon'").collect()}
    assert prices == {20.0}


# ---- plant reference (G2) ----------------------------------------------------------------

HEADER_ROW = ["Full resource name", "Plant", "Unit/Generator", "Province", "Fuel Type", "Operator (Owner)", "Location"]


def grid(spark, tabs):
    rows = [("plant_reference", t, f"tab{t}", r, cells) for t, tab_rows in tabs.items() for r, cells in tab_rows]
    return spark.createDataFrame(rows, "book STRING, tab_no INT, tab STRING, row_no BIGINT, cells ARRAY<STRING>")


# A made-up plant list: a notes tab, the list with a title row, and an older copy.
TABS = {
    0: [(0, ["Read me", ""]), (1, ["Plant", "Fuel"])],
    1: [
        (0, ["Unit list", "", "", "", "", "", ""]),
        (1, ["", "", "", "", "", "", ""]),
        (2, HEADER_ROW),
        (3, [" alpha _g01 ", "Alpha Plant", "Unit 1", "Bataan", "Coal", "Alpha Co", "x"]),
        (4, ["ALPHA_G01", "LOSER", "Unit 2", "Cebu", "Gas", "Other Co", "x"]),
        (5, ["BETA_BAT", "Beta Storage", "BESS", "Davao", " ", "Beta Co", "x"]),
        (6, ["", "Orphan", "Unit 1", "Leyte", "Hydro", "Nobody", "x"]),
    ],
    2: [(0, HEADER_ROW)],
}


def test_reference_discovery_and_dedup(spark):
    dim = reference.load_dimension(grid(spark, TABS), RUN)
    got = {r.resource_key: (r.plant_name, r.location) for r in dim.collect()}
    assert got == {"ALPHA_G01": ("Alpha Plant", "Bataan"), "BETA_BAT": ("Beta Storage", "Davao")}


def test_enrichment_and_unmatched_report(spark):
    files, rows = feed_tables(spark, [date(2026, 1, 5)])
    dim = reference.load_dimension(grid(spark, TABS), RUN)
    published = enrich.publish_enriched(cleaned(spark, files, rows), dim)
    assert published.count() == 4
    assert "resource_type" not in published.columns and "is_battery" not in published.columns
    names = [r.resource_name for r in enrich.unmatched_resources(published).orderBy("resource_name").collect()]
    assert names == ["BETA_bat", "GAMMAXBAT"]


@pytest.mark.parametrize(
    "tabs",
    [
        {0: TABS[0]},
        {0: [(0, ["Full resource name", "Plant", "Unit", "Province"])]},
        {0: [(0, ["Full resource name", "Plant", "Unit", "Province", "Fuel"])]},
        {0: [(0, HEADER_ROW)]},
        {0: [(i, ["", ""]) for i in range(10)] + [(10, HEADER_ROW), (11, ["A_G01", "a", "b", "c", "d", "e", "f"])]},
    ],
)
def test_reference_errors(spark, tabs):
    with pytest.raises(reference.ReferenceHeaderError):
        reference.load_dimension(grid(spark, tabs), RUN)


# ---- price grid header repair (G3) -----------------------------------------------------------

def price_tab(spark, rows):
    data = [("price_store", 0, "data", i, cells) for i, cells in enumerate(rows)]
    return spark.createDataFrame(data, "book STRING, tab_no INT, tab STRING, row_no BIGINT, cells ARRAY<STRING>")


def test_header_row_names_columns(spark):
    header = ["Time Interval", "Region-Name", "COMMODITY_TYPE", "Resource Name", "Marginal (Price)", "Note", "Note"]
    table = price_grid.load_main(price_tab(spark, [header, ["2026-01-05 00:05:00", "Luzon", "Ru", " A ", "1", "n", "m"]]), RUN)
    assert table.columns[-3:] == ["note", "note_1", "resource_key"]
    assert table.first().resource_name == "A"


def test_headerless_layouts(spark):
    clean_row = ["2026-01-05 00:05:00", "Luzon", "Ru", "Gen", "A", "1", "FALSE", "MKTOP", "https://x", "t"]
    legacy = ["2026-01-05 00:05:00", "A", "P", "1", "U", "F", "Ru", "O", "Luzon", "L", " MKTOP", "https://x", "t"]
    published = ["2026-01-05 00:05:00", "A", "P", "1", "U", "F", "Ru", "O", "Luzon", "L", "t", "MKTOP", "https://x"]
    for cells, layout in [(clean_row, "CLEAN"), (legacy, "LEGACY"), (published, "PUBLISHED")]:
        layouts = price_grid.repair_header(price_tab(spark, [cells, cells[:3], []]), RUN).collect()
        assert layouts[0].layout == layout
        table = price_grid.load_main(price_tab(spark, [cells, cells[:3], []]), RUN)
        assert table.count() == 2
    with pytest.raises(price_grid.PriceGridError):
        price_grid.load_main(price_tab(spark, [["x"] * 12]), RUN)


# ---- metadata and export (G6) --------------------------------------------------------------

def test_metadata_upsert(spark):
    meta = spark.createDataFrame([(1, "note", "keep"), (2, " data_prep_rows ", "1"), (3, "data_prep_rows", "9")],
                                 "pos BIGINT, label STRING, value STRING")
    got = upsert_metadata(meta, [("data_prep_rows", "4"), ("data_prep_last_updated_pht", "2026-01-06 07:00:00")])
    rows = [(r.pos, r.label, r.value) for r in got.orderBy("pos").collect()]
    assert rows == [(1, "note", "keep"), (2, " data_prep_rows ", "4"), (3, "data_prep_rows", "9"),
                    (4, "data_prep_last_updated_pht", "2026-01-06 07:00:00")]
    assert RUN.market_time_text == "2026-01-06 07:00:00"


def test_export_cleanup(spark):
    df = spark.createDataFrame(
        [(datetime(2026, 1, 5, 0, 5, 0, 900000), None, float("nan"), False), (None, "x", float("inf"), True),
         (datetime(2026, 1, 5), "y", 0.0, False)],
        "t TIMESTAMP_NTZ, s STRING, p DOUBLE, b BOOLEAN",
    )
    got = [tuple(r) for r in sanitize_for_export(df).collect()]
    assert got == [("2026-01-05 00:05:00", "", None, False), ("", "x", None, True), ("2026-01-05 00:00:00", "y", 0.0, False)]


def test_export_round_trip_keeps_awkward_text(spark):
    from pricetide.plans.publish import export_csv, read_export
    from pricetide.settings import PUBLISHED_COLUMNS, DISPLAY_NAMES

    # Made-up published rows whose text holds commas, quotes, line breaks and outer spaces.
    cols = ", ".join(
        f"`{DISPLAY_NAMES.get(c, c)}` {'TIMESTAMP_NTZ' if c == 'time_interval' else 'DOUBLE' if c == 'marginal_price' else 'STRING'}"
        for c in PUBLISHED_COLUMNS
    )
    awkward = ['Plant, "North"', "two\nlines", " padded ", ""]
    rows = []
    for i, text in enumerate(awkward):
        values = []
        for c in PUBLISHED_COLUMNS:
            if c == "time_interval":
                values.append(datetime(2026, 1, 5, 0, 5, 0, 900000))
            elif c == "marginal_price":
                values.append([0.0, float("nan"), 1.5, None][i])
            else:
                values.append(text if c == "plant_name" else f"{c}{i}")
        rows.append(tuple(values))
    df = spark.createDataFrame(rows, cols)
    path = f"{new_workspace(spark, 'tests')}/export"
    assert export_csv(df, path)
    back = read_export(spark, path).orderBy("resource_name").collect()
    assert [r.plant_name for r in back] == awkward
    assert [r.marginal_price for r in back] == ["0.0", "", "1.5", ""]
    assert {r.time_interval for r in back} == {"2026-01-05 00:05:00"}
    assert not export_csv(df.limit(0), f"{path}-empty")
