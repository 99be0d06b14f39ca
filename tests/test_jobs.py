"""Jobs without a statement of their own: whole runs, workbook shapes and written tables."""

import pytest
from frames import duck, duck_rows, spark_rows
from pyspark.sql import functions as F

from pricetide import jobs
from pricetide.settings import ATTRIBUTES, CLEAN_COLUMNS, DIM_COLUMNS, MAIN_REQUIRED, PUBLISHED_COLUMNS


@pytest.fixture(scope="module")
def con(sf0001):
    return duck(sf0001)


def test_append_table_keeps_old_rows_and_adds_the_new(spark, sf0001, con):
    columns = ", ".join(CLEAN_COLUMNS)
    want = duck_rows(con, f"SELECT {columns} FROM stored_prices UNION ALL SELECT {columns} FROM ({jobs.INCREMENTAL_INGEST_SQL})")
    assert spark_rows(jobs.append_table(spark, sf0001).select(*CLEAN_COLUMNS)) == want


def test_overwritten_and_exported_tables_equal_the_published_one(spark, sf0001, con):
    columns = ", ".join(PUBLISHED_COLUMNS)
    want = duck_rows(con, f"SELECT {columns} FROM ({jobs.PUBLISH_ENRICHED_SQL})")
    assert spark_rows(jobs.overwrite_table(spark, sf0001).select(*PUBLISHED_COLUMNS)) == want
    exported = jobs.export_csv(spark, sf0001)
    typed = exported.withColumns({"time_interval": F.col("time_interval").cast("timestamp_ntz"), "marginal_price": F.col("marginal_price").cast("double")})
    blank = lambda rows: sorted(str([v or "" for v in row]) for row in rows)
    assert exported.columns == list(PUBLISHED_COLUMNS) and blank(spark_rows(typed)) == blank(want)


def test_counts_and_metadata_of_a_nightly_run(spark, sf0001, con):
    n = lambda sql: con.execute(f"SELECT count(*) FROM ({sql})").fetchone()[0]
    counts = jobs.run_counts(spark, sf0001).first()
    stored, appended = n("SELECT * FROM stored_prices"), n(jobs.INCREMENTAL_INGEST_SQL)
    assert (counts.fetched, counts.appended, counts.loaded, counts.prepared) == (n(jobs.FETCH_WINDOW_SQL), appended, stored + appended, stored + appended)
    assert counts.dimension == n(jobs.LOAD_DIMENSION_SQL) and counts.appended <= counts.clean <= counts.fetched
    # A repeated label is updated at its first place only.
    pairs = {r.label.strip(): r.value for r in jobs.publish_metadata(spark, sf0001).orderBy(F.desc("pos")).collect()}
    assert pairs["data_prep_rows"] == str(counts.prepared) and pairs["data_prep_unmatched_resources"] == str(counts.unmatched)
    assert jobs.daily_run(spark, sf0001).count() == counts.prepared


def test_metadata_keeps_other_labels(spark, sf0001):
    before = {r.label.strip() for r in spark.read.parquet(f"{sf0001}/run_metadata.parquet").collect()}
    after = {r.label.strip(): r.value for r in jobs.upsert_metadata(spark, sf0001).collect()}
    assert before <= set(after)
    assert (after["last_updated_utc"], after["last_updated_pht"]) == ("2026-01-05 23:00:00", "2026-01-06 07:00:00")


def test_header_names_of_the_workbooks(spark, sf0001):
    normal, unique, named = ({(r[0], r[1], r[2]): r[3] for r in job(spark, sf0001).collect()} for job in (jobs.normalize_columns, jobs.unique_columns, jobs.alias_columns))
    assert set(normal) == set(unique) == set(named)
    for place, names in unique.items():
        assert len(set(names)) == len(names) and all(u.startswith(n) for u, n in zip(names, normal[place]))
    assert any(set(DIM_COLUMNS) <= set(names) for names in named.values())
    assert all(r.ok and not r.missing for r in jobs.require_columns(spark, sf0001).collect())


def test_rows_of_the_workbooks(spark, sf0001, con):
    scanned = jobs.grid_scan(spark, sf0001)
    assert scanned.count() == con.execute("SELECT count(DISTINCT (tab_no, row_no)) FROM sheet_rows WHERE book = 'plant_reference'").fetchone()[0]
    units = [r.row_no for r in scanned.where("tab = 'Units'").collect()]
    promoted = jobs.promote_header(spark, sf0001)
    assert set(DIM_COLUMNS) <= set(promoted.columns) and promoted.count() == len([n for n in units if n > sorted(units)[2]])
    main, kept = jobs.load_main(spark, sf0001), jobs.drop_stale_columns(spark, sf0001)
    assert set(MAIN_REQUIRED) <= set(main.columns) and kept.count() == main.count() > 0
    assert not {*ATTRIBUTES, "resource_key", "is_battery", "resource_type"} & set(kept.columns)


def test_published_layout_and_order(spark, sf0001):
    published = jobs.publish_columns(spark, sf0001)
    assert published.columns[: len(PUBLISHED_COLUMNS)] == list(PUBLISHED_COLUMNS)
    ordered = jobs.sort_published(spark, sf0001).orderBy("pos")
    rows = ordered.withColumn("time", jobs.parse_expr("time_interval")).collect()
    keys = [(r.time is None, str(r.time), r.region_name, r.commodity_type, r.resource_name) for r in rows]
    assert [r.pos for r in rows] == list(range(1, published.count() + 1)) and keys == sorted(keys)


def test_aligned_rows_take_the_tabs_columns(spark, sf0001):
    aligned = jobs.align_to_target(spark, sf0001)
    assert aligned.columns == [*PUBLISHED_COLUMNS, "notes"] and aligned.count() == jobs.clean_prices(spark, sf0001).count()
    assert aligned.where("plant_name != '' or notes != ''").count() == 0


def test_workbook_append_matches_sql(spark, sf0001, con):
    columns = [*PUBLISHED_COLUMNS, "notes"]
    assert spark_rows(jobs.append_to_workbook(spark, sf0001).select(*columns)) == duck_rows(con, f"SELECT {', '.join(columns)} FROM ({jobs.APPEND_TO_WORKBOOK_SQL})")
