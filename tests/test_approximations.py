"""The sketch-based aggregates meet their accuracy bounds against exact DuckDB figures."""

import math

import pytest

from frames import duck
from pricetide import jobs


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


def test_quantiles_within_rank_bound(spark, sf001, con):
    got = jobs.approx_price_quantiles(spark, sf001).toPandas()
    con.register("approx", got)
    bad = con.execute(jobs._CLEAN_SQL + """,
    g AS (SELECT CAST(time_interval AS DATE) AS day, region_name, commodity_type, marginal_price FROM clean),
    checks AS (
      SELECT a.day, a.region_name, a.commodity_type, a.rows, q.q, q.v,
        count(*) FILTER (WHERE g.marginal_price < q.v) + 1 AS lo_rank,
        count(*) FILTER (WHERE g.marginal_price <= q.v) AS hi_rank,
        count(*) AS n
      FROM approx a
      CROSS JOIN LATERAL (VALUES (0.5, a.p50), (0.9, a.p90), (0.99, a.p99)) q(q, v)
      JOIN g ON g.day = a.day AND g.region_name IS NOT DISTINCT FROM a.region_name AND g.commodity_type = a.commodity_type
      GROUP BY ALL
    )
    SELECT * FROM checks
    WHERE n <> rows OR NOT (
      abs(lo_rank - q * n) <= 0.01 * n + 1 OR abs(hi_rank - q * n) <= 0.01 * n + 1
      OR (lo_rank <= q * n AND q * n <= hi_rank))
    """).fetchall()
    assert bad == []


def test_distinct_resources_within_error_bound(spark, sf001, con):
    got = {r.day: r.resources for r in jobs.approx_distinct_resources(spark, sf001).collect()}
    exact = dict(con.execute(jobs.APPROX_DISTINCT_RESOURCES_SQL).fetchall())
    assert set(got) == set(exact)
    errors = [(got[d] - exact[d]) / exact[d] for d in exact]
    assert max(abs(e) for e in errors) <= 0.10
    assert math.sqrt(sum(e * e for e in errors) / len(errors)) <= 0.05
