"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

class Approx(float):
    """A float that equals another within a relative 1e-9; sorts and hashes on 4 decimals."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __hash__(self):
        return hash(round(float(self), 4))

    def __str__(self):
        return f"{float(self):.4f}"


TABLES = ("feed_files", "feed_rows", "stored_prices", "sheet_rows", "run_metadata")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return Approx(v)
    if isinstance(v, (list, tuple)) or hasattr(v, "tolist"):
        return tuple(_cell(x) for x in (v.tolist() if hasattr(v, "tolist") else v))
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> list[tuple]:
    data = [tuple(_cell(x) for x in r) for r in df.collect()]
    return sorted(data, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(con, sql: str) -> list[tuple]:
    res = con.execute(sql)
    data = [tuple(_cell(x) for x in r) for r in res.fetchall()]
    return sorted(data, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    from collections import Counter

    ca, cb = Counter(a), Counter(b)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark {len(a)} rows, duckdb {len(b)} rows; only spark: {only_a}; only duckdb: {only_b}"
