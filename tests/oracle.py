"""Comparing a Spark result with DuckDB running reference SQL over the same Parquet tables."""

import math

import duckdb
import pandas as pd

TABLES = ["site_events", "shop_orders", "order_lines", "products", "landing_lines", "export_lines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _cell(v):
    if v is None:
        return "NULL"
    if isinstance(v, float):
        if math.isnan(v):
            return "NULL"
        return f"{v:.9g}"
    if isinstance(v, int) and not isinstance(v, bool):
        return f"{float(v):.9g}" if abs(v) < 2 ** 53 else str(v)
    if isinstance(v, pd.Timestamp) or hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts is pd.NaT:
            return "NULL"
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    return str(v)


def rows_of_spark(df):
    return [tuple(_cell(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    res = con.execute(sql)
    return [tuple(_cell(v) for v in r) for r in res.fetchall()], [d[0] for d in res.description]


def assert_same(df, con, sql, ordered: bool = False):
    """Equal multisets of rows (or equal sequences when ``ordered``), with the same columns."""
    got = rows_of_spark(df)
    want, cols = rows_of_duck(con, sql)
    assert df.columns == cols
    if not ordered:
        got, want = sorted(got), sorted(want)
    if got != want:
        missing = [r for r in want if r not in got][:5]
        extra = [r for r in got if r not in want][:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}")
