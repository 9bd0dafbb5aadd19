"""Comparison helpers: DuckDB over the Parquet tables, and order-insensitive frame equality."""

import glob
import math
import os

import duckdb
import pandas as pd


def duck(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if hasattr(v, "item"):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    try:
        import decimal

        if isinstance(v, decimal.Decimal):
            return float(v)
    except ImportError:
        pass
    return v


def rows_of(df: pd.DataFrame, cols) -> list[tuple]:
    out = []
    for rec in df[list(cols)].astype(object).itertuples(index=False):
        out.append(tuple(_norm(None if (not isinstance(x, str) and pd.isna(x)) else x) if not isinstance(x, (list, tuple)) else x for x in rec))
    return sorted(out, key=_sort_key)


def _sort_key(t):
    key = []
    for x in t:
        if isinstance(x, float):
            key.append((False, "num", float(f"{x:.6g}")))
        elif isinstance(x, int) and not isinstance(x, bool):
            key.append((False, "num", float(x)))
        else:
            key.append((x is None, str(type(x)), x if x is not None else 0))
    return tuple(key)


def assert_same_rows(spark_df, expected: pd.DataFrame, cols=None, rel=1e-6):
    cols = list(cols or spark_df.columns)
    got = rows_of(spark_df.toPandas(), cols)
    want = rows_of(expected, cols)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) or isinstance(b, float):
                assert a is not None and b is not None, (g, w)
                assert math.isclose(float(a), float(b), rel_tol=rel, abs_tol=1e-6), (g, w)
            else:
                assert _eq(a, b), (g, w)


def _eq(a, b):
    import datetime as dt

    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b
