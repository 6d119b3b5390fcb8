"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["staff", "staff_changes", "shoppers", "purchases", "web_log", "friend_requests",
          "content_flags", "flag_reviews", "businesses", "reviews", "passengers",
          "ledger_entries", "projects", "project_assignments", "posts", "post_views", "part",
          "supplier", "customer"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalise(rows):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=_key)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def assert_same(spark_df, con, sql, ordered: bool = False):
    got = spark_rows(spark_df)
    want = con.execute(sql).fetchall()
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    g = [tuple(_norm(v) for v in r) for r in got] if ordered else normalise(got)
    w = [tuple(_norm(v) for v in r) for r in want] if ordered else normalise(want)
    for a, b in zip(g, w):
        assert len(a) == len(b), f"width {a} vs {b}"
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, float):
                assert math.isclose(x, y, rel_tol=1e-6, abs_tol=1e-6), f"{a} != {b}"
            else:
                assert x == y, f"{a} != {b}"
