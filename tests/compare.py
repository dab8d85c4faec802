"""Order-insensitive comparison of Spark and DuckDB results."""
from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

from stockyard.schemas import ALL_TABLES


def duck_connection(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    import os
    for name in ALL_TABLES:
        f = f"{path}/{name}.parquet"
        if os.path.exists(f):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{f}')")
    return con


def norm(v):
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict(recursive=False))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    return v


def rows_of_spark(df):
    cols = df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.collect()], cols


def rows_of_duck(con, sql):
    rel = con.sql(sql)
    cols = rel.columns
    return [tuple(norm(x) for x in r) for r in rel.fetchall()], cols


def assert_same_rows(spark_df, con, sql):
    got, gcols = rows_of_spark(spark_df)
    want, wcols = rows_of_duck(con, sql)
    assert gcols == list(wcols), f"columns differ: {gcols} vs {wcols}"
    g, w = Counter(got), Counter(want)
    if g != w:
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(f"{len(got)} vs {len(want)} rows; missing {missing}; extra {extra}")
