"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

from lakegrid.sources.tables import LAKE_TABLES


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in LAKE_TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits=6):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return str(v)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def _key(row):
    def k(x):
        if isinstance(x, float):
            return (x is None, f"{x:.5g}")
        return (x is None, str(x))
    return tuple(k(x) for x in row)


def assert_same(spark_df, con, sql, columns=None, digits=6):
    columns = columns or spark_df.columns
    a = sorted(rows_of_spark(spark_df, columns), key=_key)
    b = sorted(rows_of_duck(con, sql, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    for x, y in zip(a, b):
        assert _close(x, y, digits), f"rows differ:\n spark {x}\n sql   {y}"


def _close(x, y, digits):
    if len(x) != len(y):
        return False
    for p, q in zip(x, y):
        if isinstance(p, float) and isinstance(q, float):
            if not math.isclose(p, q, rel_tol=1e-6, abs_tol=10 ** -digits):
                return False
        elif isinstance(p, tuple) and isinstance(q, tuple):
            if not _close(p, q, digits):
                return False
        elif p != q:
            return False
    return True
