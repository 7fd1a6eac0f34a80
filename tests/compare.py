"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import math
import os

import duckdb


def duckdb_connection(root: str, tables: list[str]):
    con = duckdb.connect()
    con.execute("set TimeZone = 'UTC'")
    for name in tables:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"create view {name} as select * from read_parquet('{path}')")
    return con


def _norm(value):
    if isinstance(value, float):
        return round(value, 6) if not math.isnan(value) else "nan"
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _rows(records, columns):
    return sorted(
        (tuple(_norm(r[c]) for c in columns) for r in records),
        key=lambda t: tuple((v is None, str(v)) for v in t),
    )


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return _rows([r.asDict(recursive=True) for r in df.collect()], columns)


def duck_rows(con, sql, columns):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    records = [dict(zip(names, row)) for row in cur.fetchall()]
    return _rows(records, columns)


def assert_same(df, con, sql, columns=None):
    """Assert the Spark DataFrame and the DuckDB statement give the same rows."""
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duck_rows(con, sql, columns)
    assert len(got) == len(want), f"row counts differ: spark {len(got)} vs duckdb {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"first differing row:\n spark  {g}\n duckdb {w}"
