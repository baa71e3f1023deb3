"""Comparison of Spark results with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ["candle_rows", "book_rows", "ticker_rows", "pair_rows", "api_payloads",
          "change_messages", "schema_versions", "embeddings"]


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else f"{v:.9g}"
    if isinstance(v, decimal.Decimal):
        return f"{float(v):.12g}"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, dict):
        return tuple(sorted((k, canon(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    return v


def duck(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = f"{base}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def rows_of(df) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in df.collect())


def sql_rows(base: str, sql: str) -> Counter:
    return Counter(tuple(canon(x) for x in r) for r in duck(base).execute(sql).fetchall())


def assert_same(df, base: str, sql: str) -> None:
    got, want = rows_of(df), sql_rows(base, sql)
    assert got == want, (
        f"query has {sum(got.values())} rows, SQL {sum(want.values())}; "
        f"only in query {list((got - want).items())[:3]}; only in SQL {list((want - got).items())[:3]}"
    )
