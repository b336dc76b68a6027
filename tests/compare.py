"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from bosun.model import TABLES


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        if os.path.exists(f"{tables_dir}/{name}.parquet"):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _norm(v, float_digits: int):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, float_digits)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of_spark(df, float_digits: int = 3) -> Counter:
    return Counter(tuple(_norm(v, float_digits) for v in r) for r in df.collect())


def rows_of_sql(tables_dir: str, sql: str, float_digits: int = 3) -> Counter:
    con = duck(tables_dir)
    try:
        return Counter(tuple(_norm(v, float_digits) for v in r) for r in con.execute(sql).fetchall())
    finally:
        con.close()


def assert_same_rows(df, tables_dir: str, sql: str, float_digits: int = 3) -> None:
    got = rows_of_spark(df, float_digits)
    want = rows_of_sql(tables_dir, sql, float_digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} extra, e.g. {list(extra)[:3]}"
    )
