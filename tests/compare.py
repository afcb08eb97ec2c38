"""Order-free comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import math
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import duckdb

RAW_TABLES = ("task_log", "nonworking_days", "group_rules", "signer_roster", "label_spellings",
              "boundary_shapes", "river_segments", "events", "orders", "lineitem")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in RAW_TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, digits)
    if isinstance(v, Decimal):
        return round(float(v), digits)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True), digits)
    return v


def rows_of_spark(df, columns=None, digits: int = 6) -> Counter:
    cols = columns or df.columns
    return Counter(tuple(_norm(r[c], digits) for c in cols) for r in df.select(*cols).collect())


def rows_of_duck(con, sql: str, columns, digits: int = 6) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i], digits) for i in idx) for r in rel.fetchall())


def assert_same(spark_df, con, sql: str, columns=None, digits: int = 6) -> None:
    cols = list(columns or spark_df.columns)
    got = rows_of_spark(spark_df, cols, digits)
    want = rows_of_duck(con, sql, cols, digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing sample {list(missing)[:3]}; extra sample {list(extra)[:3]}")
