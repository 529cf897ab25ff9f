"""Comparing Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = [
    "order_data",
    "order_data_changes",
    "order_data_hist",
    "counterparty",
    "dict_counterparty_type_cd",
    "counterparty_x_uniq_counterparty",
    "counterparty_contact",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v).hex()
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 4)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    return v


def spark_rows(df) -> tuple[list[str], Counter]:
    cols = df.columns
    return cols, Counter(tuple(_norm(v) for v in r) for r in df.collect())


def duck_rows(con, sql: str, cols: list[str]) -> Counter:
    rel = con.sql(sql)
    names = [c.lower() for c in rel.columns]
    idx = [names.index(c.lower()) for c in cols]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def diff(df, con, sql: str) -> tuple[int, int, list, list]:
    """Rows only in Spark, rows only in DuckDB, and a few examples of each."""
    cols, s = spark_rows(df)
    d = duck_rows(con, sql, cols)
    only_s, only_d = s - d, d - s
    return sum(only_s.values()), sum(only_d.values()), list(only_s.items())[:3], list(only_d.items())[:3]
