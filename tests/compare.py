"""Helpers that compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os
from collections import Counter

import duckdb

TABLES = (
    "tx_categories",
    "debit_transactions",
    "credit_card_transactions",
    "manual_transactions",
    "loans",
    "tab_files",
    "mt940_files",
    "debit_archive",
    "card_statement_records",
    "annotation_requests",
    "entry_requests",
    "link_requests",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def normal(value):
    """One comparable form for values from Spark rows and DuckDB tuples."""
    if isinstance(value, decimal.Decimal):
        return format(value.quantize(decimal.Decimal("0.01")), "f")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, float):
        return round(value, 4)
    return value


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return [tuple(normal(r[c]) for c in columns) for r in df.select(*columns).collect()]


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    idx = [names.index(c) for c in (columns or names)]
    return [tuple(normal(r[i]) for i in idx) for r in rows]


def diff(left, right, limit=5):
    a, b = Counter(left), Counter(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return only_left, only_right


def assert_same(left, right):
    only_left, only_right = diff(left, right)
    assert not only_left and not only_right, (
        f"{len(left)} vs {len(right)} rows\nonly in spark: {only_left}\nonly in duckdb: {only_right}"
    )
