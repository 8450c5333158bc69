"""Runs the DuckDB statements of ``shelfprice/plans/*.sql`` over the input
tables and compares them with the Spark jobs as multisets."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = [
    "shop_categories",
    "landed_pages",
    "product_pages",
    "alfa_snapshot",
    "beta_snapshot",
    "gama_snapshot",
]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((v is None, str(type(v)), str(v)) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_rows, oracle_rows, label: str) -> None:
    a, b = normalised(spark_rows), normalised(oracle_rows)
    assert len(a) == len(b), f"{label}: {len(a)} Spark rows vs {len(b)} oracle rows"
    for x, y in zip(a, b):
        assert x == y, f"{label}: {x} != {y}"
