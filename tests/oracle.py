"""Compare a Spark result with DuckDB reference SQL over the same raw tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

RAW_TABLES = ("aisles", "products", "customer_orders", "order_products", "shop_events",
              "app_events", "site_visits", "rec_requests")

_CONNECTIONS: dict[str, duckdb.DuckDBPyConnection] = {}


def duck(root: str) -> duckdb.DuckDBPyConnection:
    if root not in _CONNECTIONS:
        con = duckdb.connect()
        con.execute("SET TimeZone = 'UTC'")
        for name in filter(lambda name: os.path.exists(f"{root}/{name}.parquet"), RAW_TABLES):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
        _CONNECTIONS[root] = con
    return _CONNECTIONS[root]


def _norm(value, digits: int):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalize(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def sql_rows(root: str, sql: str):
    cur = duck(root).execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def assert_matches(df, root: str, sql: str, digits: int = 9) -> int:
    """Assert ``df`` equals the SQL result as a multiset, with the same column names."""
    names, expected = sql_rows(root, sql)
    assert df.columns == names, (df.columns, names)
    got = normalize([tuple(r) for r in df.collect()], digits)
    want = normalize(expected, digits)
    if got != want:
        missing = list((want - got).items())[:5]
        extra = list((got - want).items())[:5]
        raise AssertionError(f"{sum(got.values())} rows vs {sum(want.values())} expected; "
                             f"missing {missing}; extra {extra}")
    return sum(got.values())
