"""Compare Spark results with an independent DuckDB statement of the same query."""

from __future__ import annotations

import math
import os
from datetime import date, datetime
from decimal import Decimal

import duckdb

TABLES = (
    "delivery_feed", "event_feed", "driver_feed", "vehicle_feed", "location_feed",
    "landed_files", "api_responses", "parcel_weight_feed",
)


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return round(v, 6)
    if isinstance(v, datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, date):
        return v
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same_rows(spark_df, sql: str, root: str, ordered: bool = False) -> None:
    """Spark rows equal DuckDB rows (as multisets, or in order when ``ordered``)."""
    cols, expected = duckdb_rows(sql, root)
    assert [c.lower() for c in cols] == [c.lower() for c in spark_df.columns], (cols, spark_df.columns)
    got = [tuple(r) for r in spark_df.collect()]
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        e = [tuple(_norm(v) for v in r) for r in expected]
    else:
        g, e = normalized(got), normalized(expected)
    assert len(g) == len(e), f"row counts differ: spark {len(g)} vs duckdb {len(e)}"
    for i, (a, b) in enumerate(zip(g, e)):
        assert a == b, f"row {i} differs:\n spark  {a}\n duckdb {b}"
