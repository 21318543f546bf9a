"""Helpers to compare Spark results with reference results.

Results are compared as multisets of rows after normalising values: floats
are compared to a relative tolerance, timestamps and dates by value.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

from dialcast.sources.tables import TABLE_SCHEMAS, table_path


def duckdb_result(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every known table registered as a view."""
    con = duckdb.connect()
    try:
        con.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(base_dir, name)}')")
        cur = con.execute(sql)
        cols = [d[0] for d in cur.description]
        return cols, cur.fetchall()
    finally:
        con.close()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def normalise(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def multiset_diff(left, right, limit: int = 5) -> tuple[list, list]:
    a, b = normalise(left), normalise(right)
    only_left = list((a - b).elements())[:limit]
    only_right = list((b - a).elements())[:limit]
    return only_left, only_right
