"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ("forex", "quote_lines", "text_files", "kv_pairs", "instruments")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _canon(v, digits: int = 9):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", float(f"{v:.{digits}g}"))
    if isinstance(v, dict):
        v = tuple(v.values())
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_canon(x, digits) for x in v))
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.replace(tzinfo=None) - v.utcoffset()
        return ("ts", v)
    return ("v", v)


def canonical(rows) -> list:
    return sorted((tuple(_canon(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    out = []
    for r in df.collect():
        vals = []
        for v in r:
            if hasattr(v, "asDict"):
                v = tuple(v)
            vals.append(v)
        out.append(tuple(vals))
    return out


def _close(a, b, rel: float) -> bool:
    if a[0] != b[0]:
        return False
    if a[0] == "num":
        return abs(a[1] - b[1]) <= rel * max(1.0, abs(a[1]), abs(b[1]))
    if a[0] == "list":
        return len(a[1]) == len(b[1]) and all(_close(x, y, rel) for x, y in zip(a[1], b[1]))
    return a == b


def same_rows(left, right, rel: float = 1e-9) -> bool:
    """Multiset equality of rows, floats equal within ``rel`` (relative)."""
    if len(left) != len(right):
        return False

    def order(rows):
        return sorted(rows, key=lambda r: repr(tuple(_canon(v, 6) for v in r)))

    def full(r):
        return tuple(_canon(v, 17) for v in r)

    return all(all(_close(x, y, rel) for x, y in zip(full(a), full(b))) for a, b in zip(order(left), order(right)))
