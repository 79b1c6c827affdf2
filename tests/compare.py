"""Helpers that compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

INPUT_TABLES = ("fixed_width_orders", "tab_orders", "comma_orders", "order_feed", "catalog_xml", "events")


def duckdb_rows(input_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in INPUT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{input_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def normalize(v, float_places: int = 6):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal,)):
        return ("num", round(float(v), float_places))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("num", round(v, float_places))
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, dt.date):
        return ("date", v.isoformat())
    return v


def as_multiset(rows) -> Counter:
    return Counter(tuple(normalize(v) for v in r) for r in rows)


def differences(spark_rows, duck_rows, limit: int = 5) -> list[str]:
    a, b = as_multiset(spark_rows), as_multiset(duck_rows)
    out = []
    for r, n in (a - b).items():
        out.append(f"only in spark x{n}: {r}")
        if len(out) >= limit:
            break
    for r, n in (b - a).items():
        out.append(f"only in duckdb x{n}: {r}")
        if len(out) >= 2 * limit:
            break
    return out
