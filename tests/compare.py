"""Helpers to compare a Spark result with a DuckDB result as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

RAW_TABLES = ("categories", "shippers", "employees", "suppliers", "products", "customers",
              "order_headers", "order_details")


def duck(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits)
    if isinstance(v, (int, Decimal)):
        d = Decimal(v)
        return d.normalize() if d != 0 else Decimal(0)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def assert_same(spark_rows, duck_rows, digits: int = 6):
    a, b = normalise(spark_rows, digits), normalise(duck_rows, digits)
    if a != b:
        only_a = list((a - b).elements())[:10]
        only_b = list((b - a).elements())[:10]
        raise AssertionError(f"results differ: {sum(a.values())} vs {sum(b.values())} rows\n"
                             f"only in Spark: {only_a}\nonly in DuckDB: {only_b}")
