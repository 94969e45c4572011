"""Result comparison helpers: Spark rows against DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb

SOURCE_TABLES = ("shop_customers", "shop_orders", "shop_products", "shop_payments", "shop_events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return bool(v)
    if isinstance(v, int):
        return int(v)
    return v


def rows_of(seq) -> list[tuple]:
    return [tuple(norm(x) for x in r) for r in seq]


def diff(spark_rows, duck_rows, ordered: bool = False, limit: int = 5) -> str:
    a, b = rows_of(spark_rows), rows_of(duck_rows)
    if ordered:
        if a == b:
            return ""
        for i, (x, y) in enumerate(zip(a, b)):
            if x != y:
                return f"first difference at row {i}: spark={x} duckdb={y}"
        return f"row counts differ: spark={len(a)} duckdb={len(b)}"
    ca, cb = Counter(a), Counter(b)
    if ca == cb:
        return ""
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return f"spark={len(a)} duckdb={len(b)}; only spark: {only_a}; only duckdb: {only_b}"
