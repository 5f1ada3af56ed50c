"""Helpers to compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("category_names", "product_rows", "geo_points", "buyer_rows", "purchases", "purchase_lines", "payments",
          "account_contacts")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (decimal.Decimal, int)):
        return decimal.Decimal(v).normalize() if isinstance(v, decimal.Decimal) else decimal.Decimal(v)
    if isinstance(v, float):
        return round(v, 9) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def normalize_rows(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    a, b = normalize_rows(spark_rows), normalize_rows(ref_rows)
    if a == b:
        return ""
    only_a = [r for r in a if r not in b][:limit]
    only_b = [r for r in b if r not in a][:limit]
    return f"spark {len(a)} rows, reference {len(b)} rows; only spark: {only_a}; only reference: {only_b}"
