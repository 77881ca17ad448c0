"""Compare a Spark result with the same result stated in SQL and run by DuckDB over the same tables."""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb

TABLES = [
    "locations", "suppliers", "products", "inventory_master", "inventory_transactions", "purchase_orders",
    "po_line_items", "supplier_performance", "delivery_feed", "product_feed", "transfer_requests",
    "inventory_changes", "delivery_file_lines", "audit_trail", "job_log", "etl_run_log",
]


def duck_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


def _key(row):
    return tuple((v is None, "" if v is None else (f"{v:.6g}" if isinstance(v, float) else str(v))) for v in row)


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same(spark_df, base_dir: str, sql: str, tol: float = 1e-9, columns_only: bool = False):
    """The Spark result and the SQL result hold the same rows (as multisets), column by column."""
    cols, expected = duck_rows(base_dir, sql)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in expected]
    assert len(got) == len(exp), (len(got), len(exp))
    if columns_only:
        return
    got.sort(key=_key)
    exp.sort(key=_key)
    for g, e in zip(got, exp):
        assert all(_close(a, b, tol) for a, b in zip(g, e)), (g, e)
