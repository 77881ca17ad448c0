"""Stated outcomes of movement posting, results independent of partition count, and plan shape checks."""

from __future__ import annotations

from datetime import datetime

import pytest

from stockflow.operators import movements as mv
from stockflow.plans import ingestion, inventory_reports, maintenance, replenishment_jobs, stock_movements
from stockflow.plans import supplier_scoring
from stockflow.sources.schemas import INVENTORY_MASTER, INVENTORY_TRANSACTIONS

# Posting is tried at each limit of a position and one unit to either side of it. Limits may be missing.
STOCK, SAFETY, MAXIMUM = 50, 20, 80
EDGES = [-1, 0, 1, SAFETY - 1, SAFETY, SAFETY + 1, STOCK, MAXIMUM - 1, MAXIMUM, MAXIMUM + 1]
CODES = {"bad_type": -20001, "negative": -20002, "over_max": -20003, "below_safety": -20004}


def _posting_reason(kind: str, new_stock: int, safety: int | None, maximum: int | None) -> str | None:
    if new_stock == -1:
        return "negative"
    if new_stock == MAXIMUM + 1 and maximum:
        return "over_max"
    if new_stock in (0, 1, SAFETY - 1) and safety and kind != "RECEIPT":
        return "below_safety"
    return "zero_quantity" if new_stock == STOCK else None


def test_posting_at_every_limit(spark):
    positions, rows, expected, when = [], [], {}, datetime(2025, 8, 1)
    for safety in (SAFETY, None):
        for maximum in (MAXIMUM, None):
            product = f"P{safety}-{maximum}"
            positions.append((product, product, "L", STOCK, 0, maximum, safety, None, None))
            for kind in ("RECEIPT", "ISSUE", "TRANSFER"):
                for new_stock in EDGES:
                    if kind == "ISSUE" and new_stock > STOCK:
                        continue  # an issue never adds stock
                    key = f"{product}-{kind}-{new_stock}"
                    rows.append((key, product, "L", kind, new_stock - STOCK, None, when, None, "tester"))
                    expected[key] = (_posting_reason(kind, new_stock, safety, maximum), new_stock)
    full = positions[0][0]
    rows += [("unsigned", full, "L", "ISSUE", 10, None, when, None, "tester"),
             ("spelling", full, "L", "Receipt", 1, None, when, None, "tester"),
             ("elsewhere", full, "M", "RECEIPT", 1, None, when, None, "tester")]
    expected |= {"unsigned": (None, STOCK - 10), "spelling": ("bad_type", STOCK + 1), "elsewhere": ("no_position", None)}
    posted = mv.post_transactions(spark.createDataFrame(rows, INVENTORY_TRANSACTIONS),
                                  spark.createDataFrame(positions, INVENTORY_MASTER))
    got = {r["transaction_id"]: r for r in mv.posting_results(posted).collect()}
    assert {k: (r["reason"], r["new_stock"]) for k, r in got.items()} == expected
    for r in got.values():
        assert r["error_code"] == CODES.get(r["reason"])
        assert r["status"] == ("REJECTED" if r["reason"] else "ACCEPTED")


def _rounded(row) -> tuple:
    """Floating sums depend on the order rows are added in, so floats compare to 9 significant digits."""
    return tuple(float(f"{v:.9g}") if isinstance(v, float) else v for v in row)


PARTITION_JOBS = [
    stock_movements.apply_stock_transfers,
    stock_movements.apply_inventory_changes,
    stock_movements.position_running_balance,
    replenishment_jobs.reorder_points,
    ingestion.ingest_supplier_deliveries,
    inventory_reports.aging_matrix,
    supplier_scoring.supplier_scorecard,
]


@pytest.mark.parametrize("job", PARTITION_JOBS, ids=[j.__name__ for j in PARTITION_JOBS])
def test_results_do_not_depend_on_partition_count(spark, data_root, job):
    base = f"{data_root}/odd"
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(sorted((_rounded(r) for r in job(spark, base).collect()), key=str))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    assert results[0] == results[1]


PYTHON_NODES = ["BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonMapInArrow", "FlatMapGroupsInPandas"]

# Jobs that must stay inside the JVM and never gather a table into one partition.
JVM_ONLY = [
    inventory_reports.reorder_report, inventory_reports.inventory_status, inventory_reports.aging_matrix,
    inventory_reports.stock_trend, supplier_scoring.supplier_scorecard, supplier_scoring.supplier_rating,
    replenishment_jobs.reorder_points, replenishment_jobs.monthly_outflow_by_category,
    replenishment_jobs.demand_forecast, stock_movements.post_inventory_transactions,
    stock_movements.position_running_balance, stock_movements.validate_transfer_requests,
    ingestion.classify_delivery_rows, ingestion.ingest_supplier_deliveries, maintenance.orphan_references,
    maintenance.duplicate_keys, maintenance.validate_master_data,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_plan_has_no_python_and_no_single_partition(spark, data_root, job):
    plan = job(spark, f"{data_root}/sf0.01")._jdf.queryExecution().executedPlan().toString()
    assert not [n for n in PYTHON_NODES if n in plan]
    assert "SinglePartition" not in plan
