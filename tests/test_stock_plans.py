"""Restored positions, rebalancing, order fulfilment and log checks against their SQL, and on small built rows."""

from __future__ import annotations

from datetime import datetime

import pytest

from stockflow.operators.rebalancing import plan_rebalancing
from stockflow.plans import maintenance, replenishment_jobs, stock_movements, supplier_scoring
from stockflow.sources.schemas import INVENTORY_MASTER
from tests.oracle import assert_same

CASES = [
    (stock_movements.inventory_as_of, stock_movements.INVENTORY_AS_OF_SQL),
    (replenishment_jobs.plan_stock_rebalancing, replenishment_jobs.PLAN_STOCK_REBALANCING_SQL),
    (supplier_scoring.purchase_order_fulfilment, supplier_scoring.PURCHASE_ORDER_FULFILMENT_SQL),
    (maintenance.validate_operational_tables, maintenance.VALIDATE_OPERATIONAL_TABLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


def test_after_the_last_entry_the_inventory_is_the_stored_one(spark, data_root):
    base = f"{data_root}/odd"
    now = stock_movements.inventory_as_of(spark, base, datetime(2100, 1, 1))
    assert_same(now, base, "SELECT product_id, location_id, current_stock, reorder_level, max_stock_level, safety_stock, "
                           "CAST(last_movement AS DATE) AS last_movement, unit_cost FROM inventory_master")


def test_rebalancing_fills_the_largest_shortage_first_and_breaks_ties_by_location(spark):
    def position(location, stock, reorder, maximum=None, safety=0):
        return ("I" + location, "P", location, stock, reorder, maximum, safety, None, None)

    inv = spark.createDataFrame([
        position("A", 0, 30), position("B", 0, 30), position("C", 0, 50, 40),  # short by 30, 30 and 40
        position("D", 60, 10), position("E", 60, 0, None, 10),  # 50 to spare each
        position("F", 5, 5), position("G", None, 10), position("H", 500, 0, None, None)], INVENTORY_MASTER)
    got = {tuple(r) for r in plan_rebalancing(inv).collect()}
    assert got == {("P", "D", "C", 40), ("P", "D", "A", 10), ("P", "E", "A", 20), ("P", "E", "B", 30)}
