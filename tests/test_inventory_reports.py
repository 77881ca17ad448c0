"""Inventory reports against their SQL statement, at sf0.01 and on the odd tables."""

from __future__ import annotations

from decimal import Decimal

import pytest

from stockflow.operators import reports
from stockflow.plans import inventory_reports as ir
from stockflow.sources import read_table
from stockflow.sources.schemas import INVENTORY_MASTER, PRODUCTS
from tests.oracle import assert_same

CASES = [
    (ir.reorder_report, ir.REORDER_REPORT_SQL),
    (ir.reorder_shortfall, ir.REORDER_SHORTFALL_SQL),
    (ir.inventory_status, ir.INVENTORY_STATUS_SQL),
    (ir.inventory_subtotals, ir.INVENTORY_SUBTOTALS_SQL),
    (ir.stock_trend, ir.STOCK_TREND_SQL),
    (ir.inventory_aging, ir.INVENTORY_AGING_SQL),
    (ir.aging_matrix, ir.AGING_MATRIX_SQL),
    (ir.aging_totals, ir.AGING_TOTALS_SQL),
    (ir.active_categories, ir.ACTIVE_CATEGORIES_SQL),
    (ir.active_product_names, ir.ACTIVE_PRODUCT_NAMES_SQL),
    (ir.location_names, ir.LOCATION_NAMES_SQL),
    (ir.movement_dates, ir.MOVEMENT_DATES_SQL),
    (ir.stocked_locations, ir.STOCKED_LOCATIONS_SQL),
    (ir.stock_values, ir.STOCK_VALUES_SQL),
    (ir.reconcile_inventory, ir.RECONCILE_INVENTORY_SQL),
    (ir.variance_exceptions, ir.VARIANCE_EXCEPTIONS_SQL),
    (ir.abc_classes, ir.ABC_CLASSES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


def test_abc_classes_split_a_hot_ranking_across_partitions(spark):
    # Made-up products: P00 holds most of the value; the rest share the remainder evenly.
    products = spark.createDataFrame(
        [(f"P{i:02d}", f"n{i}", "C", Decimal("1.00"), Decimal("1.000"), "Y", "Y", None, None) for i in range(40)],
        PRODUCTS)
    inv = spark.createDataFrame(
        [("I00", "P00", "L", 900, 0, 0, 0, None, Decimal("1.00"))]
        + [(f"I{i:02d}", f"P{i:02d}", "L", 10, 0, 0, 0, None, Decimal("1.00")) for i in range(1, 40)]
        + [("IX", "P05", "M", None, 0, 0, 0, None, Decimal("9.99"))], INVENTORY_MASTER)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        rows = {r["product_id"]: r for r in reports.abc_classes(inv, products).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    total = 900 + 39 * 10
    assert rows["P00"]["abc_class"] == "A" and float(rows["P00"]["cumulative_value"]) == 900
    ordered = [f"P{i:02d}" for i in range(1, 40)]
    for k, p in enumerate(ordered, start=1):
        cum = 900 + 10 * k
        assert float(rows[p]["cumulative_value"]) == cum
        share = cum / total
        assert rows[p]["abc_class"] == ("A" if share <= 0.8 else "B" if share <= 0.95 else "C")


def test_reconciliation_files_split_every_position(spark, data_root, scratch):
    inv = read_table(spark, f"{data_root}/odd", "inventory_master")
    counts = ir.reconcile_inventory_files(inv, scratch)
    assert counts["positions"] == inv.count() == counts["exceptions"] + counts["normal"]

    def rows(name):
        return spark.read.option("header", True).csv(f"{scratch}/{name}").count()

    assert (rows("reconciled"), rows("variance_exceptions"), rows("variance_normal")) == \
        (counts["positions"], counts["exceptions"], counts["normal"])
    assert counts["exceptions"] == ir.variance_exceptions(spark, f"{data_root}/odd").count()
