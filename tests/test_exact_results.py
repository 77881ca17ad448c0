"""Results held against exact fractions, filters that name times, and reruns of older loads."""

from __future__ import annotations

import os
import time
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

import pyarrow.parquet as pq

from stockflow.functions.columns import month_key
from stockflow.operators import product_feed as pf
from stockflow.operators import quality as q
from stockflow.operators import reports
from stockflow.plans import ingestion, maintenance
from stockflow.plans import supplier_scoring as sp
from stockflow.sources import read_table
from tests.oracle import assert_same


def _half_away(value: Fraction) -> Decimal:
    hundredths = (abs(value) * 200 + 1) // 2
    return Decimal(int(hundredths if value >= 0 else -hundredths)) / 100


def test_monthly_ratings_and_order_counts_at_a_larger_scale(spark, data_root):
    base = f"{data_root}/sf0.1"
    groups = defaultdict(list)
    for r in read_table(spark, base, "supplier_performance").withColumn("month", month_key("performance_month")).collect():
        if r["month"] is not None:
            groups[r["supplier_id"], r["month"]].append(r)

    def mean(values: list) -> Fraction | None:
        return sum(values, Fraction(0)) / len(values) if values else None

    expected = {}
    for key, rows in groups.items():
        a = mean([Fraction(r["quality_rating"]) for r in rows if r["quality_rating"] is not None])
        b = mean([Fraction(int(r["delivery_date"] <= r["promised_date"])) for r in rows])
        c = mean([Fraction(r["qty_delivered"] - r["qty_rejected"], r["qty_delivered"]) for r in rows
                  if r["qty_delivered"] and r["qty_rejected"] is not None])
        expected[key] = None if a is None or c is None else _half_away(a / 2 + b * 3 / 10 + c / 5)
    got = {(r["supplier_id"], r["month"]): r["rating"] for r in sp.supplier_monthly_rating(spark, base).collect()}
    assert got == expected
    counts = {(r["supplier_id"], r["month"]): r["approx_pos"] for r in sp.approx_supplier_po_counts(spark, base).collect()}
    for key, rows in groups.items():
        exact = len({r["po_number"] for r in rows} - {None})
        assert abs(counts[key] - exact) <= 0.05 * exact


def test_mean_cost_is_rounded_once(spark):
    """10,001 products at 1.00 and 10,000 at 1.01: their mean lies just below a half cent."""
    good = spark.range(20001).selectExpr("'C' categories", "date'2025-01-01' created_date", "1.000BD weight_kg",
                                         "CAST(IF(id < 10001, 1.00, 1.01) AS DECIMAL(10,2)) unit_cost")
    assert pf.daily_summary(good).first()["avg_unit_cost"] == Decimal("1.00")


def test_report_date_filter_ignores_the_python_time_zone(spark, data_root):
    base = f"{data_root}/sf0.01"
    stored = pq.read_table(f"{base}/inventory_master.parquet")["last_movement"].drop_null()[0].as_py()
    tables = [read_table(spark, base, t) for t in ("inventory_master", "products", "locations")]
    before = os.environ.get("TZ")
    os.environ["TZ"] = "America/New_York"
    time.tzset()
    try:
        found = reports.inventory_status(*tables, dates=[stored]).collect()
    finally:
        os.environ.pop("TZ") if before is None else os.environ.update(TZ=before)
        time.tzset()
    assert found and all(r["last_movement"] == stored for r in found)


def test_report_filters_keep_named_values(spark, data_root):
    base = f"{data_root}/sf0.01"
    tables = [read_table(spark, base, t) for t in ("inventory_master", "products", "locations")]
    everything = reports.inventory_status(*tables).collect()
    place, kind = everything[0]["location_name"], everything[0]["categories"]
    found = reports.inventory_status(*tables, location_names=[place], categories=[kind]).collect()
    assert sorted(map(str, found)) == sorted(str(r) for r in everything if (r["location_name"], r["categories"]) == (place, kind))


def test_id_repair_at_a_larger_scale(spark, data_root):
    base = f"{data_root}/sf0.1"
    assert maintenance.remap_product_ids(spark, base).count() > 0
    assert_same(maintenance.remap_product_ids(spark, base), base, maintenance.REMAP_PRODUCT_IDS_SQL)


def test_of_irregular_ids_with_one_form_the_first_is_mapped(spark):
    products = spark.createDataFrame([("p1",), (" P1 ",), ("P2",)], "product_id string")
    assert {r["old_product_id"]: r["new_product_id"] for r in q.product_id_mapping(products).collect()} == {
        " P1 ": "P1", "p1": None}


def test_rerunning_an_older_load_changes_no_log(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    feed, orders, suppliers, target = (read_table(spark, base, t) for t in (
        "delivery_feed", "purchase_orders", "suppliers", "supplier_performance"))

    def load(day: int) -> None:
        ingestion.load_deliveries(spark, feed, orders, suppliers, target, scratch, datetime(2026, 1, day))

    def logs() -> list:
        runs = spark.read.parquet(f"{scratch}/etl_run_log").select("batch_id", "run_id", "message", "rows_read")
        return [sorted(map(str, t.collect())) for t in (runs, spark.read.parquet(f"{scratch}/etl_error_log"))]

    load(1)
    load(2)
    before = logs()
    load(1)
    assert logs() == before
