"""Feed ingestion jobs against their SQL statement, plus the full loads' written outputs."""

from __future__ import annotations

from datetime import datetime

import pytest

from stockflow.operators import deliveries as dl
from stockflow.plans import ingestion as ig
from stockflow.sources import read_table
from stockflow.sources.schemas import DELIVERY_FEED, PURCHASE_ORDERS, SUPPLIERS
from tests.oracle import assert_same, duck_rows

CASES = [
    (ig.classify_delivery_rows, ig.CLASSIFY_DELIVERY_ROWS_SQL),
    (ig.ingest_supplier_deliveries, ig.INGEST_SUPPLIER_DELIVERIES_SQL),
    (ig.load_product_feed, ig.LOAD_PRODUCT_FEED_SQL),
    (ig.product_feed_rejects, ig.PRODUCT_FEED_REJECTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_error_log_has_one_entry_per_rejected_row(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    log = ig.delivery_error_log(spark, base).collect()
    _, routed = duck_rows(base, ig.CLASSIFY_DELIVERY_ROWS_SQL)
    rejected = {(f, n): (r, c) for f, n, r, c in routed if r != "good"}
    assert {(r["file_name"], r["line_no"]): (r["err_code"], r["err_column"]) for r in log} == rejected
    assert len({r["err_id"] for r in log}) == len(log)
    assert all(r["batch_id"] == ig.BATCH_ID and r["logged_ts"] == ig.AS_OF_TS for r in log)


def test_routes_on_built_rows(spark):
    # Made-up feed rows, one per route, for the test.
    rows = [
        ("Supplier_1.csv", 1, "P1", "S1", "PO1", "2025-01-02", "2025-01-01", " 4.5 ", " 10 ", "", "01/2025"),
        ("Supplier_1.csv", 2, "P2", "S1", "PO1", "2025-01-02", "2025-01-01", "4.5", "10", "1", "01/2025 (late)"),
        ("Supplier_1.csv", 3, "P3", "  ", "PO1", "2025-01-02", "2025-01-01", "4.5", "10", "1", "01/2025"),
        ("Supplier_1.csv", 4, "P4", "S1", "PO9", "2025-01-02", "2025-01-01", "4.5", "10", "1", "01/2025"),
        ("Supplier_1.csv", 5, "P5", "S9", "PO1", "2025-01-02", "2025-01-01", "4.5", "10", "1", "01/2025"),
        ("Supplier_1.csv", 6, "P6", "S1", "PO1", "2025-02-30", "2025-01-01", "4.5", "10", "1", "01/2025"),
        ("Supplier_1.csv", 7, "P7", "S1", "PO1", "2025-01-02", "2025-01-01", "4.5", "10.0", "1", "01/2025"),
        ("Supplier_1.csv", 8, "P8", " S1", "PO1", "2025-01-02", "2025-01-01", "4.5", "10", "1", "01/2025"),
        ("supplier_2.csv", 1, "P9", "S1", "PO1", "2025-01-02", "2025-01-01", "4.5", "10", "1", "01/2025"),
        ("Supplier_3.csv.bak", 1, "P10", "S1", "PO1", "2025-01-02", "2025-01-01", "4.5", "10", "1", "01/2025"),
    ]
    feed = spark.createDataFrame(rows, DELIVERY_FEED)
    orders = spark.createDataFrame([("PO1", "S1", None, None, None, None, "DELIVERED", "u")], PURCHASE_ORDERS)
    suppliers = spark.createDataFrame([("S1", "One", "DE", "OEM", None, 10, "NET30", "ISO", "Y")], SUPPLIERS)
    got = {r["line_no"]: (r["route"], r["err_column"]) for r in dl.routes(dl.classify(feed, orders, suppliers))
           .collect() if r["file_name"] == "Supplier_1.csv"}
    assert got == {
        1: ("good", None), 2: ("too_wide", "performance_month"), 3: ("blank_key", "supplier_id"),
        4: ("unknown_po", "po_number"), 5: ("unknown_supplier", "supplier_id"), 6: ("bad_date", "delivery_date"),
        7: ("bad_number", "qty_delivered"), 8: ("unknown_supplier", "supplier_id"),
    }
    assert dl.classify(feed, orders, suppliers).count() == 8
    typed = dl.typed_deliveries(dl.classify(feed, orders, suppliers)).first()
    assert (str(typed["quality_rating"]), typed["qty_delivered"], typed["qty_rejected"],
            typed["performance_month"]) == ("4.5", 10, None, "2025-01")


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def test_full_delivery_load_is_repeatable(spark, data_root, scratch):
    base = f"{data_root}/odd"
    tables = {n: read_table(spark, base, n) for n in ["delivery_feed", "purchase_orders", "suppliers",
                                                        "supplier_performance"]}
    as_of = datetime(2026, 1, 1, 2, 0, 0)
    args = (tables["delivery_feed"], tables["purchase_orders"], tables["suppliers"], tables["supplier_performance"],
            scratch, as_of)
    first = ig.load_deliveries(spark, *args)
    snap1 = _sorted(spark.read.parquet(first["snapshot"]).collect())
    second = ig.load_deliveries(spark, *args)
    snap2 = _sorted(spark.read.parquet(second["snapshot"]).collect())
    assert first["batch_id"] == second["batch_id"] == "SD_20260101020000"
    assert snap1 == snap2
    assert first["counts"]["read"] == first["counts"]["good"] + first["counts"]["rejected"]
    errors = spark.read.parquet(f"{scratch}/etl_error_log")
    assert errors.count() == first["counts"]["rejected"]
    staged = spark.read.parquet(f"{scratch}/stg_supplier_delivery")
    dated = dl.classify(tables["delivery_feed"], tables["purchase_orders"], tables["suppliers"]).filter(
        "delivery_date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$' AND promised_date RLIKE '^[0-9]{4}-[0-9]{2}-[0-9]{2}$'")
    assert staged.count() == dated.count() < first["counts"]["read"]
    assert staged.filter(staged.batch_id != "SD_20260101020000").count() == 0
    runs = spark.read.parquet(f"{scratch}/etl_run_log").collect()
    assert len(runs) == 1 and runs[0]["status"] == "SUCCESS" and runs[0]["start_ts"] <= runs[0]["end_ts"]
    _, expected = duck_rows(base, ig.INGEST_SUPPLIER_DELIVERIES_SQL)
    assert len(snap1) == len(expected)


def test_product_feed_files_account_for_every_row(spark, data_root, scratch):
    base = f"{data_root}/odd"
    feed = read_table(spark, base, "product_feed")
    counts = ig.load_product_feed_files(feed, scratch)
    assert counts["read"] == feed.count() == counts["good"] + counts["rejected"]
    summary = spark.read.option("header", True).csv(f"{scratch}/product_daily_summary")
    assert summary.columns == ["categories", "created_date", "total_weight", "avg_unit_cost", "product_count"]
    assert sum(int(r["product_count"]) for r in summary.collect()) == counts["good"]
    assert spark.read.option("header", True).csv(f"{scratch}/product_rejects").count() == counts["rejected"]


def test_purge_keeps_other_batches(spark):
    from stockflow.sources.schemas import STG_SUPPLIER_DELIVERY

    # Made-up staging rows of two batches.
    rows = [("B1", "P1", "S", "PO", "2025-01-01", "2025-01-02", None, None, None, None, None, "f", 2),
            ("B1", "P2", "S", "PO", "2025-1-01", "2025-01-02", None, None, None, None, None, "f", 3),
            ("B1", "P3", "S", "PO", "2025-01-01", None, None, None, None, None, None, "f", 4),
            ("B2", "P4", "S", "PO", None, None, None, None, None, None, None, "g", 2)]
    staging = spark.createDataFrame(rows, STG_SUPPLIER_DELIVERY)
    assert sorted(r["performance_id"] for r in dl.purge_bad_dates(staging, "B1").collect()) == ["P1", "P4"]


def test_loads_number_runs_and_errors_across_batches(spark, data_root, scratch):
    from stockflow.operators import logs as lg

    base = f"{data_root}/odd"
    tables = {n: read_table(spark, base, n) for n in ["delivery_feed", "purchase_orders", "suppliers",
                                                        "supplier_performance"]}
    args = (tables["delivery_feed"], tables["purchase_orders"], tables["suppliers"], tables["supplier_performance"],
            scratch)
    first = ig.load_deliveries(spark, *args, datetime(2026, 1, 1, 2))
    second = ig.load_deliveries(spark, *args, datetime(2026, 1, 2, 2))
    again = ig.load_deliveries(spark, *args, datetime(2026, 1, 2, 2))
    assert (first["run_id"], second["run_id"], again["run_id"]) == (1, 2, 2)
    errors = spark.read.parquet(f"{scratch}/etl_error_log")
    assert errors.select("err_id").distinct().count() == errors.count() == 2 * first["counts"]["rejected"]
    latest = lg.latest_runs(spark.read.parquet(f"{scratch}/etl_run_log").drop("batch_id")).collect()
    assert [(r["package_name"], r["run_id"]) for r in latest] == [(dl.PACKAGE_NAME, 2)]
