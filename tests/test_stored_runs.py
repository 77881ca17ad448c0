"""Jobs that store their results: every output is read back, and a second run continues the ids of the first."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from stockflow.plans import replenishment_jobs as rj
from stockflow.plans import stock_movements as sm
from stockflow.plans import stored_runs as sr
from stockflow.plans.maintenance import STORED, remap_product_ids
from stockflow.sources import load_tables, read_table

AS_OF = datetime(2026, 1, 1)


def _same(left, right) -> bool:
    right = right.select(*left.columns)
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def _ids(spark, folder: str, column: str, prefix: str) -> list[int]:
    return sorted(int(r[0].removeprefix(prefix)) for r in spark.read.parquet(folder).select(column).collect())


def _continues(spark, first: dict, second: dict, table: str, column: str, prefix: str) -> None:
    ids = _ids(spark, first[table], column, prefix) + _ids(spark, second[table], column, prefix)
    assert ids == list(range(1, len(ids) + 1)) and len(ids) > 1


def test_recalculation(spark, data_root, scratch):
    base = f"{data_root}/odd"
    inv = read_table(spark, base, "inventory_master")
    first, second = (sr.store_recalculation(inv, rj.points(spark, base), scratch, run, AS_OF, "tester") for run in "ab")
    assert _same(spark.read.parquet(first["inventory_master"]), rj.recalc_reorder_levels(spark, base))
    _continues(spark, first, second, "audit_trail", "audit_id", "AUD-")
    _continues(spark, first, second, "reorder_alerts", "alert_id", "ALR-")
    with pytest.raises(AnalysisException):
        sr.store_recalculation(inv, rj.points(spark, base), scratch, "a", AS_OF, "tester")


def test_recalculation_of_one_position_leaves_the_others(spark, data_root, scratch):
    base = f"{data_root}/sf0.001"
    inv = read_table(spark, base, "inventory_master")
    product, location = rj.one_position(spark, base)
    done = sr.store_recalculation(inv, rj.position_point(spark, base, product, location), scratch, "a", AS_OF, "tester")
    here = (F.col("product_id") == product) & (F.col("location_id") == location)
    table = spark.read.parquet(done["inventory_master"])
    assert _same(table.filter(~here), inv.filter(~here))
    assert _same(table.filter(here), rj.recalc_one_position(spark, base))
    assert spark.read.parquet(done["audit_trail"]).count() == 1
    assert sr.store_recalculation(inv, rj.position_point(spark, base, "none", location), scratch, "b", AS_OF, "x") == {}


def test_posting(spark, data_root, scratch):
    base = f"{data_root}/odd"
    txns, inv = read_table(spark, base, "inventory_transactions"), read_table(spark, base, "inventory_master")
    done = sr.store_posting(txns, inv, scratch, "a", AS_OF)
    accepted, rejected = (spark.read.parquet(done[f"{x}_transactions"]) for x in ("accepted", "rejected"))
    assert accepted.count() + rejected.count() == txns.select("transaction_id").distinct().count()
    assert rejected.filter("reason is null").isEmpty()
    assert _same(spark.read.parquet(done["inventory_master"]), sm.post_and_stamp(spark, base)["inventory"])


def test_transfers(spark, data_root, scratch):
    base = f"{data_root}/odd"
    requests, inv = read_table(spark, base, "transfer_requests"), read_table(spark, base, "inventory_master")
    first = sr.store_transfers(requests, inv, scratch, "a", AS_OF, "tester")
    after = spark.read.parquet(first["inventory_master"])
    second = sr.store_transfers(requests, after, scratch, "b", AS_OF, "tester")
    assert _same(spark.read.parquet(first["transfer_results"]), sm.apply_stock_transfers(spark, base))
    # Units moved from or to a position of unknown stock cannot be added up, so those products are left out.
    unknown = inv.filter("current_stock is null").select("product_id")
    before, now = (t.join(unknown, "product_id", "left_anti").groupBy("product_id").agg(F.sum("current_stock"))
                   for t in (inv, after))
    assert _same(before, now) and not before.isEmpty()
    _continues(spark, first, second, "stock_transfers", "transfer_id", "TRAN-")
    _continues(spark, first, second, "audit_trail", "audit_id", "AUD-")


def test_keyed_changes(spark, data_root, scratch):
    base = f"{data_root}/odd"
    inv, changes = read_table(spark, base, "inventory_master"), read_table(spark, base, "inventory_changes")
    first, second = (sr.store_changes(inv, changes, scratch, run) for run in "ab")
    assert _same(spark.read.parquet(first["inventory_master"]), sm.apply_inventory_changes(spark, base))
    stored = spark.read.parquet(first["audit_trail"]).count() + spark.read.parquet(first["rejected_changes"]).count()
    assert stored == changes.count()
    _continues(spark, first, second, "audit_trail", "audit_id", "AUD-")


def test_id_repair(spark, data_root, scratch):
    base = f"{data_root}/sf0.1"
    done = sr.store_id_repair(load_tables(spark, base, STORED), scratch, "a")
    moved = spark.read.parquet(done["product_id_changes"])
    assert _same(moved, remap_product_ids(spark, base)) and not moved.isEmpty()
    gone = moved.filter("new_product_id is not null").select(F.col("old_product_id").alias("product_id"))
    for name in ("products", "inventory_master", "inventory_transactions", "po_line_items"):
        table = spark.read.parquet(done[name])
        assert table.count() == read_table(spark, base, name).count()
        assert table.join(gone, "product_id", "left_semi").isEmpty()
