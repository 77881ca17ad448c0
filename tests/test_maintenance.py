"""Table maintenance jobs against their SQL statement, and the rule checks on small built rows."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from stockflow.operators import quality as q
from stockflow.plans import maintenance as mt
from stockflow.sources import load_tables
from stockflow.sources.schemas import INVENTORY_MASTER, INVENTORY_TRANSACTIONS, PO_LINE_ITEMS, PRODUCTS
from tests.oracle import assert_same, duck_rows

CASES = [
    (mt.duplicate_keys, mt.DUPLICATE_KEYS_SQL),
    (mt.orphan_references, mt.ORPHAN_REFERENCES_SQL),
    (mt.remap_product_ids, mt.REMAP_PRODUCT_IDS_SQL),
    (mt.po_line_totals, mt.PO_LINE_TOTALS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


def _products(spark, ids):
    rows = [(i, "name", "CAT", Decimal("1.00"), Decimal("1.000"), "Y", "Y", date(2024, 1, 1), None) for i in ids]
    return spark.createDataFrame(rows, PRODUCTS)


def test_row_rules_on_built_rows(spark):
    products = spark.createDataFrame([
        ("P1", "ok", "CAT", Decimal("1.00"), Decimal("1.000"), "Y", "Y", date(2024, 1, 1), None),
        ("P2", None, "CAT", Decimal("-1.00"), Decimal("0.000"), "X", None, date(2024, 1, 1), None),
        ("P3-THIS-ID-IS-TOO-LONG", "ok", "CAT", None, Decimal("2.000"), "N", "N", date(2024, 1, 1), None),
    ], PRODUCTS)
    got = {(r["row_key"], r["rule"], r["column_name"])
           for r in q.row_violations(products, "products", q.RULES["products"]).collect()}
    assert got == {
        ("P2", "not_null", "product_name"), ("P2", "unit_cost_min", "unit_cost"),
        ("P2", "weight_positive", "weight_kg"), ("P2", "automotive_grade_domain", "automotive_grade"),
        ("P3-THIS-ID-IS-TOO-LONG", "not_null", "unit_cost"), ("P3-THIS-ID-IS-TOO-LONG", "max_length", "product_id"),
    }


def test_validate_lists_keys_and_references(spark):
    tables = {
        "products": _products(spark, ["P1", "P1"]),
        "inventory_master": spark.createDataFrame([
            ("I1", "P1", "L1", 1, 1, 1, 1, None, None),
            ("I2", "P9", "L1", 1, 1, 1, 1, None, None),
        ], INVENTORY_MASTER),
    }
    rules = {n: q.RULES[n] for n in tables}
    refs = [r for r in q.REFERENCES if r[0] in tables and r[2] in tables]
    got = {(r["table_name"], r["row_key"], r["rule"]) for r in q.validate_tables(tables, rules, refs).collect()}
    assert got == {("products", "P1", "duplicate_primary_key"), ("inventory_master", "I2", "foreign_key")}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_validation_finds_what_the_single_checks_find(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    tables = load_tables(spark, base, mt.STORED)
    got = Counter(map(tuple, mt.validate_master_data(spark, base).collect()))
    rows = Counter(tuple(r) for t, rules in q.RULES.items() for r in q.row_violations(tables[t], t, rules).collect())
    orphans = Counter((t, key, "foreign_key", column, value)
                      for t, key, column, value in duck_rows(base, mt.ORPHAN_REFERENCES_SQL)[1])
    keys = Counter((t.split(":")[0], key, str(n)) for t, key, n in duck_rows(base, mt.DUPLICATE_KEYS_SQL)[1])
    repeated = Counter({v: n for v, n in got.items() if v[2].startswith("duplicate_")})
    assert got - repeated == rows + orphans
    # Duplicate locations and suppliers are only listed by the validation.
    assert Counter((t, key, n) for t, key, _, _, n in repeated.elements() if t not in ("locations", "suppliers")) == keys


def test_validation_lists_every_repeat_and_null(spark):
    rows = [("I1", None, "L1", -1, 1, 1, 1, None, None)] * 20_001 + [("I2", "P9", None, 1, 1, 1, 1, None, None)] * 2
    tables = {"products": _products(spark, ["P1"]), "inventory_master": spark.createDataFrame(rows, INVENTORY_MASTER)}
    got = Counter((r["row_key"], r["rule"], r["column_name"], r["value"]) for r in q.validate_tables(tables).collect())
    assert got == {
        ("I1", "not_null", "product_id", None): 20_001, ("I1", "current_stock_min", "current_stock", "-1"): 20_001,
        ("I2", "not_null", "location_id", None): 2, ("I2", "foreign_key", "product_id", "P9"): 1,
        ("I1", "duplicate_primary_key", "inventory_id", "20001"): 1, ("I2", "duplicate_primary_key", "inventory_id", "2"): 1,
        (None, "duplicate_position", "product_id,location_id", "20001"): 1,
        (None, "duplicate_position", "product_id,location_id", "2"): 1,
    }
    empty = {name: df.limit(0) for name, df in tables.items()}
    assert q.validate_tables(empty).count() == 0


def test_remap_moves_children_and_leaves_taken_forms(spark):
    products = _products(spark, [" p1 ", "P2", "p2", "P3"])
    inv = spark.createDataFrame([("I1", " p1 ", "L1", 1, 1, 1, 1, None, None),
                                 ("I2", "P1", "L2", 1, 1, 1, 1, None, None),
                                 ("I3", "p2", "L1", 1, 1, 1, 1, None, None)], INVENTORY_MASTER)
    txns = spark.createDataFrame([("T1", " p1 ", "L1", "RECEIPT", 1, None, None, None, "u"),
                                  ("T1", " p1 ", "L1", "RECEIPT", 1, None, None, None, "u")], INVENTORY_TRANSACTIONS)
    lines = spark.createDataFrame([("LN1", "PO1", "P3", 1, Decimal("2.50"))], PO_LINE_ITEMS)
    out = q.remap_product_ids({"products": products, "inventory_master": inv, "inventory_transactions": txns,
                               "po_line_items": lines})
    summary = {r["old_product_id"]: (r["new_product_id"], r["positions"], r["transactions"], r["lines"])
               for r in out["summary"].collect()}
    assert summary == {" p1 ": ("P1", 2, 1, 0), "p2": (None, 1, 0, 0)}
    assert sorted(r["product_id"] for r in out["products"].collect()) == ["P1", "P2", "P3", "p2"]
    assert {r["inventory_id"]: r["product_id"] for r in out["inventory_master"].collect()} == \
        {"I1": "P1", "I2": "P1", "I3": "p2"}
    assert {r["product_id"] for r in out["inventory_transactions"].collect()} == {"P1"}
    assert out["orphans"].count() == 0


def test_line_total_is_exact_and_null_safe(spark):
    lines = spark.createDataFrame([("L1", "PO", "P", 3, Decimal("19.99")), ("L2", "PO", "P", None, Decimal("1.00")),
                                   ("L3", "PO", "P", 7, None)], PO_LINE_ITEMS)
    got = {r["line_id"]: r["line_total"] for r in q.line_totals(lines).collect()}
    assert got == {"L1": Decimal("59.97"), "L2": None, "L3": None}


def test_defaults_fill_only_omitted_columns(spark):
    rows = spark.createDataFrame([("P1", "n", "C", Decimal("1.00"), Decimal("1.000"), "Y", None)],
                                 "product_id string, product_name string, categories string, unit_cost decimal(10,2), "
                                 "weight_kg decimal(10,3), automotive_grade string, active_status string")
    got = q.apply_defaults(rows, "products", datetime(2026, 1, 5, 10, 30), "loader").first()
    assert got["active_status"] is None  # given explicitly as NULL, so kept
    assert got["created_date"] == date(2026, 1, 5) and got["last_updated_date"] is None
    lines = spark.createDataFrame([("L1", "PO", "P", 4, Decimal("2.50"))],
                                  "line_id string, po_number string, product_id string, quantity bigint, "
                                  "unit_price decimal(12,2)")
    assert q.apply_defaults(lines, "po_line_items", datetime(2026, 1, 5), "loader").first()["line_total"] == \
        Decimal("10.00")
    inv = spark.createDataFrame([("I1", "P", "L")], "inventory_id string, product_id string, location_id string")
    assert q.apply_defaults(inv, "inventory_master", datetime(2026, 1, 5), "loader").first()["current_stock"] == 0
