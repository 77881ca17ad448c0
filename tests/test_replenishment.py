"""Replenishment jobs against their SQL statement, plus the reorder-point rules on small built rows."""

from __future__ import annotations

import math
from datetime import date, datetime

import pytest

from stockflow.operators import replenishment as rp
from stockflow.plans import replenishment_jobs as rj
from stockflow.sources.schemas import INVENTORY_MASTER, INVENTORY_TRANSACTIONS, PO_LINE_ITEMS, PURCHASE_ORDERS
from tests.oracle import assert_same, duck_rows

CASES = [
    (rj.daily_demand, rj.DAILY_DEMAND_SQL),
    (rj.demand_statistics, rj.DEMAND_STATISTICS_SQL),
    (rj.product_lead_times, rj.PRODUCT_LEAD_TIMES_SQL),
    (rj.reorder_points, rj.REORDER_POINTS_SQL),
    (rj.recalc_reorder_levels, rj.RECALC_REORDER_LEVELS_SQL),
    (rj.reorder_alerts, rj.REORDER_ALERTS_SQL),
    (rj.check_reorder_levels, rj.CHECK_REORDER_LEVELS_SQL),
    (rj.replenishment_shortlist, rj.REPLENISHMENT_SHORTLIST_SQL),
    (rj.monthly_outflow_by_category, rj.MONTHLY_OUTFLOW_BY_CATEGORY_SQL),
    (rj.stock_cover, rj.STOCK_COVER_SQL),
    (rj.demand_forecast, rj.DEMAND_FORECAST_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_lead_quantiles_within_rank_error(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    _, rows = duck_rows(base, rj.LEAD_DAYS_SQL)
    values: dict[str, list[int]] = {}
    for p, d in rows:
        values.setdefault(p, []).append(d)
    got = rj.approx_lead_time_quantiles(spark, base).collect()
    assert {r["product_id"] for r in got} == set(values)
    for r in got:
        v = sorted(values[r["product_id"]])
        n = len(v)
        assert r["lines"] == n
        for q, reported in ((0.5, r["p50_days"]), (0.9, r["p90_days"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(v) if x == reported]
            assert ranks, (r, q)
            assert min(abs(k - target) for k in ranks) <= max(1, 0.01 * n), (r, q)


def test_recalc_one_position_matches_full_recalc(spark, data_root):
    base = f"{data_root}/sf0.01"
    one = rj.recalc_one_position(spark, base).collect()
    product, location = rj.one_position(spark, base)
    full = rj.recalc_reorder_levels(spark, base)
    expected = full.filter((full.product_id == product) & (full.location_id == location)).collect()
    assert len(one) == 1 and one == expected


def test_recalc_unknown_position_gives_no_row(spark, data_root):
    base = f"{data_root}/sf0.01"
    assert rj.recalc_position(spark, base, "NO-SUCH-PRODUCT", "NOWHERE").count() == 0


def _inv(spark, rows):
    return spark.createDataFrame(rows, INVENTORY_MASTER)


def test_point_rules(spark):
    # Made-up positions: P1 has demand on two days, P2 none, P3 a NULL max, P4 a negative lead time.
    inv = _inv(spark, [
        ("I1", "P1", "L1", 10, 5, 1000, 1, None, None),
        ("I2", "P2", "L1", 10, 5, 1000, 1, None, None),
        ("I3", "P3", "L1", 0, 5, None, 1, None, None),
        ("I4", "P4", "L1", 0, 5, 100, 1, None, None),
    ])
    t = datetime(2025, 12, 20)
    txns = spark.createDataFrame([
        ("T1", "P1", "L1", "ISSUE", 10, None, t, None, "u"),
        ("T1", "P1", "L1", "ISSUE", 10, None, t, None, "u"),
        ("T2", "P1", "L1", "TRANSFER", -30, None, datetime(2025, 12, 21), None, "u"),
        ("T3", "P1", "L1", "RECEIPT", 50, None, datetime(2025, 12, 21), None, "u"),
        ("T4", "P3", "L1", "ISSUE", -7, None, t, None, "u"),
        ("T5", "P1", "L1", "ISSUE", 99, None, datetime(2020, 1, 1), None, "u"),
    ], INVENTORY_TRANSACTIONS)
    orders = spark.createDataFrame([
        ("PO1", "S", date(2025, 1, 10), date(2025, 1, 20), date(2025, 1, 5), None, "DELIVERED", "u"),
    ], PURCHASE_ORDERS)
    lines = spark.createDataFrame([("LN1", "PO1", "P4", 1, None)], PO_LINE_ITEMS)
    out = {r["inventory_id"]: r for r in
           rp.reorder_points(inv, txns, orders, lines, date(2026, 1, 1), 90, 0.95, 0.90, 14).collect()}
    # P1: days 10 and 30 -> mean 20, sd sqrt(200); lead 14.
    raw = 20 * 14 + 1.65 * math.sqrt(200) * math.sqrt(14)
    assert out["I1"]["reorder_point"] == min(math.ceil(raw), math.ceil(1000 * 0.9))
    assert out["I2"]["reorder_point"] == 0
    # One day of demand: sd 0; NULL max shrinks the point by the cap ratio.
    assert out["I3"]["reorder_point"] == math.ceil(math.ceil(7 * 14) * 0.9)
    assert out["I4"]["reorder_point"] is None
    new = {r["inventory_id"]: r["reorder_level"] for r in rp.recalc_reorder_levels(
        rp.reorder_points(inv, txns, orders, lines, date(2026, 1, 1))).collect()}
    assert new["I4"] == 5 and new["I2"] == 0


def test_z_steps():
    assert [rp.z_value(s) for s in (0.9999, 0.995, 0.99, 0.975, 0.95, 0.90, 0.5, None)] == \
        [3.09, 2.58, 2.33, 1.96, 1.65, 1.28, 1.04, 1.04]


def test_forecast_weekday_means(spark, data_root):
    base = f"{data_root}/sf0.01"
    fc = rj.demand_forecast(spark, base)
    rows = fc.collect()
    assert rows and all(r["forecast_qty"] >= 0 for r in rows)
    per_pos = {}
    for r in rows:
        per_pos.setdefault((r["product_id"], r["location_id"]), []).append(r)
    assert all(len(v) == 14 for v in per_pos.values())


def test_one_position_recalc_writes_one_audit_row_and_alerts_when_due(spark, data_root):
    base = f"{data_root}/sf0.01"
    product, location = rj.one_position(spark, base)
    inv = rj._tables(spark, base)[0]
    here = (inv.product_id == product) & (inv.location_id == location)
    points = rj.points(spark, base, inv=inv.filter(here))
    row = points.first()
    audit = rp.recalc_audit(points, rj.AS_OF_TS, rj.ACTOR).collect()
    assert len(audit) == (1 if row["reorder_point"] is not None else 0)
    alerts = rp.reorder_alerts(points, rj.AS_OF_TS, rj.ACTOR, True).collect()
    due = row["current_stock"] is not None and row["reorder_point"] is not None and \
        row["current_stock"] <= row["reorder_point"]
    assert len(alerts) == (1 if due else 0)
