"""Supplier scoring jobs against their SQL statement, at sf0.01 and on the odd tables."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stockflow.operators import suppliers as sup
from stockflow.plans import supplier_scoring as ss
from tests.oracle import assert_same, duck_rows

CASES = [
    (ss.supplier_scores, ss.SUPPLIER_SCORES_SQL),
    (ss.supplier_tiers, ss.SUPPLIER_TIERS_SQL),
    (ss.supplier_rating, ss.SUPPLIER_RATING_SQL),
    (ss.supplier_monthly_rating, ss.SUPPLIER_MONTHLY_RATING_SQL),
    (ss.normalize_performance_months, ss.NORMALIZE_PERFORMANCE_MONTHS_SQL),
    (ss.delivery_scores, ss.DELIVERY_SCORES_SQL),
    (ss.rating_bands, ss.RATING_BANDS_SQL),
    (ss.supplier_scorecard, ss.SUPPLIER_SCORECARD_SQL),
    (ss.supplier_mean_rating, ss.SUPPLIER_MEAN_RATING_SQL),
    (ss.supplier_score_mix, ss.SUPPLIER_SCORE_MIX_SQL),
    (ss.supplier_month_countries, ss.SUPPLIER_MONTH_COUNTRIES_SQL),
    (ss.supplier_lead_times, ss.SUPPLIER_LEAD_TIMES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_po_counts_within_five_percent(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    got = {(r["supplier_id"], r["month"]): r["approx_pos"] for r in ss.approx_supplier_po_counts(spark, base).collect()}
    _, exact = duck_rows(base, ss.EXACT_SUPPLIER_PO_COUNTS_SQL)
    assert set(got) == {(s, m) for s, m, _ in exact}
    for s, m, n in exact:
        assert abs(got[(s, m)] - n) <= 0.05 * n, (s, m, got[(s, m)], n)


def test_bands_and_tiers_leave_or_close_their_gaps(spark):
    ratings = spark.createDataFrame([("D1", Decimal("4.7")), ("D2", Decimal("5.0")), ("D3", Decimal("3.2")),
                                     ("D4", None), ("D5", Decimal("2.9"))],
                                    "performance_id string, quality_rating decimal(2,1)")
    open_bands = {r[0]: r[2] for r in sup.rating_bands(ratings).collect()}
    closed = {r[0]: r[2] for r in sup.rating_bands(ratings, close_gaps=True).collect()}
    assert open_bands == {"D1": None, "D2": "5", "D3": "3 - 3.5", "D4": None, "D5": None}
    assert closed == {**open_bands, "D1": "4.5 - 5"}
    scores = spark.createDataFrame([(89.5,), (74.2,), (90.0,), (None,)], "avg_score double")
    tiers = [r["tier"] for r in sup.supplier_tiers(scores).orderBy(F.col("avg_score").asc_nulls_last()).collect()]
    assert tiers == ["Poor", "Poor", "Excellent", "Poor"]
    tiers = [r["tier"] for r in sup.supplier_tiers(scores, close_gaps=True)
             .orderBy(F.col("avg_score").asc_nulls_last()).collect()]
    assert tiers == ["Average", "Good", "Excellent", "Poor"]
