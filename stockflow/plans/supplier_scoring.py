"""Named supplier scoring jobs over a folder of stored tables, with SQL statements of their results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import reports, suppliers as sup
from stockflow.operators.orders import order_fulfilment
from stockflow.sources import read_table


def _perf_suppliers(spark: SparkSession, base_dir: str):
    return read_table(spark, base_dir, "supplier_performance"), read_table(spark, base_dir, "suppliers")


def supplier_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """0-100 score per supplier from rating, timeliness and acceptance."""
    return sup.supplier_scores(*_perf_suppliers(spark, base_dir))


_DELIVERY_SCORE_SQL = """
CASE WHEN sp.quality_rating IS NOT NULL AND sp.qty_delivered IS NOT NULL AND sp.qty_rejected IS NOT NULL
      AND sp.qty_delivered <> 0
     THEN 0.4 * (CAST(sp.quality_rating AS DOUBLE) / 5.0 * 100.0)
        + 0.3 * (CASE WHEN sp.delivery_date <= sp.promised_date THEN 100
                      WHEN sp.delivery_date - sp.promised_date <= 2 THEN 80
                      WHEN sp.delivery_date - sp.promised_date <= 5 THEN 50 ELSE 0 END)
        + 0.3 * ((CAST(sp.qty_delivered AS DOUBLE) - sp.qty_rejected) / sp.qty_delivered) * 100.0
END
"""

SUPPLIER_SCORES_SQL = f"""
SELECT s.supplier_id, s.supplier_name, CAST(ROUND(AVG({_DELIVERY_SCORE_SQL}), 2) AS DECIMAL(5,2)) AS avg_score
FROM supplier_performance sp JOIN suppliers s ON s.supplier_id = sp.supplier_id
GROUP BY s.supplier_id, s.supplier_name
"""


def supplier_tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tier and advice per scored supplier."""
    return sup.supplier_tiers(supplier_scores(spark, base_dir))


SUPPLIER_TIERS_SQL = f"""
SELECT *,
  CASE WHEN avg_score BETWEEN 90 AND 100 THEN 'Excellent' WHEN avg_score BETWEEN 75 AND 89 THEN 'Good'
       WHEN avg_score BETWEEN 60 AND 74 THEN 'Average' ELSE 'Poor' END AS tier,
  CASE WHEN avg_score BETWEEN 90 AND 100 THEN 'Excellent supplier, priority for future orders'
       WHEN avg_score BETWEEN 75 AND 89 THEN 'Good supplier, occasional checks needed'
       WHEN avg_score BETWEEN 60 AND 74 THEN 'Average performance, needs improvement plan'
       ELSE 'Poor performance, review supplier relationship' END AS advice
FROM ({SUPPLIER_SCORES_SQL}) x
"""


def supplier_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating out of 3 for every supplier."""
    return sup.supplier_rating(*_perf_suppliers(spark, base_dir))


_RATING_PARTS_SQL = """
AVG(CAST(quality_rating AS DOUBLE)) AS a,
AVG(CASE WHEN delivery_date <= promised_date THEN 1.0 ELSE 0.0 END) AS b,
AVG(CASE WHEN qty_delivered IS NOT NULL AND qty_rejected IS NOT NULL AND qty_delivered <> 0
         THEN (CAST(qty_delivered AS DOUBLE) - qty_rejected) / qty_delivered END) AS c
"""

SUPPLIER_RATING_SQL = f"""
WITH p AS (SELECT supplier_id, {_RATING_PARTS_SQL} FROM supplier_performance GROUP BY supplier_id)
SELECT s.supplier_id, CAST(ROUND(0.5 * p.a + 0.3 * p.b + 0.2 * p.c + 1e-12, 2) AS DECIMAL(4,2)) AS rating
FROM suppliers s LEFT JOIN p ON p.supplier_id = s.supplier_id
"""

# Month key of performance_month as yyyy-MM (NULL when unreadable), as a SQL expression over column t.
_MONTH_KEY_SQL = """
CASE WHEN (CASE WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{4}') THEN CAST(substr(t, 1, 2) AS INTEGER)
                WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}') THEN CAST(substr(t, 6, 2) AS INTEGER)
                WHEN regexp_full_match(t, '[A-Z]{3}-[0-9]{2}') THEN
                  list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV','DEC'],
                                substr(t, 1, 3)) END) BETWEEN 1 AND 12
     THEN (CASE WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{4}') THEN substr(t, 4, 4)
                WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}') THEN substr(t, 1, 4)
                ELSE '20' || substr(t, 5, 2) END)
          || '-' ||
          lpad(CAST(CASE WHEN regexp_full_match(t, '[0-9]{2}/[0-9]{4}') THEN CAST(substr(t, 1, 2) AS INTEGER)
                         WHEN regexp_full_match(t, '[0-9]{4}-[0-9]{2}') THEN CAST(substr(t, 6, 2) AS INTEGER)
                         ELSE list_position(['JAN','FEB','MAR','APR','MAY','JUN','JUL','AUG','SEP','OCT','NOV',
                                             'DEC'], substr(t, 1, 3)) END AS VARCHAR), 2, '0')
END
"""

PERFORMANCE_MONTHS_SQL = f"""
SELECT *, {_MONTH_KEY_SQL} AS month
FROM (SELECT *, upper(trim(performance_month)) AS t FROM supplier_performance) x
"""


def supplier_monthly_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rating out of 3 per supplier and month it delivered in."""
    return sup.supplier_monthly_rating(read_table(spark, base_dir, "supplier_performance"))


SUPPLIER_MONTHLY_RATING_SQL = f"""
WITH p AS (SELECT supplier_id, month, {_RATING_PARTS_SQL}
           FROM ({PERFORMANCE_MONTHS_SQL}) m WHERE month IS NOT NULL GROUP BY supplier_id, month)
SELECT supplier_id, month, CAST(ROUND(0.5 * a + 0.3 * b + 0.2 * c + 1e-12, 2) AS DECIMAL(4,2)) AS rating FROM p
"""


def normalize_performance_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delivery month keys rewritten to yyyy-MM."""
    perf = read_table(spark, base_dir, "supplier_performance")
    return sup.normalize_months(perf.select("performance_id", "performance_month"))


NORMALIZE_PERFORMANCE_MONTHS_SQL = f"""
SELECT performance_id, month AS performance_month FROM ({PERFORMANCE_MONTHS_SQL}) m
"""


def delivery_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-delivery quality and on-time scores with supplier details, unfiltered."""
    return sup.delivery_scores(*_perf_suppliers(spark, base_dir))


DELIVERY_SCORES_SQL = """
SELECT sp.performance_id, sp.supplier_id, s.supplier_name, s.country, s.supplier_type, sp.po_number,
       sp.delivery_date, sp.promised_date, sp.performance_month, sp.quality_rating, sp.qty_delivered,
       sp.qty_rejected,
       CASE WHEN sp.qty_delivered > 0
            THEN 100.0 * (CAST(sp.qty_delivered AS DOUBLE) - COALESCE(sp.qty_rejected, 0)) / sp.qty_delivered
            ELSE 0.0 END AS quality_score,
       CAST(CASE WHEN sp.promised_date IS NULL THEN NULL WHEN sp.delivery_date <= sp.promised_date THEN 100
                 ELSE 0 END AS INTEGER) AS on_time_score
FROM supplier_performance sp JOIN suppliers s ON s.supplier_id = sp.supplier_id
"""


def rating_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Band of each delivery's quality rating."""
    return sup.rating_bands(delivery_scores(spark, base_dir))


RATING_BANDS_SQL = """
SELECT sp.performance_id, sp.quality_rating,
       CASE WHEN sp.quality_rating >= 3 AND sp.quality_rating < 3.5 THEN '3 - 3.5'
            WHEN sp.quality_rating >= 3.5 AND sp.quality_rating < 4 THEN '3.5 - 4'
            WHEN sp.quality_rating >= 4 AND sp.quality_rating < 4.5 THEN '4 - 4.5'
            WHEN sp.quality_rating = 5 THEN '5' END AS rating_band
FROM supplier_performance sp JOIN suppliers s ON s.supplier_id = sp.supplier_id
"""


def supplier_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Scorecard at supplier, type, month and delivery level plus a grand total."""
    return sup.supplier_scorecard(delivery_scores(spark, base_dir))


SUPPLIER_SCORECARD_SQL = f"""
WITH d AS ({DELIVERY_SCORES_SQL}),
g AS (
  SELECT GROUPING(supplier_id, country, supplier_type, performance_month, performance_id) AS gid,
         supplier_id, supplier_type, performance_month, performance_id, country,
         AVG(CAST(quality_rating AS DOUBLE)) AS avg_rating, AVG(quality_score) AS avg_quality_score,
         AVG(CAST(on_time_score AS DOUBLE)) AS avg_on_time_score,
         CASE WHEN SUM(qty_delivered) <> 0 THEN 100.0 * CAST(SUM(qty_rejected) AS DOUBLE) / SUM(qty_delivered) END
           AS reject_pct,
         COUNT(DISTINCT po_number) AS distinct_pos
  FROM d
  GROUP BY GROUPING SETS ((supplier_id, country), (supplier_id, country, supplier_type),
                          (supplier_id, country, supplier_type, performance_month),
                          (supplier_id, country, supplier_type, performance_month, performance_id), ()))
SELECT CASE gid WHEN 0 THEN 'delivery' WHEN 1 THEN 'month' WHEN 3 THEN 'type' WHEN 7 THEN 'supplier'
                WHEN 31 THEN 'total' END AS level,
       supplier_id, supplier_type, performance_month, performance_id, country, avg_rating, avg_quality_score,
       avg_on_time_score, reject_pct, distinct_pos
FROM g
"""


def supplier_mean_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean delivery quality rating per supplier."""
    return sup.supplier_mean_rating(*_perf_suppliers(spark, base_dir))


SUPPLIER_MEAN_RATING_SQL = """
SELECT sp.supplier_id, AVG(CAST(sp.quality_rating AS DOUBLE)) AS avg_rating
FROM supplier_performance sp JOIN suppliers s ON s.supplier_id = sp.supplier_id GROUP BY sp.supplier_id
"""


def supplier_score_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per supplier name: total quality and on-time scores and their shares."""
    return sup.supplier_score_mix(delivery_scores(spark, base_dir))


SUPPLIER_SCORE_MIX_SQL = f"""
WITH g AS (SELECT supplier_name, SUM(quality_score) AS quality_total, CAST(SUM(on_time_score) AS BIGINT) AS on_time_total
           FROM ({DELIVERY_SCORES_SQL}) d GROUP BY supplier_name)
SELECT supplier_name, quality_total, on_time_total,
       CASE WHEN quality_total + on_time_total <> 0 THEN quality_total / (quality_total + on_time_total) END
         AS quality_share,
       CASE WHEN quality_total + on_time_total <> 0 THEN on_time_total / (quality_total + on_time_total) END
         AS on_time_share
FROM g
"""


def supplier_month_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (delivery month as stored, supplier country) pairs."""
    return reports.supplier_month_countries(*_perf_suppliers(spark, base_dir))


SUPPLIER_MONTH_COUNTRIES_SQL = """
SELECT DISTINCT sp.performance_month, s.country
FROM supplier_performance sp JOIN suppliers s ON s.supplier_id = sp.supplier_id
"""


def supplier_lead_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Actual order-to-delivery days per supplier beside its declared lead time."""
    return sup.supplier_lead_times(read_table(spark, base_dir, "purchase_orders"),
                                   read_table(spark, base_dir, "suppliers"))


SUPPLIER_LEAD_TIMES_SQL = """
SELECT o.supplier_id, COUNT(*) AS delivered_orders, AVG(CAST(o.actual_date - o.order_date AS DOUBLE)) AS mean_lead_days,
       MAX(s.lead_time_days) AS declared_lead_days
FROM purchase_orders o LEFT JOIN suppliers s ON s.supplier_id = o.supplier_id
WHERE o.order_status = 'DELIVERED' AND o.actual_date IS NOT NULL
GROUP BY o.supplier_id
"""


def approx_supplier_po_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct orders delivered per supplier and month."""
    return sup.approx_supplier_po_counts(read_table(spark, base_dir, "supplier_performance"))


# The exact counts the estimate approximates (for tests; the estimate itself has no SQL statement).
EXACT_SUPPLIER_PO_COUNTS_SQL = f"""
SELECT supplier_id, month, COUNT(DISTINCT po_number) AS exact_pos
FROM ({PERFORMANCE_MONTHS_SQL}) m WHERE month IS NOT NULL GROUP BY supplier_id, month
"""


def purchase_order_fulfilment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ordered, delivered, rejected and open units of every purchase order."""
    return order_fulfilment(read_table(spark, base_dir, "purchase_orders"), read_table(spark, base_dir, "po_line_items"),
                            read_table(spark, base_dir, "supplier_performance"))


PURCHASE_ORDER_FULFILMENT_SQL = """
SELECT *, ordered_qty - delivered_qty + rejected_qty AS open_qty
FROM (
  SELECT po_number, supplier_id, order_status, expected_date,
         CAST(coalesce((SELECT sum(quantity) FROM po_line_items l WHERE l.po_number = o.po_number), 0) AS BIGINT)
           AS ordered_qty,
         CAST(coalesce((SELECT sum(qty_delivered) FROM supplier_performance d WHERE d.po_number = o.po_number), 0)
           AS BIGINT) AS delivered_qty,
         CAST(coalesce((SELECT sum(qty_rejected) FROM supplier_performance d WHERE d.po_number = o.po_number), 0)
           AS BIGINT) AS rejected_qty
  FROM purchase_orders o
)
"""
