"""Named replenishment jobs over a folder of stored tables, with SQL statements of their results.

Default parameters: as of 2026-01-01 (the day after the movement history ends), 90-day lookback,
95% service level, cap ratio 0.90, default lead time 14 days, actor ``stockflow``.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import replenishment as rp
from stockflow.operators.rebalancing import plan_rebalancing
from stockflow.sources import read_table

AS_OF = date(2026, 1, 1)
AS_OF_TS = datetime(2026, 1, 1)
LOOKBACK = 90
SERVICE_LEVEL = 0.95
CAP_RATIO = 0.90
DEFAULT_LEAD = 14
ACTOR = "stockflow"
FORECAST_LOOKBACK = 91
FORECAST_HORIZON = 14


def _tables(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "inventory_master"), read_table(spark, base_dir, "inventory_transactions"),
            read_table(spark, base_dir, "purchase_orders"), read_table(spark, base_dir, "po_line_items"))


def points(spark: SparkSession, base_dir: str, inv: DataFrame | None = None, txns: DataFrame | None = None,
           lines: DataFrame | None = None) -> DataFrame:
    i, t, o, li = _tables(spark, base_dir)
    return rp.reorder_points(inv if inv is not None else i, txns if txns is not None else t, o,
                             lines if lines is not None else li, AS_OF, LOOKBACK, SERVICE_LEVEL, CAP_RATIO,
                             DEFAULT_LEAD)


def daily_demand(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outflow per product, location and day over the lookback window."""
    return rp.daily_demand(read_table(spark, base_dir, "inventory_transactions"), AS_OF, LOOKBACK)


_START = rp.window_start(AS_OF, LOOKBACK).isoformat(sep=" ")

DAILY_DEMAND_SQL = f"""
SELECT product_id, location_id, CAST(transaction_date AS DATE) AS demand_date,
       CAST(SUM(CASE WHEN transaction_type = 'ISSUE' OR (transaction_type = 'TRANSFER' AND quantity < 0)
                     THEN abs(quantity) ELSE 0 END) AS BIGINT) AS outflow
FROM (SELECT DISTINCT * FROM inventory_transactions WHERE transaction_date >= TIMESTAMP '{_START}') t
GROUP BY 1, 2, 3
"""


def demand_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days, mean and sample deviation of daily outflow per position."""
    return rp.demand_stats(daily_demand(spark, base_dir))


DEMAND_STATISTICS_SQL = f"""
SELECT product_id, location_id, COUNT(*) AS days, AVG(CAST(outflow AS DOUBLE)) AS mean_daily_demand,
       COALESCE(STDDEV_SAMP(CAST(outflow AS DOUBLE)), 0.0) AS sd_daily_demand
FROM ({DAILY_DEMAND_SQL}) d GROUP BY 1, 2
"""


def product_lead_times(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean order-to-delivery days per product over delivered orders."""
    return rp.product_lead_time(read_table(spark, base_dir, "purchase_orders"),
                                read_table(spark, base_dir, "po_line_items"))


PRODUCT_LEAD_TIMES_SQL = """
SELECT li.product_id, COUNT(*) AS lines, AVG(CAST(o.actual_date - o.order_date AS DOUBLE)) AS lead_time_days
FROM po_line_items li JOIN purchase_orders o ON o.po_number = li.po_number
WHERE o.order_status = 'DELIVERED' AND o.actual_date IS NOT NULL
GROUP BY 1
"""


def approx_lead_time_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of lead days per product."""
    return rp.product_lead_quantiles(read_table(spark, base_dir, "purchase_orders"),
                                     read_table(spark, base_dir, "po_line_items"))


# Every lead-day value per product, for checking the approximate quantiles' ranks in tests.
LEAD_DAYS_SQL = """
SELECT li.product_id, CAST(o.actual_date - o.order_date AS INTEGER) AS lead_days
FROM po_line_items li JOIN purchase_orders o ON o.po_number = li.po_number
WHERE o.order_status = 'DELIVERED' AND o.actual_date IS NOT NULL
"""


def _ceil_sql(x: str) -> str:
    return f"CAST(CASE WHEN abs(({x}) - round({x})) <= 1e-9 THEN round({x}) ELSE ceil({x}) END AS BIGINT)"


_POINTS_BASE_SQL = f"""
WITH s AS ({DEMAND_STATISTICS_SQL}),
lt AS ({PRODUCT_LEAD_TIMES_SQL}),
b AS (
  SELECT i.*, COALESCE(s.mean_daily_demand, 0.0) AS mean_daily_demand, COALESCE(s.sd_daily_demand, 0.0) AS sd_daily_demand,
         COALESCE(lt.lead_time_days, {float(DEFAULT_LEAD)}) AS lead_time_days
  FROM inventory_master i
  LEFT JOIN s ON s.product_id = i.product_id AND s.location_id = i.location_id
  LEFT JOIN lt ON lt.product_id = i.product_id),
r AS (
  SELECT *, {_ceil_sql(f"mean_daily_demand * lead_time_days + {rp.z_value(SERVICE_LEVEL)} * sd_daily_demand * sqrt(greatest(lead_time_days, 0.0))")} AS raw_point
  FROM b),
p AS (
  SELECT *, CASE WHEN lead_time_days >= 0 THEN
              least(raw_point, {_ceil_sql(f"CAST(COALESCE(max_stock_level, raw_point) AS DOUBLE) * {CAP_RATIO}")})
            END AS reorder_point
  FROM r)
"""

REORDER_POINTS_SQL = _POINTS_BASE_SQL + """
SELECT product_id, location_id, mean_daily_demand, sd_daily_demand, lead_time_days, reorder_point FROM p
"""


def reorder_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Reorder point per position from recent demand, product lead time and service level."""
    return points(spark, base_dir).select("product_id", "location_id", "mean_daily_demand", "sd_daily_demand",
                                          "lead_time_days", "reorder_point")


def recalc_reorder_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inventory table with every reorder level replaced by its fresh point."""
    return rp.recalc_reorder_levels(points(spark, base_dir))


RECALC_REORDER_LEVELS_SQL = _POINTS_BASE_SQL + """
SELECT inventory_id, product_id, location_id, current_stock, COALESCE(reorder_point, reorder_level) AS reorder_level,
       max_stock_level, safety_stock, last_movement, unit_cost
FROM p
"""


def one_position(spark: SparkSession, base_dir: str) -> tuple[str, str]:
    """The position the registered single-position job recalculates: the one with the smallest inventory_id.

    One scalar aggregate; callers with a position in mind use ``recalc_position`` directly.
    """
    inv = read_table(spark, base_dir, "inventory_master")
    first = inv.agg(F.min_by(F.struct("product_id", "location_id"), "inventory_id").alias("p")).first()["p"]
    return first["product_id"], first["location_id"]


def recalc_one_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recalculate and return the one named position's row; no row when it does not exist."""
    product_id, location_id = one_position(spark, base_dir)
    return recalc_position(spark, base_dir, product_id, location_id)


def position_point(spark: SparkSession, base_dir: str, product_id: str, location_id: str | None) -> DataFrame:
    """The named position with its fresh reorder point, from the movements and order lines that bear on it."""
    inv, txns, _, lines = _tables(spark, base_dir)
    here = (F.col("product_id") == product_id) & (F.col("location_id") == F.lit(location_id))
    return points(spark, base_dir, inv.filter(here), txns.filter(here), lines.filter(F.col("product_id") == product_id))


def recalc_position(spark: SparkSession, base_dir: str, product_id: str, location_id: str | None) -> DataFrame:
    """The named position's row with its reorder level recalculated; no row when it does not exist."""
    return rp.recalc_reorder_levels(position_point(spark, base_dir, product_id, location_id))


def reorder_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alerts for positions at or below their fresh reorder point."""
    return rp.reorder_alerts(points(spark, base_dir), AS_OF_TS, ACTOR, True)


REORDER_ALERTS_SQL = _POINTS_BASE_SQL + f"""
SELECT 'ALR-' || lpad(CAST(ROW_NUMBER() OVER (ORDER BY product_id, location_id, inventory_id) AS VARCHAR), 8, '0')
         AS alert_id,
       product_id, location_id, current_stock, reorder_point AS reorder_level,
       TIMESTAMP '{AS_OF_TS.isoformat(sep=" ")}' AS alerted_on, '{ACTOR}' AS created_by
FROM p WHERE current_stock IS NOT NULL AND reorder_point IS NOT NULL AND current_stock <= reorder_point
"""


def check_reorder_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions at or below their stored reorder level, with a replenishment message."""
    return rp.check_reorder_levels(read_table(spark, base_dir, "inventory_master"),
                                   read_table(spark, base_dir, "products"), read_table(spark, base_dir, "locations"))


CHECK_REORDER_LEVELS_SQL = """
SELECT i.product_id, p.product_name, i.location_id, l.location_name, i.current_stock, i.reorder_level,
       'Product: ' || i.product_id || ' - ' || p.product_name || ' at Location: ' || i.location_id || ' - ' ||
       l.location_name || ' needs replenishment. Current stock: ' || CAST(i.current_stock AS VARCHAR) ||
       ', Reorder level: ' || CAST(i.reorder_level AS VARCHAR) AS message
FROM inventory_master i
JOIN products p ON p.product_id = i.product_id
JOIN locations l ON l.location_id = i.location_id
WHERE i.current_stock <= i.reorder_level
"""


def replenishment_shortlist(spark: SparkSession, base_dir: str) -> DataFrame:
    """What to reorder now against fresh reorder points, and what refilling costs."""
    return rp.replenishment_shortlist(points(spark, base_dir), read_table(spark, base_dir, "products"),
                                      read_table(spark, base_dir, "locations"))


REPLENISHMENT_SHORTLIST_SQL = _POINTS_BASE_SQL + """
SELECT p.product_id, p.location_id, pr.product_name, l.location_name, p.current_stock, p.reorder_point,
       p.reorder_point - p.current_stock AS suggested_qty,
       CAST((p.reorder_point - p.current_stock) * pr.unit_cost AS DECIMAL(31,2)) AS reorder_value
FROM p JOIN products pr ON pr.product_id = p.product_id JOIN locations l ON l.location_id = p.location_id
WHERE p.current_stock < p.reorder_point
"""


def monthly_outflow_by_category(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly outflow per category and location over the whole history."""
    return rp.monthly_outflow_by_category(read_table(spark, base_dir, "inventory_transactions"),
                                          read_table(spark, base_dir, "products"))


MONTHLY_OUTFLOW_BY_CATEGORY_SQL = """
SELECT strftime(t.transaction_date, '%Y-%m') AS month, p.categories, t.location_id,
       CAST(SUM(CASE WHEN t.transaction_type = 'ISSUE' OR (t.transaction_type = 'TRANSFER' AND t.quantity < 0)
                     THEN abs(t.quantity) ELSE 0 END) AS BIGINT) AS outflow,
       COUNT(*) AS movements
FROM (SELECT DISTINCT * FROM inventory_transactions) t JOIN products p ON p.product_id = t.product_id
GROUP BY 1, 2, 3
"""


def demand_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-week daily demand forecast per position from the weekday means of the last 13 weeks."""
    return rp.demand_forecast(read_table(spark, base_dir, "inventory_transactions"), AS_OF, FORECAST_LOOKBACK,
                              FORECAST_HORIZON)


DEMAND_FORECAST_SQL = f"""
WITH w AS (
  SELECT DISTINCT * FROM inventory_transactions
  WHERE transaction_date >= TIMESTAMP '{AS_OF.isoformat()}' - INTERVAL {FORECAST_LOOKBACK} DAY
    AND transaction_date < TIMESTAMP '{AS_OF.isoformat()}'
),
pd AS (
  SELECT product_id, location_id, dayofweek(transaction_date) AS dow,
         SUM(CASE WHEN transaction_type = 'ISSUE' OR (transaction_type = 'TRANSFER' AND quantity < 0)
                  THEN abs(quantity) ELSE 0 END) AS o
  FROM w GROUP BY 1, 2, 3
),
pp AS (SELECT product_id, location_id, CAST(SUM(o) AS DOUBLE) / {FORECAST_LOOKBACK} AS daily_level FROM pd GROUP BY 1, 2),
win AS (
  SELECT CAST(g AS DATE) AS d FROM generate_series(DATE '{AS_OF.isoformat()}' - INTERVAL {FORECAST_LOOKBACK} DAY,
                                                   DATE '{AS_OF.isoformat()}' - INTERVAL 1 DAY, INTERVAL 1 DAY) t(g)
),
horizon AS (
  SELECT product_id, location_id, daily_level,
         CAST(unnest(generate_series(DATE '{AS_OF.isoformat()}',
                                     DATE '{AS_OF.isoformat()}' + INTERVAL {FORECAST_HORIZON - 1} DAY,
                                     INTERVAL 1 DAY)) AS DATE) AS forecast_date
  FROM pp
)
SELECT h.product_id, h.location_id, h.forecast_date,
       CAST(COALESCE(pd.o, 0) AS DOUBLE)
         / (SELECT count(*) FROM win WHERE dayofweek(win.d) = dayofweek(h.forecast_date)) AS forecast_qty,
       h.daily_level
FROM horizon h
LEFT JOIN pd ON pd.product_id = h.product_id AND pd.location_id = h.location_id
            AND pd.dow = dayofweek(h.forecast_date)
"""


def stock_cover(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days of cover and annualised turnover per position from the last 90 days of outflow."""
    return rp.stock_cover(read_table(spark, base_dir, "inventory_master"),
                          read_table(spark, base_dir, "inventory_transactions"), AS_OF, LOOKBACK)


STOCK_COVER_SQL = f"""
WITH o AS (
  SELECT product_id, location_id,
         SUM(CASE WHEN transaction_type = 'ISSUE' OR (transaction_type = 'TRANSFER' AND quantity < 0)
                  THEN abs(quantity) ELSE 0 END) AS o
  FROM (SELECT DISTINCT * FROM inventory_transactions WHERE transaction_date >= TIMESTAMP '{_START}') t
  GROUP BY 1, 2
),
j AS (
  SELECT i.inventory_id, i.product_id, i.location_id, i.current_stock, CAST(COALESCE(o.o, 0) AS BIGINT) AS w
  FROM inventory_master i LEFT JOIN o ON o.product_id = i.product_id AND o.location_id = i.location_id
)
SELECT inventory_id, product_id, location_id, current_stock, w AS window_outflow,
       CAST(w AS DOUBLE) / {LOOKBACK} AS mean_daily_outflow,
       CASE WHEN w > 0 THEN CAST(current_stock AS DOUBLE) / (CAST(w AS DOUBLE) / {LOOKBACK}) END AS days_of_cover,
       CASE WHEN current_stock > 0 THEN (CAST(w AS DOUBLE) / {LOOKBACK}) * 365.0 / current_stock END
         AS annual_turnover
FROM j
"""


def plan_stock_rebalancing(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transfers that refill short locations from locations with more than they need."""
    return plan_rebalancing(read_table(spark, base_dir, "inventory_master"))


PLAN_STOCK_REBALANCING_SQL = """
WITH p AS (
  SELECT product_id, location_id, least(reorder_level, max_stock_level) - current_stock AS short,
         current_stock - greatest(reorder_level, safety_stock) AS spare
  FROM inventory_master
  WHERE current_stock IS NOT NULL AND reorder_level IS NOT NULL AND safety_stock IS NOT NULL
),
s AS (SELECT *, sum(short) OVER (PARTITION BY product_id ORDER BY short DESC, location_id) AS upto FROM p WHERE short > 0),
d AS (SELECT *, sum(spare) OVER (PARTITION BY product_id ORDER BY spare DESC, location_id) AS upto FROM p WHERE spare > 0)
SELECT s.product_id, d.location_id AS from_location, s.location_id AS to_location,
       CAST(least(s.upto, d.upto) - greatest(s.upto - s.short, d.upto - d.spare) AS BIGINT) AS quantity
FROM s JOIN d ON s.product_id = d.product_id AND s.upto > d.upto - d.spare AND d.upto > s.upto - s.short
"""
