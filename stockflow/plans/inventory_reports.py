"""Named inventory report jobs over a folder of stored tables.

Each job is ``fn(spark, base_dir) -> DataFrame`` with the report's default parameters; the
``*_SQL`` constants state the same result in plain SQL over tables registered under their names,
and the tests compare the two.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import reports
from stockflow.sources import read_table, write_delimited

# Reference date of the default reports: the day after the movement history ends.
AS_OF = date(2026, 1, 1)


def _inv_products_locations(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "inventory_master"), read_table(spark, base_dir, "products"),
            read_table(spark, base_dir, "locations"))


def reorder_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which parts are short, where, and what refilling them costs at product cost."""
    inv, products, locations = _inv_products_locations(spark, base_dir)
    return reports.reorder_report(inv, products, locations)


REORDER_REPORT_SQL = """
SELECT l.location_name, i.product_id, p.product_name, i.location_id, i.current_stock, i.reorder_level,
       p.unit_cost, i.reorder_level - i.current_stock AS suggested_qty,
       CAST(p.unit_cost * (i.reorder_level - i.current_stock) AS DECIMAL(31,2)) AS total_reorder_value
FROM inventory_master i
JOIN products p ON p.product_id = i.product_id
JOIN locations l ON l.location_id = i.location_id
WHERE i.current_stock < i.reorder_level
"""


def reorder_shortfall(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summed stock and reorder level per location and product name among short positions."""
    return reports.reorder_shortfall(reorder_report(spark, base_dir))


REORDER_SHORTFALL_SQL = f"""
SELECT location_name || ' - ' || product_name AS label, SUM(current_stock) AS stock,
       SUM(reorder_level) AS level, SUM(reorder_level) - SUM(current_stock) AS gap
FROM ({REORDER_REPORT_SQL}) r
GROUP BY 1
"""


def inventory_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock, levels and last movement per position with names, unfiltered."""
    inv, products, locations = _inv_products_locations(spark, base_dir)
    return reports.inventory_status(inv, products, locations)


INVENTORY_STATUS_SQL = """
SELECT l.location_name, i.product_id, p.product_name, p.categories, i.location_id, i.current_stock,
       i.reorder_level, i.max_stock_level, i.last_movement
FROM inventory_master i
JOIN products p ON p.product_id = i.product_id
JOIN locations l ON l.location_id = i.location_id
"""


def inventory_subtotals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock subtotal and position count per location name and category."""
    return reports.inventory_subtotals(inventory_status(spark, base_dir))


INVENTORY_SUBTOTALS_SQL = f"""
SELECT location_name, categories, SUM(current_stock) AS total_stock, COUNT(*) AS positions
FROM ({INVENTORY_STATUS_SQL}) s GROUP BY 1, 2
"""


def stock_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock per movement day, category and product, with the product's share."""
    return reports.stock_trend(inventory_status(spark, base_dir))


STOCK_TREND_SQL = f"""
WITH g AS (
  SELECT CAST(last_movement AS DATE) AS movement_date, categories, product_id, SUM(current_stock) AS stock
  FROM ({INVENTORY_STATUS_SQL}) s GROUP BY 1, 2, 3)
SELECT movement_date, categories, product_id, stock,
       CAST(stock AS DOUBLE) / NULLIF(SUM(stock) OVER (PARTITION BY movement_date, categories), 0) AS share
FROM g
"""


def inventory_aging(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days since last movement, stock value and aging bucket per position."""
    inv, products, locations = _inv_products_locations(spark, base_dir)
    return reports.inventory_aging(inv, products, locations, AS_OF)


INVENTORY_AGING_SQL = f"""
WITH a AS (
  SELECT i.product_id, p.product_name, p.categories, l.location_name, i.location_id, i.current_stock,
         i.last_movement, i.unit_cost, CAST(i.current_stock * i.unit_cost AS DECIMAL(31,2)) AS stock_value,
         CAST(DATE '{AS_OF.isoformat()}' - CAST(i.last_movement AS DATE) AS INTEGER) AS days_in_inventory
  FROM inventory_master i
  JOIN products p ON p.product_id = i.product_id
  JOIN locations l ON l.location_id = i.location_id)
SELECT *, CASE WHEN days_in_inventory BETWEEN 0 AND 60 THEN '0-060 Days'
               WHEN days_in_inventory BETWEEN 61 AND 120 THEN '061-120 Days'
               WHEN days_in_inventory BETWEEN 121 AND 180 THEN '121-180 Days'
               ELSE '180+ Days' END AS aging_bucket
FROM a
"""


def aging_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock by location, category and product against aging bucket, with subtotals."""
    return reports.aging_matrix(inventory_aging(spark, base_dir))


AGING_MATRIX_SQL = f"""
WITH a AS ({INVENTORY_AGING_SQL}),
g AS (
  SELECT location_name, categories, product_id, GROUPING(location_name, categories, product_id) AS gid,
         SUM(CASE WHEN aging_bucket = '0-060 Days' THEN current_stock END) AS d0_60,
         SUM(CASE WHEN aging_bucket = '061-120 Days' THEN current_stock END) AS d61_120,
         SUM(CASE WHEN aging_bucket = '121-180 Days' THEN current_stock END) AS d121_180,
         SUM(CASE WHEN aging_bucket = '180+ Days' THEN current_stock END) AS d180_plus
  FROM a
  GROUP BY GROUPING SETS ((location_name, categories, product_id), (location_name, categories), (location_name)))
SELECT location_name, categories, product_id,
       CAST(CASE WHEN gid = 0 THEN d0_60 ELSE COALESCE(d0_60, 0) END AS BIGINT) AS d0_60,
       CAST(CASE WHEN gid = 0 THEN d61_120 ELSE COALESCE(d61_120, 0) END AS BIGINT) AS d61_120,
       CAST(CASE WHEN gid = 0 THEN d121_180 ELSE COALESCE(d121_180, 0) END AS BIGINT) AS d121_180,
       CAST(CASE WHEN gid = 0 THEN d180_plus ELSE COALESCE(d180_plus, 0) END AS BIGINT) AS d180_plus
FROM g
"""


def aging_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total stock quantity and value per aging bucket."""
    return reports.aging_totals(inventory_aging(spark, base_dir))


AGING_TOTALS_SQL = f"""
SELECT aging_bucket, SUM(current_stock) AS total_stock, CAST(SUM(stock_value) AS DECIMAL(38,2)) AS total_value
FROM ({INVENTORY_AGING_SQL}) a GROUP BY 1
"""


def active_categories(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct categories of active products, for report filters."""
    return reports.active_product_values(read_table(spark, base_dir, "products"), "categories")


ACTIVE_CATEGORIES_SQL = """
SELECT DISTINCT categories FROM products WHERE COALESCE(active_status, 'Y') = 'Y'
"""


def active_product_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted distinct names of active products, for report filters."""
    return reports.active_product_values(read_table(spark, base_dir, "products"), "product_name")


ACTIVE_PRODUCT_NAMES_SQL = """
SELECT DISTINCT product_name FROM products WHERE COALESCE(active_status, 'Y') = 'Y'
"""


def location_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct location names, active or not, for report filters."""
    return reports.distinct_values(read_table(spark, base_dir, "locations"), "location_name")


LOCATION_NAMES_SQL = "SELECT DISTINCT location_name FROM locations"


def movement_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct last-movement times of positions, for report filters."""
    return reports.distinct_values(read_table(spark, base_dir, "inventory_master"), "last_movement")


MOVEMENT_DATES_SQL = "SELECT DISTINCT last_movement FROM inventory_master"


def stocked_locations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Names of locations that hold at least one position."""
    return reports.stocked_locations(read_table(spark, base_dir, "locations"),
                                     read_table(spark, base_dir, "inventory_master"))


STOCKED_LOCATIONS_SQL = """
SELECT DISTINCT location_name FROM locations l
WHERE EXISTS (SELECT 1 FROM inventory_master i WHERE i.location_id = l.location_id)
"""


def stock_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stock of each position valued at the position's own cost."""
    return reports.stock_values(read_table(spark, base_dir, "inventory_master"))


STOCK_VALUES_SQL = """
SELECT inventory_id, product_id, location_id, current_stock, unit_cost,
       CAST(current_stock * unit_cost AS DECIMAL(31,2)) AS stock_value
FROM inventory_master
"""


def reconcile_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance against safety stock and low-stock and overstock flags for every position."""
    return reports.reconcile_inventory(read_table(spark, base_dir, "inventory_master"))


RECONCILE_INVENTORY_SQL = """
SELECT inventory_id, product_id, location_id, current_stock, safety_stock, reorder_level, max_stock_level,
       current_stock - safety_stock AS variance,
       CASE WHEN current_stock < reorder_level THEN 'Y' WHEN current_stock >= reorder_level THEN 'N' END
         AS reorder_flag,
       CASE WHEN current_stock > max_stock_level THEN 'Y' WHEN current_stock <= max_stock_level THEN 'N' END
         AS overstock_flag
FROM inventory_master
"""


def variance_exceptions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positions whose stock differs from safety stock by more than 100 units."""
    return reports.variance_exceptions(read_table(spark, base_dir, "inventory_master"), 100)


def reconcile_inventory_files(inv: DataFrame, out_dir: str, threshold: int = 100) -> dict[str, int]:
    """The reconciliation run: every position reconciled, then split into variance exceptions and
    normal rows, each written as a headered delimited file set under ``out_dir``; returns row counts.

    The reconciled rows are computed once and persisted, since three outputs read them.
    """
    reconciled = reports.reconcile_inventory(inv).persist()
    try:
        exceptions, normal = reports.split_variance(reconciled, threshold)
        out = out_dir.rstrip("/")
        write_delimited(reconciled, f"{out}/reconciled")
        write_delimited(exceptions, f"{out}/variance_exceptions")
        write_delimited(normal, f"{out}/variance_normal")
        counts = reconciled.agg(
            F.count(F.lit(1)).alias("positions"),
            F.count(F.when(F.coalesce(F.abs(F.col("variance")) > F.lit(threshold), F.lit(False)), 1))
            .alias("exceptions")).first()
    finally:
        reconciled.unpersist()
    return {"positions": int(counts["positions"]), "exceptions": int(counts["exceptions"]),
            "normal": int(counts["positions"] - counts["exceptions"])}


VARIANCE_EXCEPTIONS_SQL = """
SELECT inventory_id, product_id, location_id, current_stock, safety_stock, current_stock - safety_stock AS variance
FROM inventory_master WHERE ABS(current_stock - safety_stock) > 100
"""


def abc_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """ABC class of each product by its share of total stock value."""
    return reports.abc_classes(read_table(spark, base_dir, "inventory_master"), read_table(spark, base_dir, "products"))


ABC_CLASSES_SQL = """
WITH v AS (
  SELECT p.product_id, p.product_name, p.categories,
         CAST(COALESCE(SUM(COALESCE(i.current_stock * i.unit_cost, 0)), 0) AS DECIMAL(31,2)) AS stock_value
  FROM products p LEFT JOIN inventory_master i ON i.product_id = p.product_id
  GROUP BY 1, 2, 3
),
c AS (
  SELECT *, SUM(stock_value) OVER (ORDER BY stock_value DESC, product_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_value,
         SUM(stock_value) OVER () AS total
  FROM v
)
SELECT product_id, product_name, categories, stock_value, CAST(cumulative_value AS DECIMAL(38,2)) AS cumulative_value,
       CASE WHEN total > 0 THEN CAST(cumulative_value AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
       CASE WHEN total > 0 AND CAST(cumulative_value AS DOUBLE) / CAST(total AS DOUBLE) <= 0.80 THEN 'A'
            WHEN total > 0 AND CAST(cumulative_value AS DOUBLE) / CAST(total AS DOUBLE) <= 0.95 THEN 'B'
            ELSE 'C' END AS abc_class
FROM c
"""
