"""Inventory report tables: status, subtotals, trend, reorder report and shortfall, aging, filter lists.

Each report is the table behind it: report parameters are filters in the same plan (``None`` means
no filter), and subtotal levels come from one grouping-sets aggregate instead of several passes.
Positions join products and locations on exact keys. Both joins are left to adaptive execution,
which broadcasts a side only when its measured size is under the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.operators.ids import running_total
from stockflow.operators.replenishment import ntz

AGING_BUCKETS = ["0-060 Days", "061-120 Days", "121-180 Days", "180+ Days"]


def _isin(df: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    if values is None:
        return df
    return df.filter(F.col(column).isin([ntz(v) if isinstance(v, datetime) else v for v in values]))


def positions_with_names(inv: DataFrame, products: DataFrame, locations: DataFrame,
                         product_cols: Sequence[str] = ("product_name", "categories"),
                         location_cols: Sequence[str] = ("location_name",)) -> DataFrame:
    """Positions joined to their product and location on exact ids; unmatched positions drop out."""
    p = products.select("product_id", *[F.col(c) for c in product_cols if c != "product_id"])
    loc = locations.select("location_id", *location_cols)
    return inv.join(p, "product_id").join(loc, "location_id")


def inventory_status(inv: DataFrame, products: DataFrame, locations: DataFrame,
                     location_names: Sequence[str] | None = None, categories: Sequence[str] | None = None,
                     dates: Sequence | None = None) -> DataFrame:
    """Stock, reorder level, maximum and last movement per position, with product and location names."""
    df = positions_with_names(inv, products, locations)
    df = _isin(df, "location_name", location_names)
    df = _isin(df, "categories", categories)
    df = _isin(df, "last_movement", dates)
    return df.select("location_name", "product_id", "product_name", "categories", "location_id",
                     "current_stock", "reorder_level", "max_stock_level", "last_movement")


def inventory_subtotals(status: DataFrame) -> DataFrame:
    """Stock subtotal and position count per (location name, category)."""
    return (status.groupBy("location_name", "categories")
            .agg(F.sum("current_stock").alias("total_stock"), F.count(F.lit(1)).alias("positions")))


def stock_trend(status: DataFrame) -> DataFrame:
    """Stock per (movement day, category, product) and the product's share of its day and category.

    Group totals are joined back instead of taken in a window, as a posting run may stamp one day on
    most positions, and one task would then hold all rows of that day and category.
    """
    per_product = (status.withColumn("movement_date", F.to_date("last_movement"))
                   .groupBy("movement_date", "categories", "product_id")
                   .agg(F.sum("current_stock").alias("stock")))
    totals = (per_product.groupBy(F.col("movement_date").alias("_day"), F.col("categories").alias("_category"))
              .agg(F.sum("stock").alias("_total")))
    same_group = F.col("movement_date").eqNullSafe(F.col("_day")) & F.col("categories").eqNullSafe(F.col("_category"))
    share = F.when(F.col("_total") != 0, F.col("stock").cast("double") / F.col("_total").cast("double"))
    return per_product.join(totals, same_group).select("movement_date", "categories", "product_id", "stock",
                                                       share.alias("share"))


def reorder_report(inv: DataFrame, products: DataFrame, locations: DataFrame,
                   location_names: Sequence[str] | None = None) -> DataFrame:
    """Positions strictly below their reorder level, the quantity to refill and its value at product cost."""
    p = products.select("product_id", "product_name", F.col("unit_cost").alias("product_unit_cost"))
    df = (inv.filter(F.col("current_stock") < F.col("reorder_level"))
          .join(p, "product_id")
          .join(locations.select("location_id", "location_name"), "location_id"))
    df = _isin(df, "location_name", location_names)
    suggested = F.col("reorder_level") - F.col("current_stock")
    return df.select(
        "location_name", "product_id", "product_name", "location_id", "current_stock", "reorder_level",
        F.col("product_unit_cost").alias("unit_cost"),
        suggested.alias("suggested_qty"),
        (F.col("product_unit_cost") * suggested).cast("decimal(31,2)").alias("total_reorder_value"),
    )


def reorder_shortfall(report: DataFrame, product_names: Sequence[str] | None = None) -> DataFrame:
    """Summed stock and level per "location - product" label, largest gap first."""
    df = _isin(report, "product_name", product_names)
    label = F.concat_ws(" - ", "location_name", "product_name")
    out = (df.groupBy(label.alias("label"))
           .agg(F.sum("current_stock").alias("stock"), F.sum("reorder_level").alias("level"))
           .withColumn("gap", F.col("level") - F.col("stock")))
    return out.orderBy(F.col("gap").desc())


def aging_bucket(days: F.Column) -> F.Column:
    """Bucket of whole days since last movement; NULL and future dates fall in the last bucket."""
    return (F.when(days.between(0, 60), AGING_BUCKETS[0])
            .when(days.between(61, 120), AGING_BUCKETS[1])
            .when(days.between(121, 180), AGING_BUCKETS[2])
            .otherwise(AGING_BUCKETS[3]))


def inventory_aging(inv: DataFrame, products: DataFrame, locations: DataFrame, as_of,
                    location_names: Sequence[str] | None = None, dates: Sequence | None = None) -> DataFrame:
    """Days since each position's last movement, its stock value at the position's cost and its bucket."""
    df = positions_with_names(inv, products, locations)
    df = _isin(df, "location_name", location_names)
    df = _isin(df, "last_movement", dates)
    days = F.datediff(F.lit(as_of).cast("date"), F.to_date("last_movement"))
    return df.select(
        "product_id", "product_name", "categories", "location_name", "location_id", "current_stock",
        "last_movement", "unit_cost",
        (F.col("current_stock") * F.col("unit_cost")).cast("decimal(31,2)").alias("stock_value"),
        days.alias("days_in_inventory"),
        aging_bucket(days).alias("aging_bucket"),
    )


def aging_matrix(aging: DataFrame) -> DataFrame:
    """Stock by location, category and product against bucket, with category and location subtotals.

    One grouping-sets aggregate with a fixed pivot of one conditional sum per bucket. Empty product
    cells stay NULL; empty subtotal cells are 0.
    """
    cells = [("d0_60", AGING_BUCKETS[0]), ("d61_120", AGING_BUCKETS[1]),
             ("d121_180", AGING_BUCKETS[2]), ("d180_plus", AGING_BUCKETS[3])]
    sets = [["location_name", "categories", "product_id"], ["location_name", "categories"], ["location_name"]]
    aggs = [F.sum(F.when(F.col("aging_bucket") == b, F.col("current_stock"))).alias(n) for n, b in cells]
    grouped = aging.groupingSets(sets, "location_name", "categories", "product_id").agg(
        F.grouping_id().alias("_gid"), *aggs)
    product_level = F.col("_gid") == 0
    out = grouped.select(
        "location_name", "categories", "product_id",
        *[F.when(product_level, F.col(n)).otherwise(F.coalesce(F.col(n), F.lit(0))).cast("bigint").alias(n)
          for n, _ in cells],
    )
    return out


def aging_totals(aging: DataFrame) -> DataFrame:
    """Total stock quantity and value per aging bucket."""
    return (aging.groupBy("aging_bucket")
            .agg(F.sum("current_stock").alias("total_stock"),
                 F.sum("stock_value").cast("decimal(38,2)").alias("total_value")))


def active_product_values(products: DataFrame, column: str) -> DataFrame:
    """Sorted distinct values of a product column among active products (NULL status counts as active)."""
    active = F.coalesce(F.col("active_status"), F.lit("Y")) == "Y"
    return products.filter(active).select(column).distinct().orderBy(column)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct values of one column (NULL, when present, is one value)."""
    return df.select(column).distinct().orderBy(column)


def stocked_locations(locations: DataFrame, inv: DataFrame) -> DataFrame:
    """Names of locations that hold at least one position."""
    held = inv.select("location_id")
    return (locations.join(held, "location_id", "left_semi").select("location_name").distinct()
            .orderBy("location_name"))


def supplier_month_countries(perf: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Sorted distinct (delivery month as stored, supplier country) pairs."""
    return (perf.select("supplier_id", "performance_month")
            .join(suppliers.select("supplier_id", "country"), "supplier_id")
            .select("performance_month", "country").distinct()
            .orderBy("performance_month", "country"))


def stock_values(inv: DataFrame) -> DataFrame:
    """Stock of each position valued at the position's own unit cost (NULL when either is NULL)."""
    return inv.select("inventory_id", "product_id", "location_id", "current_stock", "unit_cost",
                      (F.col("current_stock") * F.col("unit_cost")).cast("decimal(31,2)").alias("stock_value"))


def stock_value_of(inv: DataFrame, requested: DataFrame) -> DataFrame:
    """Value of requested (product_id, location_id) pairs; a position that does not exist is worth 0."""
    held = inv.select("product_id", "location_id",
                      (F.col("current_stock") * F.col("unit_cost")).cast("decimal(31,2)").alias("_v"),
                      F.lit(True).alias("_found"))
    out = requested.join(held, ["product_id", "location_id"], "left")
    value = F.when(F.col("_found"), F.col("_v")).otherwise(F.lit(0).cast("decimal(31,2)"))
    return out.withColumn("stock_value", value).drop("_v", "_found")


def reconcile_inventory(inv: DataFrame) -> DataFrame:
    """Variance against safety stock, low-stock and overstock flags (Y/N, NULL when an operand is NULL)."""
    def flag(cond):
        return F.when(cond, "Y").when(~cond, "N")
    return inv.select(
        "inventory_id", "product_id", "location_id", "current_stock", "safety_stock", "reorder_level",
        "max_stock_level",
        (F.col("current_stock") - F.col("safety_stock")).alias("variance"),
        flag(F.col("current_stock") < F.col("reorder_level")).alias("reorder_flag"),
        flag(F.col("current_stock") > F.col("max_stock_level")).alias("overstock_flag"),
    )


def split_variance(reconciled: DataFrame, threshold: int = 100) -> tuple[DataFrame, DataFrame]:
    """(exceptions, normal): exception when abs(variance) > threshold; NULL variance is normal."""
    is_exception = F.coalesce(F.abs(F.col("variance")) > F.lit(threshold), F.lit(False))
    return reconciled.filter(is_exception), reconciled.filter(~is_exception)


def variance_exceptions(inv: DataFrame, threshold: int = 100) -> DataFrame:
    """Positions whose stock differs from safety stock by more than ``threshold``."""
    variance = F.col("current_stock") - F.col("safety_stock")
    return (inv.filter(F.abs(variance) > F.lit(threshold))
            .select("inventory_id", "product_id", "location_id", "current_stock", "safety_stock",
                    variance.alias("variance")))


# ABC classes by cumulative share of stock value, highest value first: (class, upper share inclusive).
ABC_CLASSES = [("A", 0.80), ("B", 0.95)]
ABC_OTHERWISE = "C"


def abc_classes(inv: DataFrame, products: DataFrame) -> DataFrame:
    """ABC classification of products by the value of their stock across all positions.

    Stock is valued at each position's own unit cost and summed per product (NULL stock or cost
    count as 0); products are ranked by value, highest first (ties by product_id), and a product
    is A while the cumulative share of value up to and including it is at most 80%, B up to 95%,
    otherwise C. Products without positions are valued 0.
    """
    valued = inv.groupBy("product_id").agg(
        F.sum(F.coalesce(F.col("current_stock") * F.col("unit_cost"), F.lit(0))).cast("decimal(31,2)")
        .alias("stock_value"))
    per_product = (products.select("product_id", "product_name", "categories")
                   .join(valued, "product_id", "left")
                   .withColumn("stock_value", F.coalesce(F.col("stock_value"), F.lit(0).cast("decimal(31,2)"))))
    ranked = running_total(per_product, [F.col("stock_value").desc(), F.col("product_id").asc()], "stock_value",
                           "cumulative_value")
    total = per_product.agg(F.sum("stock_value")).first()[0]
    share = F.col("cumulative_value").cast("double") / F.lit(float(total)) if total else F.lit(None).cast("double")
    cls = None
    for name, upper in ABC_CLASSES:
        cond = share <= F.lit(upper)
        cls = F.when(cond, name) if cls is None else cls.when(cond, name)
    return ranked.select("product_id", "product_name", "categories", "stock_value",
                      F.col("cumulative_value").cast("decimal(38,2)").alias("cumulative_value"),
                      share.alias("cumulative_share"), cls.otherwise(ABC_OTHERWISE).alias("abc_class"))
