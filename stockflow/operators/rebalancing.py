"""Transfers that refill locations short of a product from locations that hold more than they need.

Lay the shortages of a product end to end, largest first, and its surpluses beside them. Every stretch
between two neighbouring ends then belongs to one shortage and one surplus, and is one transfer. Two
sorted passes over a product's positions find all stretches, without pairing shortages with surpluses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def plan_rebalancing(inv: DataFrame) -> DataFrame:
    """(product_id, from_location, to_location, quantity) of each proposed transfer.

    A shortage is what lacks to the reorder level (or the maximum, if lower); a surplus is what exceeds
    both the reorder level and the safety stock. Ties go to the smaller location. Positions without
    stock, reorder level or safety stock take no part.
    """
    stock, reorder, safety = F.col("current_stock"), F.col("reorder_level"), F.col("safety_stock")
    short = F.least(reorder, F.col("max_stock_level")) - stock
    spare = stock - F.greatest(reorder, safety)
    sides = (inv.filter(stock.isNotNull() & reorder.isNotNull() & safety.isNotNull())
             .select("product_id", "location_id", (short > 0).alias("_is_short"),
                     F.when(short > 0, short).otherwise(spare).alias("_units"))
             .filter(F.col("_units") > 0))
    in_turn = Window.partitionBy("product_id", "_is_short").orderBy(F.col("_units").desc(), "location_id")
    ends = sides.withColumn("_end", F.sum("_units").over(in_turn.rowsBetween(Window.unboundedPreceding, 0)))
    # From the far end back, the last row seen of each side is the one whose stretch is being read.
    back = Window.partitionBy("product_id").orderBy(F.col("_end").desc(), "_is_short")
    so_far = back.rowsBetween(Window.unboundedPreceding, 0)
    stretches = ends.select(
        "product_id",
        F.last(F.when(~F.col("_is_short"), F.col("location_id")), ignorenulls=True).over(so_far).alias("from_location"),
        F.last(F.when(F.col("_is_short"), F.col("location_id")), ignorenulls=True).over(so_far).alias("to_location"),
        (F.col("_end") - F.lead("_end", 1, 0).over(back)).cast("bigint").alias("quantity"))
    return stretches.filter("quantity > 0 AND from_location IS NOT NULL AND to_location IS NOT NULL")
