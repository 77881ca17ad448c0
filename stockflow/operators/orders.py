"""Purchase orders against what was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def order_fulfilment(orders: DataFrame, lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Ordered, delivered, rejected and open units of every order.

    Lines and deliveries are summed per order before they meet, so neither multiplies the other. An order
    without lines or deliveries has 0 there; open units are negative when more was accepted than ordered.
    """
    ordered = lines.groupBy("po_number").agg(F.sum("quantity").alias("_ordered"))
    received = deliveries.groupBy("po_number").agg(F.sum("qty_delivered").alias("_delivered"),
                                                   F.sum("qty_rejected").alias("_rejected"))
    sums = {name: F.coalesce(F.col("_" + name), F.lit(0)).cast("bigint") for name in ("ordered", "delivered", "rejected")}
    return (orders.join(ordered, "po_number", "left").join(received, "po_number", "left")
            .select("po_number", "supplier_id", "order_status", "expected_date",
                    *[units.alias(f"{name}_qty") for name, units in sums.items()],
                    (sums["ordered"] - sums["delivered"] + sums["rejected"]).alias("open_qty")))
