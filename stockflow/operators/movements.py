"""Stock movements: posting checks, last-movement stamps, the position ledger and running balances.

Movements are de-duplicated by transaction_id first (a shuffle on a unique key, so no hot group),
then joined to positions on (product_id, location_id). That join is left to adaptive execution: it is a
broadcast when the positions are small enough and otherwise a sort-merge join whose skewed
partitions (a product with a position at every location and a large share of the movements) are
split at run time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.operators.replenishment import INVENTORY_COLUMNS, MOVED, POSITION, distinct_movements, ntz
from stockflow.session import checkpoint_root

MOVEMENT_TYPES = ["RECEIPT", "ISSUE", "TRANSFER"]


def _first_failure(checks: list[tuple[Column, str, int | None]]) -> tuple[Column, Column]:
    reason = None
    code = None
    for cond, name, err in checks:
        reason = F.when(cond, name) if reason is None else reason.when(cond, name)
        code = F.when(cond, F.lit(err)) if code is None else code.when(cond, F.lit(err))
    return reason, code.cast("int")


def unique_positions(inv: DataFrame) -> DataFrame:
    """One row per (product_id, location_id): the one with the smallest inventory_id.

    Positions are meant to be unique; this keeps results one row per movement if they are not.
    A single aggregate with map-side partial aggregation, no join back.
    """
    rest = [c for c in inv.columns if c not in POSITION]
    first = F.min_by(F.struct(*rest), F.col("inventory_id")).alias("_first")
    return inv.groupBy(*POSITION).agg(first).select(*POSITION, "_first.*").select(*inv.columns)


def post_transactions(txns: DataFrame, inv: DataFrame) -> DataFrame:
    """Check each distinct movement alone against the stored position (stock is not running).

    Returns the movement's columns plus status, error_code, reason and new_stock.
    """
    pos = unique_positions(inv).select(*POSITION, F.col("current_stock").alias("_stock"),
                                       F.col("max_stock_level").alias("_max"),
                                       F.col("safety_stock").alias("_safety"), F.lit(True).alias("_found"))
    df = distinct_movements(txns).join(pos, POSITION, "left")
    t = F.col("transaction_type")
    q = F.col("quantity")
    found = F.col("_found").isNotNull()
    new = F.when(found, F.when(t == "ISSUE", F.col("_stock") - F.abs(q)).otherwise(F.col("_stock") + q))
    reason, code = _first_failure([
        (~found, "no_position", None),
        (~t.isin(MOVEMENT_TYPES), "bad_type", -20001),
        (new < 0, "negative", -20002),
        (new > F.col("_max"), "over_max", -20003),
        (t.isin("ISSUE", "TRANSFER") & (new < F.col("_safety")), "below_safety", -20004),
        (q == 0, "zero_quantity", None),
    ])
    out = df.withColumns({"new_stock": new.cast("bigint"), "reason": reason, "error_code": code})
    out = out.withColumn("status", F.when(F.col("reason").isNull(), "ACCEPTED").otherwise("REJECTED"))
    return out.drop("_stock", "_max", "_safety", "_found")


def posting_results(posted: DataFrame) -> DataFrame:
    return posted.select("transaction_id", "status", "error_code", "reason", "new_stock")


def touch_last_movement(inv: DataFrame, accepted: DataFrame, as_of) -> DataFrame:
    """Set last_movement to ``as_of`` (the posting time, not the movement date) where a movement was accepted."""
    touched = accepted.select(*POSITION).distinct().withColumn("_touched", F.lit(True))
    out = inv.join(touched, POSITION, "left")
    return out.withColumn("last_movement", F.when(F.col("_touched"), ntz(as_of)).otherwise(F.col("last_movement"))) \
        .select(*INVENTORY_COLUMNS)


def position_ledger(txns: DataFrame, inv: DataFrame, product_id: str | None = None,
                    location_id: str | None = None) -> DataFrame:
    """Movements that belong to an existing position, with the position's inventory_id."""
    if product_id is not None:
        txns = txns.filter(F.col("product_id") == product_id)
        inv = inv.filter(F.col("product_id") == product_id)
    if location_id is not None:
        txns = txns.filter(F.col("location_id") == location_id)
        inv = inv.filter(F.col("location_id") == location_id)
    df = distinct_movements(txns).join(unique_positions(inv).select("inventory_id", *POSITION), POSITION)
    return df.select("inventory_id", "transaction_id", "product_id", "location_id", "transaction_type", "quantity",
                     "unit_cost", "transaction_date", "reference_no", "created_by")


def signed_quantity() -> Column:
    t = F.col("transaction_type")
    return (F.when(t == "ISSUE", -F.abs(F.col("quantity")))
            .when(t.isin("RECEIPT", "TRANSFER"), F.col("quantity")).otherwise(F.lit(0))).cast("bigint")


def running_balance(txns: DataFrame, inv: DataFrame, partitions: int | None = None) -> DataFrame:
    """Running net movement per position, ordered by transaction_date then transaction_id.

    A prefix sum over range partitions, so no window ever holds more than one partition's rows,
    even for a position with a third of all movements on a single day. The movements are range
    partitioned on (position, date, id) and checkpointed with their partition number (so every
    use sees the same partitions); a window per (partition, position) gives running sums inside a
    partition, and each (partition, position) adds the totals of the same position in earlier
    partitions, a table of at most one row per position and partition it spans.
    """
    held = inv.select(*POSITION).distinct()
    moves = (distinct_movements(txns, MOVED).join(held, POSITION, "left_semi")
             .select(*POSITION, "transaction_id", "transaction_date", signed_quantity().alias("signed_qty")))
    spark = moves.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (moves.repartitionByRange(n, *POSITION, "transaction_date", "transaction_id")
              .withColumn("_part", F.spark_partition_id())
              .checkpoint(eager=True))
    upto = (Window.partitionBy("_part", *POSITION).orderBy("transaction_date", "transaction_id")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = tagged.withColumn("_local", F.sum("signed_qty").over(upto))
    totals = tagged.groupBy("_part", *POSITION).agg(F.sum("signed_qty").alias("_total"))
    earlier = Window.partitionBy(*POSITION).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", *POSITION, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset"))
    out = local.join(offsets, ["_part", *POSITION])
    return out.select(*POSITION, "transaction_id", "transaction_date", "signed_qty",
                      (F.col("_offset") + F.col("_local")).cast("bigint").alias("running_total"))


# Column rules of the movement table: rule name and the condition that breaks it (NULL passes).
def movement_rules() -> list[tuple[str, Column]]:
    length = F.length
    return [
        ("type_domain", ~F.col("transaction_type").isin(MOVEMENT_TYPES)),
        ("quantity_zero", F.col("quantity") == 0),
        ("unit_cost_negative", F.col("unit_cost") < 0),
        ("id_length", (length("transaction_id") > 20) | (length("product_id") > 20) | (length("location_id") > 20)),
        ("reference_length", length("reference_no") > 30),
        ("created_by_length", length("created_by") > 50),
    ]


def transaction_rule_violations(txns: DataFrame) -> DataFrame:
    """One row per (distinct movement, broken column rule).

    Copies of a movement are identical, so they break the same rules: rows breaking nothing are
    dropped in the scan first, and only the few that remain are shuffled to remove copies.
    """
    rules = movement_rules()
    broken = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    any_broken = None
    for _, cond in rules:
        cond = F.coalesce(cond, F.lit(False))
        any_broken = cond if any_broken is None else any_broken | cond
    return distinct_movements(txns.filter(any_broken)).select("transaction_id", F.explode(broken).alias("rule"))
