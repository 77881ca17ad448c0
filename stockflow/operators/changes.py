"""Keyed insert, update and delete changes to the inventory table, applied in change order, with audit rows.

Whether a change applies depends on the table as earlier changes left it: the key must be present
(or absent, for an insert) and the target position must not be held by another key. Most keys keep to a
position that no other key names. For them the last insert or delete before a change tells whether the key
is present, so they are settled in parallel by maxima over range partitions, however often one key changes.

Keys that compete for positions are folded in change order by product, or by group of products linked by
keys that move between them. The groups come from a label propagation over (key, product) edges that stops
when no label changes. The fold sees only numbers, operations, keys and positions and names the change that
made the row before each change; the rows themselves are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import row_text
from stockflow.operators.ids import assign_ids, highest_before
from stockflow.operators.outputs import Outputs
from stockflow.operators.replenishment import INVENTORY_COLUMNS, ntz
from stockflow.session import checkpoint_root

IMAGE = ["product_id", "location_id", "current_stock", "reorder_level", "max_stock_level", "safety_stock",
         "last_movement", "unit_cost"]

# Reasons a change is rejected; it then leaves the table as it was.
REJECT_REASONS = {
    "key_exists": "INSERT of a key that is already present",
    "unknown_key": "UPDATE or DELETE of a key that is not present",
    "position_taken": "the position is held by another key",
    "unknown_op": "operation is not INSERT, UPDATE or DELETE",
}


def product_groups(inv: DataFrame, changes: DataFrame) -> DataFrame:
    """(product_id, group_id): products linked through keys whose rows name more than one product.

    Only products reached by such keys take part in the label propagation (usually few); every other
    product is its own group without entering the loop. Each round is checkpointed, so the loop's
    lineage stays one round deep.
    """
    edges = (inv.select("inventory_id", "product_id").unionByName(changes.select("inventory_id", "product_id"))
             .distinct())
    own = edges.select("product_id").distinct().withColumn("group_id", F.col("product_id"))
    multi = edges.groupBy("inventory_id").agg(F.count_distinct("product_id").alias("n")).filter("n > 1")
    if multi.isEmpty():
        return own
    edges = edges.join(multi.select("inventory_id"), "inventory_id", "left_semi").checkpoint(eager=True)
    labels = edges.select("product_id").distinct().withColumn("group_id", F.col("product_id"))
    while True:
        key_label = (edges.join(labels, "product_id").groupBy("inventory_id")
                     .agg(F.min("group_id").alias("key_group")))
        proposed = (edges.join(key_label, "inventory_id").groupBy("product_id")
                    .agg(F.min("key_group").alias("proposed")))
        updated = (labels.join(proposed, "product_id", "left")
                   .select("product_id", F.least("group_id", F.coalesce("proposed", "group_id")).alias("group_id")))
        updated = updated.checkpoint(eager=True)
        moved = updated.join(labels.withColumnRenamed("group_id", "_old"), "product_id") \
            .filter(F.col("group_id") != F.col("_old"))
        if moved.isEmpty():
            break
        labels = updated
    linked = updated.withColumnRenamed("group_id", "_linked")
    return (own.join(linked, "product_id", "left")
            .select("product_id", F.coalesce(F.col("_linked"), F.col("group_id")).alias("group_id")))


FOLD_SCHEMA = "change_seq bigint, reason string, before_seq bigint"


def _fold_changes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The outcome of each change; they come by group, stored rows (without a number) first, in change order.

    For an applied change, ``before_seq`` is the change that made the row it replaces; NULL if that row was stored
    or there is none.
    """
    group, rows, holder = None, {}, {}
    for batch in batches:
        out = []
        for own, seq, op, key, *place in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if own != group:
                group, rows, holder = own, {}, {}
            position = tuple(place)
            if seq is None:
                if key not in rows:
                    rows[key] = (position, None)
                    holder.setdefault(position, key)
                continue
            before = rows.get(key)
            reason = None
            if op == "INSERT":
                if before is not None:
                    reason = "key_exists"
                elif position in holder:
                    reason = "position_taken"
            elif op in ("UPDATE", "DELETE"):
                if before is None:
                    reason = "unknown_key"
                elif op == "UPDATE" and holder.get(position, key) != key:
                    reason = "position_taken"
            else:
                reason = "unknown_op"
            if reason is None:
                if before is not None and holder.get(before[0]) == key:
                    del holder[before[0]]
                if op == "DELETE":
                    del rows[key]
                else:
                    rows[key], holder[position] = (position, seq), key
            out.append((seq, reason, before[1] if before and reason is None else None))
        columns = zip(*out, strict=True) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.int64()), strict=True)],
                                         ["change_seq", "reason", "before_seq"])


_THIN = ["change_seq", "op", "inventory_id", "product_id", "location_id"]


def _contested(rows: DataFrame) -> DataFrame:
    """Keys that name more than one position, or a position that another key names too."""
    pairs = rows.select("inventory_id", "product_id", "location_id").distinct()
    wandering = pairs.groupBy("inventory_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("inventory_id")
    shared = pairs.groupBy("product_id", "location_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return wandering.unionByName(pairs.join(shared, ["product_id", "location_id"], "left_semi").select("inventory_id")).distinct()


def _settled_alone(rows: DataFrame, partitions: int | None = None) -> DataFrame:
    """Outcomes of keys that no other key competes with, by maxima over each key's earlier changes.

    After an insert the key is present and after a delete it is absent, whether or not they applied, and updates
    change neither. So the last of the two tells whether a change applies.
    """
    kind = F.col("op")
    mark = F.when(F.col("change_seq").isNull(), -1).when(kind.isin("INSERT", "DELETE"), 2 * F.col("change_seq") + (kind == "INSERT").cast("int"))
    known = highest_before(rows.withColumns({"order": F.coalesce("change_seq", F.lit(-1)), "mark": mark}),
                           ["inventory_id"], ["order"], ["mark"], partitions).where("change_seq IS NOT NULL")
    present = F.coalesce(F.pmod("mark", F.lit(2)) == 1, F.lit(False))
    reason = (F.when(~kind.isin("INSERT", "UPDATE", "DELETE") | kind.isNull(), "unknown_op").when((kind == "INSERT") & present, "key_exists")
              .when((kind != "INSERT") & ~present, "unknown_key"))
    judged = known.withColumn("reason", reason).withColumn("before_seq", F.when(F.col("reason").isNull(), F.col("change_seq")))
    judged = highest_before(judged.select("inventory_id", "op", "change_seq", "reason", "before_seq"),
                            ["inventory_id"], ["change_seq"], ["before_seq"], partitions)
    replaces = F.col("reason").isNull() & (kind != "INSERT")
    return judged.select("change_seq", "reason", F.when(replaces, F.col("before_seq")).alias("before_seq"))


def change_results(inv: DataFrame, changes: DataFrame, fold_rows: int = 100_000, partitions: int | None = None) -> DataFrame:
    """(change_seq, reason, before_seq) of every change; the reason is NULL where it applied.

    Only keys and positions that changes name matter. Up to ``fold_rows`` changes are folded in order, a
    moment's work even for one key. Of more, only those whose keys compete for positions are, and all others
    are settled in parallel.
    """
    thin = changes.select(*_THIN)
    stored = inv.select(F.lit(None).cast("bigint").alias("change_seq"), F.lit(None).cast("string").alias("op"), *_THIN[2:])
    named = stored.join(thin.select("inventory_id").distinct(), "inventory_id", "left_semi").unionByName(
        stored.join(thin.select("product_id", "location_id").distinct(), ["product_id", "location_id"], "left_semi")).distinct()
    rows = thin.unionByName(named).checkpoint(eager=True)
    if changes.count() <= fold_rows:
        return _folded(rows)
    contested = _contested(rows).checkpoint(eager=True)
    alone = _settled_alone(rows.join(contested, "inventory_id", "left_anti"), partitions)
    return alone.unionByName(_folded(rows.join(contested, "inventory_id", "left_semi")))


def _folded(rows: DataFrame) -> DataFrame:
    groups = product_groups(rows.where("change_seq IS NULL"), rows.where("change_seq IS NOT NULL"))
    in_order = (rows.join(groups, "product_id").select("group_id", *_THIN).repartition("group_id")
                .sortWithinPartitions("group_id", F.asc_nulls_first("change_seq"), "inventory_id"))
    return in_order.mapInArrow(_fold_changes, FOLD_SCHEMA)


def change_outcomes(inv: DataFrame, changes: DataFrame, results: DataFrame) -> DataFrame:
    """Each change with its status and reason and, where it applied, the row before it (old_) and after it (new_)."""
    facts = ["change_seq", "op", "inventory_id", "changed_by", "changed_at"]
    own = changes.join(results, "change_seq").select(
        *facts, "reason", "before_seq", *[F.when(F.col("reason").isNull() & (F.col("op") != "DELETE"), F.col(c)).alias("new_" + c) for c in IMAGE])
    replaces = F.col("reason").isNull() & (F.col("op") != "INSERT")
    earlier = changes.select(F.col("change_seq").alias("before_seq"), *[F.col(c).alias("old_" + c) for c in IMAGE])
    stored = inv.select("inventory_id", *[F.col(c).alias("old_" + c) for c in IMAGE])
    found = (own.join(earlier, "before_seq")
             .unionByName(own.where(replaces & F.col("before_seq").isNull()).join(stored, "inventory_id"))
             .unionByName(own.where(~replaces), allowMissingColumns=True))
    return found.select(*facts, F.when(F.col("reason").isNull(), "APPLIED").otherwise("REJECTED").alias("status"), "reason",
                        *["old_" + c for c in IMAGE], *["new_" + c for c in IMAGE])


def audit_rows(outcomes: DataFrame, existing_audit: DataFrame | None = None) -> DataFrame:
    """One audit row per applied change: old text NULL on INSERT, new text NULL on DELETE; ``AUD-`` ids."""
    applied = outcomes.filter(F.col("status") == "APPLIED")
    rows = applied.select(
        "change_seq",
        F.lit("INVENTORY_MASTER").alias("table_name"),
        F.col("op").alias("operation_type"),
        F.when(F.col("op") != "INSERT", row_text("old_")).alias("old_values"),
        F.when(F.col("op") != "DELETE", row_text("new_")).alias("new_values"),
        "changed_by",
        F.col("changed_at").alias("change_date"))
    numbered = assign_ids(rows, "audit_id", "AUD-", 12, ["change_seq"], existing_audit, "audit_id")
    return numbered.select("change_seq", "audit_id", "table_name", "operation_type", "old_values", "new_values",
                           "changed_by", "change_date")


def changed_rows(changes: DataFrame, results: DataFrame) -> DataFrame:
    """The last applied change of each key as a row of the table, with ``_deleted`` where it removed the key."""
    applied = changes.join(results.where("reason IS NULL").select("change_seq"), "change_seq", "left_semi")
    last = applied.groupBy("inventory_id").agg(F.max("change_seq").alias("change_seq"))
    return applied.join(last.select("change_seq"), "change_seq", "left_semi").select(
        *INVENTORY_COLUMNS, (F.col("op") == "DELETE").alias("_deleted"))


def final_table(inv: DataFrame, changed: DataFrame) -> DataFrame:
    """The stored rows that no change touched, and the changed rows that remain."""
    return (inv.join(changed.select("inventory_id"), "inventory_id", "left_anti").select(*INVENTORY_COLUMNS)
            .unionByName(changed.where("NOT _deleted").drop("_deleted")))


def rejected_changes(changes: DataFrame, results: DataFrame) -> DataFrame:
    return changes.join(results.where("reason IS NOT NULL").select("change_seq", "reason"), "change_seq").select(
        "change_seq", "op", "inventory_id", "reason", "changed_by", "changed_at")


def low_stock_alerts(outcomes: DataFrame) -> DataFrame:
    """One row per applied change that takes a row to or below its reorder level, where it was not before."""
    low, was_low = (F.coalesce(F.col(p + "current_stock") <= F.col(p + "reorder_level"), F.lit(False))
                    for p in ("new_", "old_"))
    applied = outcomes.filter(F.col("status") == "APPLIED")
    return applied.filter(low & ~was_low).select(
        "change_seq", "inventory_id", *[F.col("new_" + c).alias(c) for c in IMAGE[:4]],
        F.col("changed_at").alias("alerted_on"))


def apply_changes(inv: DataFrame, changes: DataFrame, existing_audit: DataFrame | None = None) -> Outputs:
    """Apply keyed changes: ``inventory``, ``changed``, ``audit``, ``rejected`` and ``outcomes`` all follow from one stored result."""
    checkpoint_root(inv.sparkSession)
    results = change_results(inv, changes).checkpoint(eager=True)
    done = Outputs(changed=lambda: changed_rows(changes, results), inventory=lambda: final_table(inv, done["changed"]),
                   audit=lambda: audit_rows(done["outcomes"], existing_audit),
                   rejected=lambda: rejected_changes(changes, results),
                   outcomes=lambda: change_outcomes(inv, changes, results))
    return done


def _in_changed_buckets(before: DataFrame, after: DataFrame, buckets: int = 1 << 20) -> tuple[DataFrame, DataFrame]:
    """The rows of both snapshots whose bucket of inventory_ids does not hold the same rows in both.

    Buckets are compared by row count and 96 bits of row hashes, added up before the shuffle. Only the numbers
    of buckets that differ are broadcast: 8 bytes each, so 8 MB at most.
    """
    # Spark's hashes pass over nulls, so which columns are null is hashed as well.
    row = ["inventory_id", *IMAGE, *[F.col(c).isNull() for c in IMAGE]]
    bucket = F.pmod(F.xxhash64("inventory_id"), F.lit(buckets))
    signed = [df.select(bucket.alias("_bucket"), F.lit(sign).alias("sign"), F.xxhash64(*row).alias("mixed"),
                        (F.lit(sign) * F.shiftright(F.xxhash64(F.lit("row"), *row), 32)).alias("added"))
              for df, sign in ((before, 1), (after, -1))]
    differ = (signed[0].unionByName(signed[1]).groupBy("_bucket")
              .agg(F.sum("sign").alias("rows"), F.bit_xor("mixed").alias("mixed"), F.sum("added").alias("added"))
              .where("rows <> 0 OR mixed <> 0 OR added <> 0").select("_bucket"))
    old, new = (df.join(F.broadcast(differ), bucket == F.col("_bucket"), "left_semi") for df in (before, after))
    return old, new


def snapshot_audit(before: DataFrame, after: DataFrame, changed_by: str, as_of,
                   existing_audit: DataFrame | None = None) -> DataFrame:
    """Audit rows from two snapshots of the inventory table: INSERT, DELETE, or UPDATE where any column differs.

    A full outer join on inventory_id (unique and never NULL) with null-safe comparison of every column, so a
    value that becomes NULL (or stops being NULL) counts as a change. Rows in buckets that are the same in both
    snapshots are left out before the join, so a table with few changes is hardly shuffled.
    """
    before, after = _in_changed_buckets(before, after)
    old = before.select("inventory_id", *[F.col(c).alias("old_" + c) for c in IMAGE], F.lit(True).alias("_old"))
    new = after.select("inventory_id", *[F.col(c).alias("new_" + c) for c in IMAGE], F.lit(True).alias("_new"))
    both = old.join(new, "inventory_id", "full_outer")
    differs = None
    for c in IMAGE:
        d = ~F.col("old_" + c).eqNullSafe(F.col("new_" + c))
        differs = d if differs is None else differs | d
    op = (F.when(F.col("_old").isNull(), "INSERT").when(F.col("_new").isNull(), "DELETE")
          .when(differs, "UPDATE"))
    rows = both.withColumn("operation_type", op).filter(F.col("operation_type").isNotNull()).select(
        "inventory_id",
        F.lit("INVENTORY_MASTER").alias("table_name"), "operation_type",
        F.when(F.col("operation_type") != "INSERT", row_text("old_")).alias("old_values"),
        F.when(F.col("operation_type") != "DELETE", row_text("new_")).alias("new_values"),
        F.lit(changed_by).alias("changed_by"), ntz(as_of).alias("change_date"))
    numbered = assign_ids(rows, "audit_id", "AUD-", 12, ["inventory_id"], existing_audit, "audit_id")
    return numbered.select("audit_id", "table_name", "operation_type", "old_values", "new_values", "changed_by",
                           "change_date")
