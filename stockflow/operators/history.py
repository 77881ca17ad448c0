"""The inventory table at a past moment, restored from its audit trail."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import AUDIT_LABELS, id_suffix
from stockflow.operators.replenishment import POSITION, ntz

# Columns of a restored position and their types, as far as the audit text holds them.
RESTORED = {"product_id": "string", "location_id": "string", "current_stock": "bigint", "reorder_level": "bigint",
            "max_stock_level": "bigint", "safety_stock": "bigint", "last_movement": "date",
            "unit_cost": "decimal(10,2)"}

_ROW_PATTERN = "(?s)^" + ", ".join(f"{label}=(.*)" for label, _ in AUDIT_LABELS) + "$"


def _value(text: str, name: str):
    """One column of an audit row text; an empty value is NULL."""
    group = [column for _, column in AUDIT_LABELS].index(name) + 1
    return F.nullif(F.regexp_extract(text, _ROW_PATTERN, group), F.lit(""))


def inventory_as_of(inv: DataFrame, audit: DataFrame, at) -> DataFrame:
    """Every position that existed at ``at``, by undoing the audited changes made since.

    The first entry after ``at`` that names a position holds the row as it stood then. Only entries
    after ``at`` are read, and one aggregate per position keeps the first, combined before the shuffle,
    so a position with very many entries does not gather them in one task.
    """
    since = audit.filter((F.col("table_name") == "INVENTORY_MASTER") & (F.col("change_date") > ntz(at)))
    named = since.select(
        "change_date", id_suffix("audit_id", "AUD-").alias("_number"), "old_values",
        F.explode(F.array_distinct(F.array(*[
            F.struct(*[_value(text, c).alias(c) for c in POSITION]) for text in ("old_values", "new_values")])))
        .alias("_position"))
    first = (named.filter(F.col("_position.product_id").isNotNull())
             .groupBy("_position")
             .agg(F.min_by("old_values", F.struct("change_date", "_number")).alias("_before"))
             .select("_position.*", "_before"))
    undone = (first.select(*[F.col(c).alias("_" + c) for c in POSITION],
                           *[_value("_before", c).cast(kind).alias(c) for c, kind in RESTORED.items()])
              .filter(" AND ".join(f"{c} <=> _{c}" for c in POSITION))
              .select(*RESTORED))
    unchanged = inv.join(first.select(*POSITION), POSITION, "left_anti")
    return unchanged.select(*[F.col(c).cast(kind).alias(c) for c, kind in RESTORED.items()]).unionByName(undone)
