"""Jobs that store what they decide: the new table, the logs and the audit rows of a run.

A run writes each output to a folder of its own, ``<out_dir>/<table>/run=<run>``, all from one
computed result. Alert, transfer and audit ids continue after the highest that earlier runs under
the same ``out_dir`` wrote. Nothing is ever overwritten: a run name that already has output is
refused, and a run that broke off is repeated under a new name.

Runs under one ``out_dir`` follow each other; two at the same time would give out the same ids.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import changes as ch
from stockflow.operators import movements as mv
from stockflow.operators import quality as q
from stockflow.operators import replenishment as rp
from stockflow.operators import transfers as tr
from stockflow.session import checkpoint_root
from stockflow.sources.tables import is_folder


def _earlier(spark: SparkSession, out_dir: str, table: str, id_column: str) -> DataFrame | None:
    """The ids that earlier runs gave out, or None before the first run."""
    root = f"{out_dir.rstrip('/')}/{table}"
    return spark.read.schema(f"{id_column} string").parquet(root) if is_folder(spark, root) else None


def _store(tables: Mapping[str, DataFrame], out_dir: str, run: str) -> dict[str, str]:
    """Write each table to the run's own folder; returns the folders."""
    folders = {name: f"{out_dir.rstrip('/')}/{name}/run={run}" for name in tables}
    for name, folder in folders.items():
        tables[name].write.mode("errorifexists").parquet(folder)
    return folders


def store_recalculation(inv: DataFrame, points: DataFrame, out_dir: str, run: str, as_of, actor: str,
                        raise_alerts: bool | None = True) -> dict[str, str]:
    """Store fresh reorder levels: the new inventory table, alerts, and an audit row per updated position.

    ``points`` are the recalculated positions (``replenishment.reorder_points``): all of ``inv``, or only
    some; the other positions stay as stored. Without any point nothing is written.
    """
    spark = inv.sparkSession
    checkpoint_root(spark)
    points = points.checkpoint(eager=True)
    if points.isEmpty():
        return {}
    others = inv.join(points.select("inventory_id"), "inventory_id", "left_anti").select(*rp.INVENTORY_COLUMNS)
    return _store({
        "reorder_alerts": rp.reorder_alerts(points, as_of, actor, raise_alerts,
                                            _earlier(spark, out_dir, "reorder_alerts", "alert_id")),
        "audit_trail": rp.recalc_audit(points, as_of, actor, _earlier(spark, out_dir, "audit_trail", "audit_id")),
        "inventory_master": rp.recalc_reorder_levels(points).unionByName(others),
    }, out_dir, run)


def store_posting(txns: DataFrame, inv: DataFrame, out_dir: str, run: str, as_of) -> dict[str, str]:
    """Store accepted and rejected movements, and the inventory table with last_movement stamped."""
    checkpoint_root(inv.sparkSession)
    posted = mv.post_transactions(txns, inv).checkpoint(eager=True)
    accepted = posted.filter(F.col("status") == "ACCEPTED")
    return _store({
        "accepted_transactions": accepted.drop("status", "error_code", "reason"),
        "rejected_transactions": posted.filter(F.col("status") == "REJECTED"),
        "inventory_master": mv.touch_last_movement(inv, accepted, as_of),
    }, out_dir, run)


def store_transfers(requests: DataFrame, inv: DataFrame, out_dir: str, run: str, as_of, actor: str) -> dict[str, str]:
    """Store the outcome of each request, the transfer log, audit rows and the inventory table with final stocks."""
    spark = inv.sparkSession
    done = tr.apply_transfers(requests, inv, as_of, actor, _earlier(spark, out_dir, "stock_transfers", "transfer_id"),
                              _earlier(spark, out_dir, "audit_trail", "audit_id"))
    return _store({"transfer_results": done["results"], "stock_transfers": done["transfers"],
                   "audit_trail": done["audit"], "inventory_master": done["inventory"]}, out_dir, run)


def store_changes(inv: DataFrame, changes: DataFrame, out_dir: str, run: str) -> dict[str, str]:
    """Store the inventory table after all keyed changes, their audit rows, and the rejected ones with reason."""
    done = ch.apply_changes(inv, changes, _earlier(inv.sparkSession, out_dir, "audit_trail", "audit_id"))
    return _store({"rejected_changes": done["rejected"], "audit_trail": done["audit"].drop("change_seq"),
                   "inventory_master": done["inventory"]}, out_dir, run)


def store_id_repair(tables: dict[str, DataFrame], out_dir: str, run: str) -> dict[str, str]:
    """Store the product table and its child tables with regular product ids, the list of changed ids, and
    the references that have no parent after the repair."""
    repaired = q.remap_product_ids(tables)
    return _store({"product_id_changes": repaired["summary"], "orphan_references": repaired["orphans"],
                   **{name: repaired[name] for name in ["products", *q.PRODUCT_CHILDREN]}}, out_dir, run)
