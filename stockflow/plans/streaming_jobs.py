"""Named streaming jobs: each runs its stream over a stored table until every file is processed.

The stream's outputs and checkpoint live in a fresh folder under the shared checkpoint folder;
the returned DataFrame reads the final output back. Started on a folder that keeps receiving
files (``available_now=False`` in ``stockflow.streaming.loads``), the same streams run
continuously.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.sources import read_table, stream_table
from stockflow.session import scratch_folder
from stockflow.streaming import loads

#: A batch takes waiting files up to this size. Each batch has steps that cost the same for a small file as for
#: a large one, so their number must follow the volume and not how many files it came in.
BATCH_BYTES = 512 << 20


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stream_inventory_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Post movements as they arrive; each transaction_id is reported once."""
    root = scratch_folder(spark, "stream_inventory_transactions")
    stream = stream_table(spark, base_dir, "inventory_transactions", max_bytes_per_trigger=BATCH_BYTES)
    _run(loads.start_posting(stream, read_table(spark, base_dir, "inventory_master"), f"{root}/out",
                             f"{root}/checkpoint"))
    return loads.posting_results(spark, f"{root}/out")


def stream_transfer_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply transfer requests as they arrive, each against the stock earlier requests left."""
    root = scratch_folder(spark, "stream_transfer_requests")
    stream = stream_table(spark, base_dir, "transfer_requests", max_bytes_per_trigger=BATCH_BYTES)
    inv = read_table(spark, base_dir, "inventory_master")
    _run(loads.start_transfers(stream, inv, f"{root}/out", f"{root}/checkpoint"))
    loads.close_transfers(inv, f"{root}/out")
    return loads.transfer_results(spark, f"{root}/out")


def _stream_changes(spark: SparkSession, base_dir: str, name: str) -> str:
    root = scratch_folder(spark, name)
    stream = stream_table(spark, base_dir, "inventory_changes", max_bytes_per_trigger=BATCH_BYTES)
    inv = read_table(spark, base_dir, "inventory_master")
    _run(loads.start_changes(stream, inv, f"{root}/out", f"{root}/checkpoint"))
    loads.close_changes(inv, f"{root}/out")
    return f"{root}/out"


def stream_inventory_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply keyed inventory changes as they arrive and append their audit rows."""
    return loads.change_audit(spark, _stream_changes(spark, base_dir, "stream_inventory_audit"))


def stream_low_stock_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raise an alert each time an arriving change takes a position to or below its reorder level."""
    return loads.low_stock_alerts(spark, _stream_changes(spark, base_dir, "stream_low_stock_alerts"))


def stream_supplier_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load delivery feed files as they land and return the delivery table they leave."""
    root = scratch_folder(spark, "stream_supplier_deliveries")
    stream = stream_table(spark, base_dir, "delivery_feed", max_bytes_per_trigger=BATCH_BYTES)
    target = read_table(spark, base_dir, "supplier_performance")
    _run(loads.start_deliveries(stream, read_table(spark, base_dir, "purchase_orders"),
                                read_table(spark, base_dir, "suppliers"), target, f"{root}/out",
                                f"{root}/checkpoint"))
    return loads.delivery_table(spark, target, f"{root}/out")
