"""Structured Streaming variants of the movement posting, the two ordered folds and the delivery load.

Each stream reads a stored table as a file stream and hands every micro-batch to the same batch
operators through ``foreachBatch``. The checkpoint folder records which files each batch read,
so a restart resumes with the next file and never re-reads one; every batch writes its outputs
and the table rows it changes to folders named by its batch id, so a batch that is replayed after a
failure overwrites its own outputs instead of adding to them.

* Movement posting keeps the transaction ids it has seen on storage, in order of the movement's day. A batch
  reads only the files with days it has movements of, so a re-sent movement is reported once however late it
  comes and the stream carries no state.
* Transfers and keyed changes are folds over the inventory table: a batch starts from the
  table the previous batch left and applies the rows whose turn has come in sequence order.
  Rows that arrive ahead of their turn wait; closing the stream applies those behind a gap.
* Delivery loads keep the best good row per key of each batch (the greatest performance_id, then the
  greatest other values). The best of these is the same whatever order files arrive in, so the stored
  table is merged with them when it is read, and no batch reads or rewrites it.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockflow.functions.columns import id_suffix, padded_id
from stockflow.operators import changes as ch
from stockflow.operators import deliveries as dl
from stockflow.operators import movements as mv
from stockflow.operators import transfers as tr
from stockflow.operators.replenishment import INVENTORY_COLUMNS, MOVED, POSITION, ntz
from stockflow.sources.schemas import ETL_RUN_LOG, INVENTORY_CHANGES, TRANSFER_REQUESTS
from stockflow.streaming import sequence as sq
from stockflow.streaming import snapshots as sn

Clock = Callable[[], datetime]

POSTING_SCHEMA = "transaction_id string, status string, error_code int, reason string, new_stock bigint"
STAMP_SCHEMA = "product_id string, location_id string, stamped_at timestamp_ntz"
TRANSFER_RESULT_SCHEMA = (
    "request_seq bigint, product_id string, from_location string, to_location string, quantity bigint, "
    "status string, error_code int, reason string, from_stock_after bigint, to_stock_after bigint")
CHANGE_AUDIT_SCHEMA = (
    "change_seq bigint, audit_id string, table_name string, operation_type string, old_values string, "
    "new_values string, changed_by string, change_date timestamp_ntz")

LOW_STOCK_SCHEMA = (
    "change_seq bigint, inventory_id string, product_id string, location_id string, current_stock bigint, "
    "reorder_level bigint, alerted_on timestamp_ntz")


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---- movement posting ----

def _unseen(batch: DataFrame, root: str, batch_id: int) -> DataFrame:
    """The batch's movements that no earlier batch had.

    Copies of a movement are identical and so of one day: only ids of the batch's days are read.
    """
    if batch_id == 0:
        return batch
    days = [r[0] for r in batch.select(_day()).distinct().collect()]  # one row per calendar day in the batch
    seen = sn.read_runs(batch.sparkSession, root, batch_id, batch.select("transaction_id", _day()).schema).where(F.col("day").isin(days))
    return batch.join(seen.select("transaction_id"), "transaction_id", "left_anti")


def _by_day(ids: DataFrame) -> DataFrame:
    """Ids in files of neighbouring days: as many files as the ids fill, and the scan skips those of other days."""
    return ids.repartitionByRange("day", "transaction_id").sortWithinPartitions("day")


def _day():
    """The movement's day; those without a date share one."""
    return F.coalesce(F.to_date("transaction_date"), F.lit("1970-01-01").cast("date")).alias("day")


def start_posting(txn_stream: DataFrame, inv: DataFrame, out_dir: str, checkpoint: str,
                  clock: Clock = datetime.now, available_now: bool = True) -> StreamingQuery:
    """Check arriving movements against the stored positions; write results and last-movement stamps.

    ``out_dir/results`` and ``out_dir/stamps`` hold one folder per batch. Results are stored with the movement's
    position and day, from which the stamps and the ids seen follow.
    """
    out = out_dir.rstrip("/")

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = _unseen(batch.select("transaction_id", *MOVED), f"{out}/seen", batch_id)
        results = mv.post_transactions(new, inv).select(
            "transaction_id", "status", "error_code", "reason", "new_stock", *POSITION, _day())
        sn.write_batch_output(results, f"{out}/results", batch_id)
        posted = inv.sparkSession.read.schema(results.schema).parquet(sn.batch_path(f"{out}/results", batch_id))
        stamps = (posted.filter(F.col("status") == "ACCEPTED").select(*POSITION).distinct()
                  .withColumn("stamped_at", ntz(clock())))
        sn.write_batch_output(stamps, f"{out}/stamps", batch_id)
        sn.write_run(_by_day(posted.select("transaction_id", "day")), f"{out}/seen", batch_id, _by_day)

    return _start(txn_stream, handle, checkpoint, available_now)


def posting_results(spark: SparkSession, out_dir: str) -> DataFrame:
    return sn.read_batch_outputs(spark, f"{out_dir.rstrip('/')}/results",
                                 spark.createDataFrame([], POSTING_SCHEMA).schema)


def stamped_inventory(spark: SparkSession, inv: DataFrame, out_dir: str) -> DataFrame:
    """The stored positions with last_movement set to the latest stamp of each stamped position."""
    stamps = sn.read_batch_outputs(spark, f"{out_dir.rstrip('/')}/stamps",
                                   spark.createDataFrame([], STAMP_SCHEMA).schema)
    latest = stamps.groupBy(*POSITION).agg(F.max("stamped_at").alias("_stamp"))
    return (inv.join(latest, POSITION, "left")
            .withColumn("last_movement", F.coalesce(F.col("_stamp"), F.col("last_movement")))
            .select(*INVENTORY_COLUMNS))


# ---- ordered transfers ----

def _transfer_step(inv: DataFrame, out_dir: str, clock: Clock, actor: str):
    out = out_dir.rstrip("/")
    spark = inv.sparkSession

    def handle(batch: DataFrame, step: int, complete: bool = False) -> None:
        ready = sq.next_in_order(batch, "request_seq", f"{out}/order", step, complete=complete)
        if ready is None:
            return
        before = sn.table_before(spark, f"{out}/inventory", step, inv, "inventory_id")
        earlier_log = _id_floor(spark, f"{out}/transfer_ids", "transfer_id", "TRAN-", step)
        earlier_audit = _id_floor(spark, f"{out}/audit_ids", "audit_id", "AUD-", step)
        result = tr.apply_transfers(ready, before, clock(), actor, earlier_log, earlier_audit)
        sn.write_batch_output(result["results"], f"{out}/results", step)
        sn.write_batch_output(result["transfers"], f"{out}/transfers", step)
        sn.write_batch_output(result["audit"], f"{out}/audit", step)
        _mark_written(spark, f"{out}/transfers", "transfer_id", "TRAN-", f"{out}/transfer_ids", step)
        _mark_written(spark, f"{out}/audit", "audit_id", "AUD-", f"{out}/audit_ids", step)
        sn.write_changes(spark, result["changed"], f"{out}/inventory", step, inv, "inventory_id")

    return handle


def start_transfers(request_stream: DataFrame, inv: DataFrame, out_dir: str, checkpoint: str,
                    clock: Clock = datetime.now, actor: str = "stockflow",
                    available_now: bool = True) -> StreamingQuery:
    """Apply requests in request_seq order, whatever order they arrive in, each against the inventory left before it.

    Writes ``results``, ``transfers`` and ``audit`` per batch, and the ``inventory`` rows that changed.
    """
    handle = _transfer_step(inv, out_dir, clock, actor)
    return _start(request_stream, lambda batch, i: handle(batch, sq.stream_step(i)), checkpoint, available_now)


def close_transfers(inv: DataFrame, out_dir: str, clock: Clock = datetime.now, actor: str = "stockflow") -> None:
    """Apply the requests that still wait behind a missing number, once no more requests will come."""
    _close(_transfer_step(inv, out_dir, clock, actor), inv.sparkSession, out_dir, TRANSFER_REQUESTS)


def _close(handle, spark: SparkSession, out_dir: str, schema) -> None:
    step = sq.closing_step(spark, f"{out_dir.rstrip('/')}/order")
    if step is not None:
        handle(spark.createDataFrame([], schema), step, complete=True)


def _mark_before(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The highest id number given out before ``batch_id``, in one row; no row before the first batch."""
    return sn.snapshot_before(spark, root, batch_id, spark.createDataFrame([], "highest bigint"))


def _id_floor(spark: SparkSession, root: str, id_col: str, prefix: str, batch_id: int) -> DataFrame:
    """A one-row stand-in for every id issued before ``batch_id``, so numbering a batch reads no earlier log."""
    top = _mark_before(spark, root, batch_id).agg(F.coalesce(F.max("highest"), F.lit(0)).cast("bigint").alias("h"))
    return top.select(padded_id(prefix, F.col("h"), 1).alias(id_col))


def _mark_ids(spark: SparkSession, numbers: DataFrame, root: str, batch_id: int) -> None:
    """Record the highest of this batch's id ``numbers`` and of all before it (replaced on a replay)."""
    both = _mark_before(spark, root, batch_id).union(numbers)
    sn.write_version(both.agg(F.max("highest").alias("highest")), root, batch_id)


def _mark_written(spark: SparkSession, log: str, id_col: str, prefix: str, root: str, batch_id: int) -> None:
    written = spark.read.parquet(sn.batch_path(log, batch_id))
    _mark_ids(spark, written.select(id_suffix(id_col, prefix).cast("bigint").alias("highest")), root, batch_id)


def _first_start(spark: SparkSession, root: str, batch_id: int, clock: Clock) -> datetime:
    """When the batch was first begun: a replay finds the time that the first attempt wrote down."""
    if not sn.is_complete(spark, sn.batch_path(root, batch_id)):
        sn.write_batch_output(spark.range(1).select(ntz(clock()).alias("started")), root, batch_id)
    return spark.read.parquet(sn.batch_path(root, batch_id)).first()["started"]


def transfer_results(spark: SparkSession, out_dir: str) -> DataFrame:
    return sn.read_batch_outputs(spark, f"{out_dir.rstrip('/')}/results",
                                 spark.createDataFrame([], TRANSFER_RESULT_SCHEMA).schema)


# ---- ordered keyed changes ----

def _change_step(inv: DataFrame, out_dir: str):
    out = out_dir.rstrip("/")
    spark = inv.sparkSession

    def handle(batch: DataFrame, step: int, complete: bool = False) -> None:
        ready = sq.next_in_order(batch, "change_seq", f"{out}/order", step, complete=complete)
        if ready is None:
            return
        before = sn.table_before(spark, f"{out}/inventory", step, inv, "inventory_id")
        earlier_audit = _id_floor(spark, f"{out}/audit_ids", "audit_id", "AUD-", step)
        result = ch.apply_changes(before, ready, earlier_audit)
        sn.write_batch_output(result["audit"], f"{out}/audit", step)
        _mark_written(spark, f"{out}/audit", "audit_id", "AUD-", f"{out}/audit_ids", step)
        sn.write_batch_output(result["rejected"], f"{out}/rejected", step)
        sn.write_batch_output(ch.low_stock_alerts(result["outcomes"]), f"{out}/alerts", step)
        sn.write_changes(spark, result["changed"], f"{out}/inventory", step, inv, "inventory_id")

    return handle


def start_changes(change_stream: DataFrame, inv: DataFrame, out_dir: str, checkpoint: str,
                  available_now: bool = True) -> StreamingQuery:
    """Apply keyed changes in change_seq order, whatever order they arrive in.

    Each batch appends ``audit``, ``rejected`` and low-stock ``alerts`` rows and the ``inventory`` rows that changed.
    """
    handle = _change_step(inv, out_dir)
    return _start(change_stream, lambda batch, i: handle(batch, sq.stream_step(i)), checkpoint, available_now)


def close_changes(inv: DataFrame, out_dir: str) -> None:
    """Apply the changes that still wait behind a missing number, once no more changes will come."""
    _close(_change_step(inv, out_dir), inv.sparkSession, out_dir, INVENTORY_CHANGES)


def low_stock_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    return sn.read_batch_outputs(spark, f"{out_dir.rstrip('/')}/alerts",
                                 spark.createDataFrame([], LOW_STOCK_SCHEMA).schema)


def change_audit(spark: SparkSession, out_dir: str) -> DataFrame:
    return sn.read_batch_outputs(spark, f"{out_dir.rstrip('/')}/audit",
                                 spark.createDataFrame([], CHANGE_AUDIT_SCHEMA).schema)


# ---- delivery loads ----

def start_deliveries(feed_stream: DataFrame, orders: DataFrame, suppliers: DataFrame, target: DataFrame,
                     out_dir: str, checkpoint: str, clock: Clock = datetime.now,
                     available_now: bool = True,
                     prepare: Callable[[DataFrame], DataFrame] | None = None) -> StreamingQuery:
    """Load delivery files as they land: route, log errors and the run, and keep the rows to upsert.

    ``feed_stream`` yields feed rows; a stream of raw dropped files
    (``stockflow.sources.drop_folder.stream_delivery_files``) is turned into feed rows per batch by
    passing ``prepare=number_lines``.
    """
    out = out_dir.rstrip("/")
    spark = target.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        if prepare is not None:
            batch = prepare(batch)
        started = _first_start(spark, f"{out}/batch_starts", batch_id, clock)
        batch_name = f"{dl.batch_id(started)}_{batch_id}"
        classified = dl.classify(batch, orders, suppliers).persist()
        try:
            staged = dl.purge_bad_dates(dl.stage(classified, batch_name, started), batch_name)
            sn.write_batch_output(staged, f"{out}/stg_supplier_delivery", batch_id)
            errors = dl.error_log(classified, batch_name, started,
                                  _mark_before(spark, f"{out}/etl_error_ids", batch_id)
                                  .select(F.col("highest").alias("err_id")))
            sn.write_batch_output(errors, f"{out}/etl_error_log", batch_id)
            written = spark.read.parquet(sn.batch_path(f"{out}/etl_error_log", batch_id))
            _mark_ids(spark, written.select(F.col("err_id").cast("bigint")), f"{out}/etl_error_ids", batch_id)
            sn.write_run(dl.latest_per_key(dl.typed_deliveries(classified)), f"{out}/good", batch_id, dl.latest_per_key)
            counts = dl.route_counts(classified)
        finally:
            classified.unpersist()
        run = dl.run_log_row(spark, batch_id, batch_name, started, clock(), "SUCCESS", counts)
        sn.write_batch_output(run, f"{out}/etl_run_log", batch_id)

    return _start(feed_stream, handle, checkpoint, available_now)


def delivery_table(spark: SparkSession, target: DataFrame, out_dir: str) -> DataFrame:
    """The stored deliveries with all rows loaded so far merged in, as one load of all files would."""
    out = out_dir.rstrip("/")
    target = target.select(*dl.PERFORMANCE_COLUMNS)
    return dl.merge_deliveries(target, sn.read_runs(spark, f"{out}/good", sn.next_batch(spark, f"{out}/good"), target.schema))


def run_log(spark: SparkSession, out_dir: str) -> DataFrame:
    return sn.read_batch_outputs(spark, f"{out_dir.rstrip('/')}/etl_run_log", ETL_RUN_LOG)
