"""Load history and log listings: the newest run per package and message, and
one newest-first listing over the audit, alert, transfer, staging and error logs.

The listing brings every log to one shape (log name, entry id, time, subject, detail, user) with a
projection per log and a union, so a caller's conditions are filters in the same plan and reach
each log's scan; newest first is one global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators.replenishment import ntz

LOG_COLUMNS = ["log_name", "entry_id", "entry_ts", "subject", "detail", "entered_by"]


def latest_runs(run_log: DataFrame) -> DataFrame:
    """The newest run (latest start, then highest run_id) per package and message."""
    rest = [c for c in run_log.columns if c not in ("package_name", "message", "start_ts", "run_id")]
    newest = F.max(F.struct("start_ts", "run_id", *rest)).alias("_n")
    return (run_log.groupBy("package_name", "message").agg(newest)
            .select("package_name", "message", "_n.run_id", "_n.start_ts", *[f"_n.{c}" for c in rest]))


def _shape(df: DataFrame, name: Column, entry_id: Column, ts: Column, subject: Column, detail: Column,
           user: Column) -> DataFrame:
    return df.select(name.alias("log_name"), entry_id.cast("string").alias("entry_id"),
                     ts.cast("timestamp_ntz").alias("entry_ts"), subject.alias("subject"), detail.alias("detail"),
                     user.alias("entered_by"))


def audit_entries(audit: DataFrame) -> DataFrame:
    return _shape(audit, F.lit("audit_trail"), F.col("audit_id"), F.col("change_date"),
                  F.concat_ws(" ", "table_name", "operation_type"),
                  F.coalesce(F.col("new_values"), F.col("old_values")), F.col("changed_by"))


def job_entries(job_log: DataFrame) -> DataFrame:
    """Alerts, transfers, staged deliveries and load errors, each with the subject and detail of its log."""
    log = F.col("log_name")
    subject = (F.when(log == "reorder_alert_log", F.concat_ws("@", "product_id", "location_id"))
               .when(log == "stock_transfers", F.col("product_id"))
               .when(log == "stg_supplier_delivery", F.concat_ws(" ", "supplier_id", "po_number"))
               .when(log == "etl_error_log", F.col("src_file")))
    detail = (F.when(log == "reorder_alert_log", F.concat_ws(" ", F.lit("stock"), "current_stock",
                                                             F.lit("reorder level"), "reorder_level"))
              .when(log == "stock_transfers", F.concat_ws(" ", "status", "quantity", F.lit("from"), "from_location",
                                                          F.lit("to"), "to_location"))
              .when(log == "stg_supplier_delivery", F.concat_ws(" ", "batch_id", "performance_id"))
              .when(log == "etl_error_log", F.concat_ws(" ", "err_stage", "err_code", "err_column", "err_message")))
    return _shape(job_log, log, F.col("entry_id"), F.col("entry_ts"), subject, detail, F.col("entered_by"))


def log_history(entries: list[DataFrame], logs: list[str] | None = None, since=None, until=None,
                where: str | Column | None = None) -> DataFrame:
    """All entries of the chosen logs, filtered by time window and any caller condition, newest first."""
    out = entries[0]
    for e in entries[1:]:
        out = out.unionByName(e)
    if logs:
        out = out.filter(F.col("log_name").isin(*logs))
    if since is not None:
        out = out.filter(F.col("entry_ts") >= ntz(since))
    if until is not None:
        out = out.filter(F.col("entry_ts") < ntz(until))
    if where is not None:
        out = out.filter(F.expr(where) if isinstance(where, str) else where)
    return out.orderBy(F.col("entry_ts").desc_nulls_last(), F.col("log_name"), F.col("entry_id").desc())
