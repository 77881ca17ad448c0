"""Named log jobs: the newest load run per package and message, and the combined log listing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import logs as lg
from stockflow.sources import read_table


def latest_load_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest load run per package and message."""
    runs = read_table(spark, base_dir, "etl_run_log")
    return lg.latest_runs(runs.select("run_id", "package_name", "start_ts", "end_ts", "status", "message"))


LATEST_LOAD_RUNS_SQL = """
SELECT package_name, message, run_id, start_ts, end_ts, status FROM etl_run_log
QUALIFY row_number() OVER (PARTITION BY package_name, message ORDER BY start_ts DESC, run_id DESC) = 1
"""


def log_history(spark: SparkSession, base_dir: str, logs: list[str] | None = None, since=None, until=None,
                where=None) -> DataFrame:
    """Every audit, alert, transfer, staging and error log entry, newest first.

    The keyword arguments filter by log name, time window and condition.
    """
    entries = [lg.audit_entries(read_table(spark, base_dir, "audit_trail")),
               lg.job_entries(read_table(spark, base_dir, "job_log"))]
    return lg.log_history(entries, logs, since, until, where)
