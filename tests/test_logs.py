"""Load history and the combined log listing over the stored logs."""

from __future__ import annotations

from datetime import datetime

import pytest

from stockflow.plans import logs
from stockflow.sources import read_table
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_latest_run_per_package_and_message(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    assert_same(logs.latest_load_runs(spark, base), base, logs.LATEST_LOAD_RUNS_SQL)


def test_history_is_newest_first_and_filtered(spark, data_root):
    base = f"{data_root}/odd"
    everything = logs.log_history(spark, base).collect()
    assert len(everything) == sum(read_table(spark, base, t).count() for t in ("audit_trail", "job_log"))
    stamps = [r["entry_ts"] for r in everything]
    assert stamps == sorted(stamps, reverse=True)
    since, until = datetime(2025, 3, 1), datetime(2025, 9, 1)
    chosen = logs.log_history(spark, base, logs=["audit_trail", "stock_transfers"], since=since, until=until,
                              where="entered_by IS NOT NULL").collect()
    expected = [r for r in everything if r["log_name"] in ("audit_trail", "stock_transfers")
                and since <= r["entry_ts"] < until and r["entered_by"] is not None]
    assert chosen and chosen == expected
