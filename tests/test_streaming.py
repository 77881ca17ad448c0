"""Streams fed in two rounds of files, restarted from their checkpoint, end where the batch jobs end."""

from __future__ import annotations

import os
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockflow.operators import changes as ch
from stockflow.plans import ingestion as ig
from stockflow.plans import stock_movements as sm
from stockflow.plans import streaming_jobs
from stockflow.sources import read_table
from stockflow.sources.schemas import SCHEMAS
from stockflow.streaming import loads
from stockflow.streaming import snapshots as sn


def _key(r):
    return tuple((v is None, str(v)) for v in r)


def _drop(table, folder: str, name: str) -> None:
    """Land one file in the stream's source folder."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(table, os.path.join(folder, name))


def _drop_link(source: str, folder: str, name: str) -> None:
    os.makedirs(folder, exist_ok=True)
    os.symlink(source, os.path.join(folder, name))


def _split(base: str, name: str, column: str, parts: int):
    """The stored table cut into ``parts`` slices in order of ``column`` (a new file per slice)."""
    t = pq.read_table(f"{base}/{name}.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[(column, "ascending")]))
    step = -(-t.num_rows // parts)
    return [t.slice(i * step, step) for i in range(parts)]


def _stream(spark, folder: str, name: str):
    return spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1).parquet(folder)


def _run(query):
    query.awaitTermination()
    assert query.exception() is None


def test_transfer_stream_resumes_without_loss_or_repeats(spark, data_root, scratch):
    base = f"{data_root}/odd"
    inv = read_table(spark, base, "inventory_master")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    parts = _split(base, "transfer_requests", "request_seq", 4)
    for i, part in enumerate(parts[:2]):
        _drop(part, src, f"part-{i}.parquet")
    _run(loads.start_transfers(_stream(spark, src, "transfer_requests"), inv, out, ckpt))
    for i, part in enumerate(parts[2:], start=2):
        _drop(part, src, f"part-{i}.parquet")
    _run(loads.start_transfers(_stream(spark, src, "transfer_requests"), inv, out, ckpt))
    got = sorted(loads.transfer_results(spark, out).collect(), key=_key)
    assert got == sorted(sm.apply_stock_transfers(spark, base).collect(), key=_key)
    log = spark.read.parquet(f"{out}/transfers")
    assert log.count() == sum(1 for r in got if r["status"] == "ACCEPTED")
    assert log.select("transfer_id").distinct().count() == log.count()


def test_posting_stream_reports_each_movement_once(spark, data_root, scratch):
    base = f"{data_root}/odd"
    inv = read_table(spark, base, "inventory_master")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    whole = pq.read_table(f"{base}/inventory_transactions.parquet")
    half = whole.num_rows // 2
    _drop(whole.slice(0, half + 500), src, "part-0.parquet")
    _run(loads.start_posting(_stream(spark, src, "inventory_transactions"), inv, out, ckpt))
    # The second file re-sends 500 rows of the first.
    _drop(whole.slice(half, whole.num_rows - half), src, "part-1.parquet")
    _run(loads.start_posting(_stream(spark, src, "inventory_transactions"), inv, out, ckpt))
    got = sorted(loads.posting_results(spark, out).collect(), key=_key)
    assert got == sorted(sm.post_inventory_transactions(spark, base).collect(), key=_key)
    stamped = loads.stamped_inventory(spark, inv, out)
    accepted = sm.post_and_stamp(spark, base)["accepted"].select("product_id", "location_id").distinct()
    changed = stamped.join(inv.select("inventory_id", F.col("last_movement").alias("_before")), "inventory_id") \
        .filter(~F.col("last_movement").eqNullSafe(F.col("_before")))
    assert changed.count() == stamped.join(accepted, ["product_id", "location_id"], "left_semi").count()


def test_ids_seen_fill_few_files_however_many_days_they_span(spark, scratch):
    """400 movements, one a day; all values are made up for the test."""
    first = datetime(2024, 1, 1)
    rows = [(f"T{i}", "P", "L", "RECEIPT", 1, first + timedelta(days=i)) for i in range(400)]
    spark.createDataFrame(rows, "transaction_id string, product_id string, location_id string, transaction_type string, "
                                "quantity bigint, transaction_date timestamp_ntz").coalesce(1).write.parquet(f"{scratch}/src")
    inv = spark.createDataFrame([], SCHEMAS["inventory_master"])
    _run(loads.start_posting(_stream(spark, f"{scratch}/src", "inventory_transactions"), inv, f"{scratch}/out", f"{scratch}/ckpt"))
    assert loads.posting_results(spark, f"{scratch}/out").count() == 400
    files = [f for _, _, names in os.walk(f"{scratch}/out/seen") for f in names if f.endswith(".parquet")]
    assert len(files) <= int(spark.conf.get("spark.sql.shuffle.partitions"))


STREAMED = [
    (streaming_jobs.stream_inventory_audit, "inventory_changes"),
    (streaming_jobs.stream_low_stock_alerts, "inventory_changes"),
    (streaming_jobs.stream_transfer_requests, "transfer_requests"),
    (streaming_jobs.stream_supplier_deliveries, "delivery_feed"),
    (streaming_jobs.stream_inventory_transactions, "inventory_transactions"),
]


@pytest.mark.parametrize(("job", "table"), STREAMED, ids=[job.__name__ for job, _ in STREAMED])
def test_small_files_share_a_batch(spark, data_root, scratch, monkeypatch, job, table):
    base = f"{scratch}/tables"
    for name in os.listdir(f"{data_root}/odd"):
        if name != f"{table}.parquet":
            _drop_link(f"{data_root}/odd/{name}", base, name)
    whole = pq.read_table(f"{data_root}/odd/{table}.parquet")
    for i in range(3):
        _drop(whole.slice(i * 200, 200), f"{base}/{table}.parquet", f"part-{i}.parquet")
    monkeypatch.setattr(streaming_jobs, "scratch_folder", lambda *_: f"{scratch}/run")
    assert job(spark, base).count() > 0
    assert [n for n in os.listdir(f"{scratch}/run/checkpoint/commits") if n.isdigit()] == ["0"]


def test_a_movement_sent_again_many_batches_later_is_reported_once(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(sn, "RUN", 2)
    base = f"{data_root}/odd"
    inv = read_table(spark, base, "inventory_master")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    whole = pq.read_table(f"{base}/inventory_transactions.parquet").slice(0, 3000)
    for i in range(6):  # each file sends rows of the first one again
        _drop(pa.concat_tables([whole.slice(500 * i, 500), whole.slice(10 * i, 50)]), src, f"part-{i}.parquet")
    _run(loads.start_posting(_stream(spark, src, "inventory_transactions"), inv, out, ckpt))
    ids = [r["transaction_id"] for r in loads.posting_results(spark, out).collect()]
    assert sorted(ids) == sorted(set(whole["transaction_id"].to_pylist()))
    assert not os.path.exists(f"{ckpt}/state")
    assert [p.removeprefix(f"{out}/seen/") for p in sn.runs_before(f"{out}/seen", 6)] == ["run=4/batch=0", "run=2/batch=4"]
    schema = inv.select(F.lit("").alias("transaction_id"), F.lit("").alias("day")).schema
    assert sn.read_runs(spark, f"{out}/seen", 6, schema).count() == len(ids)


def test_batches_write_their_own_rows_only(spark, data_root, scratch, monkeypatch):
    """With the first number missing, nothing is handed on and nothing is written twice."""
    monkeypatch.setattr(sn, "COMPACT_AFTER", 2)
    base = f"{data_root}/odd"
    inv = read_table(spark, base, "inventory_master")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    parts = _split(base, "transfer_requests", "request_seq", 5)
    first = parts[0].slice(0, 1)
    parts[0] = parts[0].slice(1)
    for i, part in enumerate(parts):
        _drop(part, src, f"part-{i}.parquet")
    _run(loads.start_transfers(_stream(spark, src, "transfer_requests"), inv, out, ckpt))
    assert loads.transfer_results(spark, out).count() == 0
    arrived = spark.read.parquet(f"{out}/order/arrived").groupBy("batch").count().collect()
    assert sorted(r["count"] for r in arrived) == sorted(p.num_rows for p in parts)
    _drop(first, src, "part-5.parquet")
    _run(loads.start_transfers(_stream(spark, src, "transfer_requests"), inv, out, ckpt))
    expected = sm.transfer_outputs(spark, base)
    assert sorted(loads.transfer_results(spark, out).collect(), key=_key) == sorted(expected["results"].collect(), key=_key)
    columns = ["inventory_id", "current_stock"]
    stocks = sn.table_before(spark, f"{out}/inventory", None, inv, "inventory_id").select(*columns)
    assert sorted(stocks.collect()) == sorted(expected["inventory"].select(*columns).collect())


def test_change_stream_audits_like_the_batch_fold(spark, data_root, scratch):
    base = f"{data_root}/odd"
    inv = read_table(spark, base, "inventory_master")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    parts = _split(base, "inventory_changes", "change_seq", 3)
    _drop(parts[0], src, "part-0.parquet")
    _run(loads.start_changes(_stream(spark, src, "inventory_changes"), inv, out, ckpt))
    _drop(parts[1], src, "part-1.parquet")
    _drop(parts[2], src, "part-2.parquet")
    _run(loads.start_changes(_stream(spark, src, "inventory_changes"), inv, out, ckpt))
    audit = loads.change_audit(spark, out)
    assert audit.select("audit_id").distinct().count() == audit.count()
    got = sorted(audit.drop("audit_id").collect(), key=_key)
    assert got == sorted(sm.inventory_audit_rows(spark, base).drop("audit_id").collect(), key=_key)


def test_delivery_stream_matches_one_load_whatever_the_file_order(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(sn, "RUN", 2)
    base = f"{data_root}/odd"
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    feed = pq.read_table(f"{base}/delivery_feed.parquet")
    names = sorted(set(feed.column("file_name").to_pylist()))
    groups = [names[i::4] for i in range(4)]
    target = read_table(spark, base, "supplier_performance")
    args = (read_table(spark, base, "purchase_orders"), read_table(spark, base, "suppliers"), target, out, ckpt)

    def land(i: int) -> None:
        rows = feed.filter(pc.is_in(feed.column("file_name"), value_set=pa.array(groups[i])))
        _drop(rows, src, f"drop-{i}.parquet")

    land(3)
    land(1)
    _run(loads.start_deliveries(_stream(spark, src, "delivery_feed"), *args))
    land(0)
    land(2)
    _run(loads.start_deliveries(_stream(spark, src, "delivery_feed"), *args))
    got = sorted(loads.delivery_table(spark, target, out).collect(), key=_key)
    assert got == sorted(ig.ingest_supplier_deliveries(spark, base).collect(), key=_key)
    runs = loads.run_log(spark, out).collect()
    assert len(runs) == 4 and sum(r["rows_read"] for r in runs) == ig.classify_delivery_rows(spark, base).count()
    errors = spark.read.parquet(f"{out}/etl_error_log").collect()
    assert {r["batch_id"] for r in errors} <= {f"SD_{r['start_ts']:%Y%m%d%H%M%S}_{r['run_id']}" for r in runs}
    assert all(str(r["batch_id"]).startswith("SD_") for r in errors) and errors
    assert sorted(r["err_id"] for r in errors) == list(range(1, len(errors) + 1))


def test_a_replayed_batch_changes_nothing(spark, data_root, scratch):
    base = f"{data_root}/odd"
    inv = read_table(spark, base, "inventory_master")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for i, part in enumerate(_split(base, "transfer_requests", "request_seq", 2)):
        _drop(part, src, f"part-{i}.parquet")
    _run(loads.start_transfers(_stream(spark, src, "transfer_requests"), inv, out, ckpt))
    before = sorted(loads.transfer_results(spark, out).collect(), key=_key)
    log_before = sorted(spark.read.parquet(f"{out}/transfers").collect(), key=_key)
    # Forget that the last batch finished, as after a crash between its writes and its commit.
    commits = sorted(int(n) for n in os.listdir(f"{ckpt}/commits") if n.isdigit())
    os.remove(f"{ckpt}/commits/{commits[-1]}")
    if os.path.exists(f"{ckpt}/commits/.{commits[-1]}.crc"):
        os.remove(f"{ckpt}/commits/.{commits[-1]}.crc")
    _run(loads.start_transfers(_stream(spark, src, "transfer_requests"), inv, out, ckpt))
    assert sorted(loads.transfer_results(spark, out).collect(), key=_key) == before
    log_after = sorted(spark.read.parquet(f"{out}/transfers").collect(), key=_key)
    assert [r["transfer_id"] for r in log_after] == [r["transfer_id"] for r in log_before]
    assert len(log_after) == len(log_before)


def _shuffled_parts(base: str, name: str, column: str):
    """The table cut in stored order and landed last part first, so most rows arrive ahead of their turn."""
    t = pq.read_table(f"{base}/{name}.parquet")
    t = t.take(pc.sort_indices(t, sort_keys=[("product_id", "ascending"), (column, "descending")]))
    step = -(-t.num_rows // 3)
    return [t.slice(i * step, step) for i in (2, 0, 1)]


def test_transfers_that_arrive_out_of_order_end_as_in_order(spark, data_root, scratch):
    base = f"{data_root}/odd"
    inv = read_table(spark, base, "inventory_master")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for i, part in enumerate(_shuffled_parts(base, "transfer_requests", "request_seq")):
        _drop(part, src, f"part-{i}.parquet")
        _run(loads.start_transfers(_stream(spark, src, "transfer_requests"), inv, out, ckpt))
    got = sorted(loads.transfer_results(spark, out).collect(), key=_key)
    assert got == sorted(sm.apply_stock_transfers(spark, base).collect(), key=_key)


def test_changes_out_of_order_and_behind_a_gap(spark, data_root, scratch, monkeypatch):
    monkeypatch.setattr(sn, "COMPACT_AFTER", 2)
    base = f"{data_root}/odd"
    inv = read_table(spark, base, "inventory_master")
    src, out, ckpt = f"{scratch}/src", f"{scratch}/out", f"{scratch}/ckpt"
    for i, part in enumerate(_shuffled_parts(base, "inventory_changes", "change_seq")):
        _drop(part.filter(pc.not_equal(part.column("change_seq"), 400)), src, f"part-{i}.parquet")
    _run(loads.start_changes(_stream(spark, src, "inventory_changes"), inv, out, ckpt))
    assert loads.change_audit(spark, out).agg(F.max("change_seq")).first()[0] < 400
    for _ in range(2):  # closing twice changes nothing
        loads.close_changes(inv, out)
    changes = read_table(spark, base, "inventory_changes").filter("change_seq <> 400")
    whole = ch.apply_changes(inv, changes)
    audit = loads.change_audit(spark, out).drop("audit_id").collect()
    assert sorted(audit, key=_key) == sorted(whole["audit"].drop("audit_id").collect(), key=_key)
    alerts = sorted(tuple(r) for r in loads.low_stock_alerts(spark, out).select("change_seq", "inventory_id").collect())
    assert alerts == _replayed_alerts(inv, whole["audit"], changes)
    table = sn.table_before(spark, f"{out}/inventory", None, inv, "inventory_id")
    assert sorted(table.collect(), key=_key) == sorted(whole["inventory"].select(*table.columns).collect(), key=_key)


def _replayed_alerts(inv, audit, changes):
    """Alerts found by walking through the applied changes one by one."""
    levels = {r["inventory_id"]: (r["current_stock"], r["reorder_level"]) for r in inv.collect()}
    applied = {r["change_seq"] for r in audit.collect()}

    def low(pair):
        return pair is not None and None not in pair and pair[0] <= pair[1]

    found = []
    for r in sorted(changes.collect(), key=lambda r: r["change_seq"]):
        if r["change_seq"] in applied:
            before, after = levels.get(r["inventory_id"]), (r["current_stock"], r["reorder_level"])
            levels[r["inventory_id"]] = None if r["op"] == "DELETE" else after
            if r["op"] != "DELETE" and low(after) and not low(before):
                found.append((r["change_seq"], r["inventory_id"]))
    return found
