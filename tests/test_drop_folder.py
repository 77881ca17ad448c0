"""Delivery files written to a folder read back as the feed rows they came from, line numbers included."""

from __future__ import annotations

import os
from datetime import datetime

import pyarrow.parquet as pq

from stockflow.operators import deliveries as dl
from stockflow.sources import number_lines, read_delivery_files, read_table, stream_delivery_files
from stockflow.sources.schemas import DELIVERY_FIELDS
from stockflow.streaming import loads


def _write_files(base: str, folder: str) -> dict[tuple, tuple]:
    """Write each feed file of the table as a headered CSV; returns the rows expected back."""
    rows = pq.read_table(f"{base}/delivery_feed.parquet").to_pylist()
    # Files holding a field with a comma, quote or line break cannot be written as plain delimited text.
    broken = {r["file_name"] for r in rows
              if any(v is not None and ("," in v or '"' in v or "\n" in v) for v in (r[f] for f in DELIVERY_FIELDS))}
    plain = {r["file_name"] for r in rows} - broken
    os.makedirs(folder, exist_ok=True)
    expected = {}
    for name in sorted(plain):
        mine = sorted((r for r in rows if r["file_name"] == name), key=lambda r: r["line_no"])
        with open(os.path.join(folder, name), "w") as out:
            out.write(",".join(DELIVERY_FIELDS) + "\n")
            for r in mine:
                out.write(",".join("" if r[f] is None else r[f] for f in DELIVERY_FIELDS) + "\n")
                if name.startswith("Supplier_") and name.endswith(".csv"):
                    # Empty text and NULL are the same once written to a file.
                    expected[(name, r["line_no"])] = tuple(r[f] or None for f in DELIVERY_FIELDS)
    return expected


def test_files_read_back_with_their_line_numbers(spark, data_root, scratch):
    expected = _write_files(f"{data_root}/odd", f"{scratch}/drop")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "150")  # several splits per file
    try:
        got = {(r["file_name"], r["line_no"]): tuple(r[f] or None for f in DELIVERY_FIELDS)
               for r in read_delivery_files(spark, f"{scratch}/drop").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == expected


def test_stream_of_dropped_files_loads_like_the_batch(spark, data_root, scratch):
    base = f"{data_root}/odd"
    _write_files(base, f"{scratch}/drop")
    feed = read_delivery_files(spark, f"{scratch}/drop")
    target = read_table(spark, base, "supplier_performance")
    orders, suppliers = read_table(spark, base, "purchase_orders"), read_table(spark, base, "suppliers")
    query = loads.start_deliveries(stream_delivery_files(spark, f"{scratch}/drop", max_files_per_trigger=50),
                                   orders, suppliers, target, f"{scratch}/out", f"{scratch}/ckpt",
                                   prepare=number_lines)
    query.awaitTermination()
    assert query.exception() is None
    got = sorted(loads.delivery_table(spark, target, f"{scratch}/out").collect(), key=str)
    expected = dl.merge_deliveries(target, dl.typed_deliveries(dl.classify(feed, orders, suppliers)))
    assert got == sorted(expected.collect(), key=str)


def test_malformed_lines_are_rejected_whole(spark, scratch):
    """One good line, one with a surplus field, a short and a blank one; all values are made up for the test."""
    os.makedirs(f"{scratch}/drop")
    good = "PF1,S1,PO1,2025-03-01,2025-03-02,4.0,10,1,03/2025"
    bad = [good + ",surplus", "PF2,S1,PO1,2025-03-01,2025-03-02", ""]
    with open(f"{scratch}/drop/Supplier_20250301_0001.csv", "w", newline="") as out:
        out.write("\r\n".join([",".join(DELIVERY_FIELDS), good, *bad, good.replace("PF1", "PF3")]) + "\r\n")
    orders = spark.createDataFrame([("PO1",)], "po_number string")
    suppliers = spark.createDataFrame([("S1",)], "supplier_id string")
    rows = dl.classify(read_delivery_files(spark, f"{scratch}/drop"), orders, suppliers)
    assert {r["line_no"]: (r["route"], r["raw_line"]) for r in rows.collect()} == {
        2: ("good", None), 3: ("malformed", bad[0]), 4: ("malformed", bad[1]), 5: ("malformed", ""), 6: ("good", None)}
    log = {r["line_no"]: r for r in dl.error_log(rows, "B", datetime(2026, 1, 1)).collect()}
    assert sorted(log) == [3, 4, 5] and all(text in log[n]["err_message"] for n, text in zip((3, 4, 5), bad))
