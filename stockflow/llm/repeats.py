"""Shared steps of the operators that remove repeated passages.

Both mark a few places of every text with the hash of what stands there (anchors), keep the anchors
that occur more than once, and look closely only at the texts around those.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.common import BROADCAST_BYTES, broadcast_if_small, returns_memory, stored
from stockflow.llm.text_hash import text_blocks

#: From a block's bytes and offsets: (anchor hashes, document of each within the block, place of each in its document).
Anchors = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]


def with_repeated_anchors(docs: DataFrame, anchors: Anchors) -> DataFrame:
    """doc_id, text and ``places`` (ascending) of the documents that hold an anchor which occurs elsewhere too."""
    @returns_memory
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, _, data, offsets in text_blocks(batch.column("text")):
                hashes, row, place = anchors(data, offsets)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes.view(np.int64)), pa.array(ids[first + row]), pa.array(place.astype(np.int32))],
                    ["anchor", "doc_id", "place"])

    marked = docs.select("doc_id", "text").mapInArrow(mark, "anchor long, doc_id long, place int")
    repeated = stored(marked.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    places = stored(marked.join(broadcast_if_small(repeated, 16), "anchor", "left_semi")
                    .groupBy("doc_id").agg(F.array_sort(F.collect_list("place")).alias("places")))
    return docs.select("doc_id", "text").join(small_lists(places, "places", 4), "doc_id")


def small_lists(rows: DataFrame, column: str, item_bytes: int) -> DataFrame:
    """``rows`` (stored) with a broadcast hint if they and the lists in ``column`` are small enough together."""
    size = rows.agg(F.sum(F.size(column) * item_bytes + 48)).first()[0] or 0
    return F.broadcast(rows) if size <= BROADCAST_BYTES else rows


def as_runs(spans: DataFrame) -> DataFrame:
    """From (doc_id, begin, end) to doc_id and ``_runs``, flat [begin, end, ...] of the places they cover, merged."""
    @returns_memory
    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for i in range(batch.num_rows):
                packed = np.unique(np.asarray(batch.column("spans")[i].values))
                begin, end = packed >> 32, np.maximum.accumulate(packed & 0xFFFFFFFF)
                gap = np.flatnonzero(begin[1:] > end[:-1])
                out.append(np.stack([begin[np.append(0, gap + 1)], end[np.append(gap, len(end) - 1)]], 1).ravel())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(out, pa.list_(pa.int64()))], ["doc_id", "_runs"])

    packed = F.shiftleft(F.col("begin").cast("long"), 32) + F.col("end")
    return (spans.groupBy("doc_id").agg(F.collect_set(packed).alias("spans"))
            .mapInArrow(merge, "doc_id long, _runs array<long>"))


def inside_runs(size: int, runs: np.ndarray) -> np.ndarray:
    """Which of ``size`` places the flat runs cover."""
    steps = np.zeros(size + 1, np.int32)
    steps[runs[0::2]] += 1
    steps[runs[1::2]] -= 1
    return np.cumsum(steps)[:size] > 0
