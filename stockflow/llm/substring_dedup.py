"""Removal of passages that an earlier document has too, found by difference-cover anchors.

Most repeated text stands in copies of whole documents or of long parts. So stretches of several windows are compared
first, and windows known from an earlier document that way need no comparison of their own.

A difference cover of a period holds, for every distance, two residues that far apart. If only
places whose residue is in the cover are hashed, any two equal passages that are long enough still
have a hashed place in common at the same distance from their starts, whatever their positions are. Shared anchors then extend to
all windows around them. Stretches and windows are compared by two hashes of their whole word sequence, 96 bits together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.common import free_names, returns_memory, stored
from stockflow.llm.key_filter import KeyFilter, key_filter
from stockflow.llm.repeats import as_runs, inside_runs, small_lists
from stockflow.llm.text_hash import Words, joined_spans, mix, running_hash, span_hash, split_words, text_blocks

SPANS = "span long, check int, doc_id long, version long, begin int, end int"

#: Perfect difference sets: residues whose differences give every distance below the period once.
COVERS = {1: (0,), 3: (0, 1), 7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18),
          57: (0, 1, 3, 13, 32, 36, 43, 52)}


def period_for(width: int) -> int:
    """The longest period that leaves anchors of at least a third of the window."""
    return max(p for p in COVERS if p == 1 or width - p + 1 >= width / 3)


def cover_anchors(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, first words) of the word runs at cover places, in documents that hold at least one window."""
    period = period_for(width)
    length = width - period + 1
    counts = np.diff(words.first)
    place = np.arange(len(words.starts)) - np.repeat(words.first[:-1], counts)
    chosen = np.isin(np.arange(period), COVERS[period])[place % period]
    at = np.flatnonzero(chosen & (words.left_in_document() >= length) & (np.repeat(counts, counts) >= width))
    return span_hash(running_hash(words.hashes), at, at + length) >> np.uint64(24), at  # 40 bits, as they only preselect


def _spans(docs: pa.RecordBatch, words: Words, begin: np.ndarray, end: np.ndarray) -> pa.RecordBatch:
    """The runs of words from ``begin`` to ``end`` in a block of documents, as rows of SPANS."""
    row = np.searchsorted(words.first, begin, "right") - 1
    hashes, checks = (span_hash(running_hash(h), begin, end) for h in (words.hashes, mix(words.hashes ^ np.uint64(0x5555))))
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), pa.array((checks >> np.uint64(32)).astype(np.uint32).view(np.int32)),
         *(docs.column(c).take(pa.array(row)) for c in ("doc_id", "version")),
         *(pa.array((x - words.first[row]).astype(np.int32)) for x in (begin, end))],
        ["span", "check", "doc_id", "version", "begin", "end"])


def _stretches(docs: DataFrame, width: int) -> DataFrame:
    """Stretches that hold a period of neighbouring windows each, and all windows of a document together."""
    period = period_for(width)

    @returns_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                words = split_words(data, offsets)
                left, counts = words.left_in_document(), np.diff(words.first)
                at = np.flatnonzero((left >= width) & ((np.repeat(counts, counts) - left) % period == 0))
                yield _spans(batch.slice(first, last - first), words, at, at + np.minimum(left[at], width + period - 1))

    return docs.mapInArrow(cut, SPANS)


def _open_windows(words: Words, known: pa.ListArray, width: int) -> np.ndarray:
    """Whether a window starts at each word that is not in the runs of ``known``."""
    steps, size = np.zeros(len(words.starts) + 1, np.int64), len(words.starts)
    edges = known.flatten().to_numpy() + np.repeat(words.first[:-1], known.value_lengths().fill_null(0).to_numpy())
    np.add.at(steps, np.minimum(edges[0::2], size), 1)
    np.add.at(steps, np.minimum(edges[1::2], size), -1)
    return (np.cumsum(steps)[:size] == 0) & (words.left_in_document() >= width)


def _open_anchors(docs: DataFrame, width: int) -> DataFrame:
    """Anchors that lie in at least one open window."""
    period = period_for(width)

    @returns_memory
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                words = split_words(data, offsets)
                before = np.append(0, np.cumsum(_open_windows(words, batch.column("known").slice(first, last - first), width)))
                anchors, at = cover_anchors(words, width)
                begin = words.first[np.searchsorted(words.first, at, "right") - 1]
                inside = before[at + 1] > before[np.maximum(at - period + 1, begin)]
                yield pa.RecordBatch.from_arrays([pa.array(anchors[inside].view(np.int64))], ["anchor"])

    return docs.mapInArrow(mark, "anchor long")


def _windows(docs: DataFrame, width: int, repeated: KeyFilter) -> DataFrame:
    """Every open window that holds a repeated anchor."""
    period = period_for(width)

    @returns_memory
    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                words = split_words(data, offsets)
                anchors, at = cover_anchors(words, width)
                at = at[repeated.has(anchors)]
                steps = np.zeros(len(words.starts) + 1, np.int64)
                np.add.at(steps, np.maximum(at - period + 1, words.first[np.searchsorted(words.first, at, "right") - 1]), 1)
                np.add.at(steps, at + 1, -1)
                still = _open_windows(words, batch.column("known").slice(first, last - first), width)
                at = np.flatnonzero((np.cumsum(steps)[:len(words.starts)] > 0) & still)
                yield _spans(batch.slice(first, last - first), words, at, at + width)

    return docs.mapInArrow(expand, SPANS)


def _known_earlier(spans: DataFrame) -> DataFrame:
    """The spans whose words a document with a smaller doc_id has as such a span too."""
    same = ["span", "check"]
    earliest = stored(spans.groupBy(same).agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
                      .where("first_id < last_id").select(*same, "first_id"))
    return spans.join(earliest, same).where("doc_id > first_id").select("doc_id", "version", "begin", "end")


def remove_repeated_passages(docs: DataFrame, width: int = 50,
                             names: tuple[str, str, str] = ("kept_text", "n_words", "n_removed")) -> DataFrame:
    """``docs`` with the kept text, its number of words before, and how many went, under ``names``.

    All other columns stay; columns of those names are replaced.

    A word goes if a window of ``width`` words around it also starts in a document with a smaller
    doc_id; windows are judged on the texts as given. Words lie between ASCII white space and
    compare by their bytes; kept words are joined by one space. A null text has no words. Rows without a
    doc_id neither lose words nor cause it; rows that repeat a doc_id are treated as one document's
    copies and lose what that document loses.
    """
    # Rows that repeat a doc_id with another text are told apart until the end.
    named = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text", F.xxhash64("doc_id", "text").alias("version"))
    copied = stored(_known_earlier(_stretches(named, width)))
    known = stored(as_runs(copied.select(F.col("version").alias("doc_id"), "begin", (F.col("end") - (width - 1)).alias("end")))
                   .toDF("version", "known"))
    still = named.join(small_lists(known, "known", 8), "version", "left")
    repeated = stored(_open_anchors(still, width).groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor"))
    later = _known_earlier(_windows(still, width, key_filter(repeated)))
    runs = stored(as_runs(copied.union(later).drop("version")))

    own, (covering,) = docs.drop(*names), free_names(docs, "runs")
    schema = own.selectExpr("*", f"'' {names[0]}", f"0L {names[1]}", f"0L {names[2]}").schema

    @returns_memory
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                words, removed, texts = split_words(data, offsets), np.zeros(last - first, np.int64), []
                for i in range(last - first):
                    own = slice(words.first[i], words.first[i + 1])
                    starts, ends = words.starts[own], words.ends[own]
                    if (runs := batch.column(covering)[first + i]).is_valid:
                        keep = ~inside_runs(len(starts), np.minimum(np.asarray(runs.values), len(starts)))
                        removed[i] = len(starts) - np.count_nonzero(keep)
                        starts, ends = starts[keep], ends[keep]
                    texts.append(joined_spans(data, starts, ends))
                part = batch.slice(first, last - first)
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f.name) for f in schema[:-3]), pa.array(texts, pa.binary()).cast(pa.string()),
                     pa.array(np.diff(words.first)), pa.array(removed)], schema.names)

    return own.join(small_lists(runs.withColumnRenamed("_runs", covering), covering, 8), "doc_id", "left").mapInArrow(cut, schema)


def drop_repeated_passages(docs: DataFrame, width: int = 50) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``. Texts that lose nothing stay as they are;
    documents that lose everything go."""
    kept, words, removed = names = free_names(docs, "kept", "words", "removed")
    found = remove_repeated_passages(docs, width, names)
    text = F.when(F.col(removed) > 0, F.col(kept)).otherwise(F.col("text"))
    return (found.where((F.col(removed) == 0) | (F.col(removed) < F.col(words)))
            .withColumn("text", text).select(docs.columns))
