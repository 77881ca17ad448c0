"""Removal of byte strings that occur more than once, by interval expansion on a Burrows-Wheeler transform.

Windows that may repeat are dealt out so that equal ones meet: each goes to its minimizer, the
lowest-hashed short string in it. Per batch of such groups the texts are joined and transformed. The
interval of the empty string is then extended backwards, one symbol at a time and breadth-first.
Each new interval end is a place where neighbouring suffixes part, so common prefixes come out by rising
length, and the search ends at the window's length: suffixes not parted by then share a whole window.

A group whose texts exceed a batch, as around a short passage in very many different surroundings, is not
transformed: its windows are dealt out again, each by the digest of the whole window, and counted.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.common import broadcast_if_small, stored
from stockflow.llm.repeats import as_runs, inside_runs, small_lists, with_repeated_anchors
from stockflow.llm.text_hash import text_blocks, utf8_column, window_hashes

ANCHOR = 32
BATCH_BYTES = 1 << 20
#: Pieces cut into their windows at a time.
CUT_ROWS = 256
_SAME = np.arange(1, 257, dtype=np.uint64)


def window_groups(data: np.ndarray, offsets: np.ndarray, width: int, anchor: int = ANCHOR
                  ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring windows with the same minimizer: (its hash, document, first window, windows).

    Of equal hashes in a window the first counts, so equal windows choose alike.
    """
    anchor = min(anchor, width)
    lengths = np.diff(offsets)
    windows = len(data) - width + 1
    if windows <= 0:
        none = np.empty(0, np.int64)
        return none.astype(np.uint64), none, none, none
    hashes = window_hashes(_SAME[data], anchor)
    low = np.uint64((1 << len(hashes).bit_length()) - 1)
    ranked = (hashes & ~low) | np.arange(len(hashes), dtype=np.uint64)
    span = width - anchor + 1
    padded = np.full(-(-len(ranked) // span) * span, ~np.uint64(0))
    padded[:len(ranked)] = ranked
    blocks = padded.reshape(-1, span)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    chosen = np.minimum(behind[:windows], ahead[span - 1:span - 1 + windows]) & low
    row = np.repeat(np.arange(len(lengths)), lengths)[:windows]
    fits = np.arange(windows) + width <= offsets[row + 1]
    new = np.ones(windows, bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | ~fits[:-1]
    begins = np.flatnonzero(new & fits)
    ends = np.minimum(np.append(np.flatnonzero(new), windows)[np.searchsorted(np.flatnonzero(new), begins) + 1],
                      offsets[row[begins] + 1] - width + 1)
    return hashes[chosen[begins].astype(np.int64)], row[begins], begins - offsets[row[begins]], ends - begins


def transform(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Places of all suffixes, sorted by at least their first ``depth`` symbols (1 to 256; 0 separates texts)."""
    n, packed = len(symbols), 7
    padded = np.concatenate([symbols, np.zeros(packed, symbols.dtype)]).astype(np.int64)
    key = np.zeros(n, np.int64)
    for i in range(packed):
        key = (key << 9) | padded[i:i + n]
    order = np.argsort(key, kind="stable")
    rank, known = np.empty(n, np.int64), packed
    parted = np.append(True, np.diff(key[order]) != 0)
    while True:
        group = np.maximum.accumulate(np.where(parted, np.arange(n), 0))
        rank[order] = group
        if known >= depth or parted.all():
            return order
        # only suffixes that still share their group are sorted again
        tied = np.flatnonzero(~parted | ~np.append(parted[1:], True))
        after = order[tied] + known
        further = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        again = np.argsort(group[tied] * (n + 1) + further, kind="stable")
        order[tied] = order[tied][again]
        code = (group[tied] * (n + 1) + further)[again]
        parted[tied] = np.append(True, np.diff(code) != 0)
        known *= 2


def parted_below(symbols: np.ndarray, order: np.ndarray, width: int) -> np.ndarray:
    """Whether each sorted suffix shares fewer than ``width`` symbols with the one before it."""
    n = len(symbols)
    last = symbols[order - 1]  # the symbol before each suffix; the first text has the last separator before it
    by_symbol = np.argsort(last, kind="stable")
    to = np.empty(n, np.int64)  # where the suffix that is one symbol longer stands
    to[by_symbol] = np.arange(n)
    same = last[by_symbol[1:]] == last[by_symbol[:-1]]
    later, earlier = np.full(n, n), np.full(n, -1)
    later[by_symbol[:-1][same]] = by_symbol[1:][same]
    earlier[by_symbol[1:][same]] = by_symbol[:-1][same]
    parted = np.zeros(n + 1, bool)
    parted[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for _ in range(width):
        if not len(low):
            break
        single = high - low == 1
        alone, low, high = low[single], low[~single], high[~single]
        alone = to[alone[last[alone] > 0]]
        sizes = high - low
        interval = np.repeat(np.arange(len(low)), sizes)
        at = np.arange(len(interval)) - np.repeat(np.cumsum(sizes) - sizes - low, sizes)
        # The first and last place of a symbol in an interval bound the interval of the longer string;
        # sorted by interval and place, firsts and lasts pair up. No string crosses a separator.
        inner = last[at] > 0
        begins, ends = inner & (earlier[at] < low[interval]), inner & (later[at] >= high[interval])
        begins, ends = (np.sort(interval[x] * n + to[at[x]]) % n for x in (begins, ends))
        begins, ends = np.concatenate([alone, begins]), np.concatenate([alone, ends]) + 1
        fresh = ~parted[ends]
        # an interval whose end is known belongs to a string that a shorter one already parted there
        low, high = begins[fresh], ends[fresh]
        parted[high] = True
    return parted[:n]


def repeated_windows(texts: list[bytes], counts: np.ndarray, width: int) -> list[np.ndarray]:
    """For each of the distinct ``texts``, which occur ``counts`` times, the starts of windows that occur elsewhere too."""
    sizes = np.array([len(t) + 1 for t in texts])
    ends = np.cumsum(sizes)
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.int16) + 1
    symbols[ends - 1] = 0
    order = transform(symbols, width)
    group = np.cumsum(parted_below(symbols, order, width)) - 1
    text = np.repeat(np.arange(len(texts)), sizes)
    weight = np.where(np.arange(len(symbols)) + width < ends[text], counts[text], 0)
    total = np.bincount(group, weight[order])
    again = np.zeros(len(symbols), bool)
    again[order] = total[group] > 1
    again &= weight > 0
    return [np.flatnonzero(again[e - s:e]) for s, e in zip(sizes.tolist(), ends.tolist(), strict=True)]


def _anchors(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return window_groups(data, offsets, width)[:3]


def _pieces(docs: DataFrame, width: int) -> DataFrame:
    """(anchor, piece, doc_id, place): the texts of window runs whose minimizer is repeated."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for first, last, data, offsets in text_blocks(batch.column("text")):
                hashes, row, place, count = window_groups(data, offsets, width)
                wanted = np.zeros(len(data), bool)
                for i in range(first, last):
                    wanted[np.asarray(batch.column("places")[i].values) + offsets[i - first]] = True
                begins = offsets[row] + place
                keep = wanted[begins]
                raw = data.tobytes()
                texts = [raw[a:b] for a, b in zip(begins[keep].tolist(), (begins + count + width - 1)[keep].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[keep].view(np.int64)), pa.array(texts, pa.binary()), pa.array(ids[first + row[keep]]),
                     pa.array(place[keep].astype(np.int32))], ["anchor", "piece", "doc_id", "place"])

    return docs.mapInArrow(cut, "anchor long, piece binary, doc_id long, place int")


def _crowded_spans(pieces: DataFrame, width: int) -> DataFrame:
    """(digest, begin, end) of the windows in ``pieces`` (piece, n; stored) that occur more than once in all of them."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, CUT_ROWS):
                part = batch.slice(first, CUT_ROWS)
                texts = part.column("piece").to_pylist()
                counts = np.array([len(t) - width + 1 for t in texts])
                row = np.repeat(np.arange(len(texts)), counts)
                begin = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
                windows = [hashlib.md5(t[i:i + width]).digest() for t, n in zip(texts, counts.tolist(), strict=True) for i in range(n)]
                digests = pa.array([hashlib.md5(t).digest() for t in texts], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(windows, pa.binary()), digests.take(pa.array(row)), pa.array(begin.astype(np.int32)),
                     part.column("n").take(pa.array(row))], ["window", "digest", "begin", "n"])

    windows = pieces.mapInArrow(cut, "window binary, digest binary, begin int, n long")
    again = stored(windows.groupBy("window").agg(F.sum("n").alias("n")).where("n > 1").select("window"))
    return (windows.join(broadcast_if_small(again, 48), "window", "left_semi")
            .select("digest", "begin", (F.col("begin") + width).alias("end")))


def repeated_spans(docs: DataFrame, width: int, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """(doc_id, begin, end) of stretches in which every byte window also starts anywhere else.

    No transform takes more than ``batch_bytes`` and one piece.
    """
    pieces = _pieces(with_repeated_anchors(docs, partial(_anchors, width=width)), width)
    # Copies of a piece travel once, with their number.
    distinct = pieces.groupBy("anchor", "piece").agg(F.count(F.lit(1)).alias("n"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts: list[bytes] = []
        counts: list[int] = []
        # ``begun`` is where the texts of the anchor at hand begin, and ``own_size`` their bytes.
        size, anchor, begun, own_size, crowded = 0, None, 0, 0, False

        def found(texts: list[bytes], counts: list[int]) -> pa.RecordBatch:
            rows = []
            for text, starts in zip(texts, repeated_windows(texts, np.array(counts), width), strict=True):
                if len(starts):
                    gap = np.flatnonzero(np.diff(starts) > 1)
                    rows += [(hashlib.md5(text).digest(), a, b + width, None, None) for a, b in zip(
                        starts[np.append(0, gap + 1)].tolist(), starts[np.append(gap, len(starts) - 1)].tolist(), strict=True)]
            return as_batch(rows)

        def as_batch(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], f.type) for i, f in enumerate(schema)], schema=schema)

        schema = pa.schema([("digest", pa.binary()), ("begin", pa.int32()), ("end", pa.int32()), ("piece", pa.binary()), ("n", pa.int64())])
        for batch in batches:
            passed = []
            for own, text, n in zip(*(batch.column(c).to_pylist() for c in ("anchor", "piece", "n")), strict=True):
                if own != anchor:
                    anchor, begun, own_size, crowded = own, len(texts), 0, False
                if crowded:
                    passed.append((None, None, None, text, n))
                    continue
                texts.append(text)
                counts.append(n)
                size += len(text)
                own_size += len(text)
                if size > batch_bytes and begun:
                    yield found(texts[:begun], counts[:begun])
                    texts, counts, size, begun = texts[begun:], counts[begun:], own_size, 0
                if own_size > batch_bytes:
                    passed += [(None, None, None, t, c) for t, c in zip(texts, counts, strict=True)]
                    texts, counts, size, crowded = [], [], 0, True
            if passed:
                yield as_batch(passed)
        if texts:
            yield found(texts, counts)

    searched = stored(distinct.repartition("anchor").sortWithinPartitions("anchor")
                      .mapInArrow(search, "digest binary, begin int, end int, piece binary, n long"))
    spans, crowded = searched.where("piece is null").select("digest", "begin", "end"), searched.where("piece is not null")
    if not crowded.isEmpty():
        spans = stored(spans.unionByName(_crowded_spans(crowded.select("piece", "n"), width)))
    return (pieces.select(F.unhex(F.md5("piece")).alias("digest"), "doc_id", "place")
            .join(broadcast_if_small(spans, 48), "digest")
            .select("doc_id", (F.col("begin") + F.col("place")).alias("begin"), (F.col("end") + F.col("place")).alias("end")))


def remove_repeated_strings(docs: DataFrame, width: int = 200, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """doc_id, kept (the bytes that stay), n_bytes, n_removed and n_spans (runs removed) of every document.

    A byte goes if a string of ``width`` bytes around it also starts anywhere else, in the same
    document or another; strings are judged on the texts as given. A null text is empty. Rows without a
    doc_id neither lose bytes nor cause it; rows that repeat a doc_id count as copies.
    """
    runs = stored(as_runs(repeated_spans(docs.where(F.col("doc_id").isNotNull()), width, batch_bytes)))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8_column(batch.column("text"))
            kept, spans = [], []
            for i in range(batch.num_rows):
                own, found = data[offsets[i]:offsets[i + 1]], batch.column("_runs")[i]
                at = np.minimum(np.asarray(found.values), len(own)) if found.is_valid else np.empty(0, int)
                gone = inside_runs(len(own), at)
                kept.append(own[~gone].tobytes())
                spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1])) + int(gone[:1].any()))
            sizes = np.diff(offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(kept, pa.binary()), pa.array(sizes),
                 pa.array(sizes - np.array([len(k) for k in kept], np.int64)), pa.array(spans, pa.int64())],
                ["doc_id", "kept", "n_bytes", "n_removed", "n_spans"])

    return (docs.select("doc_id", "text").join(small_lists(runs, "_runs", 8), "doc_id", "left")
            .mapInArrow(cut, "doc_id long, kept binary, n_bytes long, n_removed long, n_spans long"))
