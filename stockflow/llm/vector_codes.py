"""Product codes of vectors, learned with norm-of-sum bounds.

Vectors of whole numbers are cut into equal parts, and every part is coded as the nearest entry of its
codebook. Learning alternates between finding the nearest entries and moving each entry to the middle
of its parts. All codebooks so far are kept. A part remembers how far its second nearest entry was,
and in which round that was measured. Since then no other entry came nearer than its net displacement
between the two rounds, which is never more than the sum of its single moves and mostly less. Only
parts whose own entry is not certainly nearer than that are compared with all entries again.

Sums of parts are gathered per task before they are added up, so what leaves the executors has the
size of the codebooks. Sums, middles and distances are whole numbers: results do not depend on how
rows are dealt out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.common import stored

_STATE = "vec_id long, label {}, vec array<int>, near binary, second binary, stamp binary, error long"
#: Relative slack of comparisons between rounded square roots; bounds are kept with 24 bits.
_SLACK = 1e-6


def whole_vectors(embeddings: DataFrame, scale: int, parts: int) -> DataFrame:
    """(vec_id, label, vec): each component x of ``embedding`` as floor(scale * x).

    Rows whose vector is null or holds a null, NaN or infinity go. A vector counts as followed by zeros
    up to the longest one's length, rounded up to a multiple of ``parts``. Components too large for
    squared distances in 64 bits (beyond 700,000 at 64 components and a scale of 256) are cut to that.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    kept = embeddings.where(F.col("embedding").isNotNull() & usable)
    width = -(-(kept.agg(F.max(F.size("embedding"))).first()[0] or 0) // parts) * parts
    most = float(int(2 ** 30.5 / max(width, 1) ** 0.5))
    whole = F.transform(x, lambda v: F.floor(F.greatest(F.least(v * scale, F.lit(most)), F.lit(-most))).cast("int"))
    padded = F.slice(F.concat(whole, F.array_repeat(F.lit(0), width)), 1, width) if width else whole
    return kept.select(F.col("vec_id").cast("long").alias("vec_id"), "label", padded.alias("vec"))


def _distances(x: np.ndarray, book: np.ndarray) -> np.ndarray:
    """Exact squared distances of rows to entries, in floating point where that is exact."""
    peak = max(np.abs(x).max(initial=0), np.abs(book).max(initial=0))
    if 4 * x.shape[1] * int(peak) ** 2 < 1 << 53:
        x, book = x.astype(float), book.astype(float)
    return (x * x).sum(1)[:, None] - 2 * (x @ book.T) + (book * book).sum(1)


def net_moves(history: list[np.ndarray], part: int) -> np.ndarray:
    """For each earlier round and entry: how far any other entry lies now from where it was then."""
    moved = np.sqrt([((history[-1][part] - old[part]).astype(float) ** 2).sum(1) for old in history])
    order = np.sort(moved, axis=1)
    others = np.repeat(order[:, -1:], moved.shape[1], 1)
    if moved.shape[1] > 1:
        rows = np.arange(len(moved))
        others[rows, moved.argmax(1)] = order[:, -2]
    return others


def assign_part(x: np.ndarray, near: np.ndarray, second: np.ndarray, stamp: np.ndarray,
                history: list[np.ndarray], part: int) -> tuple[np.ndarray, int]:
    """Bring one part's nearest entries up to date in place: (their squared distances, number of rows scanned)."""
    book = history[-1][part]
    own = ((x - book[near]) ** 2).sum(1)
    least = second * (1 - _SLACK) - net_moves(history, part)[stamp, near] * (1 + _SLACK)
    open_rows = np.flatnonzero(np.sqrt(own) >= least)
    if len(open_rows):
        far, rows = _distances(x[open_rows], book), np.arange(len(open_rows))
        near[open_rows] = best = far.argmin(1)  # the first of equal entries
        own[open_rows] = far[rows, best]
        far[rows, best] = np.inf if far.dtype == float else np.iinfo(far.dtype).max
        second[open_rows], stamp[open_rows] = np.sqrt(far.min(1)), len(history) - 1
    return own, len(open_rows)


def _binary(values: np.ndarray) -> pa.Array:
    values = np.ascontiguousarray(values)
    ends = np.arange(len(values) + 1, dtype=np.int32) * (values.itemsize * values.shape[1])
    return pa.Array.from_buffers(pa.binary(), len(values), [None, pa.py_buffer(ends), pa.py_buffer(values)])


def _matrix(column: pa.Array, dtype: type, width: int) -> np.ndarray:
    """A writable copy of a column of equally long lists or binaries."""
    if pa.types.is_list(column.type):
        return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), width)
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(len(column), width).copy()


def _assigned(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    parts, _, size = history[0].shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vec"), np.int64, parts * size)
            near, stamp = (_matrix(batch.column(c), np.uint8, parts) for c in ("near", "stamp"))
            second, error = _matrix(batch.column("second"), np.float32, parts), np.zeros(len(x), np.int64)
            for part in range(parts):
                own, _ = assign_part(x[:, part * size:(part + 1) * size], near[:, part], second[:, part],
                                     stamp[:, part], history, part)
                error += own
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("vec_id", "label", "vec")), _binary(near), _binary(second), _binary(stamp),
                 pa.array(error)], batch.schema.names)

    return state.mapInArrow(assign, _STATE.format(state.schema["label"].dataType.simpleString()))


def _moved(state: DataFrame, book: np.ndarray) -> np.ndarray:
    """The codebooks with each entry in the middle of its parts, rounded down; unused entries stay."""
    parts, entries, size = book.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts, size + 1, entries), np.int64)
        for batch in batches:
            x, near = _matrix(batch.column("vec"), float, parts * size), _matrix(batch.column("near"), np.uint8, parts)
            for part in range(parts):
                total[part, size] += np.bincount(near[:, part], minlength=entries)
                for i in range(size):
                    total[part, i] += np.bincount(near[:, part], x[:, part * size + i], entries).astype(np.int64)
        place = np.flatnonzero(total.ravel())
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], ["place", "total"])

    sums = (state.select("vec", "near").mapInArrow(add_up, "place long, total long")
            .groupBy("place").agg(F.sum("total").alias("total")))
    total = np.zeros(parts * (size + 1) * entries, np.int64)
    for place, value in sums.collect():  # at most one number per component and entry of the codebooks
        total[place] = value
    total = total.reshape(parts, size + 1, entries).transpose(0, 2, 1)
    count = total[:, :, size:]
    return np.where(count > 0, total[:, :, :size] // np.maximum(count, 1), book)


def compress_vectors(embeddings: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2,
                     scale: int = 256) -> tuple[DataFrame, np.ndarray]:
    """Code every vector: (vec_id, label, code, error) and the codebooks, an array [part, entry, component].

    ``embeddings`` has vec_id, embedding and label; other columns are not read. See ``whole_vectors``
    for rows left out, short vectors and large components. The codebooks start as the parts of the
    ``entries`` (at most 256) smallest vec_ids, equal ones by vector, null last; with fewer vectors there
    are fewer entries. ``rounds`` times, all parts go to their nearest entry (ties to the lower index)
    and entries move to the middle of their parts. ``code`` has one byte per part, ``error`` is the sum
    of the squared distances. Repeated rows are coded like any other. An empty table gives no rows.
    """
    vectors = whole_vectors(embeddings, scale, parts)
    first = vectors.orderBy(F.asc_nulls_last("vec_id"), "vec").limit(entries).select("vec").collect()
    history = [np.array([r["vec"] for r in first], np.int64).reshape(len(first), parts, -1 if first and first[0]["vec"] else 0)
               .transpose(1, 0, 2)]
    state = vectors.select(
        "*", F.lit(bytes(parts)).alias("near"), F.lit(bytes(4 * parts)).alias("second"),
        F.lit(bytes(parts)).alias("stamp"), F.lit(0).cast("long").alias("error"))
    for _ in range(rounds if first else 0):
        state = stored(_assigned(state, history))
        history.append(_moved(state, history[-1]))
    coded = _assigned(state, history) if first else state
    return coded.select("vec_id", "label", F.col("near").alias("code"), "error"), history[-1]


def decode_vectors(coded: DataFrame, codebooks: np.ndarray, scale: int = 256) -> DataFrame:
    """(vec_id, embedding): the entries that each ``code`` names, joined and divided by ``scale``."""
    parts = np.arange(len(codebooks))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = codebooks[parts, _matrix(batch.column("code"), np.uint8, len(parts))].reshape(batch.num_rows, -1) / scale
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), pa.array(list(found), pa.list_(pa.float64()))],
                                             ["vec_id", "embedding"])

    return coded.select("vec_id", "code").mapInArrow(decode, "vec_id long, embedding array<double>")
