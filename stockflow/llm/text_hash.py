"""Words and rolling hashes of whole Arrow text columns, in numpy.

Texts are read straight from the column's UTF-8 buffer, in blocks of whole documents, so memory
depends on the block size and the longest document and no Python object is made per word.
Hashes have 64 bits. Those of words and whole texts add up mixed values; those of short windows of words are
a polynomial over odd multipliers, whose sums over any stretch come from one running total.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1


def utf8_column(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string column; a null is an empty text."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    start = offsets[0] if len(offsets) else 0
    end = offsets[-1] if len(offsets) else 0
    return data[start:end], offsets - start


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES,
                block_rows: int | None = None) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, row after the last, bytes, offsets) of blocks of whole documents; a longer text is alone.

    ``block_rows`` bounds the rows of a block too, for callers whose memory grows with rows, however short.
    """
    data, offsets = utf8_column(column)
    row, rows = 0, len(offsets) - 1
    while row < rows:
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + block_bytes, "right")) - 1)
        stop = min(stop, row + (block_rows or rows))
        yield row, stop, data[offsets[row]:offsets[stop]], offsets[row:stop + 1] - offsets[row]
        row = stop


@lru_cache(maxsize=8)
def _powers(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    def run(x: int) -> np.ndarray:
        out = np.full(size, x, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out)

    return run(base), run(pow(base, -1, 1 << 64))


def _power_table(size: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(1 << max(16, int(size).bit_length()), base)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def running_hash(values: np.ndarray, base: int = _BASE) -> np.ndarray:
    """Totals from which ``span_hash`` takes the hash of any stretch of ``values`` (uint64)."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power_table(len(values), base)[0][:len(values)], out=total[1:])
    return total


def span_hash(total: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    inverse = _power_table(len(total) - 1, base)[1]
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of each of these runs, which follow each other without overlap and may have any length.

    Every value is mixed with its place in the run before they are added up. So unlike totals of powers, long
    regular runs of two values don't cancel out.
    """
    place = np.zeros(len(values), np.int64)
    place[starts[starts < ends]] = starts[starts < ends]
    place = np.arange(len(values)) - np.maximum.accumulate(place)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mix(values + (place.astype(np.uint64) + np.uint64(1)) * np.uint64(_BASE)), out=total[1:])
    return mix(total[ends] - total[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring values."""
    starts = np.arange(max(0, len(values) - width + 1))
    return span_hash(running_hash(values), starts, starts + width)


@dataclass
class Words:
    """Words of a block of documents, in text order."""

    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    #: Index of each document's first word, and at the end the number of words.
    first: np.ndarray

    def left_in_document(self) -> np.ndarray:
        """Words from each word to the end of its document, itself included."""
        counts = np.diff(self.first)
        return np.repeat(self.first[1:], counts) - np.arange(len(self.starts))


_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 9, 10, 11, 12, 13]] = True
_SAME = np.arange(1, 257, dtype=np.uint64)
_LOWER = _SAME.copy()
_LOWER[65:91] = _SAME[97:123]


def count_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of words between ASCII white space in each document."""
    inside = ~_SPACE[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = offsets[offsets < len(data)]
    begins[edges] = inside[edges]
    return np.diff(np.append(0, np.cumsum(begins))[offsets])


def split_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> Words:
    """Words between ASCII white space; ``lower`` hashes A-Z as a-z. No word crosses two documents."""
    inside = np.zeros(len(data) + 2, bool)
    np.logical_not(_SPACE[data], out=inside[1:-1])
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    begins, stops = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    begins[edges] = inside[edges + 1]
    stops[edges - 1] = inside[edges]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    hashes = run_hashes((_LOWER if lower else _SAME)[data], starts, ends)
    return Words(starts, ends, hashes, np.searchsorted(starts, offsets))


def joined_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """The words at the given spans, joined by one space each."""
    if not len(starts):
        return b""
    sizes = ends - starts + 1
    out_at = np.cumsum(sizes) - sizes
    take = np.repeat(starts - out_at, sizes) + np.arange(int(sizes.sum()))
    out = data[np.minimum(take, len(data) - 1)]
    out[out_at + sizes - 1] = 0x20
    return out[:-1].tobytes()


def covered(size: int, starts: np.ndarray, width: int) -> np.ndarray:
    """Which of ``size`` places lie in a window of ``width`` that begins at one of ``starts``."""
    steps = np.zeros(size + width + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, starts + width, -1)
    return np.cumsum(steps)[:size] > 0
