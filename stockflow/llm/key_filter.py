"""A compact set of hashes that fits in every task, for leaving out rows before a shuffle.

It is a Bloom filter: every hash that went in is found, and a few others too. So it may only decide which rows need
no closer look, never the result itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.common import returns_memory
from stockflow.llm.text_hash import mix

BITS_A_KEY = 16
MOST_BITS = 1 << 30
_PROBES = 4


def _places(keys: np.ndarray, bits: int) -> Iterator[np.ndarray]:
    """The places of each key (uint64) in a filter of ``bits`` bits, a power of two."""
    first = mix(keys)
    step = mix(first) | np.uint64(1)
    for i in range(_PROBES):
        yield (first + np.uint64(i) * step) & np.uint64(bits - 1)


class KeyFilter:
    def __init__(self, words: np.ndarray):
        self._words = words

    def has(self, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), bool)
        for place in _places(keys, 64 * len(self._words)):
            found &= (self._words[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)
        return found


def key_filter(keys: DataFrame) -> KeyFilter:
    """A filter of the only column of ``keys`` (long, stored). It takes 2 to 4 bytes a key and 128 MB at most; beyond
    60 million keys it finds more and more that did not go in."""
    bits = min(MOST_BITS, 1 << max(10, (BITS_A_KEY * keys.count()).bit_length()))

    @returns_memory
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = np.concatenate(list(_places(batch.column(0).to_numpy().view(np.uint64), bits)))
            yield pa.RecordBatch.from_arrays(
                [pa.array((at >> np.uint64(6)).astype(np.int32)), pa.array((np.uint64(1) << (at & np.uint64(63))).view(np.int64))],
                ["word", "bits"])

    found = keys.mapInArrow(place, "word int, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(bits // 64, np.uint64)
    words[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return KeyFilter(words)
