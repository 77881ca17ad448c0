"""Ids of whole texts from the ids of their distinct words, for encoders that treat words alone."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa

#: Bytes of text to encode at a time: the more, the fewer words are looked up twice.
BLOCK_BYTES = 2 << 20
#: Words and ids to remember: up to 300 MB. A word takes some 160 bytes, an id 4.
KEPT_WORDS = 3 << 19
KEPT_IDS = 1 << 23


def gather_runs(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs ``flat[start:start + size]``, one after the other."""
    total = np.cumsum(sizes)
    take = np.repeat(starts - (total - sizes), sizes)
    take += np.arange(len(take))
    return flat[take]


class WordIds:
    """Encodes each distinct word once while it is remembered.

    ``encode`` takes a sorted list of new words and returns the ids of all, one after the other, and how many each has. After a block that ends
    above ``kept_words`` words or ``kept_ids`` ids only the most used words stay, at most half of either, so memory
    stays bounded.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], kept_words: int = KEPT_WORDS, kept_ids: int = KEPT_IDS):
        self._encode, self._kept_words, self._kept_ids = encode, kept_words, kept_ids
        self._at: dict[str, int] = {}
        self._starts, self._sizes, self._uses = (np.empty(0, np.int64) for _ in range(3))
        self._flat = np.empty(0, np.int32)

    def _forget(self) -> None:
        most_used = np.argsort(-self._uses, kind="stable")[:self._kept_words // 2]
        kept = np.sort(most_used[np.cumsum(self._sizes[most_used]) <= self._kept_ids // 2])
        words = list(self._at)
        self._at = {words[i]: n for n, i in enumerate(kept)}
        self._flat = gather_runs(self._flat, self._starts[kept], self._sizes[kept])
        self._sizes, self._uses = self._sizes[kept], self._uses[kept] // 2
        self._starts = np.cumsum(self._sizes) - self._sizes

    def _learn(self, words: list[str]) -> None:
        flat, sizes = self._encode(words)
        self._at.update(zip(words, range(len(self._at), len(self._at) + len(words)), strict=True))
        self._starts = np.concatenate([self._starts, len(self._flat) + np.cumsum(sizes) - sizes])
        self._sizes = np.concatenate([self._sizes, sizes])
        self._uses = np.concatenate([self._uses, np.zeros(len(words), np.int64)])
        self._flat = np.concatenate([self._flat, flat])

    def texts(self, words: pa.Array, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each) for the words of all texts and how many each text has.

        Arrow finds the distinct words, so Python objects are made for those only.
        """
        if len(self._at) > self._kept_words or len(self._flat) > self._kept_ids:
            self._forget()
        coded = words.dictionary_encode()
        distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times as fast as to_pylist
        if new := [w for w in distinct if w not in self._at]:
            self._learn(sorted(new))
        at = np.fromiter(map(self._at.__getitem__, distinct), np.int64, len(distinct))[coded.indices.to_numpy()]
        self._uses += np.bincount(at, minlength=len(self._uses))
        sizes = self._sizes[at]
        total = np.concatenate([[0], np.cumsum(sizes)])
        ends = np.cumsum(counts)
        return gather_runs(self._flat, self._starts[at], sizes), total[ends] - total[ends - counts]


def joined_lists(lists: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all lists, one after the other, and the length of each list."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, int(sizes.sum())), sizes


def list_column(ids: np.ndarray, counts: np.ndarray, nulls: pa.Array) -> pa.Array:
    """Lists of ``counts`` ids each; null where ``nulls`` is true."""
    offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32()), mask=nulls)
