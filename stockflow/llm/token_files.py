"""Token ids of a corpus in binary files, each a wavelet matrix.

A file holds the ids of neighbouring documents as bit planes, from the highest bit down. In each
plane the ids stand in the order that the planes above give them, zeros before ones. With the
counts of ones kept every 64 bits, any token, the count of an id before any place, and the place of
an id's n-th occurrence are found from the planes alone.

File format (little-endian): ``WMX1``, then as unsigned 64-bit numbers the documents, tokens and
planes; doc ids (signed 64-bit), one byte per document that is 1 if its id is null, ids per document
(64-bit), then for each plane its zeros (64-bit) and its bits in 64-bit words, lowest bit first.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from stockflow.llm.common import stored
from stockflow.llm.text_hash import text_blocks, utf8_column
from stockflow.llm.word_ids import BLOCK_BYTES, WordIds, gather_runs, joined_lists
from stockflow.session import scratch_folder

MAGIC = b"WMX1"
FILE_TOKENS = 1 << 22


class WaveletMatrix:
    """Tokens as bit planes with rank and select."""

    def __init__(self, size: int, planes: list[tuple[int, np.ndarray]]):
        self.size, self.planes = size, planes
        self._ones = [np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)]) for _, words in planes]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        return cls(len(ids), cls.planes_of(ids))

    @staticmethod
    def planes_of(ids: np.ndarray) -> list[tuple[int, np.ndarray]]:
        planes, ids = [], ids.astype(np.uint16 if len(ids) and ids.max() < 1 << 16 else np.uint32)
        for level in range(max(1, int(ids.max()).bit_length() if len(ids) else 1) - 1, -1, -1):
            bit = (ids & ids.dtype.type(1 << level)) != 0
            packed = np.packbits(bit, bitorder="little")
            words = np.zeros(-(-len(ids) // 64), "<u8")
            words.view(np.uint8)[:len(packed)] = packed
            low = ids[~bit]
            planes.append((len(low), words))
            ids = np.concatenate([low, ids[bit]])
        return planes

    def _rank(self, level: int, at: np.ndarray) -> np.ndarray:
        """Ones in a plane before each place."""
        words, at = self.planes[level][1], np.asarray(at, np.int64)
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        part = words[np.minimum(word, len(words) - 1)] & ((np.uint64(1) << rest) - np.uint64(1)) if len(words) else 0
        return self._ones[level][word] + np.where(rest > 0, np.bitwise_count(part), 0)

    def access(self, at: np.ndarray) -> np.ndarray:
        """Tokens at the given places."""
        at, out = np.asarray(at, np.int64), np.zeros(len(at), np.int64)
        for level, (zeros, words) in enumerate(self.planes):
            bit = (words[at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1)
            ones = self._rank(level, at)
            out = (out << 1) | bit.astype(np.int64)
            at = np.where(bit == 1, zeros + ones, at - ones)
        return out

    def rank(self, token: int, end: int) -> int:
        """Occurrences of ``token`` before place ``end``."""
        if token >> len(self.planes):
            return 0
        first, last = 0, end
        for level, (zeros, _) in enumerate(self.planes):
            ones = self._rank(level, np.array([first, last]))
            bit = (token >> (len(self.planes) - 1 - level)) & 1
            first, last = (zeros + ones if bit else np.array([first, last]) - ones).tolist()
        return last - first

    def select(self, token: int, n: int) -> int:
        """Place of occurrence ``n`` (from 0) of ``token``, or -1."""
        if n < 0 or n >= self.rank(token, self.size):
            return -1
        low, high = 0, self.size
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.rank(token, middle + 1) > n else (middle + 1, high)
        return low

    def tokens(self) -> np.ndarray:
        """All tokens in order: the planes are merged from the lowest up."""
        out = np.zeros(self.size, np.uint32 if len(self.planes) > 16 else np.uint16)
        for level, (zeros, words) in enumerate(reversed(self.planes)):
            bit = np.unpackbits(words.view(np.uint8), count=self.size, bitorder="little").view(bool)
            above = np.empty_like(out)
            above[~bit] = out[:zeros]
            above[bit] = out[zeros:] | out.dtype.type(1 << level)
            out = above
        return out


def pack_file(doc_ids: pa.Array, counts: np.ndarray, ids: np.ndarray) -> bytes:
    planes = WaveletMatrix.planes_of(ids)
    parts = [MAGIC, np.array([len(doc_ids), len(ids), len(planes)], "<u8").tobytes(),
             doc_ids.fill_null(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes(),
             np.asarray(doc_ids.is_null()).astype(np.uint8).tobytes(), counts.astype("<i8").tobytes()]
    for zeros, words in planes:
        parts += [np.array([zeros], "<u8").tobytes(), words.tobytes()]
    return b"".join(parts)


def unpack_file(raw: bytes) -> tuple[pa.Array, np.ndarray, WaveletMatrix]:
    """(doc ids, tokens of each, the tokens) of a file's content."""
    if raw[:4] != MAGIC:
        raise ValueError("not a token file")
    docs, size, levels = np.frombuffer(raw, "<u8", 3, 4).tolist()
    at = 28
    doc_ids = pa.array(np.frombuffer(raw, "<i8", docs, at), mask=np.frombuffer(raw, np.uint8, docs, at + 8 * docs) == 1)
    counts = np.frombuffer(raw, "<i8", docs, at + 9 * docs)
    at, planes = at + 17 * docs, []
    for _ in range(levels):
        planes.append((int(np.frombuffer(raw, "<u8", 1, at)[0]), np.frombuffer(raw, "<u8", -(-size // 64), at + 8)))
        at += 8 + 8 * -(-size // 64)
    return doc_ids, counts, WaveletMatrix(size, planes)


def _store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder's URI; any store that pyarrow opens will do."""
    if folder.startswith("file:"):
        folder = "/" + folder.removeprefix("file:").lstrip("/")
    return (fs.LocalFileSystem(), folder) if folder.startswith("/") else fs.FileSystem.from_uri(folder)


_BYTES = np.arange(256)
_BREAK = (_BYTES == 0x20) | (_BYTES == 0x0A)
_ASCII_VISIBLE = (_BYTES > 0x20) & (_BYTES < 0x7F)
_BEYOND_ASCII = _BYTES >= 0x80
#: First bytes of characters that are never white space.
_VISIBLE = _ASCII_VISIBLE | (_BYTES > 0xC2) & ~np.isin(_BYTES, (0xE1, 0xE2, 0xE3))
#: Bytes of which all characters are visible.
_PLAIN = _VISIBLE | (_BYTES >= 0x80) & (_BYTES < 0xC0)


def word_starts(data: np.ndarray, offsets: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Where the words of a block of texts start: at each text, and at single spaces and line feeds where
    byte-level pre-tokenizers always cut too. Texts marked in ``whole`` are one word.

    They always cut before the first white space after a visible character, and before the last one that a visible
    character follows. A break is left out where the bytes beside it do not show that it is one of these.
    """
    cut = np.zeros(len(data), bool)
    before, after = data[:-2], data[2:]
    cut[1:-1] = _BREAK[data[1:-1]] & (_ASCII_VISIBLE | _BEYOND_ASCII)[before] & (
        _VISIBLE[after] | _ASCII_VISIBLE[before] & _BEYOND_ASCII[after])
    filled = np.diff(offsets) > 0
    cut[offsets[1:][filled] - 1] = False
    for i in np.flatnonzero(whole):
        cut[offsets[i]:offsets[i + 1]] = False
    cut[offsets[:-1][filled]] = True
    return np.flatnonzero(cut)


class TextEncoder:
    """Ids of whole texts, as a byte-level tokenizer itself gives them, with each distinct word encoded once."""

    #: Words to encode as one text: each call and each result has a cost of its own.
    JOINED = 512

    def __init__(self, tokenizer_json: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._added = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        # A byte-level token has one character for each byte that it stands for.
        self._n_bytes = np.zeros(self._tokenizer.get_vocab_size(), np.int64)
        for token, i in self._tokenizer.get_vocab().items():
            self._n_bytes[i] = len(token)
        self._words = WordIds(self._encode)

    def _ids(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        return joined_lists([x.ids for x in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)])

    def _plain(self, words: pa.Array, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Which words are a break and visible characters, and so are read alike after other such words."""
        odd = ~_PLAIN[data]
        odd[offsets[:-1]] = ~_BREAK[data[offsets[:-1]]]
        before = np.append(0, np.cumsum(odd))
        return (before[offsets[1:]] == before[offsets[:-1]]) & ~self._with_added_tokens(words)

    def _with_added_tokens(self, column: pa.Array) -> np.ndarray:
        found = np.zeros(len(column), bool)
        for token in self._added:
            found |= np.asarray(pc.match_substring(column, token).fill_null(False))
        return found

    def _encode(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        column = pa.array(words, pa.large_string())
        data, offsets = utf8_column(column)
        plain = self._plain(column, data, offsets)
        joined, single = list(compress(words, plain)), list(compress(words, ~plain))
        ids, _ = self._ids(["".join(joined[i:i + self.JOINED]) for i in range(0, len(joined), self.JOINED)])
        last = np.searchsorted(np.cumsum(self._n_bytes[ids]), np.cumsum(np.diff(offsets)[plain])) + 1
        others, other_sizes = self._ids(single)
        sizes = np.concatenate([np.diff(last, prepend=0), other_sizes])
        in_turn = np.argsort(np.argsort(~plain, kind="stable"))
        return gather_runs(np.concatenate([ids, others]), (np.cumsum(sizes) - sizes)[in_turn], sizes[in_turn]), sizes[in_turn]

    def texts(self, column: pa.Array, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts, number of ids of each) for a block of texts and its bytes."""
        starts = word_starts(data, offsets, self._with_added_tokens(column))
        words = pa.LargeStringArray.from_buffers(len(starts), pa.py_buffer(np.append(starts, len(data))), pa.py_buffer(data))
        return self._words.texts(words, np.diff(np.searchsorted(starts, offsets)))


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> TextEncoder:
    """One encoder for all tasks of a Python worker, so that they share its words."""
    return TextEncoder(tokenizer_json)


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                      file_tokens: int = FILE_TOKENS) -> DataFrame:
    """Write the ids of every whole text, with ``end_id`` after each, in ascending doc_id order.

    One row per file: path, first_doc (its smallest doc_id), docs, n_tokens. A file closes after the
    block of documents with which it reaches ``file_tokens``. A null text has only the end id; null doc_ids come first.
    A repeated task writes new files, and only those of the task that succeeded are listed. ``folder``
    must be reachable by all executors.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, (store, path) = _encoder(tokenizer_json), _store(folder)
        store.create_dir(path, recursive=True)
        held: list[tuple[pa.Array, np.ndarray, np.ndarray]] = []

        def close() -> pa.RecordBatch:
            doc_ids = pa.concat_arrays([h[0] for h in held])
            counts, ids = (np.concatenate([h[i] for h in held]) for i in (1, 2))
            name = f"{path}/{uuid.uuid4().hex}.wmx"
            with store.open_output_stream(name) as out:
                out.write(pack_file(doc_ids, counts, ids))
            held.clear()
            return pa.RecordBatch.from_pylist([{"path": name.rpartition("/")[2], "first_doc": doc_ids[0].as_py(),
                                                "docs": len(doc_ids), "n_tokens": len(ids)}], schema)

        schema = pa.schema([("path", pa.string()), ("first_doc", pa.int64()), ("docs", pa.int64()), ("n_tokens", pa.int64())])
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text"), BLOCK_BYTES):
                part = batch.slice(first, last - first)
                ids, counts = encoder.texts(part.column("text"), data, offsets)
                ids = np.insert(ids, np.cumsum(counts), end_id)
                held.append((part.column("doc_id").cast(pa.int64()), counts + 1, ids))
                if sum(len(h[2]) for h in held) >= file_tokens:
                    yield close()
        if held:
            yield close()

    ordered = docs.select("doc_id", "text").orderBy(F.asc_nulls_first("doc_id"))
    return stored(ordered.mapInArrow(write, "path string, first_doc long, docs long, n_tokens long"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Documents of the listed files: doc_id, start (tokens of all documents before it), n_tokens, ids_crc32.

    ids_crc32 covers the document's ids as little-endian unsigned 32-bit numbers.
    """
    before = Window.orderBy(F.asc_nulls_first("first_doc"), "path").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))  # a row per file

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _store(folder)
        for batch in batches:
            for name, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with store.open_input_stream(f"{path}/{name}") as source:
                    doc_ids, counts, matrix = unpack_file(source.read())
                ids, ends = matrix.tokens().astype("<u4"), np.cumsum(counts)
                sums = [zlib.crc32(ids[a:b]) for a, b in zip((ends - counts).tolist(), ends.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(start + ends - counts), pa.array(counts), pa.array(sums, pa.int64())],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = placed.repartition(files.sparkSession.sparkContext.defaultParallelism * 2, "path")
    return spread.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_folder(spark) -> str:
    return scratch_folder(spark, "token-files")
