"""SentencePiece encoding and decoding of whole texts.

Distinct marked words are sorted, which lays them out as a trie visited depth-first: each word keeps
the forward states of the prefix that it shares with the word before it and only works out the rest.

The state of a prefix is the last piece of its encoding. For a unigram model that is the piece on
the best-scoring path (Viterbi). A pair-merging (BPE) model does not choose the best-scoring path; there the last
piece is the one that stays apart from the piece before it when the two are merged by themselves,
of which there is exactly one. Either way the pieces equal those of the sentencepiece library.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2

from stockflow.llm.common import Step, returns_memory
from stockflow.llm.text_hash import text_blocks
from stockflow.llm.word_ids import WordIds, gather_runs, joined_lists, list_column

MARK = "▁"
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
REMEMBERED = 1 << 17
BLOCK_BYTES = 1 << 19
_MARKED = re.compile(f"{MARK}+[^{MARK}]*")


class PieceModel:
    """A model without text normalisation whose pieces hold marks only at their start, with byte fallback."""

    def __init__(self, serialized: bytes):
        model = sentencepiece_model_pb2.ModelProto.FromString(serialized)
        spec = model.normalizer_spec
        if spec.precompiled_charsmap or spec.remove_extra_whitespaces or not spec.add_dummy_prefix \
                or not model.trainer_spec.byte_fallback or model.trainer_spec.model_type not in (1, 2):
            raise ValueError("only unigram and BPE models with identity normalisation, a leading mark and byte fallback")
        if any(MARK in p.piece.lstrip(MARK) for p in model.pieces if p.type == _NORMAL):
            raise ValueError("a piece spans two words")
        self.ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == _NORMAL}
        self.scores = [p.score for p in model.pieces]
        self.bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == _BYTE}
        self._begun = {p[:n] for p in self.ids for n in range(1, len(p) + 1)}
        self._steps: dict[str, tuple[str, list[str]]] = {}
        self.merges = model.trainer_spec.model_type == 2
        self.unknown = min(self.scores) - 10
        self._apart: dict[tuple[str, str], bool] = {}
        self.texts = [b"" if p.type == _CONTROL else " ⁇ ".encode() if p.type == _UNKNOWN
                      else bytes([int(p.piece[3:5], 16)]) if p.type == _BYTE else p.piece.replace(MARK, " ").encode()
                      for p in model.pieces]

    def _step(self, seen: str) -> tuple[str, list[str]]:
        """The longest end of ``seen`` with which a piece begins, and the pieces of two characters or more that
        end there, longest first. Of any text before, no more than that end is needed to read on."""
        end = seen
        while end and end not in self._begun:
            end = end[1:]
        if len(self._steps) > REMEMBERED:
            self._steps.clear()
        self._steps[seen] = found = end, [end[i:] for i in range(len(end) - 1) if end[i:] in self.ids]
        return found

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces gives back the two pieces."""
        parts, ids, scores, border = list(left + right), self.ids, self.scores, len(left)
        while True:
            best, at = None, -1
            for i in range(len(parts) - 1):
                piece = ids.get(parts[i] + parts[i + 1])
                if piece is not None and (best is None or scores[piece] > best):
                    best, at = scores[piece], i
            if best is None or at == border - 1:
                known = best is None and parts == [left, right]
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
            border -= at < border
        if len(self._apart) > REMEMBERED:
            self._apart.clear()
        self._apart[left, right] = known
        return known

    def forget(self) -> None:
        """Drop what was worked out for the texts so far, some 40 MB; the model itself stays."""
        self._steps.clear()
        self._apart.clear()

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Piece ids of each word; ``words`` are sorted."""
        ids, scores, steps, apart = self.ids, self.scores, self._steps, self._apart
        last: list[str] = [""]  # the last piece of each prefix of the word at hand
        open_ends: list[str] = [""]  # how much of each prefix a longer piece may still take in
        total: list[float] = [0.0]
        before, out = "", []
        for word in words:
            shared, most = 0, min(len(before), len(word))
            while shared < most and before[shared] == word[shared]:
                shared += 1
            del last[shared + 1:], open_ends[shared + 1:], total[shared + 1:]
            open_end = open_ends[shared]
            for end, piece in enumerate(word[shared:], shared + 1):
                seen = open_end + piece
                open_end, longer_pieces = steps.get(seen) or self._step(seen)
                if self.merges:
                    for longer in longer_pieces:
                        if len(longer) == end:
                            piece = longer
                            break
                        left = last[end - len(longer)]
                        fits = apart.get((left, longer))
                        if fits or fits is None and self._stay_apart(left, longer):
                            piece = longer
                            break
                else:
                    # Of equally good paths the one with the longest last piece counts, as in the library.
                    best = -math.inf
                    for last_piece in [*longer_pieces, piece]:
                        known = scores[ids[last_piece]] if last_piece in ids else self.unknown
                        score = total[end - len(last_piece)] + known
                        if score > best:
                            best, piece = score, last_piece
                    total.append(best)
                last.append(piece)
                open_ends.append(open_end)
            end, pieces = len(word), []
            while end:
                piece = last[end]
                i = ids.get(piece)
                if i is None:
                    pieces.extend(self.bytes[b] for b in reversed(piece.encode()))
                else:
                    pieces.append(i)
                end -= len(piece)
            out.append(pieces[::-1])
            before = word
        return out


@lru_cache(maxsize=1)
def _pieces(model: bytes) -> PieceModel:
    """One model for all tasks of a Python worker."""
    return PieceModel(model)


def _encoder(model: bytes) -> WordIds:
    """An encoder for one task. It goes with its words when the task ends, as Spark keeps the Python worker for other jobs."""
    return WordIds(lambda words: joined_lists(_pieces(model).encode_words(words)), kept_words=1 << 17, kept_ids=1 << 20)


def marked_words(text: str) -> list[str]:
    """The text with a leading mark and marks for spaces, cut before each run of marks."""
    if not text:
        return []
    if MARK not in text and "  " not in text and text[0] != " " and text[-1] != " ":
        return (MARK + text.replace(" ", f" {MARK}")).split(" ")
    return _MARKED.findall(MARK + text.replace(" ", MARK))


def _encoding(model: bytes, column: str) -> Step:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _encoder(model)
        for batch in batches:
            texts = batch.column("text")
            for first, last, _, _ in text_blocks(texts, BLOCK_BYTES):
                part = batch.slice(first, last - first)
                cut = [marked_words(t or "") for t in part.column("text").to_pylist()]
                sizes = np.fromiter(map(len, cut), np.int64, len(cut))
                ids, counts = words.texts(pa.array(chain.from_iterable(cut), pa.large_string()), sizes)
                found = list_column(ids, counts, part.column("text").is_null())
                yield pa.RecordBatch.from_arrays([*part.columns, found], [*part.schema.names, column])
        _pieces(model).forget()  # the Python worker stays for other jobs

    return encode


def _decoding(model: bytes, column: str, text: str) -> Step:
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(model).texts
        sizes = np.array([len(p) for p in pieces])
        flat, starts = np.frombuffer(b"".join(pieces), np.uint8), np.cumsum(sizes) - sizes
        for batch in batches:
            lists = batch.column(column)
            found: list[str | None] = []
            for i in range(len(lists)):
                ids = np.asarray(lists[i].values) if lists[i].is_valid else None
                if ids is None:
                    found.append(None)
                    continue
                raw = gather_runs(flat, starts[ids], sizes[ids]).tobytes() if len(ids) else b""
                found.append(raw.removeprefix(b" ").decode(errors="replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.string())], [*batch.schema.names, text])

    return decode


def encode_texts(docs: DataFrame, model: bytes, column: str = "piece_ids") -> DataFrame:
    """``docs`` with the piece ids of every whole text in ``column`` (replaced if it is there).

    ``model`` is the content of a model file. A null text gives null, an empty one no pieces.
    """
    kept = docs.drop(column)
    schema = StructType([*kept.schema.fields, StructField(column, ArrayType(IntegerType()))])
    return kept.mapInArrow(returns_memory(_encoding(model, column)), schema)


def decode_pieces(docs: DataFrame, model: bytes, column: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """``docs`` with the text that the ids in ``column`` stand for; null ids give null.

    Bytes that are not UTF-8 become U+FFFD. Encoding and decoding give a text back unless it holds
    the mark character itself, which comes back as a space.
    """
    kept = docs.drop(text)
    schema = StructType([*kept.schema.fields, StructField(text, StringType())])
    return kept.mapInArrow(returns_memory(_decoding(model, column, text)), schema)


def encode_and_decode(docs: DataFrame, model: bytes, column: str = "piece_ids", text: str = "decoded") -> DataFrame:
    """What ``decode_pieces`` gives for the result of ``encode_texts``, in one pass.

    Each task then needs one Python worker with the model instead of two.
    """
    kept = docs.drop(column, text)
    schema = StructType([*kept.schema.fields, StructField(column, ArrayType(IntegerType())), StructField(text, StringType())])
    encode, decode = _encoding(model, column), _decoding(model, column, text)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return decode(encode(batches))

    return kept.mapInArrow(returns_memory(both), schema)
