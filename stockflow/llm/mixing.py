"""Mixing sources to target weights.

The words of each source are packed end to end into blocks of one length. Output shards get equal numbers
of slots, and each draws from a multinomial how many of them every source fills. The draws follow what is
still due to each source, so together they meet its target. A source's slots are counted through: slot k
takes block k of a pseudorandom permutation, and a new permutation begins when all blocks were taken once.
Permutations are computed for each index alone, so slots are made on the executors in any order, and only
block numbers meet in the join. What goes through the driver is one number per source and shard.

All draws depend on the seed and the table alone, so a rerun gives the same mix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.llm.common import stored
from stockflow.llm.text_hash import count_words, mix, text_blocks
from stockflow.operators.ids import running_total

Source = str | None
CHUNK = 1 << 16
_ROUNDS = mix(np.arange(1, 5, dtype=np.uint64))


def sized_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, source, size): the words between ASCII white space of every whole text; null has none."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = [count_words(data, offsets) for _, _, data, offsets in text_blocks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), pa.array(np.concatenate([np.empty(0, np.int64), *sizes]))],
                ["doc_id", "source", "size"])

    return stored(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
                  .mapInArrow(measure, "doc_id long, source string, size long"))


def source_sizes(sized: DataFrame) -> dict[Source, int]:
    """Words of each source, in code point order, null last."""
    rows = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()  # one row per source
    return dict(sorted(((r["source"], r["size"]) for r in rows), key=lambda r: (r[0] is None, r[0] or "")))


def target_sizes(sizes: dict[Source, int], weights: dict[Source, float], most: float = 3) -> dict[Source, float]:
    """All words shared out by weight; no source gets over ``most`` times its own, the others share the excess."""
    targets, open_sources, left = {}, dict(sizes), float(sum(sizes.values()))
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s: float(most * size) for s, size in open_sources.items() if unit * weights[s] > most * size}
        if not full:
            return {s: targets.get(s, unit * weights[s]) for s in sizes}
        targets |= full
        left -= sum(full.values())
        open_sources = {s: size for s, size in open_sources.items() if s not in full}
    return {s: targets[s] for s in sizes}


def packed_documents(sized: DataFrame, sizes: dict[Source, int]) -> DataFrame:
    """(doc_id, source, size, number, at): the source's place in ``sizes`` and the words before the document in it.

    Documents of a source follow each other by doc_id.
    """
    before = np.cumsum([0, *sizes.values()]).tolist()
    numbers = sized.sparkSession.createDataFrame(
        [(s, i, before[i]) for i, s in enumerate(sizes)], "_source string, number int, _before long")
    order = [F.asc_nulls_last("source"), F.asc("doc_id"), F.asc("size")]
    return (running_total(sized, order, "size", "_upto")
            .join(F.broadcast(numbers), F.col("source").eqNullSafe(F.col("_source")))
            .select("doc_id", "source", "size", "number", (F.col("_upto") - F.col("size") - F.col("_before")).alias("at")))


def permuted(index: np.ndarray, size: int, keys: np.ndarray) -> np.ndarray:
    """The places of ``index`` in pseudorandom permutations of 0..size-1, one permutation for each key.

    A Feistel network permutes the next power of four; what leaves the range goes through it again.
    """
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    out, again = index.astype(np.uint64), np.arange(len(index))
    while len(again):
        left, right = out[again] >> half, out[again] & mask
        for step in _ROUNDS:
            left, right = right, left ^ (mix(right ^ keys[again] ^ step) & mask)
        out[again] = left << half | right
        again = again[out[again] >= size]
    return out.astype(np.int64)


def shard_counts(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """[shard, source]: how many slots each source fills in each shard; columns sum to ``slots``, rows are equal within one."""
    draw, left = np.random.default_rng(seed), slots.astype(np.int64)
    counts = np.zeros((shards, len(slots)), np.int64)
    for shard in range(shards):
        due = -(-int(left.sum()) // (shards - shard))
        while due:
            drawn = np.minimum(draw.multinomial(due, left / left.sum()), left)
            counts[shard] += drawn
            left, due = left - drawn, due - int(drawn.sum())
    return counts


def mix_sources(packed: DataFrame, sizes: dict[Source, int], targets: dict[Source, float], block_words: int = 2048,
                shards: int = 64, seed: int = 0) -> DataFrame:
    """Pieces of the mix: shard, slot, place (in the slot), doc_id, source, at, first_word, n_words.

    ``packed`` comes from ``packed_documents``. A slot holds one block of ``block_words`` words; shorter
    are the block at the end of a source and the last slot of a source, which ends with its target. So a
    source is taken to the word as often as its target says, and no document more often than the ratio of
    the two, rounded up. Blocks at the end of a source come last in each permutation. (source, at) names a
    document even where doc_ids repeat. Documents without words have no pieces, nor has an empty table.
    """
    size = np.array(list(sizes.values()), np.int64)
    due = np.minimum(np.rint([targets[s] for s in sizes]), 2.0 ** 62).astype(np.int64)
    blocks = -(-size // block_words)
    times, rest = due // np.maximum(size, 1), due % np.maximum(size, 1)
    counts = shard_counts(np.where(size > 0, times * blocks + -(-rest // block_words), 0), shards, seed)
    before, within = np.cumsum(counts, 0) - counts, np.cumsum(counts, 1) - counts
    plan = [(int(s), int(n), int(before[s, n]), int(within[s, n]), int(counts[s, n]), int(counts[s].sum()))
            for s, n in zip(*np.nonzero(counts), strict=True)]
    spark = packed.sparkSession
    runs = spark.createDataFrame(plan, "shard int, number int, k long, spot long, count long, slots long")
    runs = runs.withColumn("skip", F.explode(F.sequence(F.lit(0).cast("long"), F.col("count") - 1, F.lit(CHUNK).cast("long"))))

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                shard, n = run["shard"], run["number"]
                i = np.arange(run["skip"], min(run["skip"] + CHUNK, run["count"]))
                time, place = np.divmod(run["k"] + i, blocks[n])
                whole = size[n] // block_words
                block, mixed = place.copy(), place < whole
                keys = mix(mix(np.uint64(seed) + np.uint64(n + 1) + np.zeros(len(i), np.uint64)) + time.astype(np.uint64))
                block[mixed] = permuted(place[mixed], whole, keys[mixed])
                words = np.minimum(block_words, size[n] - block * block_words)
                words = np.where(time == times[n], np.minimum(words, rest[n] - place * block_words), words)
                spot = permuted(run["spot"] + i, run["slots"], mix(np.full(len(i), ~np.uint64(seed + shard))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(i), shard, np.int32)), pa.array(spot), pa.array(np.full(len(i), n, np.int32)),
                     pa.array(block), pa.array(words)], ["shard", "slot", "number", "block", "words"])

    slots = runs.mapInArrow(fill, "shard int, slot long, number int, block long, words long")
    at, end, start = F.col("at"), F.col("at") + F.col("size"), F.col("block") * block_words
    pieces = (packed.where("size > 0")
              .withColumn("block", F.explode(F.sequence(F.floor(at / block_words), F.floor((end - 1) / block_words)))))
    first = F.greatest(at, start)
    return (slots.join(pieces, ["number", "block"])
            .withColumn("n_words", F.least(end, start + F.col("words")) - first).where("n_words > 0")
            .select("shard", "slot", (first - start).alias("place"), "doc_id", "source", "at", (first - at).alias("first_word"), "n_words"))


def slot_texts(pieces: DataFrame, docs: DataFrame) -> DataFrame:
    """(shard, slot, text): the words of each slot, joined by one space. ``docs`` needs unique doc_ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                words = row["text"].encode().split()
                parts = [p | {"text": b" ".join(words[p["first_word"]:p["first_word"] + p["n_words"]]).decode()} for p in row["parts"]]
                yield pa.RecordBatch.from_pylist(parts, pa.schema(
                    [("shard", pa.int32()), ("slot", pa.int64()), ("place", pa.int64()), ("text", pa.string())]))

    wanted = pieces.groupBy("doc_id").agg(F.collect_list(F.struct("shard", "slot", "place", "first_word", "n_words")).alias("parts"))
    found = docs.select("doc_id", "text").join(wanted, "doc_id").select("text", "parts").mapInArrow(
        cut, "shard int, slot long, place long, text string")
    in_order = F.array_sort(F.collect_list(F.struct("place", "text")))
    return found.groupBy("shard", "slot").agg(F.array_join(in_order["text"], " ").alias("text"))
