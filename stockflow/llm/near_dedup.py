"""Near-duplicate documents by MinHash bands and odd sketches.

Documents are sets of five-word shingles. Documents with the same words are one class, and only its
first document goes on. 128 MinHash samples make 32 bands; equal bands propose pairs. The samples
also go into an odd sketch, a bitmap in which each sample flips one bit: two documents' sketches
differ in about as many bits as they have unlike samples, so the count of ones in their XOR tells
high similarities apart from middling ones at once. A longer bitmap of all shingles sharpens that: two
documents have at least as many unlike shingles as unlike bits, which rules out a pair for certain.
Pairs that pass are confirmed on the full sets.

Members of a band are not all paired with each other. Each is first compared with the first document
of its bands, then with the most similar of a few chance neighbours, which joins nearly all that
belong together. Only pairs that are still in different components are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from math import exp, sqrt
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.common import broadcast_if_small, returns_memory, stored
from stockflow.llm.components import connected_components
from stockflow.llm.text_hash import Words, mix, run_hashes, running_hash, span_hash, split_words, text_blocks

SHINGLE = 5
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_WORDS = 8
SET_WORDS = 32
FOLDED_WORDS = 8
FOLDED = ("doc_id", "n_shingles", "sketch", "folded")
SKETCHES = ("doc_id", "n_shingles", "sketch", "parity")
_SEEDS = mix(np.arange(1, 2 * SAMPLES + 1, dtype=np.uint64))
_FLIPS, _FACTORS = _SEEDS[:SAMPLES].astype(np.uint32), _SEEDS[SAMPLES:].astype(np.uint32) | np.uint32(1)


def most_unlike_bits(similarity: float, deviations: float = 5.0) -> int:
    """Bits in which the sketches of two documents this similar differ at most, but for one pair in millions."""
    bits, unlike = 64 * SKETCH_WORDS, SAMPLES * (1 - similarity)
    expected = bits / 2 * (1 - exp(-4 * unlike / bits))
    slope = 2 * exp(-4 * unlike / bits)
    spread = sqrt(slope * slope * SAMPLES * similarity * (1 - similarity) + expected * (1 - expected / bits))
    return int(expected + deviations * spread) + 1


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, index of each document's first one, and their number): runs of ``size`` words; a shorter text is one run."""
    counts = np.diff(words.first)
    left = words.left_in_document()
    at_start = np.zeros(len(left), bool)
    at_start[words.first[:-1][counts > 0]] = True
    starts = np.flatnonzero((left >= size) | at_start)
    hashes = span_hash(running_hash(words.hashes), starts, starts + np.minimum(left[starts], size))
    return hashes, np.searchsorted(starts, words.first)


def _signatures(docs: DataFrame) -> DataFrame:
    """Per document: hash pair of its words, set size, band keys, odd sketch of the samples and of the set (null for wordless texts)."""
    @returns_memory
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text")):
                words = split_words(data, offsets, lower=True)
                hashes, begins = shingles(words)
                full = np.flatnonzero(np.diff(begins))
                sizes, parity = np.zeros(last - first, np.int64), np.zeros((len(full), 64 * SET_WORDS), np.uint8)
                for n, i in enumerate(full):
                    own = np.sort(hashes[begins[i]:begins[i + 1]])
                    own = own[np.append(True, own[1:] != own[:-1])]
                    sizes[i] = len(own)
                    parity[n] = np.bincount((own % np.uint64(64 * SET_WORDS)).astype(np.int64), minlength=64 * SET_WORDS) & 1
                samples = np.empty((SAMPLES, len(full)), np.uint32)
                if len(full):
                    short = (hashes >> np.uint64(32)).astype(np.uint32)
                    for j in range(SAMPLES):
                        samples[j] = np.minimum.reduceat((short ^ _FLIPS[j]) * _FACTORS[j], begins[:-1][full])
                wide = samples.astype(np.uint64)
                keys = np.zeros((BANDS, len(full)), np.uint64)
                for r in range(ROWS):
                    keys = mix(keys + wide[r::ROWS] + np.uint64(1))
                keys = mix(keys + np.arange(BANDS, dtype=np.uint64)[:, None])
                bit = (mix(wide + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))[:, None])
                       % np.uint64(64 * SKETCH_WORDS)).astype(np.int64)
                flips = np.bincount((bit + np.arange(len(full)) * 64 * SKETCH_WORDS).ravel(),
                                    minlength=len(full) * 64 * SKETCH_WORDS) & 1
                sketch = np.packbits(flips.astype(np.uint8)).view(np.int64).reshape(-1, SKETCH_WORDS)
                a, b = words.first[:-1][full], words.first[1:][full]
                whole = [run_hashes(h, a, b) for h in (words.hashes, mix(words.hashes ^ np.uint64(0x5555)))]
                place = np.full(last - first, -1)
                place[full] = np.arange(len(full))
                place = pa.array(place, mask=place < 0)
                lists = [pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(x).ravel()), n).cast(pa.list_(pa.int64()))
                         for x, n in ((keys.T.view(np.int64) if len(full) else keys.astype(np.int64), BANDS), (sketch, SKETCH_WORDS),
                                       (np.packbits(parity).view(np.int64), SET_WORDS))]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id")[first:last], pa.array(sizes), *(pa.array(w.view(np.int64)).take(place) for w in whole),
                     *(x.take(place) for x in lists)], ["doc_id", "n_shingles", "word_hash", "word_hash2", "bands", "sketch", "parity"])

    return docs.select("doc_id", "text").mapInArrow(
        sign, "doc_id long, n_shingles long, word_hash long, word_hash2 long, bands array<long>, sketch array<long>, "
              "parity array<long>")


def _unlike_bits(a: str, b: str, words: int):
    return reduce(add, (F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(words)))


def _may_link(similarity: float, other: str, bitmap: str = "parity", words: int = SET_WORDS):
    """Whether the sketches allow this similarity between a row's document and the one in columns with the prefix ``other``.

    With n shingles in both sets together, counted twice if shared, a pair of similarity s has n * (1 - s) / (1 + s) unlike ones.
    """
    unlike = (F.col("n_shingles") + F.col(f"{other}n_shingles")) * ((1 - similarity) / (1 + similarity)) + 1e-6
    return ((_unlike_bits("sketch", f"{other}sketch", SKETCH_WORDS) <= most_unlike_bits(similarity))
            & (_unlike_bits(bitmap, f"{other}{bitmap}", words) <= unlike))


def _folded(sketches: DataFrame) -> DataFrame:
    """Sketches for rows that many bands repeat: the bitmap of the set folded to FOLDED_WORDS, which still misses no pair."""
    folds = [reduce(lambda x, y: x.bitwiseXOR(y), (F.col("parity")[i] for i in range(first, SET_WORDS, FOLDED_WORDS)))
             for first in range(FOLDED_WORDS)]
    return sketches.select("doc_id", "n_shingles", "sketch", F.array(*folds).alias("folded"))


def _confirmed(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose full shingle sets reach the similarity."""
    percent = round(similarity * 100)
    ids = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct())
    texts = docs.select("doc_id", "text").join(broadcast_if_small(ids, 32), "doc_id", "left_semi")
    both = (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b"))

    @returns_memory
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text_a")):
                left = shingles(split_words(data, offsets, lower=True))
                keep = np.zeros(last - first, bool)
                for begin, end, other, edges in text_blocks(batch.column("text_b")[first:last]):
                    right = shingles(split_words(other, edges, lower=True))
                    for i in range(begin, end):
                        x = np.unique(left[0][left[1][i]:left[1][i + 1]])
                        y = np.unique(right[0][right[1][i - begin]:right[1][i - begin + 1]])
                        common = len(np.intersect1d(x, y, assume_unique=True))
                        keep[i] = 100 * common >= percent * (len(x) + len(y) - common)
                yield batch.select(["a", "b"]).slice(first, last - first).filter(pa.array(keep))

    return both.select("a", "b", "text_a", "text_b").mapInArrow(compare, "a long, b long")


def _open_members(members: DataFrame, component: DataFrame, sketches: DataFrame) -> DataFrame:
    """Members of bands that hold more than one component, with theirs, the band's smallest (main) and their sketches."""
    placed = stored(members.join(component, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")))
    mixed = placed.groupBy("band").agg(F.min("component").alias("main"), F.max("component").alias("most")).where("main < most")
    return placed.join(mixed.select("band", "main"), "band").join(_folded(sketches), "doc_id")


def _neighbours(members: DataFrame, similarity: float, most: int = 4) -> DataFrame:
    """Pairs (a, b) from different components: of each document's neighbours in a chance order of its
    bands, the ``most`` with the closest sketches."""
    by_chance = Window.partitionBy("band").orderBy(F.xxhash64("doc_id", "band"))
    next_to = members.select("*", *(F.lag(c).over(by_chance).alias(f"near_{c}") for c in ("component", *FOLDED)))
    best = (next_to.where("component <> near_component").where(_may_link(similarity, "near_", "folded", FOLDED_WORDS))
            .select("doc_id", F.struct(_unlike_bits("sketch", "near_sketch", SKETCH_WORDS).alias("bits"),
                                       F.col("near_doc_id").alias("a")).alias("near"))
            .groupBy("doc_id").agg(F.slice(F.array_sort(F.collect_set("near")), 1, most).alias("best")))  # one a band at most
    return best.select(F.explode("best.a").alias("a"), F.col("doc_id").alias("b"))


def near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """doc_id, n_shingles and component_id: the smallest doc_id that links of this Jaccard similarity reach.

    Words lie between ASCII white space, with A-Z lower-cased. Texts of fewer than five words are one
    shingle; null and wordless texts have none and are alone. Rows without a doc_id are left out;
    rows that repeat a doc_id should be removed before. An empty table gives no rows.
    A pair at the threshold itself shares no band, and so is missed, about once in 200,000 cases.
    """
    docs = docs.where(F.col("doc_id").isNotNull())
    signed = stored(_signatures(docs))
    same = ["word_hash", "word_hash2"]
    classes = stored(signed.where("word_hash is not null").groupBy(same).agg(F.min("doc_id").alias("first_id")))
    firsts = signed.join(broadcast_if_small(classes.select(F.col("first_id").alias("doc_id")), 32), "doc_id", "left_semi")
    members = firsts.select("doc_id", F.explode("bands").alias("band"))
    shared = stored(members.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1")
                    .drop("n"))
    members = stored(members.join(broadcast_if_small(shared, 40), "band"))
    led = stored(members.groupBy("doc_id").agg(F.min("leader").alias("leader")))
    members = members.select("doc_id", "band")
    sketches = stored(firsts.select(*SKETCHES).join(broadcast_if_small(led.select("doc_id"), 32), "doc_id", "left_semi"))

    pairs = (led.where("leader < doc_id").join(sketches, "doc_id")
             .join(sketches.toDF("leader", *(f"leader_{c}" for c in SKETCHES[1:])), "leader")
             .where(_may_link(similarity, "leader_")).select(F.col("leader").alias("a"), F.col("doc_id").alias("b")))
    links = stored(_confirmed(stored(pairs), docs, similarity))
    component = connected_components(links).toDF("doc_id", "component")

    near = stored(_neighbours(_open_members(members, component, sketches), similarity))
    links = stored(links.union(_confirmed(near, docs, similarity)))
    component = stored(connected_components(links).toDF("doc_id", "component"))

    left = _open_members(members, component, sketches)
    others = left.where("component > main").select("band", *(F.col(c).alias(f"a_{c}") for c in ("component", *FOLDED)))
    rest = (others.join(left, "band").where((F.col("component") < F.col("a_component")) & _may_link(similarity, "a_", "folded", FOLDED_WORDS))
            .select(F.col("a_doc_id").alias("a"), F.col("doc_id").alias("b")).distinct())
    more = stored(_confirmed(stored(rest), docs, similarity))
    component = stored(connected_components(links.union(more)).toDF("first_id", "component"))

    return (signed.select("doc_id", "n_shingles", *same)
            .join(broadcast_if_small(classes, 64), same, "left")
            .join(broadcast_if_small(component, 40), "first_id", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first_id", "doc_id").alias("component_id")))


def drop_near_duplicates(docs: DataFrame, similarity: float = 0.75) -> DataFrame:
    """``docs`` with one document of each group, the one with the smallest doc_id; rows without a doc_id stay."""
    found = stored(near_duplicates(docs, similarity).where("doc_id <> component_id").select("doc_id"))
    return docs.join(broadcast_if_small(found, 32), "doc_id", "left_anti").select(docs.columns)
