"""Language identification by nearest centroid over TF-IDF character trigrams.

Each language is described by a few centroids, found by clustering its sample, so that shouting,
tables or noisy text need not share one mean with plain prose. A text goes to the language of the
centroid with the highest cosine; texts farther from every centroid than texts of the
learned languages with as many trigrams are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.common import free_names, returns_memory
from stockflow.llm.text_hash import text_blocks

FEATURES = 1 << 12
#: Texts counted at a time: each takes one number per feature, however short it is.
BLOCK_ROWS = 128
NO_LANGUAGE = "und"
#: Letters keep their byte, everything else separates words.
_LETTER = np.zeros(256, np.uint32)
_LETTER[97:123] = np.arange(97, 123)
_LETTER[128:] = np.arange(128, 256)


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    #: One line per centroid, of length 1.
    centroids: np.ndarray
    #: Index of each centroid's language.
    language_of: np.ndarray
    #: Least cosine at which a text is accepted, by the bit length of its number of different trigrams.
    accepts: np.ndarray
    idf: np.ndarray


def trigram_counts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Counts of hashed byte trigrams per document. ``data`` is lower-cased UTF-8; a trigram never crosses documents."""
    rows = len(offsets) - 1
    letters = np.zeros(len(data) + 2, np.uint32)
    letters[1:-1] = _LETTER[data]
    code = (letters[:-2] << 16) | (letters[1:-1] << 8) | letters[2:]
    inner = offsets[(offsets > 0) & (offsets < len(data))]
    code[inner] &= 0xFFFF
    code[inner - 1] &= 0xFFFF00
    keep = np.flatnonzero(letters[1:-1])
    slot = (code[keep] * np.uint32(2654435761)) >> np.uint32(32 - 12)
    row = np.repeat(np.arange(rows, dtype=np.int64) * FEATURES, np.diff(offsets))[keep]
    return np.bincount(row + slot, minlength=rows * FEATURES).reshape(rows, FEATURES)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=-1, keepdims=True), 1e-12)


def _cluster(x: np.ndarray, clusters: int, steps: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from far-apart starts: (centroids, cluster of each line)."""
    centres = _unit(x.mean(0))[None]
    while len(centres) < min(clusters, len(x)):
        centres = np.vstack([centres, x[(x @ centres.T).max(1).argmin()]])
    for _ in range(steps):
        own = (x @ centres.T).argmax(1)
        centres = np.vstack([_unit(x[own == i].mean(0)) if (own == i).any() else c for i, c in enumerate(centres)])
    return centres, (x @ centres.T).argmax(1)


def _describe(x: np.ndarray, names: np.ndarray, clusters: int) -> tuple[np.ndarray, np.ndarray]:
    """(centroids, index of each one's language) of the lines of ``x``."""
    centroids, language_of = [], []
    for i, language in enumerate(np.unique(names)):
        own = x[names == language]
        centres, nearest = _cluster(own, clusters)
        used = np.unique(nearest)
        centroids.append(centres[used])
        language_of += [i] * len(used)
    return np.vstack(centroids), np.array(language_of)


def _least_cosines(sizes: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """For each bit length of a size, the least cosine of texts at least that long.

    Below the shortest text it falls with the square root of the size, as cosines of short texts do.
    """
    longest = FEATURES.bit_length()
    least = np.full(longest + 1, np.inf)
    np.minimum.at(least, [int(n).bit_length() for n in sizes], cosines)
    known = np.flatnonzero(np.isfinite(least))
    least[known[-1]:] = least[known[-1]]
    least = np.minimum.accumulate(least[::-1])[::-1]
    least[:known[0]] *= 0.5 ** (np.arange(known[0], 0, -1) / 2)
    return least


def learn(names: np.ndarray, counts: np.ndarray, clusters: int, slack: float) -> LanguageModel:
    """The model of texts with the given languages and trigram counts."""
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(0))) + 1
    x, half = _unit(np.log1p(counts) * idf), np.arange(len(counts)) % 2 == 0
    cosines = np.zeros(len(x))
    for held_out in (half, ~half):
        if held_out.any():
            learned = held_out if held_out.all() else ~held_out
            cosines[held_out] = (x[held_out] @ _describe(x[learned], names[learned], clusters)[0].T).max(1)
    centroids, language_of = _describe(x, names, clusters)
    return LanguageModel(np.unique(names).tolist(), centroids, language_of, slack * _least_cosines((counts > 0).sum(1), cosines), idf)


def fit_languages(docs: DataFrame, per_language: int = 300, clusters: int = 4, slack: float = 0.8) -> LanguageModel:
    """Learn from ``text`` and ``lang`` of at most ``per_language`` documents of each language.

    The sample takes the lowest hashes of doc_id. Rows with a null text or lang are ignored. Texts
    are accepted down to ``slack`` times the least cosine that sample texts of their length or longer have to
    centroids learned without them.
    """
    usable = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    # Only hashes low enough for about twice the sample are ranked, so a language with most of the rows does not
    # fill one task. The sizes are one row per language, like the model itself.
    sizes = usable.groupBy("lang").agg(F.count(F.lit(1)).alias("_size"))
    share = (F.xxhash64("doc_id") / F.lit(2.0 ** 63) + 1) / 2
    low = (usable.select("doc_id", "lang").join(F.broadcast(sizes), "lang")
           .where(share * F.col("_size") <= 2 * per_language + 50))
    lowest = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (low.withColumn("_n", F.row_number().over(lowest))
              .where(F.col("_n") <= per_language).select("doc_id").distinct())
    sample = usable.join(F.broadcast(chosen), "doc_id", "left_semi").select("lang", F.lower("text").alias("text"))

    @returns_memory
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, data, offsets in text_blocks(batch.column("text"), block_rows=BLOCK_ROWS):
                counts = trigram_counts(data, offsets).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lang")[first:last], pa.array([c.tobytes() for c in counts], pa.binary())], ["lang", "counts"])

    rows = sorted((r["lang"], bytes(r["counts"])) for r in sample.mapInArrow(count, "lang string, counts binary").collect())
    if not rows:
        return LanguageModel([], np.zeros((0, FEATURES)), np.zeros(0, int), np.zeros(0), np.ones(FEATURES))
    return learn(np.array([lang for lang, _ in rows]), np.stack([np.frombuffer(c, np.float32) for _, c in rows]), clusters, slack)


def identify_languages(docs: DataFrame, model: LanguageModel,
                       names: tuple[str, str, str] = ("lang_pred", "score", "rejected")) -> DataFrame:
    """``docs`` with the language, the cosine (0 to 1) and whether the text is rejected, under ``names``.

    Only the whole text counts.

    A null text, one without letters and every text under an empty model give ``und``, 0 and rejected.
    All other columns stay; columns of those names are replaced.
    """
    own, (lowered,) = docs.drop(*names), free_names(docs, "lower")
    added = [f"{value} {name}" for value, name in zip(("''", "0d", "true"), names, strict=True)]

    @returns_memory
    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest, scores, far = [], [], []
            for _, _, data, offsets in text_blocks(batch.column(lowered), block_rows=BLOCK_ROWS):
                counts = trigram_counts(data, offsets)
                vectors = _unit(np.log1p(counts) * model.idf)
                cosines = vectors @ model.centroids.T
                best = cosines.argmax(1)
                score = cosines[np.arange(len(best)), best]
                nearest.append(model.language_of[best])
                scores.append(np.clip(score, 0, 1))
                far.append(score < model.accepts[np.frexp(np.count_nonzero(counts, 1))[1]])
            if nearest:
                found = pa.array(model.languages, pa.string()).take(pa.array(np.concatenate(nearest)))
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:-1], found, pa.array(np.concatenate(scores)), pa.array(np.concatenate(far))],
                    [*batch.schema.names[:-1], *names])

    no_letter = ~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model.languages:
        schema = own.limit(0).selectExpr("*", *added).schema
        own = own.withColumn(lowered, F.lower("text")).mapInArrow(label, schema)
    else:
        own = own.selectExpr("*", *added)
        no_letter = F.lit(True)
    lang, score, rejected = names
    return own.withColumns({lang: F.when(no_letter, NO_LANGUAGE).otherwise(F.col(lang)),
                            score: F.when(no_letter, 0.0).otherwise(F.col(score)),
                            rejected: no_letter | F.col(rejected)})


def drop_unidentified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without the texts that the model rejects; all columns stay."""
    names = free_names(docs, "lang", "score", "rejected")
    return identify_languages(docs, model, names).where(~F.col(names[2])).select(docs.columns)
