"""Product codes of vectors against a plain restatement."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter

import numpy as np

from stockflow.llm import jobs, vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, near string"


def plain_codes(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int):
    """Codes, errors and codebooks by comparing every part with every entry in every round."""
    size = len(next(iter(vectors.values()))) // parts
    cut = {k: [tuple(v[p * size:(p + 1) * size]) for p in range(parts)] for k, v in vectors.items()}
    books = [[cut[k][p] for k in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e, strict=True)), i) for i, e in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            own = {}
            for k in cut:
                own.setdefault(nearest(cut[k][p], books[p])[1], []).append(cut[k][p])
            books[p] = [tuple(sum(c) // len(own[i]) for c in zip(*own[i], strict=True)) if i in own else e
                        for i, e in enumerate(books[p])]
    found = {k: [nearest(v[p], books[p]) for p in range(parts)] for k, v in cut.items()}
    return {k: (bytes(i for _, i in f), sum(d for d, _ in f)) for k, f in found.items()}, books


def rows(count: int = 400) -> list[tuple]:
    """Made-up vectors around a few centres, with copies, ties and unusable ones, in no order."""
    pick = random.Random(5)
    centres = [[pick.gauss(0, 1) for _ in range(12)] for _ in range(9)]
    out = [(i * 3, [c + pick.gauss(0, 0.2) for c in pick.choice(centres)], pick.choice([1, 2, None]), "own", "own")
           for i in range(count)]
    out += [(5000 + i, out[7][1], 3, None, None) for i in range(count // 2)]
    out += [(1, None, 1, None, None), (2, [0.5] * 11 + [None], 1, None, None), (4, [math.nan] * 12, 1, None, None),
            (5, [math.inf] * 12, 1, None, None), (7, [0.0] * 12, 9, None, None), (8, [-0.001] * 12, 9, None, None)]
    pick.shuffle(out)
    return out


def whole(data: list[tuple], scale: int = 256) -> dict[int, list[int]]:
    return {r[0]: [math.floor(float(np.float32(x)) * scale) for x in r[1]] for r in data
            if r[1] is not None and all(x is not None and math.isfinite(x) for x in r[1])}


def test_codes_equal_a_full_search_in_every_round(spark):
    data = rows()
    coded, books = vector_codes.compress_vectors(
        spark.createDataFrame(data, SCHEMA).repartition(7), parts=4, entries=16, rounds=5)
    expected, plain = plain_codes(whole(data), 4, 16, 5)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected
    assert books.tolist() == [[list(e) for e in book] for book in plain]
    decoded = {r.vec_id: r.embedding for r in vector_codes.decode_vectors(coded, books, 1).collect()}
    for key, vector in whole(data).items():
        assert sum((a - b) ** 2 for a, b in zip(vector, decoded[key], strict=True)) == expected[key][1]


def test_net_moves_spare_full_comparisons():
    """An entry that moves away and back leaves no doubt, though its single moves add up."""
    near_home = np.array([[[0], [100]]])
    history = [near_home, near_home + [[0], [40]], near_home]
    x, near, second, stamp = np.array([[1], [2]]), np.zeros(2, np.uint8), np.float32([99, 98]), np.zeros(2, np.uint8)
    _, scanned = vector_codes.assign_part(x, near, second, stamp, history, 0)
    assert scanned == 0 and near.tolist() == [0, 0]
    _, scanned = vector_codes.assign_part(x, near, second, stamp, [near_home, near_home - [[0], [98]]], 0)
    assert scanned == 2 and near.tolist() == [0, 1] and stamp.tolist() == [1, 1]


def test_few_short_and_large_vectors(spark):
    table = spark.createDataFrame([(1, [1.0], 1, None, None), (1, [1.0], 1, None, None), (None, [3e38, -3e38, 2.0], 1, None, None),
                                   (3, [], None, None, None)], SCHEMA)
    coded, books = vector_codes.compress_vectors(table, parts=2, entries=64, rounds=2)
    assert books.shape == (2, 4, 2)
    assert sorted((r.vec_id or 0, r.error) for r in coded.collect()) == [(0, 0), (1, 0), (1, 0), (3, 0)]
    coded, books = vector_codes.compress_vectors(table.where("vec_id = 3"))
    assert [(bytes(r.code), r.error) for r in coded.collect()] == [(bytes(16), 0)] and books.size == 0
    assert vector_codes.compress_vectors(table.where("vec_id = 8"))[0].count() == 0


def test_job_on_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        data = [tuple(r) for r in spark.read.parquet(f"{data_root}/{folder}/embeddings.parquet").select("vec_id", "embedding", "label").collect()]
        expected, books = plain_codes(whole(data), 16, 64, 2)
        labels = Counter()
        for key, _, label in data:
            labels[label] += expected[key][1] if key in expected else 0
        digest = hashlib.sha256(",".join(str(x) for book in books for e in book for x in e).encode()).hexdigest()
        found = jobs.compressed_embeddings(spark, f"{data_root}/{folder}").collect()
        label_of = {r[0]: r[2] for r in data}
        assert {r.vec_id: (r.code, r.error, r.label_error, r.codebooks_sha256) for r in found} == \
            {k: (code.hex(), error, labels[label_of[k]], digest) for k, (code, error) in expected.items()}
