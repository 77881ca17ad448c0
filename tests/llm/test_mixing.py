"""Mixing of sources: targets, permutations and the words that reach each slot."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from tests.llm import corpora

from stockflow.llm import jobs, mixing

SCHEMA = "doc_id long, text string, source string, size string, at string, slot string"


def test_targets_share_out_what_full_sources_cannot_take():
    assert mixing.target_sizes({"a": 100, "b": 100}, {"a": 1, "b": 3}) == {"a": 50, "b": 150}
    assert mixing.target_sizes({"a": 10, "b": 100, "c": 90}, {"a": 2, "b": 1, "c": 1}) == {"a": 30, "b": 85, "c": 85}
    # Sharing the excess of a fills b too.
    assert mixing.target_sizes({"a": 1, "b": 20, "c": 379}, {"a": 6, "b": 1, "c": 5}) == {"a": 3, "b": 60, "c": 337}
    assert mixing.target_sizes({"a": 0, None: 0}, {"a": 1, None: 2}) == {"a": 0, None: 0}


def test_permutations():
    for size in (1, 2, 5, 64, 1000):
        keys = np.full(size, np.uint64(size))
        once = mixing.permuted(np.arange(size), size, keys)
        assert sorted(once) == list(range(size))
        assert size < 5 or list(once) != list(mixing.permuted(np.arange(size), size, keys + np.uint64(1)))


def test_shards_are_even_and_meet_the_totals():
    slots = np.array([0, 1, 5000, 300, 77])
    counts = mixing.shard_counts(slots, 16, 3)
    assert counts.sum(0).tolist() == slots.tolist() and np.ptp(counts.sum(1)) <= 1
    spread = counts[:, 2] - 5000 / 16
    assert 0 < np.abs(spread).max() < 6 * 336 ** 0.5


def documents() -> list[tuple]:
    """Made-up texts: a source with a third of all words, small ones, one without words and one without a name."""
    names = ["big", "big", "é", "z", None, "big", "small"]
    rows = [(k, t, names[k % 7], "own", "own", "own") for k, t in corpora.texts().items()]
    rows += [(9000, "one two three", "tiny", None, None, None), (9001, None, "none", None, None, None), (9002, " \n", "none", None, None, None)]
    return [*rows, rows[11], (None, "no id here", "small", None, None, None)]


def test_slots_hold_the_blocks_of_their_sources(spark):
    rows = documents()
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    sized = mixing.sized_documents(table)
    sizes = mixing.source_sizes(sized)
    own = Counter()
    for _, text, source, *_ in rows:
        own[source] += len(corpora.SPACED.findall(text or ""))
    assert sizes == own and list(sizes) == ["big", "none", "small", "tiny", "z", "é", None]
    targets = mixing.target_sizes(sizes, {s: i % 3 + 1 for i, s in enumerate(sizes)})
    packed = mixing.packed_documents(sized, sizes)
    pieces = mixing.mix_sources(packed, sizes, targets, block_words=16, shards=4, seed=9).collect()
    assert sorted(pieces) == sorted(mixing.mix_sources(packed, sizes, targets, block_words=16, shards=4, seed=9).collect())
    taken, by_document, slots = Counter(), defaultdict(Counter), defaultdict(list)
    for p in pieces:
        taken[p.source] += p.n_words
        by_document[p.source, p.at].update(range(p.first_word, p.first_word + p.n_words))
        slots[p.shard, p.slot].append(p)
    assert {s: taken[s] for s in sizes} == {s: round(t) for s, t in targets.items()}
    for (source, _), words in by_document.items():
        assert max(words.values()) <= -(-targets[source] // sizes[source]) <= 3
    for shard in range(4):
        numbers = sorted(n for s, n in slots if s == shard)
        assert numbers == list(range(len(numbers)))
    short = [s for s, parts in slots.items() if sum(p.n_words for p in parts) < 16]
    assert len(short) <= 4 * len(sizes)
    for parts in slots.values():
        parts.sort(key=lambda p: p.place)
        assert len({p.source for p in parts}) == 1
        assert all(a.place + a.n_words == b.place and a.at < b.at for a, b in zip(parts, parts[1:], strict=False))


def test_slot_texts(spark):
    docs = {k: t for k, t in corpora.texts(3).items()}
    table = spark.createDataFrame([(k, t, "one" if k % 3 else "two", None, None, None) for k, t in docs.items()], SCHEMA)
    sized = mixing.sized_documents(table)
    sizes = mixing.source_sizes(sized)
    pieces = mixing.mix_sources(mixing.packed_documents(sized, sizes), sizes, {"one": sizes["one"], "two": 2 * sizes["two"]}, 100, 3)
    found = Counter(r.text for r in mixing.slot_texts(pieces, table).collect())
    expected = Counter()
    for source, times in (("one", 1), ("two", 2)):
        words = [w for k in sorted(docs) if (k % 3 > 0) == (source == "one") for w in corpora.SPACED.findall(docs[k] or "")]
        for i in range(0, len(words), 100):
            expected[" ".join(words[i:i + 100])] += times
    assert found == expected


def test_job_on_tables(spark, data_root):
    for folder in ("sf0.01", "odd"):
        docs = spark.read.parquet(f"{data_root}/{folder}/documents.parquet").select("doc_id", "text", "source").collect()
        found = jobs.mixed_sources(spark, f"{data_root}/{folder}").collect()
        words = Counter((r.doc_id, len(corpora.SPACED.findall(r.text or ""))) for r in docs)
        assert Counter((r.doc_id, r["size"]) for r in found) == words
        assert all(0 <= r.taken <= 3 * r["size"] for r in found)
        assert abs(sum(r.taken for r in found) - sum(r["size"] for r in found)) <= 40
    empty = mixing.sized_documents(spark.createDataFrame([], SCHEMA))
    assert mixing.mix_sources(mixing.packed_documents(empty, {}), {}, {}).count() == 0
