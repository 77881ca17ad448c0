"""Operators that find what documents share, against brute force."""

from __future__ import annotations

import random

import pytest
from tests.llm import corpora

from stockflow.llm import decontamination, near_dedup, substring_dedup, suffix_dedup
from stockflow.llm.components import connected_components

DOCS = corpora.texts()


@pytest.mark.parametrize("period", [p for p in substring_dedup.COVERS if p > 1])
def test_cover_holds_every_distance(period):
    cover = substring_dedup.COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("width", [50, 8])
def test_passages_of_earlier_documents_go(spark, width):
    names = ("_kept", "_all", "_gone")
    found = substring_dedup.remove_repeated_passages(corpora.table(spark, DOCS), width, names).collect()
    assert {r.doc_id: (r._all, r._gone, r._kept) for r in found if r.doc_id is not None} == \
        corpora.without_repeated_passages(DOCS, width)
    assert all(r.score == "own" for r in found if r.doc_id is not None)
    assert [r._gone for r in found if r.doc_id is None] == [0]


def regular_words() -> tuple[str, str]:
    """Two words of 1,024 letters whose powers of any odd number add up to the same, modulo 2 to the 64th."""
    ones = [i.bit_count() % 2 for i in range(1024)]
    return "".join("ab"[i] for i in ones), "".join("ba"[i] for i in ones)


def test_long_regular_words_are_told_apart(spark):
    one, other = regular_words()
    docs = {1: " ".join([one, *map(str, range(60))]), 2: " ".join([other, *map(str, range(60))]), 3: one, 4: other,
            5: " ".join(one), 6: " ".join(other), 7: one}
    table = corpora.table(spark, docs | {8: ""})
    found = {r.doc_id: r.component_id for r in near_dedup.near_duplicates(table).collect()}
    assert found == {k: c for k, (_, c) in corpora.near_groups(docs | {8: ""}).items()}
    cut = substring_dedup.remove_repeated_passages(table, 50).collect()
    assert {r.doc_id: r.kept_text for r in cut if r.doc_id is not None} == \
        {k: v[2] for k, v in corpora.without_repeated_passages(docs | {8: ""}, 50).items()}


def test_copies_of_a_text_send_no_windows_of_their_own(spark, monkeypatch):
    """Made-up texts: twenty copies, and one that shares a passage with them at another place."""
    pick = random.Random(3)
    text = [str(pick.randrange(10 ** 6)) for _ in range(300)]
    docs = dict.fromkeys(range(20), " ".join(text)) | {20: " ".join(["new"] * 7 + text[100:180])}
    sent, windows = [], substring_dedup._windows

    def counted(*args):
        found = windows(*args)
        sent.append(found.count())
        return found

    monkeypatch.setattr(substring_dedup, "_windows", counted)
    found = substring_dedup.remove_repeated_passages(spark.createDataFrame(list(docs.items()), "doc_id long, text string"), 50).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == corpora.without_repeated_passages(docs, 50)
    assert 0 < sent[0] <= 251 + 38


@pytest.mark.parametrize("width", [200, 40])
def test_strings_that_occur_twice_go(spark, width):
    found = suffix_dedup.remove_repeated_strings(corpora.table(spark, DOCS), width).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found if r.doc_id is not None} == \
        corpora.without_repeated_strings(DOCS, width)


def test_a_passage_in_many_surroundings_fills_no_transform(spark, monkeypatch):
    """The texts are made up: all hold one passage, some with the same surroundings."""
    pick = random.Random(11)
    passage = "".join(pick.choices("abcdefgh", k=60))
    docs = {i: "".join(pick.choices("ijklmnop", k=90)) + passage + "".join(pick.choices("qrstuvwx", k=90)) for i in range(400)}
    docs |= {400 + i: docs[i][40:200] + "".join(pick.choices("yz", k=30)) for i in range(0, 100, 3)}
    docs |= {600 + i: docs[i] for i in range(5)}
    sizes, whole = spark.sparkContext.accumulator(0), suffix_dedup.repeated_windows

    def measured(texts, counts, width):
        sizes.add(int(sum(map(len, texts)) > 4096 + 2 * width))
        return whole(texts, counts, width)

    monkeypatch.setattr(suffix_dedup, "repeated_windows", measured)
    table = spark.createDataFrame(list(docs.items()), "doc_id long, text string")
    found = suffix_dedup.remove_repeated_strings(table, 80, batch_bytes=4096).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == corpora.without_repeated_strings(docs, 80)
    assert sizes.value == 0


def test_benchmark_windows_are_found(spark):
    long = DOCS[max(DOCS, key=lambda k: len(DOCS[k] or ""))].split(" ")
    items = [(1, " ".join(long[500:530])), (1, " ".join(long[500:530])), (2, " ".join(long[505:512]).upper()), (3, None),
             (4, " .,"), (None, " ".join(long[900:912])), (5, "never seen anywhere in these texts at all, so it cannot match")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    docs = corpora.table(spark, DOCS)
    found = {r.doc_id: (r.n_hit, set(r.item_ids)) for r in decontamination.find_contamination(docs, benchmark).collect()}
    assert found == corpora.contamination(DOCS, items) and found
    left = decontamination.drop_contaminated(docs, benchmark)
    assert left.columns == docs.columns and left.count() == len(DOCS) + 1 - len(found)
    assert decontamination.find_contamination(docs, benchmark.limit(0)).count() == 0


def test_benchmark_windows_with_greek_capitals_are_found(spark):
    """Made-up texts; a capital sigma is lower-cased by its surroundings."""
    item = "Ο.Τ.Σ. και Ο'Σ'Α ΛΟΓΟΣ.ΕΝΑΣ δύο τρεις"
    docs = {1: "πριν " + item + " μετά", 2: item.replace("Σ", "σ"), 3: "Ο.Τ.Σ. και άλλα"}
    found = decontamination.find_contamination(
        spark.createDataFrame(list(docs.items()), "doc_id long, text string"),
        spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {r.doc_id: (r.n_hit, set(r.item_ids)) for r in found} == corpora.contamination(docs, [(1, item)]) == {1: (11, {1})}


def test_near_duplicates_form_groups(spark):
    docs = corpora.table(spark, DOCS)
    expected = corpora.near_groups(DOCS)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(docs).collect()} == expected
    kept = [r.doc_id for r in near_dedup.drop_near_duplicates(docs).collect()]
    assert sorted(k for k in kept if k is not None) == sorted(k for k, (_, c) in expected.items() if k == c)


def test_long_chains_become_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(101, 100), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(41), 0), 100: 100, 101: 100}


def test_empty_tables_give_no_rows(spark):
    none = corpora.empty(spark)
    for found in (substring_dedup.remove_repeated_passages(none), suffix_dedup.remove_repeated_strings(none),
                  near_dedup.near_duplicates(none), decontamination.find_contamination(none, none.selectExpr("doc_id item_id", "text"))):
        assert found.collect() == []
