"""Encoders, sharding, search, language ID and URL verdicts on small made-up rows."""

from __future__ import annotations

import itertools
import os
import random
import zlib

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2
from tests.llm import corpora
from tokenizers import Tokenizer

from stockflow.llm import host_reputation, language_id, sentencepiece_codec, sharding, text_hash, token_files, topk

DOCS = corpora.texts() | {900: "  led by spaces, 3 tabs\t\t\tand\r\n\r\nlines  ", 901: "漢字 🙂   naïve don't", 902: " x", 903: "a\n\n\nb c\n"}
#: Made-up texts that hold the tokenizer's own end mark.
MARKED = {910: "a <|endoftext|> b", 911: "a<|endoftext|>\n<|endoftext|><|endoftext|>b c", 912: "<|endoftext|>", 913: "x  <|endoftext|>  y <|endoftext|",
          914: "x\ty\n\n<|endoftext|>"}


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def test_pieces_equal_the_library_and_come_back(spark, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    with open(path, "rb") as source:
        model = source.read()
    coded = sentencepiece_codec.encode_texts(corpora.table(spark, DOCS), model)
    found = {r.doc_id: (r.piece_ids, r.decoded) for r in sentencepiece_codec.decode_pieces(coded, model).collect()}
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for k, text in DOCS.items():
        assert found[k] == (None if text is None else library.encode(text), text)


def test_workers_keep_nothing_of_encoded_texts(spark, tokenizers):
    with open(f"{tokenizers}/piece_bpe_32k.model", "rb") as source:
        model = source.read()

    def remembered(batches):
        pieces = sentencepiece_codec._pieces(model)
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [len(pieces._steps) + len(pieces._apart)] * batch.num_rows})

    sentencepiece_codec.encode_texts(corpora.table(spark, DOCS), model).write.format("noop").mode("overwrite").save()
    assert {r.n for r in corpora.table(spark, DOCS).mapInArrow(remembered, "n long").collect()} == {0}


def test_best_paths_equal_the_library_on_ties():
    # A unigram model written out for the test; its whole scores make many paths equally good.
    model = sentencepiece_model_pb2.ModelProto()
    model.trainer_spec.model_type, model.trainer_spec.byte_fallback = 1, True
    model.normalizer_spec.add_dummy_prefix, model.normalizer_spec.remove_extra_whitespaces = True, False
    model.pieces.add(piece="<unk>", score=0, type=2)
    for byte in range(256):
        model.pieces.add(piece=f"<0x{byte:02X}>", score=0, type=6)
    scores = {"▁": -2, "a": -1, "b": -2, "▁a": -3, "ab": -3, "ba": -3, "aa": -2, "aab": -4, "bab": -5, "▁ab": -5, "abab": -6}
    for piece, score in scores.items():
        model.pieces.add(piece=piece, score=score, type=1)
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    words = sorted("▁" + "".join(letters) for n in range(8) for letters in itertools.product("abc"[:2 + (n < 6)], repeat=n))
    found = sentencepiece_codec.PieceModel(model.SerializeToString()).encode_words(words)
    assert {w: list(ids) for w, ids in zip(words, found) if w != "▁"} == {w: library.encode(w[1:]) for w in words if w != "▁"}


def test_the_corpus_says_which_texts_come_back_from_their_pieces(spark):
    """Made-up texts; the second holds the mark that stands for a space."""
    docs = spark.createDataFrame([(1, "plain  text "), (2, "a▁b"), (3, None)], "doc_id long, text string")
    found = corpus_pipeline.encode_pieces(spark, docs, "").collect()
    assert {r.doc_id: r.same_text for r in found} == {1: True, 2: False, 3: True}


def test_token_files_hold_the_tokenizers_ids(spark, tokenizers, scratch):
    path = f"{tokenizers}/byte_bpe_50k.json"
    docs = DOCS | MARKED
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # several files from a small table
    try:
        with open(path) as source:
            files = token_files.write_token_files(corpora.table(spark, docs).where("doc_id is not null"),
                                                  f"file:{scratch}/ids", source.read(), end_id=2)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert files.count() > 1
    expected, start, plain = {}, 0, Tokenizer.from_file(path)
    for k in sorted(docs):
        ids = [*plain.encode(docs[k] or "", add_special_tokens=False).ids, 2]
        expected[k] = (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    found = token_files.read_token_files(files, f"file:{scratch}/ids").collect()
    assert {r.doc_id: (r.start, r.n_tokens, r.ids_crc32) for r in found} == expected


def test_texts_with_odd_white_space_are_cut_into_words(tokenizers):
    """Made-up texts; ids equal the tokenizer's, and a tab or double space does not make the whole text one word."""
    with open(f"{tokenizers}/byte_bpe_50k.json") as source:
        written = source.read()
    pick, plain = random.Random(4), Tokenizer.from_str(written)
    parts = [" ", " ", "\n", "\t", "\u3000", "\xa0", "\x1c", "\x7f", "a", "bc", "'s", "é", "漢", "か", "“", "9", "!", "🙂", "<|endoftext|>"]
    texts = ["".join(pick.choices(parts[:-1] if i % 9 else parts, k=pick.randint(0, 12))) for i in range(3000)]
    encoder, column = token_files.TextEncoder(written), pa.array([*texts, None])
    ids, counts = encoder.texts(column, *text_hash.utf8_column(column))
    found = [x.tolist() for x in np.split(ids, np.cumsum(counts)[:-1])]
    assert found == [plain.encode(t, add_special_tokens=False).ids for t in [*texts, ""]]
    data, offsets = text_hash.utf8_column(pa.array(["a\tb c  d e", "f g"]))
    assert token_files.word_starts(data, offsets, np.array([False, False])).tolist() == [0, 3, 8, 10, 11]


@pytest.mark.parametrize("size,top", [(0, 5), (1, 1), (64, 3), (1000, 7), (777, 70_000)])
def test_wavelet_matrix_answers_like_a_list(size, top):
    ids = np.random.default_rng(size).integers(0, top, size)
    matrix = token_files.WaveletMatrix.build(ids)
    assert matrix.tokens().tolist() == ids.tolist()
    assert matrix.access(np.arange(size)).tolist() == ids.tolist()
    for token in {*ids[:5].tolist(), top + 1}:
        places = np.flatnonzero(ids == token)
        assert [matrix.rank(token, e) for e in (0, size // 2, size)] == [int((places < e).sum()) for e in (0, size // 2, size)]
        assert [matrix.select(token, n) for n in range(len(places) + 1)] == [*places.tolist(), -1]


def test_shards_are_even_and_keep_copies_together(spark):
    found = sharding.assign_shards(corpora.table(spark, DOCS).where("length(text) < 9000 or text is null"), 4).collect()
    loads, homes = dict.fromkeys(range(4), 0), {}
    for r in found:
        loads[r.shard] += r["size"]
        text = (DOCS[8] if r.doc_id is None else DOCS[r.doc_id]) or ""
        assert (r["size"], r.text_crc32) == (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert homes.setdefault(text, r.shard) == r.shard
    assert max(loads.values()) - min(loads.values()) < 0.02 * sum(loads.values())
    for shard in range(4):
        slots = sorted(r.slot for r in found if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sharding.assign_shards(corpora.empty(spark)).collect() == []


def test_top_k_equals_a_full_search(spark):
    pick = random.Random(3)
    rows = {i: [pick.choice([0.0, 0.5, -0.25, 1.0]) for _ in range(pick.choice([3, 4]))] for i in range(300)}
    rows |= {i: [1.0, 1.0, 1.0, 1.0] for i in range(300, 420)}  # ties in one hot place
    odd = [(500, None), (501, [1.0, None]), (502, [float("nan")]), (503, [float("inf")]), (None, [1.0])]
    table = spark.createDataFrame([*rows.items(), *odd], "vec_id long, embedding array<double>")
    found = topk.top_k(topk.integer_vectors(table), F.col("vec_id") % 20 == 0, 5).collect()
    whole = {i: [int(256 * x) for x in v] + [0] * (4 - len(v)) for i, v in rows.items()}
    expected = {(q, n + 1): (i, -s) for q in whole if q % 20 == 0 for n, (s, i) in enumerate(sorted(
        (-sum(a * b for a, b in zip(whole[q], v, strict=True)), i) for i, v in whole.items() if i != q)[:5])}
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found} == expected
    few = topk.integer_vectors(table.where("vec_id < 3"))
    assert topk.top_k(few, F.col("vec_id") == 0, 5).count() == 2
    assert topk.top_k(few.limit(0), F.col("vec_id") == 0, 5).count() == 0


def test_languages_are_told_apart_on_held_out_texts(spark):
    pick = random.Random(5)
    parts = {"aa": ["tho", "ing", "wh", "er", "and"], "bb": ["sch", "ung", "ein", "ü", "keit"], "cc": ["ción", "ll", "que", "ñ", "os"]}
    rows = [(i, " ".join("".join(pick.choices(parts[lang], k=3)) for _ in range(30)), lang)
            for i, lang in enumerate(list(parts) * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id % 3 <> doc_id % 2"), per_language=20)
    found = language_id.identify_languages(docs, model).collect()
    assert all(r.lang_pred == r.lang and not r.rejected and 0 <= r.score <= 1 for r in found)
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "12 %%% !", "x"), (4, "漢字仮名交文", "x"), (5, rows[0][1], "x")],
                                "doc_id long, text string, score string")
    found = {r.doc_id: (r.lang_pred, r.rejected) for r in language_id.identify_languages(odd, model).collect()}
    assert [found[i] for i in (1, 2, 3)] == [("und", True)] * 3 and found[4][1] and found[5] == ("aa", False)
    assert [tuple(r) for r in language_id.drop_unidentified(odd, model).collect()] == [(5, rows[0][1], "x")]
    nothing = language_id.fit_languages(docs.limit(0))
    assert {r.lang_pred for r in language_id.identify_languages(odd, nothing).collect()} == {"und"}


def test_texts_in_a_language_without_labels_are_rejected(spark):
    """Made-up languages that share some of their syllables."""
    pick = random.Random(6)
    parts = {"aa": ["tho", "ing", "wh", "er", "and"], "bb": ["sch", "ung", "ein", "er", "keit"], "cc": ["ción", "ll", "que", "er", "os"]}
    rows = [(i, " ".join("".join(pick.choices(parts[lang], k=3)) for _ in range(pick.choice([5, 40, 200]))), lang)
            for i, lang in enumerate(list(parts) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    for unknown in parts:
        model = language_id.fit_languages(docs.where(F.col("lang") != unknown).where("doc_id < 120"))
        left = language_id.drop_unidentified(docs.where("doc_id >= 120"), model).groupBy("lang").count().collect()
        assert {r.lang: r["count"] for r in left} == {lang: 20 for lang in parts if lang != unknown}


def test_urls_follow_rules_then_reputation(spark):
    """Hosts and labels are made up for the test."""
    urls = ["http://good.example.org/a", "https://BAD.example.org/x?y", "http://new.example.org", None, "no scheme/bad",
            "http://sub.bad.example.org/free/1#t", "http://bad.example.org/freedom"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame(
        [("bad.example.org", 1)] * 60 + [("good.example.org", 0)] * 200 + [(None, 1), ("x.org", None)], "host string, bad int")
    rules = [host_reputation.Rule("org/", "allow"), host_reputation.Rule("bad.example.org/free", "block")]
    plain = {r.page_id: r for r in host_reputation.judge_urls(pages, outcomes, []).collect()}
    assert [plain[i].verdict for i in range(7)] == ["allow", "block", "allow", "allow", "allow", "allow", "block"]
    assert (plain[1].host, plain[1].path, plain[3].host, plain[4].path) == ("bad.example.org", "/x", "", "")
    ruled = {r.page_id: (r.rule, r.verdict) for r in host_reputation.judge_urls(pages, outcomes, rules).collect()}
    assert ruled[1] == ("org/", "allow") and ruled[2] == (None, "allow") and ruled[5] == ("bad.example.org/free", "block")
    assert host_reputation.judge_urls(pages, outcomes.limit(0), []).where("verdict = 'allow'").count() == 7


def test_domains_under_long_suffixes_are_judged_apart(spark):
    """Hosts and labels are made up for the test."""
    pages = spark.createDataFrame([(1, "http://new.bad.co.uk/"), (2, "http://new.good.co.uk/")], "page_id long, url string")
    outcomes = spark.createDataFrame([("www.bad.co.uk", 1)] * 60 + [("www.good.co.uk", 0)] * 200, "host string, bad int")
    found = {r.page_id: r.verdict for r in host_reputation.judge_urls(pages, outcomes, []).collect()}
    assert found == {1: "block", 2: "allow"}
