"""Stages of the corpus pipeline on a table that has every column name the operators use themselves."""

from __future__ import annotations

import os

import corpus_pipeline
import pytest
from tests.llm import corpora

from stockflow.llm import sentencepiece_codec

NAMES = ["lang", "source", "_lang", "_score", "_rejected", "_lower", "_kept", "_words", "_removed", "_runs", "_decoded",
         "places", "component", "first_id", "words", "found", "same", "piece_id"]


@pytest.mark.parametrize("number", range(5))
def test_other_columns_come_back(spark, scratch, number):
    docs = {k: t for k, t in corpora.texts(5).items() if k % 3 == 0 or t is None}
    rows = [(k, t, *(["en"] + [f"{name} of {k}" for name in NAMES[1:]])) for k, t in docs.items()]
    table = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", *(f"{n} string" for n in NAMES)]))
    spark.createDataFrame([("i", docs[min(docs)])], "item_id string, text string").write.parquet(f"{scratch}/benchmark.parquet")
    found = corpus_pipeline.STAGES[number][1](spark, table, scratch)
    assert found.columns[:len(table.columns)] == table.columns
    kept = found.select("doc_id", *NAMES).collect()
    assert kept and {tuple(r) for r in kept} <= {(r[0], *r[2:]) for r in rows}


def test_encoding_and_decoding_share_a_worker(spark, scratch):
    docs = corpora.table(spark, corpora.texts(5))
    found = corpus_pipeline.encode_pieces(spark, docs, scratch)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as source:
        model = source.read()
    apart = sentencepiece_codec.decode_pieces(sentencepiece_codec.encode_texts(docs, model), model)
    together = sentencepiece_codec.encode_and_decode(docs, model)
    assert together.columns == apart.columns and sorted(map(repr, together.collect())) == sorted(map(repr, apart.collect()))
