"""Corpus preparation: from raw documents to encoded training text, in stages that each write their result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import decontamination, language_id, near_dedup, sentencepiece_codec, substring_dedup
from stockflow.llm.common import free_names
from stockflow.session import scratch_folder
from stockflow.sources.tables import table_path


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose text is in a language that the corpus labels; texts far from all of them go."""
    return language_id.drop_unidentified(docs, language_id.fit_languages(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has too."""
    return _counted(substring_dedup.drop_repeated_passages(docs))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of the benchmark items."""
    return decontamination.drop_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with the SentencePiece ids of their text in piece_ids, and in same_text whether these give the text back."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as source:
        model = source.read()
    (text,) = free_names(docs, "decoded")
    decoded = sentencepiece_codec.encode_and_decode(docs, model, text=text)
    return decoded.withColumn("same_text", F.col(text).eqNullSafe(F.col("text"))).drop(text)


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("language ID", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table; each result is written as Parquet to the shared checkpoint folder and reread."""
    folder = scratch_folder(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
