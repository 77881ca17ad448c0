"""Named jobs over a folder of tables: each applies one operator to a whole table and digests its result."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.llm import (
    decontamination,
    host_reputation,
    language_id,
    mixing,
    near_dedup,
    sentencepiece_codec,
    sharding,
    substring_dedup,
    suffix_dedup,
    token_files,
    topk,
    vector_codes,
)
from stockflow.llm.common import broadcast_if_small, stored
from stockflow.sources.tables import table_path

URL_RULES = [
    host_reputation.Rule("com/", "allow"),
    host_reputation.Rule("example.com/en/", "block"),
    host_reputation.Rule("www.example.com/en/", "allow"),
    host_reputation.Rule("net/es/", "block"),
    host_reputation.Rule("net/fr/", "block"),
]


def _read(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def _tokenizer_file(name: str, folder: str | None = None) -> bytes:
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as source:
        return source.read()


def shard_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes; copies of a text share a shard."""
    placed = sharding.assign_shards(_read(spark, base_dir, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def sentencepiece_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every text encoded and decoded again: its number of pieces, a checksum of their ids, and whether it came back."""
    model = _tokenizer_file("piece_bpe_32k.model")
    coded = sentencepiece_codec.encode_texts(_read(spark, base_dir, "documents").select("doc_id", "text"), model)
    decoded = sentencepiece_codec.decode_pieces(coded, model)
    return decoded.select("doc_id", F.size("piece_ids").cast("long").alias("n_pieces"),
                          F.xxhash64("piece_ids").alias("ids_hash"), F.crc32("decoded").alias("decoded_crc32"),
                          F.col("decoded").eqNullSafe(F.col("text")).alias("same_text"))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five rows most like every fiftieth vector, by integer inner product."""
    vectors = topk.integer_vectors(_read(spark, base_dir, "embeddings"))
    return topk.top_k(vectors, F.col("vec_id") % 50 == 0, 5)


def repeated_strings(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur more than once."""
    found = suffix_dedup.remove_repeated_strings(_read(spark, base_dir, "documents"), 200)
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 50-word passages that an earlier document has too."""
    found = substring_dedup.remove_repeated_passages(_read(spark, base_dir, "documents").select("doc_id", "text"), 50)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest is held out."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language_id.fit_languages(docs.where(~held_out))
    found = language_id.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def token_id_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of all documents, written to binary files and read back: each document's place and checksum."""
    folder = token_files.token_file_folder(spark)
    files = token_files.write_token_files(_read(spark, base_dir, "documents"), folder,
                                          _tokenizer_file("byte_bpe_50k.json").decode(), end_id=2)
    return token_files.read_token_files(files, folder)


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether to allow or block every page, by stated rules and the reputation of its host."""
    pages = _read(spark, base_dir, "pages").select("page_id", "url")
    outcomes = host_reputation.page_outcomes(pages, _read(spark, base_dir, "labels"))
    found = host_reputation.judge_urls(pages, outcomes, URL_RULES)
    return found.select("page_id", "host", "path", "rule", "verdict", "bad_share", "bound")


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents hold ten-word windows of benchmark items, how many words they cover, and of which items."""
    docs = _read(spark, base_dir, "documents").select("doc_id", "text")
    found = decontamination.find_contamination(docs, _read(spark, base_dir, "benchmark"))
    items = F.array_sort(F.transform(F.coalesce("item_ids", F.array()), lambda i: i.cast("string")))
    hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (docs.select("doc_id", decontamination.word_count(F.col("text")).alias("n_words")).join(found, "doc_id", "left")
            .select("doc_id", "n_words", hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
                    F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (hit > 0).alias("contaminated")))


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document and whether it is the one to keep."""
    found = near_dedup.near_duplicates(_read(spark, base_dir, "documents"))
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def compressed_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every embedding as 16 code bytes, its error and that of all rows with its label, and a digest of the codebooks."""
    coded, codebooks = vector_codes.compress_vectors(_read(spark, base_dir, "embeddings"))
    coded = stored(coded)
    labels = stored(coded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel())).encode()).hexdigest()
    return (coded.join(broadcast_if_small(labels, 32), F.col("label").eqNullSafe(F.col("_label")), "left")
            .select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))


def mixed_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document a mix takes in which sources weigh 1, 2 and 3 in turn, up to three times their size."""
    sized = mixing.sized_documents(_read(spark, base_dir, "documents"))
    sizes = mixing.source_sizes(sized)
    targets = mixing.target_sizes(sizes, {s: i % 3 + 1 for i, s in enumerate(sizes)}, most=3)
    packed = stored(mixing.packed_documents(sized, sizes))
    taken = (mixing.mix_sources(packed, sizes, targets, block_words=256)
             .groupBy("source", "at").agg(F.sum("n_words").alias("taken")))
    facts = spark.createDataFrame([(s, n, targets[s]) for s, n in sizes.items()], "_source string, source_size long, target double")
    own = packed.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("_source")))
    taken = taken.select(F.col("source").alias("_from"), F.col("at").alias("_at"), "taken")
    same = F.col("source").eqNullSafe(F.col("_from")) & (F.col("at") == F.col("_at")) & (F.col("size") > 0)
    return own.join(taken, same, "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0).cast("long")).alias("taken"))
