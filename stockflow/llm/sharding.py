"""Sharding by vector bin packing: bytes, tokens and rows are balanced together.

Equal texts form a group and stay in one shard. Placing every group one by one would pass all of
them through one process, so only groups that hold more than 1/4096 of some total are placed alone
(there are at most 3 * 4096); the rest are hashed into 4096 bundles of graded size. That bounded
list is packed: largest first, each item goes where the dot product of its size vector with the
shard's remaining capacity is highest.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUNDLES = 4096
SLICES = 4096
DIMENSIONS = ("size", "tokens", "rows")


def text_sizes(docs: DataFrame) -> DataFrame:
    """``docs`` with the group key and the size vector of each text.

    size: UTF-8 bytes plus 1, so that empty rows weigh something; tokens: pieces between spaces.
    A null text counts as an empty one and shares its group.
    """
    text = F.coalesce("text", F.lit(""))
    return docs.select(
        "doc_id", F.unhex(F.md5(text)).alias("_group"), F.crc32(text).alias("text_crc32"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit(""))) + 1).cast("long").alias("tokens"))


def _bundle(group):
    """Bundle of a group; the square root makes low numbers rare, so small bundles can fill last gaps."""
    part = (F.xxhash64(group).bitwiseAND((1 << 52) - 1)) / F.lit(float(1 << 52))
    return F.least(F.floor(F.sqrt(part) * BUNDLES), F.lit(BUNDLES - 1)).cast("int")


def pack(vectors: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each size vector.

    Items go in falling order of the first dimension, which is what must come out even. Capacity
    left is measured in shares of the mean load. The smaller half of the items, which hold little,
    level the first dimension alone.
    """
    if not len(vectors):
        return np.empty(0, int)
    shares = vectors / np.maximum(vectors.sum(0), 1) * shards
    left = np.ones((shards, vectors.shape[1]))
    placed = np.empty(len(vectors), int)
    for n, i in enumerate(np.argsort(-shares[:, 0], kind="stable")):
        weights = np.array([1.0] + [0.1 if 2 * n < len(vectors) else 0.0] * (vectors.shape[1] - 1))
        placed[i] = np.argmax(left @ (shares[i] * weights))
        left[placed[i]] -= shares[i]
    return placed


def assign_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Columns doc_id, text_crc32, size, tokens, shard (from 0) and slot (from 0 in each shard, no gaps).

    Needs doc_id and text; other columns are ignored. Rows with a null doc_id are placed too, in
    slots of their own. An empty table gives no rows. The result does not depend on partitioning.
    """
    spark = docs.sparkSession
    sized = text_sizes(docs)
    groups = sized.groupBy("_group").agg(F.sum("size").alias("size"), F.sum("tokens").alias("tokens"),
                                         F.count(F.lit(1)).alias("rows"))
    total = groups.agg(*(F.coalesce(F.sum(d), F.lit(0)).alias(d) for d in DIMENSIONS)).first()
    heavy = F.lit(False)
    for d in DIMENSIONS:
        heavy = heavy | (F.col(d) * BUNDLES > F.lit(total[d]))
    items = (groups.withColumn("_alone", F.when(heavy, F.col("_group")))
             .groupBy("_alone", F.when(F.col("_alone").isNull(), _bundle(F.col("_group"))).alias("_bundle"))
             .agg(*(F.sum(d).alias(d) for d in DIMENSIONS))
             .orderBy("_alone", "_bundle").collect())  # at most 4 * BUNDLES rows
    shard = pack(np.array([[r[d] for d in DIMENSIONS] for r in items], float).reshape(-1, len(DIMENSIONS)), shards)
    alone = spark.createDataFrame([(r["_alone"], int(s)) for r, s in zip(items, shard) if r["_alone"] is not None],
                                  "_group binary, _own int")
    bundles = spark.createDataFrame([(r["_bundle"], int(s)) for r, s in zip(items, shard) if r["_alone"] is None],
                                    "_bundle int, _shared int")
    placed = (sized.withColumn("_bundle", _bundle(F.col("_group")))
              .join(F.broadcast(alone), "_group", "left").join(F.broadcast(bundles), "_bundle", "left")
              .withColumn("shard", F.coalesce("_own", "_shared"))
              .select("doc_id", "text_crc32", "size", "tokens", "shard"))
    return _number_slots(placed)


def _number_slots(placed: DataFrame) -> DataFrame:
    """Dense places in each shard: rows are numbered in slices by hash, and each slice starts after those before it."""
    sliced = placed.withColumn("_slice", F.pmod(F.xxhash64("doc_id"), F.lit(SLICES)).cast("int"))
    counts = sliced.groupBy("shard", "_slice").agg(F.count(F.lit(1)).alias("_n"))  # at most shards * SLICES rows
    before = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "_slice", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    inside = Window.partitionBy("shard", "_slice").orderBy("doc_id", "text_crc32", "size")
    return (sliced.withColumn("_at", F.row_number().over(inside) - 1)
            .join(F.broadcast(starts), ["shard", "_slice"])
            .select("doc_id", "text_crc32", "size", "tokens", "shard",
                    (F.col("_start") + F.col("_at")).cast("long").alias("slot")))
