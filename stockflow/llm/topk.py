"""Exact top-k search by inner product: a Voronoi kNN join.

Vectors are grouped by their nearest pivot. Per group only its size and its radius around the pivot
are gathered; from these follow the least score that a group of queries is sure to reach k times,
and the highest score that each data group can offer it. Queries go only to the data groups that can
still matter, where blocks of bounded size are solved with matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockflow.llm.common import stored

PIVOTS = 32
BLOCK_ROWS = 2048


def integer_vectors(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """(vec_id, vec): each component x as floor(scale * x); rows that are null or hold a null, NaN or infinity go."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    usable = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return (embeddings.where(F.col("embedding").isNotNull() & usable & F.col("vec_id").isNotNull())
            .select("vec_id", F.transform(x, lambda v: F.floor(v * scale).cast("long")).alias("vec")))


def _matrix(flat: pa.Array, rows: int) -> np.ndarray:
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(rows, -1)


def _with_cells(vectors: DataFrame, pivots: np.ndarray) -> DataFrame:
    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = _matrix(batch.column("vec"), batch.num_rows)
                far = np.maximum((x * x).sum(1)[:, None] - 2 * x @ pivots.T + (pivots * pivots).sum(1), 0)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(far.argmin(1).astype(np.int32)), pa.array(np.sqrt(far.min(1)))],
                    [*batch.schema.names, "cell", "distance"])

    return vectors.mapInArrow(nearest, "vec_id long, vec array<long>, is_query boolean, cell int, distance double")


def needed_cells(pivots: np.ndarray, rows: dict[int, tuple[int, float]], queries: dict[int, float],
                 k: int) -> list[tuple[int, int]]:
    """(query cell, data cell) pairs that can hold one of the k best scores.

    ``rows``: count and radius of each data cell; ``queries``: radius of each query cell. For a query
    within a of pivot p and a row within b of pivot r, the product lies within |p|b + |r|a + ab of p.r.
    """
    norm, cells, pairs = np.sqrt((pivots * pivots).sum(1)), sorted(rows), []
    count, radius = np.array([rows[c][0] for c in cells]), np.array([rows[c][1] for c in cells])
    for q, own in queries.items():
        middle = pivots[cells] @ pivots[q]
        slack = norm[q] * radius + norm[cells] * own + own * radius
        slack = slack * (1 + 1e-9) + 1e-6 * (1 + np.abs(middle))
        order = np.argsort(slack - middle)
        reached = np.cumsum(count[order]) >= k + 1  # the query itself may be one of the rows
        least = (middle - slack)[order][reached.argmax()] if reached.any() else -np.inf
        pairs += [(q, cells[i]) for i in np.flatnonzero(middle + slack >= least)]
    return pairs


def _blocks(rows: DataFrame, cell: str, sizes: dict[int, int]) -> DataFrame:
    """Rows of a cell gathered into blocks of about BLOCK_ROWS, so that a large cell is many blocks."""
    parts = F.create_map(*(F.lit(v) for c, n in sizes.items() for v in (c, -(-n // BLOCK_ROWS))))
    block = F.pmod(F.xxhash64("vec_id"), F.element_at(parts, F.col(cell))).alias("_block")
    packed = rows.groupBy(cell, block).agg(F.array_sort(F.collect_list(F.struct("vec_id", "vec"))).alias("_rows"))
    return packed.select(cell, F.col("_rows.vec_id").alias("ids"), F.flatten("_rows.vec").alias("flat"))


def top_k(vectors: DataFrame, is_query, k: int = 5) -> DataFrame:
    """For each query its ``k`` highest inner products with other rows: query_id, rank, vec_id, score.

    ``vectors``: vec_id (unique) and vec, an array of integers; a shorter vector counts as followed
    by zeros. ``is_query`` is a condition on its rows. Ties go to the smaller vec_id; with fewer than
    ``k`` other rows all are returned. Scores are exact up to 2^53. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score long"
    width = vectors.agg(F.max(F.size("vec"))).first()[0]
    if not width:
        return spark.createDataFrame([], schema)
    padded = F.slice(F.concat("vec", F.array_repeat(F.lit(0).cast("long"), width)), 1, width).alias("vec")
    vectors = vectors.select("vec_id", padded, is_query.alias("is_query"))
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS).collect()
    pivots = np.unique(np.array([r["vec"] for r in chosen], float), axis=0)
    placed = stored(_with_cells(vectors, pivots))
    cells = placed.groupBy("cell").agg(
        F.count(F.lit(1)).alias("n"), F.max("distance").alias("radius"), F.count_if("is_query").alias("queries"),
        F.max(F.when(F.col("is_query"), F.col("distance"))).alias("query_radius")).collect()  # one row per pivot
    asking = {r["cell"]: r["query_radius"] for r in cells if r["queries"]}
    pairs = needed_cells(pivots, {r["cell"]: (r["n"], r["radius"]) for r in cells}, asking, k)
    if not pairs:
        return spark.createDataFrame([], schema)
    routes = spark.createDataFrame(pairs, "_from int, cell int")
    data = _blocks(placed, "cell", {r["cell"]: r["n"] for r in cells})
    queries = _blocks(placed.where("is_query").withColumnRenamed("cell", "_from"), "_from",
                      {r["cell"]: r["queries"] for r in cells if r["queries"]})
    sent = queries.join(F.broadcast(routes), "_from").select("cell", F.col("ids").alias("q_ids"), F.col("flat").alias("q_flat"))

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                ids, q_ids = (np.asarray(batch.column(c)[i].values) for c in ("ids", "q_ids"))
                x, q = (np.asarray(batch.column(c)[i].values).astype(float).reshape(-1, width) for c in ("flat", "q_flat"))
                scores = q @ x.T
                scores[q_ids[:, None] == ids] = -np.inf
                # ids rise within a block, so a stable sort leaves ties in their order
                order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                best = np.take_along_axis(scores, order, 1)
                line, column = np.nonzero(best > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q_ids[line]), pa.array(ids[order[line, column]]), pa.array(best[line, column].astype(np.int64))],
                    ["query_id", "vec_id", "score"])

    found = data.join(sent, "cell").select("ids", "flat", "q_ids", "q_flat").mapInArrow(
        solve, "query_id long, vec_id long, score long")
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
