"""Dense, ordered ids without a single-partition window.

A global ``row_number()`` moves every row into one task. Instead the rows are range-sorted across
partitions, each row takes its position inside its partition, and each partition adds the row count
of all partitions before it. The per-partition counts are one row per partition, so they are
broadcast safely. The sorted, tagged rows are checkpointed to the shared checkpoint folder first,
so a lost executor cannot renumber them and both uses see the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockflow.functions.columns import id_suffix, padded_id
from stockflow.session import checkpoint_root


def number_rows(df: DataFrame, order_by: list[str | Column], out_col: str = "row_seq",
                start_after: int = 0) -> DataFrame:
    """Add ``out_col`` = 1.. in the order of ``order_by`` (which must be a total order), plus ``start_after``."""
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(*order_by)
    tagged = (ordered
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()
                          - F.shiftleft(F.spark_partition_id().cast("bigint"), 33)))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    out = tagged.join(F.broadcast(offsets), "_part")
    out = out.withColumn(out_col, (F.col("_base") + F.col("_pos") + F.lit(1 + int(start_after))).cast("bigint"))
    return out.drop("_part", "_pos", "_base")


def highest_suffix(existing: DataFrame | None, id_col: str, prefix: str) -> int:
    """Highest numeric suffix among existing ids (one scalar aggregate), 0 when there are none."""
    if existing is None:
        return 0
    value = existing.select(F.max(id_suffix(id_col, prefix)).alias("m")).first()["m"]
    return int(value or 0)


def assign_ids(df: DataFrame, id_col: str, prefix: str, width: int, order_by: list[str | Column],
               existing: DataFrame | None = None, existing_col: str | None = None) -> DataFrame:
    """Give new rows ids ``prefix`` + number, numbered after the highest id already in ``existing``.

    The width is a minimum: numbers wider than it are written in full rather than truncated.
    """
    start = highest_suffix(existing, existing_col or id_col, prefix)
    numbered = number_rows(df, order_by, "_id_seq", start)
    return numbered.withColumn(id_col, padded_id(prefix, F.col("_id_seq"), width)).drop("_id_seq")


def running_total(df: DataFrame, order_by: list[str | Column], value: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the sum of ``value`` over this row and every row before it in ``order_by``
    (a total order), across the whole table, without a single-partition window.

    Rows are range-sorted and checkpointed with their partition number; a window inside each
    partition gives the local running sum, and each partition adds the totals of the partitions
    before it (one row per partition, broadcast).
    """
    checkpoint_root(df.sparkSession)
    tagged = df.orderBy(*order_by).withColumn("_part", F.spark_partition_id()).checkpoint(eager=True)
    totals = tagged.groupBy("_part").agg(F.sum(value).alias("_t"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_base"))
    upto = Window.partitionBy("_part").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumn("_local", F.sum(value).over(upto))
    out = local.join(F.broadcast(offsets), "_part")
    return out.withColumn(out_col, F.col("_base") + F.col("_local")).drop("_part", "_local", "_base")


def _before(df: DataFrame, keys: list[str], order_by: list[str], values: list[str], gather: Callable, join: Callable,
            partitions: int | None) -> DataFrame:
    """Replace each of ``values`` by its aggregate over the earlier rows of the same key.

    ``order_by`` is a total order within a key. Rows are range-partitioned by key and order, so a key with
    very many rows is split. Only keys that began in an earlier partition need what came before there: at
    most one per partition, so these aggregates are broadcast safely.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    count = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(count, *keys, *order_by)
              .withColumn("_part", F.spark_partition_id()).checkpoint(eager=True))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = tagged.groupBy(*keys, "_part").agg(*[gather(v).alias(v) for v in values])
    began = (totals.select(*keys, "_part", F.count(F.lit(1)).over(earlier).alias("_parts"),
                           *[gather(v).over(earlier).alias("_" + v) for v in values])
             .where("_parts > 0").drop("_parts"))
    before = Window.partitionBy("_part", *keys).orderBy(*order_by).rowsBetween(Window.unboundedPreceding, -1)
    local = tagged.withColumns({v: gather(v).over(before) for v in values})
    out = local.join(F.broadcast(began), [*keys, "_part"], "left")
    return out.withColumns({v: join(F.col(v), F.col("_" + v)) for v in values}).drop("_part", *["_" + v for v in values])


def sums_before(df: DataFrame, keys: list[str], order_by: list[str], values: list[str],
                partitions: int | None = None) -> DataFrame:
    """Replace each of ``values`` by its sum over the earlier rows of the same key, 0 if there are none."""
    return _before(df, keys, order_by, values, F.sum, lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), partitions)


def highest_before(df: DataFrame, keys: list[str], order_by: list[str], values: list[str],
                   partitions: int | None = None) -> DataFrame:
    """Replace each of ``values`` by its maximum over the earlier rows of the same key, NULL if there are none."""
    return _before(df, keys, order_by, values, F.max, F.greatest, partitions)
