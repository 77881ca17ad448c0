"""Numbered rows that arrive in any order, handed on in the order of their numbers.

Each row has a whole number and numbers follow on without a gap. A row waits until every lower number has
arrived. What waits is kept beside the stream's outputs, so a restart or a replayed batch goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.operators.ids import highest_before
from stockflow.streaming import snapshots as sn


def _passed(spark: SparkSession, root: str, batch_id: int, first: int) -> int:
    """The highest number handed on before this batch."""
    start = spark.range(1).select(F.lit(first - 1).cast("bigint").alias("passed"))
    return sn.snapshot_before(spark, f"{root}/passed", batch_id, start).first()["passed"]


def _runs(rows: DataFrame, number: str, step: int) -> DataFrame:
    """(first, last, step) of the runs of neighbouring numbers in each partition of the range."""
    numbers = rows.select(F.col(number).alias("n")).distinct()
    count = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = numbers.repartitionByRange(count, "n").withColumn("_part", F.spark_partition_id())
    run = F.col("n") - F.row_number().over(Window.partitionBy("_part").orderBy("n"))
    return (placed.withColumn("_run", run).groupBy("_part", "_run").agg(F.min("n").alias("first"), F.max("n").alias("last"))
            .select("first", "last", F.lit(step).cast("bigint").alias("step")))


def _reached(waiting: DataFrame, passed: int) -> int:
    """The last number up to which all numbers after ``passed`` have arrived."""
    runs = waiting.select("first", "last").unionByName(waiting.sparkSession.createDataFrame([(passed, passed)], "first bigint, last bigint"))
    covered = highest_before(runs.withColumn("covered", F.col("last")), [], ["first", "last"], ["covered"]).checkpoint(eager=True)
    gap = covered.where(F.col("first") > F.col("covered") + 1).agg(F.min("covered")).first()[0]
    return runs.agg(F.max("last")).first()[0] if gap is None else gap


def next_in_order(batch: DataFrame, number: str, root: str, batch_id: int, first: int = 0,
                  complete: bool = False) -> DataFrame | None:
    """The waiting and new rows whose turn has come, or None if there are none.

    With ``complete``, no lower number will come any more, so all rows have their turn, gaps or not. A row whose
    number has been passed already is not handed on again; it is kept under ``root/late``.

    A batch writes its own rows once. What has arrived is known as runs of numbers and the batch that holds them,
    so rows behind a missing number are neither read nor written again until their turn comes.
    """
    spark = batch.sparkSession
    passed = _passed(spark, root, batch_id, first)
    sn.write_batch_output(batch.filter(F.col(number) <= passed), f"{root}/late", batch_id)
    sn.write_batch_output(batch.filter(F.col(number) > passed), f"{root}/arrived", batch_id)
    own = spark.read.schema(batch.schema).parquet(sn.batch_path(f"{root}/arrived", batch_id))
    before = sn.snapshot_before(spark, f"{root}/waiting", batch_id, spark.createDataFrame([], "first bigint, last bigint, step bigint"))
    sn.write_version(before.where(F.col("last") > passed).unionByName(_runs(own, number, batch_id)).coalesce(1),
                     f"{root}/waiting", batch_id)
    waiting = spark.read.parquet(sn.version_path(f"{root}/waiting", batch_id))
    upto = waiting.agg(F.max("last")).first()[0] if complete else _reached(waiting, passed)
    upto = passed if upto is None else upto
    sn.write_version(spark.range(1).select(F.lit(upto).cast("bigint").alias("passed")), f"{root}/passed", batch_id)
    if upto <= passed:
        return None
    steps = waiting.where(F.col("first") <= upto).select("step").distinct().collect()  # one row per waiting batch
    paths = [sn.batch_path(f"{root}/arrived", r["step"]) for r in steps]
    return spark.read.schema(batch.schema).parquet(*paths).filter((F.col(number) > passed) & (F.col(number) <= upto))


def stream_step(batch_id: int) -> int:
    """Steps of the stream's own batches are even, which leaves a number for closing after each."""
    return 2 * batch_id


def closing_step(spark: SparkSession, root: str) -> int | None:
    """The step after the newest batch, the same one if closing is repeated; None if nothing has arrived."""
    newest = sn.newest_version(spark, f"{root}/passed")
    return None if newest is None else newest | 1
