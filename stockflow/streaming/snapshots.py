"""Per-batch outputs, small versioned tables and tables kept as changes, for ``foreachBatch`` sinks.

Every batch writes to folders named by its id. A batch that is replayed after a failure (same id) reads
what the batches before it left and overwrites its own folders, so a replay never applies anything twice.

A large table is kept as change rows: each batch writes the rows it changed, the newest of a key counts,
and now and then a batch writes them all as one full version. So what a batch writes follows the batch,
not the table, and what it reads stays a full version and a few batches of changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

VERSION_WIDTH = 20
#: Batches of changes after which the next full version is written.
COMPACT_AFTER = 20
#: So many folders of batches become one.
RUN = 16


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether a write to ``path`` finished."""
    marker, fs = _fs(spark, f"{path}/_SUCCESS")
    return fs.exists(marker)


def version_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/v={batch_id:0{VERSION_WIDTH}d}"


def newest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """The last batch (before a given one) with a complete version under ``root``.

    One folder listing; versions are tried from the newest down, so normally only one is looked into.
    """
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    found = sorted((int(name[2:]) for name in names if name.startswith("v=")), reverse=True)
    return next((v for v in found if (before is None or v < before) and is_complete(spark, version_path(root, v))), None)


def snapshot_before(spark: SparkSession, root: str, batch_id: int | None, initial: DataFrame) -> DataFrame:
    """The table as the newest committed batch before ``batch_id`` left it, else ``initial``."""
    version = newest_version(spark, root, batch_id)
    return initial if version is None else spark.read.schema(initial.schema).parquet(version_path(root, version))


def write_version(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, batch_id))


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one batch's rows. Its key is not named batch_id, as log rows have a column of that name."""
    return f"{root.rstrip('/')}/batch={batch_id}"


def write_batch_output(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows to its own folder, replacing that folder on a replay."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batch_outputs(spark: SparkSession, root: str, schema) -> DataFrame:
    """Every batch's rows written under ``root`` (empty when no batch has written yet)."""
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(root).select(*schema.fieldNames())


def runs_before(root: str, batch_id: int) -> list[str]:
    """Folders that together hold the batches 0 to ``batch_id`` - 1: at most RUN for each power of it."""
    paths, start = [], 0
    while start < batch_id:
        size = 1
        while start % (size * RUN) == 0 and start + size * RUN <= batch_id:
            size *= RUN
        paths.append(f"{root}/run={size}/batch={start}")
        start += size
    return paths


def _read_runs(spark: SparkSession, root: str, paths: list[str], schema: StructType) -> DataFrame:
    return spark.read.option("basePath", root).schema(schema).parquet(*paths).select(*schema.fieldNames())


def read_runs(spark: SparkSession, root: str, batch_id: int, schema: StructType) -> DataFrame:
    """The rows that ``write_run`` wrote for the batches before ``batch_id``."""
    paths = runs_before(root, batch_id)
    return _read_runs(spark, root, paths, schema) if paths else spark.createDataFrame([], schema)


def write_run(df: DataFrame, root: str, batch_id: int, merge: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Write one batch's rows, and whenever RUN folders of one size are full, write them again as one, merged.

    Batch ids follow on from 0. A row is written again only when its folder's size grows RUN times.
    """
    size, spark = 1, df.sparkSession
    while True:
        df.write.mode("overwrite").parquet(f"{root}/run={size}/batch={batch_id + 1 - size}")
        size *= RUN
        if (batch_id + 1) % size:
            return
        parts = [f"{root}/run={size // RUN}/batch={start}" for start in range(batch_id + 1 - size, batch_id + 1, size // RUN)]
        df = merge(_read_runs(spark, root, parts, df.schema))


def next_batch(spark: SparkSession, root: str) -> int:
    """The number of batches that ``write_run`` has finished under ``root``."""
    hpath, fs = _fs(spark, f"{root}/run=1")
    names = [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []
    found = sorted((int(name[6:]) for name in names if name.startswith("batch=")), reverse=True)
    return next((i + 1 for i in found if is_complete(spark, f"{root}/run=1/batch={i}")), 0)


def batches_between(spark: SparkSession, root: str, after: int | None, before: int | None) -> list[str]:
    """Folders of the complete batches with ids above ``after`` and below ``before`` (None: no limit), in order."""
    hpath, fs = _fs(spark, root)
    if not fs.exists(hpath):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(hpath)]
    ids = sorted(int(name[6:]) for name in names if name.startswith("batch="))
    wanted = [i for i in ids if (after is None or i > after) and (before is None or i < before)]
    return [path for i in wanted if is_complete(spark, path := batch_path(root, i))]


def with_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``table`` with the newest of its change rows (by ``_step``) in place of each changed key; deleted ones go."""
    rest = [c for c in changes.columns if c not in (key, "_step")]
    newest = changes.groupBy(key).agg(F.max_by(F.struct(*rest), "_step").alias("_row"))
    kept = newest.where("NOT _row._deleted").select(key, "_row.*").select(*table.columns)
    return table.join(newest.select(key), key, "left_anti").select(*table.columns).unionByName(kept)


def table_before(spark: SparkSession, root: str, step: int | None, initial: DataFrame, key: str) -> DataFrame:
    """The table as the batches before ``step`` (None: all) left it, one row per ``key``."""
    version = newest_version(spark, f"{root}/full", step)
    table = initial if version is None else spark.read.schema(initial.schema).parquet(version_path(f"{root}/full", version))
    paths = batches_between(spark, f"{root}/changes", version, step)
    return with_changes(table, spark.read.parquet(*paths), key) if paths else table


def write_changes(spark: SparkSession, changed: DataFrame, root: str, step: int, initial: DataFrame, key: str) -> None:
    """Write one batch's change rows (the table's columns and ``_deleted``), and a full version if it is due."""
    write_batch_output(changed.withColumn("_step", F.lit(step).cast("bigint")), f"{root}/changes", step)
    since = batches_between(spark, f"{root}/changes", newest_version(spark, f"{root}/full", step), step + 1)
    if len(since) >= COMPACT_AFTER:
        write_version(table_before(spark, root, step + 1, initial, key), f"{root}/full", step)
