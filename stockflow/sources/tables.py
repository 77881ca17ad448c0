"""Readers and writers: stored Parquet tables and headered delimited files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from stockflow.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    """Location of a stored table: one Parquet file or folder per table under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan a stored table under its declared schema (filters and projections push into the scan)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def load_tables(spark: SparkSession, base_dir: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {name: read_table(spark, base_dir, name) for name in names}


def stream_table(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Read a stored table as a file stream: every Parquet file that lands under it is one input.

    A batch takes as many waiting files as one of the two limits allows, and always at least one.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    path = table_path(base_dir, name)
    if is_folder(spark, path):
        return reader.parquet(path)
    # A table stored as one file is streamed from its folder, filtered to that file name.
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a folder exists at ``path``, on whatever file system that names."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: list[str] | None = None) -> None:
    """Write a table snapshot as Parquet. Never write over a path the plan is still reading."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_delimited(spark: SparkSession, path: str, schema: StructType, redirect_bad_rows: bool = True,
                   corrupt_column: str = "_corrupt_record", sep: str = ",") -> DataFrame:
    """Read headered delimited text under a declared schema.

    With ``redirect_bad_rows`` a malformed row is kept with its raw text in ``corrupt_column``
    (so it can be logged); otherwise the first malformed row fails the job.
    """
    reader = spark.read.option("header", True).option("sep", sep).option("quote", "\u0000")
    if redirect_bad_rows:
        full = StructType(list(schema.fields) + [StructField(corrupt_column, StringType(), True)])
        reader = reader.schema(full).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", corrupt_column)
    else:
        reader = reader.schema(schema).option("mode", "FAILFAST")
    return reader.csv(path)


def write_delimited(df: DataFrame, path: str) -> None:
    """Overwrite a headered comma-separated file set (summaries, rejects, exceptions)."""
    df.write.mode("overwrite").option("header", True).csv(path)
