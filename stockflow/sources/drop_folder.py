"""Supplier delivery files dropped in a folder, read as feed rows with their file name and line number.

Files are matched by a case-sensitive name glob (``Supplier_*.csv``), not recursively, and read as
plain lines. A line that does not hold exactly nine comma-separated fields is kept whole in
``raw_line`` with its fields null, never cut or padded to fit. A row's line number is worked out
without gathering a file in one task: every line carries the start offset of the file split it was
read from and a position inside its partition; the line counts of the splits (one row per split)
give each split the number of lines before it. Line 1 is the header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.sources.schemas import DELIVERY_FIELDS

DELIVERY_GLOB = "Supplier_*.csv"


def read_delivery_files(spark: SparkSession, folder: str, glob: str = DELIVERY_GLOB) -> DataFrame:
    """Every matching file in ``folder`` as feed rows: file_name, line_no, the nine text fields and raw_line."""
    raw = spark.read.option("pathGlobFilter", glob).text(folder).select("value", "_metadata")
    return number_lines(raw)


def stream_delivery_files(spark: SparkSession, folder: str, glob: str = DELIVERY_GLOB,
                          max_files_per_trigger: int = 1) -> DataFrame:
    """Matching files as they land, one file per micro-batch by default; number lines with ``number_lines``."""
    reader = spark.readStream.option("pathGlobFilter", glob).option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(folder).select("value", "_metadata")


def split_lines(lines: DataFrame) -> DataFrame:
    """The data lines of delivery files, split into their nine fields.

    ``lines`` has file_name, line_no and line. A line with exactly nine fields is ``ok`` and its fields
    are as written; any other is ``malformed`` with null fields. ``raw_line`` is the line without an
    ending carriage return.
    """
    raw = F.regexp_replace("line", "\r$", "")
    split = (lines.filter(F.col("line_no") > 1)
             .select("file_name", F.col("line_no").cast("int").alias("line_no"), raw.alias("raw_line"))
             .withColumn("_fields", F.split("raw_line", ",", -1)))
    ok = F.size("_fields") == len(DELIVERY_FIELDS)
    return split.select("file_name", "line_no", F.when(ok, "ok").otherwise("malformed").alias("status"),
                        F.size("_fields").alias("field_count"),
                        *[F.when(ok, F.col("_fields")[i]).alias(f) for i, f in enumerate(DELIVERY_FIELDS)], "raw_line")


def number_lines(raw: DataFrame) -> DataFrame:
    """Feed rows from raw file lines that still carry their ``_metadata`` column.

    Empty fields are null; ``raw_line`` holds the text of malformed lines and is null for the others.
    """
    tagged = raw.select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), F.col("value").alias("line"))
    splits = tagged.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("_path", "_block", "_first",
                           F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    line_no = F.col("_before") + (F.col("_row") - F.col("_first")) + F.lit(1)
    numbered = tagged.join(splits, ["_path", "_block"]).select("file_name", line_no.alias("line_no"), "line")
    return split_lines(numbered).select(
        "file_name", "line_no", *[F.when(F.col(f) != "", F.col(f)).alias(f) for f in DELIVERY_FIELDS],
        F.when(F.col("status") == "malformed", F.col("raw_line")).alias("raw_line"))
