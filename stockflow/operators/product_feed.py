"""Product feed: clean, validate and summarise good products per category and creation date.

Cleaning and validation are one projection over the feed; the summary is one aggregate with
map-side partial aggregation. Text that is empty or only spaces reads as missing, like NULL;
text that is present but does not parse is unreadable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import is_blank
from stockflow.sources.schemas import PRODUCT_FEED_FIELDS

DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"

# Validation failures: code and description, in the order they are tried (0 is the fallback).
ERRORS = [
    (1, "Missing Product ID"),
    (2, "Negative Unit Cost"),
    (3, "Invalid or Missing Weight"),
    (4, "Invalid Automotive Grade"),
    (0, "Unknown Error"),
]


def _decimal(c: Column, sql_type: str) -> Column:
    text = F.trim(c)
    return F.when(text.rlike(DECIMAL_TEXT), text.try_cast(sql_type))


def _unreadable(c: Column, parsed: Column) -> Column:
    return ~is_blank(c) & parsed.isNull()


def clean(feed: DataFrame) -> DataFrame:
    """The feed with trimmed ids and categories and typed cost, weight and created date added (``_`` columns)."""
    created = F.trim(F.col("created_date"))
    return feed.withColumns({
        "_product_id": F.trim("product_id"),
        "_category": F.trim("category"),
        "_unit_cost": _decimal(F.col("unit_cost"), "decimal(10,2)"),
        "_weight_kg": _decimal(F.col("weight_kg"), "decimal(10,3)"),
        "_created_date": F.when(created.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                                F.try_to_date(created, "yyyy-MM-dd")),
    })


def validate(cleaned: DataFrame) -> DataFrame:
    """Add ``error_code`` (NULL for a good row) and ``error_description``; the first failure wins."""
    checks = [
        is_blank("_product_id"),
        F.col("_unit_cost") < 0,
        F.col("_weight_kg").isNull() | (F.col("_weight_kg") <= 0),
        ~F.coalesce(F.col("automotive_grade").isin("Y", "N"), F.lit(False)),
        _unreadable(F.col("unit_cost"), F.col("_unit_cost"))
        | _unreadable(F.col("created_date"), F.col("_created_date")),
    ]
    code = None
    text = None
    for cond, (n, description) in zip(checks, ERRORS):
        code = F.when(cond, F.lit(n)) if code is None else code.when(cond, F.lit(n))
        text = F.when(cond, F.lit(description)) if text is None else text.when(cond, F.lit(description))
    return cleaned.withColumns({"error_code": code.cast("int"), "error_description": text})


def rejects(validated: DataFrame) -> DataFrame:
    """Rejected rows: the nine feed fields as read, with the error code and description."""
    return validated.filter(F.col("error_code").isNotNull()).select(*PRODUCT_FEED_FIELDS, "error_code",
                                                                     "error_description")


def good_products(validated: DataFrame) -> DataFrame:
    return validated.filter(F.col("error_code").isNull()).select(
        F.col("_product_id").alias("product_id"), "product_name", F.col("_category").alias("categories"),
        F.col("_unit_cost").alias("unit_cost"), F.col("_weight_kg").alias("weight_kg"), "automotive_grade",
        "active_status", F.col("_created_date").alias("created_date"))


def daily_summary(good: DataFrame) -> DataFrame:
    """Per (category, created date): total weight, mean cost rounded half up to cents, product count."""
    cents, n = F.sum((F.col("unit_cost") * 100).cast("decimal(20,0)")), F.count("unit_cost")
    mean = F.when(n > 0, F.floor((cents * 2 + n) / (n * 2)) / 100)  # one division, so nothing is rounded twice
    return good.groupBy("categories", "created_date").agg(
        F.sum("weight_kg").cast("decimal(20,3)").alias("total_weight"),
        mean.cast("decimal(10,2)").alias("avg_unit_cost"),
        F.count(F.lit(1)).alias("product_count"))
