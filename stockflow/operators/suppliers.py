"""Supplier scoring.

There are three separate schemes, kept apart on purpose:

* ``supplier_scores`` / ``supplier_tiers``: a 0-100 score per delivery, averaged per supplier;
* ``supplier_rating``: a rating out of 3 from three means that each skip their own NULLs;
* ``delivery_scores`` and the scorecard built on it: per-delivery quality and on-time scores.

Per-supplier measures aggregate the (large) delivery table first, with map-side partial
aggregation, and only then join the supplier table, so a supplier holding a large share of the
deliveries never lands in one join task.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import month_key

# Tier name, lowest score, highest score and advice; scores in no range (and NULL) are Poor.
TIERS = [
    ("Excellent", 90, 100, "Excellent supplier, priority for future orders"),
    ("Good", 75, 89, "Good supplier, occasional checks needed"),
    ("Average", 60, 74, "Average performance, needs improvement plan"),
]
POOR = ("Poor", "Poor performance, review supplier relationship")

# Rating bands: label, lower bound (inclusive), upper bound (exclusive). Exactly 5 is its own band.
RATING_BANDS = [("3 - 3.5", 3.0, 3.5), ("3.5 - 4", 3.5, 4.0), ("4 - 4.5", 4.0, 4.5)]


def _rating() -> Column:
    return F.col("quality_rating").cast("double")


def timeliness() -> Column:
    """100 on time, 80 up to 2 days late, 50 up to 5 days late, otherwise 0."""
    late = F.datediff("delivery_date", "promised_date")
    return (F.when(F.col("delivery_date") <= F.col("promised_date"), 100)
            .when(late <= 2, 80).when(late <= 5, 50).otherwise(0))


def delivery_score() -> Column:
    """0-100 score of one delivery; NULL when the rating or a quantity is missing or nothing was delivered."""
    d = F.col("qty_delivered").cast("double")
    r = F.col("qty_rejected").cast("double")
    defined = (F.col("quality_rating").isNotNull() & F.col("qty_delivered").isNotNull()
               & F.col("qty_rejected").isNotNull() & (F.col("qty_delivered") != 0))
    score = 0.4 * (_rating() / 5.0 * 100.0) + 0.3 * timeliness() + 0.3 * ((d - r) / d) * 100.0
    return F.when(defined, score)


def supplier_scores(perf: DataFrame, suppliers: DataFrame, supplier_id: str | None = None) -> DataFrame:
    """Mean delivery score per supplier, rounded half up to 2 decimals, highest first (NULLs first)."""
    if supplier_id is not None:
        perf = perf.filter(F.col("supplier_id") == supplier_id)
        suppliers = suppliers.filter(F.col("supplier_id") == supplier_id)
    per_supplier = (perf.select("supplier_id", delivery_score().alias("score"))
                    .groupBy("supplier_id").agg(F.avg("score").alias("_mean")))
    out = per_supplier.join(suppliers.select("supplier_id", "supplier_name"), "supplier_id")
    out = out.select("supplier_id", "supplier_name",
                     F.round(F.col("_mean"), 2).cast("decimal(5,2)").alias("avg_score"))
    return out.orderBy(F.col("avg_score").desc_nulls_first(), "supplier_id")


def tier_of(score: Column, close_gaps: bool = False) -> tuple[Column, Column]:
    """(tier, advice) of a 0-100 score. With ``close_gaps`` scores between tiers go to the lower tier."""
    tier = None
    advice = None
    for name, low, high, text in TIERS:
        cond = score.between(low, high) if not close_gaps else (score >= low) & (score <= 100)
        tier = F.when(cond, name) if tier is None else tier.when(cond, name)
        advice = F.when(cond, text) if advice is None else advice.when(cond, text)
    return tier.otherwise(POOR[0]), advice.otherwise(POOR[1])


def supplier_tiers(scores: DataFrame, close_gaps: bool = False) -> DataFrame:
    """Tier and advice for each scored supplier."""
    tier, advice = tier_of(F.col("avg_score"), close_gaps)
    return scores.withColumn("tier", tier).withColumn("advice", advice)


def rating_parts(perf: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per group: A mean rating, B on-time share (a NULL date is late), C mean acceptance.

    Sums are decimals, so they are exact for ratings and the same whatever order rows are added in.
    """
    d, r = (F.col(c).cast("decimal(18,0)") for c in ("qty_delivered", "qty_rejected"))
    on_time = F.count_if(F.col("delivery_date") <= F.col("promised_date"))
    accept = F.when(d.isNotNull() & r.isNotNull() & (d != 0), ((d - r) / d).cast("decimal(38,18)"))

    def mean(total: Column, n: Column) -> Column:
        return F.when(n > 0, total.cast("decimal(38,18)") / n)

    return perf.groupBy(*keys).agg(
        mean(F.sum(F.col("quality_rating").cast("decimal(12,1)")), F.count("quality_rating")).alias("_a"),
        mean(on_time, F.count(F.lit(1))).alias("_b"), mean(F.sum(accept), F.count(accept)).alias("_c"))


def _rating_value() -> Column:
    """Weighted rating, rounded half away from zero; the small addend lifts halves that a division left just below."""
    a, b, c = (F.col(x).cast("decimal(24,16)") for x in ("_a", "_b", "_c"))
    value = a * F.expr("0.5BD") + b * F.expr("0.3BD") + c * F.expr("0.2BD")
    return F.round(value + F.signum(value).cast("decimal(2,0)") * F.expr("0.000000000001BD"), 2).cast("decimal(4,2)")


def supplier_rating(perf: DataFrame, suppliers: DataFrame, supplier_id: str | None = None) -> DataFrame:
    """Rating out of 3 for every supplier (or the one named); NULL for a supplier without deliveries."""
    if supplier_id is not None:
        perf = perf.filter(F.col("supplier_id") == supplier_id)
        suppliers = suppliers.filter(F.col("supplier_id") == supplier_id)
    parts = rating_parts(perf, ["supplier_id"])
    return (suppliers.select("supplier_id").join(parts, "supplier_id", "left")
            .select("supplier_id", _rating_value().alias("rating")))


def supplier_monthly_rating(perf: DataFrame) -> DataFrame:
    """Rating out of 3 per supplier and normalised month; rows with an unreadable month drop out."""
    df = perf.withColumn("month", month_key("performance_month")).filter(F.col("month").isNotNull())
    return rating_parts(df, ["supplier_id", "month"]).select("supplier_id", "month", _rating_value().alias("rating"))


def normalize_months(df: DataFrame, column: str = "performance_month", out: str | None = None) -> DataFrame:
    """Rewrite month keys from ``MM/yyyy``, ``yyyy-MM`` or ``MON-yy`` to ``yyyy-MM`` (NULL if unreadable)."""
    return df.withColumn(out or column, month_key(column))


def delivery_scores(perf: DataFrame, suppliers: DataFrame, months: Sequence[str] | None = None,
                    countries: Sequence[str] | None = None) -> DataFrame:
    """Per delivery: quality score (acceptance x 100) and on-time score, with supplier details."""
    if months is not None:
        perf = perf.filter(F.col("performance_month").isin(list(months)))
    s = suppliers.select("supplier_id", "supplier_name", "country", "supplier_type")
    if countries is not None:
        s = s.filter(F.col("country").isin(list(countries)))
    d = F.col("qty_delivered").cast("double")
    quality = F.when(F.col("qty_delivered") > 0,
                     100.0 * (d - F.coalesce(F.col("qty_rejected"), F.lit(0)).cast("double")) / d).otherwise(0.0)
    on_time = (F.when(F.col("promised_date").isNull(), F.lit(None).cast("int"))
               .when(F.col("delivery_date") <= F.col("promised_date"), 100).otherwise(0))
    return perf.join(s, "supplier_id").select(
        "performance_id", "supplier_id", "supplier_name", "country", "supplier_type", "po_number",
        "delivery_date", "promised_date", "performance_month", "quality_rating", "qty_delivered",
        "qty_rejected", quality.alias("quality_score"), on_time.cast("int").alias("on_time_score"))


def rating_bands(scores: DataFrame, close_gaps: bool = False) -> DataFrame:
    """Band of each delivery's rating; ratings in no band (including 4.5-4.9 and NULL) get NULL.

    With ``close_gaps`` ratings from 4.5 up to (not including) 5 get the band ``4.5 - 5``.
    """
    r = F.col("quality_rating")
    band = None
    for label, low, high in RATING_BANDS:
        cond = (r >= F.lit(low)) & (r < F.lit(high))
        band = F.when(cond, label) if band is None else band.when(cond, label)
    if close_gaps:
        band = band.when((r >= F.lit(4.5)) & (r < F.lit(5)), "4.5 - 5")
    band = band.when(r == F.lit(5), "5")
    return scores.select("performance_id", "quality_rating", band.alias("rating_band"))


# Scorecard levels from the finest up, with the keys that each one groups by.
SCORECARD_LEVELS = {
    "delivery": ["supplier_id", "country", "supplier_type", "performance_month", "performance_id"],
    "month": ["supplier_id", "country", "supplier_type", "performance_month"],
    "type": ["supplier_id", "country", "supplier_type"],
    "supplier": ["supplier_id", "country"],
    "total": [],
}


def supplier_scorecard(scores: DataFrame) -> DataFrame:
    """Measures at supplier, type, month and delivery level plus one total row, also for an empty table.

    Each level is rolled up from the sums per order of the level below, so the deliveries are read and
    shuffled once, and distinct orders are counted as the rows left per group. A supplier with most of
    the deliveries is spread over its orders.
    """
    measures = {"rating": _rating(), "quality": F.col("quality_score"), "on_time": F.col("on_time_score")}
    sums = scores.select(*SCORECARD_LEVELS["delivery"], "po_number", "qty_delivered", "qty_rejected",
                         *[c.alias(name) for name, c in measures.items()],
                         *[c.isNotNull().cast("int").alias("n_" + name) for name, c in measures.items()])
    added = [F.sum(c).alias(c) for c in sums.columns[len(SCORECARD_LEVELS["delivery"]) + 1:]]
    rejected = 100.0 * F.col("qty_rejected").cast("double") / F.col("qty_delivered").cast("double")
    levels = []
    for level, keys in SCORECARD_LEVELS.items():
        sums = sums.groupBy(*keys, "po_number").agg(*added)
        if not keys:  # a row without values, for the total of an empty table
            nothing = scores.sparkSession.range(1).select(*[F.lit(None).cast(kind).alias(c) for c, kind in sums.dtypes])
            sums = sums.unionByName(nothing)
        groups = sums.groupBy(*(keys or [F.lit(0).alias("_all")])).agg(*added, F.count("po_number").alias("distinct_pos"))
        levels.append(groups.select(
            F.lit(level).alias("level"),
            *[F.col(c) if c in keys else F.lit(None).cast("string").alias(c)
              for c in ["supplier_id", "supplier_type", "performance_month", "performance_id", "country"]],
            *[F.when(F.col("n_" + name) > 0, F.col(name).cast("double") / F.col("n_" + name)).alias(out)
              for name, out in zip(measures, ["avg_rating", "avg_quality_score", "avg_on_time_score"])],
            F.when(F.col("qty_delivered") != 0, rejected).alias("reject_pct"), "distinct_pos"))
    return reduce(DataFrame.unionByName, levels)


def supplier_mean_rating(perf: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Mean delivery rating per supplier with a known supplier id."""
    per = perf.groupBy("supplier_id").agg(F.avg(_rating()).alias("avg_rating"))
    return per.join(suppliers.select("supplier_id"), "supplier_id", "left_semi")


def supplier_score_mix(scores: DataFrame) -> DataFrame:
    """Per supplier name: total quality and on-time scores and each one's share of the two."""
    g = scores.groupBy("supplier_name").agg(F.sum("quality_score").alias("quality_total"),
                                            F.sum("on_time_score").cast("bigint").alias("on_time_total"))
    both = F.col("quality_total") + F.col("on_time_total").cast("double")
    return g.select("supplier_name", "quality_total", "on_time_total",
                    F.when(both != 0, F.col("quality_total") / both).alias("quality_share"),
                    F.when(both != 0, F.col("on_time_total").cast("double") / both).alias("on_time_share"))


def delivered_orders(orders: DataFrame) -> DataFrame:
    """Orders marked DELIVERED with an actual date, and their order-to-delivery days."""
    return (orders.filter((F.col("order_status") == "DELIVERED") & F.col("actual_date").isNotNull())
            .withColumn("lead_days", F.datediff("actual_date", "order_date")))


def supplier_lead_times(orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Actual mean order-to-delivery days per supplier beside the lead time it declares."""
    per = (delivered_orders(orders).groupBy("supplier_id")
           .agg(F.count(F.lit(1)).alias("delivered_orders"), F.avg("lead_days").alias("mean_lead_days")))
    declared = suppliers.select("supplier_id", F.col("lead_time_days").alias("declared_lead_days"))
    return per.join(declared, "supplier_id", "left").select(
        "supplier_id", "delivered_orders", "mean_lead_days", "declared_lead_days")


def approx_supplier_po_counts(perf: DataFrame, lg_buckets: int = 14) -> DataFrame:
    """Estimated distinct orders per supplier and normalised month (mergeable HyperLogLog sketches,
    which stay near exact and small for groups of few orders)."""
    df = perf.withColumn("month", month_key("performance_month")).filter(F.col("month").isNotNull())
    sketch = F.hll_sketch_agg("po_number", lg_buckets)
    return df.groupBy("supplier_id", "month").agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("approx_pos"))
