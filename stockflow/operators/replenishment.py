"""Replenishment: daily demand, demand statistics, lead times, reorder points, recalculation and alerts.

The nightly recalculation is one plan: movements in the lookback window are de-duplicated and
aggregated per (position, day) with map-side partial aggregation, then per position; lead times
are aggregated per product; both join the positions. No step loops over positions or collects
them, and a very busy product is spread over its (location, day) groups before any shuffle.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import row_text, tolerant_ceil, z_value
from stockflow.operators.ids import assign_ids
from stockflow.operators.suppliers import delivered_orders

INVENTORY_COLUMNS = ["inventory_id", "product_id", "location_id", "current_stock", "reorder_level",
                     "max_stock_level", "safety_stock", "last_movement", "unit_cost"]
POSITION = ["product_id", "location_id"]


def ntz(value) -> Column:
    """A TIMESTAMP_NTZ literal, independent of the session time zone."""
    if isinstance(value, date) and not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def window_start(as_of, lookback: int) -> datetime:
    """Midnight of ``as_of`` minus ``lookback`` days."""
    day = as_of.date() if isinstance(as_of, datetime) else as_of
    return datetime.combine(day - timedelta(days=lookback), time())


MOVED = [*POSITION, "transaction_type", "quantity", "transaction_date"]


def distinct_movements(txns: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per transaction_id, with only ``columns`` beside it if they are given.

    Re-sent rows are verbatim copies, so whole rows are compared: that plans as a hash aggregate,
    where keeping any row per id would sort the history. Name the columns that are used, as all others are shuffled too.
    """
    return (txns.select("transaction_id", *columns) if columns else txns).distinct()


def outflow() -> Column:
    """Units leaving a position: abs(quantity) for ISSUE and for negative TRANSFER, else 0."""
    t = F.col("transaction_type")
    out = (t == "ISSUE") | ((t == "TRANSFER") & (F.col("quantity") < 0))
    return F.when(out, F.abs(F.col("quantity"))).otherwise(F.lit(0)).cast("bigint")


def daily_demand(txns: DataFrame, as_of, lookback: int = 90) -> DataFrame:
    """Outflow per (product, location, day) for days with any movement since ``as_of - lookback`` (no upper bound)."""
    recent = txns.filter(F.col("transaction_date") >= ntz(window_start(as_of, lookback)))
    return (distinct_movements(recent, MOVED)
            .groupBy("product_id", "location_id", F.to_date("transaction_date").alias("demand_date"))
            .agg(F.sum(outflow()).cast("bigint").alias("outflow")))


def demand_stats(daily: DataFrame) -> DataFrame:
    """Days, mean and sample deviation of daily outflow per position (deviation 0 for a single day)."""
    return daily.groupBy(*POSITION).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(F.col("outflow").cast("double")).alias("mean_daily_demand"),
        F.coalesce(F.stddev_samp(F.col("outflow").cast("double")), F.lit(0.0)).alias("sd_daily_demand"))


def product_lead_time(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Mean order-to-delivery days per product over lines of delivered orders (each line counts once)."""
    lead = delivered_orders(orders).select("po_number", "lead_days")
    return (lines.select("po_number", "product_id").join(lead, "po_number")
            .groupBy("product_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.avg(F.col("lead_days").cast("double")).alias("lead_time_days")))


def product_lead_quantiles(orders: DataFrame, lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of lead days per product (mergeable quantile sketch).

    The rank error is at most ``n / accuracy`` for a product with ``n`` lines.
    """
    lead = delivered_orders(orders).select("po_number", "lead_days")
    q = F.percentile_approx("lead_days", [0.5, 0.9], accuracy)
    g = (lines.select("po_number", "product_id").join(lead, "po_number")
         .groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")))
    return g.select("product_id", "lines", F.col("_q")[0].cast("int").alias("p50_days"),
                    F.col("_q")[1].cast("int").alias("p90_days"))


def reorder_points(inv: DataFrame, txns: DataFrame, orders: DataFrame, lines: DataFrame, as_of,
                   lookback: int = 90, service_level: float | None = 0.95, cap_ratio: float | None = 0.90,
                   default_lead: float = 14) -> DataFrame:
    """Every inventory row with its demand statistics, lead time and reorder point.

    ``point = ceil(mean * lead + z * sd * sqrt(lead))``, capped at ``ceil(coalesce(max, point) * cap_ratio)``
    unless ``cap_ratio`` is None; NULL for a negative lead time. Keeps all inventory columns.
    """
    stats = demand_stats(daily_demand(txns, as_of, lookback))
    lead = product_lead_time(orders, lines).select("product_id", "lead_time_days")
    df = inv.join(stats, POSITION, "left").join(lead, "product_id", "left")
    mean = F.coalesce(F.col("mean_daily_demand"), F.lit(0.0))
    sd = F.coalesce(F.col("sd_daily_demand"), F.lit(0.0))
    lt = F.coalesce(F.col("lead_time_days"), F.lit(float(default_lead)))
    df = df.withColumns({"mean_daily_demand": mean, "sd_daily_demand": sd, "lead_time_days": lt})
    z = z_value(service_level)
    raw = F.col("mean_daily_demand") * F.col("lead_time_days") + F.lit(z) * F.col("sd_daily_demand") * \
        F.sqrt(F.greatest(F.col("lead_time_days"), F.lit(0.0)))
    point = tolerant_ceil(raw)
    if cap_ratio is not None:
        cap = tolerant_ceil(F.coalesce(F.col("max_stock_level"), point).cast("double") * F.lit(float(cap_ratio)))
        point = F.least(point, cap)
    point = F.when(F.col("lead_time_days") >= 0, point)
    return df.withColumn("reorder_point", point.cast("bigint"))


def recalc_reorder_levels(points: DataFrame) -> DataFrame:
    """Inventory with reorder_level replaced by the fresh point (the stored level stays where it is NULL)."""
    return points.withColumn("reorder_level", F.coalesce(F.col("reorder_point"), F.col("reorder_level"))) \
        .select(*INVENTORY_COLUMNS)


def reorder_alerts(points: DataFrame, as_of, actor: str, raise_alerts: bool | None = True,
                   existing_alerts: DataFrame | None = None) -> DataFrame:
    """One alert per position whose stock is at or below its fresh point, numbered after existing alerts."""
    cols = ["alert_id", "product_id", "location_id", "current_stock", "reorder_level", "alerted_on", "created_by"]
    due = points.filter(F.col("current_stock").isNotNull() & F.col("reorder_point").isNotNull()
                        & (F.col("current_stock") <= F.col("reorder_point")))
    if raise_alerts is False:
        due = due.filter(F.lit(False))
    due = due.select("inventory_id", "product_id", "location_id", "current_stock",
                     F.col("reorder_point").alias("reorder_level"),
                     ntz(as_of).alias("alerted_on"), F.lit(actor).alias("created_by"))
    numbered = assign_ids(due, "alert_id", "ALR-", 8, ["product_id", "location_id", "inventory_id"],
                          existing_alerts, "alert_id")
    return numbered.select(*cols)


def recalc_audit(points: DataFrame, as_of, actor: str, existing_audit: DataFrame | None = None) -> DataFrame:
    """One UPDATE audit row per position whose reorder level the recalculation writes."""
    updated = points.filter(F.col("reorder_point").isNotNull())
    rows = updated.select(
        "inventory_id",
        F.lit("INVENTORY_MASTER").alias("table_name"), F.lit("UPDATE").alias("operation_type"),
        row_text().alias("old_values"),
        row_text(overrides={"reorder_level": F.col("reorder_point")}).alias("new_values"),
        F.lit(actor).alias("changed_by"), ntz(as_of).alias("change_date"))
    numbered = assign_ids(rows, "audit_id", "AUD-", 12, ["inventory_id"], existing_audit, "audit_id")
    return numbered.select("audit_id", "table_name", "operation_type", "old_values", "new_values",
                           "changed_by", "change_date")


def check_reorder_levels(inv: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Positions at or below their stored reorder level, with names and a replenishment message."""
    due = inv.filter(F.col("current_stock") <= F.col("reorder_level"))
    df = (due.join(products.select("product_id", "product_name"), "product_id")
          .join(locations.select("location_id", "location_name"), "location_id"))
    message = F.format_string(
        "Product: %s - %s at Location: %s - %s needs replenishment. Current stock: %d, Reorder level: %d",
        "product_id", "product_name", "location_id", "location_name", "current_stock", "reorder_level")
    return df.select("product_id", "product_name", "location_id", "location_name", "current_stock",
                     "reorder_level", message.alias("message"))


def replenishment_shortlist(points: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Positions below their fresh reorder point, the quantity to order and its cost at product cost."""
    due = points.filter(F.col("current_stock") < F.col("reorder_point"))
    p = products.select("product_id", "product_name", F.col("unit_cost").alias("_cost"))
    df = due.join(p, "product_id").join(locations.select("location_id", "location_name"), "location_id")
    qty = F.col("reorder_point") - F.col("current_stock")
    return df.select("product_id", "location_id", "product_name", "location_name", "current_stock",
                     "reorder_point", qty.alias("suggested_qty"),
                     (qty * F.col("_cost")).cast("decimal(31,2)").alias("reorder_value"))


def monthly_outflow_by_category(txns: DataFrame, products: DataFrame) -> DataFrame:
    """Outflow and movement count per (month, category, location) over the whole history.

    Movements are aggregated per (product, location, month) before the product join, so the join
    sees a few rows per product whatever its volume.
    """
    per_product = (distinct_movements(txns, MOVED)
                   .groupBy("product_id", "location_id", F.date_format("transaction_date", "yyyy-MM").alias("month"))
                   .agg(F.sum(outflow()).alias("_out"), F.count(F.lit(1)).alias("_n")))
    joined = per_product.join(products.select("product_id", "categories"), "product_id")
    return (joined.groupBy("month", "categories", "location_id")
            .agg(F.sum("_out").cast("bigint").alias("outflow"), F.sum("_n").cast("bigint").alias("movements")))


def demand_forecast(txns: DataFrame, as_of, lookback: int = 91, horizon: int = 14) -> DataFrame:
    """Daily demand forecast per position for ``horizon`` days from ``as_of``.

    Seasonal average: the forecast for a day is the mean outflow of that weekday over the
    ``lookback`` calendar days before ``as_of``, quiet days counting as zero; ``daily_level`` is the
    overall calendar-day mean. Positions with no movement in the window get no forecast.
    """
    day = as_of.date() if isinstance(as_of, datetime) else as_of
    start = day - timedelta(days=lookback)
    weekday_days = [0] * 7
    for i in range(lookback):
        weekday_days[(start + timedelta(days=i)).isoweekday() % 7] += 1
    window = txns.filter((F.col("transaction_date") >= ntz(start)) & (F.col("transaction_date") < ntz(day)))
    moves = distinct_movements(window, MOVED).withColumn("_dow", F.dayofweek("transaction_date") - 1)
    per_dow = moves.groupBy(*POSITION, "_dow").agg(F.sum(outflow()).alias("_out"))
    # One entry per weekday, so the collected map never holds more than seven entries.
    per_pos = per_dow.groupBy(*POSITION).agg(
        F.map_from_entries(F.collect_list(F.struct("_dow", "_out"))).alias("_by_dow"),
        (F.sum("_out") / F.lit(float(lookback))).alias("daily_level"))
    horizon_days = F.sequence(F.lit(day), F.date_add(F.lit(day), horizon - 1))
    out = per_pos.select(*POSITION, "daily_level", "_by_dow", F.explode(horizon_days).alias("forecast_date"))
    dow = F.dayofweek("forecast_date") - 1
    counts = F.array(*[F.lit(float(n)) for n in weekday_days])
    qty = F.coalesce(F.element_at("_by_dow", dow), F.lit(0)).cast("double") / F.element_at(counts, dow + 1)
    return out.select(*POSITION, "forecast_date", qty.alias("forecast_qty"), "daily_level")


def stock_cover(inv: DataFrame, txns: DataFrame, as_of, lookback: int = 90) -> DataFrame:
    """Per position: outflow over the lookback window, its mean per calendar day, days of cover
    (stock / mean daily outflow) and the annualised turnover rate (yearly outflow / stock).

    Movements are aggregated per position before the join, so the join sees one row per position
    whatever its volume. Cover and turnover are NULL where stock or outflow is missing or zero.
    """
    recent = distinct_movements(txns.filter(F.col("transaction_date") >= ntz(window_start(as_of, lookback))), MOVED)
    per_position = recent.groupBy(*POSITION).agg(F.sum(outflow()).cast("bigint").alias("_out"))
    out = F.coalesce(F.col("_out"), F.lit(0)).cast("bigint")
    daily = out.cast("double") / F.lit(float(lookback))
    stock = F.col("current_stock").cast("double")
    return inv.join(per_position, POSITION, "left").select(
        "inventory_id", *POSITION, "current_stock",
        out.alias("window_outflow"),
        daily.alias("mean_daily_outflow"),
        F.when(daily > 0, stock / daily).alias("days_of_cover"),
        F.when(stock > 0, daily * F.lit(365.0) / stock).alias("annual_turnover"))
