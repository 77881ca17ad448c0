"""Supplier delivery ingestion: route each dropped file row, type the good ones, upsert, and log.

One pass over the feed decides every row's route with an ordered ``when`` chain; the two key
lookups are joins to the distinct purchase-order and supplier ids (dimension-sized, so adaptive
execution broadcasts them when they are small and shuffles them otherwise). The upsert
de-duplicates good rows per (supplier_id, po_number, delivery_date) with a single aggregate
(map-side partial aggregation, so a key repeated in many files never gathers its rows in one
task), then joins the target on that key with the source as the broadcastable side.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import is_blank
from stockflow.operators.ids import number_rows
from stockflow.operators.replenishment import ntz
from stockflow.session import checkpoint_root
from stockflow.sources.schemas import DELIVERY_FIELDS, ETL_RUN_LOG

PACKAGE_NAME = "SUPPLIER_DELIVERY_LOAD"
FILE_PATTERN = r"^Supplier_.*\.csv$"  # the drop folder glob Supplier_*.csv, case-sensitive

# Routes in the order they are tried; the first that fails decides the row.
ROUTES = ["too_wide", "blank_key", "unknown_po", "unknown_supplier", "bad_date", "bad_number", "good"]

# Processing stage and message of each rejecting route, for the error log.
ROUTE_STAGES = {
    "malformed": ("READING", "line does not have nine fields"),
    "too_wide": ("STAGING", "a field is wider than its staging column"),
    "blank_key": ("ROUTING", "supplier or purchase order is missing"),
    "unknown_po": ("LOOKUP", "purchase order not found"),
    "unknown_supplier": ("LOOKUP", "supplier not found"),
    "bad_date": ("TYPING", "date is missing or not a calendar date written yyyy-MM-dd"),
    "bad_number": ("TYPING", "value is not a number"),
}

DATE_FIELDS = ["delivery_date", "promised_date"]
NUMBER_FIELDS = ["quality_rating", "qty_delivered", "qty_rejected"]
DECIMAL_TEXT = r"^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$"
WHOLE_TEXT = r"^[+-]?[0-9]+$"
PERFORMANCE_COLUMNS = ["performance_id", "supplier_id", "po_number", "delivery_date", "promised_date",
                       "quality_rating", "qty_delivered", "qty_rejected", "performance_month"]
MERGE_KEY = ["supplier_id", "po_number", "delivery_date"]
UPDATED = ["promised_date", "quality_rating", "qty_delivered", "qty_rejected", "performance_month"]


def batch_id(as_of: datetime) -> str:
    """A load's batch id: ``SD_`` and the load time as yyyyMMddHHmmss."""
    return "SD_" + as_of.strftime("%Y%m%d%H%M%S")


def counted_rows(feed: DataFrame) -> DataFrame:
    """Rows of files named Supplier_*.csv; other files in the drop folder are ignored."""
    return feed.filter(F.col("file_name").rlike(FILE_PATTERN))


def _first(checks: list[tuple[Column, str]]) -> Column:
    out = None
    for cond, value in checks:
        out = F.when(cond, F.lit(value)) if out is None else out.when(cond, F.lit(value))
    return out


def _real_date(c: Column) -> Column:
    """True for a real calendar date written exactly yyyy-MM-dd."""
    return F.coalesce(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & F.try_to_date(c, "yyyy-MM-dd").isNotNull(),
                      F.lit(False))


def _bad_number(name: str) -> Column:
    c = F.col(name)
    pattern = DECIMAL_TEXT if name == "quality_rating" else WHOLE_TEXT
    return ~is_blank(c) & ~F.trim(c).rlike(pattern)


def classify(feed: DataFrame, orders: DataFrame, suppliers: DataFrame) -> DataFrame:
    """Add ``route`` and ``err_column`` to each counted feed row.

    Rows read from files carry ``raw_line``; where it is set the line was malformed, which goes
    before every other route.
    """
    pos = orders.select(F.col("po_number").alias("_po")).distinct().withColumn("_po_found", F.lit(True))
    sup = suppliers.select(F.col("supplier_id").alias("_sup")).distinct().withColumn("_sup_found", F.lit(True))
    df = (counted_rows(feed)
          .join(pos, F.col("po_number") == F.col("_po"), "left")
          .join(sup, F.col("supplier_id") == F.col("_sup"), "left"))
    wide = [(F.length(F.col(f)) > (10 if f == "performance_month" else 20), f) for f in DELIVERY_FIELDS]
    bad_dates = [(~_real_date(F.col(f)), f) for f in DATE_FIELDS]
    bad_numbers = [(_bad_number(f), f) for f in NUMBER_FIELDS]
    too_wide = None
    for c, _ in wide:
        c = F.coalesce(c, F.lit(False))
        too_wide = c if too_wide is None else too_wide | c
    blank_key = is_blank("supplier_id") | is_blank("po_number")
    unknown_po = F.col("_po_found").isNull()
    unknown_supplier = F.col("_sup_found").isNull()
    bad_date = bad_dates[0][0] | bad_dates[1][0]
    bad_number = None
    for c, _ in bad_numbers:
        bad_number = c if bad_number is None else bad_number | c
    route = (F.when(too_wide, "too_wide").when(blank_key, "blank_key").when(unknown_po, "unknown_po")
             .when(unknown_supplier, "unknown_supplier").when(bad_date, "bad_date")
             .when(bad_number, "bad_number").otherwise("good"))
    err_column = (F.when(too_wide, _first(wide))
                  .when(blank_key, F.when(is_blank("supplier_id"), "supplier_id").otherwise("po_number"))
                  .when(unknown_po, "po_number")
                  .when(unknown_supplier, "supplier_id")
                  .when(bad_date, _first(bad_dates))
                  .when(bad_number, _first(bad_numbers)))
    if "raw_line" in feed.columns:
        malformed = F.col("raw_line").isNotNull()
        route, err_column = F.when(malformed, "malformed").otherwise(route), F.when(~malformed, err_column)
    return df.withColumns({"route": route, "err_column": err_column}).drop("_po", "_po_found", "_sup", "_sup_found")


def routes(classified: DataFrame) -> DataFrame:
    return classified.select("file_name", "line_no", "route", "err_column")


def stage(classified: DataFrame, batch: str, as_of: datetime) -> DataFrame:
    """Staged rows as loaded: the nine text fields untouched, stamped with the batch id and load time."""
    return classified.select(
        F.lit(batch).alias("batch_id"), "performance_id", "supplier_id", "po_number",
        F.col("delivery_date").alias("delivery_date_txt"), F.col("promised_date").alias("promised_date_txt"),
        F.col("quality_rating").alias("quality_rating_txt"), F.col("qty_delivered").alias("qty_delivered_txt"),
        F.col("qty_rejected").alias("qty_rejected_txt"), "performance_month", ntz(as_of).alias("load_ts"),
        "file_name", "line_no")


def purge_bad_dates(staging: DataFrame, batch: str) -> DataFrame:
    """The staging rows left after removing this batch's rows whose delivery or promised date is
    missing or not shaped ``dddd-dd-dd``; rows of other batches stay as they are."""
    shaped = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    bad = ~(F.coalesce(F.col("delivery_date_txt").rlike(shaped), F.lit(False))
            & F.coalesce(F.col("promised_date_txt").rlike(shaped), F.lit(False)))
    return staging.filter(~((F.col("batch_id") == F.lit(batch)) & bad))


def typed_deliveries(classified: DataFrame) -> DataFrame:
    """Good rows typed; the month comes from the delivery date, not from the file."""
    good = classified.filter(F.col("route") == "good")
    delivery = F.try_to_date("delivery_date", "yyyy-MM-dd")

    def number(name: str, sql_type: str) -> Column:
        text = F.trim(F.col(name))
        return F.when(text != "", text.try_cast(sql_type))

    return good.select(
        "performance_id", "supplier_id", "po_number", delivery.alias("delivery_date"),
        F.try_to_date("promised_date", "yyyy-MM-dd").alias("promised_date"),
        number("quality_rating", "decimal(2,1)").alias("quality_rating"),
        number("qty_delivered", "bigint").alias("qty_delivered"),
        number("qty_rejected", "bigint").alias("qty_rejected"),
        F.date_format(delivery, "yyyy-MM").alias("performance_month"))


def latest_per_key(typed: DataFrame) -> DataFrame:
    """One good row per merge key: the one with the greatest performance_id."""
    rest = [c for c in PERFORMANCE_COLUMNS if c not in MERGE_KEY]
    best = F.max(F.struct(*rest)).alias("_best")
    return typed.groupBy(*MERGE_KEY).agg(best).select(*MERGE_KEY, "_best.*").select(*PERFORMANCE_COLUMNS)


def merge_deliveries(target: DataFrame, typed: DataFrame) -> DataFrame:
    """Upsert: a matched target row takes the source's measures and keeps its id; new keys are inserted.

    A load's source is usually small next to the delivery history, so the target is never shuffled
    for it: the de-duplicated source is computed once (checkpointed to the shared folder) and joined
    to the target twice, as the side adaptive execution can broadcast: a left join for the updates
    and a semi join for the keys already present, whose complement in the source is inserted.
    """
    checkpoint_root(target.sparkSession)
    rest = [c for c in PERFORMANCE_COLUMNS if c not in MERGE_KEY]
    source = latest_per_key(typed).checkpoint(eager=True)
    src = source.select(*MERGE_KEY, F.struct(*rest).alias("_src"))
    matched = F.col("_src").isNotNull()
    updated = target.join(src, MERGE_KEY, "left").select(
        *[F.when(matched, F.col("_src." + c)).otherwise(F.col(c)).alias(c) if c in UPDATED else F.col(c)
          for c in PERFORMANCE_COLUMNS])
    present = target.select(*MERGE_KEY).join(source.select(*MERGE_KEY), MERGE_KEY, "left_semi")
    inserted = source.join(present, MERGE_KEY, "left_anti").select(*PERFORMANCE_COLUMNS)
    return updated.unionByName(inserted)


def error_log(classified: DataFrame, batch: str, as_of: datetime, existing: DataFrame | None = None) -> DataFrame:
    """One entry per rejected row, numbered after the highest err_id already logged."""
    rejected = classified.filter(F.col("route") != "good")
    stage_of = F.create_map(*[x for r, (s, _) in ROUTE_STAGES.items() for x in (F.lit(r), F.lit(s))])
    text_of = F.create_map(*[x for r, (_, m) in ROUTE_STAGES.items() for x in (F.lit(r), F.lit(m))])
    raw_line = F.col("raw_line") if "raw_line" in classified.columns else F.lit(None).cast("string")
    rows = rejected.select(
        F.lit(batch).alias("batch_id"), "file_name", "line_no", F.col("route").alias("err_code"), "err_column",
        F.lit(PACKAGE_NAME).alias("package_name"), stage_of[F.col("route")].alias("err_stage"),
        F.concat(text_of[F.col("route")], F.lit(" ("), F.coalesce(raw_line, F.col("err_column"), F.lit("row")), F.lit(")"))
        .alias("err_message"),
        ntz(as_of).alias("logged_ts"))
    start = 0
    if existing is not None:
        start = int(existing.select(F.max("err_id")).first()[0] or 0)
    numbered = number_rows(rows, ["file_name", "line_no"], "err_id", start)
    return numbered.select("err_id", "batch_id", "file_name", "line_no", "err_code", "err_column", "package_name",
                           "err_stage", "err_message", "logged_ts")


# Outcome of one load, by how many of its rows were rejected: the run log's message.
RUN_MESSAGES = ["loaded", "loaded with rejects", "all rows rejected"]


def run_message(read: int, good: int) -> str:
    if read == good:
        return RUN_MESSAGES[0]
    return RUN_MESSAGES[1] if good > 0 else RUN_MESSAGES[2]


def run_log_row(spark, run_id: int, batch: str, started: datetime, ended: datetime, status: str,
                counts: dict[str, int]) -> DataFrame:
    """The load's run log entry: start, end, status, outcome message and its row counts."""
    message = run_message(counts["read"], counts["good"])
    return spark.createDataFrame([(run_id, PACKAGE_NAME, started, ended, status, message, counts["read"],
                                   counts["good"], counts["rejected"])], ETL_RUN_LOG)


def route_counts(classified: DataFrame) -> dict[str, int]:
    """Rows read, good and rejected, in one aggregate."""
    row = classified.agg(F.count(F.lit(1)).alias("read"),
                         F.count(F.when(F.col("route") == "good", 1)).alias("good")).first()
    return {"read": int(row["read"]), "good": int(row["good"]), "rejected": int(row["read"] - row["good"])}
