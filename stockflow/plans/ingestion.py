"""Named feed ingestion jobs: supplier delivery files and the product feed.

Default parameters: the delivery load runs as of 2026-01-01 00:00 (batch ``SD_20260101000000``).
``load_deliveries`` and ``load_product_feed_files`` are the full loads that also write their
staging rows, logs and snapshots; the registered jobs return the tables they produce.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockflow.operators import deliveries as dl
from stockflow.operators import product_feed as pf
from stockflow.sources import read_table, split_lines, write_delimited
from stockflow.sources.schemas import DELIVERY_FIELDS
from stockflow.sources.tables import table_path

AS_OF_TS = datetime(2026, 1, 1)
BATCH_ID = dl.batch_id(AS_OF_TS)


def _classified(spark: SparkSession, base_dir: str) -> DataFrame:
    return dl.classify(read_table(spark, base_dir, "delivery_feed"), read_table(spark, base_dir, "purchase_orders"),
                       read_table(spark, base_dir, "suppliers"))


def classify_delivery_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Route of every counted delivery file row, with the offending column of a rejected one."""
    return dl.routes(_classified(spark, base_dir))


_ROUTED_SQL = r"""
f AS (
  SELECT f.*,
         EXISTS (SELECT 1 FROM purchase_orders o WHERE o.po_number = f.po_number) AS po_ok,
         EXISTS (SELECT 1 FROM suppliers s WHERE s.supplier_id = f.supplier_id) AS sup_ok,
         coalesce(regexp_matches(delivery_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  AND try_strptime(delivery_date, '%Y-%m-%d') IS NOT NULL, false) AS dd_ok,
         coalesce(regexp_matches(promised_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                  AND try_strptime(promised_date, '%Y-%m-%d') IS NOT NULL, false) AS pd_ok,
         coalesce(trim(quality_rating) = '' OR regexp_matches(trim(quality_rating), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$'), true) AS qr_ok,
         coalesce(trim(qty_delivered) = '' OR regexp_matches(trim(qty_delivered), '^[+-]?[0-9]+$'), true) AS qd_ok,
         coalesce(trim(qty_rejected) = '' OR regexp_matches(trim(qty_rejected), '^[+-]?[0-9]+$'), true) AS qj_ok,
         coalesce(trim(supplier_id) = '', true) AS sup_blank,
         coalesce(trim(po_number) = '', true) AS po_blank,
         CASE WHEN length(performance_id) > 20 THEN 'performance_id'
              WHEN length(supplier_id) > 20 THEN 'supplier_id'
              WHEN length(po_number) > 20 THEN 'po_number'
              WHEN length(delivery_date) > 20 THEN 'delivery_date'
              WHEN length(promised_date) > 20 THEN 'promised_date'
              WHEN length(quality_rating) > 20 THEN 'quality_rating'
              WHEN length(qty_delivered) > 20 THEN 'qty_delivered'
              WHEN length(qty_rejected) > 20 THEN 'qty_rejected'
              WHEN length(performance_month) > 10 THEN 'performance_month' END AS wide_col
  FROM delivery_feed f
  WHERE regexp_matches(file_name, '^Supplier_.*\.csv$')
),
routed AS (
  SELECT *,
         CASE WHEN wide_col IS NOT NULL THEN 'too_wide'
              WHEN sup_blank OR po_blank THEN 'blank_key'
              WHEN NOT po_ok THEN 'unknown_po'
              WHEN NOT sup_ok THEN 'unknown_supplier'
              WHEN NOT dd_ok OR NOT pd_ok THEN 'bad_date'
              WHEN NOT qr_ok OR NOT qd_ok OR NOT qj_ok THEN 'bad_number'
              ELSE 'good' END AS route,
         CASE WHEN wide_col IS NOT NULL THEN wide_col
              WHEN sup_blank THEN 'supplier_id'
              WHEN po_blank THEN 'po_number'
              WHEN NOT po_ok THEN 'po_number'
              WHEN NOT sup_ok THEN 'supplier_id'
              WHEN NOT dd_ok THEN 'delivery_date'
              WHEN NOT pd_ok THEN 'promised_date'
              WHEN NOT qr_ok THEN 'quality_rating'
              WHEN NOT qd_ok THEN 'qty_delivered'
              WHEN NOT qj_ok THEN 'qty_rejected' END AS err_column
  FROM f
)"""

CLASSIFY_DELIVERY_ROWS_SQL = f"""
WITH {_ROUTED_SQL}
SELECT file_name, line_no, route, err_column FROM routed
"""


def delivery_error_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Error log of the default batch: one entry per rejected row."""
    return dl.error_log(_classified(spark, base_dir), BATCH_ID, AS_OF_TS)


def ingest_supplier_deliveries(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delivery table after upserting every good row of the drop folder."""
    typed = dl.typed_deliveries(_classified(spark, base_dir))
    return dl.merge_deliveries(read_table(spark, base_dir, "supplier_performance"), typed)


INGEST_SUPPLIER_DELIVERIES_SQL = f"""
WITH {_ROUTED_SQL},
g AS (
  SELECT performance_id, supplier_id, po_number, CAST(delivery_date AS DATE) AS delivery_date,
         CAST(promised_date AS DATE) AS promised_date,
         CASE WHEN trim(quality_rating) <> '' THEN TRY_CAST(trim(quality_rating) AS DECIMAL(2,1)) END AS quality_rating,
         CASE WHEN trim(qty_delivered) <> '' THEN TRY_CAST(trim(qty_delivered) AS BIGINT) END AS qty_delivered,
         CASE WHEN trim(qty_rejected) <> '' THEN TRY_CAST(trim(qty_rejected) AS BIGINT) END AS qty_rejected,
         strftime(CAST(delivery_date AS DATE), '%Y-%m') AS performance_month
  FROM routed WHERE route = 'good'
),
s AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY supplier_id, po_number, delivery_date
                                 ORDER BY performance_id DESC NULLS LAST, promised_date DESC NULLS LAST,
                                          quality_rating DESC NULLS LAST, qty_delivered DESC NULLS LAST,
                                          qty_rejected DESC NULLS LAST, performance_month DESC NULLS LAST) AS rn
    FROM g) WHERE rn = 1
)
SELECT t.performance_id, t.supplier_id, t.po_number, t.delivery_date,
       CASE WHEN s.supplier_id IS NULL THEN t.promised_date ELSE s.promised_date END AS promised_date,
       CASE WHEN s.supplier_id IS NULL THEN t.quality_rating ELSE s.quality_rating END AS quality_rating,
       CASE WHEN s.supplier_id IS NULL THEN t.qty_delivered ELSE s.qty_delivered END AS qty_delivered,
       CASE WHEN s.supplier_id IS NULL THEN t.qty_rejected ELSE s.qty_rejected END AS qty_rejected,
       CASE WHEN s.supplier_id IS NULL THEN t.performance_month ELSE s.performance_month END AS performance_month
FROM supplier_performance t
LEFT JOIN s ON s.supplier_id = t.supplier_id AND s.po_number = t.po_number AND s.delivery_date = t.delivery_date
UNION ALL
SELECT s.performance_id, s.supplier_id, s.po_number, s.delivery_date, s.promised_date, s.quality_rating,
       s.qty_delivered, s.qty_rejected, s.performance_month
FROM s
WHERE NOT EXISTS (SELECT 1 FROM supplier_performance t WHERE t.supplier_id = s.supplier_id
                  AND t.po_number = s.po_number AND t.delivery_date = s.delivery_date)
"""


def _written(spark: SparkSession, path: str) -> DataFrame | None:
    """Rows that earlier loads wrote under ``path``, or None before the first load."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    if not hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath):
        return None
    return spark.read.parquet(path)


def _run_of(runs: DataFrame | None, batch: str) -> int:
    """The run id of a batch: the one it already has, else the next."""
    if runs is None:
        return 1
    own = F.max(F.when(F.col("batch_id") == batch, F.col("run_id")))
    row = runs.agg(own.alias("own"), F.max("run_id").alias("last")).first()
    return int(row["own"] or (row["last"] or 0) + 1)


def load_deliveries(spark: SparkSession, feed: DataFrame, orders: DataFrame, suppliers: DataFrame,
                    target: DataFrame, out_dir: str, as_of: datetime) -> dict[str, object]:
    """The whole delivery load, writing every output under ``out_dir``.

    Staging rows (less those whose dates are missing or misshapen) and error log entries go to the
    batch's own partition (``batch_id=...``), replaced on a rerun of the same batch; the updated
    delivery table is written as a new snapshot under ``supplier_performance/batch_id=...``; the
    run log gets one row per batch. A new batch's error and run ids continue after those of earlier
    runs; a batch that is run again keeps its run id, and its error ids follow the runs before it. Rerunning any
    batch therefore changes nothing: the upsert is idempotent and every write replaces the batch's own files.
    """
    started = datetime.now()
    batch = dl.batch_id(as_of)
    out = out_dir.rstrip("/")
    runs, logged = _written(spark, f"{out}/etl_run_log"), _written(spark, f"{out}/etl_error_log")
    run_id = _run_of(runs, batch)
    if runs is not None and logged is not None:
        logged = logged.join(runs.filter(F.col("run_id") < run_id).select("batch_id"), "batch_id", "left_semi")
    classified = dl.classify(feed, orders, suppliers).persist()
    try:
        dynamic = {"partitionOverwriteMode": "dynamic"}
        staged = dl.purge_bad_dates(dl.stage(classified, batch, as_of), batch)
        staged.write.mode("overwrite").options(**dynamic).partitionBy("batch_id") \
            .parquet(f"{out}/stg_supplier_delivery")
        errors = dl.error_log(classified, batch, as_of, logged)
        errors.write.mode("overwrite").options(**dynamic).partitionBy("batch_id").parquet(f"{out}/etl_error_log")
        merged = dl.merge_deliveries(target, dl.typed_deliveries(classified))
        snapshot = f"{out}/supplier_performance/batch_id={batch}"
        merged.write.mode("overwrite").parquet(snapshot)
        counts = dl.route_counts(classified)
    finally:
        classified.unpersist()
    run = dl.run_log_row(spark, run_id, batch, started, datetime.now(), "SUCCESS", counts)
    run.withColumn("batch_id", F.lit(batch)).write.mode("overwrite").options(**dynamic) \
        .partitionBy("batch_id").parquet(f"{out}/etl_run_log")
    return {"batch_id": batch, "snapshot": snapshot, "counts": counts, "run_id": run_id}


def parse_delivery_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The waiting delivery files' lines, split into their fields, with malformed lines set apart whole."""
    lines = spark.read.parquet(table_path(base_dir, "delivery_file_lines"))
    return split_lines(dl.counted_rows(lines))


PARSE_DELIVERY_FILES_SQL = f"""
WITH l AS (
  SELECT file_name, line_no, regexp_replace(line, '\\r$', '') AS raw_line FROM delivery_file_lines
  WHERE line_no > 1 AND regexp_matches(file_name, '^Supplier_.*[.]csv$')
), f AS (SELECT *, string_split(raw_line, ',') AS f FROM l)
SELECT file_name, CAST(line_no AS INTEGER) AS line_no, CASE WHEN len(f) = 9 THEN 'ok' ELSE 'malformed' END AS status,
       CAST(len(f) AS INTEGER) AS field_count,
       {", ".join(f"CASE WHEN len(f) = 9 THEN f[{i + 1}] END AS {name}" for i, name in enumerate(DELIVERY_FIELDS))},
       raw_line
FROM f
"""


def load_product_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily summary of good products per category and creation date."""
    validated = pf.validate(pf.clean(read_table(spark, base_dir, "product_feed")))
    return pf.daily_summary(pf.good_products(validated))


def product_feed_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rejected product feed rows as read, with error code and description."""
    return pf.rejects(pf.validate(pf.clean(read_table(spark, base_dir, "product_feed"))))


def load_product_feed_files(feed: DataFrame, out_dir: str) -> dict[str, int]:
    """The product feed load: rejects and the daily summary as headered delimited files; returns counts."""
    validated = pf.validate(pf.clean(feed)).persist()
    try:
        out = out_dir.rstrip("/")
        write_delimited(pf.rejects(validated), f"{out}/product_rejects")
        write_delimited(pf.daily_summary(pf.good_products(validated)), f"{out}/product_daily_summary")
        row = validated.agg(F.count(F.lit(1)).alias("n"), F.count("error_code").alias("rejected")).first()
    finally:
        validated.unpersist()
    return {"read": int(row["n"]), "rejected": int(row["rejected"]), "good": int(row["n"] - row["rejected"])}


_PRODUCT_CHECKED_SQL = r"""
c AS (
  SELECT *, trim(product_id) AS pid, trim(category) AS cat,
         CASE WHEN regexp_matches(trim(unit_cost), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
              THEN TRY_CAST(trim(unit_cost) AS DECIMAL(10,2)) END AS cost,
         CASE WHEN regexp_matches(trim(weight_kg), '^[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)$')
              THEN TRY_CAST(trim(weight_kg) AS DECIMAL(10,3)) END AS weight,
         CASE WHEN regexp_matches(trim(created_date), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN CAST(try_strptime(trim(created_date), '%Y-%m-%d') AS DATE) END AS cdate
  FROM product_feed
),
v AS (
  SELECT *, CASE
      WHEN pid IS NULL OR pid = '' THEN 1
      WHEN cost < 0 THEN 2
      WHEN weight IS NULL OR weight <= 0 THEN 3
      WHEN automotive_grade IS NULL OR automotive_grade NOT IN ('Y', 'N') THEN 4
      WHEN (trim(unit_cost) <> '' AND cost IS NULL) OR (trim(created_date) <> '' AND cdate IS NULL) THEN 0
    END AS code
  FROM c
)"""

LOAD_PRODUCT_FEED_SQL = f"""
WITH {_PRODUCT_CHECKED_SQL}
SELECT cat AS categories, cdate AS created_date, CAST(SUM(weight) AS DECIMAL(20,3)) AS total_weight,
       CAST(CASE WHEN count(cost) > 0
                 THEN ((2 * SUM(CAST(cost * 100 AS HUGEINT)) + count(cost)) // (2 * count(cost))) / 100.0 END
            AS DECIMAL(10,2)) AS avg_unit_cost,
       count(*) AS product_count
FROM v WHERE code IS NULL GROUP BY 1, 2
"""

PRODUCT_FEED_REJECTS_SQL = f"""
WITH {_PRODUCT_CHECKED_SQL}
SELECT product_id, product_name, category, unit_cost, weight_kg, automotive_grade, active_status, created_date,
       last_updated_date, CAST(code AS INTEGER) AS error_code,
       CASE code WHEN 1 THEN 'Missing Product ID' WHEN 2 THEN 'Negative Unit Cost'
                 WHEN 3 THEN 'Invalid or Missing Weight' WHEN 4 THEN 'Invalid Automotive Grade'
                 ELSE 'Unknown Error' END AS error_description
FROM v WHERE code IS NOT NULL
"""
