"""Declared schemas of the stored tables, the feeds and the logs the jobs write.

Schemas are never inferred. Every field is nullable because file sources cannot enforce NOT NULL;
the declared NOT NULL, length, range and domain rules live in ``stockflow.operators.quality``.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S = StringType()
L = LongType()
I = IntegerType()
D = DateType()
TS = TimestampNTZType()

LOCATIONS = _schema(
    ("location_id", S), ("location_name", S), ("location_type", S), ("country", S),
    ("specialization", S), ("l_capacity", L), ("active_status", S),
)

SUPPLIERS = _schema(
    ("supplier_id", S), ("supplier_name", S), ("country", S), ("supplier_type", S),
    ("quality_rating", DecimalType(2, 1)), ("lead_time_days", I), ("payment_terms", S),
    ("certification", S), ("active_status", S),
)

PRODUCTS = _schema(
    ("product_id", S), ("product_name", S), ("categories", S), ("unit_cost", DecimalType(10, 2)),
    ("weight_kg", DecimalType(10, 3)), ("automotive_grade", S), ("active_status", S),
    ("created_date", D), ("last_updated_date", D),
)

INVENTORY_MASTER = _schema(
    ("inventory_id", S), ("product_id", S), ("location_id", S), ("current_stock", L),
    ("reorder_level", L), ("max_stock_level", L), ("safety_stock", L), ("last_movement", TS),
    ("unit_cost", DecimalType(10, 2)),
)

INVENTORY_TRANSACTIONS = _schema(
    ("transaction_id", S), ("product_id", S), ("location_id", S), ("transaction_type", S),
    ("quantity", L), ("unit_cost", DecimalType(10, 2)), ("transaction_date", TS),
    ("reference_no", S), ("created_by", S),
)

PURCHASE_ORDERS = _schema(
    ("po_number", S), ("supplier_id", S), ("order_date", D), ("expected_date", D),
    ("actual_date", D), ("total_amount", DecimalType(12, 2)), ("order_status", S), ("created_by", S),
)

PO_LINE_ITEMS = _schema(
    ("line_id", S), ("po_number", S), ("product_id", S), ("quantity", L),
    ("unit_price", DecimalType(12, 2)),
)

SUPPLIER_PERFORMANCE = _schema(
    ("performance_id", S), ("supplier_id", S), ("po_number", S), ("delivery_date", D),
    ("promised_date", D), ("quality_rating", DecimalType(2, 1)), ("qty_delivered", L),
    ("qty_rejected", L), ("performance_month", S),
)

# The nine text fields of a supplier delivery file, in file order.
DELIVERY_FIELDS = [
    "performance_id", "supplier_id", "po_number", "delivery_date", "promised_date",
    "quality_rating", "qty_delivered", "qty_rejected", "performance_month",
]

DELIVERY_FEED = _schema(("file_name", S), ("line_no", I), *[(f, S) for f in DELIVERY_FIELDS])

# The nine text fields of the production product file, in file order.
PRODUCT_FEED_FIELDS = [
    "product_id", "product_name", "category", "unit_cost", "weight_kg", "automotive_grade",
    "active_status", "created_date", "last_updated_date",
]

PRODUCT_FEED = _schema(*[(f, S) for f in PRODUCT_FEED_FIELDS])

TRANSFER_REQUESTS = _schema(
    ("request_seq", L), ("product_id", S), ("from_location", S), ("to_location", S),
    ("quantity", L), ("approved_by", S), ("requested_at", TS),
)

INVENTORY_CHANGES = _schema(
    ("change_seq", L), ("op", S), ("inventory_id", S), ("product_id", S), ("location_id", S),
    ("current_stock", L), ("reorder_level", L), ("max_stock_level", L), ("safety_stock", L),
    ("last_movement", TS), ("unit_cost", DecimalType(10, 2)), ("changed_at", TS), ("changed_by", S),
)

# Tables the jobs write.

STOCK_TRANSFERS = _schema(
    ("transfer_id", S), ("product_id", S), ("from_location", S), ("to_location", S),
    ("quantity", L), ("transfer_date", TS), ("status", S), ("approved_by", S),
)

RND_PROJECTS = _schema(
    ("project_id", S), ("project_name", S), ("product_line", S), ("start_date", D),
    ("target_date", D), ("budget_allocated", DecimalType(14, 2)), ("budget_spent", DecimalType(14, 2)),
    ("project_status", S), ("r_description", S),
)

RND_ALLOCATION = _schema(
    ("allocation_id", S), ("project_id", S), ("product_id", S), ("allocated_qty", L),
    ("allocation_date", D), ("consumed_qty", L), ("status", S),
)

AUDIT_TRAIL = _schema(
    ("audit_id", S), ("table_name", S), ("operation_type", S), ("old_values", S),
    ("new_values", S), ("changed_by", S), ("change_date", TS),
)

REORDER_ALERTS = _schema(
    ("alert_id", S), ("product_id", S), ("location_id", S), ("current_stock", L),
    ("reorder_level", L), ("alerted_on", TS), ("created_by", S),
)

STG_SUPPLIER_DELIVERY = _schema(
    ("batch_id", S), ("performance_id", S), ("supplier_id", S), ("po_number", S),
    ("delivery_date_txt", S), ("promised_date_txt", S), ("quality_rating_txt", S),
    ("qty_delivered_txt", S), ("qty_rejected_txt", S), ("performance_month", S), ("load_ts", TS),
    ("file_name", S), ("line_no", I),
)

# Alerts, transfers, staged deliveries and load errors in one table; log_name tells which log a row belongs to.
JOB_LOG = _schema(
    ("entry_id", S), ("log_name", S), ("entry_ts", TS), ("entered_by", S), ("product_id", S), ("location_id", S),
    ("current_stock", L), ("reorder_level", L), ("from_location", S), ("to_location", S), ("quantity", L),
    ("status", S), ("batch_id", S), ("performance_id", S), ("supplier_id", S), ("po_number", S),
    ("delivery_date_txt", S), ("promised_date_txt", S), ("quality_rating_txt", S), ("qty_delivered_txt", S),
    ("qty_rejected_txt", S), ("performance_month", S), ("package_name", S), ("src_file", S), ("err_stage", S),
    ("err_code", S), ("err_column", S), ("err_message", S),
)

ETL_RUN_LOG = _schema(
    ("run_id", L), ("package_name", S), ("start_ts", TS), ("end_ts", TS), ("status", S),
    ("message", S), ("rows_read", L), ("rows_good", L), ("rows_rejected", L),
)

ETL_ERROR_LOG = _schema(
    ("err_id", L), ("batch_id", S), ("file_name", S), ("line_no", I), ("err_code", S),
    ("err_column", S), ("package_name", S), ("err_stage", S), ("err_message", S), ("logged_ts", TS),
)

SCHEMAS: dict[str, StructType] = {
    "locations": LOCATIONS,
    "suppliers": SUPPLIERS,
    "products": PRODUCTS,
    "inventory_master": INVENTORY_MASTER,
    "inventory_transactions": INVENTORY_TRANSACTIONS,
    "purchase_orders": PURCHASE_ORDERS,
    "po_line_items": PO_LINE_ITEMS,
    "supplier_performance": SUPPLIER_PERFORMANCE,
    "delivery_feed": DELIVERY_FEED,
    "product_feed": PRODUCT_FEED,
    "transfer_requests": TRANSFER_REQUESTS,
    "inventory_changes": INVENTORY_CHANGES,
    "stock_transfers": STOCK_TRANSFERS,
    "rnd_projects": RND_PROJECTS,
    "rnd_allocation": RND_ALLOCATION,
    "audit_trail": AUDIT_TRAIL,
    "job_log": JOB_LOG,
    "reorder_alerts": REORDER_ALERTS,
    "stg_supplier_delivery": STG_SUPPLIER_DELIVERY,
    "etl_run_log": ETL_RUN_LOG,
    "etl_error_log": ETL_ERROR_LOG,
}

__all__ = ["SCHEMAS", "DELIVERY_FIELDS", "PRODUCT_FEED_FIELDS", "BooleanType"]
