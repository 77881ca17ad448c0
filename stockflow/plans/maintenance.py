"""Named table maintenance jobs: declared-rule checks, duplicate keys, orphans, id repair, line totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import quality as q
from stockflow.sources import load_tables, read_table

STORED = ["locations", "suppliers", "products", "inventory_master", "inventory_transactions", "purchase_orders",
          "po_line_items", "supplier_performance"]


def validate_master_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every violation of the stored tables' declared rules: (table_name, row_key, rule, column_name, value)."""
    return q.validate_tables(load_tables(spark, base_dir, STORED))


def validate_operational_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every violation of the log tables' rules: (checked_table, row_id, column_name, rule)."""
    return q.validate_logs(load_tables(spark, base_dir, ["audit_trail", "etl_run_log", "job_log", "products", "locations"]))


def _log_rule_sql(table: str, rules: q.TableRules) -> list[str]:
    source = table if table in ("audit_trail", "etl_run_log") else f"job_log WHERE log_name = '{table}'"
    key = {"audit_trail": "audit_id", "etl_run_log": "run_id"}.get(table, "entry_id")
    broken = [(c, "not_null", f"{c} IS NULL") for c in rules.not_null]
    broken += [(c, "too_long", f"length({c}) > {width}") for c, width in rules.lengths.items()]
    if table == "stock_transfers":
        broken += [("quantity", "out_of_range", "quantity < 0")]
        broken += [(c, "orphan", f"{c} IS NOT NULL AND {c} NOT IN (SELECT {parent_key} FROM {parent})")
                   for _, c, parent, parent_key in q.LOG_REFERENCES]
    return [f"SELECT '{table}' AS checked_table, CAST({key} AS VARCHAR) AS row_id, '{c}' AS column_name, "
            f"'{rule}' AS rule FROM (SELECT * FROM {source}) WHERE {condition}" for c, rule, condition in broken]


VALIDATE_OPERATIONAL_TABLES_SQL = "\nUNION ALL\n".join(
    part for table, rules in q.LOG_RULES.items() for part in _log_rule_sql(table, rules))


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Key values held by more than one row, per table and key."""
    return q.duplicate_keys(load_tables(spark, base_dir, STORED))


DUPLICATE_KEYS_SQL = """
SELECT 'products' AS table_name, product_id AS key_value, count(*) AS copies FROM products
GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'inventory_master', inventory_id, count(*) FROM inventory_master GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'inventory_master:position', product_id || '|' || location_id, count(*) FROM inventory_master
  GROUP BY product_id, location_id HAVING count(*) > 1
UNION ALL SELECT 'inventory_transactions', transaction_id, count(*) FROM inventory_transactions
  GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'purchase_orders', po_number, count(*) FROM purchase_orders GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'po_line_items', line_id, count(*) FROM po_line_items GROUP BY 2 HAVING count(*) > 1
UNION ALL SELECT 'supplier_performance', performance_id, count(*) FROM supplier_performance
  GROUP BY 2 HAVING count(*) > 1
"""


def orphan_references(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose non-null foreign key has no parent row."""
    return q.orphan_references(load_tables(spark, base_dir, STORED))


def _orphan_sql(child: str, key: str, column: str, parent: str, parent_key: str) -> str:
    return (f"SELECT DISTINCT '{child}' AS child_table, CAST({key} AS VARCHAR) AS child_key, "
            f"'{column}' AS fk_column, CAST({column} AS VARCHAR) AS value FROM {child} c "
            f"WHERE {column} IS NOT NULL AND NOT EXISTS "
            f"(SELECT 1 FROM {parent} p WHERE p.{parent_key} = c.{column})")


_FIRST_COLUMN = {"inventory_master": "inventory_id", "inventory_transactions": "transaction_id",
                 "purchase_orders": "po_number", "supplier_performance": "performance_id",
                 "po_line_items": "line_id"}

ORPHAN_REFERENCES_SQL = "\nUNION ALL\n".join(
    _orphan_sql(child, _FIRST_COLUMN[child], column, parent, parent_key)
    for child, column, parent, parent_key in q.REFERENCES)


def remap_outputs(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Repaired products and child tables, the per-product summary, and orphans after the repair."""
    return q.remap_product_ids(load_tables(spark, base_dir, STORED))


def remap_product_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per irregular product id: its regular form and the child rows that refer to it."""
    return remap_outputs(spark, base_dir)["summary"]


REMAP_PRODUCT_IDS_SQL = """
WITH i AS (SELECT product_id AS old_product_id, upper(trim(product_id)) AS regular FROM products
           WHERE product_id <> upper(trim(product_id))),
m AS (
  SELECT *, CASE WHEN NOT EXISTS (SELECT 1 FROM products o WHERE o.product_id = i.regular)
                  AND old_product_id = (SELECT min(j.old_product_id) FROM i j WHERE j.regular = i.regular)
                 THEN regular END AS new_product_id
  FROM i
)
SELECT old_product_id, new_product_id,
       (SELECT count(*) FROM inventory_master i
         WHERE i.product_id = m.old_product_id OR i.product_id = m.regular) AS positions,
       (SELECT count(DISTINCT transaction_id) FROM inventory_transactions t
         WHERE t.product_id = m.old_product_id OR t.product_id = m.regular) AS transactions,
       (SELECT count(*) FROM po_line_items l
         WHERE l.product_id = m.old_product_id OR l.product_id = m.regular) AS lines
FROM m
"""


def po_line_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each purchase order line with quantity x unit price."""
    return q.line_totals(read_table(spark, base_dir, "po_line_items"))


PO_LINE_TOTALS_SQL = """
SELECT line_id, po_number, product_id, quantity, unit_price,
       CAST(CAST(quantity AS DECIMAL(20,0)) * unit_price AS DECIMAL(14,2)) AS line_total
FROM po_line_items
"""
