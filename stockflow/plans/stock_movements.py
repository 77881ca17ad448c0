"""Named stock movement jobs over a folder of stored tables: posting, ledger, transfers and keyed changes.

Default parameters: movements and transfers are posted as of 2026-01-01 00:00 by ``stockflow``.
The ``*_SQL`` constants state the results that plain SQL can state; the ordered folds (transfers
applied in request order, keyed changes in change order) are tested against a straightforward
row-by-row replay instead.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from stockflow.operators import changes as ch
from stockflow.operators import history
from stockflow.operators import movements as mv
from stockflow.operators import transfers as tr
from stockflow.operators.outputs import Outputs
from stockflow.operators.replenishment import MOVED
from stockflow.sources import read_table

AS_OF_TS = datetime(2026, 1, 1)
ACTOR = "stockflow"


def post_inventory_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accept or reject each distinct movement against the stored positions."""
    txns = read_table(spark, base_dir, "inventory_transactions").select("transaction_id", *MOVED)
    posted = mv.post_transactions(txns, read_table(spark, base_dir, "inventory_master"))
    return mv.posting_results(posted)


def post_and_stamp(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The posting job's outputs: accepted and rejected movements and the stamped inventory snapshot."""
    inv = read_table(spark, base_dir, "inventory_master")
    posted = mv.post_transactions(read_table(spark, base_dir, "inventory_transactions"), inv)
    accepted = posted.filter("status = 'ACCEPTED'")
    return {
        "results": mv.posting_results(posted),
        "accepted": accepted,
        "rejected": posted.filter("status = 'REJECTED'"),
        "inventory": mv.touch_last_movement(inv, accepted, AS_OF_TS),
    }


_UNIQUE_POSITIONS_SQL = """
positions AS (
  SELECT product_id, location_id, min(inventory_id) AS inventory_id
  FROM inventory_master GROUP BY product_id, location_id
)"""

POST_INVENTORY_TRANSACTIONS_SQL = f"""
WITH {_UNIQUE_POSITIONS_SQL},
pos AS (
  SELECT p.product_id, p.location_id, i.current_stock, i.max_stock_level, i.safety_stock
  FROM positions p JOIN inventory_master i ON i.inventory_id = p.inventory_id
),
t AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transactions),
j AS (
  SELECT t.transaction_id, t.transaction_type, t.quantity, pos.product_id IS NOT NULL AS found,
         pos.max_stock_level, pos.safety_stock,
         CASE WHEN pos.product_id IS NULL THEN NULL
              WHEN t.transaction_type = 'ISSUE' THEN pos.current_stock - abs(t.quantity)
              ELSE pos.current_stock + t.quantity END AS new_stock
  FROM t LEFT JOIN pos ON pos.product_id = t.product_id AND pos.location_id = t.location_id
),
r AS (
  SELECT *, CASE
      WHEN NOT found THEN 'no_position'
      WHEN transaction_type NOT IN ('RECEIPT', 'ISSUE', 'TRANSFER') THEN 'bad_type'
      WHEN new_stock < 0 THEN 'negative'
      WHEN new_stock > max_stock_level THEN 'over_max'
      WHEN transaction_type IN ('ISSUE', 'TRANSFER') AND new_stock < safety_stock THEN 'below_safety'
      WHEN quantity = 0 THEN 'zero_quantity' END AS reason
  FROM j
)
SELECT transaction_id, CASE WHEN reason IS NULL THEN 'ACCEPTED' ELSE 'REJECTED' END AS status,
       CAST(CASE reason WHEN 'bad_type' THEN -20001 WHEN 'negative' THEN -20002 WHEN 'over_max' THEN -20003
                        WHEN 'below_safety' THEN -20004 END AS INTEGER) AS error_code,
       reason, new_stock
FROM r
"""


def position_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movements of existing positions, with the position's inventory_id."""
    return mv.position_ledger(read_table(spark, base_dir, "inventory_transactions"),
                              read_table(spark, base_dir, "inventory_master"))


POSITION_LEDGER_SQL = f"""
WITH {_UNIQUE_POSITIONS_SQL},
t AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transactions)
SELECT p.inventory_id, t.transaction_id, t.product_id, t.location_id, t.transaction_type, t.quantity, t.unit_cost,
       t.transaction_date, t.reference_no, t.created_by
FROM t JOIN positions p ON p.product_id = t.product_id AND p.location_id = t.location_id
"""


def position_running_balance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running net movement per position in (transaction_date, transaction_id) order."""
    return mv.running_balance(read_table(spark, base_dir, "inventory_transactions"),
                              read_table(spark, base_dir, "inventory_master"))


POSITION_RUNNING_BALANCE_SQL = """
WITH t AS (
  SELECT DISTINCT ON (transaction_id) * FROM inventory_transactions t
  WHERE EXISTS (SELECT 1 FROM inventory_master i WHERE i.product_id = t.product_id AND i.location_id = t.location_id)
),
s AS (
  SELECT product_id, location_id, transaction_id, transaction_date,
         CAST(CASE WHEN transaction_type = 'ISSUE' THEN -abs(quantity)
                   WHEN transaction_type IN ('RECEIPT', 'TRANSFER') THEN quantity ELSE 0 END AS BIGINT) AS signed_qty
  FROM t
)
SELECT product_id, location_id, transaction_id, transaction_date, signed_qty,
       CAST(SUM(signed_qty) OVER (PARTITION BY product_id, location_id ORDER BY transaction_date, transaction_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_total
FROM s
"""


def transaction_rule_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """(transaction_id, rule) for every column rule a distinct movement breaks."""
    return mv.transaction_rule_violations(read_table(spark, base_dir, "inventory_transactions"))


TRANSACTION_RULE_VIOLATIONS_SQL = """
WITH t AS (SELECT DISTINCT ON (transaction_id) * FROM inventory_transactions)
SELECT transaction_id, 'type_domain' AS rule FROM t WHERE transaction_type NOT IN ('RECEIPT', 'ISSUE', 'TRANSFER')
UNION ALL SELECT transaction_id, 'quantity_zero' FROM t WHERE quantity = 0
UNION ALL SELECT transaction_id, 'unit_cost_negative' FROM t WHERE unit_cost < 0
UNION ALL SELECT transaction_id, 'id_length' FROM t
  WHERE length(transaction_id) > 20 OR length(product_id) > 20 OR length(location_id) > 20
UNION ALL SELECT transaction_id, 'reference_length' FROM t WHERE length(reference_no) > 30
UNION ALL SELECT transaction_id, 'created_by_length' FROM t WHERE length(created_by) > 50
"""


def validate_transfer_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transfer request checked alone against the stored positions."""
    return tr.validate_transfers(read_table(spark, base_dir, "transfer_requests"),
                                 read_table(spark, base_dir, "inventory_master"))


VALIDATE_TRANSFER_REQUESTS_SQL = f"""
WITH {_UNIQUE_POSITIONS_SQL},
pos AS (
  SELECT p.product_id, p.location_id, i.current_stock, i.max_stock_level, i.safety_stock
  FROM positions p JOIN inventory_master i ON i.inventory_id = p.inventory_id
),
j AS (
  SELECT r.*, s.product_id IS NOT NULL AS s_found, s.current_stock AS s_stock, s.safety_stock AS s_safety,
         d.product_id IS NOT NULL AS d_found, d.current_stock AS d_stock, d.max_stock_level AS d_max
  FROM transfer_requests r
  LEFT JOIN pos s ON s.product_id = r.product_id AND s.location_id = r.from_location
  LEFT JOIN pos d ON d.product_id = r.product_id AND d.location_id = r.to_location
),
c AS (
  SELECT *, CASE
      WHEN NOT s_found THEN 'no_source'
      WHEN s_stock - quantity < s_safety THEN 'below_safety'
      WHEN NOT d_found THEN 'no_destination'
      WHEN d_stock + quantity > d_max THEN 'over_max'
      WHEN s_stock - quantity < 0 THEN 'negative_stock'
      WHEN quantity < 0 THEN 'negative_quantity' END AS reason
  FROM j
)
SELECT request_seq, product_id, from_location, to_location, quantity,
       CASE WHEN reason IS NULL THEN 'ACCEPTED' ELSE 'REJECTED' END AS status,
       CAST(CASE reason WHEN 'no_source' THEN -20003 WHEN 'below_safety' THEN -20001
                        WHEN 'no_destination' THEN -20002 WHEN 'over_max' THEN -20004 END AS INTEGER) AS error_code,
       reason,
       CASE WHEN reason IS NULL THEN CASE WHEN from_location = to_location THEN s_stock ELSE s_stock - quantity END
            END AS from_stock_after,
       CASE WHEN reason IS NULL THEN CASE WHEN from_location = to_location THEN d_stock ELSE d_stock + quantity END
            END AS to_stock_after
FROM c
"""


def transfer_outputs(spark: SparkSession, base_dir: str) -> Outputs:
    """Ordered application: results, new inventory snapshot, transfer log and audit rows."""
    return tr.apply_transfers(read_table(spark, base_dir, "transfer_requests"),
                              read_table(spark, base_dir, "inventory_master"), AS_OF_TS, ACTOR)


def apply_stock_transfers(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per request, judged against stock left by every earlier accepted request."""
    return transfer_outputs(spark, base_dir)["results"]


def transfer_flows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accepted transfers and units per (from, to) location pair."""
    return tr.transfer_flows(apply_stock_transfers(spark, base_dir))


def change_outputs(spark: SparkSession, base_dir: str) -> Outputs:
    """Ordered keyed changes: final table, audit rows and rejected changes."""
    return ch.apply_changes(read_table(spark, base_dir, "inventory_master"),
                            read_table(spark, base_dir, "inventory_changes"))


def apply_inventory_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The inventory table after every keyed change in change_seq order."""
    return change_outputs(spark, base_dir)["inventory"]


def inventory_audit_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One audit row per applied change, with the row before and after as text."""
    return change_outputs(spark, base_dir)["audit"]


def inventory_as_of(spark: SparkSession, base_dir: str, at: datetime = datetime(2025, 7, 1)) -> DataFrame:
    """Every stock position as it stood at ``at``, from the stored table and its audit trail."""
    return history.inventory_as_of(read_table(spark, base_dir, "inventory_master"),
                                   read_table(spark, base_dir, "audit_trail"), at)


_AUDIT_VALUE = "nullif(regexp_extract({text}, '{label}=(.*?)(, [A-Z][a-z]+ [A-Za-z ]+=|$)', 1), '')"


def _audit_value(text: str, label: str) -> str:
    return _AUDIT_VALUE.format(text=text, label=label)


INVENTORY_AS_OF_SQL = f"""
WITH e AS (
  SELECT change_date, CAST(substr(audit_id, 5) AS BIGINT) AS n, old_values,
         {_audit_value('old_values', 'Product ID')} AS op, {_audit_value('old_values', 'Location ID')} AS ol,
         {_audit_value('new_values', 'Product ID')} AS np, {_audit_value('new_values', 'Location ID')} AS nl
  FROM audit_trail WHERE table_name = 'INVENTORY_MASTER' AND change_date > TIMESTAMP '2025-07-01'
),
named AS (
  SELECT op AS p, ol AS l, * FROM e WHERE op IS NOT NULL
  UNION ALL SELECT np, nl, * FROM e WHERE np IS NOT NULL
),
f AS (SELECT * FROM named QUALIFY row_number() OVER (PARTITION BY p, l ORDER BY change_date, n) = 1)
SELECT product_id, location_id, current_stock, reorder_level, max_stock_level, safety_stock,
       CAST(last_movement AS DATE) AS last_movement, unit_cost
FROM inventory_master i WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.p = i.product_id AND f.l = i.location_id)
UNION ALL
SELECT p, l, CAST({_audit_value('old_values', 'Current Stock')} AS BIGINT),
       CAST({_audit_value('old_values', 'Reorder Level')} AS BIGINT),
       CAST({_audit_value('old_values', 'Max Stock Level')} AS BIGINT),
       CAST({_audit_value('old_values', 'Safety Stock')} AS BIGINT),
       CAST({_audit_value('old_values', 'Last Movement')} AS DATE),
       CAST({_audit_value('old_values', 'Unit Cost')} AS DECIMAL(10,2))
FROM f WHERE op = p AND ol = l
"""
