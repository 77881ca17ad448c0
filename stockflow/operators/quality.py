"""Declared table rules and the checks that list every row breaking them.

File tables cannot enforce constraints, so each stored table's declared rules live here as data:
NOT NULL columns, maximum text lengths, range and domain checks, unique keys and foreign keys.
Each row states facts: the keys it holds, the keys it refers to and the row rules it breaks. The facts
of all tables meet in one aggregate (``gather_facts``), which shows repeated keys, references without a
parent and broken rules together, so a table is scanned once however many rules it has. Facts are counted
before they are shuffled, so a product that most movements refer to costs one row a task. As in SQL, a
check whose condition is NULL passes.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockflow.operators.replenishment import ntz
from stockflow.session import checkpoint_root
from stockflow.sources.schemas import SCHEMAS


@dataclass(frozen=True)
class TableRules:
    """Declared rules of one table. ``checks`` maps a rule name to (column, SQL condition that must hold)."""

    not_null: list[str]
    lengths: dict[str, int]
    checks: dict[str, tuple[str, str]] = field(default_factory=dict)
    unique: dict[str, list[str]] = field(default_factory=dict)


def _in(name: str, *values: str) -> tuple[str, str]:
    return name, f"{name} IN ({', '.join(repr(v) for v in values)})"


def _min(name: str, low: int, strict: bool = False) -> tuple[str, str]:
    return name, f"{name} {'>' if strict else '>='} {low}"


YES_NO = ("Y", "N")

# The declared rules of the stored tables: NOT NULL columns, text widths, CHECK conditions, keys.
RULES: dict[str, TableRules] = {
    "products": TableRules(
        not_null=["product_id", "product_name", "categories", "unit_cost", "weight_kg", "automotive_grade",
                  "created_date"],
        lengths={"product_id": 20, "product_name": 100, "categories": 30, "automotive_grade": 1,
                 "active_status": 1},
        checks={"unit_cost_min": _min("unit_cost", 0), "weight_positive": _min("weight_kg", 0, strict=True),
                "automotive_grade_domain": _in("automotive_grade", *YES_NO),
                "active_status_domain": _in("active_status", *YES_NO)},
        unique={"primary_key": ["product_id"]}),
    "locations": TableRules(
        not_null=["location_id", "location_name", "location_type", "country"],
        lengths={"location_id": 20, "location_name": 100, "location_type": 20, "country": 50,
                 "specialization": 100, "active_status": 1},
        checks={"location_type_domain": _in("location_type", "PLANT", "WAREHOUSE", "RND_LAB"),
                "capacity_min": _min("l_capacity", 0), "active_status_domain": _in("active_status", *YES_NO)},
        unique={"primary_key": ["location_id"]}),
    "suppliers": TableRules(
        not_null=["supplier_id", "supplier_name", "country", "supplier_type", "payment_terms", "certification"],
        lengths={"supplier_id": 20, "supplier_name": 100, "country": 50, "supplier_type": 20, "payment_terms": 30,
                 "certification": 50, "active_status": 1},
        checks={"supplier_type_domain": _in("supplier_type", "OEM", "AFTERMARKET"),
                "quality_rating_range": ("quality_rating", "quality_rating BETWEEN 1 AND 5"),
                "lead_time_min": _min("lead_time_days", 0),
                "active_status_domain": _in("active_status", *YES_NO)},
        unique={"primary_key": ["supplier_id"]}),
    "inventory_master": TableRules(
        not_null=["inventory_id", "product_id", "location_id"],
        lengths={"inventory_id": 20, "product_id": 20, "location_id": 20},
        checks={"current_stock_min": _min("current_stock", 0), "reorder_level_min": _min("reorder_level", 0),
                "max_stock_level_min": _min("max_stock_level", 0), "safety_stock_min": _min("safety_stock", 0),
                "unit_cost_min": _min("unit_cost", 0)},
        unique={"primary_key": ["inventory_id"], "position": ["product_id", "location_id"]}),
    "inventory_transactions": TableRules(
        not_null=["transaction_id", "product_id", "location_id", "transaction_type", "quantity", "transaction_date",
                  "created_by"],
        lengths={"transaction_id": 20, "product_id": 20, "location_id": 20, "transaction_type": 20,
                 "reference_no": 30, "created_by": 50},
        checks={"transaction_type_domain": _in("transaction_type", "RECEIPT", "ISSUE", "TRANSFER"),
                "quantity_nonzero": ("quantity", "quantity <> 0"), "unit_cost_min": _min("unit_cost", 0)},
        unique={"primary_key": ["transaction_id"]}),
    "purchase_orders": TableRules(
        not_null=["po_number", "supplier_id", "order_date", "expected_date", "order_status", "created_by"],
        lengths={"po_number": 20, "supplier_id": 20, "order_status": 20, "created_by": 50},
        checks={"total_amount_min": _min("total_amount", 0),
                "order_status_domain": _in("order_status", "PENDING", "DELIVERED", "CANCELLED")},
        unique={"primary_key": ["po_number"]}),
    "po_line_items": TableRules(
        not_null=["line_id", "po_number", "product_id"],
        lengths={"line_id": 20, "po_number": 20, "product_id": 20},
        checks={"quantity_positive": _min("quantity", 0, strict=True),
                "unit_price_positive": _min("unit_price", 0, strict=True)},
        unique={"primary_key": ["line_id"]}),
    "supplier_performance": TableRules(
        not_null=["performance_id", "supplier_id", "po_number", "delivery_date", "promised_date",
                  "performance_month"],
        lengths={"performance_id": 20, "supplier_id": 20, "po_number": 20, "performance_month": 7},
        checks={"quality_rating_range": ("quality_rating", "quality_rating BETWEEN 1 AND 5"),
                "qty_delivered_min": _min("qty_delivered", 0), "qty_rejected_min": _min("qty_rejected", 0)},
        unique={"primary_key": ["performance_id"]}),
}

# Text widths of the tables that jobs write their logs to.
_LOG_WIDTHS = {"product_id": 20, "location_id": 20, "from_location": 20, "to_location": 20, "status": 20,
               "entered_by": 50, "batch_id": 50, "err_code": 100, "package_name": 200, "err_stage": 200,
               "err_column": 200, "src_file": 400, "err_message": 4000}

LOG_RULES: dict[str, TableRules] = {
    "audit_trail": TableRules(
        not_null=["table_name", "operation_type"],
        lengths={"audit_id": 30, "table_name": 50, "operation_type": 20, "changed_by": 50}),
    "etl_run_log": TableRules(not_null=[], lengths={"package_name": 200, "status": 20, "message": 4000}),
    "reorder_alert_log": TableRules(
        not_null=["product_id", "location_id", "current_stock", "reorder_level"],
        lengths={"entry_id": 30, **_LOG_WIDTHS}),
    "stock_transfers": TableRules(
        not_null=["product_id", "from_location", "to_location"], lengths={"entry_id": 20, **_LOG_WIDTHS},
        checks={"quantity_min": _min("quantity", 0)}),
    "etl_error_log": TableRules(not_null=[], lengths=_LOG_WIDTHS),
}

LOG_REFERENCES = [
    ("stock_transfers", "product_id", "products", "product_id"),
    ("stock_transfers", "from_location", "locations", "location_id"),
    ("stock_transfers", "to_location", "locations", "location_id"),
]

# Foreign keys: (child table, column, parent table, parent key column).
REFERENCES = [
    ("inventory_master", "product_id", "products", "product_id"),
    ("inventory_master", "location_id", "locations", "location_id"),
    ("inventory_transactions", "product_id", "products", "product_id"),
    ("inventory_transactions", "location_id", "locations", "location_id"),
    ("purchase_orders", "supplier_id", "suppliers", "supplier_id"),
    ("supplier_performance", "supplier_id", "suppliers", "supplier_id"),
    ("supplier_performance", "po_number", "purchase_orders", "po_number"),
    ("po_line_items", "po_number", "purchase_orders", "po_number"),
    ("po_line_items", "product_id", "products", "product_id"),
]

# Keys checked for duplicates: (table, label, key columns). A composite key is shown joined by '|'.
DUPLICATE_KEYS = [
    ("products", "products", ["product_id"]),
    ("inventory_master", "inventory_master", ["inventory_id"]),
    ("inventory_master", "inventory_master:position", ["product_id", "location_id"]),
    ("inventory_transactions", "inventory_transactions", ["transaction_id"]),
    ("purchase_orders", "purchase_orders", ["po_number"]),
    ("po_line_items", "po_line_items", ["line_id"]),
    ("supplier_performance", "supplier_performance", ["performance_id"]),
]

VIOLATION_COLUMNS = ["table_name", "row_key", "rule", "column_name", "value"]


def _conditions(rules: TableRules) -> list[tuple[str, str, str]]:
    """(SQL condition of a broken row, rule, column) of every NOT NULL, length and CHECK rule."""
    return ([(f"{c} IS NULL", "not_null", c) for c in rules.not_null]
            + [(f"length({c}) > {width}", "max_length", c) for c, width in rules.lengths.items()]
            + [(f"NOT ({condition})", name, c) for name, (c, condition) in rules.checks.items()])


def _any(conditions: list[str]) -> str:
    return " OR ".join(f"coalesce({c}, false)" for c in conditions)


def row_violations(df: DataFrame, table: str, rules: TableRules) -> DataFrame:
    """One row per (row, broken NOT NULL, length or CHECK rule) in a single pass.

    Rows that break nothing (nearly all of them) are dropped by one filter before any per-row
    array is built; the filter is a plain predicate inside the scan's generated code.
    """
    found = _conditions(rules)
    broken = ", ".join(f"IF({cond}, named_struct('rule', '{rule}', 'column_name', '{c}', 'value', string({c})), NULL)"
                       for cond, rule, c in found)
    return (df.filter(_any([cond for cond, _, _ in found]))
            .selectExpr(f"string({df.columns[0]}) AS row_key", f"inline(array_compact(array({broken})))")
            .select(F.lit(table).alias("table_name"), "row_key", "rule", "column_name", "value"))


def _fact(number: int, columns: list[str], reference: int = 0) -> str:
    key = ", ".join(f"string({c})" for c in columns)
    return f"named_struct('fact', {number}, 'key', array({key}), 'reference', {reference}L)"


def gather_facts(tables: dict[str, DataFrame], keys: list[tuple[str, list[str]]], references=(),
                 checks: list[tuple[str, str, str, str]] = ()) -> DataFrame:
    """What the rows of all tables say about their keys, references and rules, from one scan of each table.

    ``keys`` lists (table, key columns), among them every key that ``references`` name; ``checks`` lists
    (table, SQL condition of a broken row, rule, column). Returns (fact, key, copies, references), one row per:

    * key value: ``fact`` is the key's position in ``keys``, ``copies`` the rows that hold it (0: a lost
      reference) and ``references`` has bit i set where the i-th reference (of up to 63) names the value;
    * broken rule and (first column, value) of the rows that break it: ``fact`` is the rule's position in
      ``checks`` after all keys, ``copies`` the number of those rows.

    Expressions are SQL text: one call a table, where a column object for each rule takes thousands.
    """
    parts = []
    for name, df in tables.items():
        facts = [_fact(n, columns) for n, (table, columns) in enumerate(keys) if table == name]
        facts += [f"IF({column} IS NULL, NULL, {_fact(keys.index((parent, [parent_key])), [column], 1 << i)})"
                  for i, (child, column, parent, parent_key) in enumerate(references) if child == name]
        lists = [f"array({', '.join(facts)})"] if facts else []
        broken = [(cond, _fact(n, [df.columns[0], column]))
                  for n, (table, cond, _, column) in enumerate(checks, len(keys)) if table == name]
        if broken:
            # The list of broken rules is only built for rows that break one.
            found = ", ".join(f"IF({cond}, {fact}, NULL)" for cond, fact in broken)
            lists.append(f"IF({_any([cond for cond, _ in broken])}, array({found}), "
                         "CAST(array() AS array<struct<fact:int,key:array<string>,reference:bigint>>))")
        if lists:
            parts.append(df.selectExpr(f"inline(concat({', '.join(lists)}))").filter("fact IS NOT NULL"))
    return _union(parts).groupBy("fact", "key").agg(F.count_if(F.col("reference") == 0).alias("copies"),
                                                    F.bit_or("reference").alias("references"))


def _name_of(fact: str, names: list[str]) -> Column:
    return F.expr(f"element_at(array({', '.join(repr(n) for n in names)}), {fact} + 1)")


def _joined_key() -> Column:
    """Key columns joined by '|', NULL where one of them is."""
    return F.when(~F.exists("key", lambda k: k.isNull()), F.array_join("key", "|"))


def duplicate_keys(tables: dict[str, DataFrame], keys=DUPLICATE_KEYS) -> DataFrame:
    """Key values held by two or more rows, with the number of rows holding them (identical rows count)."""
    facts = gather_facts({table: tables[table] for table, _, _ in keys}, [(table, columns) for table, _, columns in keys])
    return facts.filter(F.col("copies") > 1).select(
        _name_of("fact", [label for _, label, _ in keys]).alias("table_name"), _joined_key().alias("key_value"), "copies")


def orphan_references(tables: dict[str, DataFrame], references=REFERENCES) -> DataFrame:
    """Child rows whose non-null foreign key has no parent; verbatim repeats give one row.

    Each child table is scanned once for all of its foreign keys: one left join per key to the
    parent's distinct key set (dimension-sized), then the failing keys are exploded.
    """
    by_child: dict[str, list[tuple[str, str, str]]] = {}
    for child, column, parent, parent_key in references:
        by_child.setdefault(child, []).append((column, parent, parent_key))
    parts = []
    for child, refs in by_child.items():
        c = tables[child]
        df = c.select(F.col(c.columns[0]).cast("string").alias("child_key"), *[col for col, _, _ in refs])
        failed = []
        for i, (column, parent, parent_key) in enumerate(refs):
            keys = tables[parent].select(F.col(parent_key).alias(f"_k{i}")).distinct() \
                .withColumn(f"_found{i}", F.lit(True))
            df = df.join(keys, F.col(column) == F.col(f"_k{i}"), "left")
            missing = F.col(column).isNotNull() & F.col(f"_found{i}").isNull()
            failed.append(F.when(missing, F.struct(F.lit(column).alias("fk_column"),
                                                   F.col(column).cast("string").alias("value"))))
        parts.append(df.select(F.lit(child).alias("child_table"), "child_key",
                               F.explode(F.array_compact(F.array(*failed))).alias("_f"))
                     .select("child_table", "child_key", "_f.fk_column", "_f.value").distinct())
    return _union(parts)


def _rows_that_refer(tables: dict[str, DataFrame], keys: list[tuple[str, list[str]]], references,
                     lost: DataFrame) -> DataFrame:
    """The child rows that hold a lost (fact, value), as violations; verbatim repeats give one row."""
    parts = []
    for child in dict.fromkeys(child for child, *_ in references):
        df = tables[child]
        held = ", ".join(f"named_struct('fact', {keys.index((parent, [parent_key]))}, 'column_name', '{column}', "
                         f"'value', string({column}))"
                         for c, column, parent, parent_key in references if c == child)
        parts.append(df.selectExpr(f"'{child}' AS table_name", f"string({df.columns[0]}) AS row_key",
                                   f"inline(array({held}))"))
    return (_union(parts).join(lost, ["fact", "value"], "left_semi")
            .select("table_name", "row_key", F.lit("foreign_key").alias("rule"), "column_name", "value").distinct())


def validate_tables(tables: dict[str, DataFrame], rules: dict[str, TableRules] = RULES,
                    references=REFERENCES) -> DataFrame:
    """Every violation of every declared rule: row rules, key uniqueness and references, one table.

    One aggregate over one scan of each table finds them all; its findings are checkpointed. Only child
    tables with references that have no parent are read again, for the rows that hold them.
    """
    rules = {table: r for table, r in rules.items() if table in tables}
    references = [r for r in references if r[0] in tables and r[2] in tables]
    unique = [(table, name, columns) for table, r in rules.items() for name, columns in r.unique.items()]
    keys = [(table, columns) for table, _, columns in unique]
    for _, _, parent, parent_key in references:
        if (parent, [parent_key]) not in keys:
            keys.append((parent, [parent_key]))
    checks = [(table, *condition) for table, r in rules.items() for condition in _conditions(r)]

    fact, copies = F.col("fact"), F.col("copies")
    is_check = fact >= len(keys)
    repeated = (fact < len(unique)) & (copies > 1)
    facts = gather_facts(tables, keys, references, checks).filter(is_check | repeated | (copies == 0))
    checkpoint_root(facts.sparkSession)
    facts = facts.checkpoint()

    names = ([(table, "duplicate_" + name, ",".join(columns)) for table, name, columns in unique]
             + [("", "", "")] * (len(keys) - len(unique)) + [(table, rule, column) for table, _, rule, column in checks])
    labels = [_name_of("fact", list(part)).alias(label)
              for label, part in zip(["table_name", "rule", "column_name"], zip(*names))]
    duplicates = facts.filter(repeated).select(*labels, _joined_key().alias("row_key"), copies.cast("string").alias("value"))
    # Equal findings were counted; each row that breaks a rule is listed again, in runs of 10,000.
    last = copies - 1
    broken = (facts.filter(is_check)
              .withColumn("_run", F.explode(F.sequence(F.lit(0).cast("bigint"), last, F.lit(10_000).cast("bigint"))))
              .withColumn("_row", F.explode(F.sequence("_run", F.least(F.col("_run") + 9_999, last))))
              .select(*labels, F.col("key")[0].alias("row_key"), F.col("key")[1].alias("value")))
    parts = [duplicates, broken]

    lost = facts.filter(copies == 0)
    failing = lost.agg(F.bit_or("references")).first()[0] or 0
    failing = [r for i, r in enumerate(references) if failing >> i & 1]
    if failing:
        parts.append(_rows_that_refer(tables, keys, failing, lost.select("fact", F.col("key")[0].alias("value"))))
    return _union(parts).select(*VIOLATION_COLUMNS)


def validate_logs(tables: dict[str, DataFrame]) -> DataFrame:
    """Violations of the log tables' rules: (checked_table, row_id, column_name, rule).

    ``tables`` holds audit_trail, etl_run_log and job_log, with products and locations for the references.
    Each log kept in job_log is checked as a table of its own.
    """
    logs = {name: tables["job_log"].filter(F.col("log_name") == name) for name in LOG_RULES if name not in tables}
    found = validate_tables({**tables, **logs}, LOG_RULES, LOG_REFERENCES)
    rule = (F.when(F.col("rule") == "max_length", "too_long").when(F.col("rule") == "quantity_min", "out_of_range")
            .when(F.col("rule") == "foreign_key", "orphan").otherwise(F.col("rule")))
    return found.select(F.col("table_name").alias("checked_table"), F.col("row_key").alias("row_id"), "column_name",
                        rule.alias("rule"))


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def line_totals(lines: DataFrame) -> DataFrame:
    """Each order line with line_total = quantity x unit_price, exact to the cent (NULL if either is NULL)."""
    total = (F.col("quantity").cast("decimal(20,0)") * F.col("unit_price")).cast("decimal(14,2)")
    return lines.select("line_id", "po_number", "product_id", "quantity", "unit_price", total.alias("line_total"))


# Tables that refer to products by product_id, repaired together with the product table.
PRODUCT_CHILDREN = ["inventory_master", "inventory_transactions", "po_line_items"]


def regular_product_id(c: str | Column = "product_id") -> Column:
    """The regular form of a product id: upper case, surrounding spaces removed."""
    return F.upper(F.trim(F.col(c) if isinstance(c, str) else c))


def product_id_mapping(products: DataFrame) -> DataFrame:
    """(old_product_id, new_product_id, regular) per irregular id.

    new is NULL where the regular form already names another product, and for all but the first, in
    code point order, of the irregular ids that share a form, so that no product id occurs twice afterwards.
    """
    ids = products.select("product_id").filter(F.col("product_id").isNotNull())
    irregular = ids.select(F.col("product_id").alias("old_product_id"), regular_product_id().alias("regular")) \
        .filter(F.col("old_product_id") != F.col("regular"))
    taken = ids.select(F.col("product_id").alias("_taken")).distinct()
    first = irregular.groupBy("regular").agg(F.min("old_product_id").alias("_first"))
    mapped = F.col("_taken").isNull() & (F.col("old_product_id") == F.col("_first"))
    return (irregular.join(first, "regular").join(taken, F.col("regular") == F.col("_taken"), "left")
            .select("old_product_id", F.when(mapped, F.col("regular")).alias("new_product_id"), "regular"))


def remap_product_ids(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Repair irregular product ids in the product table and every child table.

    Returns ``summary`` (one row per irregular product with the rows of each child that refer to
    it by either form), the repaired tables under their own names, and ``orphans`` of the
    repaired tables. The id forms are a product-sized table; joining a child to it never
    shuffles the child by a hot key more than the child's own scan does.
    """
    mapping = product_id_mapping(tables["products"])
    forms = mapping.select(F.explode(F.array("old_product_id", "regular")).alias("form"), "old_product_id")
    counts = {}
    for child in PRODUCT_CHILDREN:
        hits = tables[child].join(forms, F.col("product_id") == F.col("form"))
        if child == "inventory_transactions":
            counted = hits.groupBy("old_product_id").agg(F.count_distinct("transaction_id").alias("n"))
        else:
            counted = hits.groupBy("old_product_id").agg(F.count(F.lit(1)).alias("n"))
        counts[child] = counted
    summary = mapping.drop("regular")
    for child, label in zip(PRODUCT_CHILDREN, ["positions", "transactions", "lines"]):
        summary = summary.join(counts[child].withColumnRenamed("n", label), "old_product_id", "left")
    summary = summary.select("old_product_id", "new_product_id",
                             *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                               for c in ["positions", "transactions", "lines"]])
    out = {"summary": summary}
    moves = mapping.filter(F.col("new_product_id").isNotNull()).select(F.col("old_product_id").alias("form"), "new_product_id")
    for name in ["products", *PRODUCT_CHILDREN]:
        df = tables[name]
        repaired = (df.join(moves, F.col("product_id") == F.col("form"), "left")
                    .withColumn("product_id", F.coalesce(F.col("new_product_id"), F.col("product_id")))
                    .select(*df.columns))
        out[name] = repaired
    rest = {n: t for n, t in tables.items() if n not in out}
    out["orphans"] = orphan_references({**rest, **{n: out[n] for n in ["products", *PRODUCT_CHILDREN]}},
                                       [r for r in REFERENCES if r[0] in tables and r[2] in tables])
    return out


# Declared column defaults: "now" stands for the load time, "actor" for the loading user.
DEFAULTS: dict[str, dict[str, object]] = {
    "products": {"active_status": "Y", "created_date": "today"},
    "locations": {"active_status": "Y"},
    "suppliers": {"active_status": "Y"},
    "inventory_master": {"current_stock": 0},
    "inventory_transactions": {"transaction_date": "now"},
    "purchase_orders": {"order_date": "today"},
    "reorder_alerts": {"alerted_on": "now", "created_by": "actor"},
}


def apply_defaults(df: DataFrame, table: str, as_of, actor: str) -> DataFrame:
    """Complete incoming rows to the table's columns: an omitted column takes its declared default
    (or NULL), while a column that is present keeps its values, NULLs included. Order lines also
    get line_total = quantity x unit_price."""
    defaults = DEFAULTS.get(table, {})
    columns = []
    for f in SCHEMAS[table].fields:
        if f.name in df.columns:
            columns.append(F.col(f.name).cast(f.dataType))
            continue
        value = defaults.get(f.name)
        if value == "now":
            c = ntz(as_of)
        elif value == "today":
            c = ntz(as_of).cast("date")
        elif value == "actor":
            c = F.lit(actor)
        else:
            c = F.lit(value)
        columns.append(c.cast(f.dataType).alias(f.name))
    out = df.select(*columns)
    if table == "po_line_items":
        out = line_totals(out)
    return out
