"""Stock transfers between locations: checks against the stored snapshot, and ordered application.

A rejected request changes what later ones see, so running sums alone don't tell the outcomes. They do
bound the stock before each request: every open request earlier on moves its quantity or nothing. A
request that passes, or fails, at all stocks within its bounds is settled, in parallel with all others,
and narrows the bounds of the next round. The sums are prefix sums over range partitions, so a product
or position with very many requests is split. Once few requests are open, they are replayed in order per
product, with the settled moves already in their stocks; a task holds one number per location of one product.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockflow.functions.columns import row_text
from stockflow.operators.ids import assign_ids, sums_before
from stockflow.operators.movements import unique_positions
from stockflow.operators.outputs import Outputs
from stockflow.operators.replenishment import INVENTORY_COLUMNS, ntz
from stockflow.session import checkpoint_root

# Checks in the order applied: reason and error code (None where the rule is a table check).
TRANSFER_CHECKS = [
    ("no_source", -20003),
    ("below_safety", -20001),
    ("no_destination", -20002),
    ("over_max", -20004),
    ("negative_stock", None),
    ("negative_quantity", None),
]
CODES = dict(TRANSFER_CHECKS)
#: Outcome of a request that isn't settled yet.
OPEN = "open"

RESULT_COLUMNS = ["request_seq", "product_id", "from_location", "to_location", "quantity", "status",
                  "error_code", "reason", "from_stock_after", "to_stock_after"]


def validate_transfers(requests: DataFrame, inv: DataFrame) -> DataFrame:
    """Check each request on its own against the stored positions; first failing check wins."""
    inv = unique_positions(inv)
    src = inv.select("product_id", F.col("location_id").alias("from_location"),
                     F.col("current_stock").alias("_s_stock"), F.col("safety_stock").alias("_s_safety"),
                     F.lit(True).alias("_s_found"))
    dst = inv.select("product_id", F.col("location_id").alias("to_location"),
                     F.col("current_stock").alias("_d_stock"), F.col("max_stock_level").alias("_d_max"),
                     F.lit(True).alias("_d_found"))
    df = requests.join(src, ["product_id", "from_location"], "left").join(dst, ["product_id", "to_location"], "left")
    q = F.col("quantity")
    conds = [
        F.col("_s_found").isNull(),
        F.col("_s_stock") - q < F.col("_s_safety"),
        F.col("_d_found").isNull(),
        F.col("_d_stock") + q > F.col("_d_max"),
        F.col("_s_stock") - q < 0,
        q < 0,
    ]
    reason = None
    code = None
    for cond, (name, err) in zip(conds, TRANSFER_CHECKS):
        reason = F.when(cond, name) if reason is None else reason.when(cond, name)
        code = F.when(cond, F.lit(err)) if code is None else code.when(cond, F.lit(err))
    ok = reason.isNull()
    same = F.col("from_location") == F.col("to_location")
    df = df.withColumns({
        "status": F.when(ok, "ACCEPTED").otherwise("REJECTED"),
        "error_code": code.cast("int"),
        "reason": reason,
        "from_stock_after": F.when(ok, F.when(same, F.col("_s_stock")).otherwise(F.col("_s_stock") - q)),
        "to_stock_after": F.when(ok, F.when(same, F.col("_d_stock")).otherwise(F.col("_d_stock") + q)),
    })
    return df.select(*RESULT_COLUMNS)


def _moved():
    """Units that leave the source and reach the destination; none if they coincide."""
    return F.when(F.col("from_location") != F.col("to_location"), F.col("quantity")).otherwise(0)


def _with_stock(requests: DataFrame, inv: DataFrame) -> DataFrame:
    """Requests with the stored stock and limits at both ends, each with its outcome so far.

    A request without a quantity passes every comparison, so its outcome is known. One with a negative
    quantity is refused, though its reason is still open.
    """
    inv = unique_positions(inv)
    source = inv.select("product_id", F.col("location_id").alias("from_location"), F.col("current_stock").alias("from_start"),
                        F.col("safety_stock").alias("from_safety"), F.lit(True).alias("from_found"))
    target = inv.select("product_id", F.col("location_id").alias("to_location"), F.col("current_stock").alias("to_start"),
                        F.col("max_stock_level").alias("to_max"), F.lit(True).alias("to_found"))
    outcome = F.when(F.col("quantity").isNotNull(), OPEN).when(F.col("from_found").isNull(), "no_source").when(
        F.col("to_found").isNull(), "no_destination")
    return (requests.select("request_seq", "product_id", "from_location", "to_location", "quantity", "approved_by")
            .join(source, ["product_id", "from_location"], "left").join(target, ["product_id", "to_location"], "left")
            .withColumns({"from_stock": F.col("from_start"), "to_stock": F.col("to_start"),
                          "outcome": outcome, "refused": F.coalesce(F.col("quantity") < 0, F.lit(False))}))


def _with_bounds(rows: DataFrame, wanted, partitions: int | None = None) -> DataFrame:
    """The ``wanted`` rows with both stocks brought up to date by all earlier rows, and their bounds.

    Accepted requests move their quantity. Open ones move it or nothing: the lowest possible stock counts
    their withdrawals, the highest their deliveries.
    """
    accepted, pending = F.col("outcome").isNull(), F.col("outcome").eqNullSafe(OPEN) & ~F.col("refused")
    nothing = F.lit(None).cast("bigint")

    def end(side: str, sign: int):
        possible = F.when(pending, sign * _moved())
        return F.struct(F.lit(side).alias("side"), F.col(f"{side}_location").alias("location_id"),
                        F.when(accepted, sign * _moved()).alias("known"), (possible if sign < 0 else nothing).alias("less"),
                        (possible if sign > 0 else nothing).alias("more"), (accepted & _moved().isNull()).cast("bigint").alias("unknown"))

    ends = (rows.select("product_id", "request_seq", F.when(wanted, F.struct("*")).alias("row"),
                        F.explode(F.array(end("from", -1), end("to", 1))).alias("end"))
            .select("product_id", "request_seq", "row", "end.*"))
    sums = ["known", "less", "more", "unknown"]
    before = sums_before(ends, ["product_id", "location_id"], ["request_seq", "side"], sums, partitions)
    both = before.where("row IS NOT NULL").groupBy("request_seq").agg(
        F.first("row").alias("row"), *[F.max(F.when(F.col("side") == side, F.struct(*sums))).alias(side) for side in ("from", "to")])
    found = both.select("row.*", "from", "to")
    for side in ("from", "to"):
        stock = F.when(F.col(f"{side}.unknown") == 0, F.col(f"{side}_stock") + F.col(f"{side}.known"))
        found = found.withColumn(f"{side}_stock", stock).withColumns(
            {f"{side}_low": F.col(f"{side}_stock") + F.col(f"{side}.less"), f"{side}_high": F.col(f"{side}_stock") + F.col(f"{side}.more")})
    return found


def _decided(rows: DataFrame) -> DataFrame:
    """Give each open request the outcome that all stocks within its bounds lead to.

    Where they agree that it fails but not on the first check to fail, it is ``refused`` and stays open.
    """
    q = F.col("quantity")
    # For each check: whether it fails at the best possible stock, and at the worst.
    checks = {
        "no_source": [F.col("from_found").isNull()] * 2,
        "below_safety": [F.col(f"from_{at}") - q < F.col("from_safety") for at in ("high", "low")],
        "no_destination": [F.col("to_found").isNull()] * 2,
        "over_max": [F.col(f"to_{at}") + q > F.col("to_max") for at in ("low", "high")],
        "negative_stock": [F.col(f"from_{at}") - q < 0 for at in ("high", "low")],
        "negative_quantity": [q < 0] * 2,
    }
    outcome, refused = F.when(F.lit(False), ""), F.lit(False)
    for name, _ in TRANSFER_CHECKS:
        certain, possible = (F.coalesce(c, F.lit(False)) for c in checks[name])
        outcome, refused = outcome.when(certain, name).when(possible, OPEN), refused | certain
    return rows.withColumns({"outcome": outcome, "refused": refused})


FOLD_SCHEMA = ("request_seq bigint, product_id string, from_location string, to_location string, quantity bigint, "
               "approved_by string, reason string, from_stock_after bigint, to_stock_after bigint")
_KEPT = ["request_seq", "product_id", "from_location", "to_location", "quantity", "approved_by"]
_CHECKED = ["from_found", "to_found", "from_stock", "from_safety", "to_stock", "to_max"]


def _replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply requests one by one; they come by product, in request order.

    Their stocks count everything settled before. Added here are the moves of requests accepted in this
    pass: one number per location of the product at hand, None once a missing quantity made it unknown.
    """
    product, moved = None, {}

    def plus(*parts: int | None) -> int | None:
        return None if None in parts else sum(parts)

    for batch in batches:
        out = []
        rows = zip(*(batch.column(c).to_pylist() for c in ("product_id", "from_location", "to_location", "quantity", *_CHECKED)), strict=True)
        for own, source, target, q, has_source, has_target, stock, safety, goal, most in rows:
            if own != product:
                product, moved = own, {}
            units = None if q is None else -q
            stock, goal = plus(stock, moved.get(source, 0)), plus(goal, moved.get(target, 0))
            left, filled = plus(stock, units), plus(goal, q)
            if not has_source:
                reason = "no_source"
            elif left is not None and safety is not None and left < safety:
                reason = "below_safety"
            elif not has_target:
                reason = "no_destination"
            elif filled is not None and most is not None and filled > most:
                reason = "over_max"
            elif left is not None and left < 0:
                reason = "negative_stock"
            elif q is not None and q < 0:
                reason = "negative_quantity"
            elif source == target:
                out.append((None, stock, goal))
                continue
            else:
                moved[source], moved[target] = plus(moved.get(source, 0), units), plus(moved.get(target, 0), q)
                out.append((None, left, filled))
                continue
            out.append((reason, None, None))
        reasons, left, filled = zip(*out, strict=True) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in _KEPT), pa.array(reasons, pa.string()), pa.array(left, pa.int64()), pa.array(filled, pa.int64())],
            [*_KEPT, "reason", "from_stock_after", "to_stock_after"])


def fold_transfers(requests: DataFrame, inv: DataFrame, replay_rows: int = 100_000, partitions: int | None = None) -> DataFrame:
    """RESULT_COLUMNS and approved_by of every request, applied in request_seq order.

    While more than ``replay_rows`` requests are open and a round settles at least a tenth of them, they are
    settled in parallel. Those still open then are replayed in order: few enough for a moment's work even if
    all belong to one product, or as many as depend on the outcome of the one before.
    """
    checkpoint_root(requests.sparkSession)
    rows = _with_stock(requests, inv)
    columns, is_open, accepted = rows.columns, F.col("outcome") == OPEN, F.col("outcome").isNull()
    settled, open_rows, open_before = [], requests.count(), None
    while open_rows > replay_rows and (open_before is None or open_rows <= 0.9 * open_before):
        if not settled:
            settled.append(rows.where(~is_open | accepted))
        decided = _decided(_with_bounds(rows, is_open, partitions)).select(*columns).checkpoint(eager=True)
        settled.append(decided.where(~is_open | accepted))
        rows = decided.where(is_open | accepted)
        open_before, open_rows = open_rows, decided.where(is_open).count()
    if settled:
        rows = _with_bounds(rows, is_open, partitions)
    in_order = rows.select(*_KEPT, *_CHECKED).repartition("product_id").sortWithinPartitions("product_id", "request_seq")
    result = in_order.mapInArrow(_replay, FOLD_SCHEMA)
    if settled:
        result = result.checkpoint(eager=True)
        result = result.unionByName(_stocks_after(reduce(DataFrame.unionByName, settled), result, partitions))
    code = F.coalesce(*[F.when(F.col("reason") == name, number) for name, number in TRANSFER_CHECKS if number])
    return result.withColumns({"status": F.when(F.col("reason").isNull(), "ACCEPTED").otherwise("REJECTED"),
                               "error_code": code.cast("int")}).select(*RESULT_COLUMNS, "approved_by")


def _stocks_after(settled: DataFrame, replayed: DataFrame, partitions: int | None = None) -> DataFrame:
    """The settled requests with the stocks right after them, now that all outcomes are known."""
    accepted = settled.where("outcome IS NULL").withColumns({"from_stock": F.col("from_start"), "to_stock": F.col("to_start")})
    others = replayed.where("reason IS NULL").select(*_KEPT, F.lit(True).alias("refused"))
    found = _with_bounds(accepted.unionByName(others, allowMissingColumns=True), ~F.col("refused"), partitions).withColumns(
        {"from_stock_after": F.col("from_stock") - _moved(), "to_stock_after": F.col("to_stock") + _moved()})
    return (found.unionByName(settled.where("outcome IS NOT NULL"), allowMissingColumns=True)
            .select(*_KEPT, F.col("outcome").alias("reason"), "from_stock_after", "to_stock_after"))


def _position_moves(applied: DataFrame, inv: DataFrame) -> DataFrame:
    """(inventory_id, _moved, _unknown) of every position at an end of an accepted request."""
    def end(side: str, sign: int):
        return F.struct(F.col(f"{side}_location").alias("location_id"), (sign * _moved()).alias("units"))

    ends = applied.where("status = 'ACCEPTED'").select("product_id", F.explode(F.array(end("from", -1), end("to", 1))).alias("end"))
    moves = ends.groupBy("product_id", "end.location_id").agg(
        F.coalesce(F.sum("end.units"), F.lit(0)).alias("_moved"), F.count_if(F.col("end.units").isNull()).alias("_unknown"))
    held = inv.groupBy("product_id", "location_id").agg(F.min("inventory_id").alias("inventory_id"))
    return moves.join(held, ["product_id", "location_id"]).select("inventory_id", "_moved", "_unknown")


def apply_transfers(requests: DataFrame, inv: DataFrame, as_of, actor: str = "stockflow",
                    existing_transfers: DataFrame | None = None,
                    existing_audit: DataFrame | None = None) -> Outputs:
    """Ordered application with every output derived from one stored result.

    Returns ``results`` (one row per request), ``inventory`` (the new snapshot: final stocks and
    last_movement = as_of on both positions of each accepted request), ``changed`` (its new rows), ``transfers`` (a COMPLETED
    log row per accepted request, ``TRAN-`` ids) and ``audit`` (an UPDATE row per changed position).
    """
    applied = fold_transfers(requests, inv).checkpoint(eager=True)
    results = applied.select(*RESULT_COLUMNS)
    joined = inv.join(_position_moves(applied, inv), "inventory_id", "left").withColumns({
        "_touched": F.col("_moved").isNotNull(),
        "_final_stock": F.when(F.col("_unknown") == 0, F.col("current_stock") + F.col("_moved"))})
    new_inv = joined.withColumns({
        "current_stock": F.when(F.col("_touched"), F.col("_final_stock")).otherwise(F.col("current_stock")),
        "last_movement": F.when(F.col("_touched"), ntz(as_of)).otherwise(F.col("last_movement")),
    })

    def log() -> DataFrame:
        accepted = applied.filter(F.col("status") == "ACCEPTED")
        rows = accepted.select("request_seq", "product_id", "from_location", "to_location", "quantity",
                               ntz(as_of).alias("transfer_date"), F.lit("COMPLETED").alias("status"), "approved_by")
        rows = assign_ids(rows, "transfer_id", "TRAN-", 3, ["request_seq"], existing_transfers, "transfer_id")
        return rows.select("transfer_id", "product_id", "from_location", "to_location", "quantity", "transfer_date",
                           "status", "approved_by")

    def audit() -> DataFrame:
        new_values = row_text(overrides={"current_stock": F.col("_final_stock"), "last_movement": ntz(as_of)})
        rows = joined.filter(F.col("_touched")).select(
            "inventory_id",
            F.lit("INVENTORY_MASTER").alias("table_name"), F.lit("UPDATE").alias("operation_type"),
            row_text().alias("old_values"), new_values.alias("new_values"),
            F.lit(actor).alias("changed_by"), ntz(as_of).alias("change_date"))
        rows = assign_ids(rows, "audit_id", "AUD-", 12, ["inventory_id"], existing_audit, "audit_id")
        return rows.select("audit_id", "table_name", "operation_type", "old_values", "new_values", "changed_by",
                           "change_date")

    return Outputs(results=lambda: results, inventory=lambda: new_inv.select(*INVENTORY_COLUMNS), transfers=log, audit=audit,
                   changed=lambda: new_inv.filter("_touched").select(*INVENTORY_COLUMNS, F.lit(False).alias("_deleted")))


def transfer_flows(results: DataFrame) -> DataFrame:
    """Number and units of accepted transfers per (from, to) location pair."""
    return (results.filter(F.col("status") == "ACCEPTED").groupBy("from_location", "to_location")
            .agg(F.count(F.lit(1)).alias("transfers"), F.sum("quantity").cast("bigint").alias("units")))
