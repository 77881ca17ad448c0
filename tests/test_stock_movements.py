"""Stock movement jobs: SQL statements where SQL states the result, row-by-row replays for the ordered folds."""

from __future__ import annotations

import random
import re
from datetime import datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stockflow.operators import changes as ch
from stockflow.operators import movements as mv
from stockflow.operators import transfers as tr
from stockflow.plans import stock_movements as sm
from stockflow.sources.schemas import INVENTORY_CHANGES, INVENTORY_MASTER, INVENTORY_TRANSACTIONS, TRANSFER_REQUESTS
from tests.oracle import assert_same

CASES = [
    (sm.post_inventory_transactions, sm.POST_INVENTORY_TRANSACTIONS_SQL),
    (sm.position_ledger, sm.POSITION_LEDGER_SQL),
    (sm.position_running_balance, sm.POSITION_RUNNING_BALANCE_SQL),
    (sm.transaction_rule_violations, sm.TRANSACTION_RULE_VIOLATIONS_SQL),
    (sm.validate_transfer_requests, sm.VALIDATE_TRANSFER_REQUESTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    base = f"{data_root}/{folder}"
    assert_same(job(spark, base), base, sql)


def _rows(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def _passes_lt(a, b) -> bool:
    """True when a < b fails the check; a comparison with a missing value passes."""
    return a is not None and b is not None and a < b


def replay_transfers(inv: list[dict], requests: list[dict]) -> tuple[dict, dict]:
    """Apply requests one at a time in request_seq order: the plain statement of the fold."""
    stock: dict[tuple, list] = {}
    for r in sorted(inv, key=lambda r: r["inventory_id"]):
        stock.setdefault((r["product_id"], r["location_id"]),
                         [r["current_stock"], r["safety_stock"], r["max_stock_level"]])
    results = {}
    for r in sorted(requests, key=lambda r: r["request_seq"]):
        q = r["quantity"]
        src = stock.get((r["product_id"], r["from_location"]))
        dst = stock.get((r["product_id"], r["to_location"]))

        def minus(a):
            return None if a is None or q is None else a - q

        if src is None:
            reason = "no_source"
        elif _passes_lt(minus(src[0]), src[1]):
            reason = "below_safety"
        elif dst is None:
            reason = "no_destination"
        elif _passes_lt(dst[2], None if dst[0] is None or q is None else dst[0] + q):
            reason = "over_max"
        elif _passes_lt(minus(src[0]), 0):
            reason = "negative_stock"
        elif q is not None and q < 0:
            reason = "negative_quantity"
        else:
            reason = None
        if reason is None and r["from_location"] != r["to_location"]:
            src[0] = minus(src[0])
            dst[0] = None if dst[0] is None or q is None else dst[0] + q
        results[r["request_seq"]] = (reason, None if reason else src[0], None if reason else dst[0])
    return results, stock


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_ordered_transfers_match_replay(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    expected, final = replay_transfers(_rows(base, "inventory_master"), _rows(base, "transfer_requests"))
    out = sm.transfer_outputs(spark, base)
    got = {r["request_seq"]: r for r in out["results"].collect()}
    assert set(got) == set(expected)
    for seq, (reason, from_after, to_after) in expected.items():
        g = got[seq]
        assert (g["reason"], g["from_stock_after"], g["to_stock_after"]) == (reason, from_after, to_after), (seq, g)
        assert g["status"] == ("ACCEPTED" if reason is None else "REJECTED")
        assert g["error_code"] == tr.CODES.get(reason)
    accepted = sum(1 for v in expected.values() if v[0] is None)
    log = out["transfers"].collect()
    assert len(log) == accepted
    assert all(re.fullmatch(r"TRAN-\d{3,}", r["transfer_id"]) and r["status"] == "COMPLETED" for r in log)
    assert len({r["transfer_id"] for r in log}) == accepted
    inv = {(r["product_id"], r["location_id"]): r for r in out["inventory"].collect()}
    for key, (stock, _, _) in final.items():
        assert inv[key]["current_stock"] == stock, key


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transfers_conserve_stock_per_product(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    before = spark.read.parquet(f"{base}/inventory_master.parquet")
    after = sm.transfer_outputs(spark, base)["inventory"]

    # A stock that is NULL absorbs what moves into or out of it, so only fully known products must balance.
    unknown = before.filter(F.col("current_stock").isNull()).select("product_id")

    def totals(df):
        known = df.join(unknown, "product_id", "left_anti")
        return {r[0]: r[1] for r in known.groupBy("product_id").agg(F.sum("current_stock")).collect()}

    assert totals(before) == totals(after)


@pytest.mark.parametrize("scale,most_replayed", [(1, 1500), (10, 200)])
def test_a_product_with_most_requests_is_settled_in_rounds(spark, monkeypatch, scale, most_replayed):
    """Requests made up for the test: most are of one product, at all limits, some without a quantity."""
    pick, made = random.Random(4), datetime(2025, 6, 1)
    inv = [(f"INV-{p}{i}", p, f"L{i}", None if i == 9 else scale * pick.randint(0, 90), 5,
            pick.choice([None, scale * 60, scale * 100]), pick.choice([None, 0, scale * 20]), made, None) for p in ("HOT", "P1", "P2") for i in range(10)]
    inv.append(("INV-Z", "HOT", "L1", 10 ** 6, 5, 10 ** 7, 0, made, None))  # a second row of one position
    reqs = [(seq, pick.choice(["HOT"] * 8 + ["P1", "P2"]), f"L{pick.randint(0, 10)}", f"L{pick.randint(0, 10)}",
             None if seq in (700, 1500) else pick.choice([-3, 0, 1, 5, 10, 20, 40]), "amy", made) for seq in range(2000)]
    names = [f.name for f in INVENTORY_MASTER], [f.name for f in TRANSFER_REQUESTS]
    expected, final = replay_transfers(*[[dict(zip(n, r, strict=True)) for r in rows] for n, rows in zip(names, (inv, reqs), strict=True)])
    replayed, whole = spark.sparkContext.accumulator(0), tr._replay

    def counted(batches):
        for batch in batches:
            replayed.add(batch.num_rows)
            yield from whole(iter([batch]))

    monkeypatch.setattr(tr, "_replay", counted)
    pick.shuffle(reqs)
    tables = spark.createDataFrame(reqs, TRANSFER_REQUESTS), spark.createDataFrame(inv, INVENTORY_MASTER)
    got = tr.fold_transfers(*tables, replay_rows=0, partitions=5).collect()
    assert {r.request_seq: (r.reason, r.from_stock_after, r.to_stock_after) for r in got} == expected
    assert replayed.value <= most_replayed
    monkeypatch.undo()
    stocks = {(r.product_id, r.location_id): r.current_stock for r in tr.apply_transfers(*tables, made)["inventory"].collect()
              if r.inventory_id != "INV-Z"}
    assert stocks == {k: v[0] for k, v in final.items()}


def test_transfers_stamp_both_positions_and_audit(spark):
    made = datetime(2025, 6, 1)
    inv = spark.createDataFrame([
        ("INV-1", "P1", "A", 100, 10, 200, 5, made, Decimal("1.50")),
        ("INV-2", "P1", "B", 20, 10, 50, 5, made, Decimal("1.50")),
        ("INV-3", "P1", "C", 0, 0, 10, 0, made, None),
        ("INV-4", "P2", "A", None, None, None, None, None, None),
    ], INVENTORY_MASTER)
    reqs = spark.createDataFrame([
        (3, "P1", "B", "A", 40, "amy", made),   # sees the stock left by request 1
        (1, "P1", "A", "B", 25, "amy", made),
        (2, "P1", "A", "C", 20, "bob", made),   # destination would exceed its maximum
        (4, "P1", "A", "A", 0, "bob", made),    # same source and destination, allowed
        (5, "P2", "A", "Z", 1, "bob", made),    # no destination
        (6, "P1", "Q", "A", 1, "bob", made),    # no source
    ], TRANSFER_REQUESTS)
    out = tr.apply_transfers(reqs, inv, datetime(2026, 1, 1), "tester")
    res = {r["request_seq"]: r for r in out["results"].collect()}
    assert res[1]["status"] == "ACCEPTED" and (res[1]["from_stock_after"], res[1]["to_stock_after"]) == (75, 45)
    assert res[2]["reason"] == "over_max" and res[2]["error_code"] == -20004
    assert res[3]["status"] == "ACCEPTED" and (res[3]["from_stock_after"], res[3]["to_stock_after"]) == (5, 115)
    assert res[4]["status"] == "ACCEPTED" and res[4]["from_stock_after"] == 115
    assert res[5]["reason"] == "no_destination"
    assert res[6]["reason"] == "no_source"
    final = {r["inventory_id"]: r for r in out["inventory"].collect()}
    assert final["INV-1"]["current_stock"] == 115 and final["INV-2"]["current_stock"] == 5
    assert final["INV-1"]["last_movement"] == datetime(2026, 1, 1)
    assert final["INV-3"]["last_movement"] == made
    audit = out["audit"].collect()
    assert sorted(r["operation_type"] for r in audit) == ["UPDATE", "UPDATE"]
    assert any("Current Stock=115" in r["new_values"] and "Current Stock=100" in r["old_values"] for r in audit)
    assert all(re.fullmatch(r"AUD-\d{12,}", r["audit_id"]) for r in audit)


# ---- keyed changes ----

IMAGE = ["product_id", "location_id", "current_stock", "reorder_level", "max_stock_level", "safety_stock",
         "last_movement", "unit_cost"]


def _text(img) -> str:
    labels = ["Product ID", "Location ID", "Current Stock", "Reorder Level", "Max Stock Level", "Safety Stock",
              "Last Movement", "Unit Cost"]
    parts = []
    for label, name, v in zip(labels, IMAGE, img):
        if v is None:
            t = ""
        elif name == "last_movement":
            t = v.strftime("%Y-%m-%d")
        elif name == "unit_cost":
            t = f"{Decimal(v):.2f}"
        else:
            t = str(v)
        parts.append(f"{label}={t}")
    return ", ".join(parts)


def replay_changes(inv: list[dict], changes: list[dict]) -> tuple[dict, dict]:
    table = {r["inventory_id"]: tuple(r[c] for c in IMAGE) for r in inv}
    audit = {}
    for c in sorted(changes, key=lambda r: r["change_seq"]):
        key, op = c["inventory_id"], c["op"]
        img = tuple(c[k] for k in IMAGE)
        held = {(v[0], v[1]): k for k, v in table.items()}
        before = table.get(key)
        if op == "INSERT":
            ok = before is None and (img[0], img[1]) not in held
        elif op == "UPDATE":
            ok = before is not None and held.get((img[0], img[1]), key) == key
        elif op == "DELETE":
            ok = before is not None
        else:
            ok = False
        if not ok:
            continue
        if op == "DELETE":
            del table[key]
            audit[c["change_seq"]] = (op, _text(before), None, c["changed_by"], c["changed_at"])
        else:
            table[key] = img
            audit[c["change_seq"]] = (op, None if before is None else _text(before), _text(img), c["changed_by"],
                                      c["changed_at"])
    return table, audit


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_keyed_changes_match_replay(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    table, audit = replay_changes(_rows(base, "inventory_master"), _rows(base, "inventory_changes"))
    out = sm.change_outputs(spark, base)
    got = {r["inventory_id"]: tuple(r[c] for c in IMAGE) for r in out["inventory"].collect()}
    assert got == table
    rows = out["audit"].collect()
    assert {r["change_seq"]: (r["operation_type"], r["old_values"], r["new_values"], r["changed_by"],
                              r["change_date"]) for r in rows} == audit
    assert len({r["audit_id"] for r in rows}) == len(rows)
    assert all(re.fullmatch(r"AUD-\d{12,}", r["audit_id"]) and r["table_name"] == "INVENTORY_MASTER" for r in rows)
    rejected = out["rejected"].count()
    assert rejected + len(rows) == len({c["change_seq"] for c in _rows(base, "inventory_changes")})


def test_a_key_with_most_changes_is_settled_in_parallel(spark):
    """Changes made up for the test: one key has most of them, a few keys compete for positions."""
    pick, made = random.Random(8), datetime(2025, 1, 1)
    homes = {f"K{i}": ("P1" if i < 5 else "P2", f"L{i}") for i in range(10)}
    inv = [(k, *homes[k], 5, 1, 9, 0, made, None) for k in ("K0", "K1", "K2", "K7")]
    rows = []
    for seq in range(1500):
        key = pick.choice(["K0"] * 12 + list(homes))
        place = homes[pick.choice(["K7", "K8"])] if key in ("K7", "K8") else homes[key]
        rows.append((seq, pick.choice(["INSERT", "UPDATE", "UPDATE", "DELETE", "MERGE"]), key, *place, seq, 1, 9, 0, None, None, made, "u"))
    names = [f.name for f in INVENTORY_MASTER], [f.name for f in INVENTORY_CHANGES]
    table, audit = replay_changes(*[[dict(zip(n, r, strict=True)) for r in t] for n, t in zip(names, (inv, rows), strict=True)])
    pick.shuffle(rows)
    stored, changes = spark.createDataFrame(inv, INVENTORY_MASTER), spark.createDataFrame(rows, INVENTORY_CHANGES)
    results = ch.change_results(stored, changes, fold_rows=0, partitions=6)
    assert {r["inventory_id"]: tuple(r[c] for c in IMAGE) for r in ch.final_table(stored, ch.changed_rows(changes, results)).collect()} == table
    found = ch.audit_rows(ch.change_outcomes(stored, changes, results)).collect()
    assert {r["change_seq"]: (r["operation_type"], r["old_values"], r["new_values"], r["changed_by"], r["change_date"])
            for r in found} == audit


def test_changes_follow_moving_keys_across_products(spark):
    made = datetime(2025, 1, 1)
    at = datetime(2025, 2, 1)
    inv = spark.createDataFrame([
        ("K1", "P1", "A", 5, 1, 10, 0, made, Decimal("2.00")),
        ("K2", "P2", "A", 7, 1, 10, 0, made, Decimal("3.00")),
    ], INVENTORY_MASTER)
    rows = [
        (1, "UPDATE", "K1", "P2", "A", 1, 1, 1, 1, None, None, at, "u"),   # P2@A is held by K2: rejected
        (2, "DELETE", "K2", "P2", "A", None, None, None, None, None, None, at, "u"),
        (3, "UPDATE", "K1", "P2", "A", 1, 1, 1, 1, None, None, at, "u"),   # now free: K1 moves to product P2
        (4, "INSERT", "K3", "P1", "A", 9, 1, 10, 0, made, Decimal("1.00"), at, "u"),  # P1@A freed by change 3
        (5, "INSERT", "K3", "P1", "B", 9, 1, 10, 0, made, None, at, "u"),  # key exists
        (6, "UPSERT", "K9", "P1", "C", 9, 1, 10, 0, made, None, at, "u"),  # unknown operation
        (7, "UPDATE", "K3", "P1", "A", 9, 1, 10, 0, made, Decimal("1.00"), at, "u"),  # no change, still applied
    ]
    changes = spark.createDataFrame(rows, INVENTORY_CHANGES)
    out = ch.apply_changes(inv, changes)
    final = {r["inventory_id"]: (r["product_id"], r["location_id"]) for r in out["inventory"].collect()}
    assert final == {"K1": ("P2", "A"), "K3": ("P1", "A")}
    rejected = {r["change_seq"]: r["reason"] for r in out["rejected"].collect()}
    assert rejected == {1: "position_taken", 5: "key_exists", 6: "unknown_op"}
    audit = {r["change_seq"]: r for r in out["audit"].collect()}
    assert sorted(audit) == [2, 3, 4, 7]
    assert audit[2]["new_values"] is None and audit[4]["old_values"] is None
    assert audit[7]["old_values"] == audit[7]["new_values"]
    assert audit[3]["old_values"].startswith("Product ID=P1, Location ID=A, Current Stock=5,")
    assert audit[3]["new_values"].endswith("Last Movement=, Unit Cost=")


def test_running_balance_splits_a_hot_position_across_partitions(spark):
    day = datetime(2025, 3, 1)
    inv = spark.createDataFrame([("I1", "HOT", "A", 0, 0, 0, 0, None, None),
                                 ("I2", "COLD", "A", 0, 0, 0, 0, None, None)], INVENTORY_MASTER)
    rows = []
    for i in range(3000):  # one position, one day, most of the movements
        kind = ["RECEIPT", "ISSUE", "TRANSFER", "ADJUST"][i % 4]
        rows.append((f"T{i:05d}", "HOT", "A", kind, (i % 7) - 3 or 1, None, day.replace(hour=i % 24), None, "u"))
    for i in range(200):
        rows.append((f"C{i:05d}", "COLD", "A", "RECEIPT", i + 1, None, day.replace(day=1 + i % 28), None, "u"))
    rows.append(rows[5])  # a re-sent copy
    txns = spark.createDataFrame(rows, INVENTORY_TRANSACTIONS)

    got = {r["transaction_id"]: r["running_total"] for r in mv.running_balance(txns, inv, partitions=6).collect()}
    expected = {}
    for pos in ("HOT", "COLD"):
        total = 0
        mine = sorted({r[0]: r for r in rows if r[1] == pos}.values(), key=lambda r: (r[6], r[0]))
        for r in mine:
            q = r[4]
            total += -abs(q) if r[3] == "ISSUE" else (q if r[3] in ("RECEIPT", "TRANSFER") else 0)
            expected[r[0]] = total
    assert got == expected


def test_snapshot_audit_joins_only_buckets_that_differ(spark):
    def snapshot(rows):
        return spark.createDataFrame([(f"I{i:04}", "P", "L", *rest) for i, rest in rows.items()], INVENTORY_MASTER)

    rows = {i: (i, 5, 9, 1, None, None) for i in range(2000)} | {7: (None, 5, 9, 1, None, None)}
    # A value that moves from one column to its neighbour, a row that goes and one that comes.
    changed = {i: r for i, r in rows.items() if i != 11} | {7: (5, None, 9, 1, None, None), 2000: (1, 1, 1, 1, None, None)}
    before, after = snapshot(rows), snapshot(changed)
    got = [(r["audit_id"], r["operation_type"]) for r in
           ch.snapshot_audit(before, after, "tester", datetime(2026, 1, 1)).orderBy("audit_id").collect()]
    assert [op for _, op in got] == ["UPDATE", "DELETE", "INSERT"]
    assert ch.snapshot_audit(before, before, "tester", datetime(2026, 1, 1)).count() == 0
    old, new = ch._in_changed_buckets(before, after)
    assert 2 <= old.count() < 20 and 2 <= new.count() < 20


def test_snapshot_audit_lists_inserts_deletes_and_real_updates(spark):
    made = datetime(2025, 1, 1)
    before = spark.createDataFrame([
        ("K1", "P1", "A", 5, 1, 10, 0, made, Decimal("2.00")),
        ("K2", "P2", "A", 7, 1, 10, 0, made, Decimal("3.00")),
        ("K3", "P3", "A", 7, 1, 10, 0, made, None),
    ], INVENTORY_MASTER)
    after = spark.createDataFrame([
        ("K1", "P1", "A", 5, 1, 10, 0, made, Decimal("2.00")),   # unchanged
        ("K2", "P2", "A", 7, 1, 10, 0, made, None),              # cost becomes NULL
        ("K4", "P4", "B", 1, 1, 1, 1, None, None),               # new
    ], INVENTORY_MASTER)
    rows = {r["operation_type"]: r for r in ch.snapshot_audit(before, after, "tester", datetime(2026, 1, 1)).collect()}
    assert sorted(rows) == ["DELETE", "INSERT", "UPDATE"]
    assert rows["UPDATE"]["old_values"].endswith("Unit Cost=3.00")
    assert rows["UPDATE"]["new_values"].endswith("Unit Cost=")
    assert rows["DELETE"]["new_values"] is None and rows["INSERT"]["old_values"] is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transfer_flows_sum_the_accepted_requests(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    requests = _rows(base, "transfer_requests")
    expected_results, _ = replay_transfers(_rows(base, "inventory_master"), requests)
    flows: dict[tuple, list] = {}
    for r in requests:
        if expected_results[r["request_seq"]][0] is None:
            f = flows.setdefault((r["from_location"], r["to_location"]), [0, 0])
            f[0] += 1
            f[1] += r["quantity"]
    got = {(r["from_location"], r["to_location"]): [r["transfers"], r["units"]]
           for r in sm.transfer_flows(spark, base).collect()}
    assert got == flows


def test_product_groups_follow_chains_of_moving_keys(spark):
    made = datetime(2025, 1, 1)
    inv = spark.createDataFrame([("K1", "P1", "A", 1, 1, 1, 1, made, None), ("K2", "P2", "A", 1, 1, 1, 1, made, None),
                                 ("K3", "P4", "A", 1, 1, 1, 1, made, None)], INVENTORY_MASTER)
    # K1 moves from P1 to P2 and K2 from P2 to P3, so P1, P2 and P3 must fold together; P4 stays alone.
    changes = spark.createDataFrame([
        (1, "UPDATE", "K1", "P2", "B", 1, 1, 1, 1, made, None, made, "u"),
        (2, "UPDATE", "K2", "P3", "A", 1, 1, 1, 1, made, None, made, "u"),
    ], INVENTORY_CHANGES)
    groups = {r["product_id"]: r["group_id"] for r in ch.product_groups(inv, changes).collect()}
    assert groups == {"P1": "P1", "P2": "P1", "P3": "P1", "P4": "P4"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_posting_stamps_only_accepted_positions_and_keeps_stock(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    out = sm.post_and_stamp(spark, base)
    before = {r["inventory_id"]: r for r in spark.read.parquet(f"{base}/inventory_master.parquet").collect()}
    after = {r["inventory_id"]: r for r in out["inventory"].collect()}
    accepted = {(r["product_id"], r["location_id"]) for r in out["accepted"].collect()}
    assert set(after) == set(before)
    for key, row in after.items():
        assert row["current_stock"] == before[key]["current_stock"]
        stamped = (row["product_id"], row["location_id"]) in accepted
        assert row["last_movement"] == (sm.AS_OF_TS if stamped else before[key]["last_movement"])
    distinct_ids = len({r["transaction_id"] for r in _rows(base, "inventory_transactions")})
    assert out["accepted"].count() + out["rejected"].count() == distinct_ids


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_transfer_log_and_audit_follow_the_accepted_requests(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    requests = {r["request_seq"]: r for r in _rows(base, "transfer_requests")}
    expected, _ = replay_transfers(_rows(base, "inventory_master"), list(requests.values()))
    out = sm.transfer_outputs(spark, base)
    log = out["transfers"].collect()
    accepted = [requests[s] for s, (reason, _, _) in expected.items() if reason is None]
    assert sorted((r["product_id"], r["from_location"], r["to_location"], r["quantity"], r["approved_by"])
                  for r in log) == sorted((r["product_id"], r["from_location"], r["to_location"], r["quantity"],
                                           r["approved_by"]) for r in accepted)
    assert all(r["transfer_date"] == sm.AS_OF_TS for r in log)
    touched = {(r["product_id"], loc) for r in accepted for loc in (r["from_location"], r["to_location"])}
    audit = out["audit"].collect()
    assert len(audit) == len({r["audit_id"] for r in audit}) == len(touched)
    assert all(r["operation_type"] == "UPDATE" and r["change_date"] == sm.AS_OF_TS for r in audit)
