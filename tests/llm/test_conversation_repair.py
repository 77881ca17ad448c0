"""Conversation repair against a search over all edits, on conversations made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from functools import lru_cache

import pytest

from stockflow.llm import conversation_repair as repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, edit string"


def faults_of(turns: list[tuple]) -> list[str | None]:
    seen, out = set(), []
    for _, role, text in turns:
        bare = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else None if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(turns: list[tuple], faults: list[str | None]) -> tuple[int, str]:
    """Least (cost, audit), worked out from the last turn back, so that whole remainders are compared."""
    steps = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}

    @lru_cache(maxsize=None)
    def rest(i: int, last: str, inserts: int) -> tuple[int, str]:
        found = [(0, "")] if i == len(turns) and last in ("", "a") else []
        ways = [("I", r, 2, i) for r in "ua"] if inserts < 3 else []
        if i < len(turns):
            ways.append(("D", None, 3, i + 1))
            if faults[i] not in ("blank", "duplicate"):
                more = faults[i] == "truncated"
                ways += [("K", (turns[i][1] or "")[:1], more, i + 1), ("R", "u", 2 + more, i + 1), ("R", "a", 2 + more, i + 1)]
        for letter, role, cost, at in ways:
            if role is None or (last, role) in steps:
                price, audit = rest(at, last if role is None else role, inserts + 1 if letter == "I" else 0)
                found.append((cost + price, letter + audit))
        return min(found, default=(10 ** 9, ""))

    return rest(0, "", 0)


def result(turns: list[tuple], audit: str) -> list[str]:
    lines, last, row = [], "", iter(turns)
    for letter in audit:
        _, role, text = next(row) if letter != "I" else (None, None, "")
        if letter != "D":
            role = role if letter == "K" else "assistant" if last == "u" else "user"
            lines.append(f"{role}:{text}")
            last = role[0]
    return lines


def conversations(count: int = 600) -> dict[int, list[tuple]]:
    pick = random.Random(3)
    roles = ["user", "assistant", "system", "user", "assistant", "tool", "", None]
    texts = ["Yes.", "Why?", "And then", "So \n", " \t", "", None, "No! ", "é.", "Well."]
    out = {}
    for key in range(count):
        turns = [(pick.choice([None, *range(9)]), pick.choice(roles), pick.choice(texts) if pick.random() < .5 else f"{i} is fine.")
                 for i in range(pick.randint(1, 9))]
        out[key] = sorted(turns, key=lambda t: [(x is not None, x) for x in t])
    return out


def expected(turns: list[tuple]) -> tuple:
    faults = faults_of(turns)
    cost, audit = cheapest(turns, faults)
    known = [t[0] for t in turns if t[0] is not None]
    initials = [(t[1] or "")[:1] for t in turns]
    return (max(known) - min(known) + 1 - len(set(known)) if known else 0,
            *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False)),
            cost, audit, hashlib.sha256("\n".join(result(turns, audit)).encode()).hexdigest())


@pytest.mark.parametrize("batch_rows", [10_000, 3])
def test_repairs_are_the_cheapest(spark, batch_rows):
    data = conversations()
    rows = [(k, *t, "own", "own") for k, turns in data.items() for t in turns]
    random.Random(1).shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        table = spark.createDataFrame(rows, SCHEMA).repartition(4)
        report = {r[0]: tuple(r)[1:] for r in repair.repair_report(table).collect()}
        repaired = repair.repair_conversations(table).orderBy("conv_id", "place").collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert report == {k: expected(turns) for k, turns in data.items()}
    for key, turns in data.items():
        own = [r for r in repaired if r.conv_id == key]
        assert [r.place for r in own] == list(range(1, len(own) + 1))
        assert [(r.turn, r.role, r.text) for r in own if r.edit != "I"] == turns
        lines = [f"{r.new_role}:{r.text}" for r in own if r.edit != "D"]
        assert lines == result(turns, report[key][6])
        assert re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines))


def test_a_long_conversation_leaves_few_open_turns():
    pick, parse, edits = random.Random(2), repair.Parse(), []
    kinds = [(pick.choice("suax"), pick.choice([None, None, None, "blank", "duplicate", "truncated"])) for _ in range(20_000)]
    most = 0
    for i, (initial, fault) in enumerate(kinds):
        parse.read(initial, fault)
        if i % 50 == 49:
            edits += parse.settle()
            most = max(most, len(parse.steps))
    edits += parse.finish()
    assert len(edits) == len(kinds) and most < 50
    whole = repair.Parse()
    for kind in kinds:
        whole.read(*kind)
    assert whole.finish() == edits
    assert repair.read_turn.cache_info().currsize < 5000


def test_empty_table(spark):
    assert repair.repair_report(spark.createDataFrame([], SCHEMA)).count() == 0
