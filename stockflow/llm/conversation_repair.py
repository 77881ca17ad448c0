"""Repair of conversations whose turns don't follow the order of roles.

A sound conversation is empty, or has an optional system turn and then pairs of a user's and an
assistant's turn. Turns are read by a generalised LR parser of that grammar. Besides shifting a turn as
it is, it may delete it, give it another role or insert a turn before it, each at a cost. All open
readings share one graph-structured stack: a node knows its state and the node below it. Readings that
reach the same state are merged, and the one with the least (cost, audit) stays, where the audit is
the string of the edits' initials.

Only differences in cost matter for what follows, and readings far behind the cheapest are dropped. So there
are few distinct sets of open readings, and each step from one to the next is worked out once. They soon have a common past. Its turns are
settled and leave the parser, so a conversation of any length passes through a task in bounded memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 3, 2, 2, 1
#: Any reading can go on like any other after two insertions and with one more deletion, so one that costs more is lost.
MOST_BEHIND = 2 * INSERT_COST + DELETE_COST
ROLES = {"u": "user", "a": "assistant"}

# Turns -> pair | s pair | turns pair; pair -> u a. An empty conversation is sound too.
SHIFT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (5, "u"): 2, (2, "a"): 3}
REDUCE = {3: (2, "pair"), 4: (1, "turns"), 6: (2, "turns"), 7: (2, "turns")}
GOTO = {(0, "pair"): 4, (1, "pair"): 6, (5, "pair"): 7, (0, "turns"): 5}
ACCEPTING = (0, 5)

#: A stack is its top state and the stack below.
Stack = tuple[int, "Stack | None"]
#: Open readings in the order of their audits, each with its cost above the cheapest.
Readings = tuple[tuple[Stack, int], ...]
START: Readings = (((0, None), 0),)

REPAIRED = "conv_id {}, place long, edit string, turn long, role string, text string, fault string, new_role string"
REPORT = ("conv_id {}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
          "audit string, repaired_sha256 string")


def shifted(stack: Stack, initial: str) -> Stack | None:
    """The stack after a turn of this role, with all reductions made; None if the grammar has no such turn here."""
    state = SHIFT.get((stack[0], initial))
    if state is None:
        return None
    stack = (state, stack)
    while stack[0] in REDUCE:
        size, symbol = REDUCE[stack[0]]
        for _ in range(size):
            stack = stack[1]
        stack = (GOTO[stack[0], symbol], stack)
    return stack


def _with_inserts(stack: Stack) -> list[tuple[str, Stack, int]]:
    """(edits, stack, cost) with no, one or two turns inserted; more lead to no new state."""
    found = [("", stack, 0)]
    for edits, cost in (("I", INSERT_COST), ("II", 2 * INSERT_COST)):
        before = found[-1][1]
        found.append((edits, next(s for r in ROLES if (s := shifted(before, r))), cost))
    return found


@lru_cache(maxsize=None)
def read_turn(readings: Readings, initial: str, fault: str | None) -> tuple[Readings, tuple[tuple[int, str], ...]]:
    """The open readings after one more turn, and for each the reading it comes from and its edits here.

    Edits here end with the only letter that isn't an insertion, so no audit is the beginning of another
    and their order follows from that of the earlier readings and the letters added.
    """
    best: dict[int, tuple[tuple[int, int, str], Stack]] = {}
    for rank, (stack, cost) in enumerate(readings):
        for edits, under, paid in _with_inserts(stack):
            ways = [("D", under, DELETE_COST)]
            if fault not in ("blank", "duplicate"):
                more = TRUNCATED_COST if fault else 0
                ways += [("K", shifted(under, initial), more), *(("R", shifted(under, r), REROLE_COST + more) for r in ROLES)]
            for letter, top, price in ways:
                key = (cost + paid + price, rank, edits + letter)
                if top and (top[0] not in best or key < best[top[0]][0]):
                    best[top[0]] = key, top
    least = min(key[0] for key, _ in best.values())
    kept = sorted((b for b in best.values() if b[0][0] <= least + MOST_BEHIND), key=lambda b: b[0][1:])
    return tuple((top, key[0] - least) for key, top in kept), tuple(key[1:] for key, _ in kept)


class Parse:
    """One conversation as far as it is read: the open readings and the steps to them since the last settled turn."""

    def __init__(self) -> None:
        self.readings, self.steps = START, []

    def read(self, initial: str, fault: str | None) -> None:
        self.readings, step = read_turn(self.readings, initial if initial in ("s", "u", "a") else "", fault)
        self.steps.append(step)

    def _edits(self, count: int, reading: int) -> list[str]:
        edits = []
        for step in reversed(self.steps[:count]):
            reading, own = step[reading]
            edits.append(own)
        return edits[::-1]

    def settle(self) -> list[str]:
        """Edits of the turns that all open readings agree on; these turns are forgotten. The newest always stays."""
        alive = set(range(len(self.readings)))
        for count in reversed(range(len(self.steps))):
            alive = {self.steps[count][reading][0] for reading in alive}
            if len(alive) == 1:
                edits, self.steps = self._edits(count, alive.pop()), self.steps[count:]
                return edits
        return []

    def finish(self) -> list[str]:
        """Edits of all turns not yet settled; insertions at the end follow the last turn's edit."""
        _, reading, added = min((cost + paid, rank, edits) for rank, (stack, cost) in enumerate(self.readings)
                                for edits, top, paid in _with_inserts(stack) if top[0] in ACCEPTING)
        edits = self._edits(len(self.steps), reading)
        edits[-1] += added
        return edits


def repair_sorted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edited turns of (conv_id, turn, role, text, fault) rows that come conversation by conversation, in order."""
    held, parse, key, place, last = None, Parse(), None, 0, ""
    names = ["conv_id", "place", "edit", "turn", "role", "text", "fault", "new_role"]

    def edited(rows: pa.RecordBatch, settled: list[tuple[list[str], bool]]) -> pa.RecordBatch:
        nonlocal place, last
        roles, row = rows.column("role").to_pylist(), 0
        near, own, letters, places, new_roles = [], [], [], [], []
        for edits, complete in settled:
            for turn in edits:
                for letter in turn:
                    place += 1
                    role = None
                    if letter == "K":
                        role = roles[row]
                    elif letter != "D":
                        role = ROLES["a" if last == "u" else "u"]
                    last = role[0] if role else last
                    near.append(row)
                    own.append(None if letter == "I" else row)
                    letters.append(letter)
                    places.append(place)
                    new_roles.append(role)
                row += 1
            if complete:
                place, last = 0, ""
        taken = rows.take(pa.array(own, pa.int64()))
        text = pc.if_else(pc.equal(pa.array(letters, pa.string()), "I"), "", taken.column("text"))
        return pa.RecordBatch.from_arrays(
            [rows.column("conv_id").take(pa.array(near, pa.int64())), pa.array(places, pa.int64()), pa.array(letters, pa.string()),
             taken.column("turn"), taken.column("role"), text, taken.column("fault"), pa.array(new_roles, pa.string())], names)

    for batch in batches:
        known = held.num_rows if held else 0
        rows = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0] if known and batch.num_rows else held or batch
        settled = []
        for conv, role, fault in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "fault")), strict=True):
            if parse.steps and conv != key:
                settled.append((parse.finish(), True))
                parse = Parse()
            key = conv
            parse.read((role or "")[:1], fault)
        settled.append((parse.settle(), False))
        yield edited(rows, settled)
        held = rows.slice(sum(len(edits) for edits, _ in settled))
    if parse.steps:
        yield edited(held, [(parse.finish(), True)])


def report_repairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per conversation of the rows from ``repair_sorted``."""
    def turns() -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    columns = [[] for _ in range(9)]

    def batch() -> pa.RecordBatch:
        types = [None, *[pa.int64()] * 6, pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                          ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"])

    for conv, rows in groupby(turns(), key=lambda r: r[0]):
        faults, audit, text, illegal, cost = {"blank": 0, "duplicate": 0, "truncated": 0}, bytearray(), hashlib.sha256(), 0, 0
        lowest = highest = before = None
        distinct, written = 0, False
        for _, _, edit, turn, role, words, fault, new_role in rows:
            audit += edit.encode()
            cost += {"D": DELETE_COST, "R": REROLE_COST, "I": INSERT_COST, "K": 0}[edit]
            cost += TRUNCATED_COST if fault == "truncated" and edit != "D" else 0
            if edit != "D":
                text.update(f"{chr(10) if written else ''}{new_role}:{words}".encode())
                written = True
            if edit == "I":
                continue
            if fault:
                faults[fault] += 1
            if turn is not None:
                distinct += turn != highest
                lowest, highest = turn if lowest is None else lowest, turn
            initial = (role or "")[:1]
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
        gaps = highest - lowest + 1 - distinct if distinct else 0
        for column, value in zip(columns, (conv, gaps, *faults.values(), illegal, cost, audit.decode(), text.hexdigest()), strict=True):
            column.append(value)
        if len(columns[0]) == 1000:
            yield batch()
            columns = [[] for _ in range(9)]
    if columns[0]:
        yield batch()


def sorted_turns(turns: DataFrame) -> DataFrame:
    """Turns with their first fault, conversation by conversation in order of turn (null first), role and text.

    blank: nothing but white space, or null; duplicate: role and text occurred earlier in the
    conversation; truncated: the last character other than white space isn't one of ``.!?``.
    Both windows and order use one shuffle by conversation.
    """
    text = F.btrim("text", F.lit(WHITE_SPACE))
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    fault = (F.when(F.coalesce(text, F.lit("")) == "", "blank").when(F.col("copy") > 1, "duplicate")
             .when(~F.right(text, F.lit(1)).isin(*".!?"), "truncated"))
    return (turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id")
            .withColumn("copy", copy).select("conv_id", "turn", "role", "text", fault.alias("fault"))
            .sortWithinPartitions("conv_id", "turn", "role", "text"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with its edit, and the turns to insert, so that the roles of each conversation are in order.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Returned are conv_id, place
    (from 1, in order), edit (K keep, R give ``new_role``, D delete, I insert an empty text), turn, role,
    text, fault (see ``sorted_turns``) and new_role (null if deleted). The repaired conversation is the
    rows whose edit isn't D, with new_role and text. Blank and duplicate turns are always deleted. Edits
    have the least total cost, of equal ones the least string of letters. Rows without a conv_id form one
    conversation. A null role fits nowhere. An empty table gives no rows.
    """
    ordered = sorted_turns(turns)
    return ordered.mapInArrow(repair_sorted, REPAIRED.format(ordered.schema["conv_id"].dataType.simpleString()))


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cost, edits and digest of its repair.

    gaps counts the turn numbers missing between the lowest and the highest, illegal the neighbours
    whose roles may not follow each other, and repaired_sha256 covers ``role:text`` lines of the result.
    """
    ordered = sorted_turns(turns)
    return ordered.mapInArrow(lambda batches: report_repairs(repair_sorted(batches)),
                              REPORT.format(ordered.schema["conv_id"].dataType.simpleString()))
