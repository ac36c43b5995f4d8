"""Repair of conversations whose turns are missing, empty, repeated, cut off or out of order.

A repaired conversation is empty, or an optional system turn followed by pairs of
a user and an assistant turn.  Four edits lead there: each turn is kept (K), given
the role that is due (R) or deleted (D), and empty turns are inserted (I).  Their
letters in order are the audit.  Of the cheapest repairs, the one with the least
audit in ASCII order is made.

The places between turns, each with the role that came last, are the nodes of a
graph, and edits its arcs.  Costs to the end leave only arcs of cheapest repairs.
Nodes are then ranked by their least audits of 1, 2, 4, ... letters, where each
ranking follows from the one before and from pointers that double their reach.
The ranks choose the arcs, and the pointers lead along them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satstack.llm.steps import finished

WHITE_SPACE = "\t\n\x0b\x0c\r "
SENTENCE_ENDS = [".", "!", "?"]

#: What came last: nothing yet, a system, a user or an assistant turn.  What an inserted or renamed turn makes of it:
START, SYSTEM, USER, ASSISTANT = range(4)
DUE = [USER, USER, ASSISTANT, USER]
ROLES = ["", "system", "user", "assistant"]
#: A kept turn with these initials may follow; others may not.
FOLLOWS = {(START, "s"): SYSTEM, **{(last, "u"): USER for last in (START, SYSTEM, ASSISTANT)}, (USER, "a"): ASSISTANT}
KEEP = np.array([[FOLLOWS.get((last, initial), -1) for initial in "sua "] for last in range(4)])
LEGAL = {"su", "ua", "au"}

SOUND, BLANK, DUPLICATE, TRUNCATED = range(4)
LETTERS = "DIKR"
DELETE_COST, INSERT_COST, ROLE_COST, TRUNCATED_COST = 3, 2, 2, 1
NEVER = 1 << 40

#: Turns solved together, and equal neighbours that one row stands for.
BLOCK, MOST_COPIES = 1 << 16, 1 << 12

COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
PLAN = "conv long, at long, audits array<string>, exits array<int>, blank long, duplicate long, truncated long, cost long"
RESULT = "conv_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string, repaired_sha256 string"


def _turns(rows: DataFrame) -> DataFrame:
    """Turns in short: where they stand, a digest of role and text, the role's initial and the first fault but repetition."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.right(F.rtrim(text, F.lit(WHITE_SPACE)), F.lit(1))
    return rows.select(
        F.col("conv_id").cast("long").alias("conv"), F.col("turn").cast("long").alias("turn"),
        F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))).alias("digest"),
        F.when(last == "", BLANK).when(last.isin(SENTENCE_ENDS), SOUND).otherwise(TRUNCATED).alias("fault"),
        role.alias("role"), text.alias("text"),
    )


def _runs(turns: DataFrame) -> DataFrame:
    """Equal neighbours as one row with their number, and whether no equal turn stands before them.

    Repetition is found by two aggregates whose results meet in a third, so that
    neither a long conversation nor a frequent turn gathers in one task.
    """
    key = ["conv", "turn", "digest"]
    initial = F.instr(F.lit("sua"), F.left("role", F.lit(1))) - 1
    runs = finished(turns.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"), F.max("fault").alias("fault"),
        F.max(F.when((F.col("role") == "") | (initial < 0), 3).otherwise(initial)).alias("initial"), F.lit(False).alias("first"),
    ))
    firsts = runs.groupBy("conv", "digest").agg(F.min(F.struct("turn")).getField("turn").alias("turn"))
    firsts = firsts.select(*key, F.lit(0).alias("copies"), F.lit(0).alias("fault"), F.lit(0).alias("initial"), F.lit(True).alias("first"))
    runs = runs.unionByName(firsts).groupBy(*key).agg(
        F.sum("copies").alias("copies"), F.max("fault").alias("fault"), F.max("initial").alias("initial"), F.max("first").alias("first")
    )
    done = F.explode(F.sequence(F.lit(0), F.col("copies") - 1, F.lit(MOST_COPIES))).alias("done")
    return runs.select("*", done).withColumn("first", F.col("first") & (F.col("done") == 0)).withColumn(
        "copies", F.least(F.col("copies") - F.col("done"), F.lit(MOST_COPIES))
    )


def costs_to_end(initials: list[int], faults: list[int], end: list[int]) -> list[list[int]]:
    """The least cost from each place and last role to the end, where ``end`` holds."""
    keep = KEEP.tolist()
    out, after = [end], end
    for initial, fault in zip(reversed(initials), reversed(faults)):
        now = [c + DELETE_COST for c in after]
        if fault not in (BLANK, DUPLICATE):
            extra = TRUNCATED_COST if fault == TRUNCATED else 0
            for last in range(4):
                kept = keep[last][initial]
                now[last] = min(now[last], after[DUE[last]] + ROLE_COST + extra, after[kept] + extra if kept >= 0 else NEVER)
        after = _with_inserts(now)
        out.append(after)
    return out[::-1]


def _with_inserts(costs: list[int]) -> list[int]:
    user, assistant = min(costs[USER], costs[ASSISTANT] + INSERT_COST), min(costs[ASSISTANT], costs[USER] + INSERT_COST)
    return [min(costs[START], user + INSERT_COST), min(costs[SYSTEM], user + INSERT_COST), user, assistant]


#: A conversation may end while it is empty, or after an assistant turn.
ENDING = _with_inserts([0, NEVER, NEVER, 0])


class _Block:
    """Neighbouring turns of one conversation, with the costs from each place to the conversation's end."""

    def __init__(self, conv: int, at: int, initials: list[int], faults: list[int], end: list[int] | None):
        self.conv, self.at, self.final = conv, at, end is None
        self.initials, self.faults = initials, faults
        self.costs = costs_to_end(initials, faults, ENDING if end is None else end)


def least_audits(blocks: list[_Block]) -> tuple[list[list[str]], np.ndarray]:
    """For each block and each role that may come last before it: its least audit, and the role that comes last after it."""
    places = np.array([len(b.costs) for b in blocks])
    ends = np.cumsum(places) - 1
    costs = np.concatenate([b.costs for b in blocks])
    fault = np.concatenate([[*b.faults, BLANK] for b in blocks])[:, None]
    initial = np.concatenate([[*b.initials, 3] for b in blocks])
    place, last = np.arange(len(costs))[:, None], np.arange(4)[None, :]
    at_end = np.zeros((len(costs), 1), bool)
    at_end[ends] = True
    passing = at_end.copy()  # the next block's turns begin here, and so do inserts before them
    passing[ends] = ~np.array([b.final for b in blocks])[:, None]

    extra = np.where(fault == TRUNCATED, TRUNCATED_COST, 0)
    deleted = at_end | (fault == BLANK) | (fault == DUPLICATE)
    kept, due, following = KEEP.T[initial], np.array(DUE)[None, :], np.minimum(place + 1, len(costs) - 1)
    arcs = [  # in the order of their letters
        (~at_end, following, last, DELETE_COST),
        (~passing, place, due, INSERT_COST),
        (~deleted & (kept >= 0), following, np.maximum(kept, 0), extra),
        (~deleted, following, due, ROLE_COST + extra),
    ]
    stop = passing | at_end & np.isin(last, [START, ASSISTANT])
    targets, cheapest = [], []
    for allowed, to, role, cost in arcs:
        targets.append((to * 4 + role + 0 * last).ravel())
        cheapest.append((allowed & ~stop & (costs == costs[to, role] + cost)).ravel())
    targets, cheapest = np.array(targets), np.array(cheapest)

    # No two arcs of a node bear the same letter, so a pointer has one aim at any length.
    nodes = np.arange(costs.size)
    letter = np.where(cheapest.any(axis=0), cheapest.argmax(axis=0) + 1, 0)
    rank, pointers, steps = letter, [np.where(letter > 0, targets[letter - 1, nodes], nodes)], (letter > 0).astype(np.int64)
    while True:
        pointer = pointers[-1]
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        steps = steps + steps[pointer]
        if not letter[pointer].any():
            break
        pointers.append(pointer[pointer])
    ranks = np.where(cheapest, np.arange(1, 5)[:, None] * (rank.max() + 1) + rank[targets], np.iinfo(np.int64).max)
    letter = np.where(letter > 0, ranks.argmin(axis=0) + 1, 0)

    starts = ((ends - places + 1)[:, None] * 4 + np.arange(4)).ravel()
    lengths = steps[starts]
    step = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    node = np.repeat(starts, lengths)
    for level, pointer in enumerate(pointers):
        node = np.where(step >> level & 1, pointer[node], node)
    text = np.frombuffer(f" {LETTERS}".encode(), np.uint8)[letter[node]].tobytes().decode()
    bounds = np.append(0, np.cumsum(lengths)).tolist()
    audits = [text[a:b] for a, b in zip(bounds, bounds[1:])]
    final = pointers[-1][starts] % 4
    return [audits[i : i + 4] for i in range(0, len(audits), 4)], final.reshape(-1, 4)


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cheapest edits of conversations whose turns come in reverse order, a block at a time."""
    blocks, waiting = [], 0
    conv, at, end, initials, faults = None, 0, None, [], []

    def close(more: bool) -> None:
        nonlocal at, end, initials, faults, waiting
        blocks.append(_Block(conv, at, initials[::-1], faults[::-1], end))
        waiting += len(initials)
        at, end = (at - 1, blocks[-1].costs[0]) if more else (0, None)
        initials, faults = [], []

    def solved() -> pa.RecordBatch:
        audits, exits = least_audits(blocks)
        counts = [[b.faults.count(f) for b in blocks] for f in (BLANK, DUPLICATE, TRUNCATED)]
        columns = [[b.conv for b in blocks], [b.at for b in blocks], audits, exits.tolist(), *counts, [b.costs[0][START] for b in blocks]]
        types = [pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.int32()), *[pa.int64()] * 4]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["conv", "at", "audits", "exits", "blank", "duplicate", "truncated", "cost"])

    started = False
    for batch in batches:
        for key, initial, fault, copies, first in zip(*(c.to_pylist() for c in batch.columns)):
            if started and key != conv:
                close(more=False)
            elif len(initials) >= BLOCK:
                close(more=True)
            if waiting >= BLOCK:
                yield solved()
                blocks, waiting = [], 0
            conv, started = key, True
            again = fault if fault == BLANK else DUPLICATE
            initials += [initial] * copies
            faults += [again] * (copies - 1) + [fault if first else again]
    if started:
        close(more=False)
        yield solved()


class _Repaired:
    """One conversation in the making: its figures, its audit and the running digest of its turns."""

    def __init__(self, conv: int | None):
        self.conv, self.counts, self.cost = conv, [0, 0, 0], 0
        self.audit, self.last, self.entry = [], START, START
        self.digest, self.written = hashlib.sha256(), False
        self.letters = None
        self.turns, self.low, self.high, self.illegal, self.before = 0, None, None, 0, None

    def plan(self, audits: list[str], exits: list[int], counts: list[int], cost: int) -> None:
        if not self.audit:
            self.cost = cost
        self.audit.append(audits[self.entry])
        self.entry = exits[self.entry]
        self.counts = [a + b for a, b in zip(self.counts, counts)]

    def _write(self, role: str, text: str) -> None:
        self.digest.update(f"{chr(10) if self.written else ''}{role}:{text}".encode())
        self.written = True

    def _insert(self) -> None:
        self.last = DUE[self.last]
        self._write(ROLES[self.last], "")

    def turn(self, turn: int | None, role: str, text: str) -> None:
        if turn is not None and turn != self.high:
            self.low, self.high, self.turns = turn if self.low is None else self.low, turn, self.turns + 1
        initial = role[:1]
        self.illegal += self.before is not None and self.before + initial not in LEGAL
        self.before = initial
        if self.letters is None:
            self.audit = "".join(self.audit)
            self.letters = iter(self.audit)
        while (letter := next(self.letters)) == "I":
            self._insert()
        if letter == "D":
            return
        self.last = FOLLOWS[self.last, initial] if letter == "K" else DUE[self.last]
        self._write(role if letter == "K" else ROLES[self.last], text)

    def row(self) -> tuple:
        for _ in self.letters:
            self._insert()
        gaps = self.high - self.low + 1 - self.turns if self.turns else 0
        return self.conv, gaps, *self.counts, self.illegal, self.cost, self.audit, self.digest.hexdigest()


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Applies the edits of each conversation, which come first, to its turns."""
    names = [field.split()[0] for field in RESULT.split(", ")]
    now, rows = None, []
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            for row in batch.slice(start, 256).to_pylist():
                if now is None or row["conv"] != now.conv:
                    rows += [now.row()] if now else []
                    now = _Repaired(row["conv"])
                if row["audits"] is None:
                    now.turn(row["at"], row["role"], row["text"])
                else:
                    now.plan(row["audits"], row["exits"], [row["blank"], row["duplicate"], row["truncated"]], row["cost"])
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names=names)
            rows = []
    if now:
        yield pa.RecordBatch.from_pylist([dict(zip(names, now.row()))])


def repair_conversations(rows: DataFrame, known: DataFrame | None = None) -> DataFrame:
    """One row per conversation of ``rows`` (``conv_id``, ``turn``, ``role``, ``text``) with its faults and its repair.

    Turns stand in the order of ``turn``, nulls first; turns of equal number stand
    in a fixed order in which equal ones are neighbours.  Null roles and texts
    count as empty.  Each turn has one fault at most: ``blank``, else ``duplicate``
    (an earlier turn has its role and text), else ``truncated`` (it doesn't end a
    sentence).  ``gaps`` counts missing turn numbers, and ``illegal`` neighbours
    whose roles can't follow each other.  ``cost`` and ``audit`` are those of the
    repair, and ``repaired_sha256`` is the digest of its turns as ``role:text``
    lines.

    Conversations named in the ``conv_id`` of ``known`` that have no rows are
    listed as empty.  An empty table gives no rows.  Other columns are not read.

    Edits are planned without the texts.  A conversation's digest has to be taken
    in order, so its texts pass through one task, but that task never holds them.
    """
    turns = _turns(rows)
    runs = _runs(turns).repartition("conv").sortWithinPartitions("conv", F.desc("turn"), F.desc("digest"), F.desc("done"))
    plans = runs.select("conv", "initial", "fault", "copies", "first").mapInArrow(_plan, PLAN)
    lines = turns.select("conv", F.lit(True).alias("line"), F.col("turn").alias("at"), "digest", "role", "text")
    steps = plans.withColumn("line", F.lit(False)).unionByName(lines, allowMissingColumns=True)
    steps = steps.repartition("conv").sortWithinPartitions("conv", "line", "at", "digest")
    repaired = steps.mapInArrow(_apply, RESULT)
    if known is None:
        return repaired
    nothing = {**dict.fromkeys(COUNTS, 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    known = known.select(F.col("conv_id").cast("long").alias("_known")).distinct()
    found = known.join(repaired, F.col("_known").eqNullSafe(F.col("conv_id")), "left").fillna(nothing)
    return found.withColumn("conv_id", F.col("_known")).drop("_known")
