"""Conversation repair against a search through all repairs; the chat turns are made up for the test."""

import hashlib
import heapq
import random

import pytest

from satstack.llm import conversations
from satstack.llm.conversations import repair_conversations

ROWS = "conv_id long, turn long, role string, text string, cost int, at string"
FOLLOWS = {("", "s"), ("", "u"), ("s", "u"), ("u", "a"), ("a", "u")}


def plain(rows):
    """Faults and the cheapest repair, ties to the least audit, by best-first search."""
    faults, seen = [], set()
    for _, role, text in rows:
        bare = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while heap:
        cost, audit, at, last, out = heapq.heappop(heap)
        if (at, last) in done:
            continue
        done.add((at, last))
        if at == len(rows) and last in ("", "a"):
            break
        due = [r for r in ("user", "assistant") if (last, r[0]) in FOLLOWS]
        steps = [(2, "I", at, r, "") for r in due]
        if at < len(rows):
            _, role, text = rows[at]
            steps.append((3, "D", at + 1, None, None))
            if faults[at] in ("", "truncated"):
                extra = faults[at] == "truncated"
                steps += [(extra, "K", at + 1, role, text)] * ((last, role[:1]) in FOLLOWS)
                steps += [(2 + extra, "R", at + 1, r, text) for r in due]
        for more, letter, to, role, text in steps:
            heapq.heappush(heap, (cost + more, audit + letter, to, last if role is None else role[0], out + ((role, text),) * (role is not None)))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest()


@pytest.fixture(scope="module")
def talks():
    draw = random.Random(2)
    out = {}
    for conv in range(120):
        size = draw.choice([1, 2, 3, 5, 8, 13, 40])
        turns = sorted(draw.sample(range(60), size))
        turns = [None, *turns[1:]] if conv % 10 == 0 else turns
        roles = draw.choices(["user", "assistant", "system", "", "tool"], [8, 8, 2, 1, 1], k=size)
        out[conv] = list(zip(turns, roles, draw.choices(["Yes.", "No!", "", " \n", "cut of", "Why? ", "Été.", "Long. " * 3000], k=size)))
    return out


@pytest.mark.parametrize("block", [1 << 16, 3])
def test_equals_a_search_through_all_repairs(spark, talks, monkeypatch, block):
    monkeypatch.setattr(conversations, "BLOCK", block)
    rows = [(conv, t, role or None, text or None, 7, "clash") for conv, talk in talks.items() for t, role, text in talk]
    random.Random(4).shuffle(rows)
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(spark.createDataFrame(rows, ROWS)).collect()}
    assert got == {conv: plain(talk) for conv, talk in talks.items()}


def test_copies_of_a_turn_are_deleted(spark, monkeypatch):
    monkeypatch.setattr(conversations, "MOST_COPIES", 4)
    talk = [(0, "user", "Hi.")] * 11 + [(1, "assistant", "Hello.")] * 2
    got = repair_conversations(spark.createDataFrame([(5, *t, 0, "") for t in talk], ROWS)).first()
    assert tuple(got)[1:] == plain(talk)


def test_conversations_without_rows(spark):
    rows = spark.createDataFrame([(1, 0, "user", "Hi.", 0, "")], ROWS)
    known = spark.createDataFrame([(1,), (2,), (2,), (None,)], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in repair_conversations(rows, known).collect()}
    nothing = (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert got == {1: plain([(0, "user", "Hi.")]), 2: nothing, None: nothing}
    assert repair_conversations(rows.limit(0)).count() == 0
