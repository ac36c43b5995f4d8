"""Secret scan: all rules in one automaton that reads each byte once.

The rules' expressions are compiled into one minimal deterministic automaton
(subset construction, then merging of equal states), kept as an array of
transitions.  Bytes from which every state starts afresh cut a text into
stretches that can be scanned side by side, so one array operation moves
thousands of stretches on by a byte.  Only stretches in which a rule ends are
then read again to find the exact spans.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satstack.llm.textbytes import text_groups, utf8


@dataclass(frozen=True)
class Rule:
    """``pattern`` may use literals, classes, groups, ``|``, ``?``, ``*`` and ``+``.

    Matches are leftmost, longest and without overlap; those that ``keep``, an
    expression for the whole match, doesn't fit are dropped afterwards.  No rule
    may need more than this: a match that is dropped still uses up its text.
    Where ``rest``, an expression of any kind, fits right after a match, the
    match goes on to its end.
    """

    kind: str
    pattern: str
    keep: str = ""
    any_case: bool = False
    rest: str = ""


ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = (
    Rule("assign", ASSIGN, ASSIGN.removesuffix("+)") + "{6,})", True),
    Rule("access", "AKIA[A-Z0-9]+", ".{20,}"),
    Rule("hex", "[0-9a-f]" * 24 + "[0-9a-f]*"),
)
MORE_RULES = (
    Rule("forge", "gh[opsur]_[A-Za-z0-9]+", ".{40,}"),
    Rule("chat", "xox[abprs]-[A-Za-z0-9-]+", ".{24,}"),
    Rule("maps", "AIza[A-Za-z0-9_-]+", ".{39,}"),
    # The key's lines hold no two hyphens in a row, so the next key's first line ends the search.
    Rule("pem", "-----BEGIN [A-Z ]*PRIVATE KEY-----", rest="(?:[^-]++|-(?!-))*+-----END [A-Z ]*PRIVATE KEY-----"),
)


class _Net:
    """States with moves on sets of bytes and free moves, built from expressions."""

    def __init__(self):
        self.moves: list[list[tuple[frozenset[int], int]]] = []
        self.free: list[list[int]] = []

    def state(self) -> int:
        self.moves.append([])
        self.free.append([])
        return len(self.moves) - 1

    def add(self, pattern: str, any_case: bool) -> tuple[int, int]:
        """Adds an expression; gives its first and last state."""
        self.text, self.at, self.any_case = pattern, 0, any_case
        return self._choice()

    def _choice(self) -> tuple[int, int]:
        first, last = self.state(), self.state()
        while True:
            at = self.state()
            self.free[first].append(at)
            while self.at < len(self.text) and self.text[self.at] not in "|)":
                at = self._repeated(at)
            self.free[at].append(last)
            if self.text[self.at : self.at + 1] != "|":
                return first, last
            self.at += 1

    def _repeated(self, before: int) -> int:
        if self.text[self.at] == "(":
            self.at += 1
            first, last = self._choice()
            self.at += 1
        else:
            first, last = self.state(), self.state()
            self.moves[first].append((self._bytes(), last))
        after = self.state()
        self.free[before].append(first)
        self.free[last].append(after)
        sign = self.text[self.at : self.at + 1]
        if sign and sign in "?*+":
            self.at += 1
            if sign in "?*":
                self.free[first].append(after)
            if sign in "*+":
                self.free[last].append(first)
        return after

    def _bytes(self) -> frozenset[int]:
        """The bytes that the next class, escape or literal stands for, as ``re`` has it."""
        item = re.compile(r"\[[^]]+\]|\\x[0-9A-Fa-f]{2}|\\?.").match(self.text, self.at)[0]
        self.at += len(item)
        fits = re.compile(item.encode(), re.IGNORECASE if self.any_case and item[0] != "[" else 0).fullmatch
        return frozenset(b for b in range(256) if fits(bytes([b])))


class Automaton:
    """Minimal deterministic automaton of some rules.

    ``table[state * 256 + byte]`` is the next state.  State 0 is dead; ``ends``
    tells which rules end in a state, as bits.  With ``anywhere``, matches may
    begin at any byte, and a match leads to a state that is never left.
    """

    def __init__(self, rules: tuple[Rule, ...], anywhere: bool):
        net = _Net()
        spans = [net.add(r.pattern, r.any_case) for r in rules]
        last = {end: 1 << i for i, (_, end) in enumerate(spans)}

        def closed(states: set[int]) -> frozenset[int]:
            todo, seen = list(states), set(states)
            while todo:
                for s in net.free[todo.pop()]:
                    if s not in seen:
                        seen.add(s)
                        todo.append(s)
            return frozenset(seen)

        start = closed({first for first, _ in spans})
        found, rows, ends, todo = {frozenset(): 0, start: 1}, {}, {}, [frozenset(), start]
        while todo:
            here = todo.pop()
            ends[found[here]] = sum(last.get(s, 0) for s in here)
            to: dict[int, set[int]] = {}
            for s in here:
                for some, after in net.moves[s]:
                    for byte in some:
                        to.setdefault(byte, set()).add(after)
            row, known = [0] * 256, {}
            for byte in range(256):
                states = frozenset(to.get(byte, ()))
                if states not in known:
                    known[states] = closed(set(states)) | (start if anywhere else frozenset())
                after = known[states]
                if anywhere and ends[found[here]]:
                    after = here
                if after not in found:
                    found[after] = len(found)
                    todo.append(after)
                row[byte] = found[after]
            rows[found[here]] = row
        self._merge_equal(np.array([rows[i] for i in range(len(rows))]), np.array([ends[i] for i in range(len(rows))]), anywhere)

    def _merge_equal(self, table: np.ndarray, ends: np.ndarray, anywhere: bool) -> None:
        """Parts states by what they accept, then by where they lead, until no part falls apart."""
        part = np.unique(ends > 0 if anywhere else ends, return_inverse=True)[1].ravel()
        while True:
            finer = np.unique(np.column_stack([part, part[table]]), axis=0, return_inverse=True)[1].ravel()
            if finer.max() == part.max():
                break
            part = finer
        _, one = np.unique(part, return_index=True)
        order = np.argsort(one)
        rank = np.empty(len(one), np.int64)
        rank[order] = np.arange(len(one))
        self.table = rank[part[table[one[order]]]].astype(np.uint16).ravel()
        self.ends = ends[one[order]]
        self.start = int(rank[part[1]])
        rows = self.table.reshape(-1, 256)
        #: The rules that can still end, from each state on.
        self.open = self.ends.copy()
        while (more := self.open | np.bitwise_or.reduce(self.open[rows], axis=1)).tolist() != self.open.tolist():
            self.open = more


STRETCH = 384


def _stretches(data: np.ndarray, offsets: np.ndarray, fresh: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of stretches of about ``STRETCH`` bytes or more that end at a fresh byte or a text's end."""
    cuts = np.union1d(np.flatnonzero(fresh[data]) + 1, offsets)
    slot = np.union1d(cuts[np.searchsorted(cuts, np.arange(0, len(data), STRETCH))], offsets)
    slot = np.union1d(slot, [0, len(data)])
    return slot[:-1], slot[1:]


def hit_stretches(data: np.ndarray, offsets: np.ndarray, anywhere: Automaton, fresh: np.ndarray) -> Iterator[tuple[int, int]]:
    """Stretches in which any rule matches, found by reading each byte once."""
    lo, hi = _stretches(data, offsets, fresh)
    order = np.argsort(lo - hi, kind="stable")
    lo, size = lo[order], (hi - lo)[order]
    state = np.full(len(lo), anywhere.start, np.int64)
    shorter = np.searchsorted(-size, -np.arange(size[0] if len(size) else 0), side="left")
    for step, n in enumerate(shorter):
        state[:n] = anywhere.table[(state[:n] << 8) + data[lo[:n] + step]]
    for i in np.flatnonzero(anywhere.ends[state]):
        yield int(lo[i]), int(lo[i] + size[i])


def match_spans(text: bytes, exact: Automaton, n_rules: int) -> Iterator[tuple[int, int, int]]:
    """All matches (rule, start, end): leftmost, longest, without overlap within a rule."""
    table, ends, free = exact.table, exact.ends, [0] * n_rules
    still_open = exact.open
    for start in range(len(text)):
        state, at, longest = exact.start, start, {}
        wanted = sum(1 << rule for rule in range(n_rules) if free[rule] <= start)
        while at < len(text) and still_open[state := int(table[state * 256 + text[at]])] & wanted:
            at += 1
            if bits := int(ends[state]):
                for rule in range(n_rules):
                    if bits >> rule & 1:
                        longest[rule] = at
        for rule, end in longest.items():
            if start >= free[rule]:
                free[rule] = end
                yield rule, start, end


class Scanner:
    """The compiled rules, with the bytes after which every rule starts afresh."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = rules
        self.anywhere, self.exact = Automaton(rules, True), Automaton(rules, False)
        table = self.anywhere.table.reshape(-1, 256)
        self.fresh = (table[self.anywhere.ends == 0] == self.anywhere.start).all(axis=0)
        self.keep = [re.compile(r.keep.encode(), re.IGNORECASE * r.any_case) if r.keep else None for r in rules]
        self.rest = [re.compile(r.rest.encode(), re.IGNORECASE * r.any_case) if r.rest else None for r in rules]

    def scan(self, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int, int]]]:
        """By text: its matches as (start, rule, end), in code points."""
        found: dict[int, list[tuple[int, int, int]]] = {}
        for lo, hi in hit_stretches(data, offsets, self.anywhere, self.fresh):
            part = data[lo:hi].tobytes()
            text = int(np.searchsorted(offsets, lo, side="right")) - 1
            for rule, start, end in match_spans(part, self.exact, len(self.rules)):
                if self.keep[rule] is None or self.keep[rule].fullmatch(part, start, end):
                    more = self.rest[rule] and self.rest[rule].match(memoryview(data), lo + end, int(offsets[text + 1]))
                    found.setdefault(text, []).append((lo + start, rule, more.end() if more else lo + end))
        for text, spans in found.items():
            first = offsets[text]
            letters = np.append(0, np.cumsum((data[first : offsets[text + 1]] & 0xC0) != 0x80))
            found[text] = sorted((int(letters[a - first]), rule, int(letters[b - first])) for a, rule, b in spans)
        return found


def _scan(scanner):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rules = scanner.value.rules
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            spans: list[list[dict]] = [[] for _ in range(len(batch))]
            for first, last in text_groups(offsets, 1 << 23):
                part = data[offsets[first] : offsets[last]]
                for i, found in scanner.value.scan(part, offsets[first : last + 1] - offsets[first]).items():
                    spans[first + i] = [{"kind": rules[r].kind, "start": a, "end": b} for a, r, b in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], names=["id", "spans"])

    return scan


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with all matches of the rules in ``spans``: kind, start and end.

    Positions count code points, the end is exclusive; spans are ordered by
    start, then as the rules are listed.  Null and empty texts have none.
    Other columns are not read.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner(rules))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = "id long, spans array<struct<kind:string,start:long,end:long>>"
    return texts.mapInArrow(_scan(scanner), schema).withColumnRenamed("id", id_col)


def span_text(spans):
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts of the base kinds, a digest of their spans, and all spans as text, for every document."""
    base = F.filter("spans", lambda s: s["kind"].isin([r.kind for r in BASE_RULES]))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(docs, id_col=id_col, text_col=text_col).select(
        id_col, *(count(r.kind) for r in BASE_RULES), F.sha2(span_text(base), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")
    )
