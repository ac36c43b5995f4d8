"""Phrase mining against a plain count of every phrase, on texts made up for the test."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from satstack.llm import collocations
from satstack.llm.collocations import Summary

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
DOCS = "doc_id long, lang string, text string, phrase string, n int"


def plain(rows, least=10, top=2000):
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall("[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            found[lang or "und"].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    for lang, f in found.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        inside = {s for p, a in phrases.items() if len(p) == 3 for s in (p[:2], p[1:]) if 100 * a >= 50 * f[s]}
        ranked = []
        for p, a in phrases.items():
            if p not in inside:
                score, _, l, r = min((1000000 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(ranked)[:top], 1):
            yield lang, rank, phrase.decode(), -a, l, r, total[lang], -score


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(3)
    words = ["New", "york", "Été", "is", "big", "a", "the", "of", "x", "ÿ"]
    texts = [draw.choice([" ", "  ", ", ", "\n", "\t"]).join(draw.choices(words, k=draw.randint(0, 60))) for _ in range(150)]
    odd = [None, "", "  ", "...", "one", "a b" * 4000, "new york is " * 30, "new york is " * 30]
    return [(draw.choice(["en", "fr", None]), t) for t in texts + odd]


def test_equals_a_plain_count(spark, rows):
    docs = spark.createDataFrame([(i, lang, text, "clash", 1) for i, (lang, text) in enumerate(rows)], DOCS)
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == sorted(plain(rows))
    few = collocations.collocations(docs, least=3, top=4)
    assert sorted(map(tuple, few.collect())) == sorted(plain(rows, 3, 4))
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_a_full_summary_keeps_what_is_frequent():
    draw = np.random.default_rng(0)
    keys = np.concatenate([draw.integers(100, 1 << 32, 20_000), np.repeat(np.arange(50), 25)]).astype(np.uint32)
    draw.shuffle(keys)
    summary = Summary(len(keys), 20)
    for some in np.array_split(keys, 40):
        summary.add(some, np.ones(len(some), np.int64))
        assert len(summary.keys) <= summary.capacity
    assert set(range(50)) <= set(summary.survivors().tolist())
    assert len(summary.survivors()) < 20_000


def test_small_blocks_and_flushes_change_nothing(spark, rows, monkeypatch):
    monkeypatch.setattr(collocations, "PENDING", 50)
    monkeypatch.setattr(collocations, "BLOCK", 200)
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations.collocations(docs).collect())) == sorted(plain(rows))
