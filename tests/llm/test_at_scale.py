"""What the corpus operators need on a cluster: workers without the package, and very common rows."""

import os
import random
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from satstack.llm import exact_dedup, ngram_join, repeated_spans

WORKER = """
import sys, pickle, pyarrow as pa
try:
    import satstack
    raise SystemExit("the package is there")
except ModuleNotFoundError:
    pass
functions = pickle.load(sys.stdin.buffer)
rows = pa.RecordBatch.from_pydict({"id": [1, 2], "text": ["one two three four five six " * 30, ""]})
print(*(sum(len(batch) for batch in function(iter([rows]))) for function in functions))
"""


def test_workers_need_not_have_the_package(tmp_path):
    functions = [ngram_join._count_grams(5), ngram_join._whole_sets(5), repeated_spans.runs_of(400, 128)]
    rows = pa.RecordBatch.from_pydict({"id": [1, 2], "text": ["one two three four five six " * 30, ""]})
    want = [sum(len(batch) for batch in function(iter([rows]))) for function in functions]
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", WORKER], input=cloudpickle.dumps(functions), cwd=tmp_path, env=env, capture_output=True, check=False)
    assert done.stdout.split() == [str(n).encode() for n in want], done.stderr.decode()


@pytest.fixture
def splits_early(spark):
    """Spark takes small partitions for skewed ones."""
    settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def test_join_on_a_very_common_text_is_split(spark, splits_early):
    text = F.when(F.col("id") % 3 > 0, "the same").otherwise(F.col("id").cast("string"))
    docs = spark.range(0, 60_000, 1, 16).select(F.col("id").alias("doc_id"), text.alias("text"))
    found = exact_dedup.deduplicate(docs, exact_dedup.DigestIndex(spark, buckets=4)).filter("not kept")
    assert len(found.collect()) == 39_999
    assert "skew=true" in found._jdf.queryExecution().executedPlan().toString()


def near_copies(n: int) -> list[str]:
    """Made-up copies of one text with two changed words each: similar to it, but not to each other."""
    words = [f"w{i}" for i in range(100)]
    copies = [" ".join(words)]
    for i in range(n):
        changed = list(words)
        changed[7 + i % 40], changed[52 + i % 41] = f"x{i}", f"y{i}"
        copies.append(" ".join(changed))
    return copies


def groups_by_all_pairs(texts: list[str]) -> list[int]:
    """The first text that links reach from each text."""
    sets = [{tuple(t.split()[i : i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return group


@pytest.mark.parametrize("with_source", [True, False])
def test_near_copies_of_one_text(spark, with_source):
    texts = near_copies(60)[::-1][: None if with_source else -1]
    group = groups_by_all_pairs(texts)
    assert not with_source or set(group) == {0}
    rows = ngram_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))


def test_near_copies_do_not_become_all_pairs(spark, monkeypatch):
    judged, linked = [], ngram_join._linked
    monkeypatch.setattr(ngram_join, "_linked", lambda pairs, *rest: judged.append(pairs.count()) or linked(pairs, *rest))
    texts = near_copies(120)[::-1]
    rows = ngram_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.component_id for r in rows} == {0}
    assert sum(judged) <= 4 * len(texts)


def test_copies_with_changes_in_common(spark):
    """Made-up copies of one text, near it and far from it, many of which have some changes in common."""
    draw = random.Random(5)
    texts = []
    for i in range(250):
        words = [f"w{k}" for k in range(100)]
        for at in draw.sample(range(3, 97, 6), draw.choice([1, 2, 3, 4, 5, 6])):
            words[at] = draw.choice(["", f"x{at}", f"x{at} more", f"y{i}"])
        texts.append(" ".join(" ".join(words).split()))
    group = groups_by_all_pairs(texts)
    assert 20 < len(set(group)) < 230
    rows = ngram_join.similar_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(group))


def test_planted_passages_are_cut(spark):
    passage = " ".join(f"passage{i}" for i in range(60))
    own = [" ".join(f"d{d}w{i}" for i in range(150)) for d in range(6)]
    texts = [f"{a} {passage} {a[::-1]}" if d < 4 else a for d, a in enumerate(own)]
    rows = repeated_spans.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    shared = len(f"w149 {passage} 941w")  # with what the texts around it have in common
    assert {r.doc_id: (r.n_removed, r.n_spans) for r in rows} == {d: (shared, 1) if d < 4 else (0, 0) for d in range(6)}
