"""Nearest neighbours against all cosines, on vectors made up for the test."""

import numpy as np
from pyspark.sql import functions as F

from satstack.llm import multi_index
from satstack.llm.multi_index import nearest_neighbours

ITEMS = "vec_id long, embedding array<float>, id string, rank int"


def items(spark, vectors):
    return spark.createDataFrame([(i, v, "clash", 1) for i, v in vectors], ITEMS)


def plain(vectors, k=5):
    usable = {i: np.array(v, float) for i, v in vectors if v and None not in v and np.isfinite(v).all() and any(v)}
    unit = {i: v / np.linalg.norm(v) for i, v in usable.items()}
    for query in (i for i in unit if i % 50 == 0):
        near = sorted((-round(float(unit[query] @ unit[i]), 12), i) for i in unit if i != query)
        yield query, [i for _, i in near[:k]]


def found(result):
    out = {}
    for row in result.orderBy("query_id", "rank").collect():
        out.setdefault(row.query_id, []).append(row.vec_id)
        assert row.rank == len(out[row.query_id])
    return out


def test_finds_nearly_all_neighbours_and_splits_large_cells(spark, monkeypatch):
    monkeypatch.setattr(multi_index, "LEAST_PART", 100)
    draw = np.random.default_rng(1)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(3000, 16)).astype(np.float32))]
    got, want = found(nearest_neighbours(items(spark, vectors), F.col("vec_id") % 50 == 0)), dict(plain(vectors))
    assert got.keys() == want.keys()
    assert np.mean([len(set(got[q]) & set(near)) / 5 for q, near in want.items()]) >= 0.93


def test_odd_rows_and_copies(spark):
    nan, inf = float("nan"), float("inf")
    odd = [(50, None), (51, []), (52, [0.0, 0.0]), (53, [1.0, None]), (54, [nan, 1.0]), (55, [inf, 1.0])]
    same = [(i, [3.0, 4.0]) for i in range(100, 141)]
    vectors = [*odd, *same, (0, [1.0, 0.0]), (1, [1.0, 0.5]), (2, [-1.0, 0.0])]
    got = found(nearest_neighbours(items(spark, [*vectors, *vectors]), F.col("vec_id") % 50 == 0))
    assert got == {0: [1, 100, 101, 102, 103], 100: [101, 102, 103, 104, 105]}


def test_few_rows(spark):
    vectors = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])]
    assert found(nearest_neighbours(items(spark, vectors), F.col("vec_id") % 50 == 0)) == {0: [2, 1]}
    assert found(nearest_neighbours(items(spark, vectors[:1]), F.col("vec_id") % 50 == 0)) == {}
    assert nearest_neighbours(items(spark, []), F.col("vec_id") % 50 == 0).count() == 0
