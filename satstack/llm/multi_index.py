"""Approximate nearest neighbours by cosine, through an inverted multi-index.

Unit vectors are cut in two halves, and each half is quantised on its own.  A
pair of centroids is a cell, so a few centroids make many cells.  A query walks
the cells from the nearest on, with a heap over the sums of its distances to
both centroids, until it has met a given share of all entries.  These entries
are ranked by their exact cosine.

Centroids, and the share of entries that the wanted recall takes, are learnt from
a sample of ``SAMPLE`` vectors.  Every vector is indexed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from satstack.llm.steps import finished

#: Vectors from which the index learns, and those of them that measure its recall.
SAMPLE, TRIALS = 20_000, 500

#: Entries that are searched together: one part in ``PARTS``, within these bounds.
PARTS, LEAST_PART, MOST_PART = 256, 4_096, 262_144

#: Similarities held at once while a block of queries meets a cell.
MOST_SCORES = 1 << 22

#: Matrix products round differently from block to block; neighbours this close are compared again.
ROUNDING = 1e-12


def usable_vectors(items: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id`` and ``vector`` (doubles) of the rows whose vector has a direction.

    Null, empty and zero vectors, and those with a null or non-finite component,
    are left out.
    """
    vector = F.col("vector")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return items.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        F.col("id").isNotNull() & finite & F.exists(vector, lambda x: x != 0)
    )


def _matrix(column) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Squared distances, short of each point's own square, which changes no order."""
    return (centroids**2).sum(axis=1) - 2 * points @ centroids.T


def fit_centroids(points: np.ndarray, count: int, rounds: int = 12) -> np.ndarray:
    """Centroids of k-means from evenly spread starting points; an empty one stays where it is."""
    centroids = points[np.linspace(0, len(points) - 1, count).astype(int)].copy()
    for _ in range(rounds):
        nearest = _distances(points, centroids).argmin(axis=1)
        for c in np.unique(nearest):
            centroids[c] = points[nearest == c].mean(axis=0)
    return centroids


class MultiIndex:
    """Centroids of both halves, and how many entries each cell holds."""

    def __init__(self, sample: np.ndarray, centroids: int):
        self.half = sample.shape[1] // 2
        self.width = sample.shape[1]
        self.left = fit_centroids(sample[:, : self.half], min(centroids, len(sample)))
        self.right = fit_centroids(sample[:, self.half :], min(centroids, len(sample)))
        self.count = np.zeros((len(self.left), len(self.right)), np.int64)

    def distances(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return _distances(units[:, : self.half], self.left), _distances(units[:, self.half :], self.right)

    def cells(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        left, right = self.distances(units)
        return left.argmin(axis=1), right.argmin(axis=1)

    def walk(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[int, int]]:
        """All cells by the sum of one query's distances to their centroids, the nearest first.

        The heap holds one cell for each left centroid reached so far; what
        follows a cell is the same left centroid with the next right one.
        """
        lefts, rights = left.argsort(kind="stable").tolist(), right.argsort(kind="stable").tolist()
        a, b = left[lefts].tolist(), right[rights].tolist()
        heap = [(a[0] + b[0], 0, 0)]
        while heap:
            _, i, j = heapq.heappop(heap)
            yield lefts[i], rights[j]
            if j + 1 < len(b):
                heapq.heappush(heap, (a[i] + b[j + 1], i, j + 1))
            if not j and i + 1 < len(a):
                heapq.heappush(heap, (a[i + 1] + b[0], i + 1, 0))

    def visited(self, units: np.ndarray, wanted: float) -> np.ndarray:
        """For each query and left centroid, the right centroids it visits as bits, until ``wanted`` entries are met."""
        counts = self.count.tolist()
        out = np.zeros((len(units), len(self.left)), np.int64)
        for row, left, right in zip(out, *self.distances(units)):
            met, bits = 0, [0] * len(self.left)
            for i, j in self.walk(left, right):
                bits[i] |= 1 << j
                met += counts[i][j]
                if met >= wanted:
                    break
            row[:] = bits
        return out

    def share_for(self, sample: np.ndarray, k: int, recall: float) -> float:
        """The share of entries to visit so that ``recall`` of the ``k`` nearest are met, measured within the sample."""
        if len(sample) <= k:
            return 1.0
        asked = np.linspace(0, len(sample) - 1, min(TRIALS, len(sample))).astype(int)
        scores = sample[asked] @ sample.T
        scores[np.arange(len(asked)), asked] = -2
        nearest = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        left, right = self.cells(sample)
        held = np.zeros_like(self.count)
        np.add.at(held, (left, right), 1)
        needed = []
        for row, a, b in zip(nearest, *self.distances(sample[asked])):
            sums = a[:, None] + b
            order = sums.argsort(axis=None)
            met = np.empty(sums.size)
            met[order] = held.ravel()[order].cumsum()
            needed.append(met.reshape(sums.shape)[left[row], right[row]] / len(sample))
        return float(np.quantile(needed, recall, method="higher"))


def _place(index):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                left, right = index.cells(_unit(_matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(left, pa.int32()), pa.array(right, pa.int64())], names=["id", "vector", "left", "right"])

    return place


def _ask(index, wanted: float, first: np.ndarray):
    """Sends each query to the parts that hold entries it visits."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                some = batch.slice(start, 256)
                bits = index.visited(_unit(_matrix(some.column(1))), wanted)
                query, left = np.nonzero(bits)
                parts = np.diff(first)[left]
                part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts - first[left], parts)
                query, left = np.repeat(query, parts), np.repeat(left, parts)
                rows = some.take(pa.array(query))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part, pa.int32()), pa.array(np.ones(len(part), bool)), *rows.columns, pa.array(bits[query, left])],
                    names=["part", "asks", "id", "vector", "cells"],
                )

    return ask


class _Part:
    """Entries of one part, in order of their right centroid and id; repeated rows count once."""

    def __init__(self, held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]):
        ids, vectors, cells = (np.concatenate(x) for x in zip(*held))
        order = np.lexsort((ids, cells))
        ids, cells = ids[order], cells[order]
        new = np.append(True, (ids[1:] != ids[:-1]) | (cells[1:] != cells[:-1]))
        self.ids, self.vectors = ids[new], vectors[order][new]
        self.units = _unit(self.vectors)
        self.cells, starts = np.unique(cells[new], return_index=True)
        self.bounds = np.append(starts, len(self.ids))

    def nearest(self, ids: np.ndarray, vectors: np.ndarray, bits: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query, entry and cosine of each query's ``k`` nearest entries in the cells it visits."""
        units, found = _unit(vectors), []
        for cell, first, last in zip(self.cells.tolist(), self.bounds, self.bounds[1:]):
            asking = np.flatnonzero(bits >> cell & 1)
            size = max(1, MOST_SCORES // (last - first))
            for some in np.split(asking, range(size, len(asking), size)):
                scores = units[some] @ self.units[first:last].T
                scores[ids[some][:, None] == self.ids[first:last]] = -np.inf
                bound = np.full(len(some), -2.0)
                if last - first > k:
                    bound = np.partition(scores, -k, axis=1)[:, -k] - ROUNDING
                query, entry = np.nonzero(scores >= np.maximum(bound, -2)[:, None])
                found.append((some[query], entry + first))
        query, entry = (np.concatenate(x) for x in zip(*found))
        score = (units[query] * self.units[entry]).sum(axis=1)
        order = np.lexsort((self.ids[entry], -score, query))
        query, entry, score = query[order], entry[order], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        return ids[query[best]], self.ids[entry[best]], score[best]


def _search(k: int):
    """Ranks the entries of each part, which come first, for the queries that follow them."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held, entries = None, [], None
        for batch in batches:
            parts, asks, ids, bits = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1, 2, 4))
            edges = np.flatnonzero((np.diff(parts) != 0) | (np.diff(asks.astype(np.int8)) != 0)) + 1
            for first, last in zip([0, *edges], [*edges, len(parts)]):
                if first == last:
                    continue
                vectors = _matrix(batch.column(3).slice(first, last - first))
                if not asks[first]:
                    if part != parts[first]:
                        part, held, entries = parts[first], [], None
                    held.append((ids[first:last], vectors, bits[first:last]))
                elif part == parts[first]:
                    entries = entries or _Part(held)
                    out = entries.nearest(ids[first:last], vectors, bits[first:last], k)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in out], names=["query_id", "vec_id", "score"])

    return search


def nearest_neighbours(
    items: DataFrame, queries: Column, k: int = 5, recall: float = 0.97, centroids: int = 32,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> DataFrame:
    """The ``k`` nearest rows of each row of ``items`` that meets ``queries``, by cosine.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` (the cosine in
    double precision); of equally near rows, the smaller id comes first.  Where
    there are fewer than ``k`` other rows, all that were found are returned.
    ``recall`` is the share of true neighbours to find, ``centroids`` (64 at most)
    the number for each half.

    Rows without a direction (see ``usable_vectors``) or of another length than the
    sample's longest vectors take no part.  Repeated rows count once, and a row is
    never a neighbour of its own id; of a query's differing rows the least vector
    asks.  An empty table gives no rows.  Other columns are not read.

    Of equal vectors only the ``k + 1`` smallest ids can be among the nearest, so
    the others are dropped before they meet in one task.  Entries of a left
    centroid are dealt over parts of bounded size.
    """
    spark = items.sparkSession
    vectors = usable_vectors(items, id_col, vector_col)
    sample = vectors.orderBy(F.xxhash64("id"), "id", "vector").limit(SAMPLE).toArrow()["vector"].to_pylist()
    width = max(map(len, sample), default=0)
    if width < 2:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = np.unique(_unit(np.array([v for v in sample if len(v) == width])), axis=0)
    sample = np.random.default_rng(0).permutation(sample)
    vectors = vectors.filter(F.size("vector") == width)

    index = MultiIndex(sample, centroids)
    copies = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    few = vectors.withColumn("_copy", F.dense_rank().over(copies)).filter(F.col("_copy") <= k + 1)
    few = few.withColumn("_before", F.lag("id").over(copies)).filter("not id <=> _before").select("id", "vector")
    entries = finished(few.mapInArrow(_place(index), "id long, vector array<double>, left int, right long"))
    for row in entries.groupBy("left", "right").count().collect():
        index.count[row["left"], row["right"]] = row["count"]

    total = int(index.count.sum())
    size = min(max(total // PARTS, LEAST_PART), MOST_PART)
    first = np.append(0, np.cumsum(-(-index.count.sum(axis=1) // size)))
    bounds = F.array(*[F.lit(int(x)) for x in first])
    start, end = F.get(bounds, F.col("left")), F.get(bounds, F.col("left") + 1)
    dealt = entries.select((start + F.pmod(F.xxhash64("id"), end - start)).cast("int").alias("part"), F.lit(False).alias("asks"), "id", "vector", F.col("right").alias("cells"))

    wanted = max(total * index.share_for(sample, k, recall), k + 1)
    asked = items.filter(queries)
    asked = usable_vectors(asked, id_col, vector_col).filter(F.size("vector") == width).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = asked.mapInArrow(_ask(index, wanted, first), dealt.schema)

    together = dealt.unionByName(asked).repartition("part").sortWithinPartitions("part", "asks")
    found = together.mapInArrow(_search(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
