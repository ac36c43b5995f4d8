"""Quality scores learnt from preference pairs.

A Bradley-Terry model gives every document a worth, linear in features of its
text.  It is fitted so that of a good and a bad document the good one wins: the
logistic loss of the difference of their features, over pairs in which every
labelled document takes part.  The worth that best parts good from bad becomes
the score 0.5.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satstack.llm.samples import held_out
from satstack.llm.steps import finished
from satstack.llm.textbytes import Words, text_groups, utf8

FOLDS, HELD_OUT_FOLD = 3, 1
FEATURES = [f"feature_{i}" for i in range(14)]
BINS = 12
GROUP, STEPS, RIDGE = 200, 15, 1e-4
#: Pairs that one task adds up.  Its sums are 28,000 numbers, however few pairs it has.
TASK_PAIRS = 20_000


def _classes() -> np.ndarray:
    """A small number for the kind of each byte."""
    kinds = np.full(256, 7)
    for i, some in enumerate((range(65, 91), range(97, 123), range(48, 58), b" \t\n\v\f\r", b".,;:'\"()-", b"!?")):
        kinds[list(some)] = i
    kinds[128:] = 6
    return kinds


def text_features(column) -> np.ndarray:
    """Shares of kinds of bytes, and how often words, neighbours and long runs repeat, for each whole text."""
    data, offsets = utf8(column)
    out = np.zeros((len(offsets) - 1, len(FEATURES)))
    kinds = _classes().astype(np.uint8)
    for first, last in text_groups(offsets):
        part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        n, size = last - first, np.diff(bounds)
        words = Words(part, bounds)
        count = np.diff(words.firsts)
        text = np.repeat(np.arange(n), size)
        out[first:last, :8] = np.bincount(text * 8 + kinds[part], minlength=8 * n).reshape(n, 8) / np.maximum(size, 1)[:, None]
        hashes, of = words.hashes(), np.repeat(np.arange(n), count)
        key = np.sort((hashes >> np.uint64(24)) | (of.astype(np.uint64) << np.uint64(40)))
        new = np.ones(len(key), bool)
        new[1:] = key[1:] != key[:-1]
        distinct = np.bincount((key[new] >> np.uint64(40)).astype(np.int64), minlength=n)
        per_word = np.maximum(count, 1)
        out[first:last, 8] = distinct / np.sqrt(per_word)
        out[first:last, 9] = distinct / per_word
        for column, back in ((10, 1), (11, 2)):
            same = (hashes[back:] == hashes[:-back]) & (of[back:] == of[:-back])
            out[first:last, column] = np.bincount(of[back:][same], minlength=n) / per_word
        out[first:last, 12] = np.log1p(count)
        out[first:last, 13] = (size - out[first:last, 3] * size) / per_word
    return out


def _batch(columns: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _as_bytes(bins: np.ndarray) -> pa.Array:
    """Each row of small numbers as one binary value."""
    offsets = np.arange(len(bins) + 1, dtype=np.int32) * bins.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(bins), [None, pa.py_buffer(offsets), pa.py_buffer(bins.astype(np.uint8).tobytes())])


def _cells(column: pa.Array) -> np.ndarray:
    """The weights that apply to each row of ``_as_bytes``."""
    bins = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), len(FEATURES))
    return bins + np.arange(len(FEATURES)) * BINS


class PairwiseRanker:
    """Worth of a text: a weight for the bin that each of its features falls into."""

    def __init__(self, cuts: list[np.ndarray]):
        self.cuts = cuts
        self.weights = np.zeros(len(FEATURES) * BINS)
        self.middle = 0.0

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(c, x, side="right") for c, x in zip(self.cuts, features.T, strict=True)])

    def score(self, features: np.ndarray) -> np.ndarray:
        """0 to 1; 0.5 and above is good."""
        worth = self.weights[self.bins(features) + np.arange(len(FEATURES)) * BINS].sum(1)
        return 1 / (1 + np.exp(-np.clip(worth - self.middle, -30, 30)))


def preference_pairs(texts: DataFrame, counts: dict[int, int]) -> DataFrame:
    """Every text beside one of the other kind: the ``bins`` of the good one (``won``) and of the bad one (``lost``).

    ``texts`` has ``id``, ``y`` (1: good) and ``bins``; ``counts`` are the texts of
    each kind.  Opponents are drawn by hashes of the id, from groups of about
    ``GROUP`` texts.
    """
    groups = {y: 1 + n // GROUP for y, n in counts.items()}
    of = lambda y, *salt: F.pmod(F.xxhash64("id", *salt), F.when(y == 1, groups[1]).otherwise(groups[0]))
    others = texts.groupBy((1 - F.col("y")).alias("y"), of(F.col("y")).alias("group")).agg(F.array_sort(F.collect_list("bins")).alias("others"))
    drawn = texts.withColumn("group", of(1 - F.col("y"), F.lit("group"))).join(others, ["y", "group"])
    other = F.get("others", F.pmod(F.xxhash64("id", F.lit("place")), F.size("others")).cast("int"))
    drawn = drawn.select("y", "bins", other.alias("other"))
    good = F.col("y") == 1
    return drawn.select(F.when(good, F.col("bins")).otherwise(F.col("other")).alias("won"), F.when(good, F.col("other")).otherwise(F.col("bins")).alias("lost"))


def _fit(pairs: DataFrame, n: int) -> np.ndarray:
    """Weights with the least logistic loss over all pairs, by Newton's method: one pass over the pairs for each step."""
    size = len(FEATURES) * BINS
    weights = best = move = np.zeros(size)
    least = np.inf
    pairs = pairs.coalesce(1 + n // TASK_PAIRS)
    for _ in range(STEPS):

        def sums(batches: Iterator, weights=weights) -> Iterator:
            loss, slope, bend = 0.0, np.zeros(size), np.zeros((size, size))
            for batch in batches:
                row = np.arange(batch.num_rows)[:, None]
                gaps = np.zeros((batch.num_rows, size))
                gaps[row, _cells(batch.column(0))] += 1
                gaps[row, _cells(batch.column(1))] -= 1
                gap = gaps @ weights
                wrong = 1 / (1 + np.exp(np.clip(gap, -500, 500)))
                loss += np.logaddexp(0, -gap).sum()
                slope -= wrong @ gaps
                bend += (gaps * (wrong * (1 - wrong))[:, None]).T @ gaps
            values = np.concatenate([[loss], slope, bend.ravel()])
            yield _batch({"cell": np.arange(len(values), dtype=np.int32), "value": values})

        # A few thousand numbers, however many pairs there are.
        total = pairs.mapInArrow(sums, "cell int, value double").groupBy("cell").agg(F.sum("value").alias("value")).toArrow().sort_by("cell")
        total = total.column("value").to_numpy() / n
        loss = total[0] + RIDGE / 2 * weights @ weights
        if loss > least:
            move = move / 2
        else:
            best, least = weights, loss
            move = -np.linalg.solve(total[size + 1 :].reshape(size, size) + RIDGE * np.eye(size), total[1 : size + 1] + RIDGE * weights)
        if np.abs(move).max() < 1e-3:
            break
        weights = best + move
    # Sums of doubles depend on the order of tasks in their last digits.
    return np.round(best, 6)


def _middle(texts: DataFrame, weights: np.ndarray, counts: dict[int, int]) -> float:
    """The worth that best parts all good texts from all bad ones, to a hundredth."""

    def worths(batches: Iterator) -> Iterator:
        for batch in batches:
            worth = weights[_cells(batch.column(1))].sum(1)
            yield _batch({"y": batch.column(0), "level": np.round(worth * 100).astype(np.int64)})

    share = F.sum(F.when(F.col("y") == 1, -1 / counts[1]).otherwise(1 / counts[0]))
    levels = texts.select("y", "bins").mapInArrow(worths, "y int, level long").groupBy("level").agg(share.alias("share")).toArrow().sort_by("level")
    level, parted = levels.column("level").to_numpy(), np.cumsum(levels.column("share").to_numpy())
    last = int(np.flatnonzero(np.isclose(parted, parted.max())).mean())
    return float(level[last] + level[min(last + 1, len(level) - 1)]) / 200


def train(texts: DataFrame) -> PairwiseRanker:
    """Learns from all ``texts``: rows of ``id``, ``y`` (1: good, 0: bad) and ``FEATURES``."""
    shares = [i / BINS for i in range(1, BINS)]
    counts = {r.y: r["count"] for r in texts.groupBy("y").count().collect()}
    if len(counts) < 2:
        return PairwiseRanker([np.zeros(0)] * len(FEATURES))
    ranker = PairwiseRanker([np.unique(c) for c in texts.agg(*[F.percentile_approx(c, shares) for c in FEATURES]).first()])

    def binned(batches: Iterator) -> Iterator:
        for batch in batches:
            yield _batch({"id": batch.column(0), "y": batch.column(1), "bins": _as_bytes(ranker.bins(np.column_stack(batch.columns[2:])))})

    known = finished(texts.select("id", "y", *FEATURES).mapInArrow(binned, "id long, y int, bins binary"))
    ranker.weights = _fit(finished(preference_pairs(known, counts)), sum(counts.values()))
    ranker.middle = _middle(known, ranker.weights, counts)
    return ranker


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1: good) of every whole text, with ``held_out``.

    All labels outside the held-out fold are learnt from; scores depend on the
    text alone.  Null texts count as empty.  Without labels of both kinds every
    score is 0.5.
    """

    def measure(batches: Iterator) -> Iterator:
        for batch in batches:
            yield _batch({"id": batch.column(0), **dict(zip(FEATURES, text_features(batch.column(1)).T, strict=True))})

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    measured = finished(rows.mapInArrow(measure, ", ".join(["id long", *[f"{c} double" for c in FEATURES]])))
    known = labels.filter(F.col("quality").isin(0, 1)).select(F.col("doc_id").alias("id"), F.col("quality").cast("int").alias("y"))
    ranker = train(measured.join(known.filter(~held_out("id", FOLDS, HELD_OUT_FOLD)), "id"))

    def score(batches: Iterator) -> Iterator:
        for batch in batches:
            yield _batch({"id": batch.column(0), "score": ranker.score(np.column_stack(batch.columns[1:]))})

    return measured.mapInArrow(score, "id long, score double").select(
        F.col("id").alias(id_col), held_out("id", FOLDS, HELD_OUT_FOLD).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
