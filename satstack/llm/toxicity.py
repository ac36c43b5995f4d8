"""Toxicity scores from a small convolutional classifier trained in numpy.

Words are embedded through hashes of the whole word and of its first bytes, so
that other endings of a word are recognised.  Filters of several widths run over
the words, the largest answer of each filter counts, wherever it stands in the
text, and a logistic layer weighs the answers.  The threshold is calibrated for
each language, which is told from common words of the text itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satstack.llm.samples import held_out, labelled_sample
from satstack.llm.textbytes import Words, text_groups, utf8

FOLDS, HELD_OUT_FOLD = 5, 0
SAMPLE_ROWS, SAMPLE_CHARS = 8_000, 24_000_000
ROWS, SIZE = 1 << 16, 6
BEGINNINGS = (None, 7, 5)
WIDTHS, FILTERS = (1, 2, 3), 4
EPOCHS, BATCH = 6, 64

#: Common words by which a text's language is told.
LANGUAGES = (
    "the of and to is that with was",
    "der die und das von mit ist den",
    "le les des et une est pour dans",
    "el los y las que por una con",
)


def _buckets(part: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of the embedding table for each word, and where each text's words begin."""
    words = Words(part, bounds)
    return np.column_stack([(words.hashes(n) + np.uint64(i)) & np.uint64(ROWS - 1) for i, n in enumerate(BEGINNINGS)]).astype(np.int32), words.firsts


def _language_table() -> np.ndarray:
    table = np.zeros(ROWS, np.int64)
    for i, words in enumerate(LANGUAGES):
        text = pa.array([words])
        table[_buckets(*utf8(text))[0][:, 0]] = i + 1
    return table


class TextConvolution:
    """The network: embeddings, filters, their weights, and a threshold for each language."""

    def __init__(self, texts: pa.Array, toxic: np.ndarray, seed: int = 11):
        draw = np.random.default_rng(seed)
        self.languages = _language_table()
        self.table = draw.normal(0, 0.05, (ROWS, SIZE)).astype(np.float32)
        self.filters = [draw.normal(0, 0.3, (k, SIZE, FILTERS)).astype(np.float32) for k in WIDTHS]
        for some in self.filters:
            some[:, 0] = np.abs(some[:, 0]) + 0.5
        self.shift = np.zeros(len(WIDTHS) * FILTERS, np.float32)
        self.out, self.bias = np.full(len(WIDTHS) * FILTERS, 0.1, np.float32), 0.0
        self.thresholds = np.zeros(len(LANGUAGES) + 1)
        self._project()
        self.trained = 0 < toxic.sum() < len(toxic)
        if self.trained:
            self._train(texts, toxic, draw)

    def _start(self, rows: list[np.ndarray], toxic: np.ndarray) -> None:
        """The first dimension begins as each row's log-odds in the sample, which training then refines."""
        seen = np.zeros((2, ROWS))
        for some, y in zip(rows, toxic, strict=True):
            seen[y, np.unique(some)] += 1
        share = (seen + 0.5) / (np.bincount(toxic, minlength=2)[:, None] + 1)
        sure = seen.sum(0) / (seen.sum(0) + 3)
        self.table[:, 0] = np.log(share[1] / share[0]) * sure / len(BEGINNINGS)

    def _train(self, texts: pa.Array, toxic: np.ndarray, draw: np.random.Generator) -> None:
        data, offsets = utf8(texts)
        rows = []
        for first, last in text_groups(offsets):
            some, firsts = _buckets(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            rows += [some[a:b] for a, b in zip(firsts[:-1], firsts[1:], strict=True)]
        check = np.arange(len(rows)) % 4 == 0
        learn = np.flatnonzero(~check)
        self._start([rows[i] for i in learn], toxic[learn])
        self._project()
        bounds = np.cumsum([0, *map(len, rows)])
        words = np.concatenate(rows)
        plain = self._pool(self._answers(words), bounds, FILTERS)[0][~check & (toxic == 0)]
        self.shift = -np.quantile(plain, 0.9, axis=0).astype(np.float32)
        self.out[:], self.bias = 1 / len(self.out), -1.0
        self.training = True
        for epoch in range(EPOCHS):
            rate = 0.1 / (1 + epoch)
            for some in np.array_split(draw.permutation(learn), max(1, len(learn) // BATCH)):
                self._step([rows[i] for i in some], toxic[some], rate)
        self._project()
        logits, language = self._logits(words, bounds)
        self._calibrate(logits[check], language[check], toxic[check])

    def _step(self, rows: list[np.ndarray], toxic: np.ndarray, rate: float) -> None:
        """One step of gradient descent; only the words that gave a filter's largest answer take part."""
        bounds = np.cumsum([0, *map(len, rows)])
        words = np.concatenate(rows)
        vectors = self.table[words].sum(1)
        pooled, best = self._pool(lambda k, o: vectors @ self.filters[k][o], bounds, FILTERS)
        active = pooled + self.shift > 0
        answer = np.where(active, pooled + self.shift, 0)
        error = (1 / (1 + np.exp(-np.clip(answer @ self.out + self.bias, -30, 30))) - toxic) / len(toxic)
        back = error[:, None] * self.out * active
        self.out -= rate * (error @ answer)
        self.bias -= rate * error.sum()
        self.shift -= rate * back.sum(0)
        for k, width in enumerate(WIDTHS):
            for f in range(FILTERS):
                at, pull = best[:, k * FILTERS + f], back[:, k * FILTERS + f]
                for o in range(width):
                    fits = (at >= 0) & (at + o < bounds[1:])
                    some = at[fits] + o
                    weight = self.filters[k][o][:, f].copy()
                    self.filters[k][o][:, f] -= rate * (pull[fits] @ vectors[some])
                    np.subtract.at(self.table, words[some], rate * (pull[fits, None] * weight)[:, None, :])

    def _pool(self, answers, bounds: np.ndarray, filters: int) -> tuple[np.ndarray, np.ndarray]:
        """The largest answer of each filter in each text, and the word at which it begins; 0 without words."""
        n, full = len(bounds) - 1, np.flatnonzero(np.diff(bounds))
        pooled, best = np.zeros((n, len(WIDTHS) * filters), np.float32), np.full((n, len(WIDTHS) * filters), -1)
        if not len(full):
            return pooled, best
        for k, width in enumerate(WIDTHS):
            total = answers(k, 0)
            for o in range(1, width):
                later = answers(k, o)[o:]
                inside = np.ones(len(later), bool)
                for back in range(o):
                    ends = bounds[1:-1] - 1 - back
                    inside[ends[(ends >= 0) & (ends < len(later))]] = False
                total[: len(later)] += later * inside[:, None]
            top = np.maximum.reduceat(total, bounds[full], axis=0)
            columns = slice(k * filters, (k + 1) * filters)
            pooled[full, columns] = top
            of = np.repeat(np.arange(len(full)), np.diff(bounds)[full])
            for f in range(filters if self.training else 0):
                hits = np.flatnonzero(total[:, f] == top[of, f])
                best[full, k * filters + f] = hits[np.searchsorted(of[hits], np.arange(len(full)))]
        return pooled, best

    def _project(self) -> None:
        """Filters applied to the whole table once, so that scoring only adds up rows."""
        self.training = False
        self.projected = [[self.table @ some[o] for o in range(len(some))] for some in self.filters]

    def _answers(self, words: np.ndarray):
        def answers(k: int, o: int) -> np.ndarray:
            rows = self.projected[k][o]
            return rows[words[:, 0]] + rows[words[:, 1]] + rows[words[:, 2]]

        return answers

    def _logits(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled, _ = self._pool(self._answers(words), bounds, FILTERS)
        n, kinds = len(bounds) - 1, len(LANGUAGES) + 1
        of = np.repeat(np.arange(n), np.diff(bounds))
        seen = np.bincount(of * kinds + self.languages[words[:, 0]], minlength=n * kinds).reshape(n, kinds)
        language = np.where(seen[:, 1:].any(1), seen[:, 1:].argmax(1) + 1, 0)
        return np.maximum(pooled + self.shift, 0) @ self.out + self.bias, language

    def _calibrate(self, logits: np.ndarray, language: np.ndarray, toxic: np.ndarray) -> None:
        """For each language the threshold with the fewest errors; with few examples it stays near the common one."""

        def best(some: np.ndarray, near: float) -> float:
            levels = np.unique(logits[some])
            levels = np.append((levels[1:] + levels[:-1]) / 2, near)
            wrong = [((logits[some] >= x) != toxic[some]).sum() + 0.1 * abs(x - near) for x in levels]
            return float(levels[int(np.argmin(wrong))])

        common = best(np.ones(len(logits), bool), 0.0)
        for i in range(len(self.thresholds)):
            some = language == i
            self.thresholds[i] = best(some, common) if 10 <= toxic[some].sum() < some.sum() else common

    def score(self, column) -> np.ndarray:
        """0 to 1 for each whole text; 0.5 and above is toxic.  Without training all scores are 0."""
        data, offsets = utf8(column)
        out = np.zeros(len(offsets) - 1)
        if not self.trained:
            return out
        for first, last in text_groups(offsets):
            words, bounds = _buckets(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            logits, language = self._logits(words, bounds)
            out[first:last] = 1 / (1 + np.exp(-np.clip(logits - self.thresholds[language], -30, 30)))
        return out


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``score`` (0 to 1) and ``predicted`` (1: toxic) of every whole text, with ``held_out``.

    Labels are learnt from a sample outside the held-out fold; scores depend on
    the text alone.  Null and empty texts get the score of a text without words.
    Without labels of both kinds every score is 0, so nothing counts as toxic.
    """
    texts, toxic = labelled_sample(docs, labels, "toxic", FOLDS, HELD_OUT_FOLD, SAMPLE_ROWS, SAMPLE_CHARS)
    network = docs.sparkSession.sparkContext.broadcast(TextConvolution(texts, toxic))

    def score(batches: Iterator) -> Iterator:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(network.value.score(batch.column(1)))], names=["id", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(score, "id long, score double").select(
        F.col("id").alias(id_col), held_out("id", FOLDS, HELD_OUT_FOLD).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
