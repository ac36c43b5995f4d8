"""Phrases whose words occur together more often than their parts suggest, by language.

Counting every phrase would move all rare ones, which are most, between tasks.
So a first pass finds those that can be frequent.  Phrases are dealt over slices
by hash, and each slice keeps a Misra-Gries summary: a table of counters from
which, when it overflows, the same amount is taken everywhere.  With more counters
than the slice's occurrences divided by the wanted frequency, no phrase of that
frequency can vanish.  A second pass counts the survivors exactly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satstack.llm.steps import finished, small_batches
from satstack.llm.textbytes import MULTIPLIER, Words, mix, text_groups, utf8

#: Pieces end at these bytes; within them, spaces and tabs part the words.
BREAKS = np.isin(np.arange(256), [*b".,;:!?", *range(0x0A, 0x0E)])
BETWEEN = BREAKS | np.isin(np.arange(256), [0x20, 0x09])

#: Bytes of text looked at together, and those for which one slice is made.
BLOCK, SLICE_BYTES = 1 << 21, 1 << 26
LEAST_SLICES, MOST_SLICES = 6, 20  # as powers of two

#: Bits, as a power of two, of the filter that tells the second pass what may be frequent.  Its size never grows.
FILTER = 27

#: Phrases that a task holds before it passes their counts on.
PENDING = 1 << 22

NO_LANGUAGE = "und"


class Pieces:
    """The words of some texts of one language, and the pieces that they belong to."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, language: str):
        self.data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
        self.words = Words(self.data, offsets, between=BETWEEN)
        self.count, self.hashes = len(self.words.starts), self.words.hashes()
        self.piece = np.cumsum(BREAKS[self.data])[self.words.starts] + np.repeat(np.arange(len(offsets) - 1), np.diff(self.words.firsts))
        self.seed = np.uint64(int.from_bytes(hashlib.sha256(language.encode()).digest()[:8], "little"))

    def phrases(self, most: int, passes: Callable[[np.ndarray], np.ndarray] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For 1, 2, ... words: the words at which phrases begin, and the phrases' hashes.

        Of phrases whose hash doesn't pass, longer ones aren't looked at either.
        """
        at, keys = np.arange(self.count), np.full(self.count, self.seed)
        for size in range(1, most + 1):
            if size > 1:
                inside = at < self.count - size + 1
                at, keys = at[inside], keys[inside]
                inside = self.piece[at] == self.piece[at + size - 1]
                at, keys = at[inside], keys[inside]
            keys = mix(keys * MULTIPLIER + self.hashes[at + size - 1])
            if passes:
                passed = passes(keys)
                at, keys = at[passed], keys[passed]
            yield at, keys

    def spelled(self, most: int, passes: Callable[[np.ndarray], np.ndarray]) -> Iterator[tuple[pa.Array, np.ndarray]]:
        """The distinct phrases of 1, 2, ... words that pass, with single spaces, and their numbers."""
        letters = self.data[~BETWEEN[self.data]]
        bounds = np.append(0, np.cumsum(self.words.ends - self.words.starts)).astype(np.int64)
        text = pa.LargeStringArray.from_buffers(self.count, pa.py_buffer(bounds), pa.py_buffer(letters)).dictionary_encode()
        words, last = text.indices.to_numpy().astype(np.int64), text.dictionary
        phrase, known = np.zeros(self.count, np.int64), None
        for size, (at, _) in enumerate(self.phrases(most, passes), 1):
            codes, pairs = pd.factorize(phrase[at] << 32 | words[at + size - 1])
            phrase[at] = codes
            ends = last.take(pa.array(pairs & 0xFFFFFFFF))
            known = ends if known is None else pc.binary_join_element_wise(known.take(pa.array(pairs >> 32)), ends, pa.scalar(" ", pa.large_string()))
            yield known, np.bincount(codes, minlength=len(pairs))


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Pieces]]:
    for batch in batches:
        for language in batch.column(0).unique().to_pylist():
            texts = batch.column(1).filter(pc.equal(batch.column(0), language))
            data, offsets = utf8(texts)
            for first, last in text_groups(offsets, BLOCK):
                yield language, Pieces(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], language)


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(counts, first) if len(first) else counts


def _partial_counts(slices: int, most: int) -> Callable:
    """Each task's counts by slice, as keys of 32 bits; the number of occurrences comes as a row of its own."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = np.arange(1 << slices, dtype=np.uint64) << np.uint64(64 - slices)
        mass, waiting, pending = np.zeros(1 << slices, np.int64), [], 0

        def passed_on() -> pa.RecordBatch:
            keys = np.concatenate(waiting)
            keys.sort()
            first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
            counts, keys = np.diff(first, append=len(keys)), keys[first]
            bounds = [*np.searchsorted(keys, edges), len(keys)]
            short, counts = (keys >> np.uint64(32 - slices)).astype(np.uint32), counts.astype(np.uint32)
            mass[:] += [int(counts[a:b].sum()) for a, b in zip(bounds, bounds[1:])]
            return _rows([(i, 0, short[a:b].tobytes(), counts[a:b].tobytes()) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if a < b])

        for _, pieces in _by_language(batches):
            for _, keys in pieces.phrases(most):
                waiting.append(keys)
                pending += len(keys)
            if pending >= PENDING:
                yield passed_on()
                waiting, pending = [], 0
        if pending:
            yield passed_on()
        yield _rows([(i, m, b"", b"") for i, m in enumerate(mass.tolist()) if m])

    return count


def _rows(rows: list[tuple[int, int, bytes, bytes]]) -> pa.RecordBatch:
    slice_, mass, keys, counts = zip(*rows) if rows else ((),) * 4
    return pa.RecordBatch.from_arrays(
        [pa.array(slice_, pa.int32()), pa.array(mass, pa.int64()), pa.array(keys, pa.binary()), pa.array(counts, pa.binary())],
        names=["slice", "mass", "keys", "counts"],
    )


class Summary:
    """A Misra-Gries summary of ``mass`` occurrences that loses nothing as frequent as ``least``."""

    def __init__(self, mass: int, least: int):
        self.capacity, self.least, self.taken = mass // least + 1, least, 0
        self.keys, self.counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Merges counts; where more keys remain than there are counters, all lose what the first surplus one has."""
        self.keys, self.counts = _summed(np.concatenate([self.keys, keys]), np.concatenate([self.counts, counts]))
        surplus = len(self.keys) - self.capacity
        if surplus > 0:
            taken = np.partition(self.counts, surplus - 1)[surplus - 1]
            self.taken += int(taken)
            left = self.counts > taken
            self.keys, self.counts = self.keys[left], self.counts[left] - taken

    def survivors(self) -> np.ndarray:
        """Keys that may have occurred ``least`` times."""
        return self.keys[self.counts + self.taken >= self.least]


def _summaries(slices: int, least: int) -> Callable:
    """Merges the partial counts of each slice, whose occurrences are known first, into its part of the filter."""

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, mass, summary, keys, counts, pending = None, 0, None, [], [], 0

        def merged() -> None:
            nonlocal summary, keys, counts, pending
            summary = summary or Summary(mass, least)
            if keys:
                summary.add(np.concatenate(keys), np.concatenate(counts))
            keys, counts, pending = [], [], 0

        def part() -> pa.RecordBatch:
            merged()
            bits = np.zeros(1 << FILTER - slices, bool)
            bits[summary.survivors() >> np.uint32(32 - FILTER + slices)] = True
            return pa.RecordBatch.from_arrays([pa.array([now], pa.int32()), pa.array([np.packbits(bits).tobytes()])], names=["slice", "bits"])

        for batch in batches:
            for slice_, more, some, number in zip(*(batch.column(i) for i in range(4))):
                if slice_.as_py() != now:
                    if now is not None:
                        yield part()
                    now, mass, summary = slice_.as_py(), 0, None
                mass += more.as_py()
                if len(some.as_buffer()):
                    keys.append(np.frombuffer(some.as_buffer(), np.uint32))
                    counts.append(np.frombuffer(number.as_buffer(), np.uint32).astype(np.int64))
                    pending += len(keys[-1])
                    if pending >= max(PENDING, len(summary.keys) if summary else 0):
                        merged()
        if now is not None:
            yield part()

    return merge


def _exact_counts(filter_, most: int) -> Callable:
    """Counts of the phrases that pass the filter; the empty phrase counts the words."""

    def passes(keys: np.ndarray) -> np.ndarray:
        at = keys >> np.uint64(64 - FILTER)
        return filter_.value[at >> np.uint64(3)] >> (np.uint8(7) - (at & np.uint64(7)).astype(np.uint8)) & np.uint8(1) > 0

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for language, pieces in _by_language(batches):
            for phrases, counts in [(pa.array([""], pa.large_string()), np.array([pieces.count])), *pieces.spelled(most, passes)]:
                yield pa.RecordBatch.from_arrays(
                    [pa.array([language] * len(phrases), pa.string()), phrases.cast(pa.string()), pa.array(counts)], names=["lang", "phrase", "f"]
                )

    return count


def frequent_phrases(docs: DataFrame, least: int, most: int, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Exact counts (``lang``, ``phrase``, ``f``) of all phrases of up to ``most`` words that occur ``least`` times in a language.

    The empty phrase counts all words of the language.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(lang_col, F.lit(NO_LANGUAGE)).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    size = texts.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    slices = min(max((size // SLICE_BYTES).bit_length(), LEAST_SLICES), MOST_SLICES)
    partial = texts.mapInArrow(_partial_counts(slices, most), "slice int, mass long, keys binary, counts binary")
    partial = partial.repartition(1 << slices, "slice").sortWithinPartitions("slice", F.desc("mass"))
    with small_batches(spark):
        parts = partial.mapInArrow(_summaries(slices, least), "slice int, bits binary").collect()
    bits = np.zeros((1 << slices, 1 << FILTER - slices - 3), np.uint8)
    for row in parts:
        bits[row["slice"]] = np.frombuffer(row["bits"], np.uint8)
    counts = texts.mapInArrow(_exact_counts(spark.sparkContext.broadcast(bits.ravel()), most), "lang string, phrase string, f long")
    return counts.groupBy("lang", "phrase").agg(F.sum("f").alias("f")).filter((F.col("f") >= least) | (F.col("phrase") == ""))


def collocations(
    docs: DataFrame, least: int = 10, most_words: int = 3, inside_percent: int = 50, top: int = 2000,
    text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language by how much more often their words meet than chance has it.

    Texts are lower-cased (A-Z) and split into pieces at punctuation and line
    breaks; a phrase is 2 to ``most_words`` words of one piece.  Of ``n`` words in
    the language, a phrase that occurs ``a`` times, with parts that occur ``l`` and
    ``r`` times, scores ``1000000 * a * a / (l * r)``, rounded down; it is cut in
    two where that is lowest.  Phrases of fewer than ``least`` occurrences don't
    count, nor do those that lie within a longer one with ``inside_percent`` of
    their occurrences.  Equal scores are ranked by ``a``, then by phrase.

    Null texts count as empty, null languages as ``und``.  Repeated rows count as
    often as they occur.  An empty table gives no rows.  Other columns are not read.
    """
    phrases = frequent_phrases(docs, least, most_words, text_col, lang_col)
    with small_batches(docs.sparkSession):
        counts = finished(phrases)
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("f").alias("a"), words.alias("words")).filter(F.size("words") > 1)

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")
    cuts = phrases.select("lang", "phrase", "a", "words", cut).select(
        "lang", "phrase", "a", "k",
        F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")), " ").alias("right"),
    )
    for part, count in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("f").alias(count)), ["lang", part])
    score = F.expr("(cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    size = F.explode(F.sequence(F.lit(2), F.size("words") - 1)).alias("size")
    longer = phrases.filter(F.size("words") > 2).select("lang", "a", "words", size)
    longer = longer.select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(1), F.size("words") - F.col("size") + 1)).alias("at"))
    within = longer.groupBy("lang", F.array_join(F.slice("words", F.col("at"), F.col("size")), " ").alias("phrase")).agg(F.max("a").alias("longer"))
    kept = scored.join(within, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))

    order = [F.desc("cut.score"), F.desc("a"), "phrase"]
    for key in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(64))], ["lang"]):  # a language may hold most phrases
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*key).orderBy(*order))).filter(F.col("rank") <= top)
    total = counts.filter("phrase = ''").select("lang", F.col("f").alias("n"))
    return kept.join(total, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), "n", F.col("cut.score").alias("score")
    )
