"""Removal of long passages that occur more than once anywhere in a corpus.

Which substrings of a fixed length repeat is found by refining buckets, as a
suffix array is built from bucket pointers:

1. Every start position first falls into the bucket of one q-gram near it, the
   smallest of those that its substring holds.  Neighbours thus share a bucket,
   and a repeated substring meets its twin whatever surrounds the two.
2. Runs of neighbouring positions of a bucket are told apart by the identifiers
   of later offsets.  An identifier of 2k bytes is made of the one of k bytes
   at the position and the one k bytes later, and is used again for the next
   length.  Runs that are equal repeat as a whole.
3. Buckets that still hold different runs are split into shorter runs, with one
   run for each kind, and refined again, down to single positions.

A bucket with one kind of run is finished.  No suffix is moved whole and no
bucket is gathered: Spark counts the runs and joins the counts back.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satstack.llm.steps import finished
from satstack.llm.textbytes import BLOCK_BYTES, MULTIPLIER, _byte_codes, mix, text_groups, utf8

LENGTH = 400
GRAM = 128

#: Start positions in a run after each further split of the open buckets.
STEPS = (16, 1)

RUNS = "bucket long, run long, id long, lo long, n int, anchor int"


def _pair(ids: np.ndarray, later: int) -> np.ndarray:
    """Identifiers of longer strings: those at each position with those ``later`` bytes on."""
    out = ids[:-later] * MULTIPLIER
    out += ids[later:]
    out ^= out >> np.uint64(32)
    return out


def _identifiers(data: np.ndarray, length: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
    """Identifiers of the ``gram`` bytes and of the ``length`` bytes, no fewer, from each position."""
    ids, size, grams = _byte_codes(False)[data], 1, None
    while True:
        if size <= gram < 2 * size:
            grams = _pair(ids, gram - size) if gram > size else ids
        if 2 * size > length:
            break
        ids = _pair(ids, size)
        size *= 2
    return grams, _pair(ids, length - size) if length > size else ids


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[: len(values) - (width - size)], values[width - size :]) if width > size else values


def find_runs(data: np.ndarray, offsets: np.ndarray, length: int, gram: int):
    """Runs of start positions that share their smallest gram.

    Gives for each run its text, first position and count, the distance to the
    gram, the gram and the run's identifier.
    """
    if len(data) < length:
        return None
    grams, ids = _identifiers(data, length, gram)
    index = np.uint64((1 << max(1, int(len(data)).bit_length())) - 1)
    order = (grams & ~index) | np.arange(len(grams), dtype=np.uint64)
    smallest = (_sliding_min(order, length - gram + 1) & index).astype(np.int64)
    cut = np.ones(len(ids) + 1, bool)
    cut[1:-1] = smallest[1:] != smallest[:-1]
    cut[offsets[offsets < len(ids)]] = True
    cuts = np.flatnonzero(cut)
    text = np.searchsorted(offsets, cuts[:-1], side="right") - 1
    lo, hi = cuts[:-1], np.minimum(cuts[1:], offsets[text + 1] - length + 1)
    text, lo, hi = (x[hi > lo] for x in (text, lo, hi))
    run = mix(ids[lo] * MULTIPLIER + mix(ids[hi - 1] + (hi - lo).astype(np.uint64)))
    return text, lo - offsets[text], hi - lo, smallest[lo] - lo, grams[smallest[lo]], run


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, np.ndarray, int, int]]:
    """Blocks of whole texts, and overlapping blocks of longer ones: bytes, offsets, first text, start in it."""
    for first, last in text_groups(offsets):
        lo, hi = int(offsets[first]), int(offsets[last])
        for start in range(lo, max(hi - length + 1, lo + 1), 4 * BLOCK_BYTES) if last == first + 1 else [lo]:
            end = min(hi, start + 4 * BLOCK_BYTES + length - 1) if last == first + 1 else hi
            bounds = np.array([0, end - start]) if last == first + 1 else offsets[first : last + 1] - lo
            yield data[start:end], bounds, first, start - lo


def _batch(bucket, run, ids, lo, n, anchor, **more) -> pa.RecordBatch:
    columns = {
        "bucket": bucket.view(np.int64), "run": run.view(np.int64), "id": ids, "lo": lo,
        "n": n.astype(np.int32), "anchor": anchor.astype(np.int32), **more,
    }
    return pa.RecordBatch.from_pydict({k: pa.array(v) for k, v in columns.items()})


def runs_of(length: int, gram: int):
    """Arrow function from (id, text) to the runs of each text."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for data, offsets, first, skipped in _pieces(*utf8(batch.column(1)), length):
                if (found := find_runs(data, offsets, length, gram)) is not None:
                    text, lo, n, anchor, grams, run = found
                    yield _batch(grams, run, ids[text + first], lo + skipped, n, anchor)

    return scan


def split_runs(length: int, step: int):
    """Arrow function from (id, text, its open runs) to runs of at most ``step`` positions.

    The cuts lie at fixed distances from the gram, so equal texts are cut alike.
    The new bucket is that of the bytes which all substrings of a run share.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            for i, (doc, runs) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2), strict=True)):
                fields = [runs.values.field(k).to_numpy(zero_copy_only=False) for k in range(5)]
                for part in range(0, len(runs.values), 1024):
                    lo, n, anchor, bucket, lone = (x[part : part + 1024] for x in fields)
                    size = n.astype(np.int64) + length - 1
                    base = np.cumsum(size) - size
                    at = np.arange(size.sum()) - np.repeat(base - lo - offsets[i], size)
                    shared, ids = _identifiers(data[at], length, length - step + 1)
                    last = (anchor - n + 1) // step
                    count = anchor // step - last + 1
                    of = np.repeat(np.arange(len(n)), count)
                    block = anchor[of] // step - (np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count))
                    end = anchor[of] - block * step
                    start, stop = np.maximum(end - step + 1, 0), np.minimum(end + 1, n[of])
                    first = base[of] + start
                    run = mix(ids[first] * MULTIPLIER + mix(ids[base[of] + stop - 1] + (stop - start).astype(np.uint64)))
                    inner = mix(bucket.view(np.uint64)[of] * MULTIPLIER + shared[base[of] + end])
                    yield _batch(inner, run, np.full(len(of), doc), lo[of] + start, stop - start, anchor[of] - start, lone=lone[of])

    return scan


def merge_spans(lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The union of half-open spans as sorted, separate ones; touching spans become one."""
    order = np.argsort(lo, kind="stable")
    lo, hi = lo[order], np.maximum.accumulate(hi[order])
    new = np.ones(len(lo), bool)
    new[1:] = lo[1:] > hi[:-1]
    return lo[new], hi[np.append(np.flatnonzero(new)[1:] - 1, len(hi) - 1)]


def _cut(length: int):
    """Arrow function from (id, text, runs of repeated starts) to the text that is left and its figures."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            rows = []
            for i, runs in enumerate(batch.column(2)):
                text = data[offsets[i] : offsets[i + 1]]
                removed = spans = 0
                if runs.is_valid and len(runs.values):
                    lo, n = (runs.values.field(k).to_numpy(zero_copy_only=False) for k in range(2))
                    lo, hi = merge_spans(lo, lo + n + length - 1)
                    removed, spans = int((hi - lo).sum()), len(lo)
                    digest = hashlib.sha256()
                    for a, b in zip(np.append(0, hi), np.append(lo, len(text)), strict=True):
                        digest.update(text[a:b])
                else:
                    digest = hashlib.sha256(text)
                rows.append((len(text), removed, spans, digest.hexdigest()))
            n_bytes, removed, spans, digests = zip(*rows, strict=True) if rows else ([], [], [], [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(digests, pa.string())],
                names=["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return scan


def repeated_starts(texts: DataFrame, length: int = LENGTH, gram: int = GRAM) -> DataFrame:
    """Runs (``id``, ``lo``, ``n``) of byte positions whose next ``length`` bytes also start elsewhere.

    ``texts`` has the columns ``id`` and ``text``, without null texts.  A run
    that is not ``lone`` stands for equal ones that are known to repeat.
    """
    runs = finished(texts.mapInArrow(runs_of(length, gram), RUNS)).withColumn("lone", F.lit(True))
    found = None
    for step in (*STEPS, None):
        kinds = runs.groupBy("bucket", "run").agg(
            F.count(F.lit(1)).alias("copies"), F.min(F.struct("id", "lo", "n", "anchor", "lone")).alias("one")
        )
        twice = finished(kinds.filter("copies > 1").select("bucket", "run"))  # so that Spark can split the join where one run has very many copies
        repeated = runs.filter("lone").join(twice.hint("merge"), ["bucket", "run"], "left_semi").select("id", "lo", "n")
        found = found.unionByName(repeated) if found else repeated
        if step:
            mixed = kinds.groupBy("bucket").agg(F.count(F.lit(1)).alias("kinds")).filter("kinds > 1").select("bucket")
            lone = (F.col("copies") == 1) & F.col("one.lone")
            open_runs = (
                kinds.join(mixed, "bucket", "left_semi")
                .groupBy(F.col("one.id").alias("id"))
                .agg(F.collect_list(F.struct("one.lo", "one.n", "one.anchor", "bucket", lone.alias("lone"))).alias("runs"))
            )
            pieces = texts.join(open_runs, "id").select("id", "text", "runs")
            runs = finished(pieces.mapInArrow(split_runs(length, step), f"{RUNS}, lone boolean"))
    return found


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Figures of what is left of each text without any ``length``-byte string that starts twice in the corpus.

    Texts are judged as UTF-8 bytes and matches lie within one text; the same
    text counts too.  One row per document: the id, ``n_bytes``, ``n_removed``,
    ``n_spans`` (separate removed spans) and ``kept_sha256`` of the remaining
    bytes.  A null text counts as empty; texts shorter than ``length`` stay as
    they are; of equal texts every copy is removed.  Ids must be integers and
    unique.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    starts = repeated_starts(texts, length)
    per_doc = starts.groupBy("id").agg(F.collect_list(F.struct("lo", "n")).alias("runs"))
    return (
        texts.join(per_doc, "id", "left")
        .select("id", "text", "runs")
        .mapInArrow(_cut(length), "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
        .withColumnRenamed("id", id_col)
    )
