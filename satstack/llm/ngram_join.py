"""Documents whose sets of word n-grams are similar, found as a sparse matrix product.

The product of the document by n-gram matrix with its transpose counts the
n-grams that two documents share.  Only entries that can matter are formed:

* documents with equal sets are one row of the matrix;
* with the n-grams of every set ordered from rare to frequent, two sets that
  are similar enough share one of their first few, so only those columns are
  multiplied;
* the overlap counted there must make up for the columns left out, which can
  add no more than their number; pairs below that bound, which follows from the
  two sizes, are dropped.

A column is first multiplied with one of its documents.  Documents that this
links are one component, and only pairs that could still join two components
are looked for afterwards:

* columns of few documents are multiplied in full;
* a column of many documents mostly holds near copies of one text, half of
  which may not be similar enough to each other.  They are compared by what
  sets them apart from the most central of them, which is little and rarely the
  same, so that a large group doesn't become all its pairs.

Every pair is judged on whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from satstack.llm.components import components
from satstack.llm.steps import finished
from satstack.llm.textbytes import MULTIPLIER, Words, mix, shingles, text_groups, utf8

WORDS, PERCENT = 5, 75
SKETCH, SKETCH_PARTS = 1 << 20, 64
FEW = 16


def _sets(column, words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For neighbouring texts: first and last text, distinct n-grams, and the text of each."""
    data, offsets = utf8(column)
    for first, last in text_groups(offsets):
        found = Words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
        grams, text = shingles(found.hashes(), found.firsts, words)
        order = np.lexsort((grams, text))
        grams, text = grams[order], text[order]
        new = np.ones(len(grams), bool)
        new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
        yield first, last, grams[new], text[new]


def _count_grams(words: int):
    """Arrow function from (id, text) to counts of n-grams by hash, in parts of a table of fixed size."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(SKETCH, np.int64)
        for batch in batches:
            for _, _, grams, _ in _sets(batch.column(1), words):
                seen += np.bincount((grams & np.uint64(SKETCH - 1)).astype(np.int64), minlength=SKETCH)
        parts = [x.astype(np.uint32).tobytes() for x in np.minimum(seen, 2**32 - 1).reshape(SKETCH_PARTS, -1)]
        yield pa.RecordBatch.from_pydict({"part": pa.array(range(SKETCH_PARTS), pa.int32()), "counts": pa.array(parts, pa.binary())})

    return count


def _add_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            total[part] = total.get(part, 0) + np.frombuffer(counts, np.uint32).astype(np.float64)
    levels = [np.minimum(8 * np.log2(1 + x), 255).astype(np.uint8).tobytes() for x in total.values()]
    yield pa.RecordBatch.from_pydict({"part": pa.array(list(total), pa.int32()), "levels": pa.array(levels, pa.binary())})


def gram_levels(texts: DataFrame, words: int) -> np.ndarray:
    """About how often n-grams occur in the whole corpus, as eighths of powers of two by hash; a table of fixed size."""
    parts = texts.mapInArrow(_count_grams(words), "part int, counts binary").repartition(SKETCH_PARTS, "part")
    rows = parts.mapInArrow(_add_counts, "part int, levels binary").collect()
    levels = np.zeros((SKETCH_PARTS, SKETCH // SKETCH_PARTS), np.uint8)
    for row in rows:
        levels[row["part"]] = np.frombuffer(row["levels"], np.uint8)
    return levels.ravel()


def _first_grams(words: int, percent: int, levels):
    """Arrow function from (id, text) to the size and key of each set, and the n-grams that a similar set must share."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, grams, text in _sets(batch.column(1), words):
                size = np.bincount(text, minlength=last - first)
                starts = np.cumsum(size) - size
                spread = np.append(np.cumsum(mix(grams + MULTIPLIER), dtype=np.uint64), np.uint64(0))
                key = mix(spread[starts + size - 1] - np.where(starts > 0, spread[starts - 1], np.uint64(0)) + size.astype(np.uint64))
                level = levels.value[(grams & np.uint64(SKETCH - 1)).astype(np.int64)]
                order = np.lexsort((grams, level, text))
                most = size - -(-size * percent // 100) + 1
                place = np.arange(len(grams)) - np.repeat(starts, size)
                taken = grams[order][place < np.repeat(most, size)]
                ends = np.append(0, np.cumsum(np.where(size > 0, most, 0)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(size), pa.array(key.view(np.int64)), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(taken.view(np.int64)))],
                    names=["id", "size", "key", "grams"],
                )

    return scan


def _whole_sets(words: int):
    """Arrow function from (key, text) to all n-grams of each set."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, grams, text in _sets(batch.column(1), words):
                ends = np.append(0, np.cumsum(np.bincount(text, minlength=last - first)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams.view(np.int64)))], names=["key", "set"]
                )

    return scan


def _overlaps(entries: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of rows whose first n-grams overlap enough, from one entry (a, b, size_a, size_b) for each column.

    All but the first n-grams of a set are fewer than ``percent`` of it.  Of two
    sets, the one whose first n-grams end earlier in the common order has all
    that it shares with the other up to there among the other's first as well.
    """
    x, y = F.col("size_a"), F.col("size_b")
    up = lambda part, whole: F.floor((part + whole - 1) / whole)
    shared = up((x + y) * percent, F.lit(100 + percent))
    least = shared - up(F.greatest(x, y) * percent, F.lit(100)) + 1
    fits = F.least(x, y) * 100 >= F.greatest(x, y) * percent
    counted = entries.filter(fits).groupBy("a", "b", "size_a", "size_b").agg(F.count(F.lit(1)).alias("n"))
    return counted.filter(F.col("n") >= least).select("a", "b")


def _sets_of(keys: DataFrame, texts: DataFrame, rows: DataFrame, words: int) -> DataFrame:
    """All n-grams (``set``) of the rows that ``keys`` names."""
    needed = rows.join(keys.distinct(), "key").select("id", "key")
    return finished(texts.join(needed, "id").select("key", "text").mapInArrow(_whole_sets(words), "key long, set array<long>"))


def _linked(pairs: DataFrame, texts: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Those pairs (a, b) whose whole sets are similar enough."""
    sets = _sets_of(pairs.select(F.explode(F.array("a", "b")).alias("key")), texts, rows, words)
    both = pairs.join(sets.select(F.col("key").alias("b"), F.col("set").alias("theirs")), "b").join(
        sets.select(F.col("key").alias("a"), "set"), "a"
    )
    shared = F.size(F.array_intersect("set", "theirs"))
    return both.filter(shared * 100 >= (F.size("set") + F.size("theirs") - shared) * percent).select("a", "b")


def _merged(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with the new name of each ``component`` that is a node of ``found``."""
    names = found.select(F.col("node").alias("component"), F.col("component").alias("merged"))
    return rows.join(names, "component", "left").withColumn("component", F.coalesce("merged", "component")).drop("merged")


def _differences(many: DataFrame, texts: DataFrame, rows: DataFrame, words: int, percent: int) -> DataFrame:
    """Each row of the columns ``many`` with the n-grams that only it or only the column's central row has (``diff``).

    The central row is the one whose n-grams are the most common there, for its
    size.  ``near`` tells whether a row is similar enough to it.
    """
    weight = many.groupBy("key").agg((F.sum("n") / F.first("size")).alias("weight"))
    one = F.struct(*(F.col(c).alias(f"centre{end}") for c, end in (("key", ""), ("size", "_size"), ("component", "_component"))))
    centre = F.max_by(one, F.struct("weight", "key"))
    centres = many.join(weight, "key").groupBy("gram").agg(centre.alias("one")).select("gram", "one.*")
    members = finished(many.join(centres, "gram").filter("key <> centre").drop("gram", "n").distinct())
    sets = _sets_of(members.select(F.explode(F.array("key", "centre")).alias("key")), texts, rows, words)
    both = members.join(sets, "key").join(sets.select(F.col("key").alias("centre"), F.col("set").alias("theirs")), "centre")
    apart = both.withColumn("diff", F.concat(F.array_except("set", "theirs"), F.array_except("theirs", "set"))).drop("set", "theirs")
    near = F.size("diff") * (100 + percent) <= (F.col("size") + F.col("centre_size")) * (100 - percent)
    return finished(apart.withColumn("near", near))


def _apart_alike(apart: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of rows that differ from the same central row in enough of the same n-grams to be similar.

    Two sets differ in what sets either apart from a third, less twice what both
    of these differences hold.  Rows near the central one are linked through it,
    so ``b`` is one that isn't.  With that, a similar ``a`` shares more of its
    difference than its ``spare`` most frequent n-grams.  As many are left out
    of either side: both are in one order, so no more than these are missed.
    """
    whole, rest = 100 + percent, 100 - percent
    apart = apart.withColumn("n_diff", F.size("diff"))
    spare = F.floor((F.col("n_diff") * whole + (F.col("centre_size") - F.col("size")) * rest) / (2 * whole))
    entries = apart.withColumn("spare", F.greatest(spare, F.lit(0))).withColumn("gram", F.explode("diff")).drop("diff", "centre_size", "centre_component")
    common = entries.groupBy("centre", "gram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    place = F.row_number().over(Window.partitionBy("centre", "key").orderBy(F.desc("n"), "gram"))
    entries = finished(entries.join(common, ["centre", "gram"]).withColumn("place", place))
    one, other = (
        side.select("centre", "gram", *(F.col(c).alias(f"{c}_{end}") for c in ("key", "size", "component", "n_diff", "near", "spare", "place")))
        for side, end in ((entries.filter("place > spare"), "a"), (entries.filter("not near"), "b"))
    )
    x, y = F.col("size_a"), F.col("size_b")
    possible = (F.col("component_a") != F.col("component_b")) & (F.col("near_a") | (F.col("key_a") < F.col("key_b"))) & (F.col("place_b") > F.col("spare_a"))
    fits = F.least(x, y) * 100 >= F.greatest(x, y) * percent
    least = (F.col("n_diff_a") + F.col("n_diff_b")) * whole - (x + y) * rest
    counted = (
        one.join(other, ["centre", "gram"]).filter(possible & fits)
        .groupBy("centre", "key_a", "key_b", "spare_a", least.alias("least")).agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.filter((F.col("n") + F.col("spare_a")) * 2 * whole >= F.col("least")).select(F.col("key_a").alias("a"), F.col("key_b").alias("b"))


def similar_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``n_shingles`` (size of its set) and ``component_id``.

    Two documents are linked when the sets of their lower-case word n-grams
    have at least ``percent`` of their union in common; a component is what
    links reach, named by its smallest id.  A text of fewer words is one n-gram
    as a whole; null, empty and blank texts have none and link with nothing.
    Ids must be integers and unique.  Other columns are not read.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    levels = docs.sparkSession.sparkContext.broadcast(gram_levels(texts, words))
    found = finished(texts.mapInArrow(_first_grams(words, percent, levels), "id long, size long, key long, grams array<long>"))
    full = found.filter("size > 0")
    rows = finished(full.groupBy("key").agg(F.min("id").alias("id")))
    entries = full.join(rows.select("id"), "id").select("key", "size", F.explode("grams").alias("gram"))
    columns = entries.groupBy("gram").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("key", "size")).alias("one")).filter("n > 1")
    matrix = finished(entries.join(columns.select("gram", F.col("one.key").alias("a"), F.col("one.size").alias("size_a")), "gram"))

    stars = matrix.filter("key <> a").select("a", F.col("key").alias("b"), "size_a", F.col("size").alias("size_b"))
    first = finished(_overlaps(stars, percent))
    links = finished(_linked(first, texts, rows, words, percent))
    group = components(links).withColumnRenamed("node", "key")
    grouped = matrix.join(group, "key", "left").select("gram", "key", "size", F.coalesce("component", "key").alias("component"))
    mixed = grouped.groupBy("gram").agg(F.min("component").alias("x"), F.max("component").alias("y"), F.count(F.lit(1)).alias("n"))
    left = finished(grouped.join(mixed.filter("x <> y").select("gram", "n"), "gram"))
    few = left.filter(F.col("n") <= FEW)
    one, other = (few.select("gram", F.col("key").alias(k), F.col("size").alias(f"size_{k}"), F.col("component").alias(f"component_{k}")) for k in "ab")
    rest = _overlaps(one.join(other, "gram").filter("a < b and component_a <> component_b"), percent)
    apart = _differences(left.filter(F.col("n") > FEW), texts, rows, words, percent)
    near = apart.filter("near").select(F.col("centre_component").alias("a"), F.col("component").alias("b")).distinct()
    apart = _merged(apart, components(near))
    rest = finished(rest.unionByName(_apart_alike(apart, percent)).distinct().join(first, ["a", "b"], "left_anti"))
    joined = finished(_linked(rest, texts, rows, words, percent))
    for end in "ab":  # only links between components are left
        known = group.select(F.col("key").alias(end), F.col("component").alias("to"))
        joined = joined.join(known, end, "left").withColumn(end, F.coalesce("to", end)).drop("to")
    smallest = rows.join(group, "key", "left").select("key", "id", F.coalesce("component", "key").alias("component"))
    smallest = _merged(smallest, components(joined.unionByName(near).distinct()))
    named = smallest.join(smallest.groupBy("component").agg(F.min("id").alias("component_id")).hint("merge"), "component").select("key", "component_id")
    return found.join(named, (found["key"] == named["key"]) & (found["size"] > 0), "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
