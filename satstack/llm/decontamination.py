"""Benchmark items found in training texts through a BM25 index of the items.

The items are the index and every passage of every text is a query.  As in WAND
with block maxima, an item's common words can't reach the threshold alone, so
only its other words start a search; a block of items is read only if the
largest weights in it could reach the threshold.  What is retrieved counts as a
leak when most word 5-grams of the item, and enough of both its question and
its answer, stand in the passage.

One other word takes too many n-grams from a short item.  Short items are
therefore also compared word by word, wherever an unchanged part of them stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satstack.llm.textbytes import WHITE_SPACE, Words, shingles, text_groups, utf8

WORDS, OVERLAP, PART_OVERLAP = 5, 0.75, 0.5
#: Items of up to so many words fall below ``OVERLAP`` when one word in the middle is another.
SHORT = int(WORDS / (1 - OVERLAP)) + WORDS - 2
#: Items of fewer words must stand in a text unchanged.
EDITED = 5
COMPARED = 1 << 15
#: Part of an item's own score that a passage must reach.
THRESHOLD = 0.5
K1, B = 1.2, 0.75
BLOCK_ITEMS = 32
#: Items in one index; a larger benchmark is searched in several indexes.
INDEX_ITEMS = 20_000

#: All ASCII bytes but letters and digits part words here.
BETWEEN = np.array([b < 128 and not chr(b).isalnum() for b in range(256)]) | WHITE_SPACE


class ItemIndex:
    """Postings of benchmark items, weighted so that an item scores 1 against itself."""

    def __init__(self, ids: np.ndarray, texts: pa.Array):
        data, offsets = utf8(texts)
        words = Words(data, offsets, between=BETWEEN)
        hashes, self.ids = words.hashes(), ids
        length = np.diff(words.firsts)
        self.longest = int(length.max(initial=1))
        item = np.repeat(np.arange(len(ids)), length)
        self.terms, term = np.unique(hashes, return_inverse=True)
        pairs, tf = np.unique(item * len(self.terms) + term, return_counts=True)
        item, term = np.divmod(pairs, max(1, len(self.terms)))
        df = np.bincount(term, minlength=len(self.terms))
        idf = np.log(1 + (len(ids) - df + 0.5) / (df + 0.5))
        weight = idf[term] * tf * (K1 + 1) / (tf + K1 * (1 - B + B * length[item] / max(1, length.mean())))
        weight /= np.bincount(item, weight, len(ids))[item]
        order = np.lexsort((-df[term], item))
        so_far = np.cumsum(weight[order])
        before = np.append(0, so_far)[np.searchsorted(item[order], item[order])]
        common = np.zeros(len(weight), bool)
        common[order] = so_far - before < THRESHOLD * 0.9
        #: The most that an item's common words add to its score.
        self.rest = np.bincount(item[common], weight[common], len(ids))
        item, term, weight = item[~common], term[~common], weight[~common]
        order = np.lexsort((item, term))
        self.item, self.weight, term = item[order], weight[order], term[order]
        self.starts = np.searchsorted(term, np.arange(len(self.terms) + 1))
        blocks, first = np.unique(term * (1 << 32) + self.item // BLOCK_ITEMS, return_index=True)
        self.block, self.block_first = blocks & 0xFFFFFFFF, np.append(first, len(self.item))
        self.block_weight = np.maximum.reduceat(self.weight, first) if len(first) else np.zeros(0)
        self.block_starts = np.searchsorted(blocks >> 32, np.arange(len(self.terms) + 1))
        self.block_rest = np.maximum.reduceat(self.rest, np.arange(0, len(ids), BLOCK_ITEMS)) if len(ids) else self.rest
        self.maybe = _hash_bits(self.terms[np.diff(self.starts) > 0])
        grams, of = shingles(hashes, words.firsts, WORDS)
        first = np.searchsorted(of, np.arange(len(ids) + 1))
        half = ((first[:-1] + first[1:] + 1) // 2)[of]
        # An item's question is part 2i and its answer part 2i + 1; a single n-gram is both.
        both = half == first[1:][of]
        part = np.append(2 * of + (np.arange(len(of)) >= half), 2 * of[both] + 1)
        self.grams, gram = np.unique(np.append(grams, grams[both]), return_inverse=True)
        gram, self.part = np.divmod(np.unique(gram * (2 * len(ids)) + part), max(1, 2 * len(ids)))
        self.gram_starts = np.searchsorted(gram, np.arange(len(self.grams) + 1))
        self.part_size = np.bincount(self.part, minlength=2 * len(ids))
        self.maybe_gram = _hash_bits(self.grams)
        self.words, self.firsts, self.length = hashes, words.firsts, length
        self.seeds = [seeds for size in range(1, WORDS + 1) if (seeds := self._seeds(size))]

    def _seeds(self, size: int) -> tuple | None:
        """Runs of ``size`` words, one from each half of a short item, or the whole of a very short one."""
        half = self.length // 2
        whole = np.flatnonzero((self.length == size) & (size < EDITED))
        halved = np.flatnonzero((self.length >= EDITED) & (self.length <= SHORT) & (np.minimum(half, WORDS) == size))
        item = np.concatenate([whole, halved, halved])
        if not len(item):
            return None
        at = np.concatenate([np.zeros(len(whole) + len(halved), np.int64), half[halved]])
        grams, of = shingles(self.words, self.firsts, size)
        known, gram = np.unique(grams[np.searchsorted(of, item) + at], return_inverse=True)
        order = np.argsort(gram, kind="stable")
        return size, known, _hash_bits(known), np.searchsorted(gram[order], np.arange(len(known) + 1)), item[order], at[order]

    def search(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Leaks in the words of some texts: text, item, share of its question and share of its answer.

        A leak in two passages of a text comes twice.
        """
        found = [self._search_long(words, firsts), *self._search_short(words, firsts)]
        return tuple(np.concatenate(column) for column in zip(*found, strict=True))

    def _search_short(self, words: np.ndarray, firsts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
        """Short items that stand in a text with one word changed, added or left out at most."""
        for size, known, maybe, starts, items, offsets in self.seeds:
            grams, text = shingles(words, firsts, size)
            at, gram = _find(grams, known, maybe)
            place, text = firsts[text[at]] + at - np.searchsorted(text, text[at]), text[at]
            for first in range(0, len(at), COMPARED):
                hit, entry = _spread(starts, gram[first : first + COMPARED])
                for some in range(0, len(hit), COMPARED):
                    of, seed = hit[some : some + COMPARED] + first, entry[some : some + COMPARED]
                    yield self._compared(words, firsts, text[of], place[of] - offsets[seed], items[seed])

    def _compared(self, words: np.ndarray, firsts: np.ndarray, text: np.ndarray, start: np.ndarray, item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Which items stand at the given places, by the words that are the same from their start and from their end."""
        n, k = self.length[item], np.arange(SHORT)
        inside = k < n[:, None]
        want = self.words[np.minimum(self.firsts[item][:, None] + k, len(self.words) - 1)]
        begin, end = {}, {}
        for shift in (-1, 0, 1):
            place = start[:, None] + shift + k
            same = inside & (place >= firsts[text][:, None]) & (place < firsts[text + 1][:, None])
            same &= words[np.clip(place, 0, len(words) - 1)] == want
            begin[shift] = np.logical_and.accumulate(same, axis=1).sum(1)
            end[shift] = np.logical_and.accumulate((same | ~inside)[:, ::-1], axis=1).sum(1) - (SHORT - n)
        half = (n + 1) // 2
        question, answer = np.zeros(len(n)), np.zeros(len(n))
        leak = np.zeros(len(n), bool)
        # A word more or less before the unchanged part moves the start, one after it the end.
        for a, b in ((0, 0), (0, -1), (0, 1), (-1, 0), (1, 0)):
            fits = np.where(n < EDITED, begin[a] == n, begin[a] + end[b] >= n - 1)
            in_question = np.minimum(half, begin[a] + np.maximum(end[b] - (n - half), 0)) / half
            in_answer = np.where(n > half, np.minimum(n - half, np.maximum(begin[a] - half, 0) + end[b]) / np.maximum(n - half, 1), 1)
            question, answer = np.maximum(question, fits * in_question), np.maximum(answer, fits * in_answer)
            leak |= fits
        return text[leak], item[leak], question[leak], answer[leak]

    def _search_long(self, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Items of which a passage holds enough n-grams."""
        size = self.longest
        at, term = _find(words, self.terms, self.maybe)
        # Passages are twice as long as the longest item and overlap by half, so each item lies in one.
        passage = np.concatenate([at // size, np.maximum(at // size - 1, 0)])
        hits = np.unique(passage * len(self.terms) + np.tile(term, 2))
        passage, term = np.divmod(hits, len(self.terms))
        hit, entry = _spread(self.block_starts, term)
        key, of = np.unique(passage[hit] << 32 | self.block[entry], return_inverse=True)
        bound = np.bincount(of, self.block_weight[entry], len(key)) + self.block_rest[key & 0xFFFFFFFF]
        open_entry = bound[of] >= THRESHOLD
        owner, posting = _spread(self.block_first, entry[open_entry])
        key, of = np.unique(passage[hit][open_entry][owner] << 32 | self.item[posting], return_inverse=True)
        score = np.bincount(of, self.weight[posting], len(key)) + self.rest[key & 0xFFFFFFFF]
        return self._verified(key[score >= THRESHOLD], words, firsts)

    def _verified(self, retrieved: np.ndarray, words: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Those of the retrieved (passage, item) that share enough n-grams, within one text."""
        grams, text = shingles(words, firsts, WORDS)
        at, gram = _find(grams, self.grams, self.maybe_gram)
        place = firsts[text[at]] + at - np.searchsorted(text, text[at])
        text = text[at]
        hit, entry = _spread(self.gram_starts, gram)
        place, text, item = place[hit], text[hit], self.part[entry] // 2
        passage = place // self.longest
        # The passage before holds the n-gram too, unless it runs over that passage's end.
        before = (passage > 0) & (place % self.longest + np.minimum(WORDS, np.diff(firsts)[text]) <= self.longest)
        passage = np.append(passage, passage[before] - 1)
        text, item, entry = (np.append(x, x[before]) for x in (text, item, entry))
        known = np.isin(passage << 32 | item, retrieved)
        passage, text, entry = passage[known], text[known], entry[known]
        rows = np.unique(np.stack([passage, text, self.part[entry] // 2, entry], axis=1), axis=0)
        pairs, of = np.unique(rows[:, :3], axis=0, return_inverse=True)
        part = self.part[rows[:, 3]] % 2
        item = pairs[:, 2]
        shared = [np.bincount(of[part == k], minlength=len(pairs)) for k in (0, 1)]
        whole = [self.part_size[2 * item + k] for k in (0, 1)]
        question, answer = (n / np.maximum(size, 1) for n, size in zip(shared, whole, strict=True))
        leak = (sum(shared) >= OVERLAP * sum(whole)) & (np.minimum(question, answer) >= PART_OVERLAP)
        return pairs[leak, 1], item[leak], question[leak], answer[leak]


def _hash_bits(hashes: np.ndarray) -> np.ndarray:
    """A table that tells for most hashes that they are not among the given ones."""
    bits = np.zeros(1 << 20, bool)
    bits[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)] = True
    return bits


def _find(hashes: np.ndarray, known: np.ndarray, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where hashes are known, and which of the sorted known ones they are."""
    at = np.flatnonzero(bits[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)])
    which = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
    fits = known[which] == hashes[at]
    return at[fits], which[fits]


def _spread(starts: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All entries of some rows of a compressed table, and for each entry which of the rows it is from."""
    size = starts[rows + 1] - starts[rows]
    owner = np.repeat(np.arange(len(rows)), size)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(size) - size, size) + starts[rows][owner]


def _search(index):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in batches:
            data, offsets = utf8(batch.column(1))
            ids = batch.column(0)
            for first, last in text_groups(offsets):
                words = Words(data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first], between=BETWEEN)
                text, item, question, answer = items.search(words.hashes(), words.firsts)
                if len(text):
                    yield pa.RecordBatch.from_arrays(
                        [ids.take(pa.array(text + first)), pa.array(items.ids[item]), pa.array(question), pa.array(answer)],
                        names=["id", "item_id", "question_overlap", "answer_overlap"],
                    )

    return scan


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each benchmark item that a document contains, with the shares of its question and answer found.

    The first half of an item's text counts as its question and the second as
    its answer.  Case and ASCII punctuation don't matter.  Null and empty texts
    contain nothing and blank items are in nothing; equal items are each
    reported.  Items of up to ``SHORT`` words are also found with one word
    changed, added or left out; those of fewer than ``EDITED`` words, even a
    single one, are found wherever they stand unchanged.  The benchmark is indexed on the driver, at most ``INDEX_ITEMS``
    items at a time, and each index is broadcast; document frequencies are those
    of one index.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.lower(F.coalesce(text_col, F.lit(""))).alias("text"))
    items = benchmark.filter(F.col("text").rlike(r"[\p{L}\p{N}]")).select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text"))
    parts = -(-items.count() // INDEX_ITEMS)
    schema = "id long, item_id long, question_overlap double, answer_overlap double"
    found = docs.sparkSession.createDataFrame([], schema)
    for part in range(parts):
        some = items.filter(F.pmod(F.xxhash64("text", "item_id"), F.lit(parts)) == part).toArrow().sort_by("item_id")
        if some.num_rows:
            index = ItemIndex(some.column("item_id").to_numpy(), some.column("text").combine_chunks())
            found = found.unionByName(texts.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(index)), schema))
    best = found.groupBy("id", "item_id").agg(F.max("question_overlap").alias("question_overlap"), F.max("answer_overlap").alias("answer_overlap"))
    return best.withColumnRenamed("id", id_col)
