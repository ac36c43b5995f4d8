"""Byte-level BPE encoding that works out shared word prefixes once, and decoding.

A text is split into words; the distinct new words of a batch form a trie,
which is walked depth first.  The state of a node is the last token of the
encoding of its prefix: the one token that ends there and that BPE would leave
apart from the last token before it.  Words with a common beginning share those
states, and the tokens of a word are read backwards from its end.
"""

from __future__ import annotations

import gc
import hashlib
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from satstack.llm.textbytes import BLOCK_BYTES, text_groups, utf8

WORD = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"

#: White space as Unicode has it, which is not quite what ``\s`` stands for in ``re``.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

#: No word reaches over the borders of these chunks: a space and what follows it, or white space.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")

#: Chunks of this kind are single words.
LETTERS = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

#: Bytes of chunks and token pairs that one Python worker remembers before it starts afresh.
MOST_REMEMBERED = 96 << 20

#: What a remembered chunk or pair takes besides its letters, in bytes.
ENTRY_BYTES = 250


def _byte_letters() -> dict[str, int]:
    """The letters by which vocabulary files write bytes: printable ones stand for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Vocabulary:
    """Tokens, merges and added tokens of a byte-level BPE tokenizer file in JSON."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        self.tokens = {i: bytes(letters[c] for c in token) for token, i in ids.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int]] = {}
        self.made: dict[int, int] = dict.fromkeys(self.tokens, -1)
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            token = ids[left + right]
            self.merges[ids[left], ids[right]] = rank
            self.halves.setdefault(token, (ids[left], ids[right]))
            self.made[token] = max(self.made[token], -1) if self.made[token] >= 0 else rank
        self.added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        whole = {text: t for t, text in self.tokens.items() if len(text) == 1 or t in self.halves and self._whole(t)}
        self._link(whole)
        self.tokens |= {i: text.encode() for text, i in self.added.items()}
        self.size = [len(self.tokens[i]) for i in range(max(self.tokens) + 1)]
        self.known: dict[int, bool] = {}

    def _link(self, whole: dict[bytes, int]) -> None:
        """An automaton that tells after each byte the longest token that ends there, and from it the next shorter."""
        self.steps: dict[int, int] = {}
        self.shorter: dict[int, int] = {}
        nodes = {b"": 0}
        for text in sorted(whole, key=len):
            for end in range(1, len(text) + 1):
                if text[:end] not in nodes:
                    nodes[text[:end]] = len(nodes)
        self.longest = [whole.get(text, -1) for text in nodes]
        self.back = [0] * len(nodes)
        for text in sorted(nodes, key=len)[1:]:
            node, parent = nodes[text], nodes[text[:-1]]
            self.back[node] = self.step(self.back[parent], text[-1]) if parent else 0
            self.steps[parent << 8 | text[-1]] = node
            shorter = self.longest[self.back[node]]
            if self.longest[node] < 0:
                self.longest[node] = shorter
            else:
                self.shorter[self.longest[node]] = shorter

    def step(self, node: int, byte: int) -> int:
        """The automaton's next node; what it finds by going back is remembered."""
        key = node << 8 | byte
        if key not in self.steps:
            if not node:
                return 0
            self.steps[key] = self.step(self.back[node], byte)
        return self.steps[key]

    def _whole(self, token: int) -> bool:
        """Whether the token's own text is encoded as this one token."""
        return self.apart(*self.halves[token], self.made[token])

    def apart(self, left: int, right: int, before: int | None = None) -> bool:
        """Whether BPE leaves two neighbouring tokens apart, or merges nothing across them ``before`` a rank.

        The merges that made them are undone, the last first; a pair across the
        border that would have merged earlier joins them.
        """
        bound = len(self.merges) if before is None else before
        while True:
            if self.merges.get((left, right), bound) < bound:
                return False
            a, b = self.made[left], self.made[right]
            if a < 0 and b < 0:
                return True
            if a > b:
                bound, left = min(bound, a), self.halves[left][1]
            else:
                bound, right = min(bound, b + 1), self.halves[right][0]


def encode_words(words: Iterable[bytes], vocabulary: Vocabulary) -> Iterator[tuple[bytes, list[int]]]:
    """The tokens of distinct words, which sorted order visits as their trie's depth-first walk does."""
    steps, longest, shorter, size, known = (getattr(vocabulary, k) for k in ("steps", "longest", "shorter", "size", "known"))
    tokens, nodes, before = [0], [0], b""
    for word in sorted(words):
        shared = 0
        for a, b in zip(word, before):
            if a != b:
                break
            shared += 1
        del tokens[shared + 1 :], nodes[shared + 1 :]
        node = nodes[shared]
        for end in range(shared + 1, len(word) + 1):
            byte = word[end - 1]
            node = steps.get(node << 8 | byte) or vocabulary.step(node, byte)
            token = longest[node]
            while start := end - size[token]:
                pair = tokens[start] << 32 | token
                apart = known.get(pair)
                if apart is None:
                    apart = known[pair] = vocabulary.apart(tokens[start], token)
                if apart:
                    break
                token = shorter[token]
            tokens.append(token)
            nodes.append(node)
        before, end, out = word, len(word), []
        while end:
            out.append(tokens[end])
            end -= size[tokens[end]]
        yield word, out[::-1]


class _Codes(dict):
    """Numbers texts in the order in which they are first asked for."""

    def __missing__(self, text: str) -> int:
        self[text] = code = len(self)
        return code


class _Encoder:
    """Splits texts into chunks and keeps the tokens of the chunks seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.split = regex.compile(WORD).findall
        added = sorted(vocabulary.added, key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added)) or "(?!)")
        self.clear()

    def clear(self) -> None:
        self.vocabulary.known.clear()
        self.codes, self.decimals, self.counts, self.flat, self.letters = _Codes(), [], array("q"), array("i"), 0
        for text, token in self.vocabulary.added.items():
            self._learn([(self.codes[text], [token])])

    def _learn(self, chunks) -> None:
        for _, tokens in chunks:
            self.decimals.append(",".join(map(str, tokens)))
            self.letters += len(self.decimals[-1])
            self.counts.append(len(tokens))
            self.flat.extend(tokens)

    def chunks(self, text: str) -> list[str]:
        if not self.added.search(text):
            return CHUNK.findall(text)
        out, at = [], 0
        for found in self.added.finditer(text):
            out += CHUNK.findall(text[at : found.start()])
            out.append(found[0])
            at = found.end()
        return out + CHUNK.findall(text[at:])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """All tokens of the texts in a row, where each text's begin, and a digest of each text's ids."""
        if 2 * self.letters + ENTRY_BYTES * (len(self.codes) + len(self.vocabulary.known)) > MOST_REMEMBERED:
            self.clear()
        codes = [[*map(self.codes.__getitem__, self.chunks(text))] for text in texts]
        new = [[chunk] if LETTERS.fullmatch(chunk) else self.split(chunk) for chunk in islice(reversed(self.codes), len(self.codes) - len(self.counts))]
        tokens = dict(encode_words([w.encode() for w in set().union(*new)], self.vocabulary))
        self._learn((None, [t for w in words for t in tokens[w.encode()]]) for words in reversed(new))
        decimals = self.decimals
        digests = [hashlib.sha256(",".join([decimals[c] for c in row]).encode()).hexdigest() for row in codes]
        bounds = np.cumsum([0, *map(len, codes)])
        flat = np.fromiter(chain.from_iterable(codes), np.int64, bounds[-1])
        counts = np.frombuffer(self.counts, np.int64).copy()
        size = counts[flat]
        ends = np.append(0, np.cumsum(size))
        at = np.arange(ends[-1]) + np.repeat((np.cumsum(counts) - counts)[flat] - ends[:-1], size)
        return np.frombuffer(self.flat, np.int32)[at], ends[bounds], digests


class _Speller:
    """Texts that token ids stand for, from the bytes of all tokens in a row."""

    def __init__(self, tokens: dict[int, bytes]):
        self.size = np.zeros(max(tokens) + 1, np.int64)
        self.size[list(tokens)] = [len(x) for x in tokens.values()]
        self.first = np.cumsum(self.size) - self.size
        self.spelled = np.frombuffer(b"".join(tokens[i] for i in sorted(tokens)), np.uint8)

    def text(self, ids: np.ndarray) -> str:
        """Bytes that are no UTF-8 become U+FFFD."""
        parts = []
        for part in np.array_split(ids, len(ids) // 100_000 + 1):
            lengths = self.size[part]
            at = np.repeat(self.first[part] - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            parts.append(self.spelled[at].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


def _encode(vocabulary, back: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = vocabulary.value.encoder = getattr(vocabulary.value, "encoder", None) or _Encoder(vocabulary.value)
        speller = _Speller(vocabulary.value.tokens) if back else None
        collects = gc.isenabled()
        gc.disable()  # the remembered chunks are many small objects without cycles
        try:
            for batch in batches:
                for first, last in text_groups(utf8(batch.column(1))[1], 2 * BLOCK_BYTES):
                    ids, bounds, digests = encoder.encode(batch.column(1)[first:last].to_pylist())
                    columns = [batch.column(0)[first:last], pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids)), pa.array(digests, pa.string())]
                    if back:
                        decoded = (speller.text(ids[a:b]).encode() for a, b in zip(bounds, bounds[1:]))
                        columns.append(pa.array([hashlib.sha256(text).hexdigest() for text in decoded], pa.string()))
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "ids", "ids_sha256", "decoded_sha256"][: len(columns)])
        finally:
            if collects:
                gc.enable()

    return scan


def encode(docs: DataFrame, vocabulary_path: str, id_col: str = "doc_id", text_col: str = "text", back: bool = False) -> DataFrame:
    """Token ids (``ids``) of each whole text and the SHA-256 of their decimals joined by commas.

    With ``back``, the tokens are also decoded in the same pass, and the SHA-256
    of that text is added as ``decoded_sha256``.

    A null or empty text has no tokens.  Added tokens of the vocabulary are
    recognised in the text.  The vocabulary, of fixed size, is read on the
    driver and broadcast.  Other columns are not read.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(Vocabulary(vocabulary_path))
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    schema = "id long, ids array<int>, ids_sha256 string" + ", decoded_sha256 string" * back
    return texts.mapInArrow(_encode(vocabulary, back), schema).withColumnRenamed("id", id_col)


def decode(tokens: DataFrame, vocabulary_path: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """Adds the text that the token ids in ``ids_col`` stand for; bytes that are no UTF-8 become U+FFFD."""
    speller = _Speller(Vocabulary(vocabulary_path).tokens)

    @F.pandas_udf("string")
    def spell(ids):
        return pd.Series([None if row is None else speller.text(row) for row in ids], dtype=object)

    return tokens.withColumn(text_col, spell(ids_col))
