"""Vectorised word hashing over the UTF-8 bytes of an Arrow string column.

White space is one of the six ASCII bytes space, tab, line feed, vertical tab,
form feed and carriage return; a word is a run of other bytes.  All functions
work on whole texts, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
WHITE_SPACE = np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D])
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def utf8(column) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of an Arrow string array without nulls, and where each text starts.

    The second array has one entry more than there are texts.
    """
    wide = "large" in str(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[column.offset : column.offset + len(column) + 1].astype(np.int64)
    if not len(column) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def text_groups(offsets: np.ndarray, size: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of neighbouring texts of about ``size`` bytes together; a longer text stands alone."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield first, last
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Spreads every bit of 64-bit values over all bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


class _Tables(dict):
    """Tables that a process makes once.  Workers get it empty, together with the functions that use it."""

    def __reduce__(self):
        return _Tables, ()


TABLES = _Tables()


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """``n`` powers of an odd number modulo 2**64, and those of its inverse; the last size asked for is remembered."""
    if "powers" in TABLES and len(TABLES["powers"][0]) == n:
        return TABLES["powers"]
    inverse = np.uint64(pow(int(MULTIPLIER), -1, 1 << 64))
    powers = np.full(n, MULTIPLIER, np.uint64)
    inverses = np.full(n, inverse, np.uint64)
    powers[0] = inverses[0] = 1
    TABLES["powers"] = np.cumprod(powers, dtype=np.uint64), np.cumprod(inverses, dtype=np.uint64)
    return TABLES["powers"]


def _byte_codes(lower: bool) -> np.ndarray:
    """A fixed 64-bit code for each byte; with ``lower``, A-Z share those of a-z."""
    codes = mix(np.arange(1, 257, dtype=np.uint64) * MULTIPLIER)
    if lower:
        codes[65:91] = codes[97:123]
    return codes


class Words:
    """The words of some texts: their bounds, and hashes of them or of their first bytes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = True, between: np.ndarray = WHITE_SPACE):
        inside = ~between[data]
        first = np.zeros(len(data) + 1, bool)
        first[offsets] = True
        starts = inside.copy()
        starts[1:] &= ~inside[:-1] | first[1:-1]
        ends = inside.copy()
        ends[:-1] &= ~inside[1:] | first[1:-1]
        self.starts = np.flatnonzero(starts)
        self.ends = np.flatnonzero(ends) + 1
        #: The words of text i are those from ``firsts[i]`` to ``firsts[i + 1]``.
        self.firsts = np.searchsorted(self.starts, offsets)
        size = 1 << max(20, int(len(data)).bit_length())
        powers, self._inverses = _powers(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_byte_codes(lower)[data] * powers[: len(data)], out=self._sums[1:])

    def hashes(self, most: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``most`` bytes."""
        ends = self.ends if most is None else np.minimum(self.ends, self.starts + most)
        return mix((self._sums[ends] - self._sums[self.starts]) * self._inverses[self.starts])


def shingles(words: np.ndarray, firsts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words within a text, and the text each belongs to.

    A text of fewer words, but at least one, has its whole sequence as its only
    run.  Order within a text is kept.
    """
    counts = np.diff(firsts)
    runs = np.where(counts >= size, counts - size + 1, (counts > 0).astype(np.int64))
    text = np.repeat(np.arange(len(counts)), runs)
    at = np.arange(len(text)) - np.repeat(np.cumsum(runs) - runs, runs) + firsts[:-1][text]
    length = np.minimum(counts, size)[text]
    out = length.astype(np.uint64)
    for k in range(size):
        word = words[np.minimum(at + k, len(words) - 1)] if len(words) else words
        out = np.where(k < length, mix(out * MULTIPLIER + word), out)
    return out, text
