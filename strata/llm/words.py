"""Words, word windows and their 64-bit fingerprints for whole Arrow batches of texts.

A word is a longest run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. These are single bytes in UTF-8, so texts are split without decoding them. All
steps work on one byte array for many texts at once; nothing here loops over words in Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Texts are hashed in slices of about this many bytes, which bounds the memory of a task. A
#: longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_INVERSE = pow(_BASE, -1, 1 << 64)
_STEP = np.uint64(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over the 64 bits of the result (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and where each begins (one more entry than texts).
    A null counts as an empty text."""
    if texts.null_count:
        texts = pc.fill_null(texts, "")
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8), offsets


def slices(offsets: np.ndarray, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of texts that hold about ``size`` bytes each."""
    first, n = 0, len(offsets) - 1
    while first < n:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1)
        yield first, min(last, n)
        first = min(last, n)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the hash base and of its inverse, kept and grown as longer slices come."""

    def __init__(self):
        self.up = self.down = np.zeros(0, np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            self.up, self.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return self.up, self.down


_POWERS = _Powers()


@dataclass
class Words:
    """The words of several texts: byte range and fingerprint of each, and for text ``t`` the
    range ``first[t]:first[t + 1]`` of its words."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def windows(self, size: int) -> np.ndarray:
        """Fingerprints of the ``size`` words from each word on. Entries whose window would
        leave its text are meaningless; ``window_starts`` names the others."""
        n = len(self.hash) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64)
        out = self.hash[:n].copy()
        for k in range(1, size):
            out *= _STEP
            out += self.hash[k : k + n]
        return mix(out)

    def window_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Words at which a whole window of its text starts, and the text of each."""
        text = np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))
        at = np.flatnonzero(np.arange(len(text)) + size <= self.first[1:][text])
        return at, text[at]


def words(data: np.ndarray, offsets: np.ndarray, fold_case: bool = False) -> Words:
    """Splits texts into words. ``fold_case`` reads the letters A to Z as a to z. Byte ranges
    count from ``offsets[0]``."""
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    if fold_case:
        data = data + ((data - np.uint8(65)) < 26).astype(np.uint8) * np.uint8(32)
    inside = ~((data == 32) | ((data - np.uint8(9)) < 5))
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = np.diff(offsets) > 0
    for flags, edge in ((begins, offsets[:-1][full]), (ends, offsets[1:][full] - 1)):
        flags[edge] = inside[edge]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    up, down = _POWERS.upto(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[: len(data)], out=total[1:])
    hashed = mix((total[end] - total[start]) * down[start])
    return Words(start, end, hashed, np.searchsorted(start, offsets))
