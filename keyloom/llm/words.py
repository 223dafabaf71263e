"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of characters other than space and U+0009 to U+000D.  Texts
stay in the bytes that Arrow holds them in; no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Texts are taken together up to this many bytes; a longer text stands alone.
BYTES_AT_ONCE = 1 << 20
BREAKS = np.zeros(256, bool)
BREAKS[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
BASE = np.uint64(0x9E3779B97F4A7C15)
BACK = np.uint64(pow(int(BASE), -1, 1 << 64))
LETTERS = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = []


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit integers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE to the powers 0 to n - 1, and their inverses, modulo 2**64."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, BYTES_AT_ONCE + 1)
        _powers[:] = [np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, b, np.uint64)])) for b in (BASE, BACK)]
    return _powers[0][:n], _powers[1][:n]


@dataclass
class Words:
    """The words of some texts: text and hash of each, and the bytes they were found in."""

    n_texts: int
    text: np.ndarray      # number of the text, for each word, rising
    hash: np.ndarray      # uint64
    start: np.ndarray     # first byte of each word in data
    end: np.ndarray
    data: np.ndarray      # bytes of all texts
    offsets: np.ndarray   # bounds of the texts in data

    def counts(self) -> np.ndarray:
        return np.bincount(self.text, minlength=self.n_texts)

    def runs(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and hash of every n-word run inside one text."""
        most = len(self.text) - n + 1
        if most <= 0:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        at = np.flatnonzero(self.text[:most] == self.text[n - 1:])
        h = np.full(len(at), n, np.uint64)
        for i in range(n):
            h = mix(h * BASE + self.hash[at + i])
        return at, h


def find_words(texts: pa.Array, lower: bool = False) -> Words:
    """Words of an array of strings; null texts have none.  ``lower`` folds A-Z first."""
    texts = texts.cast(pa.large_string()).fill_null("")
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = texts.buffers()[2]
    data = np.frombuffer(raw, np.uint8)[bounds[0]:bounds[-1]] if raw else np.zeros(0, np.uint8)
    offsets = bounds - bounds[0]
    if lower:
        data = LOWER[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~BREAKS[data]
    first = inside[1:] & ~inside[:-1]
    # A text's first byte also begins a word, and ends the one before it.
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    touching = edges[inside[edges + 1] & inside[edges]]
    first[touching] = True
    start = np.flatnonzero(first[:-1])
    last = ~inside[1:] & inside[:-1]
    last[touching] = True
    end = np.flatnonzero(last)
    up, back = powers(len(data) + 1)
    total = np.concatenate([[np.uint64(0)], np.cumsum(LETTERS[data] * up[:-1])])
    h = mix((total[end] - total[start]) * back[start] + (end - start).astype(np.uint64))
    text = np.searchsorted(offsets, start, "right") - 1
    return Words(len(texts), text, h, start, end, data, offsets)


def portions(texts: pa.Array, size: int | None = None) -> Iterator[tuple[int, pa.Array]]:
    """Slices of an array of strings that hold about ``size`` bytes each (BYTES_AT_ONCE if not given), with their first row."""
    import pyarrow.compute as pc

    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    at = 0
    while at < len(texts):
        before = sizes[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(sizes, before + (size or BYTES_AT_ONCE), "right")))
        yield at, texts.slice(at, to - at)
        at = to
