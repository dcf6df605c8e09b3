"""Hashes of words and of word sequences, computed for many texts at once.

A word is a run of characters other than the six ASCII blanks. Sequence hashes
come from running sums of powers, so any stretch of words costs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
# Punctuation separates words too; letters beyond ASCII are several bytes from 128 on.
PUNCTUATED = np.array([not (chr(i).isalnum() or i >= 128) for i in range(256)])
BASE = 0x9E3779B97F4A7C15  # an odd number, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 1 << 64)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Sequences:
    """Hashes of stretches of one long sequence of 64-bit numbers."""

    def __init__(self, values: np.ndarray, up: np.ndarray | None = None, down: np.ndarray | None = None):
        n = len(values)
        self.down = powers(INVERSE, n + 1) if down is None else down
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(values * (powers(BASE, n) if up is None else up[:n]), out=self.sums[1:])

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mixed((self.sums[ends] - self.sums[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))

    def windows(self, size: int) -> np.ndarray:
        """The hash of every stretch of ``size`` numbers."""
        n = max(0, len(self.sums) - size)
        return mixed((self.sums[size:] - self.sums[:n]) * self.down[:n] + np.uint64(size))


class WordHasher:
    """Hashes the words of texts; with ``fold`` the letters A-Z count as a-z. ``blank`` marks separating bytes."""

    def __init__(self, fold: bool = False, blank: np.ndarray = BLANK):
        self.blank = blank
        codes = np.arange(256, dtype=np.uint64)
        if fold:
            codes[65:91] += np.uint64(32)
        self.values = mixed((codes + np.uint64(1)) * np.uint64(BASE))
        self.up, self.down = powers(BASE, 1), powers(INVERSE, 1)

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hash, place of the first byte) of all words in a row, and where each text's words begin.

        The last has one entry more than there are texts. Places count from the
        start of the texts joined by one blank.
        """
        data = np.frombuffer(b" ".join([*texts, b""]) or b" ", np.uint8)
        if len(self.down) <= len(data):
            self.up, self.down = powers(BASE, 2 * len(data)), powers(INVERSE, 2 * len(data))
        blank = self.blank[data]
        edges = np.flatnonzero(blank[1:] != blank[:-1]) + 1
        if not blank[0]:
            edges = np.concatenate([[0], edges])
        starts, ends = edges[::2], edges[1::2]
        hashes = Sequences(self.values[data], self.up, self.down).hashes(starts, ends)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts])
        return hashes, starts, np.searchsorted(starts, begins)


def slices(texts: list[bytes] | list[str], most: int = 200_000) -> Iterator[tuple[int, int]]:
    """Ranges of texts whose lengths add up to about ``most``, or one longer text."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if texts:
        yield start, len(texts)


def inside(begins: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which windows of ``size`` words lie within one text, for the windows of all words in a row."""
    lengths = np.diff(begins)
    number = np.arange(max(0, total - size + 1))
    return number + size <= np.repeat(begins[1:], lengths)[:len(number)]
