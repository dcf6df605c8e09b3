"""A wavelet matrix over token ids, held in one compressed file.

The ids are renumbered densely and written bit by bit, highest bit first; after
each plane the ids are reordered stably, zeros before ones. Planes are cut into
blocks that are compressed one by one, with the number of ones before each block
beside them. So a reader can fetch a token, count a token in a prefix, or list a
token's places after unpacking a few blocks, and decode everything plane by plane.
"""

from __future__ import annotations

import json
from functools import cached_property, lru_cache

import numpy as np
import zstandard

MAGIC = b"WAVELET1"
BLOCK_BITS = 1 << 18


def build(ids: np.ndarray, doc_ids: list[int | None], lengths: np.ndarray) -> bytes:
    """The file of a run of documents: their ids in a row, and each document's id and length."""
    present = np.flatnonzero(np.bincount(ids)) if len(ids) else np.zeros(0, np.int64)
    dense = np.zeros(int(present[-1]) + 1 if len(present) else 1, np.uint32)
    dense[present] = np.arange(len(present))
    symbols = dense[ids]
    if len(present) <= 1 << 16:
        symbols = symbols.astype(np.uint16)
    pack = zstandard.ZstdCompressor(level=1)
    blocks: list[bytes] = []
    planes = []
    for shift in range(max(1, (len(present) - 1).bit_length()) - 1, -1, -1) if len(ids) else ():
        ones = (symbols & symbols.dtype.type(1 << shift)).astype(bool)
        packed = np.packbits(ones)
        cut = [packed[i:i + BLOCK_BITS // 8] for i in range(0, len(packed), BLOCK_BITS // 8)]
        before = np.cumsum([0] + [int(np.bitwise_count(c).sum()) for c in cut])
        parts = [pack.compress(c.tobytes()) for c in cut]
        blocks += parts
        planes.append({"zeros": int(len(ids) - before[-1]), "ones_before": before[:-1].tolist(),
                       "sizes": [len(p) for p in parts]})
        symbols = np.concatenate([np.compress(~ones, symbols), np.compress(ones, symbols)])
    head = {"tokens": len(ids), "alphabet": present.tolist(), "doc_ids": doc_ids, "lengths": lengths.tolist(),
            "planes": planes}
    text = pack.compress(json.dumps(head).encode())
    return b"".join([MAGIC, len(text).to_bytes(8, "little"), text, *blocks])


class WaveletFile:
    """Reads the content of a file made by ``build``."""

    def __init__(self, content: bytes):
        if content[:8] != MAGIC:
            raise ValueError("not a wavelet file")
        size = int.from_bytes(content[8:16], "little")
        head = json.loads(zstandard.decompress(content[16:16 + size]))
        self.tokens, self.planes = head["tokens"], head["planes"]
        self.alphabet = np.array(head["alphabet"], np.uint32)
        self.doc_ids, self.lengths = head["doc_ids"], np.array(head["lengths"], np.int64)
        self._content, at = content, 16 + size
        for plane in self.planes:
            plane["at"] = at + np.cumsum([0, *plane["sizes"]])
            at = int(plane["at"][-1])
        self._block = lru_cache(maxsize=64)(self._unpacked)

    def _unpacked(self, level: int, number: int) -> np.ndarray:
        at = self.planes[level]["at"]
        packed = np.frombuffer(zstandard.decompress(self._content[at[number]:at[number + 1]]), np.uint8)
        return np.unpackbits(packed)[:self.tokens - number * BLOCK_BITS]

    def _ones(self, level: int, end: int) -> int:
        """Ones among the first ``end`` bits of a plane."""
        if end >= self.tokens:
            return self.tokens - self.planes[level]["zeros"]
        number, rest = divmod(end, BLOCK_BITS)
        return self.planes[level]["ones_before"][number] + int(np.count_nonzero(self._block(level, number)[:rest]))

    def _place(self, level: int, bit: int, rank: int) -> int:
        """The place of the bit ``bit`` that has ``rank`` such bits before it."""
        before = np.array(self.planes[level]["ones_before"])
        if not bit:
            before = np.arange(len(before)) * BLOCK_BITS - before
        number = int(np.searchsorted(before, rank, side="right")) - 1
        return number * BLOCK_BITS + int(np.flatnonzero(self._block(level, number) == bit)[rank - before[number]])

    def token(self, at: int) -> int:
        """The token at a position."""
        if not 0 <= at < self.tokens:
            raise IndexError(at)
        symbol = 0
        for level, plane in enumerate(self.planes):
            bit = int(self._block(level, at // BLOCK_BITS)[at % BLOCK_BITS])
            ones = self._ones(level, at)
            at = plane["zeros"] + ones if bit else at - ones
            symbol = symbol << 1 | bit
        return int(self.alphabet[symbol])

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token among the first ``end`` lie after the last plane."""
        symbol = int(np.searchsorted(self.alphabet, token))
        if symbol == len(self.alphabet) or self.alphabet[symbol] != token:
            return 0, 0
        start = 0
        for level, plane in enumerate(self.planes):
            a, b = self._ones(level, start), self._ones(level, end)
            start, end = ((plane["zeros"] + a, plane["zeros"] + b) if symbol >> len(self.planes) - 1 - level & 1
                          else (start - a, end - b))
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs among the first ``end`` tokens, or in all."""
        start, stop = self._range(token, self.tokens if end is None else min(end, self.tokens))
        return stop - start

    def occurrence(self, token: int, number: int) -> int:
        """The position of the occurrence of a token that has ``number`` earlier ones."""
        start, stop = self._range(token, self.tokens)
        if not 0 <= number < stop - start:
            raise IndexError(number)
        at = start + number
        for level in range(len(self.planes) - 1, -1, -1):
            zeros = self.planes[level]["zeros"]
            at = self._place(level, 1, at - zeros) if at >= zeros else self._place(level, 0, at)
        return at

    @cached_property
    def ids(self) -> np.ndarray:
        """All tokens in order, decoded plane by plane from the last to the first."""
        symbols = np.zeros(self.tokens, np.uint16 if len(self.alphabet) <= 1 << 16 else np.uint32)
        for level in range(len(self.planes) - 1, -1, -1):
            plane = self.planes[level]
            ones = np.concatenate([self._unpacked(level, i) for i in range(len(plane["sizes"]))]).view(bool)
            earlier = np.empty_like(symbols)
            earlier[np.flatnonzero(~ones)] = symbols[:plane["zeros"]]
            earlier[np.flatnonzero(ones)] = symbols[plane["zeros"]:] | (1 << len(self.planes) - 1 - level)
            symbols = earlier
        return self.alphabet[symbols]
