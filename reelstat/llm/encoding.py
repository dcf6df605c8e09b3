"""Encode many texts with a byte-level tokenizer of the tokenizers library.

Such a tokenizer never joins white space with the visible character before it. Texts
are cut there, at spaces and line ends, every distinct piece goes to the library once,
and the ids of a text are those of its pieces in a row: the same ids as for the whole text.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache
from itertools import chain
from string import punctuation

import numpy as np
from tokenizers import Tokenizer

BEFORE_SPACE = re.compile(r"(?<=\S)(?= )")
LINE_END = re.compile(r"\n(?<=\S\n)")
BLANKS = re.compile(r" (?:(?<=\s )|\n)")  # a space after white space or before a line end
# How such a tokenizer writes bytes: visible ones as themselves, the others as the letters from 256 on.
HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
WRITTEN = {b: 256 + i for i, b in enumerate(HIDDEN)}
LETTERS = "".join(chr(WRITTEN.get(b, b)) for b in range(256))
SPACE_PAIRS = [chr(c) + " " for c in range(0x3001) if chr(c).isspace()]
ASCII_PAIRS = [pair for pair in SPACE_PAIRS if pair.isascii()]


def in_portions(encode: Callable[[list[str]], list], texts: list[str], characters: int = 1_000_000) -> Iterator:
    """``encode`` for many texts, about so many characters at a time."""
    start, size = 0, 0
    for i, text in enumerate(texts):
        size += len(text)
        if size >= characters or i == len(texts) - 1:
            yield from encode(texts[start:i + 1])
            start, size = i + 1, 0


class PieceTable(dict):
    """Numbers of the distinct pieces of text seen so far, and the ids that ``encode`` gives for them.

    Looking up an unseen piece gives it a number; ``settle`` then encodes all new ones at
    once. ``encode`` returns the ids of all pieces in a row, and how many each has.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        super().__init__()
        self.encode = encode
        self.forget()

    def forget(self) -> None:
        self.clear()
        self.new: list[str] = []
        self.starts, self.sizes, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint32)

    def __missing__(self, piece: str) -> int:
        self.new.append(piece)
        self[piece] = number = len(self)
        return number

    def numbers(self, pieces: list[str]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))

    def settle(self) -> None:
        if self.new:
            ids, sizes = self.encode(self.new)
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(sizes) - sizes])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.ids = np.concatenate([self.ids, ids])
            self.new = []

    def joined(self, numbers: np.ndarray) -> np.ndarray:
        """The ids of these pieces in a row."""
        sizes = self.sizes[numbers]
        shift = np.repeat(self.starts[numbers] - (np.cumsum(sizes) - sizes), sizes)
        return self.ids[shift + np.arange(len(shift))]


def in_a_row(found: list[Sequence[int]]) -> tuple[np.ndarray, np.ndarray]:
    """All ids in a row, and how many each entry has."""
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    return np.fromiter(chain.from_iterable(found), np.uint32, int(sizes.sum())), sizes


class TextEncoder:
    """Encodes texts with the tokenizer whose JSON description is given.

    With ``special``, the strings of special tokens inside a text get those tokens' ids,
    as the library does by itself; without, they are ordinary text. At most about
    ``most_pieces`` distinct pieces are remembered between calls.
    """

    def __init__(self, description: str, special: bool = True, most_pieces: int = 700_000):
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = not special
        names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()] if special else []
        self.special = re.compile("|".join(map(re.escape, names))) if names else None
        vocabulary = self.tokenizer.get_vocab()
        self.token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.token_bytes[list(vocabulary.values())] = [len(t) for t in vocabulary]  # a character stands for a byte
        self.merged = lru_cache(10_000)(self._merged)
        self.whole = PieceTable(lambda new: in_a_row([self._ids(p) for p in new]))
        self.cut = PieceTable(lambda new: self.pieces([p if p[0] == "\n" else " " + p for p in new]))
        self.most_pieces = most_pieces

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _merged(self, written: str) -> list[int]:
        return [t.id for t in self.tokenizer.model.tokenize(written)]

    def after_space(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of words that each follow a space."""
        return self.pieces([" " + word for word in words])

    def pieces(self, pieces: list[str], at_once: int = 200) -> tuple[np.ndarray, np.ndarray]:
        """The ids of pieces that each begin with a space or line end and end with a visible character.

        Latin letters are never split before pairs are merged, nor joined with a line end
        before them or punctuation after them, so such parts go to the library's model
        directly. The other pieces go through the whole tokenizer, many in one text; the
        bytes that each token covers tell where a piece ends.
        """
        merge, merged, space, line_end = self.tokenizer.model.tokenize, self.merged, LETTERS[32], LETTERS[10]
        out: list[list[int]] = []
        rest = []
        for piece in pieces:
            word = piece.rstrip(punctuation)
            letters = word[1:]
            if not letters.isalpha() or not letters.isascii() and max(letters) >= "\u0250":
                rest.append(len(out))
                out.append([])
                continue
            if not letters.isascii():
                letters = letters.encode().decode("latin-1").translate(LETTERS)
            if piece[0] == " ":
                ids = [t.id for t in merge(space + letters)]
            else:
                ids = merged(line_end) + [t.id for t in merge(letters)]
            if len(word) < len(piece):
                ids += merged(piece[len(word):])
            out.append(ids)
        for i in range(0, len(rest), at_once):
            part = [pieces[j] for j in rest[i:i + at_once]]
            ids = self._ids("".join(part))
            ends = np.searchsorted(np.cumsum(self.token_bytes[ids]), np.cumsum([len(p.encode()) for p in part])) + 1
            ids, start = ids.tolist(), 0
            for j, end in zip(rest[i:i + at_once], ends.tolist()):
                out[j], start = ids[start:end], end
        return in_a_row(out)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts, as the library returns them without special tokens."""
        for table in (self.whole, self.cut):
            if len(table) > self.most_pieces:
                table.forget()
        rows = []
        for text in texts:
            if self.special and self.special.search(text):
                rows.append((self._ids(text), None))
                continue
            if not text or text[0] == " " or text[-1].isspace() or BLANKS.search(text):
                # Such spaces belong to what stands before them.
                rows.append((None, self.whole.numbers(BEFORE_SPACE.split(text) if text else [])))
            else:
                first, *rest = LINE_END.sub(" \n", text).split(" ")
                rows.append((self.whole.numbers([first]), self.cut.numbers(rest)))
        self.whole.settle()
        self.cut.settle()
        return [a if b is None else self.whole.joined(b) if a is None else
                np.concatenate([self.whole.joined(a), self.cut.joined(b)]) for a, b in rows]
