"""SentencePiece encoding by suffix-array matching, and decoding.

A piece never joins a visible character with a following space, so texts fall
into chunks: spaces and a word. The new chunks of a batch are laid end to end and
their suffixes sorted. A binary search of every piece in the sorted suffixes gives
all places where it occurs; each is an edge from its first character to the one
after its last. The edges are then relaxed by position. Every character is reached
by exactly one edge whose piece stays separate from the piece before it when the
two are encoded together; those edges are the byte-pair segmentation.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.arrow import texts, with_columns
from reelstat.llm.encoding import PieceTable, in_portions

SPACE = "▁"  # stands for a space in pieces
CHUNK = re.compile(f"{SPACE}+[^{SPACE}]*")
INDEXED = 200_000  # characters of chunks that are indexed together
START, UNREACHED = -1, -2


@dataclass(frozen=True)
class Vocabulary:
    """Pieces by id with their scores; ``kinds`` holds n(ormal), b(yte) or c(ontrol) for each."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: str

    @staticmethod
    def load(path: str) -> Vocabulary:
        """Read a byte-pair model file with byte fallback and without text normalisation."""
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        kinds = "".join("b" if model.is_byte(i) else "c" if model.is_control(i) or model.is_unknown(i) else "n" for i in ids)
        return Vocabulary(tuple(map(model.id_to_piece, ids)), tuple(map(model.get_score, ids)), kinds)


class PieceEncoder:
    """Encodes texts with the pieces of a vocabulary."""

    def __init__(self, vocabulary: Vocabulary, most_chunks: int = 700_000):
        normal = [i for i, kind in enumerate(vocabulary.kinds) if kind == "n"]
        self.pieces, self.scores = vocabulary.pieces, vocabulary.scores
        self.ids = {self.pieces[i]: i for i in normal}
        self.bytes = {int(vocabulary.pieces[i][3:5], 16): i for i, kind in enumerate(vocabulary.kinds) if kind == "b"}
        self.order = np.array(sorted(normal, key=self.pieces.__getitem__))
        self.sorted = np.array([self.pieces[i] for i in self.order])
        self.sizes = np.char.str_len(self.sorted)
        self.longest = int(self.sizes.max())
        # Pairs of pieces, as numbers in order, and whether they stay separate; then those found since.
        self.pairs, self.apart = np.zeros(1, np.int64), np.zeros(1, bool)
        self.fresh: dict[int, bool] = {}
        self.words = PieceTable(lambda new: self.encode_chunks([SPACE + w for w in new]))
        self.chunks = PieceTable(self.encode_chunks)
        self.most_chunks = most_chunks

    def merged(self, text: str) -> list[str]:
        """Byte-pair encoding of a short text: the best neighbours merge first, from the left among equals."""
        parts = list(text)
        while True:
            known = [(-self.scores[i], at) for at in range(len(parts) - 1)
                     if (i := self.ids.get(parts[at] + parts[at + 1])) is not None]
            if not known:
                return parts
            at = min(known)[1]
            parts[at:at + 2] = [parts[at] + parts[at + 1]]

    def _stays_separate(self, pair: int) -> bool:
        if (known := self.fresh.get(pair)) is None:
            left, right = divmod(pair, len(self.pieces))
            parts = [self.pieces[left - 1]] * (left > 0) + [self.pieces[right]]
            known = self.fresh[pair] = self.merged("".join(parts)) == parts
        return known

    def stay_separate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Whether pieces side by side are their own encoding; ``left`` may be START."""
        pairs = (left + 1) * len(self.pieces) + right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        apart = self.apart[at]
        missing = np.flatnonzero(self.pairs[at] != pairs)
        apart[missing] = [self._stays_separate(p) for p in pairs[missing].tolist()]
        return apart

    def _keep_fresh_pairs(self, most: int = 2_000_000) -> None:
        if len(self.pairs) > most:
            self.pairs, self.apart = self.pairs[:1], self.apart[:1]
        pairs = np.concatenate([self.pairs, np.fromiter(self.fresh, np.int64, len(self.fresh))])
        apart = np.concatenate([self.apart, np.fromiter(self.fresh.values(), bool, len(self.fresh))])
        self.pairs, first = np.unique(pairs, return_index=True)
        self.apart, self.fresh = apart[first], {}

    def edges(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, end, piece) of every occurrence of a piece in a text."""
        codes = np.zeros(len(text) + self.longest, np.uint32)
        codes[:len(text)] = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        suffixes = np.lib.stride_tricks.sliding_window_view(codes, self.longest)[:len(text)]
        suffixes = np.ascontiguousarray(suffixes).view(f"U{self.longest}").ravel()
        places = np.argsort(suffixes)
        suffixes = suffixes[places]
        first = np.searchsorted(suffixes, self.sorted)
        counts = np.searchsorted(suffixes, np.char.add(self.sorted, chr(sys.maxunicode))) - first
        piece = np.repeat(np.arange(len(counts)), counts)
        start = places[np.repeat(first - (np.cumsum(counts) - counts), counts) + np.arange(len(piece))]
        return start, start + self.sizes[piece], self.order[piece]

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all chunks in a row, and how many each has."""
        found = list(in_portions(lambda part: [self._relaxed(part)], chunks, INDEXED))
        return np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found])

    def _relaxed(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        text = "\0".join(chunks)  # no piece holds this character
        sizes = np.fromiter(map(len, chunks), np.int64, len(chunks))
        ends = np.cumsum(sizes + 1) - 1
        begins = ends - sizes
        start, end, piece = self.edges(text)
        bare = np.ones(len(text), bool)  # characters that are no piece go on as bytes
        bare[start[end - start == 1]] = False
        bare[ends[:-1]] = False
        bare = np.flatnonzero(bare)
        start, end = np.concatenate([start, bare]), np.concatenate([end, bare + 1])
        piece = np.concatenate([piece, np.full(len(bare), START)])
        # All chunks advance together: first the edges from their first characters, then from the second ones.
        step = start - np.repeat(begins, sizes + 1)[start]
        step = step.astype(np.uint16 if len(step) and step.max() < 1 << 16 else np.int64)  # short numbers sort faster
        order = np.argsort(step, kind="stable")
        start, end, piece = start[order], end[order], piece[order]
        bounds = np.searchsorted(step[order], np.arange(int(sizes.max()) + 1))
        last = np.full(len(text) + 1, UNREACHED)  # the piece that ends before a character
        before = np.zeros(len(text) + 1, np.int64)
        last[begins] = START
        for a, b in zip(bounds[:-1], bounds[1:]):
            open_ = a + np.flatnonzero((last[start[a:b]] != UNREACHED) & (last[end[a:b]] == UNREACHED))
            known = piece[open_] != START
            known[known] = ~self.stay_separate(last[start[open_[known]]], piece[open_[known]])
            taken = open_[~known]
            last[end[taken]], before[end[taken]] = piece[taken], start[taken]
        if 8 * len(self.fresh) > len(self.pairs):
            self._keep_fresh_pairs()
        # Back from the ends, again all chunks together.
        at, left, steps = ends, begins, []
        while len(at := at[more := at > left]):
            left = left[more]
            steps.append(at)
            at = before[at]
        reached = np.sort(np.concatenate(steps)) if steps else np.zeros(0, np.int64)
        ids, counts = last[reached], np.ones(len(reached), np.int64)
        unknown = np.flatnonzero(ids == START)
        spelled = [[self.bytes[b] for b in text[i - 1].encode()] for i in reached[unknown].tolist()]
        counts[unknown] = [len(s) for s in spelled]
        out = np.repeat(ids, counts)
        out[out == START] = [i for s in spelled for i in s]
        total = np.concatenate([[0], np.cumsum(counts)])
        return out.astype(np.uint32), total[np.searchsorted(reached, ends, "right")] - total[np.searchsorted(reached, begins, "right")]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of whole texts."""
        for table in (self.words, self.chunks):
            if len(table) > self.most_chunks:
                table.forget()
        rows = []
        for text in texts:
            words = text.split(" ")
            if "" in words or SPACE in text:
                chunks = CHUNK.findall(SPACE + text.replace(" ", SPACE)) if text else []
                rows.append((self.chunks, self.chunks.numbers(chunks)))
            else:
                rows.append((self.words, self.words.numbers(words)))
        self.words.settle()
        self.chunks.settle()
        return [table.joined(numbers) for table, numbers in rows]


class PieceDecoder:
    """Turns ids back into text."""

    def __init__(self, vocabulary: Vocabulary):
        contents = [bytes([int(p[3:5], 16)]) if k == "b" else p.replace(SPACE, " ").encode() if k == "n" else b""
                    for p, k in zip(vocabulary.pieces, vocabulary.kinds)]
        self.contents = np.frombuffer(b"".join(contents), np.uint8)
        self.content_sizes = np.array([len(c) for c in contents])
        self.content_starts = np.cumsum(self.content_sizes) - self.content_sizes

    def contained(self, ids: np.ndarray) -> bytes:
        """The bytes that ids stand for, with the space that encoding puts first."""
        sizes = self.content_sizes[ids]
        shift = np.repeat(self.content_starts[ids] - (np.cumsum(sizes) - sizes), sizes)
        return self.contents[shift + np.arange(len(shift))].tobytes()

    def decode(self, ids: np.ndarray) -> str:
        """The text of ids; bytes that are no valid text become replacement characters."""
        return self.contained(ids).decode("utf-8", "replace").removeprefix(" ")


def _lists(rows: list[np.ndarray]) -> pa.ListArray:
    offsets = np.cumsum([0] + [len(r) for r in rows]).astype(np.int32)
    values = np.concatenate(rows).astype(np.int32) if rows else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def encode(df: DataFrame, vocabulary: Vocabulary, verify: bool = False) -> DataFrame:
    """``df`` (with a column text) and its ``ids``, an array of integers; null texts count as empty.

    With ``verify`` also ``restored``: whether decoding the ids gives the text back.
    Columns of ``df`` with the added names are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        encoder, decoder = PieceEncoder(vocabulary), PieceDecoder(vocabulary)  # freed with the task
        for batch in batches:
            contents = texts(batch)
            found = list(in_portions(encoder.encode, contents, 1_000_000))
            yield [_lists(found)] + [[decoder.decode(ids) == text for ids, text in zip(found, contents)]] * verify

    return with_columns(df, "ids array<int>" + ", restored boolean" * verify, run)


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``df`` (with a column ids) and the ``decoded`` text; null ids count as none.

    A column of ``df`` named decoded is replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        decoder = PieceDecoder(vocabulary)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index("ids"))
            values, offsets = lists.values.to_numpy(), lists.offsets.to_numpy()
            yield [[decoder.decode(values[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]]

    return with_columns(df, "decoded string", run)


def model_path(path: str | None = None) -> str:
    """The model file: ``path``, or piece_bpe_32k.model in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encoded_documents(spark: SparkSession, tables_dir: str, model: str | None = None) -> DataFrame:
    """Encode every document and decode it again: (doc_id, n_ids, ids, restored)."""
    vocabulary = Vocabulary.load(model_path(model))
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return encode(docs, vocabulary, verify=True).select("doc_id", F.size("ids").alias("n_ids"), "ids", "restored")
