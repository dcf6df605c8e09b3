"""Align the tokens of two tokenizers, and count over the corpus which ids are linked.

Two tokens are linked where they cover a common byte of a text. The links of a
corpus are too many to hold or to shuffle one by one, so they are counted from runs:

* Spill: a task gathers the (pair of ids, document) records of a block of documents,
  sorts them, and writes them as compressed runs, one for each range of right ids.
* Merge: all runs of a range meet in one task, which merges them by a heap and adds up
  each pair's links. The pairs of a right id come in a row, so its highest count is known
  when they end.
* Back: the task then passes over the runs again and answers each with its pairs' counts,
  which every block adds up for its documents.

Both tokenizers begin a new token at a space that follows a visible character, so each
distinct word is encoded and aligned once, and a text's alignment is that of its words in
a row.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.arrow import arrow_schema, texts
from reelstat.llm.encoding import ASCII_PAIRS, SPACE_PAIRS, PieceTable, TextEncoder, in_portions
from reelstat.llm.pieces import SPACE, PieceDecoder, PieceEncoder, Vocabulary, model_path
from reelstat.llm.storage import written

BLOCK_LINKS = 4_000_000  # links of a block of documents
RUNS_AT_ONCE = 64  # runs that are merged together
DOC_BITS = 24  # a block numbers its documents in so many bits
SPREAD = 0x9E3779B1  # odd, so multiplying by it is a bijection of numbers of any width

FACTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
RUNS = f"block string, facts array<struct<{FACTS.replace(' ', ': ').replace(',:', ',')}>>, records binary, heads array<struct<part: int, run: binary>>"


@dataclass(frozen=True)
class PairKeys:
    """Pairs of ids as numbers: the right id, spread out, and then the left one. ``parts`` ranges are told apart."""

    left_bits: int
    right_bits: int
    part_bits: int

    @staticmethod
    def of(left_size: int, right_size: int, parts: int) -> PairKeys:
        left, right = max(1, (left_size - 1).bit_length()), max(1, (right_size - 1).bit_length())
        if left + right + DOC_BITS > 64:
            raise ValueError("the two vocabularies are too large to number their pairs")
        return PairKeys(left, right, min(right, (parts - 1).bit_length()))

    def keys(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        spread = right.astype(np.uint64) * np.uint64(SPREAD) & np.uint64((1 << self.right_bits) - 1)
        return spread << np.uint64(self.left_bits) | left.astype(np.uint64)

    def ids(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        back = np.uint64(pow(SPREAD, -1, 1 << self.right_bits))
        right = (keys >> np.uint64(self.left_bits)) * back & np.uint64((1 << self.right_bits) - 1)
        return (keys & np.uint64((1 << self.left_bits) - 1)).astype(np.int64), right.astype(np.int64)

    def bounds(self) -> np.ndarray:
        """The first key of every range."""
        return np.arange(1 << self.part_bits, dtype=np.uint64) << np.uint64(self.left_bits + self.right_bits - self.part_bits)


class AlignedWords(PieceTable):
    """Words with their links (as pair keys), and how their tokens fall into groups."""

    def __init__(self, align: Callable[[list[str]], tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]]):
        self.align = align
        super().__init__(self._aligned)

    def forget(self) -> None:
        super().forget()
        self.groups: list[str] = []
        self.sizes_of = np.zeros((0, 3), np.int64)

    def _aligned(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        links, n_links, sizes, groups = self.align(words)
        self.groups += groups
        self.sizes_of = np.concatenate([self.sizes_of, sizes])
        return links, n_links


class Aligner:
    """Aligns the tokens that a byte-level tokenizer and a piece model give a text.

    Both see the text after one space. At most about ``most_words`` distinct words are
    remembered between calls.
    """

    def __init__(self, description: str, vocabulary: Vocabulary, parts: int, most_words: int = 400_000):
        self.left, self.right = TextEncoder(description, special=False), PieceEncoder(vocabulary)
        self.decoder = PieceDecoder(vocabulary)
        self.keys = PairKeys.of(len(self.left.token_bytes), len(vocabulary.pieces), parts)
        self.words = AlignedWords(self._words)
        self.most_words = most_words

    def _words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[str]]:
        found = [self._in_groups(*self.left.after_space(part), *self.right.encode_chunks([SPACE + w for w in part]))
                 for part in (words[i:i + 50_000] for i in range(0, len(words), 50_000))]
        return (*(np.concatenate([f[i] for f in found]) for i in range(3)), [g for f in found for g in f[3]])

    def _in_groups(self, a: np.ndarray, a_sizes: np.ndarray, b: np.ndarray, b_sizes: np.ndarray):
        """Links in a row, their number per text, (tokens, tokens, groups) per text, and its groups as text.

        ``a`` and ``b`` hold the ids of all texts in a row and cover the same bytes.
        """
        a_ends, b_ends = np.cumsum(self.left.token_bytes[a]), np.cumsum(self.decoder.content_sizes[b])
        cuts = np.union1d(a_ends, b_ends)  # between two cuts lies the common part of one pair of tokens
        at_a, at_b = np.searchsorted(a_ends, cuts), np.searchsorted(b_ends, cuts)
        shared = np.flatnonzero((a_ends[at_a] == cuts) & (b_ends[at_b] == cuts))
        text_ends = a_ends[np.cumsum(a_sizes) - 1]
        links = np.diff(np.searchsorted(cuts, text_ends), prepend=-1)
        last_groups = np.searchsorted(cuts[shared], text_ends)
        left, right = list(map(str, a.tolist())), list(map(str, b.tolist()))
        groups, i, j = [], 0, 0
        for next_i, next_j in zip((at_a[shared] + 1).tolist(), (at_b[shared] + 1).tolist()):
            groups.append(f"{left[i] if next_i == i + 1 else ','.join(left[i:next_i])}|"
                          f"{right[j] if next_j == j + 1 else ','.join(right[j:next_j])}")
            i, j = next_i, next_j
        joined, start = [], 0
        for end in (last_groups + 1).tolist():
            joined.append(groups[start] if end == start + 1 else ";".join(groups[start:end]))
            start = end
        return (self.keys.keys(a[at_a], b[at_b]), links,
                np.column_stack([a_sizes, b_sizes, np.diff(last_groups, prepend=-1)]), joined)

    def _whole(self, text: str) -> tuple[np.ndarray, np.ndarray, str]:
        a, b = self.left.encode([" " + text])[0], self.right.encode([text])[0]
        if self.decoder.contained(b) != f" {text}".encode():
            return np.zeros(0, np.uint64), np.zeros(3, np.int64), ""
        links, _, sizes, groups = self._in_groups(a, np.array([len(a)]), b, np.array([len(b)]))
        return links, sizes[0], groups[0]

    def align(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray, str]]:
        """For each text its links as pair keys, its (tokens, tokens, groups), and the groups as text.

        Empty texts, and texts that the piece model does not give back, have none.
        """
        if len(self.words) > self.most_words:
            self.words.forget()
        rows = []
        for text in texts:
            words = text.split(" ")
            if "" in words or SPACE in text or text[-1].isspace() or any(
                    pair in text for pair in (ASCII_PAIRS if text.isascii() else SPACE_PAIRS)):
                rows.append(self._whole(text) if text else (np.zeros(0, np.uint64), np.zeros(3, np.int64), ""))
            else:
                rows.append(self.words.numbers(words))
        self.words.settle()
        return [row if isinstance(row, tuple) else
                (self.words.joined(row), self.words.sizes_of[row].sum(axis=0),
                 ";".join(map(self.words.groups.__getitem__, row.tolist()))) for row in rows]


def packed(*columns: np.ndarray) -> bytes:
    """Columns of one length, compressed."""
    return zstandard.compress(b"".join(np.ascontiguousarray(c, np.int64).tobytes() for c in columns), 1)


def unpacked(content: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(content), np.int64).reshape(columns, -1)


def _run(keys: np.ndarray, counts: np.ndarray) -> bytes:
    return packed(np.diff(keys.astype(np.int64), prepend=0), counts)


def _opened(run: bytes) -> tuple[np.ndarray, np.ndarray]:
    steps, counts = unpacked(run, 2)
    return np.cumsum(steps), counts


def spilled(docs: DataFrame, description: str, vocabulary: Vocabulary, describe: Callable[[str], str], parts: int,
            block_links: int = BLOCK_LINKS) -> DataFrame:
    """Blocks of documents with their facts, their records, and one run of counted pairs for each range."""
    schema = arrow_schema(RUNS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, part, number = Aligner(description, vocabulary, parts), TaskContext.get().partitionId(), 0
        facts, links, size = [], [], 0

        def block() -> pa.RecordBatch:
            """The records sorted by pair and document, each pair's runs of documents in a row."""
            records = np.concatenate(links)
            records.sort()
            starts = np.flatnonzero(np.diff(records, prepend=records[:1] + np.uint64(1))) if len(records) else np.zeros(0, np.int64)
            times = np.diff(starts, append=len(records))
            pairs = records[starts] >> np.uint64(DOC_BITS)
            firsts = np.flatnonzero(np.diff(pairs, prepend=pairs[:1] + np.uint64(1))) if len(pairs) else starts
            keys, counts = pairs[firsts], np.add.reduceat(times, firsts) if len(firsts) else times
            cuts = np.append(np.searchsorted(keys, aligner.keys.bounds()), len(keys))
            heads = [{"part": i, "run": _run(keys[a:b], counts[a:b])} for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
            body = packed(records[starts] & np.uint64((1 << DOC_BITS) - 1), times), packed(np.diff(firsts, append=len(pairs)))
            return pa.RecordBatch.from_pylist([{
                "block": f"{part}-{number}", "facts": facts, "heads": heads,
                "records": len(body[0]).to_bytes(8, "little") + b"".join(body)}], schema=schema)

        for batch in batches:
            ids = batch.column(0).to_pylist()
            for doc_id, (pairs, sizes, groups) in zip(ids, in_portions(aligner.align, texts(batch))):
                links.append(pairs << np.uint64(DOC_BITS) | np.uint64(len(facts)))
                n_a, n_b, n_groups = sizes.tolist()
                facts.append({"doc_id": doc_id, "n_a": n_a, "n_b": n_b, "n_groups": n_groups, "n_links": len(pairs),
                              "groups": describe(groups) if groups else ""})
                size += len(pairs)
                if size >= block_links or len(facts) == 1 << DOC_BITS:
                    yield block()
                    facts, links, size, number = [], [], 0, number + 1
        if facts:
            yield block()

    return written(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, RUNS), "alignment-runs")


def merged(runs: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """One sorted run with the summed counts of several, merged by a heap over their first pairs."""
    if len(runs) == 1:
        return runs[0]
    keys, counts = [-1], [0]
    for key, n in heapq.merge(*(zip(k.tolist(), c.tolist()) for k, c in runs)):
        if key == keys[-1]:
            counts[-1] += n
        else:
            keys.append(key)
            counts.append(n)
    return np.array(keys[1:], np.int64), np.array(counts[1:], np.int64)


class Tally:
    """The pairs of one range with their links in the corpus; ``best`` marks the highest of each right id."""

    def __init__(self, left_bits: int):
        self.left_bits, self.waiting = left_bits, []

    def add(self, run: bytes) -> None:
        self.waiting.append(_opened(run))
        if len(self.waiting) > RUNS_AT_ONCE:
            self.waiting = [merged(self.waiting)]

    def finish(self) -> None:
        self.keys, self.counts = merged(self.waiting)
        right = self.keys >> self.left_bits
        starts = np.flatnonzero(np.diff(right, prepend=-1))
        highest = np.maximum.reduceat(self.counts, starts)
        self.best = self.counts == np.repeat(highest, np.diff(starts, append=len(right)))


def _tallied(runs: DataFrame, left_bits: int, passes: int, schema: str,
             answer: Callable[[Tally, dict | None], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Merge the runs of each range in one task.

    ``answer`` gets the finished tally with every run of a second pass, or once with None
    where ``passes`` is 1.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally, part, finished = Tally(left_bits), None, False
        for batch in batches:
            for row in batch.to_pylist():
                if row["part"] != part:
                    if part is not None and passes == 1:
                        tally.finish()
                        yield from answer(tally, None)
                    tally, part, finished = Tally(left_bits), row["part"], False
                if row["pass"] == 0:
                    tally.add(row["run"])
                    continue
                if not finished:
                    tally.finish()
                    finished = True
                yield from answer(tally, row)
        if part is not None and passes == 1:
            tally.finish()
            yield from answer(tally, None)

    heads = runs.select("block", F.explode("heads").alias("head")).select(
        "block", "head.*", F.explode(F.array(*map(F.lit, range(passes)))).alias("pass"))
    return heads.repartition("part").sortWithinPartitions("part", "pass").mapInArrow(run, schema)


def _counts_back(runs: DataFrame, left_bits: int) -> DataFrame:
    """(block, part, counts): for each run the counts of its pairs, and whether they are the best."""
    kinds = "block string, part int, counts binary"
    schema = arrow_schema(kinds)

    def answer(tally: Tally, row: dict) -> Iterator[pa.RecordBatch]:
        at = np.searchsorted(tally.keys, _opened(row["run"])[0])
        yield pa.RecordBatch.from_pylist([{"block": row["block"], "part": row["part"],
                                           "counts": packed(tally.counts[at], tally.best[at])}], schema=schema)

    return _tallied(runs, left_bits, 2, kinds, answer)


def align(docs: DataFrame, description: str, vocabulary: Vocabulary, describe: Callable[[str], str] = str,
          parts: int = 256) -> DataFrame:
    """Align the tokens of every document of ``docs`` (doc_id, text).

    ``description`` is the JSON text of a byte-level tokenizer, whose tokens are A;
    ``vocabulary`` a piece model, whose tokens are B. Returns doc_id, n_a, n_b, n_groups,
    n_links, n_best (links whose pair is the most linked of its B id, ties included),
    count_sum (the corpus-wide links of each link's pair, added up) and groups.

    Groups end where tokens of both end, and read ``a1,a2|b1;a3|b2,b3`` in ids;
    ``describe`` may shorten them, for example to a checksum. Null and empty texts, and
    texts that the piece model does not give back unchanged, have no tokens. Every row of
    a repeated document counts. Other columns of ``docs`` are ignored. ``parts`` ranges of
    B ids are merged apart; more suit a larger cluster.
    """
    runs = spilled(docs, description, vocabulary, describe, parts)
    kinds = FACTS + ", n_best long, count_sum long"
    schema = arrow_schema(kinds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                facts = batch.column(0).slice(i, 1).flatten()
                records, answers = batch.column(1)[i].as_py(), batch.column(2)[i].as_py() or []
                best, total = np.zeros(len(facts), np.int64), np.zeros(len(facts), np.int64)
                if answers:
                    counts, is_best = np.concatenate([unpacked(a["counts"], 2) for a in answers], axis=1)
                    size = int.from_bytes(records[:8], "little")
                    (doc, times), (holders,) = unpacked(records[8:8 + size], 2), unpacked(records[8 + size:], 1)
                    np.add.at(best, doc, times * np.repeat(is_best, holders))
                    np.add.at(total, doc, times * np.repeat(counts, holders))
                yield pa.RecordBatch.from_arrays([*facts.flatten(), pa.array(best), pa.array(total)], schema=schema)

    left_bits = PairKeys.of(len(TextEncoder(description).token_bytes), len(vocabulary.pieces), parts).left_bits
    answers = _counts_back(runs, left_bits).groupBy("block").agg(
        F.array_sort(F.collect_list(F.struct("part", "counts"))).alias("answers"))
    return runs.join(answers, "block", "left").select("facts", "records", "answers").mapInArrow(run, kinds)


def pair_counts(docs: DataFrame, description: str, vocabulary: Vocabulary, parts: int = 256) -> DataFrame:
    """(a, b, links, best): how often each pair of ids is linked, and whether no other A id is linked more with b.

    The best pairs map one vocabulary to the other, for example to carry embeddings over.
    """
    keys = PairKeys.of(len(TextEncoder(description).token_bytes), len(vocabulary.pieces), parts)
    kinds = "a long, b long, links long, best boolean"
    schema = arrow_schema(kinds)

    def answer(tally: Tally, _: None) -> Iterator[pa.RecordBatch]:
        left, right = keys.ids(tally.keys.astype(np.uint64))
        yield pa.RecordBatch.from_arrays(list(map(pa.array, (left, right, tally.counts, tally.best))), schema=schema)

    return _tallied(spilled(docs, description, vocabulary, lambda groups: "", parts), keys.left_bits, 1, kinds, answer)


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None, model: str | None = None) -> DataFrame:
    """Align every document, with its groups as a checksum.

    ``tokenizer`` and ``model`` are the paths of the two vocabularies; by default
    byte_bpe_50k.json and piece_bpe_32k.model in the folder that TOKENIZER_DIR names.
    """
    from hashlib import sha256

    description = Path(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read_text("utf-8")
    found = align(spark.read.parquet(f"{tables_dir}/documents.parquet"), description, Vocabulary.load(model_path(model)),
                  lambda groups: sha256(groups.encode()).hexdigest())
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                        F.col("groups").alias("groups_sha256"))
