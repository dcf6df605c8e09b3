"""Find test items that training documents contain, also in edited form.

Every document is searched for the word 4-grams of the items. Around each 4-gram
that a document shares with an item, the document's words are aligned with the
item's by Smith-Waterman, which tolerates replaced, added and missing words; the
score is the share of the item that the alignment covers. A passage that holds
too few of the item's words to reach the wanted score is not aligned, so phrases
that are common anyway cost little.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.arrow import arrow_schema, texts
from reelstat.llm.hashing import PUNCTUATED, Sequences, WordHasher, inside, slices

GRAM = 4
GAP, MISMATCH = 1.0, 1.0  # what a word costs that is added, missing or replaced; a match gains 1
MOST_CHARACTERS = 10_000_000  # of the items searched for in one pass over the documents


def _contents(values: list[str]) -> list[bytes]:
    return [t.lower().encode() for t in values]


def _mark() -> Column:
    """Tells texts apart that share a doc_id."""
    return F.crc32(F.coalesce("text", F.lit("")).cast("binary"))


class Items:
    """The words and 4-grams of test items, and which items hold a 4-gram."""

    def __init__(self, ids: list[int | None], contents: list[bytes]):
        hasher = WordHasher(blank=PUNCTUATED)
        self.ids, self.words = ids, []
        for a, b in slices(contents):
            words, _, begins = hasher.words(contents[a:b])
            self.words += np.split(words, begins[1:-1])
        self.grams = [Sequences(words).windows(GRAM) for words in self.words]
        every = np.concatenate([np.empty(0, np.uint64), *self.grams])
        order = np.argsort(every)
        self.sorted = every[order]
        self.owners = np.repeat(np.arange(len(ids)), [len(g) for g in self.grams])[order]

    def known(self, grams: np.ndarray) -> np.ndarray:
        """Which of ``grams`` an item holds."""
        return np.searchsorted(self.sorted, grams, "left") < np.searchsorted(self.sorted, grams, "right")

    def holders(self, grams: np.ndarray) -> np.ndarray:
        """The numbers of the items that hold one of ``grams``."""
        grams = np.unique(grams)
        ranges = zip(np.searchsorted(self.sorted, grams, "left"), np.searchsorted(self.sorted, grams, "right"))
        return np.unique(np.concatenate([self.owners[a:b] for a, b in ranges]))


def align(item: np.ndarray, passage: np.ndarray) -> tuple[float, int]:
    """(score, end) of the best local alignment of two word sequences; end counts words of the passage."""
    best, end = 0.0, 0
    slope = GAP * np.arange(len(passage) + 1)
    row = np.zeros(len(passage) + 1)
    for word in item:
        fresh = np.maximum(row - GAP, 0.0)
        np.maximum(fresh[1:], row[:-1] + np.where(passage == word, 1.0, -MISMATCH), out=fresh[1:])
        # The best way to reach a place by skipping words of the passage is a running maximum.
        row = np.maximum.accumulate(fresh + slope) - slope
        top = int(row.argmax())
        if row[top] > best:
            best, end = float(row[top]), top
    return best, end


def best_passage(item: np.ndarray, words: np.ndarray, places: np.ndarray, min_score: float) -> tuple[float, int]:
    """(score, last word) of the passage around ``places`` that covers most of the item; (0, 0) below ``min_score``."""
    best, reach = (0.0, 0), 2 * len(item)
    # Places within reach of each other lie in one passage.
    for group in np.split(places, np.flatnonzero(np.diff(places) > reach) + 1):
        start = max(0, group[0] - reach)
        passage = words[start:group[-1] + reach]
        # No alignment matches more words than the passage holds.
        if np.isin(item, passage).sum() >= min_score * len(item):
            score, end = align(item, passage)
            best = max(best, (score / len(item), int(start) + end))
    return best if best[0] >= min_score else (0.0, 0)


def _held(docs: DataFrame, items: Items, min_score: float) -> DataFrame:
    """(doc_id, mark, item_id, score, last_word) of the items that the documents hold."""
    kinds = "doc_id long, mark long, item_id long, score double, last_word long"
    schema = arrow_schema(kinds)
    known = np.zeros(1 << 22, bool)
    known[(items.sorted & np.uint64(len(known) - 1)).astype(np.int64)] = True
    bits = np.packbits(known)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, likely = WordHasher(blank=PUNCTUATED), np.unpackbits(bits).view(bool)
        for batch in batches:
            contents = _contents(texts(batch))
            for a, b in slices(contents):
                words, _, begins = hasher.words(contents[a:b])
                grams = Sequences(words).windows(GRAM)
                at = np.flatnonzero(likely[(grams & np.uint64(len(likely) - 1)).astype(np.int64)]
                                    & inside(begins, GRAM, len(words)))
                at = at[items.known(grams[at])]
                owners, firsts = np.unique(np.searchsorted(begins, at, side="right") - 1, return_index=True)
                rows, found = [], []
                for owner, places in zip(owners, np.split(at, firsts[1:])):
                    text = words[begins[owner]:begins[owner + 1]]
                    for i in items.holders(grams[places]):
                        shared = places[np.isin(grams[places], items.grams[i])] - begins[owner]
                        score, end = best_passage(items.words[i], text, shared, min_score)
                        if score:
                            rows.append(a + owner)
                            found.append((items.ids[i], score, end))
                held = batch.take(pa.array(rows, pa.int64()))
                yield pa.RecordBatch.from_arrays(
                    [held.column(0), held.column(2), *(pa.array([f[k] for f in found], schema.field(k + 2).type) for k in range(3))],
                    schema=schema)

    return docs.select("doc_id", "text", _mark().alias("mark")).mapInArrow(run, kinds)


def contaminated(docs: DataFrame, items: DataFrame, min_score: float = 0.5) -> DataFrame:
    """(doc_id, mark, item_id, score, last_word): items of which a document holds the share ``min_score`` or more.

    ``docs`` is (doc_id, text), ``items`` (item_id, text). Case and punctuation do
    not count. ``score`` is 1 for a whole unchanged copy and ``last_word`` the number
    of words up to its end; ``mark`` is the checksum of the text, which tells rows
    apart that share a doc_id. Null and empty texts, and items of fewer than four
    words, match nothing. A document is judged by its own words alone, whatever
    other documents hold. Items that hold the same 4-grams are all reported.
    """
    items = items.select("item_id", "text").where("text is not null").distinct()
    blocks = max(1, -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // MOST_CHARACTERS))
    found = []
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        found.append(_held(docs, Items(part["item_id"].to_pylist(), _contents(part["text"].to_pylist())), min_score))
    return reduce(DataFrame.unionByName, found).distinct()


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The benchmark items that documents contain: (doc_id, item_id, score, last_word)."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).drop("mark")
