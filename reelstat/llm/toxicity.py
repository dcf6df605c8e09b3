"""Toxicity scores from a learned, weighted lexicon.

Texts are folded first: lower case, look-alike letters of other alphabets and
digits or signs standing for letters become plain letters. An Aho-Corasick
automaton then finds every lexicon term at the start of a word; terms of two or
three letters must be the whole word. The weights
found are divided by the length of the text, so that one mild word in a long
text counts less than in a short one. Terms inside an exception phrase (such as
"trash can") do not count.

The lexicon is learned from labelled texts: word beginnings and short words that
occur in toxic texts far more often than chance allows. Learning reads a bounded sample of
labelled texts; scoring reads every text whole.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.arrow import free_name, texts, with_columns
from reelstat.llm.folds import held_out

# Letters of other alphabets, digits and signs that stand for a Latin letter.
LOOKALIKES = str.maketrans({
    "а": "a", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "о": "o", "р": "p", "ѕ": "s", "т": "t",
    "у": "y", "х": "x", "к": "k", "м": "m", "в": "b", "н": "h",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x",
    "0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i",
})
# Harmless phrases that hold words which insult elsewhere.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "clownfish", "circus clown", "sore loser")

WORD = re.compile(r"[^\W_]+")
CLOSING = re.compile(r"!+(?![^\W_]|[@$!])")  # exclamation marks that end a word and stand for no letter
SHORTEST, LONGEST = 4, 12  # characters of a word beginning
WHOLE = " "  # ends the terms of two or three letters


@dataclass(frozen=True)
class Lexicon:
    """Terms with their weights, exception phrases, and the rate that scores 0.5."""

    weights: dict[str, float]
    exceptions: tuple[str, ...]
    cut: float


def fold(text: str) -> str:
    return CLOSING.sub(lambda m: "." * len(m[0]), text.lower()).translate(LOOKALIKES)


def _labelled(docs: DataFrame, labels: DataFrame, toxic_rows: int, clean_rows: int) -> DataFrame:
    """(text, toxic) of a bounded sample of the labelled training documents.

    The ids with the smallest hashes are taken, so the sample does not depend on
    row order. At most ``toxic_rows + clean_rows`` ids are broadcast.
    """
    known = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out())
             .groupBy(F.col("doc_id").alias("labelled_id")).agg(F.max("toxic").alias("toxic")))
    order = F.xxhash64("labelled_id")
    chosen = (known.where("toxic = 1").orderBy(order).limit(toxic_rows)
              .union(known.where("toxic = 0").orderBy(order).limit(clean_rows)))
    rows = docs.select(F.col("doc_id").alias("labelled_id"), "text").where(F.col("text").isNotNull())
    return rows.join(F.broadcast(chosen), "labelled_id").select("text", "toxic")


def _terms(words: set[str]) -> set[str]:
    """The beginnings of longer words, and the words of two or three letters."""
    return ({w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)}
            | {w + WHOLE for w in words if 2 <= len(w) < SHORTEST})


def _term_counts(sample: DataFrame, wanted: frozenset[str] | None) -> DataFrame:
    """(term, n): texts holding each term, near copies of one text counted once.

    Texts whose smallest hashed word triple is the same count as copies.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, marks = [], []
            for text in texts(batch):
                words = WORD.findall(fold(text))
                mark = min((zlib.crc32(" ".join(words[i:i + 3]).encode()) for i in range(max(1, len(words) - 2))))
                found = _terms(set(words))
                found = found if wanted is None else found & wanted
                terms += found
                marks += [mark] * len(found)
            yield pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(marks, pa.int64())],
                                             ["term", "mark"])

    return (sample.select("text").mapInArrow(run, "term string, mark long")
            .distinct().groupBy("term").agg(F.count("*").alias("n")))


def _beyond_chance(toxic: int, clean: int, share: float, trials: int) -> bool:
    """Whether so many toxic texts among those holding a term are no accident.

    Chernoff's bound on the binomial tail, times the number of terms tried, must
    leave less than one accidental term to expect.
    """
    n = toxic + clean
    seen = toxic / n
    if seen <= share:
        return False
    rest = (1 - seen) * math.log((1 - seen) / (1 - share)) if clean else 0.0
    return -n * (seen * math.log(seen / share) + rest) + math.log(trials) < 0


def learn(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS, toxic_rows: int = 3000,
          clean_rows: int = 9000, max_terms: int = 50_000) -> Lexicon:
    """Learn a lexicon from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic).

    At most ``toxic_rows`` toxic and ``clean_rows`` clean texts are read, and the
    ``max_terms`` most frequent terms of toxic texts are tried. Held-out
    documents and labels other than 0 and 1 are not used. Without toxic or clean
    rows the lexicon is empty and every text scores 0.
    """
    sample = _labelled(docs, labels, toxic_rows, clean_rows).persist()
    try:
        sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
        if len(sizes) < 2:
            return Lexicon({}, exceptions, 1.0)
        toxic = dict(_term_counts(sample.where("toxic = 1"), None).where("n >= 3")
                     .orderBy(F.desc("n"), "term").limit(max_terms).collect())
        clean = dict(_term_counts(sample.where("toxic = 0"), frozenset(toxic)).collect())
        share = sizes[1] / (sizes[0] + sizes[1])
        weights: dict[str, float] = {}
        for term, n in sorted(toxic.items(), key=lambda t: (clean.get(t[0], 0) - t[1], -len(t[0]), t[0])):
            c = clean.get(term, 0)
            if (n >= 9 * c and _beyond_chance(n, c, share, len(toxic))
                    and not any(term.startswith(w) or w.startswith(term) for w in weights)):
                weights[term] = math.log((n + 0.5) / (sizes[1] + 1)) - math.log((c + 0.5) / (sizes[0] + 1))
        found = _rates(sample, Lexicon(weights, exceptions, 1.0)).select("toxic", "rate").collect()
        return Lexicon(weights, exceptions, _cut([r.rate for r in found if r.toxic == 1],
                                                 [r.rate for r in found if r.toxic == 0]))
    finally:
        sample.unpersist()


def _cut(toxic: list[float], clean: list[float]) -> float:
    """The rate that separates the classes best, well below the lowest toxic rate above it."""
    highs, lows = Counter(toxic), Counter(clean)
    best, cut, missed, wrong, below = -1.0, 1.0, 0, len(clean), 0.0
    for rate in sorted({*toxic, *clean}):
        if rate > 0 and 1 - missed / len(toxic) - wrong / len(clean) > best:
            best, cut = 1 - missed / len(toxic) - wrong / len(clean), max(math.sqrt(below * rate), rate / 10)
        missed, wrong, below = missed + highs[rate], wrong - lows[rate], rate
    return cut


def _rates(df: DataFrame, lexicon: Lexicon, name: str = "rate") -> DataFrame:
    """``df`` with a column ``name``: the weight of all terms found, per word of the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        find = ahocorasick.Automaton()
        for term, weight in lexicon.weights.items():
            word = term.removesuffix(WHOLE)
            find.add_word(word, (len(word), weight, word != term))
        for phrase in lexicon.exceptions:
            find.add_word(fold(phrase), (len(phrase), 0.0, False))
        if len(find):
            find.make_automaton()
        for batch in batches:
            rates = []
            for text in texts(batch):
                text, hits, harmless = fold(text), [], []
                for end, (size, weight, whole) in find.iter(text) if len(find) else ():
                    start = end - size + 1
                    if start and text[start - 1].isalnum() or whole and text[end + 1:end + 2].isalnum():
                        continue
                    if weight:
                        hits.append((start, weight))
                    else:
                        harmless.append((start, end))
                total = sum(w for s, w in hits if not any(a <= s <= b for a, b in harmless))
                rates.append(total / len(text.split()) if total else 0.0)
            yield [rates]

    return with_columns(df, f"{name} double", run)


def score(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``df`` (with a column text) and its toxicity: ``score`` from 0 to 1, ``predicted`` 1 from 0.5 on.

    Null and empty texts score 0. Repeated rows each get their score. Columns of
    ``df`` named rate, score or predicted are replaced.
    """
    rate = F.col("rate")
    return (_rates(df, lexicon).withColumn("score", rate / (rate + F.lit(lexicon.cut)))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")).drop("rate"))


def without_toxic(df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """The rows of ``df`` that are not toxic, with their columns unchanged."""
    name = free_name(df, "rate")
    return _rates(df, lexicon, name).where(F.col(name) < lexicon.cut).drop(name)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document: (doc_id, held_out, score, predicted)."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    lexicon = learn(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    return score(docs, lexicon).select("doc_id", held_out().alias("held_out"), "score", "predicted")
