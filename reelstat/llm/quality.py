"""Quality rules whose cutoffs come with a guarantee.

Base rules drop very short texts and texts that mostly repeat themselves. Four
further measures (symbols, capitals, repeated lines, repeated word windows) get
a cutoff per stratum from labelled texts: the tightest for which an exact
binomial test shows that at most a stated share of good texts is rejected. The
error level is divided by the number of strata and measures; the cutoffs of one
measure are tested from the loosest on and the first failure ends the sequence,
which needs no further correction. Where too few labels exist to prove a cutoff,
the measure rejects nothing.

Everything is expressed with Spark's own column functions.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm.storage import written

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 8
# Candidate cutoffs of every measure (shares from 0 to 1), loosest first.
CUTS = [round(0.9 - 0.05 * i, 2) for i in range(14)] + [0.2, 0.16, 0.13, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02, 0.01]


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, also inside lambdas that read it per element."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words covered by the windows of ``window`` words that occur twice or more in the array.

    Windows are compared by a 64-bit hash. Equal ones are neighbours once sorted;
    each repeated window then covers the words up to the next one, at most its own.
    """
    def hashes(h: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(h) - window),
                           lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(window)]))

    def positions(s: Column) -> Column:
        same = F.filter(s, lambda x, i: (F.get(s, i - 1)["hash"] == x["hash"]) | (F.get(s, i + 1)["hash"] == x["hash"]))
        return F.array_sort(F.transform(same, lambda x: x["at"]))

    def covered(p: Column) -> Column:
        gaps = F.transform(p, lambda x, i: F.least(F.lit(window), F.coalesce(F.get(p, i + 1) - x, F.lit(window))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def repeats(h: Column) -> Column:
        placed = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(h)) < F.size(h), _bound(_bound(placed, positions), covered)).otherwise(0)

    hashed = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > window, _bound(_bound(hashed, hashes), repeats)).otherwise(0)


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text, and a column stratum) without text, with its counts.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``),
    n_capitals (A-Z), n_lines and n_dup_lines (lines with a word; equal to an
    earlier one), and n_repeat_words. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    split = docs.select("doc_id", "stratum", text.alias("text"),
                        F.array_remove(F.split(text, SPACE), "").alias("words"),
                        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    return split.select(
        "doc_id", "stratum", F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"))


def measures() -> dict[str, Column]:
    """The shares that are held against cutoffs; higher is worse."""
    return {name: F.col(count) / F.greatest(F.col(whole), F.lit(1)) for name, count, whole in (
        ("symbols", "n_symbols", "word_chars"), ("capitals", "n_capitals", "word_chars"),
        ("dup_lines", "n_dup_lines", "n_lines"), ("repeats", "n_repeat_words", "n_words"))}


def _log_factorial(n: Column) -> Column:
    """ln n! by Stirling's series, shifted by eight so that it is exact to about 1e-13 for small n too."""
    x = n + 9.0
    series = ((x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * x * x * x)
              + 1 / (1260 * x * x * x * x * x))
    shift = F.log(n + 1.0)
    for k in range(2, 9):
        shift += F.log(n + float(k))
    return series - shift


def binomial_tail(rejected: Column, n: Column, rate: float) -> Column:
    """P(X <= rejected) for X binomial with ``n`` trials and ``rate``, for rejected below the mean.

    The terms fall from ``rejected`` downwards; beyond some multiples of the
    standard deviation they add nothing a double can hold.
    """
    odds = math.log(rate / (1 - rate))
    first = (_log_factorial(n) - _log_factorial(rejected) - _log_factorial(n - rejected)
             + rejected * math.log(rate) + (n - rejected) * math.log(1 - rate))
    steps = F.least(rejected, F.ceil(60 + 40 * F.sqrt(rejected))).cast("int")
    start = F.struct(first.alias("log"), F.exp(first).alias("total"))

    def lower(state: Column, i: Column) -> Column:
        log = state["log"] + F.log((rejected - i + 1) / (n - rejected + i)) - odds
        return F.struct(log.alias("log"), (state["total"] + F.exp(log)).alias("total"))

    return F.when(steps < 1, F.exp(first)).otherwise(
        F.aggregate(F.sequence(F.lit(1), F.greatest(steps, F.lit(1))), start, lower, lambda state: state["total"]))


def cutoffs(counted: DataFrame, labels: DataFrame, false_rejections: float = 0.05, error: float = 0.05) -> DataFrame:
    """(stratum, one column per measure): the tightest proven cutoffs, null where none is.

    ``labels`` is (doc_id, quality); texts of quality 1 are good. In each stratum
    all measures together reject at most the share ``false_rejections`` of good
    texts, with an error probability of ``error`` over all strata and measures.
    """
    shares = measures()
    good = labels.where("quality = 1").select("doc_id").distinct()
    long = counted.join(good, "doc_id").select("stratum", F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), share.alias("share")) for name, share in shares.items()])).alias("m"))
    grid = F.array(*[F.lit(c) for c in CUTS])
    # Cutoffs below a text's share reject it: those from this place of the grid on.
    place = F.size(F.filter(grid, lambda c: F.col("m.share") <= c))
    counts = long.groupBy("stratum", F.col("m.measure").alias("measure"), place.alias("place")).count()
    tested = (counts.groupBy("stratum", "measure").agg(F.collect_list(F.struct("place", "count")).alias("counts"),
                                                       F.sum("count").alias("n"))
              .select("stratum", "measure", "n", "counts", F.posexplode(grid).alias("i", "cut"))
              .withColumn("rejected", F.aggregate("counts", F.lit(0).cast("long"), lambda total, c:
                          total + F.when(c["place"] <= F.col("i"), c["count"]).otherwise(0))))
    rate = false_rejections / len(shares)
    level = error / len(shares) / max(1, counts.select("stratum").distinct().count())
    proven = (F.col("rejected") < F.col("n") * rate) & (binomial_tail(F.col("rejected"), F.col("n"), rate) <= level)
    sequence = (tested.groupBy("stratum", "measure")
                .agg(F.array_sort(F.collect_list(F.struct("i", "cut", proven.alias("proven")))).alias("tests")))
    first_failure = F.aggregate("tests", F.lit(len(CUTS)), lambda least, t:
                                F.when(~t["proven"], F.least(least, t["i"])).otherwise(least))
    chosen = F.get(F.col("tests"), first_failure - 1)["cut"]
    return sequence.select("stratum", "measure", chosen.alias("cut")).groupBy("stratum").pivot(
        "measure", list(shares)).agg(F.first("cut"))


def judge(counted: DataFrame, cuts: DataFrame) -> DataFrame:
    """``counted`` with base_failed and kept: whether neither the base rules nor a proven cutoff reject it."""
    limits = cuts.select("stratum", *[F.col(name).alias(f"{name}_cut") for name in measures()])
    over = [F.coalesce(share > F.col(f"{name}_cut"), F.lit(False)) for name, share in measures().items()]
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rejected = over[0]
    for x in over[1:]:
        rejected = rejected | x
    return (counted.join(limits, "stratum", "left").withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~rejected))


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document, one stratum per language: its counts, base_failed and kept."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    counted = written(measured(docs.select("doc_id", "text", F.coalesce("lang", F.lit("und")).alias("stratum"))),
                      "text-measures")
    return judge(counted, written(cutoffs(counted, labels), "cutoffs")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
