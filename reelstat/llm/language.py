"""Language identification by compression.

For each language a zstandard dictionary of raw content holds its most frequent
words. A text is compressed in short blocks with every dictionary; the language
whose dictionary gives the fewest bytes wins. Where the runner-up is close, the
answer is marked as not reliable.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.llm.arrow import arrow_schema, texts, with_columns
from reelstat.llm.folds import held_out

LETTERS = re.compile(r"[^\W\d_]+")
BLOCK_BYTES = 512
LEVEL = 6
UNKNOWN = "und"


def plain(text: str) -> str:
    """The words of a text in lower case, without digits and signs."""
    return " ".join(LETTERS.findall(text.lower()))


def learn(docs: DataFrame, docs_each: int = 400, dictionary_bytes: int = 60_000, max_languages: int = 200) -> dict[str, bytes]:
    """A dictionary for each language of ``docs`` (doc_id, text, lang), the most frequent words last.

    Learns from at most ``docs_each`` documents of each of the ``max_languages``
    most frequent languages, those with the smallest hashed ids. Held-out
    documents and null languages are not used.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out())
    common = known.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).select("lang")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (known.select("lang", "doc_id").join(F.broadcast(common), "lang")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= docs_each)
              .select("lang", "doc_id").distinct())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter((lang, word) for lang, text in zip(batch.column(0).to_pylist(), texts(batch))
                             for word in plain(text).split())
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in counts], pa.string()),
                                              pa.array([k[1] for k in counts], pa.string()),
                                              pa.array(counts.values(), pa.int64())], schema=schema)

    schema = arrow_schema("lang string, word string, n long")
    words = (known.join(F.broadcast(chosen), ["lang", "doc_id"]).select("lang", "text")
             .mapInArrow(run, "lang string, word string, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")))
    frequent = Window.partitionBy("lang").orderBy(F.desc("n"), "word")
    most = dictionary_bytes // 5
    top = words.withColumn("place", F.row_number().over(frequent)).where(F.col("place") <= most)
    out: dict[str, list[str]] = {}
    for row in top.orderBy("lang", "place").select("lang", "word").collect():
        out.setdefault(row.lang, []).append(row.word)
    return {lang: " ".join(reversed(found)).encode()[-dictionary_bytes:] for lang, found in out.items()}


def identify(df: DataFrame, dictionaries: dict[str, bytes], narrow: float = 0.01) -> DataFrame:
    """``df`` (with a column text) and its language: lang_pred, score from 0 to 1, and reliable.

    ``reliable`` is false where the runner-up needs less than the share ``narrow``
    more bytes. Null texts and texts without a letter are ``und`` with score 0, as
    is everything if no language is known. Columns with the added names are replaced.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        packers = {lang: zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT),
            write_content_size=False, write_checksum=False, write_dict_id=False) for lang, content in dictionaries.items()}

        def one(text: str) -> tuple[str, float, bool]:
            if not packers or not any(c.isalpha() for c in text):
                return UNKNOWN, 0.0, False
            content = plain(text).encode()
            blocks = [content[i:i + BLOCK_BYTES] for i in range(0, len(content), BLOCK_BYTES)]
            sizes = {lang: sum(len(p.compress(b)) for b in blocks) for lang, p in packers.items()}
            (best, least), *others = sorted(sizes.items(), key=lambda s: (s[1], s[0]))
            score = 1 / (1 + sum(math.exp((least - size) / (1 + 0.01 * least)) for _, size in others))
            return best, score, not others or others[0][1] >= least * (1 + narrow)

        for batch in batches:
            found = [one(text) for text in texts(batch)]
            yield [[f[i] for f in found] for i in range(3)]

    return with_columns(df, "lang_pred string, score double, reliable boolean", run)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the language of every document: (doc_id, held_out, lang_pred, score, reliable)."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = identify(docs.select("doc_id", "text"), learn(docs))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "reliable")
