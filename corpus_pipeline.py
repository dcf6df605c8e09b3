"""Prepare a document corpus for training: filter, deduplicate, decontaminate, encode.

Each stage takes (spark, docs, tables_dir) and works on every document that the
stage before it kept. Null texts count as empty; they and empty texts pass every
stage. An empty table stays empty. ``run`` writes each stage's result as Parquet to the shared
checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.llm import contamination, near_duplicates, pieces, repeats, toxicity
from reelstat.llm.arrow import free_name
from reelstat.llm.storage import sized_broadcast, written


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop toxic documents, by a lexicon learned from the labelled ones."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity.without_toxic(docs, toxicity.learn(docs, labels))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: the one with the smallest id, a null id last.

    Rows are told apart by a hash of their id and text, so rows with one id, or with none, are
    judged each by its text. Of repeated rows one stays. Documents without words all stay. Texts
    are neither copied nor shuffled, but for those of repeated rows.
    """
    name = free_name(docs, "row")
    row = F.xxhash64("doc_id", "text")
    groups = near_duplicates.near_duplicates(docs.select(row.alias("doc_id"), "text")).where("n_shingles > 0").groupBy(
        F.col("doc_id").alias(name)).agg(F.count("*").alias("times"), F.min("component_id").alias("group"))
    own = docs.select(row.alias(name), F.col("doc_id").alias("own_id")).distinct()
    members = written(own.join(groups, name), "group-members")
    first = members.groupBy("group").agg(F.min(F.struct(F.col("own_id").isNull(), "own_id", name)).alias("first"))
    judged = members.join(first, "group").select(name, "times", (F.col(name) == F.col(f"first.{name}")).alias("stays"))
    listed = written(judged.where("times > 1 or not stays"), "copies")
    repeated = listed.where("stays").select(name)
    keyed = docs.withColumn(name, row)
    kept = keyed.join(sized_broadcast(listed.select(name)), name, "left_anti")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(sized_broadcast(repeated), name, "left_semi").dropDuplicates([name]))
    return kept.select([F.col(f"`{c}`") for c in docs.columns])


def cut_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut word sequences out of the texts that an earlier document has; n_chars follows the text.

    All other columns stay as they are, whatever their names.
    """
    others = F.struct(F.lit(0).alias("_"), *[F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")])
    cut = repeats.without_repeats(docs.select("doc_id", "text", others.alias("others")))
    length = F.when(F.col("n_removed") > 0, F.char_length("text")).otherwise(F.col("others.n_chars")) if "n_chars" in docs.columns else None
    return cut.select([F.col(c) if c in ("doc_id", "text") else length.cast(docs.schema[c].dataType).alias(c) if c == "n_chars"
                       else F.col(f"others.`{c}`") for c in docs.columns])


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, also in edited form. Each row is judged by its own text."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    row = F.xxhash64("doc_id", "text")
    found = contamination.contaminated(docs.select(row.alias("doc_id"), "text"), benchmark)
    name = free_name(docs, "row")
    leaked = written(found.select(F.col("doc_id").alias(name)).distinct(), "leaked")
    return docs.withColumn(name, row).join(leaked, name, "left_anti").select([F.col(f"`{c}`") for c in docs.columns])


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Add the token ids of every text as ``ids``, in place of a column of that name."""
    return pieces.encode(docs, pieces.Vocabulary.load(pieces.model_path()))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_text", cut_repeated_text),
    ("contamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name)
    return docs
