"""Streaming sources: whole text files and export lines from a landing folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions import lines as L


def qualified(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(p).toString()


def text_file_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming ``file, body``: each arriving file whole, in arrival order.

    ``file`` is the path relative to the landing folder. Files count whatever
    their modification time; by default Spark would skip those a week older
    than the newest.
    """
    reader = (spark.readStream.option("recursiveFileLookup", "true").option("maxFileAge", "36500d")
              .option("encoding", "UTF-8"))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    prefix = qualified(spark, landing).rstrip("/") + "/"
    uri = F.col("_metadata.file_path")
    rel = F.when(uri.startswith(prefix), F.expr(f"substring(_metadata.file_path, {len(prefix) + 1})")).otherwise(uri)
    return reader.text(landing, wholetext=True).select(rel.alias("file"), F.col("value").alias("body"))


def export_line_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Streaming ``file, line_no, value`` of arriving export files (CR kept)."""
    files = text_file_stream(spark, landing, files_per_batch)
    return (files.select("file", F.posexplode(L.raw_lines(F.col("body"))).alias("line_no", "value"))
                 .select("file", F.col("line_no").cast("long"), "value"))
