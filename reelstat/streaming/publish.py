"""Per-batch publication of streaming results, and reading them back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def batch_path(root: str, batch_id: int) -> str:
    return os.path.join(root, f"batch={batch_id}")


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one batch's rows; a re-run of the same batch replaces them."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_appended(spark: SparkSession, root: str, schema: str, before: int | None = None) -> DataFrame:
    """All rows of an append-only published result (optionally of batches < ``before``)."""
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema + ", batch long").parquet(root)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df.drop("batch")


def read_upserted(spark: SparkSession, root: str, schema: str, key: list[str]) -> DataFrame:
    """Current rows of an upsert-published result: per key, the latest batch's row."""
    if not _exists(spark, root):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(schema + ", batch long").parquet(root)
    others = [c for c in df.columns if c not in key and c != "batch"]
    latest = F.max(F.struct("batch", *others)).alias("r")
    return df.groupBy(*key).agg(latest).select(*key, *[F.col(f"r.{c}").alias(c) for c in others])
