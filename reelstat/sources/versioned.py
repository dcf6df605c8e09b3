"""Tables kept as numbered versions, for stores that are rewritten by merges.

A version folder ``v=<n>`` is complete once Spark's ``_SUCCESS`` marker is in
it. Readers take the highest complete version, so a writer that fails midway
never exposes a partial table, and the next writer passes over what it left. A
write that would repeat the latest version's rows adds no version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.session import checkpoint_dir


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _versions(spark: SparkSession, root: str) -> dict[int, bool]:
    """The version numbers under ``root``, and whether each is complete."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return {}
    names = {status.getPath().getName(): status.getPath() for status in fs.listStatus(p)}
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return {int(name[2:]): fs.exists(marker(path, "_SUCCESS")) for name, path in names.items()
            if name.startswith("v=") and name[2:].isdigit()}


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    return sorted(v for v, complete in _versions(spark, root).items() if complete)


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    versions = complete_versions(spark, root)
    if not versions:
        return None
    return spark.read.parquet(f"{root}/v={versions[-1]}")


def _content(df: DataFrame) -> tuple:
    """Row count and hash total: equal for equal rows in any order."""
    return tuple(df.agg(F.count("*"), F.sum(F.xxhash64(*df.columns).cast("decimal(38,0)"))).first())


def write_next(df: DataFrame, root: str) -> DataFrame:
    """Write ``df`` as the next version and return the latest one."""
    spark = df.sparkSession
    latest = read_latest(spark, root)
    checkpoint_dir(spark)
    df = df.checkpoint()
    if latest is not None and latest.columns == df.columns and _content(latest) == _content(df):
        return latest
    target = f"{root}/v={max(_versions(spark, root), default=-1) + 1}"
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
