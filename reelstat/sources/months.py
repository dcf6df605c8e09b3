"""A dataset kept by month, in which each month is replaced in one step.

The rows of a month lie in ``month=<month>/v=<n>``, and readers take the highest ``n``
of every month. New rows are written beside the dataset first; a month changes when its
finished folder is moved into place, so readers see it as it was or as it is now. What
earlier versions held stays until it is deleted by hand, for readers that began before.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "user_id long, movie_id long, rating double, ts long, month string"


def _filesystem(spark: SparkSession, path: str):
    to_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return to_path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), to_path


def _numbered(fs, folder) -> dict[int, str]:
    """The finished versions in a month's folder."""
    found = [status.getPath() for status in fs.listStatus(folder)] if fs.exists(folder) else []
    return {int(p.getName()[2:]): p.toString() for p in found if p.getName().startswith("v=") and p.getName()[2:].isdigit()}


def month_folders(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder that holds each month's current rows."""
    fs, to_path = _filesystem(spark, root)
    if not fs.exists(to_path(root)):
        return {}
    months = [status.getPath() for status in fs.listStatus(to_path(root)) if status.getPath().getName().startswith("month=")]
    versions = {p.getName().removeprefix("month="): _numbered(fs, p) for p in months}
    return {month: found[max(found)] for month, found in versions.items() if found}


def read_months(spark: SparkSession, root: str, months: set[str] | None = None) -> DataFrame:
    """The rows of the dataset, or of some of its months."""
    folders = [f for month, f in month_folders(spark, root).items() if months is None or month in months]
    if not folders:
        return spark.createDataFrame([], SCHEMA)
    return spark.read.schema(f"{SCHEMA}, v int").option("basePath", root).parquet(*folders).drop("v")


def write_months(rows: DataFrame, root: str) -> None:
    """Replace the months that ``rows`` has; the others keep their files.

    Rows are dealt by month, large months over several tasks, so that a task writes few
    files. All months are finished before the first one is moved into place.
    """
    spark = rows.sparkSession
    fs, to_path = _filesystem(spark, root)
    unfinished = f"{root}/_{uuid.uuid4().hex}"  # readers pass over names that start with _
    rows.hint("rebalance", F.col("month")).write.partitionBy("month").parquet(unfinished)
    for status in fs.listStatus(to_path(unfinished)):
        month = status.getPath().getName()
        if month.startswith("month="):
            folder = to_path(f"{root}/{month}")
            target = to_path(folder, f"v={max(_numbered(fs, folder), default=-1) + 1}")
            fs.mkdirs(folder)
            if not fs.rename(status.getPath(), target):
                raise OSError(f"could not move {status.getPath()} to {target}")
    fs.delete(to_path(unfinished), True)
