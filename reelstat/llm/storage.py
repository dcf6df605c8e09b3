"""Intermediate tables of the corpus jobs, and how they are sent to Python and to joins."""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.stored import fresh_folder, setting, written

__all__ = ["fresh_folder", "sized_broadcast", "small_batches", "written"]


def small_batches(spark: SparkSession, rows: int = 1000) -> AbstractContextManager[None]:
    """Send Python ``rows`` rows at a time in jobs started here, for rows that hold whole texts."""
    return setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(rows))


def sized_broadcast(df: DataFrame, max_rows: int = 2_000_000) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else as it is.

    So whole texts that are joined with a few numbers stay where they are instead of going
    through shuffle files. Counting reads ``df``, so it should be a written table of one or
    two numbers a row.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
