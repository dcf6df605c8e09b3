"""Newest row per key, for exports where a later line replaces an earlier one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_per_key(df: DataFrame, key: str, order: str, columns: list[str]) -> DataFrame:
    """For each ``key`` keep ``columns`` of the row with the largest ``order``.

    ``order`` must be unique per row (or equal only on copies of a row), so the
    winner is well defined. Planned as one aggregate with a partial phase.
    """
    row = F.struct(F.col(order).alias("__order"), *[F.col(c) for c in columns])
    return (df.groupBy(key)
              .agg(F.max(row).alias("__row"))
              .select(F.col(key), *[F.col(f"__row.{c}").alias(c) for c in columns]))
