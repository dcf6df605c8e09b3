"""Exact medians that scale to a group holding a large share of all rows.

Collecting a group's values on one task does not survive a hot key. Instead the
values are counted per (key, value) first -- a hash aggregate with a partial
phase, whose output is bounded by the number of distinct values per key -- and
the middle ranks are located with running sums over that small histogram.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_median(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per ``key`` with ``median`` and ``n`` over its non-null, non-NaN values.

    The median is the middle value, or the mean of the two middle values when
    the count is even.
    """
    hist = (df.where(F.col(value).isNotNull() & ~F.isnan(value))
              .groupBy(key, value).agg(F.count(F.lit(1)).alias("__c")))
    w = Window.partitionBy(key).orderBy(value)
    ranked = (hist.withColumn("__upto", F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
                  .withColumn("__n", F.sum("__c").over(Window.partitionBy(key))))
    lo = F.floor((F.col("__n") - 1) / 2)
    hi = F.floor(F.col("__n") / 2)
    before = F.col("__upto") - F.col("__c")

    def holds(rank):
        return (before <= rank) & (rank < F.col("__upto"))

    return (ranked.groupBy(key)
                  .agg(F.max(F.when(holds(lo), F.col(value))).alias("__lo"),
                       F.max(F.when(holds(hi), F.col(value))).alias("__hi"),
                       F.max("__n").alias("n"))
                  .select(key, ((F.col("__lo") + F.col("__hi")) / 2).alias("median"), "n"))
