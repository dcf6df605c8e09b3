"""Ordered gathering of a group's strings into one text.

Some reports turn a whole group into one string (all titles with one like
count, all first lines of every file). The output shape makes that row as large
as its group, but the work to build it need not sit on one task: rows are first
joined within chunks that are contiguous in the ordering and bounded in size,
on many tasks, and only the chunk texts, already in order, meet in the final
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ordered_text(df: DataFrame, key: str, order: str, value: str, separator: str,
                 chunk: Column, null_text: str | None = None) -> DataFrame:
    """One row per ``key`` with ``text``: ``value`` joined by ``separator`` in ``order``.

    ``chunk`` must be monotone in ``order`` (a larger order never has a smaller
    chunk), so that ordering chunks then rows within them orders the whole group.
    ``null_text`` replaces null values; without it nulls are skipped.
    """
    item = F.coalesce(F.col(value), F.lit(null_text)) if null_text is not None else F.col(value)
    part = (df.select(F.col(key), chunk.alias("__chunk"), F.col(order).alias("__order"),
                      item.alias("__value"))
              .groupBy(key, "__chunk")
              .agg(F.array_sort(F.collect_list(F.struct("__order", "__value"))).alias("__items"),
                   F.count(F.lit(1)).alias("__n")))
    part = part.select(key, "__chunk", "__n",
                       F.array_join(F.col("__items.__value"), separator).alias("__text"))
    return (part.groupBy(key)
                .agg(F.array_sort(F.collect_list(F.struct("__chunk", "__text"))).alias("__parts"),
                     F.sum("__n").alias("n_items"))
                .select(F.col(key), F.array_join(F.col("__parts.__text"), separator).alias("text"),
                        F.col("n_items")))


def ordered_array(df: DataFrame, key: str, order: str, chunk: Column) -> DataFrame:
    """One row per ``key`` with ``items``: the distinct ``order`` values, sorted.

    As ``ordered_text``, each chunk (monotone in ``order``) is collected and
    sorted on its own task, and the final row concatenates the sorted chunks.
    """
    part = (df.select(F.col(key), chunk.alias("__chunk"), F.col(order).alias("__v"))
              .groupBy(key, "__chunk")
              .agg(F.array_sort(F.collect_set("__v")).alias("__items")))
    return (part.groupBy(key)
                .agg(F.array_sort(F.collect_list(F.struct("__chunk", "__items"))).alias("__parts"))
                .select(F.col(key), F.flatten(F.col("__parts.__items")).alias("items")))
