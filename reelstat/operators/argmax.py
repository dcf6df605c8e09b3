"""Grouped arg-max with a deterministic winner.

``best_per_key`` keeps, for each key, the item holding the largest score, ties
going to the smallest item. It is two hash aggregates: first the smallest item
per (key, score), then, per key, the item of the largest score -- which is now
unique within the key, so ``max_by`` has exactly one candidate. Both phases
aggregate partially in the map tasks, so a key holding a third of all rows
sends only a few rows per task across the network, and the first shuffle
spreads a hot key over reducers by score. Null and NaN scores never compete;
a key left without scores gives no row. The result does not depend on row
order or partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def usable(score: Column) -> Column:
    """True for a score that is neither null nor NaN."""
    return score.isNotNull() & ~F.isnan(score)


def best_per_key(df: DataFrame, key: str, item: str, score: str,
                 keep_score: bool = False) -> DataFrame:
    """One row per ``key``: the ``item`` with the largest ``score`` (ties: smallest item)."""
    per_score = (df.where(usable(F.col(score)))
                   .groupBy(key, score).agg(F.min(item).alias(item)))
    best = per_score.groupBy(key).agg(F.max_by(item, score).alias(item), F.max(score).alias(score))
    cols = [key, item] + ([score] if keep_score else [])
    return best.select(*cols)
