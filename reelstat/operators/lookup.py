"""Many-to-one lookups against the catalogue.

The lookup side is never forced into a broadcast: the catalogue grows with the
data, so its size is not bounded in advance. Adaptive execution measures the
lookup side once its shuffle stage has run and switches to a broadcast hash
join only when it is under ``spark.sql.adaptive.autoBroadcastJoinThreshold``;
otherwise the join stays a sort-merge join, with skewed partitions split.
Aggregation always happens before the lookup, so only winners are joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def with_columns_of(df: DataFrame, lookup: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Left join ``columns`` of ``lookup`` (unique on ``key``) onto ``df``."""
    return df.join(lookup.select(key, *columns), on=key, how="left")
