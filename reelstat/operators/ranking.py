"""A global row number over a total order, without gathering rows on one task.

``Window.orderBy`` with no partition moves every row to a single task. Here
the rows are range-partitioned by the order instead (Spark samples the keys to
cut balanced ranges), sorted within each partition, numbered there, and
written to the shared checkpoint folder; the only global step is a running
sum over one row count per partition, a table whose size is the number of
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelstat.session import checkpoint_dir

PARTITION_SHIFT = 33  # monotonically_increasing_id puts the partition id above bit 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position of each row in ``order`` (which must be total)."""
    spark = df.sparkSession
    checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The partition numbers depend on range bounds sampled when the shuffle
    # runs; the numbered rows are checkpointed so that the per-partition counts
    # and the rows they are joined back to come from one and the same run.
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
                .withColumn("__pid", F.spark_partition_id())
                .withColumn("__pos", F.monotonically_increasing_id() - F.shiftleft(F.col("__pid").cast("long"), PARTITION_SHIFT))
                .checkpoint(eager=True))
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select("__pid", (F.sum("__n").over(Window.orderBy("__pid")) - F.col("__n")).alias("__before"))
    return (ranged.join(F.broadcast(offsets), "__pid")
                  .withColumn(name, F.col("__before") + F.col("__pos") + 1)
                  .drop("__pid", "__pos", "__before"))
