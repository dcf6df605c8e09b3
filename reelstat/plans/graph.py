"""Communities of users and movies linked by ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.components import bipartite_components
from reelstat.sources import tables


def user_movie_components(ratings: DataFrame) -> DataFrame:
    """Per user: the smallest user id of its component and the component's size.

    Every ratings row is an edge, whatever its rating value.
    """
    comp = bipartite_components(ratings.select("user_id", "movie_id"), "user_id", "movie_id")
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_users"))
    return comp.join(sizes, "component").select(
        "user_id", F.col("component").alias("component_id"), "component_users")


def user_movie_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_movie_components(tables.ratings(spark, tables_dir))
