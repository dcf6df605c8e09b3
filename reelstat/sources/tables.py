"""Load the service's Parquet tables with their declared schemas.

Reading with an explicit schema means no inference job and no drift: a column
that a query does not use is pruned from the scan, and filters on the columns
it does use are pushed into the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from reelstat.sources import schemas


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(tables_dir, name))


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "ratings")


def movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "movies")


def rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "rating_lines")


def text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "text_files")


def panel_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load(spark, tables_dir, "panel_ratings")
