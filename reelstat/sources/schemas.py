"""Declared schemas. Nothing is ever inferred from the data."""

from pyspark.sql.types import (ArrayType, DoubleType, LongType, StringType,
                               StructField, StructType)

RATINGS = StructType([
    StructField("user_id", LongType()),
    StructField("movie_id", LongType()),
    StructField("rating", DoubleType()),
    StructField("ts", LongType()),
])

# The catalogue export as received: genres is the raw pipe-separated string and
# line_no the position of the line in the export (a larger line_no is newer).
MOVIES = StructType([
    StructField("movie_id", LongType()),
    StructField("title", StringType()),
    StructField("genres", StringType()),
    StructField("line_no", LongType()),
])

# The clean catalogue: one row per movie_id.
CATALOGUE = StructType([
    StructField("movie_id", LongType()),
    StructField("title", StringType()),
    StructField("genres", ArrayType(StringType())),
    StructField("line_no", LongType()),
])

RATING_LINES = StructType([
    StructField("file", StringType()),
    StructField("line_no", LongType()),
    StructField("value", StringType()),
])

TEXT_FILES = StructType([
    StructField("path", StringType()),
    StructField("body", StringType()),
])

LOADED_RATINGS = StructType([
    StructField("file", StringType()),
    StructField("line_no", LongType()),
    StructField("user_id", LongType()),
    StructField("movie_id", LongType()),
    StructField("rating", DoubleType()),
    StructField("ts", LongType()),
])

TABLES = {
    "ratings": RATINGS,
    "movies": MOVIES,
    "rating_lines": RATING_LINES,
    "text_files": TEXT_FILES,
    "panel_ratings": RATINGS,
}
