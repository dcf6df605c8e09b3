"""The ``key<TAB>value`` text result format, and reading it back.

Results are written unquoted, one pair per line, sorted by key, under a new
folder. The write fails if the folder exists, and Spark's commit protocol
writes the ``_SUCCESS`` marker only after every part file is in place, so a
reader that waits for the marker never sees a partial result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.formatting import value_text


def pair_lines(df: DataFrame, key: str, value: str, sort: str | None = None) -> DataFrame:
    """``line`` = key TAB value, ordered by ``sort`` (the key by default)."""
    types = dict(df.dtypes)
    line = F.concat(value_text(F.col(key), types[key]), F.lit("\t"), value_text(F.col(value), types[value]))
    return df.orderBy(sort or key).select(line.alias("line"))


def write_lines(lines: DataFrame, path: str) -> None:
    lines.write.mode("errorifexists").text(path)


def write_pairs(df: DataFrame, key: str, value: str, path: str, sort: str | None = None) -> None:
    write_lines(pair_lines(df, key, value, sort), path)


def read_pairs(spark: SparkSession, path: str, key: str, key_type: str, value: str, value_type: str,
               null_text: str | None = "null") -> DataFrame:
    """Read a pair result back with declared types; ``null_text`` reads as null.

    A report whose values are never null may hold that text as a value: pass None to keep it.
    """
    parts = F.split(F.col("value"), "\t", 2)

    def typed(c, t):
        return (c if null_text is None else F.when(c == null_text, F.lit(None)).otherwise(c)).cast(t)

    return spark.read.text(path).select(typed(parts[0], key_type).alias(key),
                                        typed(parts[1], value_type).alias(value))
