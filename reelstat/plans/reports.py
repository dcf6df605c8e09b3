"""Results written as files: key/value text reports and exported datasets."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions.formatting import double_text
from reelstat.plans.activity import utc_day
from reelstat.plans.catalogue import movie_catalogue, titles
from reelstat.plans.exports import PARSED_CTE, classify_lines, merge_rating_exports, rating_line_errors
from reelstat.plans.favourites import likes_from_favourites, titles_by_likes, top_movie_per_user
from reelstat.plans.ratings import avg_rating_per_user
from reelstat.session import checkpoint_dir, scratch_path
from reelstat.sources import months, pairs, tables, versioned

NULL_MONTH = "__null__"


def user_averages_text(ratings: DataFrame) -> DataFrame:
    """``line`` = user id TAB shortest-decimal mean, ordered by user id."""
    means = avg_rating_per_user(ratings)
    line = F.concat(F.col("user_id").cast("string"), F.lit("\t"), double_text(F.col("avg_rating")))
    return means.orderBy("user_id").select(line.alias("line"))


def write_user_averages(ratings: DataFrame, output: str) -> None:
    pairs.write_lines(user_averages_text(ratings), output)


def with_month(ratings: DataFrame) -> DataFrame:
    month = F.coalesce(F.date_format(utc_day(F.col("ts")), "yyyy-MM"), F.lit(NULL_MONTH))
    return ratings.select("user_id", "movie_id", "rating", "ts", month.alias("month"))


def write_ratings_by_month(ratings: DataFrame, output: str) -> None:
    """Write one folder per month; rewriting replaces only the months present, each in one step."""
    months.write_months(with_month(ratings), output)


def read_ratings_by_month(spark: SparkSession, path: str) -> DataFrame:
    return months.read_months(spark, path)


def add_to_months(lines: DataFrame, dataset: str, quarantine: str) -> DataFrame:
    """Add the valid ratings of export lines to their months, and return the whole dataset.

    Only months with new lines are rewritten, from what they hold and the new rows.
    Malformed lines go to the quarantine table. Nothing is merged, so adding the same lines
    again repeats them.
    """
    spark = lines.sparkSession
    checkpoint_dir(spark)
    classified = classify_lines(lines).where(F.col("kind").isin("valid", "rejected")).checkpoint()
    set_aside(classified.where("kind = 'rejected'"), quarantine)
    new = with_month(classified.where("kind = 'valid'"))
    touched = {r.month for r in new.select("month").distinct().collect()}
    months.write_months(months.read_months(spark, dataset, touched).unionByName(new), dataset)
    return months.read_months(spark, dataset)


def set_aside(rejected: DataFrame, quarantine: str) -> None:
    """Put malformed lines (file, line_no, value, reason) into the quarantine table, each once."""
    known = versioned.read_latest(rejected.sparkSession, quarantine)
    errors = rejected.select("file", "line_no", "value", "reason")
    versioned.write_next(errors if known is None else known.unionByName(errors).distinct(), quarantine)


def write_likes_report(ratings: DataFrame, movies: DataFrame, root: str, separator: str = " ") -> str:
    """The flagship report as three stages, each a result the next one reads back.

    * ``intermediate/intermediate1``: favourites, ``user_id<TAB>movie_id``;
    * ``intermediate/intermediate2``: likes, ``movie_id<TAB>likes``;
    * ``output``: ``likes<TAB>titles`` sorted by likes.

    The run refuses to start if ``output`` exists; a failing stage leaves the
    earlier stages' results in place.
    """
    spark = ratings.sparkSession
    fav_path = os.path.join(root, "intermediate", "intermediate1")
    likes_path = os.path.join(root, "intermediate", "intermediate2")
    out_path = os.path.join(root, "output")
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(out_path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm_path):
        raise FileExistsError(out_path)
    pairs.write_pairs(top_movie_per_user(ratings), "user_id", "movie_id", fav_path)
    fav = pairs.read_pairs(spark, fav_path, "user_id", "long", "movie_id", "long")
    pairs.write_pairs(likes_from_favourites(fav), "movie_id", "likes", likes_path)
    likes = pairs.read_pairs(spark, likes_path, "movie_id", "long", "likes", "long")
    report = titles_by_likes(likes, titles(movies), separator)
    pairs.write_pairs(report, "likes", "titles", out_path)
    return out_path


def load_rating_exports(lines: DataFrame, ratings_out: str, quarantine_out: str) -> None:
    """Append valid lines to the typed ratings table and malformed ones to quarantine.

    The classification is materialised once (to the session's checkpoint
    folder) so both outputs come from one pass over the export lines.
    """
    c = classify_lines(lines).checkpoint(eager=True)
    (c.where(F.col("kind") == "valid").select("file", "line_no", "user_id", "movie_id", "rating", "ts")
       .write.mode("append").parquet(ratings_out))
    (c.where(F.col("kind") == "rejected").select("file", "line_no", "value", "reason")
       .write.mode("append").parquet(quarantine_out))


def upsert_catalogue(spark: SparkSession, movies: DataFrame, catalogue_path: str) -> DataFrame:
    """Fold a new catalogue export into the stored catalogue, newer lines winning.

    The stored catalogue is written as numbered versions under
    ``catalogue_path``; a run reads the newest complete version, merges, and
    writes the next one, so a failed run leaves the previous version intact.
    """
    current = versioned.read_latest(spark, catalogue_path)
    incoming = movie_catalogue(movies)
    if current is not None:
        ranked = (incoming.withColumn("__new", F.lit(True))
                  .unionByName(current.withColumn("__new", F.lit(False))))
        incoming = (ranked.groupBy("movie_id")
                    .agg(F.max(F.struct("__new", "line_no", "title", "genres")).alias("r"))
                    .select("movie_id", "r.title", "r.genres", "r.line_no"))
    return versioned.write_next(incoming, catalogue_path)


def merge_into_store(spark: SparkSession, store_path: str, lines: DataFrame,
                     initial_store: DataFrame | None = None, quarantine_path: str | None = None) -> DataFrame:
    """Upsert valid export lines into the versioned ratings store, malformed ones into quarantine.

    New pairs are inserted and changed pairs replaced; the merged table is
    written as the store's next version. Re-running with the same lines changes
    neither table, and a failed run leaves the store unchanged.
    """
    if quarantine_path:
        set_aside(rating_line_errors(lines), quarantine_path)
    current = versioned.read_latest(spark, store_path)
    if current is None:
        current = initial_store
    if current is None:
        current = spark.createDataFrame([], "user_id long, movie_id long, rating double, ts long")
    merged = merge_rating_exports(current.select("user_id", "movie_id", "rating", "ts"), lines)
    return versioned.write_next(merged, store_path)


def user_averages_text_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_averages_text(tables.ratings(spark, tables_dir))


def ratings_by_month_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ratings by month into a fresh folder and read them back."""
    dataset = scratch_path(spark, f"ratings-by-month-{uuid.uuid4().hex}")
    write_ratings_by_month(tables.ratings(spark, tables_dir), dataset)
    return read_ratings_by_month(spark, dataset)


def refresh_month_export_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the ratings by month, add the export lines to their months, and read all of it back."""
    root = scratch_path(spark, f"month-refresh-{uuid.uuid4().hex}")
    write_ratings_by_month(tables.ratings(spark, tables_dir), f"{root}/months")
    return add_to_months(tables.rating_lines(spark, tables_dir), f"{root}/months", f"{root}/quarantine")


# -- reference SQL (DuckDB) -----------------------------------------------------

USER_AVERAGES_TEXT_SQL = """SELECT CAST(user_id AS VARCHAR) || chr(9) ||
  CASE WHEN avg(rating) IS NULL THEN 'null' WHEN isnan(avg(rating)) THEN 'NaN' ELSE CAST(avg(rating) AS VARCHAR) END AS line
FROM ratings GROUP BY user_id"""

RATINGS_BY_MONTH_EXPORT_SQL = """SELECT user_id, movie_id, rating, ts,
  coalesce(strftime(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER), '%Y-%m'), '__null__') AS month
FROM ratings"""

MONTH_OF_TS = """CASE WHEN ts >= -62135596800 AND ts < 253402300800
  THEN strftime(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER), '%Y-%m') ELSE '__null__' END"""

REFRESH_MONTH_EXPORT_SQL = f"""WITH {PARSED_CTE}, everything AS (
  SELECT user_id, movie_id, rating, ts FROM ratings
  UNION ALL
  SELECT user_id, movie_id, rating, ts FROM c WHERE kind = 'valid'
)
SELECT *, {MONTH_OF_TS} AS month FROM everything"""
