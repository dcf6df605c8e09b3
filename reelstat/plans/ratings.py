"""Statistics over the ratings table: means, medians, spreads and data quality.

Every row counts as it stands unless a query says otherwise: exact repeats and
re-ratings of a movie are separate rows. A *usable* rating is neither null nor
NaN. All aggregates here are hash aggregates with a partial phase, so the
blockbuster movie (about a tenth of all rows) is reduced in every map task
before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.operators.argmax import usable
from reelstat.operators.dealing import dealt
from reelstat.operators.lookup import with_columns_of
from reelstat.operators.quantiles import exact_median
from reelstat.operators.ranking import global_row_number
from reelstat.plans.catalogue import titles
from reelstat.sources import tables

HALF_STARS = [x / 2 for x in range(1, 11)]
# Span of valid rating times: 2015-01-01 (inclusive) to 2021-01-01 (exclusive), UTC.
SPAN_START_TS = 1420070400
SPAN_END_TS = 1609459200

RATING_KEY = ["user_id", "movie_id", "rating", "ts"]


def usable_rating():
    return F.when(usable(F.col("rating")), F.col("rating"))


def avg_rating_per_user(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("user_id").agg(F.avg("rating").alias("avg_rating"))


def avg_rating_per_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))


def distinct_pairs_count(df: DataFrame, key: str, other: str, name: str, extra: dict | None = None) -> DataFrame:
    """Rows and distinct ``other`` per ``key`` without a distinct aggregate on one task.

    Counting by (key, other) first spreads a hot key over many reducers; the
    second aggregate then sees one row per pair.
    """
    extra = extra or {}
    first = df.groupBy(key, other).agg(F.count(F.lit(1)).alias("__rows"),
                                       *[agg(c).alias(f"__{n}") for n, (agg, c) in extra.items()])
    return first.groupBy(key).agg(F.sum("__rows").alias("n_ratings"), F.count(F.lit(1)).alias(name),
                                  *[agg(f"__{n}").alias(n) for n, (agg, _) in extra.items()])


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Counts, range, mean and sample standard deviation of usable ratings per movie."""
    r = usable_rating()
    per_pair = (ratings.groupBy("movie_id", "user_id")
                .agg(F.count(F.lit(1)).alias("c"), F.min(r).alias("mn"), F.max(r).alias("mx"),
                     F.count(r).alias("k"), F.sum(r).alias("s"), F.sum(r * r).alias("ss")))
    agg = per_pair.groupBy("movie_id").agg(
        F.sum("c").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
        F.min("mn").alias("min_rating"), F.max("mx").alias("max_rating"),
        F.sum("k").alias("k"), F.sum("s").alias("s"), F.sum("ss").alias("ss"))
    mean = F.col("s") / F.col("k")
    var = (F.col("ss") - F.col("s") * F.col("s") / F.col("k")) / (F.col("k") - 1)
    return agg.select(
        "movie_id", "n_ratings", "n_users", "min_rating", "max_rating",
        F.when(F.col("k") > 0, mean).alias("avg_rating"),
        F.when(F.col("k") > 1, F.sqrt(F.greatest(var, F.lit(0.0)))).alias("stddev_rating"))


def median_rating_per_movie(ratings: DataFrame) -> DataFrame:
    return exact_median(ratings, "movie_id", "rating").select(
        "movie_id", F.col("median").alias("median_rating"), F.col("n").alias("n_ratings"))


def user_activity(ratings: DataFrame) -> DataFrame:
    r = usable_rating()
    per_pair = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("c"), F.min("ts").alias("t0"), F.max("ts").alias("t1"),
        F.sum(r).alias("s"), F.count(r).alias("k"))
    return per_pair.groupBy("user_id").agg(
        F.sum("c").alias("n_ratings"), F.count(F.lit(1)).alias("n_movies"),
        F.min("t0").alias("first_ts"), F.max("t1").alias("last_ts"),
        (F.sum("s") / F.sum("k")).alias("avg_rating"))


def dedupe_ratings(ratings: DataFrame) -> DataFrame:
    """One row per distinct row; grouping treats null as null and NaN as NaN."""
    return ratings.select(*RATING_KEY).distinct()


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Newest rating per (user, movie): largest ts (null oldest), then largest rating.

    Among rows with one ts, numbers beat NaN and NaN beats null. Two hash
    aggregates share one shuffle by (user, movie): the best rating per
    (user, movie, ts), then per pair the rating at the largest ts -- unique
    after the first step, so ``max_by`` has one candidate -- or, when every ts
    is null, the null-ts group's rating. The hot movie spreads over reducers
    by user; only exact repeats would have collapsed before the shuffle.
    """
    r = F.col("rating")
    per_ts = (dealt(ratings, ["user_id", "movie_id"], ratings)
              .groupBy("user_id", "movie_id", "ts")
              .agg(F.max(F.when(usable(r), r)).alias("num"), F.max(F.isnan(r)).alias("any_nan")))
    best = F.coalesce(F.col("num"), F.when(F.col("any_nan"), F.lit(float("nan"))))
    per_pair = (per_ts.select("user_id", "movie_id", "ts", best.alias("rating"))
                .groupBy("user_id", "movie_id")
                .agg(F.max("ts").alias("ts"), F.max_by("rating", "ts").alias("at_ts"),
                     F.first(F.when(F.col("ts").isNull(), F.col("rating")), ignorenulls=True).alias("at_null")))
    return per_pair.select("user_id", "movie_id",
                           F.when(F.col("ts").isNotNull(), F.col("at_ts")).otherwise(F.col("at_null")).alias("rating"),
                           "ts")


def rating_distribution(ratings: DataFrame) -> DataFrame:
    u = ratings.where(usable(F.col("rating")))
    total = u.select(F.count(F.lit(1))).scalar()
    return (u.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))
             .select("rating", "n", (F.col("n") / total).alias("share")))


def rating_histogram_per_movie(ratings: DataFrame) -> DataFrame:
    return (ratings.where(usable(F.col("rating")))
                   .groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n")))


def ratings_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Counts of each kind of dirt; every check appears, 0 when clean."""
    r = F.col("rating")
    on_scale = r.isin(HALF_STARS)
    flags = ratings.select(
        "user_id", "movie_id", "rating", "ts",
        F.lit(1).alias("rows"),
        r.isNull().cast("int").alias("null_rating"),
        F.coalesce(F.isnan(r), F.lit(False)).cast("int").alias("nan_rating"),
        (usable(r) & ~on_scale).cast("int").alias("off_scale_rating"),
        F.col("ts").isNull().cast("int").alias("null_ts"),
        F.coalesce((F.col("ts") < SPAN_START_TS) | (F.col("ts") >= SPAN_END_TS), F.lit(False))
         .cast("int").alias("ts_outside_span"))
    per_row = dealt(flags, ["user_id", "movie_id"], ratings).groupBy(*RATING_KEY).agg(
        *[F.sum(c).alias(c) for c in ["rows", "null_rating", "nan_rating", "off_scale_rating",
                                      "null_ts", "ts_outside_span"]])
    per_pair = per_row.groupBy("user_id", "movie_id").agg(
        *[F.sum(c).alias(c) for c in ["rows", "null_rating", "nan_rating", "off_scale_rating",
                                      "null_ts", "ts_outside_span"]],
        F.count(F.lit(1)).alias("distinct_rows"))
    catalogue_ids = movies.select("movie_id").distinct().withColumn("known", F.lit(1))
    per_movie = (per_pair.groupBy("movie_id").agg(
        *[F.sum(c).alias(c) for c in ["rows", "null_rating", "nan_rating", "off_scale_rating",
                                      "null_ts", "ts_outside_span", "distinct_rows"]],
        F.sum((F.col("rows") > 1).cast("int")).alias("repeated_pairs"))
        .join(catalogue_ids, "movie_id", "left"))
    total = per_movie.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in
          ["rows", "null_rating", "nan_rating", "off_scale_rating", "null_ts", "ts_outside_span",
           "repeated_pairs"]],
        F.coalesce(F.sum(F.col("rows") - F.col("distinct_rows")), F.lit(0)).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("known").isNull(), F.col("rows"))), F.lit(0)).cast("long").alias("orphan_movie"))
    checks = ["rows", "null_rating", "nan_rating", "off_scale_rating", "null_ts", "ts_outside_span",
              "repeated_rows", "repeated_pairs", "orphan_movie"]
    stack = "stack({}, {}) as (check, n)".format(
        len(checks), ", ".join(f"'{c}', {c}" for c in checks))
    return total.selectExpr(stack)


def user_centered_ratings(ratings: DataFrame) -> DataFrame:
    u = ratings.where(usable(F.col("rating")))
    means = u.groupBy("user_id").agg(F.avg("rating").alias("__mean"))
    return (u.join(means, "user_id")
             .select("user_id", "movie_id", "rating", "ts", (F.col("rating") - F.col("__mean")).alias("centered")))


def movie_popularity_rank(ratings: DataFrame) -> DataFrame:
    """Dense rank of each movie by row count, with its share of all rows.

    The dense rank of a count is its position among the distinct count values,
    numbered with a distributed global row number (no single-task window),
    then joined back to the movies by count.
    """
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    total = ratings.select(F.count(F.lit(1))).scalar()
    levels = global_row_number(counts.select("n_ratings").distinct(), [F.col("n_ratings").desc()], "dense_rank")
    return (counts.join(levels, "n_ratings")
                  .select("movie_id", "n_ratings", F.col("dense_rank").cast("int"),
                          (F.col("n_ratings") / total).alias("pct")))


def top_movies_by_avg(ratings: DataFrame, movies: DataFrame, min_votes: int = 50, k: int = 100) -> DataFrame:
    """The k best-rated movies with at least ``min_votes`` usable ratings."""
    stats = (ratings.where(usable(F.col("rating")))
                    .groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating"))
                    .where(F.col("n_ratings") >= min_votes))
    order = [F.col("avg_rating").desc(), F.col("n_ratings").desc(), F.col("movie_id").asc()]
    top = stats.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return with_columns_of(ranked, titles(movies), "movie_id", ["title"]).select(
        "rank", "movie_id", "title", "n_ratings", "avg_rating")


# -- table jobs ---------------------------------------------------------------

def _r(spark, d):
    return tables.ratings(spark, d)


def avg_rating_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_rating_per_user(_r(spark, tables_dir))


def avg_rating_per_movie_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_rating_per_movie(_r(spark, tables_dir))


def movie_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_stats(_r(spark, tables_dir))


def median_rating_per_movie_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return median_rating_per_movie(_r(spark, tables_dir))


def user_activity_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_activity(_r(spark, tables_dir))


def dedupe_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_ratings(_r(spark, tables_dir))


def latest_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_ratings(_r(spark, tables_dir))


def rating_distribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_distribution(_r(spark, tables_dir))


def rating_histogram_per_movie_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_histogram_per_movie(_r(spark, tables_dir))


def ratings_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_quality_report(_r(spark, tables_dir), tables.movies(spark, tables_dir))


def user_centered_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_centered_ratings(_r(spark, tables_dir))


def movie_popularity_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_popularity_rank(_r(spark, tables_dir))


def top_movies_by_avg_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_movies_by_avg(_r(spark, tables_dir), tables.movies(spark, tables_dir))


# -- reference SQL (DuckDB) -----------------------------------------------------

USABLE = "rating IS NOT NULL AND NOT isnan(rating)"

AVG_RATING_PER_USER_SQL = "SELECT user_id, avg(rating) AS avg_rating FROM ratings GROUP BY user_id"

AVG_RATING_PER_MOVIE_SQL = "SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id"

MOVIE_STATS_SQL = f"""SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
  min(rating) FILTER (WHERE {USABLE}) AS min_rating, max(rating) FILTER (WHERE {USABLE}) AS max_rating,
  avg(rating) FILTER (WHERE {USABLE}) AS avg_rating, stddev_samp(rating) FILTER (WHERE {USABLE}) AS stddev_rating
FROM ratings GROUP BY movie_id"""

MEDIAN_RATING_PER_MOVIE_SQL = f"""SELECT movie_id, median(rating) AS median_rating, count(*) AS n_ratings
FROM ratings WHERE {USABLE} GROUP BY movie_id"""

USER_ACTIVITY_SQL = f"""SELECT user_id, count(*) AS n_ratings, count(DISTINCT movie_id) AS n_movies,
  min(ts) AS first_ts, max(ts) AS last_ts, avg(rating) FILTER (WHERE {USABLE}) AS avg_rating
FROM ratings GROUP BY user_id"""

DEDUPE_RATINGS_SQL = "SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings"

LATEST_RATINGS_SQL = """SELECT user_id, movie_id, rating, ts FROM ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
  ORDER BY ts DESC NULLS LAST,
           CASE WHEN rating IS NULL THEN 0 WHEN isnan(rating) THEN 1 ELSE 2 END DESC,
           CASE WHEN rating IS NULL OR isnan(rating) THEN 0 ELSE rating END DESC) = 1"""

RATING_DISTRIBUTION_SQL = f"""SELECT rating, count(*) AS n, count(*) / sum(count(*)) OVER () AS share
FROM ratings WHERE {USABLE} GROUP BY rating"""

RATING_HISTOGRAM_PER_MOVIE_SQL = f"SELECT movie_id, rating, count(*) AS n FROM ratings WHERE {USABLE} GROUP BY 1, 2"

RATINGS_QUALITY_REPORT_SQL = f"""WITH c AS (
  SELECT count(*) AS rows_,
    count(*) FILTER (WHERE rating IS NULL) AS null_rating,
    count(*) FILTER (WHERE isnan(rating)) AS nan_rating,
    count(*) FILTER (WHERE {USABLE} AND rating NOT IN (0.5,1.0,1.5,2.0,2.5,3.0,3.5,4.0,4.5,5.0)) AS off_scale_rating,
    count(*) FILTER (WHERE ts IS NULL) AS null_ts,
    count(*) FILTER (WHERE ts < {SPAN_START_TS} OR ts >= {SPAN_END_TS}) AS ts_outside_span,
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM ratings)) AS repeated_rows,
    (SELECT count(*) FROM (SELECT user_id, movie_id FROM ratings GROUP BY 1, 2 HAVING count(*) > 1)) AS repeated_pairs,
    count(*) FILTER (WHERE movie_id NOT IN (SELECT movie_id FROM movies)) AS orphan_movie
  FROM ratings
)
SELECT 'rows' AS "check", rows_ AS n FROM c UNION ALL SELECT 'null_rating', null_rating FROM c
UNION ALL SELECT 'nan_rating', nan_rating FROM c UNION ALL SELECT 'off_scale_rating', off_scale_rating FROM c
UNION ALL SELECT 'null_ts', null_ts FROM c UNION ALL SELECT 'ts_outside_span', ts_outside_span FROM c
UNION ALL SELECT 'repeated_rows', repeated_rows FROM c UNION ALL SELECT 'repeated_pairs', repeated_pairs FROM c
UNION ALL SELECT 'orphan_movie', orphan_movie FROM c"""

USER_CENTERED_RATINGS_SQL = f"""SELECT user_id, movie_id, rating, ts,
  rating - avg(rating) OVER (PARTITION BY user_id) AS centered
FROM ratings WHERE {USABLE}"""

MOVIE_POPULARITY_RANK_SQL = """SELECT movie_id, count(*) AS n_ratings,
  CAST(dense_rank() OVER (ORDER BY count(*) DESC) AS INTEGER) AS dense_rank,
  count(*) / sum(count(*)) OVER () AS pct
FROM ratings GROUP BY movie_id"""

TOP_MOVIES_BY_AVG_SQL = f"""WITH s AS (
  SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings
  WHERE {USABLE} GROUP BY movie_id HAVING count(*) >= 50
), newest AS (
  SELECT movie_id, title FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), r AS (
  SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, n_ratings DESC, movie_id) AS INTEGER) AS rank, *
  FROM s
)
SELECT rank, r.movie_id, newest.title, n_ratings, avg_rating FROM r LEFT JOIN newest USING (movie_id)
WHERE rank <= 100"""
