"""One-pass estimates with small, mergeable state.

* Distinct counts use HyperLogLog sketches. Per movie, Spark's DataSketches
  HLL (``hll_sketch_agg``) keeps a small exact list of hashes for a small
  group and grows to a fixed-size register array only for a large one, so
  thousands of movies per task stay cheap and small movies come out exact.
  Repeats hash to the same value and never inflate the estimate.
* For the corpus-wide distinct words, ``approx_count_distinct`` (HLL++) is
  used: its registers are a pure function of the set of words, so the
  estimate does not depend on how the input is split.
* Quantiles use Spark's Greenwald-Khanna summaries (``percentile_approx``),
  whose rank error is bounded by 1/accuracy of the group's count.
* Heavy hitters: exact counts per movie are a partial-then-final hash
  aggregate (bounded by the distinct movies per task); only movies above the
  threshold, a scalar subquery over the row count, are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.words import words
from reelstat.operators.argmax import usable
from reelstat.operators.dealing import dealt
from reelstat.sources import tables

HLL_LG_K = 16            # 2^16 registers once a group leaves its exact list: ~0.4% error
WORDS_RSD = 0.005        # HLL++ relative standard deviation for the corpus vocabulary
QUANTILE_ACCURACY = 10000
DECILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_distinct_users_per_movie(ratings: DataFrame) -> DataFrame:
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", HLL_LG_K)).cast("double").alias("n_users_est"))


def approx_distinct_words(files: DataFrame) -> DataFrame:
    w = files.select(F.explode(words(F.col("body"))).alias("word"))
    return w.agg(F.approx_count_distinct("word", WORDS_RSD).cast("double").alias("n_words_est"),
                 F.count(F.lit(1)).alias("n_tokens"))


def approx_median_rating_per_movie(ratings: DataFrame) -> DataFrame:
    u = ratings.where(usable(F.col("rating")))
    return u.groupBy("movie_id").agg(
        F.percentile_approx("rating", 0.5, QUANTILE_ACCURACY).alias("median_est"),
        F.count(F.lit(1)).alias("n_ratings"))


def approx_rating_quantiles(ratings: DataFrame) -> DataFrame:
    u = ratings.where(usable(F.col("rating")))
    qs = u.agg(F.percentile_approx("rating", DECILES, QUANTILE_ACCURACY).alias("v"),
               F.count(F.lit(1)).alias("n_usable"))
    return qs.select(F.posexplode("v").alias("i", "value_est"), "n_usable").select(
        F.element_at(F.array(*[F.lit(q) for q in DECILES]), F.col("i") + 1).alias("q"), "value_est", "n_usable")


def approx_top_movies(ratings: DataFrame, share: float = 0.005) -> DataFrame:
    total = ratings.select(F.count(F.lit(1))).scalar()
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") > total * share).select("movie_id", F.col("n").cast("double").alias("n_est"))


def sample_ratings_per_movie(ratings: DataFrame, fraction: float = 0.01, seed: int = 7, buckets: int = 4096) -> DataFrame:
    """A stratified sample: the share ``fraction`` of every movie's rows, rounded up.

    A movie's rows are taken in the order of a hash of their content and the
    seed, so the sample is reproducible and independent of partitioning. Counts
    per hash bucket show which buckets hold the sample; only these rows are put
    in order, so a hot movie is never gathered in one place.
    """
    order = F.xxhash64("user_id", "movie_id", "rating", "ts", F.lit(seed))
    rows = (ratings.select("user_id", "movie_id", "rating", "ts", order.alias("order"))
            .withColumn("bucket", F.pmod("order", F.lit(buckets))))
    rows = dealt(rows, ["movie_id", "bucket"], ratings)
    counts = rows.groupBy("movie_id", "bucket").agg(F.count(F.lit(1)).alias("n"))
    movie = Window.partitionBy("movie_id")
    earlier = F.sum("n").over(movie.orderBy("bucket")) - F.col("n")
    take = F.ceil(F.sum("n").over(movie) * F.lit(fraction)) - earlier
    buckets_taken = counts.select("movie_id", "bucket", take.alias("take")).where("take > 0")
    place = F.row_number().over(Window.partitionBy("movie_id", "bucket").orderBy("order"))
    return (rows.join(buckets_taken, ["movie_id", "bucket"]).withColumn("place", place)
            .where(F.col("place") <= F.col("take")).select("user_id", "movie_id", "rating", "ts"))


# -- table jobs ---------------------------------------------------------------

def _r(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(tables.ratings(spark, tables_dir))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


approx_distinct_users_per_movie_job = _r(approx_distinct_users_per_movie)
approx_median_rating_per_movie_job = _r(approx_median_rating_per_movie)
approx_rating_quantiles_job = _r(approx_rating_quantiles)
approx_top_movies_job = _r(approx_top_movies)
sample_ratings_per_movie_job = _r(sample_ratings_per_movie)


def approx_distinct_words_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_words(tables.text_files(spark, tables_dir))
