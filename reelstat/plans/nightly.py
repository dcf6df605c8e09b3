"""The nightly run: take in new rating exports, then publish a summary of every movie."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.operators.argmax import usable
from reelstat.operators.dealing import dealt
from reelstat.plans import reports
from reelstat.plans.exports import MERGE_RATING_EXPORTS_SQL
from reelstat.plans.favourites import likes_per_movie
from reelstat.session import scratch_path
from reelstat.sources import tables, versioned


def movie_report(store: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per catalogue movie: its users, mean rating, likes and popularity rank.

    ``store`` has one rating for each user and movie. Null and NaN ratings do not count. The
    rank is 1 plus the number of catalogue movies with more users. It comes from the number
    of movies at each user count, so movies are never sorted in one place.
    """
    counted = store.where(usable(F.col("rating")))
    by_user = dealt(store.select("user_id", "movie_id", "rating"), ["user_id"], store)
    figures = counted.groupBy("movie_id").agg(F.count("*").alias("n_users"), F.avg("rating").alias("avg_rating"))
    report = (catalogue.select("movie_id", "title").join(figures, "movie_id", "left").join(likes_per_movie(by_user), "movie_id", "left")
              .withColumns({c: F.coalesce(c, F.lit(0).cast("long")) for c in ("n_users", "likes")}))
    above = Window.orderBy(F.desc("n_users")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = report.groupBy("n_users").agg(F.count("*").alias("movies")).select(
        "n_users", (F.coalesce(F.sum("movies").over(above), F.lit(0)) + 1).alias("rank"))
    return report.join(ranks, "n_users").select("movie_id", "title", "n_users", "avg_rating", "likes", "rank")


def run_nightly(spark: SparkSession, lines: DataFrame, movies: DataFrame, folder: str,
                initial_store: DataFrame | None = None) -> DataFrame:
    """Bring the tables under ``folder`` up to date and return the new report.

    * ``ratings``: the newest rating of each user and movie, with the valid export lines merged in;
    * ``quarantine``: malformed lines with their reason, each once;
    * ``catalogue``: the newest export row of each movie;
    * ``report``: the rows of ``movie_report``.

    Every table is replaced as a whole once its new version is complete. A run that failed
    can simply be repeated, and repeating one with the same files changes no table.
    ``initial_store`` fills a store that doesn't exist yet.
    """
    store = reports.merge_into_store(spark, f"{folder}/ratings", lines, initial_store, f"{folder}/quarantine")
    catalogue = reports.upsert_catalogue(spark, movies, f"{folder}/catalogue")
    return versioned.write_next(movie_report(store, catalogue), f"{folder}/report")


def nightly_movie_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nightly run over the tables, with the ratings table as the store so far."""
    return run_nightly(spark, tables.rating_lines(spark, tables_dir), tables.movies(spark, tables_dir),
                       scratch_path(spark, f"nightly-{uuid.uuid4().hex}"), tables.ratings(spark, tables_dir))


# -- reference SQL (DuckDB) -----------------------------------------------------

NIGHTLY_MOVIE_REPORT_SQL = f"""WITH store AS MATERIALIZED ({MERGE_RATING_EXPORTS_SQL}),
counted AS (SELECT * FROM store WHERE rating IS NOT NULL AND NOT isnan(rating)),
figures AS (SELECT movie_id, count(*) AS n_users, avg(rating) AS avg_rating FROM counted GROUP BY movie_id),
favourites AS (SELECT user_id, movie_id FROM counted
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) = 1),
likes AS (SELECT movie_id, count(*) AS likes FROM favourites GROUP BY movie_id),
catalogue AS (SELECT movie_id, title FROM movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1)
SELECT movie_id, title, coalesce(n_users, 0) AS n_users, avg_rating, coalesce(likes, 0) AS likes,
  rank() OVER (ORDER BY coalesce(n_users, 0) DESC) AS rank
FROM catalogue LEFT JOIN figures USING (movie_id) LEFT JOIN likes USING (movie_id)"""
