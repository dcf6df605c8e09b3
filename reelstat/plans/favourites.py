"""Favourites and likes: each user's top movie, each movie's top rater, and the
flagship report grouping titles by how many users favour them.

A user's favourite is the movie holding the user's largest rating (null and NaN
ratings never compete; values are not capped, so 7.0 beats 5.0), ties going to
the smallest movie id. A *like* is one user's favourite, however low its rating.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.operators.argmax import best_per_key
from reelstat.operators.gather import ordered_text
from reelstat.operators.lookup import with_columns_of
from reelstat.plans.catalogue import catalogue_genres, titles
from reelstat.sources import tables

# Chunks of movie ids when a like count's titles are joined: ids shifted right
# by this many bits, so chunks are ordered like the ids and hold at most 4096.
TITLE_CHUNK_BITS = 12


def top_user_per_movie(ratings: DataFrame) -> DataFrame:
    return best_per_key(ratings, "movie_id", "user_id", "rating")


def top_movie_per_user(ratings: DataFrame) -> DataFrame:
    return best_per_key(ratings, "user_id", "movie_id", "rating")


def top_title_per_user(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    fav = top_movie_per_user(ratings)
    return with_columns_of(fav, titles(movies), "movie_id", ["title"]).select("user_id", "title")


def likes_from_favourites(favourites: DataFrame) -> DataFrame:
    return favourites.groupBy("movie_id").agg(F.count(F.lit(1)).alias("likes"))


def likes_per_movie(ratings: DataFrame) -> DataFrame:
    return likes_from_favourites(top_movie_per_user(ratings))


def likes_with_titles(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    return with_columns_of(likes_per_movie(ratings), titles(movies), "movie_id", ["title"])


def titles_by_likes(likes: DataFrame, movie_titles: DataFrame, separator: str = " ") -> DataFrame:
    """Group ``movie_id, likes`` by like count, joining titles in movie-id order.

    A movie without a catalogue title contributes the text ``null``.
    """
    with_t = with_columns_of(likes, movie_titles, "movie_id", ["title"])
    chunk = F.shiftright(F.col("movie_id"), TITLE_CHUNK_BITS)
    out = ordered_text(with_t, "likes", "movie_id", "title", separator, chunk, null_text="null")
    return out.select("likes", F.col("text").alias("titles")).orderBy("likes")


def titles_by_like_count(ratings: DataFrame, movies: DataFrame, separator: str = " ") -> DataFrame:
    """Flagship report: one row per like count, ascending, with its movies' titles."""
    return titles_by_likes(likes_per_movie(ratings), titles(movies), separator)


def genre_likes(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Users whose favourite lists each genre (each distinct genre once per user)."""
    likes = likes_per_movie(ratings)
    return (likes.join(catalogue_genres(movies), "movie_id")
                 .groupBy("genre").agg(F.sum("likes").alias("likes")))


# -- table jobs ---------------------------------------------------------------

def top_user_per_movie_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_user_per_movie(tables.ratings(spark, tables_dir))


def top_movie_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_movie_per_user(tables.ratings(spark, tables_dir))


def top_title_per_user_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_title_per_user(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir))


def likes_per_movie_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return likes_per_movie(tables.ratings(spark, tables_dir))


def likes_with_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return likes_with_titles(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir))


def titles_by_like_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles_by_like_count(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir))


def genre_likes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_likes(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir))


# -- reference SQL (DuckDB) -----------------------------------------------------

FAVOURITES_CTE = """fav AS (
  SELECT user_id, movie_id FROM ratings
  WHERE rating IS NOT NULL AND NOT isnan(rating)
  QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY rating DESC, movie_id) = 1
), likes AS (
  SELECT movie_id, count(*) AS likes FROM fav GROUP BY movie_id
), newest AS (
  SELECT movie_id, title, genres FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
)"""

TOP_USER_PER_MOVIE_SQL = """SELECT movie_id, user_id FROM ratings
WHERE rating IS NOT NULL AND NOT isnan(rating)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY rating DESC, user_id) = 1"""

TOP_MOVIE_PER_USER_SQL = f"WITH {FAVOURITES_CTE} SELECT user_id, movie_id FROM fav"

TOP_TITLE_PER_USER_SQL = f"""WITH {FAVOURITES_CTE}
SELECT fav.user_id, newest.title FROM fav LEFT JOIN newest USING (movie_id)"""

LIKES_PER_MOVIE_SQL = f"WITH {FAVOURITES_CTE} SELECT movie_id, likes FROM likes"

LIKES_WITH_TITLES_SQL = f"""WITH {FAVOURITES_CTE}
SELECT likes.movie_id, likes.likes, newest.title FROM likes LEFT JOIN newest USING (movie_id)"""

TITLES_BY_LIKE_COUNT_SQL = f"""WITH {FAVOURITES_CTE}
SELECT likes.likes, string_agg(coalesce(newest.title, 'null'), ' ' ORDER BY likes.movie_id) AS titles
FROM likes LEFT JOIN newest USING (movie_id) GROUP BY likes.likes ORDER BY likes.likes"""

GENRE_LIKES_SQL = f"""WITH {FAVOURITES_CTE}, g AS (
  SELECT DISTINCT movie_id, unnest(list_filter(string_split(coalesce(genres, ''), '|'), lambda x: x <> '')) AS genre
  FROM newest
)
SELECT genre, sum(likes)::BIGINT AS likes FROM likes JOIN g USING (movie_id)
WHERE genre <> '(no genres listed)' GROUP BY genre"""
