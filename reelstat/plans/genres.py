"""Ratings seen through the catalogue's genres and release years.

Each query first reduces the ratings to one row per movie (or per movie and
month, or per user and movie) and only then joins the catalogue, so the join
never sees the hot movie's millions of rows and its size follows the catalogue,
not the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.genres import distinct_genres
from reelstat.operators.argmax import best_per_key, usable
from reelstat.operators.dealing import dealt
from reelstat.plans.catalogue import catalogue_genres, newest_rows, release_year
from reelstat.plans.activity import utc_day
from reelstat.sources import tables


def _usable_sums(ratings: DataFrame, keys: list) -> DataFrame:
    return (ratings.where(usable(F.col("rating")))
                   .groupBy(*keys).agg(F.count(F.lit(1)).alias("k"), F.sum("rating").alias("s")))


def genre_avg_rating(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    per_movie = _usable_sums(ratings, ["movie_id"])
    return (per_movie.join(catalogue_genres(movies), "movie_id")
                     .groupBy("genre").agg(F.sum("k").alias("n_ratings"),
                                           (F.sum("s") / F.sum("k")).alias("avg_rating")))


def monthly_genre_avg(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    month = F.trunc(utc_day(F.col("ts")), "month")
    per = _usable_sums(ratings.where(F.col("ts").isNotNull()).withColumn("month", month), ["movie_id", "month"])
    return (per.join(catalogue_genres(movies), "movie_id")
               .groupBy("month", "genre").agg(F.sum("k").alias("n_ratings"),
                                              (F.sum("s") / F.sum("k")).alias("avg_rating")))


def _user_movie(ratings: DataFrame) -> DataFrame:
    r = F.when(usable(F.col("rating")), F.col("rating"))
    return dealt(ratings, ["user_id", "movie_id"], ratings).groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("c"), F.count(r).alias("k"), F.sum(r).alias("s"))


def user_genre_counts(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``user_id, genre, n_ratings, k, s``: rows, usable rows and their sum per user and genre."""
    listed = _user_movie(ratings).join(catalogue_genres(movies), "movie_id")
    return (dealt(listed, ["user_id", "genre"], ratings).groupBy("user_id", "genre")
            .agg(F.sum("c").alias("n_ratings"), F.sum("k").alias("k"), F.sum("s").alias("s")))


def user_genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Each user's ratings by genre.

    A null genre stands for all of a movie's ratings, so one grouping also gives the
    user's total. All rows of a user are in one task by then.
    """
    genres = newest_rows(movies, ("genres",)).select("movie_id", distinct_genres(F.col("genres")).alias("genres"))
    # Both sides are dealt alike, or Spark would keep the fewer tasks of the catalogue.
    listed = dealt(_user_movie(ratings), ["movie_id"], ratings).join(dealt(genres, ["movie_id"], ratings), "movie_id")
    every = F.explode(F.array_append("genres", F.lit(None).cast("string"))).alias("genre")
    counts = (dealt(listed, ["user_id"], ratings).select("user_id", every, "c", "k", "s").groupBy("user_id", "genre")
              .agg(F.sum("c").alias("n_ratings"), F.sum("k").alias("k"), F.sum("s").alias("s")))
    total = F.max(F.when(F.col("genre").isNull(), F.col("n_ratings"))).over(Window.partitionBy("user_id"))
    return (counts.withColumn("total", total).where("genre is not null")
            .select("user_id", "genre", "n_ratings", (F.col("n_ratings") / F.col("total")).alias("share"),
                    (F.col("s") / F.col("k")).alias("avg_rating")))


def user_favourite_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    counts = user_genre_counts(ratings, movies)
    return best_per_key(counts, "user_id", "genre", "n_ratings", keep_score=True).select(
        "user_id", "genre", F.col("n_ratings").cast("long"))


def top_movies_per_genre(ratings: DataFrame, movies: DataFrame, k: int = 10) -> DataFrame:
    """Per genre, the k most-rated movies. ``row_number <= k`` plans as a group
    limit applied in every map task before the shuffle by genre."""
    counts = ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))
    g = counts.join(catalogue_genres(movies), "movie_id")
    w = Window.partitionBy("genre").orderBy(F.col("n_ratings").desc(), F.col("movie_id").asc())
    return (g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
             .select("genre", F.col("rank").cast("int"), "movie_id", "n_ratings"))


def avg_rating_by_decade(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    years = (newest_rows(movies, ("title",)).select("movie_id", release_year(F.col("title")).alias("year"))
             .where(F.col("year").isNotNull()))
    per_movie = _usable_sums(ratings, ["movie_id"])
    return (per_movie.join(years, "movie_id")
            .withColumn("decade", (F.col("year") - F.col("year") % 10).cast("int"))
            .groupBy("decade").agg(F.count(F.lit(1)).alias("n_movies"), F.sum("k").alias("n_ratings"),
                                   (F.sum("s") / F.sum("k")).alias("avg_rating")))


# -- table jobs ---------------------------------------------------------------

def _both(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


genre_avg_rating_job = _both(genre_avg_rating)
monthly_genre_avg_job = _both(monthly_genre_avg)
user_genre_profile_job = _both(user_genre_profile)
user_favourite_genre_job = _both(user_favourite_genre)
top_movies_per_genre_job = _both(top_movies_per_genre)
avg_rating_by_decade_job = _both(avg_rating_by_decade)


# -- reference SQL (DuckDB) -----------------------------------------------------

GENRES_CTE = """newest AS (
  SELECT movie_id, title, genres FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), g AS (
  SELECT DISTINCT movie_id, genre FROM (
    SELECT movie_id, unnest(list_filter(string_split(coalesce(genres, ''), '|'), lambda x: x <> '')) AS genre FROM newest)
  WHERE genre <> '(no genres listed)'
)"""

GENRE_AVG_RATING_SQL = f"""WITH {GENRES_CTE}
SELECT genre, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings JOIN g USING (movie_id) WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY genre"""

MONTHLY_GENRE_AVG_SQL = f"""WITH {GENRES_CTE}
SELECT CAST(date_trunc('month', make_date(1970, 1, 1) + CAST(floor(ts / 86400) AS INTEGER)) AS DATE) AS month,
  genre, count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings JOIN g USING (movie_id)
WHERE ts IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating) GROUP BY 1, 2"""

USER_GENRE_PROFILE_SQL = f"""WITH {GENRES_CTE}, tot AS (
  SELECT user_id, count(*) AS total FROM ratings WHERE movie_id IN (SELECT movie_id FROM newest) GROUP BY user_id
)
SELECT user_id, genre, count(*) AS n_ratings, count(*) / any_value(total) AS share,
  avg(rating) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS avg_rating
FROM ratings JOIN g USING (movie_id) JOIN tot USING (user_id) GROUP BY user_id, genre"""

USER_FAVOURITE_GENRE_SQL = f"""WITH {GENRES_CTE}, c AS (
  SELECT user_id, genre, count(*) AS n_ratings FROM ratings JOIN g USING (movie_id) GROUP BY 1, 2
)
SELECT user_id, genre, n_ratings FROM c
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY n_ratings DESC, genre) = 1"""

TOP_MOVIES_PER_GENRE_SQL = f"""WITH {GENRES_CTE}, c AS (
  SELECT movie_id, count(*) AS n_ratings FROM ratings GROUP BY movie_id
), r AS (
  SELECT genre, CAST(row_number() OVER (PARTITION BY genre ORDER BY n_ratings DESC, movie_id) AS INTEGER) AS rank,
    movie_id, n_ratings FROM c JOIN g USING (movie_id)
)
SELECT * FROM r WHERE rank <= 10"""

AVG_RATING_BY_DECADE_SQL = r"""WITH newest AS (
  SELECT movie_id, rtrim(title, ' ' || chr(9)) AS t FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), y AS (
  SELECT movie_id, CAST(regexp_extract(t, '\(([0-9]{4})(-[0-9]{4})?\)$', 1) AS INTEGER) AS year
  FROM newest WHERE regexp_matches(t, '\(([0-9]{4})(-[0-9]{4})?\)$')
)
SELECT CAST(year - year % 10 AS INTEGER) AS decade, count(DISTINCT movie_id) AS n_movies,
  count(*) AS n_ratings, avg(rating) AS avg_rating
FROM ratings JOIN y USING (movie_id) WHERE rating IS NOT NULL AND NOT isnan(rating) GROUP BY 1"""
