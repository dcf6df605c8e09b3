"""The movie catalogue: newest export row per id, genres, years, title words.

The catalogue export may carry an id more than once; the line with the larger
``line_no`` is the newer record and replaces the older one entirely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstat.functions import genres as G
from reelstat.functions.words import words
from reelstat.operators.newest import newest_per_key
from reelstat.sources import tables

# Release year: a title (trailing blanks and tabs removed) ending in "(YYYY)"
# or "(YYYY-YYYY)"; the first year counts.
YEAR_AT_END = r"\(([0-9]{4})(-[0-9]{4})?\)\z"


def newest_rows(movies: DataFrame, columns: tuple = ("title", "genres", "line_no")) -> DataFrame:
    """``movie_id`` and ``columns`` of each id's newest line (genres as the raw string).

    Only the named columns travel through the aggregate, so a lookup that needs
    the title alone never reads or shuffles the genres.
    """
    return newest_per_key(movies, "movie_id", "line_no", list(columns))


def movie_catalogue(movies: DataFrame) -> DataFrame:
    """The clean catalogue: one row per id with its genre list (placeholder kept)."""
    return newest_rows(movies).select(
        "movie_id", "title", G.genre_list(F.col("genres")).alias("genres"), "line_no")


def titles(movies: DataFrame) -> DataFrame:
    """``movie_id, title`` of the newest row per id (the lookup for reports)."""
    return newest_rows(movies, ("title",))


def catalogue_genres(movies: DataFrame) -> DataFrame:
    """``movie_id, genre``: each real genre of each catalogue movie once."""
    return (newest_rows(movies, ("genres",))
            .select("movie_id", F.explode(G.distinct_genres(F.col("genres"))).alias("genre")))


def movie_genres(movies: DataFrame) -> DataFrame:
    """One row per listed piece with its 1-based position; the placeholder is a piece."""
    return (newest_rows(movies, ("genres",))
            .select("movie_id", F.posexplode(G.genre_list(F.col("genres"))).alias("pos", "genre"))
            .select("movie_id", (F.col("pos") + 1).cast("int").alias("genre_no"), "genre"))


def genre_counts(movies: DataFrame) -> DataFrame:
    """Listings per real genre over the catalogue; a genre listed twice counts twice."""
    return (newest_rows(movies, ("genres",))
            .select(F.explode(G.real_genres(F.col("genres"))).alias("genre"))
            .groupBy("genre").agg(F.count(F.lit(1)).alias("n_movies")))


def movies_by_genre(movies: DataFrame, genre: str = "Film-Noir") -> DataFrame:
    """Catalogue movies listing ``genre`` exactly, one row per matching piece."""
    return (newest_rows(movies, ("title", "genres"))
            .select("movie_id", "title", F.explode(G.genre_list(F.col("genres"))).alias("piece"))
            .where(F.col("piece") == F.lit(genre))
            .select(F.lit(genre).alias("genre"), "movie_id", "title"))


def release_year(title):
    trimmed = F.regexp_replace(title, r"[ \t]+$", "")
    found = F.regexp_extract(trimmed, YEAR_AT_END, 1)
    return F.when(trimmed.rlike(YEAR_AT_END), found.cast("int"))


def movies_per_year(movies: DataFrame) -> DataFrame:
    return (newest_rows(movies, ("title",))
            .select(release_year(F.col("title")).alias("year"))
            .groupBy("year").agg(F.count(F.lit(1)).alias("n_movies")))


def catalogue_changes(movies: DataFrame) -> DataFrame:
    """Ids exported more than once: first and newest title, and what changed."""
    row = F.struct("line_no", "title", "genres")
    agg = (movies.groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n_rows"), F.min(row).alias("first"),
                      F.max(row).alias("last"))
                 .where(F.col("n_rows") >= 2))
    return agg.select(
        "movie_id", "n_rows",
        F.col("first.title").alias("first_title"),
        F.col("last.title").alias("latest_title"),
        (~F.col("first.title").eqNullSafe(F.col("last.title"))).alias("title_changed"),
        (~F.col("first.genres").eqNullSafe(F.col("last.genres"))).alias("genres_changed"))


def genre_pair_counts(movies: DataFrame) -> DataFrame:
    """Movies listing both genres of each unordered pair (``genre_a < genre_b``).

    Pairs are formed within one movie's own genre list, which is a handful of
    items, so this never pairs rows across movies.
    """
    g = (newest_rows(movies, ("genres",))
         .select(F.array_sort(G.distinct_genres(F.col("genres"))).alias("g"))
         .where(F.size("g") >= 2))
    pairs = g.select(F.explode(F.expr(
        "flatten(transform(sequence(0, size(g) - 2), i -> "
        "transform(slice(g, i + 2, size(g)), b -> named_struct('genre_a', g[i], 'genre_b', b))))"
    )).alias("p"))
    return pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")) \
                .agg(F.count(F.lit(1)).alias("n_movies"))


def title_word_count(movies: DataFrame) -> DataFrame:
    """Word frequency over catalogue titles, with the number of titles holding each."""
    w = (newest_rows(movies, ("title",)).where(F.col("title").isNotNull())
         .select("movie_id", F.explode(words(F.col("title"))).alias("word")))
    per_movie = w.groupBy("word", "movie_id").agg(F.count(F.lit(1)).alias("c"))
    return per_movie.groupBy("word").agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("n_movies"))


def unrated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalogue movies never rated (a null rating still counts as rated)."""
    rated = ratings.select("movie_id").distinct()
    return titles(movies).join(rated, "movie_id", "left_anti")


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rated movie ids with no catalogue row, with their row and rater counts."""
    orphans = ratings.select("user_id", "movie_id").join(movies.select("movie_id"), "movie_id", "left_anti")
    per_user = orphans.groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("c"))
    return per_user.groupBy("movie_id").agg(F.sum("c").alias("n_ratings"),
                                            F.count(F.lit(1)).alias("n_users"))


# -- table jobs ---------------------------------------------------------------

def movie_catalogue_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_catalogue(tables.movies(spark, tables_dir))


def movie_genres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_genres(tables.movies(spark, tables_dir))


def genre_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_counts(tables.movies(spark, tables_dir))


def movies_by_genre_job(spark: SparkSession, tables_dir: str, genre: str = "Film-Noir") -> DataFrame:
    return movies_by_genre(tables.movies(spark, tables_dir), genre)


def movies_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_per_year(tables.movies(spark, tables_dir))


def catalogue_changes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue_changes(tables.movies(spark, tables_dir))


def genre_pair_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_pair_counts(tables.movies(spark, tables_dir))


def title_word_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_word_count(tables.movies(spark, tables_dir))


def unrated_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unrated_movies(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir))


def orphan_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_ratings(tables.ratings(spark, tables_dir), tables.movies(spark, tables_dir))


# -- reference SQL (DuckDB) over views named after the tables -------------------

NEWEST_MOVIES_CTE = """newest AS (
  SELECT movie_id, title, genres, line_no FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), pieces AS (
  SELECT movie_id, title, unnest(list_filter(string_split(coalesce(genres, ''), '|'), lambda x: x <> '')) AS genre
  FROM newest
)"""

GENRE_COUNTS_SQL = f"""WITH {NEWEST_MOVIES_CTE}
SELECT genre, count(*) AS n_movies FROM pieces WHERE genre <> '(no genres listed)' GROUP BY genre"""

MOVIES_BY_GENRE_SQL = f"""WITH {NEWEST_MOVIES_CTE}
SELECT 'Film-Noir' AS genre, movie_id, title FROM pieces WHERE genre = 'Film-Noir'"""

MOVIE_GENRES_SQL = """WITH newest AS (
  SELECT movie_id, genres FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), lists AS (
  SELECT movie_id, list_filter(string_split(coalesce(genres, ''), '|'), lambda x: x <> '') AS g FROM newest
)
SELECT movie_id, CAST(i AS INTEGER) AS genre_no, g[i] AS genre
FROM lists, range(1, len(g) + 1) t(i)"""

MOVIE_CATALOGUE_SQL = """SELECT movie_id, title,
  list_filter(string_split(coalesce(genres, ''), '|'), lambda x: x <> '') AS genres, line_no
FROM movies QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1"""

MOVIES_PER_YEAR_SQL = r"""WITH newest AS (
  SELECT movie_id, rtrim(title, ' ' || chr(9)) AS t FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
)
SELECT CASE WHEN regexp_matches(t, '\(([0-9]{4})(-[0-9]{4})?\)$')
            THEN CAST(regexp_extract(t, '\(([0-9]{4})(-[0-9]{4})?\)$', 1) AS INTEGER) END AS year,
       count(*) AS n_movies
FROM newest GROUP BY 1"""

CATALOGUE_CHANGES_SQL = """SELECT movie_id, count(*) AS n_rows,
  first(title ORDER BY line_no) AS first_title, first(title ORDER BY line_no DESC) AS latest_title,
  first(title ORDER BY line_no) IS DISTINCT FROM first(title ORDER BY line_no DESC) AS title_changed,
  first(genres ORDER BY line_no) IS DISTINCT FROM first(genres ORDER BY line_no DESC) AS genres_changed
FROM movies GROUP BY movie_id HAVING count(*) >= 2"""

GENRE_PAIR_COUNTS_SQL = f"""WITH {NEWEST_MOVIES_CTE}, d AS (
  SELECT DISTINCT movie_id, genre FROM pieces WHERE genre <> '(no genres listed)'
)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS n_movies
FROM d a JOIN d b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2"""

TITLE_WORD_COUNT_SQL = r"""WITH newest AS (
  SELECT movie_id, title FROM movies
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1
), w AS (
  SELECT movie_id, regexp_replace(lower(unnest(regexp_split_to_array(title, '[ \t\n\x0B\f\r]+'))), '[^a-z0-9]', '', 'g') AS word
  FROM newest WHERE title IS NOT NULL
)
SELECT word, count(*) AS n, count(DISTINCT movie_id) AS n_movies FROM w WHERE word <> '' GROUP BY word"""

UNRATED_MOVIES_SQL = """SELECT movie_id, title FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings)
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1"""

ORPHAN_RATINGS_SQL = """SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies) GROUP BY movie_id"""
