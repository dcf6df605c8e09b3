"""Edge cases of the query semantics, each on a few rows built here (all made up)."""

import pytest
from pyspark.sql import functions as F

from reelstat.plans import catalogue, favourites, ratings as R, text

RATINGS = "user_id long, movie_id long, rating double, ts long"
MOVIES = "movie_id long, title string, genres string, line_no long"


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_ties_go_to_lowest_id_under_any_partitioning(spark):
    data = [(u, m, 4.0, 0) for u in range(1, 30) for m in (9, 3, 7)]
    df = spark.createDataFrame(data, RATINGS)
    for n in (1, 3, 7):
        shuffled = df.repartition(n).orderBy(F.rand(n))
        assert {r.movie_id for r in favourites.top_movie_per_user(shuffled).collect()} == {3}
        assert {r.user_id for r in favourites.top_user_per_movie(shuffled).collect()} == {1}


def test_true_maximum_wins(spark):
    df = spark.createDataFrame([
        (1, 1, 0.0, 0), (1, 2, -1.0, 0),
        (2, 1, float("nan"), 0), (2, 2, 1.0, 0),
        (3, 1, 5.0, 0), (3, 2, 7.0, 0),
        (4, 1, None, 0)], RATINGS)
    assert rows(favourites.top_movie_per_user(df), "user_id", "movie_id") == [(1, 1), (2, 2), (3, 2)]
    avg = dict(rows(R.avg_rating_per_user(df), "user_id", "avg_rating"))
    assert avg[2] != avg[2] and avg[4] is None


def test_genre_lists(spark):
    df = spark.createDataFrame([
        (1, "A", "", 0), (2, "B", "Drama|Drama", 1), (3, "C", None, 2), (4, "D", "drama| Comedy|", 3)], MOVIES)
    assert rows(catalogue.genre_counts(df), "genre", "n_movies") == [(" Comedy", 1), ("Drama", 2), ("drama", 1)]
    assert catalogue.movies_by_genre(df, "Drama").count() == 2


def test_missing_title_and_repeated_ids(spark):
    movies = spark.createDataFrame([(1, "Old", "X", 0), (1, "New", "X", 5), (2, None, "X", 1)], MOVIES)
    ratings = spark.createDataFrame([(1, 1, 5.0, 0), (2, 2, 5.0, 0), (3, 3, 5.0, 0)], RATINGS)
    assert rows(favourites.top_title_per_user(ratings, movies), "user_id", "title") == [
        (1, "New"), (2, None), (3, None)]
    got = [(r.likes, r.titles) for r in favourites.titles_by_like_count(ratings, movies).collect()]
    assert got == [(1, "New null null")]


def test_offsets_count_crlf_and_bom(spark):
    files = spark.createDataFrame([("p", "\ufeffab\r\ncd\r\n"), ("q", "")], "path string, body string")
    got = rows(text.line_byte_offsets(files), "path", "byte_offset", "n_bytes", "value")
    assert got == [("p", 3, 3, "ab"), ("p", 7, 3, "cd")]
    assert rows(text.numbered_lines(files), "path", "line_no", "value") == [("p", 0, "ab"), ("p", 1, "cd")]


def test_median_even_and_odd(spark):
    df = spark.createDataFrame([(1, 1, 1.0, 0), (2, 1, 2.0, 0), (3, 1, 4.0, 0), (4, 1, 5.0, 0),
                                (1, 2, 3.0, 0), (2, 2, None, 0), (3, 2, float("nan"), 0)], RATINGS)
    assert rows(R.median_rating_per_movie(df), "movie_id", "median_rating", "n_ratings") == [
        (1, 3.0, 4), (2, 3.0, 1)]


def test_duplicate_files_exact(spark):
    files = spark.createDataFrame([("a", "x\n"), ("b", "x\n"), ("c", "x"), ("d", ""), ("e", ""), ("f", "X\n")],
                                  "path string, body string")
    assert rows(text.duplicate_files(files), "path", "original", "n_copies") == [
        ("a", "a", 2), ("b", "a", 2), ("d", "d", 2), ("e", "d", 2)]


def test_sessions_cross_day_boundaries(spark):
    from reelstat.plans import activity

    day = 86400
    ts = [day - 100, day + 1700, day + 3501, 2 * day - 10, 2 * day + 1790, 2 * day + 3590, 5 * day]
    df = spark.createDataFrame([(1, i, 1.0, t) for i, t in enumerate(ts)] + [(1, 0, 1.0, day - 100)], RATINGS)
    got = rows(activity.user_sessions(df), "session_no", "start_ts", "end_ts", "n_ratings")
    assert got == [(1, day - 100, day + 1700, 2), (2, day + 3501, day + 3501, 1),
                   (3, 2 * day - 10, 2 * day + 3590, 3), (4, 5 * day, 5 * day, 1)]
