"""One-pass estimates checked against exact answers and their error bounds."""

import math

import bisect

import pytest
from pyspark.sql import functions as F

from reelstat.plans import sketches, text
from reelstat.sources import tables
from tests.conftest import tables_dir

SF = "sf0.01"


@pytest.fixture(scope="module")
def ratings(spark):
    return tables.ratings(spark, tables_dir(SF))


@pytest.fixture(scope="module")
def usable_by_movie(ratings):
    rows = ratings.where(F.col("rating").isNotNull() & ~F.isnan("rating")).select("movie_id", "rating").collect()
    out = {}
    for r in rows:
        out.setdefault(r.movie_id, []).append(r.rating)
    return {k: sorted(v) for k, v in out.items()}


def rank_ok(sorted_values, v, target, slack):
    lo, hi = bisect.bisect_left(sorted_values, v), bisect.bisect_right(sorted_values, v)
    if lo == hi:
        return False
    return lo - slack <= target <= hi + slack


def test_distinct_users(ratings):
    exact = {r.movie_id: (r.n, r.u) for r in ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("user_id").alias("u")).collect()}
    est = sketches.approx_distinct_users_per_movie(ratings).collect()
    assert len(est) == len(exact)
    for r in est:
        n, u = exact[r.movie_id]
        assert r.n_ratings == n
        if u <= 100:
            assert round(r.n_users_est) == u
        assert abs(r.n_users_est - u) <= 0.03 * u


def test_distinct_words_independent_of_split(spark):
    files = tables.text_files(spark, tables_dir(SF))
    exact = text.word_count(files)
    n_words, n_tokens = exact.count(), exact.agg(F.sum("n")).first()[0]
    a = sketches.approx_distinct_words(files).first()
    b = sketches.approx_distinct_words(files.repartition(5)).first()
    assert a.n_words_est == b.n_words_est
    assert abs(a.n_words_est - n_words) <= 0.02 * n_words
    assert a.n_tokens == n_tokens


def test_approx_median(ratings, usable_by_movie):
    for r in sketches.approx_median_rating_per_movie(ratings).collect():
        vals = usable_by_movie[r.movie_id]
        n = len(vals)
        assert r.n_ratings == n
        slack = 1 if n < 100 else 0.01 * n
        assert rank_ok(vals, r.median_est, 0.5 * n, slack)


def test_quantiles(ratings):
    vals = sorted(r.rating for r in ratings.where(F.col("rating").isNotNull() & ~F.isnan("rating")).collect())
    got = sketches.approx_rating_quantiles(ratings).orderBy("q").collect()
    assert [r.q for r in got] == [round(0.1 * i, 1) for i in range(1, 10)]
    for r in got:
        assert r.n_usable == len(vals)
        assert rank_ok(vals, r.value_est, r.q * len(vals), 0.005 * len(vals))


def test_heavy_hitters(ratings):
    n = ratings.count()
    counts = {r.movie_id: r.c for r in ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("c")).collect()}
    got = {r.movie_id: r.n_est for r in sketches.approx_top_movies(ratings).collect()}
    for m, c in counts.items():
        if c > 0.005 * n:
            assert m in got
        if c < 0.0025 * n:
            assert m not in got
    for m, e in got.items():
        assert abs(e - counts[m]) <= 0.001 * n
    assert 1 in got


def test_stratified_sample(ratings):
    s1 = sketches.sample_ratings_per_movie(ratings, 0.1)
    s2 = sketches.sample_ratings_per_movie(ratings.repartition(3), 0.1)
    assert s1.exceptAll(s2).count() == 0 and s2.exceptAll(s1).count() == 0
    assert s1.select("movie_id").distinct().count() == ratings.select("movie_id").distinct().count()
    sizes = dict(ratings.groupBy("movie_id").count().collect())
    assert all(n == math.ceil(sizes[m] * 0.1) for m, n in s1.groupBy("movie_id").count().collect())
    assert s1.exceptAll(ratings).count() == 0
