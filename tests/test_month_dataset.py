"""The dataset by month: switches in one step, untouched months, quarantined lines; and repeated nightly runs."""

import os

from pyspark.sql import functions as F

from reelstat.plans import activity, nightly, reports
from reelstat.sources import months, pairs, versioned
from tests.conftest import rows_of

RATINGS = "user_id long, movie_id long, rating double, ts long"
LINES = "file string, line_no long, value string"
JANUARY, MARCH = 1_546_400_000, 1_551_500_000  # 2019


def files_under(folder):
    return {os.path.join(d, f) for d, _, names in os.walk(folder) for f in names}


def test_only_months_with_new_lines_are_rewritten(spark, tmp_path):
    dataset, bad = str(tmp_path / "months"), str(tmp_path / "bad")
    reports.write_ratings_by_month(spark.createDataFrame(
        [(1, 1, 4.0, JANUARY), (1, 2, float("nan"), MARCH), (2, 2, None, None), (3, 3, 1.0, JANUARY * 1_000_000)], RATINGS), dataset)
    before = files_under(dataset)
    reader = months.read_months(spark, dataset)
    lines = spark.createDataFrame([("a", 0, f"1,1,5,{MARCH}"), ("a", 1, f"1,1,5,{MARCH}"), ("a", 2, "oops"), ("a", 3, "")], LINES)
    whole = reports.add_to_months(lines, dataset, bad)
    assert sorted((r.user_id, r.movie_id, r.month) for r in whole.collect()) == [
        (1, 1, "2019-01"), (1, 1, "2019-03"), (1, 1, "2019-03"), (1, 2, "2019-03"), (2, 2, "__null__"), (3, 3, "__null__")]
    new = files_under(dataset) - before
    assert before <= files_under(dataset) and new and all("month=2019-03/v=1/" in f for f in new)
    assert reader.count() == 4  # a reader that began before still finds its files
    assert [r.reason for r in versioned.read_latest(spark, bad).collect()] == ["too_few_fields"]


def test_repeating_a_nightly_run_changes_nothing(spark, tmp_path):
    lines = spark.createDataFrame([("a", 0, f"1,1,5,{MARCH}"), ("a", 1, "x,1,5"), ("b", 0, f"2,9,3,{MARCH}"), ("b", 1, f"3,2,NaN,{MARCH}")], LINES)
    store = spark.createDataFrame([(1, 1, 2.0, JANUARY), (3, 2, 4.0, JANUARY), (4, 2, 4.5, None)], RATINGS)
    movies = spark.createDataFrame([(1, "old", "", 0), (1, "One", "", 3), (2, None, None, 1), (5, "Five", "A|B", 2)],
                                   "movie_id long, title string, genres string, line_no long")
    first = rows_of(nightly.run_nightly(spark, lines, movies, str(tmp_path), store))
    assert [r[:4] for r in first] == [(1, "One", 1, 5.0), (2, None, 1, 4.5), (5, "Five", 0, None)]
    assert [r[4:] for r in first] == [(1, 1), (1, 1), (0, 3)]
    before = files_under(tmp_path)
    assert rows_of(nightly.run_nightly(spark, lines, movies, str(tmp_path))) == first
    assert files_under(tmp_path) == before


def test_titles_named_null_survive_a_report_without_nulls(spark, tmp_path):
    pairs.write_pairs(spark.createDataFrame([(1, "null")], "likes long, titles string"), "likes", "titles", str(tmp_path / "p"))
    assert pairs.read_pairs(spark, str(tmp_path / "p"), "likes", "long", "titles", "string", null_text=None).collect() == [(1, "null")]


def test_times_in_microseconds_have_sessions_but_no_month(spark):
    huge = JANUARY * 1_000_000
    rows = [(1, 1, 4.0, huge), (1, 2, 4.0, huge + 1800), (1, 3, 4.0, huge + 3601), (1, 1, 4.0, JANUARY)]
    rows += [(2, m, 4.0, 86_400 * 5 - 1000 + 900 * m) for m in range(4)]  # across midnight
    ratings = spark.createDataFrame(rows, RATINGS)
    sessions = sorted((r.user_id, r.session_no, r.n_ratings) for r in activity.user_sessions(ratings).collect())
    assert sessions == [(1, 1, 1), (1, 2, 2), (1, 3, 1), (2, 1, 4)]
    assert {r.month_offset for r in activity.user_cohort_retention(ratings).where(F.col("n_users") > 0).collect()} == {0}
