"""Late and old files, failed and repeated writes, and malformed values."""

import os

import pytest
from pyspark.sql import functions as F

from reelstat.plans import catalogue, exports, reports
from reelstat.sources import versioned
from reelstat.streaming import jobs

LINES = "file string, line_no long, value string"
RATINGS = "user_id long, movie_id long, rating double, ts long"


def land(folder, name: str, lines: list[str], age_days: int = 0) -> None:
    path = folder / name
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")
    if age_days:
        then = path.stat().st_mtime - 86_400 * age_days
        os.utime(path, (then, then))


def test_streams_load_old_files_and_files_that_arrive_out_of_order(spark, tmp_path):
    landing, output, state = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "state")
    landing.mkdir()
    land(landing, "b.csv", ["userId,movieId,rating,timestamp", "1,2,3.0,10"])
    land(landing, "c.csv", ["1,3,3.0,10", "1,2,3.0,10"], age_days=400)
    jobs.run_dedupe(spark, str(landing), output, state)
    land(landing, "a.csv", ["1,2,3.0,10", "7,7,1.0,5"])
    jobs.run_dedupe(spark, str(landing), output, state)
    found = jobs.read_loaded(spark, output).select("user_id", "movie_id").collect()
    assert sorted(map(tuple, found)) == [(1, 2), (1, 3), (7, 7)]


def test_hourly_counts_hold_closed_open_and_late_ratings(spark, tmp_path):
    landing, output, state = tmp_path / "landing", str(tmp_path / "out"), str(tmp_path / "state")
    landing.mkdir()
    hour, day = 3600, 86_400
    for name, times in [("a.csv", [0, 10, hour, 3 * day]), ("b.csv", [20, 3 * day + 5, 2 * day + hour])]:
        land(landing, name, [f"{i},1,3.0,{t}" for i, t in enumerate(times)])
        jobs.run_hourly_counts(spark, str(landing), output, state)
    found = jobs.read_hourly_counts(spark, output).select(F.unix_timestamp("hour_start"), "n", "n_late", "closed").collect()
    assert sorted(map(tuple, found)) == [(0, 2, 1, True), (hour, 1, 0, True), (2 * day + hour, 1, 0, False), (3 * day, 2, 0, False)]


def test_a_failed_version_does_not_block_the_next(spark, tmp_path):
    root = str(tmp_path / "store")
    versioned.write_next(spark.range(3), root)
    (tmp_path / "store" / "v=1").mkdir()  # what a writer leaves that fails midway
    assert versioned.write_next(spark.range(5), root).count() == 5
    assert versioned.complete_versions(spark, root) == [0, 2]


def test_merging_the_same_lines_again_adds_no_version(spark, tmp_path):
    root = str(tmp_path / "store")
    rows = [("exports/2020-01-01/a.csv", i, f"{i},1,4.0,100") for i in range(5)]
    lines = spark.createDataFrame([*rows, ("exports/2020-01-01/a.csv", 5, "5,one,4.0,100")], LINES)
    for _ in range(2):
        assert reports.merge_into_store(spark, root, lines, quarantine_path=f"{root}-bad").count() == 5
    assert versioned.complete_versions(spark, root) == versioned.complete_versions(spark, f"{root}-bad") == [0]
    assert versioned.read_latest(spark, f"{root}-bad").first().reason == "bad_movie_id"


@pytest.mark.parametrize("value,kind", [("1,2,3\r", "valid"), ("1,2,3\r\r", "rejected"), ("\r", "blank"), ("\r\r", "rejected"),
                                        ("1,2,3\n", "rejected")])
def test_only_one_line_end_is_forgiven(spark, value, kind):
    lines = spark.createDataFrame([("f", 0, value)], LINES)
    assert exports.classify_lines(lines).first().kind == kind


def test_titles_must_end_in_the_year(spark):
    movies = spark.createDataFrame([(1, "A (1999)", "x", 0), (2, "B (1999)\n", "x", 1)],
                                   "movie_id long, title string, genres string, line_no long")
    assert [r.n_movies for r in catalogue.movies_per_year(movies).where("year = 1999").collect()] == [1]
