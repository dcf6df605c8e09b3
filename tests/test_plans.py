"""Physical-plan checks: column pruning at the scan, no Python in the core
queries, a size-checked lookup join with a sort-merge fallback, and partial
aggregation before every shuffle of the hot keys."""

import re

import pytest

from reelstat.plans import catalogue, favourites, ratings as R, text
from tests.conftest import tables_dir

SF = "sf0.01"


def plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


CORE = [
    favourites.titles_by_like_count_job, catalogue.genre_counts_job, catalogue.movies_by_genre_job,
    R.avg_rating_per_user_job, R.avg_rating_per_movie_job, favourites.top_user_per_movie_job,
    favourites.top_movie_per_user_job, favourites.top_title_per_user_job, favourites.likes_per_movie_job,
    text.word_count_job, text.lines_by_number_job, text.lines_by_offset_job,
]


@pytest.mark.parametrize("job", CORE, ids=lambda j: j.__name__)
def test_core_queries_stay_in_the_jvm(spark, capsys, job):
    p = plan(job(spark, tables_dir(SF)), capsys)
    assert "EvalPython" not in p and "FlatMapGroupsInPandas" not in p and "MapInPandas" not in p


def test_scan_reads_only_needed_columns(spark, capsys):
    p = plan(R.avg_rating_per_user_job(spark, tables_dir(SF)), capsys)
    assert re.search(r"ReadSchema: struct<user_id:bigint,rating:double>", p)


def test_filters_reach_the_scan(spark, capsys):
    p = plan(favourites.top_movie_per_user_job(spark, tables_dir(SF)), capsys)
    assert "PushedFilters: [IsNotNull(rating)]" in p


def test_partial_aggregation_before_shuffle(spark, capsys):
    p = plan(R.avg_rating_per_movie_job(spark, tables_dir(SF)), capsys)
    assert "partial_avg" in p
    assert p.index("partial_avg") < p.rindex("Exchange")


def test_lookup_join_broadcasts_small_and_falls_back(spark, capsys):
    df = favourites.top_title_per_user_job(spark, tables_dir(SF))
    assert "BroadcastHashJoin" in plan(df, capsys)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    try:
        df = favourites.top_title_per_user_job(spark, tables_dir(SF))
        p = plan(df, capsys)
        assert "SortMergeJoin" in p and "BroadcastHashJoin" not in p
        assert df.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
