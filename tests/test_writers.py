"""Written results read back exactly; versioned stores upsert idempotently."""

from pyspark.sql import functions as F

from reelstat.plans import exports, reports
from reelstat.sources import tables, versioned
from tests.conftest import tables_dir

MOVIES = "movie_id long, title string, genres string, line_no long"


def same(a, b):
    assert a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_month_export_round_trip(spark, tmp_path):
    ratings = tables.ratings(spark, tables_dir("odd"))
    out = str(tmp_path / "by_month")
    reports.write_ratings_by_month(ratings, out)
    back = reports.read_ratings_by_month(spark, out)
    same(back.select("user_id", "movie_id", "rating", "ts", "month"), reports.with_month(ratings))
    n_before = back.count()
    first_month = reports.with_month(ratings).where(F.col("ts").isNotNull()).agg(F.min("month")).first()[0]
    reports.write_ratings_by_month(ratings.where(F.col("ts").isNull()), out)
    again = reports.read_ratings_by_month(spark, out)
    assert again.where(F.col("month") == first_month).count() > 0
    assert again.count() == n_before


def test_catalogue_upsert_newer_export_wins(spark, tmp_path):
    root = str(tmp_path / "catalogue")
    first = spark.createDataFrame([(1, "A", "X", 0), (2, "B", "Y", 1)], MOVIES)
    second = spark.createDataFrame([(2, "B2", "Z", 0), (3, "C", None, 1)], MOVIES)
    reports.upsert_catalogue(spark, first, root)
    cur = reports.upsert_catalogue(spark, second, root)
    assert sorted((r.movie_id, r.title, list(r.genres)) for r in cur.collect()) == [
        (1, "A", ["X"]), (2, "B2", ["Z"]), (3, "C", [])]
    assert versioned.complete_versions(spark, root) == [0, 1]


def test_merge_store_is_idempotent(spark, tmp_path):
    d = tables_dir("sf0.001")
    store, lines = tables.ratings(spark, d), tables.rating_lines(spark, d)
    root = str(tmp_path / "store")
    once = reports.merge_into_store(spark, root, lines, store)
    same(once, exports.merge_rating_exports(store, lines))
    twice = reports.merge_into_store(spark, root, lines)
    same(twice.select("user_id", "movie_id", "rating", "ts"), once.select("user_id", "movie_id", "rating", "ts"))


def test_load_with_quarantine(spark, tmp_path):
    from reelstat.session import checkpoint_dir

    checkpoint_dir(spark)
    lines = tables.rating_lines(spark, tables_dir("sf0.001"))
    reports.load_rating_exports(lines, str(tmp_path / "r"), str(tmp_path / "q"))
    same(spark.read.parquet(str(tmp_path / "r")), exports.load_rating_lines(lines))
    same(spark.read.parquet(str(tmp_path / "q")), exports.rating_line_errors(lines))
