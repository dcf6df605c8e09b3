"""Laws that relate the queries to each other and to their inputs, on real tables."""

import pytest
from pyspark.sql import functions as F
from reelstat.plans import catalogue, exports, favourites, text
from reelstat.sources import tables
from tests.conftest import tables_dir

SF = "sf0.01"


@pytest.fixture(scope="module")
def t(spark):
    d = tables_dir(SF)
    return {n: tables.load(spark, d, n) for n in ["ratings", "movies", "rating_lines", "text_files"]}


def test_likes_add_up_to_favourites(t):
    fav = favourites.top_movie_per_user(t["ratings"])
    assert favourites.likes_per_movie(t["ratings"]).agg(F.sum("likes")).first()[0] == fav.count()
    report = favourites.titles_by_like_count(t["ratings"], t["movies"]).collect()
    likes = favourites.likes_per_movie(t["ratings"])
    assert [r.likes for r in report] == sorted(r.likes for r in likes.select("likes").distinct().collect())


def test_genre_counts_agree_with_listing(t):
    counts = {r.genre: r.n_movies for r in catalogue.genre_counts(t["movies"]).collect()}
    for genre in sorted(counts)[:6]:
        assert catalogue.movies_by_genre(t["movies"], genre).count() == counts[genre]


def test_each_favourite_holds_the_top_rating(t):
    r = t["ratings"].where(F.col("rating").isNotNull() & ~F.isnan("rating"))
    top = r.groupBy("user_id").agg(F.max("rating").alias("top"))
    fav = favourites.top_movie_per_user(t["ratings"])
    held = fav.join(r, ["user_id", "movie_id"]).groupBy("user_id").agg(F.max("rating").alias("r"))
    assert held.join(top, "user_id").where(F.col("r") != F.col("top")).count() == 0
    assert fav.count() == top.count()


def test_results_do_not_depend_on_partitioning(spark, t):
    before = favourites.titles_by_like_count(t["ratings"], t["movies"]).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = favourites.titles_by_like_count(t["ratings"].repartition(11), t["movies"].repartition(2)).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_lines_rebuild_bodies_and_offsets_chain(t):
    files = t["text_files"]
    nl = text.numbered_lines(files)
    rebuilt = {r.path: "\n".join(x.value for x in sorted(r.l, key=lambda x: x.line_no))
               for r in nl.groupBy("path").agg(F.collect_list(F.struct("line_no", "value")).alias("l")).collect()}
    for r in files.collect():
        body = r.body[1:] if r.body.startswith("\ufeff") else r.body
        body = body[:-1] if body.endswith("\n") else body
        expect = "\n".join(x[:-1] if x.endswith("\r") else x for x in body.split("\n")) if body else None
        assert rebuilt.get(r.path) == expect
    offs = text.line_byte_offsets(files).collect()
    by_path = {}
    for r in offs:
        by_path.setdefault(r.path, []).append(r)
    for rows in by_path.values():
        rows.sort(key=lambda r: r.byte_offset)
        assert rows[0].byte_offset in (0, 3)
        for a, b in zip(rows, rows[1:]):
            assert b.byte_offset == a.byte_offset + a.n_bytes + 1


def test_export_lines_are_all_accounted_for(t):
    lines = t["rating_lines"]
    audit = exports.export_file_audit(lines)
    assert audit.where(F.col("n_lines") != F.col("n_blank") + F.col("n_header") + F.col("n_valid")
                       + F.col("n_rejected")).count() == 0
    kinds = {r.kind: r["count"] for r in exports.classify_lines(lines).groupBy("kind").count().collect()}
    assert exports.load_rating_lines(lines).count() == kinds["valid"]
    assert exports.rating_line_errors(lines).count() == kinds.get("rejected", 0)
    assert sum(kinds.values()) == lines.count()
