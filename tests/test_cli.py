"""The command-line jobs read raw files and write key<TAB>value result folders.
All input rows are made up for the test."""

import pytest

from reelstat import cli
from tests.test_golden import A_TXT, B_TXT, MOVIES_CSV, RATINGS_CSV


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    root = tmp_path_factory.mktemp("cli")
    (root / "movies.csv").write_text(MOVIES_CSV, encoding="utf-8")
    (root / "ratings.csv").write_text(RATINGS_CSV, encoding="utf-8")
    docs = root / "docs"
    docs.mkdir()
    (docs / "a.txt").write_text(A_TXT, encoding="utf-8")
    (docs / "b.txt").write_text(B_TXT, encoding="utf-8")
    exports = root / "exports" / "2019-06-14"
    exports.mkdir(parents=True)
    (exports / "e.csv").write_text("userId,movieId,rating,timestamp\r\n1,2,4.5,1560470400\r\n1,x,4,1\r\n\r\n",
                                   encoding="utf-8")
    return root


def lines(spark, path):
    return sorted(r.value for r in spark.read.text(str(path)).collect())


def test_pairs_jobs(spark, raw, tmp_path):
    cli.main(["avg_rating_per_user", str(raw / "ratings.csv"), str(tmp_path / "avg")])
    assert lines(spark, tmp_path / "avg") == ["1\t4.5", "10\t4.25", "2\t5.0", "3\t2.0", "4\t2.0"]
    assert (tmp_path / "avg" / "_SUCCESS").exists()
    cli.main(["movies_by_genre", str(raw / "movies.csv"), str(tmp_path / "noir"), "Film-Noir"])
    assert lines(spark, tmp_path / "noir") == ["Film-Noir\tLong Road, The (1948)", "Film-Noir\tWeiße Nacht (1982)"]
    cli.main(["word_count", str(raw / "docs"), str(tmp_path / "wc")])
    assert lines(spark, tmp_path / "wc") == ["314\t1", "caf\t1", "dont\t1", "stop\t3", "wellknown\t1"]
    cli.main(["lines_by_offset", str(raw / "docs"), str(tmp_path / "off")])
    assert lines(spark, tmp_path / "off") == ["0\t[Don't STOP, café, well-known]", "11\t[Stop]", "18\t[]",
                                              "19\t[stop --- 3.14]"]
    cli.main(["lines_by_offset", str(raw / "docs"), str(tmp_path / "off2"), "--large-files"])
    assert lines(spark, tmp_path / "off2") == lines(spark, tmp_path / "off")
    cli.main(["lines_by_number", str(raw / "docs"), str(tmp_path / "num"), "--large-files"])
    assert lines(spark, tmp_path / "num") == ["0\t[Don't STOP, café, well-known]", "1\t[, Stop]", "2\t[stop --- 3.14]"]
    with pytest.raises(Exception):
        cli.main(["word_count", str(raw / "docs"), str(tmp_path / "wc")])


def test_likes_report_job(spark, raw, tmp_path):
    cli.main(["titles_by_like_count", str(raw / "ratings.csv"), str(raw / "movies.csv"), str(tmp_path / "likes")])
    assert lines(spark, tmp_path / "likes" / "output") == [
        '1\tHarbor Lights (1995) Say "Hi", Bob (2001) Weiße Nacht (1982)', "2\tLong Road, The (1948)"]


def test_load_rating_lines_job(spark, raw, tmp_path):
    cli.main(["load_rating_lines", str(raw / "exports"), str(tmp_path / "r"), str(tmp_path / "q")])
    loaded = spark.read.parquet(str(tmp_path / "r")).collect()
    assert [(r.line_no, r.user_id, r.movie_id, r.rating, r.ts) for r in loaded] == [(1, 1, 2, 4.5, 1560470400)]
    bad = spark.read.parquet(str(tmp_path / "q")).collect()
    assert [(r.line_no, r.reason) for r in bad] == [(2, "bad_movie_id")]
