"""A small hand-worked set run end to end from raw files.

All rows below are made up for the test. Inputs are written as raw CSV and
text files and read with the library's readers; results are compared with
values worked out by hand.
"""

import pytest

from reelstat.plans import catalogue, text
from reelstat.sources import pairs

MOVIES_CSV = """movieId,title,genres
1,Harbor Lights (1995),Comedy|Drama
2,"Long Road, The (1948)",Drama|Film-Noir
3,"Say ""Hi"", Bob (2001)",Comedy
4,Untitled Reel (2010),(no genres listed)
5,Un drôle de genre (1999),Comedy
10,Weiße Nacht (1982),Film-Noir
"""

RATINGS_CSV = """userId,movieId,rating,timestamp
1,1,4.0,1000
1,2,5.0,1001
2,10,5.0,1002
2,2,5.0,1003
3,1,3.5,1004
3,3,0.5,1005
4,3,2.0,1006
10,10,4.5,1007
10,1,4.0,1008
"""

A_TXT = "Don't STOP, café\n\nstop --- 3.14\n"
B_TXT = "well-known\nStop\n"


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    root = tmp_path_factory.mktemp("golden")
    (root / "movies.csv").write_text(MOVIES_CSV, encoding="utf-8")
    (root / "ratings.csv").write_text(RATINGS_CSV, encoding="utf-8")
    docs = root / "docs"
    docs.mkdir()
    (docs / "a.txt").write_text(A_TXT, encoding="utf-8")
    (docs / "b.txt").write_text(B_TXT, encoding="utf-8")
    return root


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_pairs_round_trip_keeps_nulls(spark, tmp_path):
    df = spark.createDataFrame([(1, None), (2, "x")], "user_id long, title string")
    pairs.write_pairs(df, "user_id", "title", str(tmp_path / "p"))
    back = pairs.read_pairs(spark, str(tmp_path / "p"), "user_id", "long", "title", "string")
    assert rows(back, "user_id", "title") == [(1, None), (2, "x")]
    with pytest.raises(Exception):
        pairs.write_pairs(df, "user_id", "title", str(tmp_path / "p"))
