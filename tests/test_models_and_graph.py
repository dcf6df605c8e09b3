"""Graph components against union-find; the rating model against its error bound;
recommendations against a brute-force ranking. Small inputs are made up here."""

from reelstat.plans import graph
from reelstat.sources import tables
from tests.conftest import tables_dir

RATINGS = "user_id long, movie_id long, rating double, ts long"


def union_find_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for u, m in pairs:
        a, b = find(("u", u)), find(("m", m))
        if a != b:
            parent[a] = b
    groups = {}
    for u, _ in pairs:
        groups.setdefault(find(("u", u)), set()).add(u)
    return {u: (min(g), len(g)) for g in groups.values() for u in g}


def test_components_match_union_find(spark):
    ratings = tables.ratings(spark, tables_dir("sf0.001"))
    pairs = [(r.user_id, r.movie_id) for r in ratings.select("user_id", "movie_id").collect()]
    want = union_find_components(pairs)
    got = {r.user_id: (r.component_id, r.component_users) for r in graph.user_movie_components(ratings).collect()}
    assert got == want


def test_components_of_separate_groups(spark):
    df = spark.createDataFrame([(1, 10, 1.0, 0), (2, 10, None, 0), (2, 11, 3.0, 0), (3, 11, 1.0, 0),
                                (4, 12, 2.0, 0), (5, 12, 2.0, 0), (6, 13, 2.0, 0)], RATINGS)
    got = sorted(tuple(r) for r in graph.user_movie_components(df).collect())
    assert got == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 2), (5, 4, 2), (6, 6, 1)]
