"""Property tests: the Spark operators agree with plain-Python versions on
generated inputs, whatever the partitioning."""

import math
import re
import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from reelstat.operators.argmax import best_per_key
from reelstat.operators.quantiles import exact_median

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
ratings = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 9),
                             st.one_of(st.none(), st.sampled_from([0.5, 1.0, 2.5, 4.0, 5.0, 7.0, -1.0, 0.0]),
                                       st.just(float("nan")))),
                   min_size=1, max_size=40)


@SETTINGS
@given(ratings, st.integers(1, 5))
def test_arg_max_matches_python(spark, rows, parts):
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double").repartition(parts)
    got = {r.user_id: r.movie_id for r in best_per_key(df, "user_id", "movie_id", "rating").collect()}
    want = {}
    for u, m, r in rows:
        if r is None or math.isnan(r):
            continue
        if u not in want or (r, -m) > (want[u][0], -want[u][1]):
            want[u] = (r, m)
    assert got == {u: m for u, (_, m) in want.items()}


@SETTINGS
@given(ratings, st.integers(1, 5))
def test_exact_median_matches_python(spark, rows, parts):
    df = spark.createDataFrame(rows, "user_id long, movie_id long, rating double").repartition(parts)
    got = {r.movie_id: (r.median, r.n) for r in exact_median(df, "movie_id", "rating").collect()}
    vals = {}
    for _, m, r in rows:
        if r is not None and not math.isnan(r):
            vals.setdefault(m, []).append(r)
    assert got == {m: (statistics.median(v), len(v)) for m, v in vals.items()}


text = st.text(alphabet=st.sampled_from(list("aZé'-.9 \t\n\r\x0b\x0c x")), max_size=40)


def test_global_row_number_without_exchange_reuse(spark):
    from reelstat.operators.ranking import global_row_number

    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("k"), (F.col("id") % 3).alias("t"))
        got = global_row_number(df, [F.col("k").desc(), F.col("t")], "rn").collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    want = sorted(((r.k, r.t) for r in df.collect()), key=lambda x: (-x[0], x[1]))
    assert sorted(got, key=lambda r: r.rn) == sorted(got, key=lambda r: (-r.k, r.t))
    assert [r.rn for r in sorted(got, key=lambda r: r.rn)] == list(range(1, 5001))
    assert [(r.k, r.t) for r in sorted(got, key=lambda r: r.rn)] == want
