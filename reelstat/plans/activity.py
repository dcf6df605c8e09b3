"""Rating activity over time: days, trailing windows, sessions and cohorts.

Times are epoch seconds; calendar days and months are UTC and are computed
from the number itself, so results never depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.operators.argmax import usable
from reelstat.operators.dealing import dealt
from reelstat.sources import tables

SECONDS_PER_DAY = 86400
SESSION_GAP_SECONDS = 1800


# Epoch seconds of 0001-01-01 and of the day after 9999-12-31.
FIRST_SECOND, END_SECOND = -62_135_596_800, 253_402_300_800


def day_number(ts: Column) -> Column:
    """Days since 1970-01-01, null for times outside the years 1 to 9999 (as of milliseconds taken for seconds)."""
    return F.when((ts >= FIRST_SECOND) & (ts < END_SECOND), F.floor(ts / SECONDS_PER_DAY).cast("int"))


def utc_day(ts: Column) -> Column:
    return F.date_from_unix_date(day_number(ts))


def daily_rating_counts(ratings: DataFrame) -> DataFrame:
    r = F.when(usable(F.col("rating")), F.col("rating"))
    per_user = (ratings.where(utc_day(F.col("ts")).isNotNull())
                .groupBy(utc_day(F.col("ts")).alias("day"), "user_id")
                .agg(F.count(F.lit(1)).alias("c"), F.sum(r).alias("s"), F.count(r).alias("k")))
    return per_user.groupBy("day").agg(
        F.sum("c").alias("n_ratings"), F.count(F.lit(1)).alias("n_users"),
        (F.sum("s") / F.sum("k")).alias("avg_rating"))


def rolling_movie_counts(ratings: DataFrame) -> DataFrame:
    """Per movie and rated day, that day's rows and the rows of the trailing seven days.

    The window runs over one row per (movie, day), so even the blockbuster's
    partition is bounded by the number of days, not by its ratings.
    """
    day_no = day_number(F.col("ts"))
    daily = (ratings.where(day_no.isNotNull())
             .groupBy("movie_id", day_no.alias("day_no")).agg(F.count(F.lit(1)).alias("n_day")))
    w = Window.partitionBy("movie_id").orderBy("day_no").rangeBetween(-6, 0)
    return daily.select("movie_id", F.date_from_unix_date("day_no").alias("day"), "n_day",
                        F.sum("n_day").over(w).alias("n_7d"))


def user_sessions(ratings: DataFrame) -> DataFrame:
    """Sessions of each user's distinct rows, split where a gap exceeds 30 minutes.

    A bulk account can hold a large share of all rows, so sessions are never
    built from all of one user's rows on one task:

    1. Rows are sessionised within (user, UTC day) with Spark's session
       windows, in parallel over days. Spark merges a row into a session when
       it comes at most the gap after the session's last row, so a gap of
       exactly 1800 seconds continues the session.
    2. Only sessions within a gap of a day boundary can continue across it;
       those few, at most two a day, are stitched in order of time.
    3. Sessions are numbered per (user, day) -- at most 48 sessions start on
       one day -- plus a running sum of session counts over the user's days.
    """
    gap = SESSION_GAP_SECONDS
    day = F.floor(F.col("ts") / SECONDS_PER_DAY)
    # Clustering by (user, day) once serves both the de-duplication and the
    # session aggregate, whose keys both contain (user, day).
    # Windows are cut on the seconds of a day, so times of any size have sessions.
    dated = ratings.where(F.col("ts").isNotNull()).select("user_id", "movie_id", "rating", "ts").withColumn("day", day)
    rows = dealt(dated, ["user_id", "day"], ratings).distinct()
    partial = (rows.groupBy("user_id", "day", F.session_window(F.timestamp_seconds(F.col("ts") - day * SECONDS_PER_DAY), f"{gap} seconds"))
               .agg(F.min("ts").alias("start_ts"), F.max("ts").alias("end_ts"), F.count(F.lit(1)).alias("n_ratings"))
               .select("user_id", "day", "start_ts", "end_ts", "n_ratings"))
    day_start = F.col("day") * SECONDS_PER_DAY
    edge = (F.col("start_ts") <= day_start + gap) | (F.col("end_ts") >= day_start + SECONDS_PER_DAY - gap)
    interior = partial.where(~edge).select("user_id", "start_ts", "end_ts", "n_ratings")
    in_time = Window.partitionBy("user_id").orderBy("start_ts")
    begins = F.coalesce(F.col("start_ts") - F.lag("end_ts").over(in_time) > gap, F.lit(True))
    stitched = (partial.where(edge).withColumn("begins", begins)
                .withColumn("session", F.sum(F.col("begins").cast("long")).over(in_time)).groupBy("user_id", "session")
                .agg(F.min("start_ts").alias("start_ts"), F.max("end_ts").alias("end_ts"),
                     F.sum("n_ratings").alias("n_ratings"))
                .select("user_id", "start_ts", "end_ts", "n_ratings"))
    sessions = interior.unionByName(stitched).withColumn("day", F.floor(F.col("start_ts") / SECONDS_PER_DAY))
    # Sessions are more than the gap apart, so at most 86400 / 1801 + 1 = 48
    # start on one day: each (user, day) list is small and bounded.
    per_day = (dealt(sessions, ["user_id"], ratings).groupBy("user_id", "day")
               .agg(F.array_sort(F.collect_list(F.struct("start_ts", "end_ts", "n_ratings"))).alias("s")))
    running = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    numbered = per_day.withColumn("before", F.sum(F.size("s")).over(running) - F.size("s"))
    return (numbered.select("user_id", "before", F.posexplode("s").alias("pos", "x"))
            .select("user_id", (F.col("before") + F.col("pos") + 1).cast("int").alias("session_no"),
                    F.col("x.start_ts").alias("start_ts"), F.col("x.end_ts").alias("end_ts"),
                    F.col("x.n_ratings").cast("long").alias("n_ratings")))


def user_cohort_retention(ratings: DataFrame) -> DataFrame:
    month_no = F.year(utc_day(F.col("ts"))) * 12 + F.month(utc_day(F.col("ts"))) - 1
    active = (ratings.where(utc_day(F.col("ts")).isNotNull())
              .select("user_id", month_no.alias("m")).distinct())
    cohorts = active.groupBy("user_id").agg(F.min("m").alias("c"))
    sizes = cohorts.groupBy("c").agg(F.count(F.lit(1)).alias("cohort_size"))
    by_offset = (active.join(cohorts, "user_id")
                 .groupBy("c", (F.col("m") - F.col("c")).alias("month_offset"))
                 .agg(F.count(F.lit(1)).alias("n_users")))
    cohort = F.make_date((F.col("c") / 12).cast("int"), (F.col("c") % 12 + 1).cast("int"), F.lit(1))
    return (by_offset.join(sizes, "c")
            .select(cohort.alias("cohort"), F.col("month_offset").cast("int"), "n_users", "cohort_size"))


# -- table jobs ---------------------------------------------------------------

def daily_rating_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_rating_counts(tables.ratings(spark, tables_dir))


def rolling_movie_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rolling_movie_counts(tables.ratings(spark, tables_dir))


def user_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_sessions(tables.ratings(spark, tables_dir))


def user_cohort_retention_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_cohort_retention(tables.ratings(spark, tables_dir))


# -- reference SQL (DuckDB) -----------------------------------------------------

DAY_EXPR = "(DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER))"

DAILY_RATING_COUNTS_SQL = f"""SELECT {DAY_EXPR} AS day, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
  avg(rating) FILTER (WHERE rating IS NOT NULL AND NOT isnan(rating)) AS avg_rating
FROM ratings WHERE ts IS NOT NULL GROUP BY 1"""

ROLLING_MOVIE_COUNTS_SQL = """WITH d AS (
  SELECT movie_id, CAST(floor(ts / 86400) AS INTEGER) AS dn, count(*) AS n_day
  FROM ratings WHERE ts IS NOT NULL GROUP BY 1, 2
)
SELECT movie_id, DATE '1970-01-01' + dn AS day, n_day,
  sum(n_day) OVER (PARTITION BY movie_id ORDER BY dn RANGE BETWEEN 6 PRECEDING AND CURRENT ROW)::BIGINT AS n_7d
FROM d"""

USER_SESSIONS_SQL = """WITH r AS (
  SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings WHERE ts IS NOT NULL
), f AS (
  SELECT *, CASE WHEN ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts, movie_id, rating) <= 1800 THEN 0 ELSE 1 END AS new_s FROM r
), s AS (
  SELECT *, sum(new_s) OVER (PARTITION BY user_id ORDER BY ts, movie_id, rating ROWS UNBOUNDED PRECEDING) AS sn FROM f
)
SELECT user_id, CAST(sn AS INTEGER) AS session_no, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_ratings
FROM s GROUP BY user_id, sn"""

USER_COHORT_RETENTION_SQL = f"""WITH a AS (
  SELECT DISTINCT user_id, year({DAY_EXPR}) * 12 + month({DAY_EXPR}) - 1 AS m FROM ratings WHERE ts IS NOT NULL
), c AS (SELECT user_id, min(m) AS c FROM a GROUP BY user_id),
sz AS (SELECT c, count(*) AS cohort_size FROM c GROUP BY c)
SELECT make_date(CAST(c.c // 12 AS INTEGER), CAST(c.c % 12 + 1 AS INTEGER), 1) AS cohort,
  CAST(a.m - c.c AS INTEGER) AS month_offset, count(*) AS n_users, any_value(sz.cohort_size) AS cohort_size
FROM a JOIN c USING (user_id) JOIN sz ON sz.c = c.c GROUP BY 1, 2"""
