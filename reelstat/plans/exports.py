"""Raw rating export files: parse, audit, quarantine and merge into the store.

Each export line is classified once by ``classify_lines`` as ``blank`` (empty
or only spaces and tabs), ``header`` (first trimmed field ``userId``, anywhere
in a file), ``valid`` or ``rejected``; every other query reads that
classification, so the loader, the error list and the audit always agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions import parsing as P
from reelstat.operators.dealing import dealt
from reelstat.operators.ranking import global_row_number
from reelstat.plans.activity import utc_day
from reelstat.sources import tables

EXPORT_DAY = r"([0-9]{4}-[0-9]{2}-[0-9]{2})"
LOADED_COLUMNS = ["file", "line_no", "user_id", "movie_id", "rating", "ts"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``kind``, ``reason`` and the typed fields to ``file, line_no, value``.

    (file, line_no) identifies a line; the classification is a projection of
    each line's own row, so it needs no shuffle.
    """
    line = P.strip_cr(F.col("value"))
    f = P.fields(line)
    user, movie, rating = P.field(f, 1), P.field(f, 2), P.field(f, 3)
    user_id, movie_id, rating_v = P.as_id(user), P.as_id(movie), P.as_rating(rating)
    reason = (F.when(F.size(f) < 3, F.lit("too_few_fields"))
               .when(user_id.isNull(), F.lit("bad_user_id"))
               .when(movie_id.isNull(), F.lit("bad_movie_id"))
               .when(rating_v.isNull(), F.lit("bad_rating")))
    kind = (F.when(P.is_blank(line), F.lit("blank"))
             .when(P.field(f, 1) == P.HEADER_FIRST_FIELD, F.lit("header"))
             .when(reason.isNull(), F.lit("valid"))
             .otherwise(F.lit("rejected")))
    return (lines.select("file", "line_no", "value", kind.alias("kind"),
                         F.col("value").endswith("\r").alias("had_cr"),
                         F.when(kind == "rejected", reason).alias("reason"),
                         user_id.alias("user_id"), movie_id.alias("movie_id"),
                         rating_v.alias("rating"), P.as_ts(P.field(f, 4)).alias("ts")))


def load_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed ratings of every valid line, repeated lines included."""
    return classify_lines(lines).where(F.col("kind") == "valid").select(*LOADED_COLUMNS)


def rating_line_errors(lines: DataFrame) -> DataFrame:
    """Every rejected data line with the first check it failed."""
    return (classify_lines(lines).where(F.col("kind") == "rejected")
            .select("file", "line_no", "value", "reason"))


def export_day(file):
    """The date in a file's path; null where there is none."""
    return F.try_to_date(F.regexp_extract(file, EXPORT_DAY, 1), "yyyy-MM-dd")


def _is_late(ts, day):
    return F.coalesce(utc_day(ts) < day, F.lit(False))


def export_file_audit(lines: DataFrame) -> DataFrame:
    c = classify_lines(lines).withColumn("export_day", export_day(F.col("file")))

    def n(kind):
        return F.sum((F.col("kind") == kind).cast("long")).alias(f"n_{kind}")

    late = (F.col("kind") == "valid") & _is_late(F.col("ts"), F.col("export_day"))
    return (c.groupBy("file").agg(
        F.first("export_day").alias("export_day"), F.count(F.lit(1)).alias("n_lines"),
        n("blank"), n("header"), n("valid"), n("rejected"),
        F.sum(late.cast("long")).alias("n_late"), F.max("had_cr").alias("crlf")))


def late_rating_lines(lines: DataFrame) -> DataFrame:
    valid = load_rating_lines(lines).withColumn("export_day", export_day(F.col("file")))
    return (valid.where(_is_late(F.col("ts"), F.col("export_day")))
                 .select("file", "line_no", "user_id", "movie_id", "ts",
                         F.datediff("export_day", utc_day(F.col("ts"))).cast("int").alias("days_late")))


def merge_rating_exports(store: DataFrame, lines: DataFrame) -> DataFrame:
    """Upsert valid export rows into the store: the newest rating per (user, movie).

    Largest ts wins, null oldest; on equal ts an export row beats a store row;
    among export rows the later file, then the larger line_no; among store rows
    the largest rating, null and NaN lowest (NaN above null).

    Export files are ranked once (one row per file), so "later file, then
    larger line" is one long key: the file's rank above bit 32, the line
    number (below 2^32 within one export file) beneath it. Everything else is hash aggregates that
    share a single shuffle by (user, movie): the best export and the best store
    rating per (user, movie, ts), then per pair the rating at the largest ts.
    """
    valid = load_rating_lines(lines)
    files = global_row_number(valid.select("file").distinct(), [F.col("file")], "file_rank")
    exports = (valid.join(files, "file")
               .select("user_id", "movie_id", "ts", "rating",
                       (F.shiftleft(F.col("file_rank"), 32) + F.col("line_no")).alias("key"),
                       F.lit(True).alias("is_export")))
    stored = store.select("user_id", "movie_id", "ts", "rating", F.lit(None).cast("long").alias("key"),
                          F.lit(False).alias("is_export"))
    r = F.col("rating")
    per_ts = (dealt(exports.unionByName(stored), ["user_id", "movie_id"], lines, store)
              .groupBy("user_id", "movie_id", "ts")
              .agg(F.max("key").alias("key"), F.max_by("rating", "key").alias("export_rating"),
                   F.max(F.when(~F.col("is_export") & r.isNotNull() & ~F.isnan(r), r)).alias("store_num"),
                   F.max(~F.col("is_export") & F.isnan(r)).alias("store_nan")))
    export_won = F.col("key").isNotNull()
    store_best = F.coalesce(F.col("store_num"), F.when(F.col("store_nan"), F.lit(float("nan"))))
    chosen = per_ts.select("user_id", "movie_id", "ts", export_won.alias("is_export"),
                           F.when(export_won, F.col("export_rating")).otherwise(store_best).alias("rating"))
    at_null = F.col("ts").isNull()
    per_pair = chosen.groupBy("user_id", "movie_id").agg(
        F.max("ts").alias("ts"),
        F.max_by("rating", "ts").alias("rating_ts"), F.max_by("is_export", "ts").alias("export_ts"),
        F.first(F.when(at_null, F.col("rating")), ignorenulls=True).alias("rating_null"),
        F.max(F.when(at_null, F.col("is_export"))).alias("export_null"))
    has_ts = F.col("ts").isNotNull()
    return per_pair.select(
        "user_id", "movie_id",
        F.when(has_ts, F.col("rating_ts")).otherwise(F.col("rating_null")).alias("rating"), "ts",
        F.when(F.when(has_ts, F.col("export_ts")).otherwise(F.col("export_null")), F.lit("export"))
         .otherwise(F.lit("store")).alias("source"))


def export_load_check(lines: DataFrame, store: DataFrame) -> DataFrame:
    """Per export file, how many of its valid lines the ratings store holds.

    A line is *loaded* if the store has its very row (null and NaN equal themselves), else
    *superseded* if the store has a later rating of the same user and movie, a null ts being
    the earliest, else *missing*. Lines and stored rows meet in one shuffle by user and movie,
    each distinct row once, so repeats on either side cost nothing. Every file has a row.
    """
    row = ["user_id", "movie_id", "rating", "ts"]
    parsed = classify_lines(lines)
    valid = parsed.where("kind = 'valid'").groupBy("file", *row).agg(F.count("*").alias("n"))
    stored = store.select(F.lit(None).cast("string").alias("file"), *row, F.lit(0).cast("long").alias("n"))
    in_store = F.col("file").isNull()
    per_row = (dealt(valid.unionByName(stored), ["user_id", "movie_id"], lines, store)
               .groupBy(*row, "file").agg(F.sum("n").alias("n"))
               .withColumn("held", F.max(in_store).over(Window.partitionBy(*row)))
               .withColumn("newest", F.max(F.when(in_store, F.col("ts"))).over(Window.partitionBy("user_id", "movie_id"))))
    later = F.coalesce(F.col("newest") > F.col("ts"), F.col("ts").isNull() & F.col("newest").isNotNull())
    state = F.when(F.col("held"), "n_loaded").when(later, "n_superseded").otherwise("n_missing")
    states = per_row.where(~in_store).select("file", "n", state.alias("state"))
    files = parsed.select("file", F.lit(0).cast("long").alias("n"), F.lit("").alias("state"))
    return states.unionByName(files).groupBy("file").agg(
        F.sum("n").alias("n_valid"),
        *[F.sum(F.when(F.col("state") == name, F.col("n")).otherwise(0)).alias(name) for name in ("n_loaded", "n_superseded", "n_missing")])


# -- table jobs ---------------------------------------------------------------

def _lines(fn):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(tables.rating_lines(spark, tables_dir))
    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


load_rating_lines_job = _lines(load_rating_lines)
rating_line_errors_job = _lines(rating_line_errors)
export_file_audit_job = _lines(export_file_audit)
late_rating_lines_job = _lines(late_rating_lines)


def merge_rating_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return merge_rating_exports(tables.ratings(spark, tables_dir), tables.rating_lines(spark, tables_dir))


def export_load_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return export_load_check(tables.rating_lines(spark, tables_dir), tables.ratings(spark, tables_dir))


# -- reference SQL (DuckDB) -----------------------------------------------------

PARSED_CTE = r"""d AS (SELECT DISTINCT file, line_no, value FROM rating_lines),
s AS (
  SELECT file, line_no, value,
    CASE WHEN ends_with(value, chr(13)) THEN left(value, length(value) - 1) ELSE value END AS line
  FROM d
), f AS (
  SELECT *, list_transform(string_split(line, ','), lambda x: trim(x, ' ' || chr(9))) AS fs FROM s
), t AS (
  SELECT *,
    CASE WHEN regexp_matches(coalesce(fs[1], ''), '^[0-9]+$') THEN TRY_CAST(fs[1] AS BIGINT) END AS user_id,
    CASE WHEN regexp_matches(coalesce(fs[2], ''), '^[0-9]+$') THEN TRY_CAST(fs[2] AS BIGINT) END AS movie_id,
    CASE WHEN fs[3] = 'NaN' THEN 'NaN'::DOUBLE
         WHEN regexp_matches(coalesce(fs[3], ''), '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(fs[3] AS DOUBLE) END AS rating,
    CASE WHEN regexp_matches(coalesce(fs[4], ''), '^[+-]?[0-9]+$') THEN TRY_CAST(fs[4] AS BIGINT) END AS ts
  FROM f
), c AS (
  SELECT *,
    CASE WHEN regexp_matches(line, '^[ \t]*$') THEN 'blank'
         WHEN fs[1] = 'userId' THEN 'header'
         WHEN len(fs) >= 3 AND user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL THEN 'valid'
         ELSE 'rejected' END AS kind,
    CASE WHEN len(fs) < 3 THEN 'too_few_fields' WHEN user_id IS NULL THEN 'bad_user_id'
         WHEN movie_id IS NULL THEN 'bad_movie_id' ELSE 'bad_rating' END AS reason,
    CAST(regexp_extract(file, '([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS export_day,
    CASE WHEN ts IS NULL THEN NULL ELSE DATE '1970-01-01' + CAST(floor(ts / 86400) AS INTEGER) END AS ts_day
  FROM t
)"""

LOAD_RATING_LINES_SQL = f"WITH {PARSED_CTE} SELECT file, line_no, user_id, movie_id, rating, ts FROM c WHERE kind = 'valid'"

RATING_LINE_ERRORS_SQL = f"WITH {PARSED_CTE} SELECT file, line_no, value, reason FROM c WHERE kind = 'rejected'"

EXPORT_FILE_AUDIT_SQL = f"""WITH {PARSED_CTE}
SELECT file, any_value(export_day) AS export_day, count(*) AS n_lines,
  count(*) FILTER (WHERE kind = 'blank') AS n_blank, count(*) FILTER (WHERE kind = 'header') AS n_header,
  count(*) FILTER (WHERE kind = 'valid') AS n_valid, count(*) FILTER (WHERE kind = 'rejected') AS n_rejected,
  count(*) FILTER (WHERE kind = 'valid' AND ts_day < export_day) AS n_late,
  bool_or(ends_with(value, chr(13))) AS crlf
FROM c GROUP BY file"""

LATE_RATING_LINES_SQL = f"""WITH {PARSED_CTE}
SELECT file, line_no, user_id, movie_id, ts, CAST(export_day - ts_day AS INTEGER) AS days_late
FROM c WHERE kind = 'valid' AND ts_day < export_day"""

MERGE_RATING_EXPORTS_SQL = f"""WITH {PARSED_CTE}, cand AS (
  SELECT user_id, movie_id, rating, ts, 1 AS is_export, file, line_no FROM c WHERE kind = 'valid'
  UNION ALL
  SELECT user_id, movie_id, rating, ts, 0, NULL, NULL FROM ratings
)
SELECT user_id, movie_id, rating, ts, CASE WHEN is_export = 1 THEN 'export' ELSE 'store' END AS source
FROM cand QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC NULLS LAST, is_export DESC,
  file DESC NULLS LAST, line_no DESC NULLS LAST,
  CASE WHEN rating IS NULL OR isnan(rating) THEN 0 ELSE 1 END DESC,
  CASE WHEN rating IS NULL OR isnan(rating) THEN 0 ELSE rating END DESC) = 1"""

EXPORT_LOAD_CHECK_SQL = f"""WITH {PARSED_CTE}, newest AS (
  SELECT user_id, movie_id, max(ts) AS ts FROM ratings GROUP BY user_id, movie_id
), stored AS (SELECT DISTINCT user_id, movie_id, rating, ts FROM ratings), states AS (
  SELECT c.file, CASE WHEN c.kind <> 'valid' THEN NULL WHEN s.user_id IS NOT NULL THEN 'loaded'
    WHEN n.ts > c.ts OR c.ts IS NULL AND n.ts IS NOT NULL THEN 'superseded' ELSE 'missing' END AS state
  FROM c LEFT JOIN newest n ON n.user_id = c.user_id AND n.movie_id = c.movie_id
  LEFT JOIN stored s ON s.user_id = c.user_id AND s.movie_id = c.movie_id
    AND s.rating IS NOT DISTINCT FROM c.rating AND s.ts IS NOT DISTINCT FROM c.ts
)
SELECT file, count(state) AS n_valid, count(*) FILTER (WHERE state = 'loaded') AS n_loaded,
  count(*) FILTER (WHERE state = 'superseded') AS n_superseded, count(*) FILTER (WHERE state = 'missing') AS n_missing
FROM states GROUP BY file"""
