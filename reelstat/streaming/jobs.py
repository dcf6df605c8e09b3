"""The streaming jobs. Each ``run_*`` function starts (or resumes, from its
checkpoint) a query and, with ``once=True``, processes every file that has
landed and returns; the matching ``read_*`` function reads the published result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelstat.functions.words import words
from reelstat.plans.activity import day_number
from reelstat.plans.exports import LOADED_COLUMNS, classify_lines
from reelstat.streaming import publish
from reelstat.streaming.files import export_line_stream, text_file_stream

WORD_COUNTS = "word string, n long"
MOVIE_STATS = "movie_id long, n_ratings long, k long, s double"
FAVOURITES = "user_id long, neg_rating double, movie_id long"
LOADED = "file string, line_no long, user_id long, movie_id long, rating double, ts long"
QUARANTINE = "file string, line_no long, value string, reason string"
HOURLY = "batch_id long, movie_id long, hour_start timestamp, hour_end timestamp, n long, passed timestamp"


def _start(df: DataFrame, checkpoint: str, sink, once: bool, mode: str = "update"):
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    q = writer.start()
    if once:
        q.awaitTermination()
    return q


def _upsert_sink(root: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        publish.write_batch(batch, root, batch_id)
    return sink


def _valid(lines: DataFrame) -> DataFrame:
    return classify_lines(lines).where(F.col("kind") == "valid")


# -- word counts ------------------------------------------------------------------

def run_word_count(spark: SparkSession, landing: str, output: str, checkpoint: str,
                   files_per_batch: int | None = None, once: bool = True):
    """Running word totals; after each batch the changed totals are published."""
    counts = (text_file_stream(spark, landing, files_per_batch)
              .select(F.explode(words(F.col("body"))).alias("word"))
              .groupBy("word").agg(F.count(F.lit(1)).alias("n")))
    return _start(counts, checkpoint, _upsert_sink(output), once)


def read_word_count(spark: SparkSession, output: str) -> DataFrame:
    return publish.read_upserted(spark, output, WORD_COUNTS, ["word"])


# -- movie statistics -------------------------------------------------------------

def run_movie_stats(spark: SparkSession, landing: str, output: str, checkpoint: str,
                    files_per_batch: int | None = None, once: bool = True, quarantine: str | None = None):
    """Per-movie count of valid lines and sum/count of their non-NaN ratings."""
    lines = export_line_stream(spark, landing, files_per_batch)
    ok = ~F.isnan("rating")
    stats = (_valid(lines).groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("n_ratings"), F.count(F.when(ok, 1)).alias("k"),
                  F.sum(F.when(ok, F.col("rating"))).alias("s")))
    q = _start(stats, checkpoint, _upsert_sink(output), once)
    if quarantine:
        run_quarantine(spark, landing, quarantine, checkpoint + "-quarantine", files_per_batch, once)
    return q


def read_movie_stats(spark: SparkSession, output: str) -> DataFrame:
    s = publish.read_upserted(spark, output, MOVIE_STATS, ["movie_id"])
    return s.select("movie_id", "n_ratings", (F.col("s") / F.col("k")).alias("avg_rating"))


def run_quarantine(spark: SparkSession, landing: str, output: str, checkpoint: str,
                   files_per_batch: int | None = None, once: bool = True):
    """Append every malformed export line, with its reason, to the quarantine table."""
    bad = (classify_lines(export_line_stream(spark, landing, files_per_batch))
           .where(F.col("kind") == "rejected").select("file", "line_no", "value", "reason"))

    def sink(batch, batch_id):
        publish.write_batch(batch, output, batch_id)
    return _start(bad, checkpoint, sink, once, mode="append")


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    return publish.read_appended(spark, output, QUARANTINE)


# -- favourites ------------------------------------------------------------------

def run_favourites(spark: SparkSession, landing: str, output: str, checkpoint: str,
                   files_per_batch: int | None = None, once: bool = True):
    """Each user's current favourite: largest non-NaN rating, ties to the smallest movie."""
    lines = export_line_stream(spark, landing, files_per_batch)
    best = (_valid(lines).where(~F.isnan("rating"))
            .groupBy("user_id")
            .agg(F.min(F.struct((-F.col("rating")).alias("neg_rating"), F.col("movie_id").alias("movie_id")))
                 .alias("b"))
            .select("user_id", "b.neg_rating", "b.movie_id"))
    return _start(best, checkpoint, _upsert_sink(output), once)


def read_favourites(spark: SparkSession, output: str) -> DataFrame:
    f = publish.read_upserted(spark, output, FAVOURITES, ["user_id"])
    return f.select("user_id", "movie_id", (-F.col("neg_rating")).alias("rating"))


# -- de-duplicated loading ----------------------------------------------------------

EVENT = ["user_id", "movie_id", "rating", "ts"]


def run_dedupe(spark: SparkSession, landing: str, output: str, checkpoint: str,
               files_per_batch: int | None = None, once: bool = True):
    """Append each rating event once, carrying the earliest line of the batch that brought it.

    A streaming aggregate keeps, per event, the times of the first and the
    latest batch that held it in Spark's state store, so a batch costs time in
    proportion to the batch, not to everything loaded before. An event is new
    exactly when both times are equal, in whatever order its files arrive.
    """
    valid = _valid(export_line_stream(spark, landing, files_per_batch)).withColumn("seen", F.current_timestamp())
    first = (valid.groupBy(*EVENT)
             .agg(F.min(F.struct("file", "line_no")).alias("f"), F.min("seen").alias("first"), F.max("seen").alias("latest"))
             .select(F.col("f.file").alias("file"), F.col("f.line_no").alias("line_no"), *EVENT, "first", "latest"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        publish.write_batch(batch.where("first = latest").drop("first", "latest"), f"{output}/rows", batch_id)
    return _start(first, checkpoint, sink, once, mode="update")


def read_loaded(spark: SparkSession, output: str) -> DataFrame:
    return publish.read_appended(spark, f"{output}/rows", LOADED)


# -- incremental load --------------------------------------------------------------

def run_incremental_load(spark: SparkSession, landing: str, output: str, checkpoint: str,
                         files_per_batch: int | None = None, once: bool = True):
    """Load each arriving export file exactly once: valid rows to ``output/ratings``,
    malformed lines to ``output/quarantine``, and the file names to ``output/files``.

    All three are written for the batch before the checkpoint commits it; a
    batch interrupted before its commit is re-run with the same files and
    rewrites the same folders, so nothing is loaded twice or skipped.
    """
    lines = export_line_stream(spark, landing, files_per_batch)
    classified = classify_lines(lines)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        publish.write_batch(batch.where(F.col("kind") == "valid").select(*LOADED_COLUMNS),
                            f"{output}/ratings", batch_id)
        publish.write_batch(batch.where(F.col("kind") == "rejected").select("file", "line_no", "value", "reason"),
                            f"{output}/quarantine", batch_id)
        publish.write_batch(batch.select("file").distinct(), f"{output}/files", batch_id)
        batch.unpersist()
    return _start(classified, checkpoint, sink, once, mode="append")


def read_incremental_load(spark: SparkSession, output: str) -> DataFrame:
    return publish.read_appended(spark, f"{output}/ratings", LOADED)


# -- hourly counts -----------------------------------------------------------------

def run_hourly_counts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                      lateness: str = "1 day", files_per_batch: int | None = None, once: bool = True):
    """Publish each batch's ratings per movie and clock hour (UTC).

    ``passed`` is the largest rating time of the rows less ``lateness``. The
    largest ``passed`` of the batches so far is the watermark, by which
    ``read_hourly_counts`` tells closed hours and late ratings.
    """
    lines = export_line_stream(spark, landing, files_per_batch)
    events = (_valid(lines).where(day_number(F.col("ts")).isNotNull())  # other times have no hour
              .select("movie_id", F.timestamp_seconds("ts").alias("event_time")))
    passed = F.max("event_time") - F.lit(lateness).cast("interval")

    def sink(batch, batch_id):
        counts = (batch.groupBy("movie_id", F.window("event_time", "1 hour").alias("w"))
                  .agg(F.count(F.lit(1)).alias("n"), passed.alias("passed"))
                  .select(F.lit(batch_id).cast("long").alias("batch_id"), "movie_id", F.col("w.start").alias("hour_start"),
                          F.col("w.end").alias("hour_end"), "n", "passed"))
        publish.write_batch(counts, output, batch_id)
    return _start(events, checkpoint, sink, once, mode="append")


def read_hourly_counts(spark: SparkSession, output: str) -> DataFrame:
    """(movie_id, hour_start, hour_end, n, n_late, closed): every timed rating, counted once.

    An hour is closed when the watermark has passed its end; ``n`` of an open hour
    may still grow. ``n_late`` counts the ratings that came after their hour had
    closed, which ``n`` leaves out.
    """
    counts = publish.read_appended(spark, output, HOURLY)
    in_order = Window.orderBy("batch_id")  # one row per batch
    marks = counts.groupBy("batch_id").agg(F.max("passed").alias("passed")).select(
        "batch_id", F.max("passed").over(in_order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.max("passed").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("now"))
    late = F.coalesce(F.col("hour_end") <= F.col("before"), F.lit(False))
    return (counts.drop("passed").join(marks, "batch_id").groupBy("movie_id", "hour_start", "hour_end")
            .agg(F.sum(F.when(late, 0).otherwise(F.col("n"))).alias("n"),
                 F.sum(F.when(late, F.col("n")).otherwise(0)).alias("n_late"),
                 F.max(F.col("hour_end") <= F.col("now")).alias("closed")))
