"""Command-line jobs: ``python -m reelstat.cli <job> <inputs...> <output>``.

Inputs are raw exports (CSV ratings and catalogue lines, text files, export
folders) or Parquet tables (paths ending in ``.parquet``). Results are written
as ``key<TAB>value`` text under a new folder, which must not exist yet.
"""

from __future__ import annotations

import argparse

from reelstat import session
from reelstat.plans import catalogue, favourites, ratings as R, reports, text
from reelstat.sources import pairs, readers


def _pairs_job(read, transform, key, value):
    def run(spark, args):
        df = transform(*[read_one(spark, p) for read_one, p in zip(read, args.inputs)])
        pairs.write_pairs(df, key, value, args.output)
    return run


JOBS = {
    "genre_counts": _pairs_job([readers.movies], catalogue.genre_counts, "genre", "n_movies"),
    "avg_rating_per_user": _pairs_job([readers.ratings], R.avg_rating_per_user, "user_id", "avg_rating"),
    "avg_rating_per_movie": _pairs_job([readers.ratings], R.avg_rating_per_movie, "movie_id", "avg_rating"),
    "top_user_per_movie": _pairs_job([readers.ratings], favourites.top_user_per_movie, "movie_id", "user_id"),
    "top_movie_per_user": _pairs_job([readers.ratings], favourites.top_movie_per_user, "user_id", "movie_id"),
    "likes_per_movie": _pairs_job([readers.ratings], favourites.likes_per_movie, "movie_id", "likes"),
    "top_title_per_user": _pairs_job([readers.ratings, readers.movies], favourites.top_title_per_user,
                                     "user_id", "title"),
    "word_count": _pairs_job([readers.text_files], text.word_count, "word", "n"),
}

INPUTS = {"top_title_per_user": ["ratings", "movies"]}


def _streams():
    from reelstat.streaming import jobs

    return {
        "stream_word_count": jobs.run_word_count,
        "stream_movie_stats": jobs.run_movie_stats,
        "stream_favourites": jobs.run_favourites,
        "stream_dedupe_ratings": jobs.run_dedupe,
        "stream_rating_load": jobs.run_incremental_load,
        "stream_hourly_counts": jobs.run_hourly_counts,
        "stream_quarantine": jobs.run_quarantine,
    }


STREAMS = _streams()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="reelstat")
    sub = parser.add_subparsers(dest="job", required=True)
    for name in JOBS:
        p = sub.add_parser(name)
        for label in INPUTS.get(name, ["input"]):
            p.add_argument(label)
        p.add_argument("output")
    for name in ("lines_by_number", "lines_by_offset"):
        p = sub.add_parser(name)
        p.add_argument("input")
        p.add_argument("output")
        p.add_argument("--large-files", action="store_true",
                       help="read lines split by split instead of each file whole")
    p = sub.add_parser("movies_by_genre")
    p.add_argument("movies")
    p.add_argument("output")
    p.add_argument("genre")
    p = sub.add_parser("titles_by_like_count")
    p.add_argument("ratings")
    p.add_argument("movies")
    p.add_argument("output", help="root folder for intermediate/ and output/")
    p.add_argument("--separator", default=" ")
    p = sub.add_parser("user_averages_text")
    p.add_argument("ratings")
    p.add_argument("output")
    p = sub.add_parser("load_rating_lines")
    p.add_argument("lines")
    p.add_argument("ratings_out")
    p.add_argument("quarantine_out")
    p = sub.add_parser("ratings_by_month_export")
    p.add_argument("ratings")
    p.add_argument("output")
    p = sub.add_parser("movie_catalogue")
    p.add_argument("movies")
    p.add_argument("catalogue")
    p = sub.add_parser("rating_model")
    p.add_argument("ratings")
    p.add_argument("model", help="folder to save the trained model in")
    p.add_argument("predictions", help="folder for the held-out predictions (Parquet)")
    p = sub.add_parser("merge_rating_exports")
    p.add_argument("lines")
    p.add_argument("store")
    p.add_argument("--initial-store", default=None)
    for name in STREAMS:
        p = sub.add_parser(name, help="process landed files, then stop (or keep running with --follow)")
        p.add_argument("landing")
        p.add_argument("output")
        p.add_argument("checkpoint")
        p.add_argument("--files-per-batch", type=int, default=None)
        p.add_argument("--follow", action="store_true")
    args = parser.parse_args(argv)

    spark = session.build_session(f"reelstat-{args.job}")
    if args.job in JOBS:
        labels = INPUTS.get(args.job, ["input"])
        args.inputs = [getattr(args, label) for label in labels]
        JOBS[args.job](spark, args)
    elif args.job in ("lines_by_number", "lines_by_offset"):
        key = "line_no" if args.job == "lines_by_number" else "byte_offset"
        if args.large_files:
            lines = readers.text_lines(spark, args.input).withColumnRenamed("file", "path")
            df = text.gather_lines(lines.select("path", key, "value"), key)
        else:
            df = getattr(text, args.job)(readers.text_files(spark, args.input))
        pairs.write_pairs(df, key, "lines", args.output)
    elif args.job == "movies_by_genre":
        df = catalogue.movies_by_genre(readers.movies(spark, args.movies), args.genre)
        pairs.write_pairs(df, "genre", "title", args.output, sort="movie_id")
    elif args.job == "titles_by_like_count":
        reports.write_likes_report(readers.ratings(spark, args.ratings), readers.movies(spark, args.movies),
                                   args.output, args.separator)
    elif args.job == "user_averages_text":
        reports.write_user_averages(readers.ratings(spark, args.ratings), args.output)
    elif args.job == "load_rating_lines":
        session.checkpoint_dir(spark)
        reports.load_rating_exports(readers.rating_lines(spark, args.lines), args.ratings_out, args.quarantine_out)
    elif args.job == "ratings_by_month_export":
        reports.write_ratings_by_month(readers.ratings(spark, args.ratings), args.output)
    elif args.job == "movie_catalogue":
        reports.upsert_catalogue(spark, readers.movies(spark, args.movies), args.catalogue)
    elif args.job == "rating_model":
        from reelstat.plans import models

        ratings = readers.ratings(spark, args.ratings)
        models.rating_model(ratings, args.model).write.mode("errorifexists").parquet(args.predictions)
        err = models.test_error(ratings).first()
        print(f"test rmse {err.rmse:.6f}, mean-rating baseline {err.baseline_rmse:.6f}")
    elif args.job in STREAMS:
        q = STREAMS[args.job](spark, args.landing, args.output, args.checkpoint,
                              files_per_batch=args.files_per_batch, once=not args.follow)
        if args.follow:
            q.awaitTermination()
    elif args.job == "merge_rating_exports":
        initial = readers.ratings(spark, args.initial_store) if args.initial_store else None
        reports.merge_into_store(spark, args.store, readers.rating_lines(spark, args.lines), initial,
                                 quarantine_path=args.store.rstrip("/") + "-quarantine")


if __name__ == "__main__":
    main()
