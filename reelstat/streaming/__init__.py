"""Structured Streaming jobs over files landing in a folder.

Every job reads its landing folder with Spark's file source, which records in
the job's checkpoint which files each micro-batch took, so a file is processed
exactly once across stops and restarts. Results are published per batch into
``<output>/batch=<id>`` folders; a batch that is re-run after a failure
rewrites its own folder, so re-runs never duplicate rows.
"""
