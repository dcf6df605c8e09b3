"""The queries. Each module serves one part of the service's data.

Every query exists in two forms: a function of DataFrames (the logic, used by
the command-line jobs and the streaming jobs) and a ``*_job(spark, tables_dir)``
function that loads the Parquet tables under ``tables_dir`` and applies it.
"""
