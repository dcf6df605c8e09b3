"""reelstat: batch and streaming analytics for a movie-ratings service on PySpark.

Every query is a function from DataFrames to a DataFrame built from Spark's own
operators, so Catalyst prunes columns, pushes filters into the Parquet scan and
plans partial (map-side) aggregation before every shuffle.

Subpackages:

* ``sources``   -- declared schemas, table loaders, CSV/text readers, key/value sinks.
* ``functions`` -- column expressions: word tokens, file lines, genre lists, parsers.
* ``operators`` -- reusable DataFrame operators: arg-max, newest-row, lookups,
  ordered string gathering, exact medians from histograms, graph components.
* ``plans``     -- the queries, grouped by the table they serve.
* ``streaming`` -- Structured Streaming jobs over arriving export and text files.
"""

__version__ = "0.1.0"
