"""Operators that prepare a text corpus for training language models.

Each module holds one operator with its own general interface and, beside it,
the table job that runs it over the Parquet tables of a folder. Nothing outside
this package imports it.
"""

import sys

from pyspark import cloudpickle

from reelstat.sources import raw_files

# What tasks call travels to the Python workers by value, so they need no copy of it.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(raw_files)
