"""Text forms of values in key<TAB>value results."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

_UDF = {}


def _shortest_decimal(c: Column) -> Column:
    """Arrow-batched shortest round-trip decimal of finite doubles.

    The batch function is defined here, not at module level, so it travels to
    the Python workers by value and they need no copy of this package.
    """
    if "udf" not in _UDF:
        def shortest_batch(values: pd.Series) -> pd.Series:
            import math as m

            import numpy as numpy_

            def one(v):
                if m.isinf(v):
                    return "Infinity" if v > 0 else "-Infinity"
                return numpy_.format_float_positional(v, unique=True, trim="0")
            return values.map(one)

        _UDF["udf"] = F.pandas_udf(shortest_batch, StringType())
    return _UDF["udf"](c)


def double_text(c: Column) -> Column:
    """The shortest plain decimal that reads back as the same double.

    At least one digit follows the point (``4.0``, ``3.8333333333333335``);
    NaN is ``NaN`` and null is ``null``. The JVM's own conversion switches to
    exponent form and is not always shortest, so finite values are formatted
    in Arrow batches with NumPy's shortest round-trip algorithm.
    """
    return (F.when(c.isNull(), F.lit("null"))
             .when(F.isnan(c), F.lit("NaN"))
             .otherwise(_shortest_decimal(c)))


def value_text(c: Column, data_type: str) -> Column:
    """Text of a key or value column: doubles as ``double_text``, null as ``null``."""
    if data_type in ("double", "float"):
        return double_text(c.cast("double"))
    return F.coalesce(c.cast("string"), F.lit("null"))
