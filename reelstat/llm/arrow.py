"""Add columns to a table from functions over Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

ROWS = 1000


def arrow_schema(ddl: str) -> pa.Schema:
    """The Arrow schema of a Spark DDL string."""
    return to_arrow_schema(_parse_datatype_string(ddl))


def with_columns(df: DataFrame, added: str, compute: Callable[[Iterator[pa.RecordBatch]], Iterator[list]]) -> DataFrame:
    """``df`` with the columns of the DDL string ``added`` appended.

    ``compute`` gets an iterator over batches and yields, for each batch in
    order, one list or array of values per added column. A column of ``df``
    whose name (in any case) equals an added one is replaced. Batches have at most
    ``ROWS`` rows, so few texts are Python strings at a time.
    """
    new = _parse_datatype_string(added)
    taken = {f.name.lower() for f in new}
    kept = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]
    schema = StructType([StructField(df.schema[i].name, df.schema[i].dataType) for i in kept] + list(new))

    types = arrow_schema(added)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def source():
            for batch in batches:
                for start in range(0, max(1, batch.num_rows), ROWS):
                    held.append(batch.slice(start, ROWS))
                    yield held[-1]

        for values in compute(source()):
            batch = held.pop(0)
            columns = [batch.column(i) for i in kept] + [
                v if isinstance(v, pa.Array) else pa.array(v, type=f.type) for v, f in zip(values, types)]
            yield pa.RecordBatch.from_arrays(columns, [f.name for f in schema])

    return df.mapInArrow(run, schema)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores after it as make it none of ``df``'s columns."""
    while name.lower() in {c.lower() for c in df.columns}:
        name += "_"
    return name


def texts(batch: pa.RecordBatch, name: str = "text") -> list[str]:
    """The values of a text column, null as the empty text."""
    return [t or "" for t in batch.column(batch.schema.get_field_index(name)).to_pylist()]
