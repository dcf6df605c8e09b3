"""Lines of a whole text file held in one string.

A leading byte-order mark (U+FEFF) is not part of any line; the body is split
on LF; the empty piece after a final LF is not a line; an empty body has no
lines. The raw lines keep a trailing CR; ``values`` removes exactly one.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

BOM = "\ufeff"
BOM_BYTES = 3


def has_bom(body: Column) -> Column:
    return body.startswith(BOM)


def without_bom(body: Column) -> Column:
    return F.when(has_bom(body), body.substr(F.lit(2), F.length(body))).otherwise(body)


def raw_lines(body: Column) -> Column:
    """``array<string>`` of the lines, each still carrying its CR if it had one."""
    text = without_bom(body)
    pieces = F.split(text, "\n", -1)
    return (F.when(text == "", F.array().cast("array<string>"))
            .when(text.endswith("\n"), F.slice(pieces, F.lit(1), F.size(pieces) - 1))
            .otherwise(pieces))


def drop_cr(line: Column) -> Column:
    """Remove one trailing CR."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def values(body: Column) -> Column:
    """``array<string>`` of line texts, one trailing CR removed from each."""
    return F.transform(raw_lines(body), drop_cr)


def first_offset(body: Column) -> Column:
    """Byte offset of the first line: 3 after a byte-order mark, else 0."""
    return F.when(has_bom(body), F.lit(BOM_BYTES)).otherwise(F.lit(0)).cast("long")
