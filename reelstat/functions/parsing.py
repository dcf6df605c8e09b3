"""Strict parsing of raw rating export lines.

A line is ``userId,movieId,rating[,timestamp[,...]]``. Fields are trimmed of
spaces and tabs. Ids are unsigned decimal integers that fit a signed 64-bit
long (leading zeros allowed); the rating is an optionally signed decimal number
or ``NaN``; the timestamp is kept only when it is a decimal integer. Every check
is a column expression, so the rules hold whichever columns a query prunes. Patterns
end with ``\\z``, as ``$`` would also match before a final line end.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_FIRST_FIELD = "userId"
UNSIGNED_INT = r"^[0-9]+\z"
SIGNED_INT = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
BLANK = r"^[ \t]*\z"
FIELD_BLANKS = " \t"


def strip_cr(value: Column) -> Column:
    return F.when(value.endswith("\r"), value.substr(F.lit(1), F.length(value) - 1)).otherwise(value)


def fields(line: Column) -> Column:
    return F.transform(F.split(line, ",", -1), lambda f: F.trim(f, F.lit(FIELD_BLANKS)))


def is_blank(line: Column) -> Column:
    return line.rlike(BLANK)


def field(arr: Column, position: int) -> Column:
    """One-based field, null when the line is shorter."""
    return F.get(arr, position - 1)


def as_id(text: Column) -> Column:
    """Long value of an unsigned decimal id, null when not one."""
    return F.when(text.rlike(UNSIGNED_INT), text.try_cast("long"))


def as_rating(text: Column) -> Column:
    """Double value of a decimal number or ``NaN``, null when neither."""
    return (F.when(text == "NaN", F.lit(float("nan")))
            .when(text.rlike(DECIMAL), text.try_cast("double")))


def as_ts(text: Column) -> Column:
    return F.when(text.rlike(SIGNED_INT), text.try_cast("long"))
