"""Genre lists from the catalogue's raw pipe-separated ``genres`` string.

Pieces are split on ``|``, empty pieces are dropped, and pieces are neither
trimmed nor case-folded: ``drama``, `` Comedy`` and ``Drama`` are different
genres. A null or empty string lists no genre.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# MovieLens's marker for a movie without genres; it is not a genre itself.
NO_GENRES = "(no genres listed)"


def genre_list(genres: Column) -> Column:
    """All listed pieces in order, repeats and the placeholder kept."""
    pieces = F.split(F.coalesce(genres, F.lit("")), r"\|", -1)
    return F.filter(pieces, lambda g: g != "")


def real_genres(genres: Column) -> Column:
    """Listed genres in order with the placeholder removed; repeats kept."""
    return F.filter(genre_list(genres), lambda g: g != NO_GENRES)


def distinct_genres(genres: Column) -> Column:
    """Each real genre of a movie once."""
    return F.array_distinct(real_genres(genres))
