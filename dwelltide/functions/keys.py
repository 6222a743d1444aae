"""Article keys. A full article id is ``<base>-<suffix>``; jobs key on the base."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def dash_key(full_id: Column) -> Column:
    """Text before the first '-', or the whole id when it has none.

    Used for processed history and the article store: 'abc-12' -> 'abc'.
    """
    return F.substring_index(full_id, "-", 1)


def tail_key(full_id: Column) -> Column:
    """The id minus its last two characters ('' for ids of two or fewer).

    Used for raw client events: 'abc-12' -> 'abc-', 'a-b-1' -> 'a-b'.
    Characters are Unicode code points.
    """
    n = F.char_length(full_id)
    return F.when(n <= 2, F.lit("")).otherwise(full_id.substr(F.lit(1), n - 2))
