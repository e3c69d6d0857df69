"""Page index and page range arithmetic.

An index ``k < 0`` counts from the end (``page_count + k``). A range is
inclusive on both ends; a null start means 0 and a null end means -1. A
resolved range is valid when ``0 <= s <= e < page_count``. All helpers
accept literals or Columns, so ranges may vary per document and the work
stays row-local (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def resolve_index(k, n) -> Column:
    """Resolve a possibly negative index against a page count."""
    k, n = col_or_lit(k), col_or_lit(n)
    return F.when(k < 0, n + k).otherwise(k)


def resolve_range(start, end, n) -> tuple[Column, Column]:
    """Resolved inclusive bounds with null defaults 0 and -1."""
    s = F.coalesce(col_or_lit(start).cast("int"), F.lit(0))
    e = F.coalesce(col_or_lit(end).cast("int"), F.lit(-1))
    return resolve_index(s, n), resolve_index(e, n)


def range_is_valid(s: Column, e: Column, n) -> Column:
    n = col_or_lit(n)
    return (s >= 0) & (s <= e) & (e < n)


def check_page_list(indices) -> list[int]:
    """Reject empty index lists before any job runs."""
    values = list(indices)
    if not values:
        raise ValueError("a page index list must not be empty")
    for v in values:
        if not isinstance(v, int) or isinstance(v, bool):
            raise TypeError(f"page indices must be integers, got {v!r}")
    return values
