"""Text comparison helpers.

Codes, statuses and addresses are stored as entered, so two values are the
same when they agree after dropping trailing blanks and ignoring case. Each
helper builds a built-in Spark expression, so comparisons stay inside
whole-stage code generation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_key(col: Column | str) -> Column:
    """Comparison key: trailing blanks removed, then lower-cased (Unicode-aware)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(F.rtrim(c))


def text_equals(col: Column | str, value: str) -> Column:
    """``col`` equals ``value`` ignoring case and trailing blanks; NULL is not equal."""
    return match_key(col) == F.lit(value.rstrip(" ").lower())


def text_in(col: Column | str, values: Iterable[str]) -> Column:
    """``col`` is one of ``values`` ignoring case and trailing blanks; NULL fails."""
    return match_key(col).isin([v.rstrip(" ").lower() for v in values])


def text_not_in(col: Column | str, values: Iterable[str]) -> Column:
    """``col`` is present and none of ``values``; a NULL value is never 'not in'."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~text_in(c, values)


def canonical_code(col: Column | str) -> Column:
    """Display form of a code: trailing blanks removed and upper-cased."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.rtrim(c))


def concat_text(*parts: Column) -> Column:
    """String concatenation where any NULL part makes the result NULL."""
    return F.concat(*parts)
