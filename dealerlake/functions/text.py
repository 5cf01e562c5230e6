"""Text column builders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII separator controls U+001C..U+001F,
# the same set a Python str.strip() removes. (?U) makes \s Unicode-aware.
_WS = r"[\s\x1c-\x1f]"
WHITESPACE_EDGES = rf"(?U)^{_WS}+|{_WS}+$"
WHITESPACE_RUN = rf"(?U){_WS}+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; null stays null.

    Spark's trim() only removes the plain space, so tabs, non-breaking
    spaces and line breaks need this regular expression instead.
    """
    return F.regexp_replace(_col(c), WHITESPACE_EDGES, "")


def is_blank(c: Column | str) -> Column:
    """True for null or white-space-only text."""
    c = _col(c)
    return c.isNull() | (strip_ws(c) == F.lit(""))


def split_words(c: Column | str) -> Column:
    """Split text into words on runs of Unicode white space."""
    return F.split(_col(c), WHITESPACE_RUN)


def trim_upper(c: Column | str) -> Column:
    """Case- and padding-insensitive form of a code: trimmed, upper case."""
    return F.upper(strip_ws(c))
