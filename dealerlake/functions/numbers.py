"""Numeric text parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlake.functions.text import _col, strip_ws


def parse_grouped_number(c: Column | str, separators: str = ".,") -> Column:
    """Read text written with digit-group separators as a whole number.

    Every separator character is removed wherever it stands ('1,250.50' is
    125050), surrounding white space is ignored, and what is left must be
    an optional sign and digits that fit a bigint; anything else (currency
    prefixes, inner spaces, exponents, empty text, null) gives null.
    """
    digits = strip_ws(F.translate(_col(c), separators, ""))
    return F.when(digits.rlike(r"^[+-]?[0-9]+$"), digits.try_cast("bigint"))


def parse_integer_key(c: Column | str) -> Column:
    """A key already trimmed: an optional sign and digits fitting bigint,
    leading zeros allowed ('007' is 7); anything else null."""
    c = _col(c)
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("bigint"))
