"""Date column builders: multi-format parsing, range checks, periods."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlake.config import DOB_FORMATS, DOB_LAST_INVALID_YEAR
from dealerlake.functions.text import _col, strip_ws


def parse_date_multi(c: Column | str,
                     formats: tuple[tuple[str, str], ...] = DOB_FORMATS) -> Column:
    """Read text as a date by the first (pattern, shape) that fits, else null.

    The value is trimmed of white space first. A value must match a shape's
    regular expression as a whole and be a real calendar day for that
    pattern; times, two-digit years and impossible days give null. Uses
    try_to_date, so bad values never fail the job under ANSI mode.
    """
    text = strip_ws(c)
    return F.coalesce(*[
        F.when(text.rlike(shape), F.try_to_date(text, pattern))
        for pattern, shape in formats
    ])


def within_date_range(d: Column | str, as_of: _dt.date,
                      last_invalid_year: int = DOB_LAST_INVALID_YEAR) -> Column:
    """Keep a date only if its year is after last_invalid_year and it is
    not after as_of; otherwise null."""
    d = _col(d)
    return F.when((F.year(d) > F.lit(last_invalid_year))
                  & (d <= F.lit(as_of)), d)


def parse_status(raw: Column | str, parsed: Column | str) -> Column:
    """Label a parse: 'NULL' for a missing value, 'INVALID_VALUE' when it
    could not be used, 'OK' otherwise."""
    raw, parsed = _col(raw), _col(parsed)
    return (F.when(raw.isNull(), F.lit("NULL"))
            .when(parsed.isNull(), F.lit("INVALID_VALUE"))
            .otherwise(F.lit("OK")))


def month_period(d: Column | str) -> Column:
    """Date as 'yyyy-MM' text; null stays null."""
    return F.date_format(_col(d), "yyyy-MM")


def year_period(d: Column | str) -> Column:
    """Date's year as four-digit text; null stays null."""
    return F.date_format(_col(d), "yyyy")


def whole_days(start: Column | str, end: Column | str) -> Column:
    """Whole days from start to end (dates or timestamps), as int."""
    return F.datediff(F.to_date(_col(end)), F.to_date(_col(start)))
