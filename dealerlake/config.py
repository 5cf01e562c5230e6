"""Business constants and run parameters shared by every job.

The values below are the business rules of the dealership's reporting; they
are parameters of the functions that use them, and these are the defaults.
"""

from __future__ import annotations

import datetime as _dt

# Birth-date spellings accepted when cleaning customers, tried in this order.
# Each pair is (Spark datetime pattern, regular expression the whole trimmed
# value must match). The expression pins a four-digit year and one- or
# two-digit day and month, which Spark's lenient parser alone would not.
DOB_FORMATS: tuple[tuple[str, str], ...] = (
    ("yyyy-M-d", r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"),
    ("yyyy/M/d", r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$"),
    ("d/M/yyyy", r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"),
    ("d-M-yyyy", r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"),
)

# Birth years up to and including this one are placeholders, not real dates.
DOB_LAST_INVALID_YEAR = 1920

# Legal-form words that mark a customer name as a company.
CORPORATE_KEYWORDS: tuple[str, ...] = (
    "PT", "CV", "UD", "KOPERASI", "YAYASAN", "FIRMA", "LTD", "LLC",
)

# Price classes of the sales mart: (label, lowest price, highest price),
# bounds inclusive, None meaning open. Anything else is UNKNOWN.
PRICE_CLASSES: tuple[tuple[str, int | None, int | None], ...] = (
    ("LOW", 100_000_000, 250_000_000),
    ("MEDIUM", 250_000_001, 400_000_000),
    ("HIGH", 400_000_001, None),
)
PRICE_CLASS_OTHER = "UNKNOWN"

# Service priority of the after-sales mart: (label, fewest visits), checked
# from the top; fewer visits than every bound gives the last label.
SERVICE_PRIORITIES: tuple[tuple[str, int], ...] = (
    ("HIGH", 11),
    ("MED", 5),
)
SERVICE_PRIORITY_OTHER = "LOW"

# Address feed files: columns that must be present, columns that may be.
FEED_REQUIRED_COLUMNS: tuple[str, ...] = ("customer_id", "address", "city", "province")
FEED_OPTIONAL_COLUMNS: tuple[str, ...] = ("id", "created_at")
FEED_FILE_PREFIX = "customer_addresses_"
# The whole file name, behind the path's last slash.
FEED_FILE_PATTERN = r"(?<![^/])customer_addresses_([0-9]{8})\.csv$"

# Length limits of text columns in the published address table.
ADDRESS_TEXT_LIMITS: dict[str, int] = {"city": 100, "province": 100}

# The business day the jobs run for, unless told otherwise.
DEFAULT_AS_OF = _dt.date(2026, 12, 31)

# Collation used by the case- and accent-insensitive marts: ignores letter
# case, accents and trailing spaces.
INSENSITIVE_COLLATION = "UNICODE_CI_AI_RTRIM"


def resolve_as_of(as_of: _dt.date | str | None) -> _dt.date:
    """The business date: a date, an ISO text date, or the default."""
    if as_of is None:
        return DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))


def resolve_run_ts(run_ts: _dt.datetime | str | None,
                   as_of: _dt.date | str | None = None) -> _dt.datetime:
    """The audit timestamp stamped on every row a job writes.

    One value per job run. Without an explicit value it is midnight of the
    business date, so re-running a day's jobs reproduces the same tables.
    """
    if run_ts is None:
        day = resolve_as_of(as_of)
        return _dt.datetime(day.year, day.month, day.day)
    if isinstance(run_ts, _dt.datetime):
        return run_ts.replace(tzinfo=None)
    return _dt.datetime.fromisoformat(str(run_ts))


def now_ts() -> _dt.datetime:
    """Wall-clock time for stream batches, whose stamps are left open."""
    return _dt.datetime.now().replace(microsecond=0)
