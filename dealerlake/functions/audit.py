"""Audit stamps."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def audit_timestamp(ts: _dt.datetime) -> Column:
    """One zone-less timestamp literal for every row of a table load."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
