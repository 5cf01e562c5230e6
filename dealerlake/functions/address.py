"""Address formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealerlake.functions.text import _col


def format_address(*parts: Column | str, sep: str = ", ") -> Column:
    """Join the address parts that are not blank, each trimmed of spaces,
    with `sep`; '' when every part is null or blank."""
    cleaned = [F.nullif(F.trim(_col(p)), F.lit("")) for p in parts]
    return F.concat_ws(sep, *cleaned)
