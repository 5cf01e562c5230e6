"""Sort keys that can be compared inside structs and aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nulls_last_key(*cols: Column | str) -> Column:
    """A struct that orders rows by the columns ascending, nulls last.

    Each column becomes (is_null, value): non-null values sort before nulls
    and two nulls compare equal. Usable with min, max_by and equality.
    """
    fields = []
    for i, c in enumerate(cols):
        c = F.col(c) if isinstance(c, str) else c
        fields.append(c.isNull().alias(f"n{i}"))
        fields.append(c.alias(f"v{i}"))
    return F.struct(*fields)
