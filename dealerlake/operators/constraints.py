"""Key, null and length checks run before a table is published."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.schemas import Constraints


def duplicate_keys(df: DataFrame, key: tuple[str, ...] | list[str]) -> DataFrame:
    """Key values held by more than one row, with how many.

    Null key parts group together. An aggregation with map-side partial
    counts, so a hot key costs one counter per task, not one task.
    """
    return (df.groupBy(*key).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1))


def violations(df: DataFrame, rules: Constraints,
               report_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per (row, broken rule): rule plus the report columns.

    Rule names: NULL_<COL>, DUPLICATE_<COLS>, <COL>_TOO_LONG. A repeated
    row yields one finding per copy.
    """
    cols = list(report_cols) or list(dict.fromkeys(c for k in rules.unique for c in k))
    parts: list[DataFrame] = []
    for c in rules.not_null:
        parts.append(df.where(F.col(c).isNull())
                     .select(F.lit(f"NULL_{c.upper()}").alias("rule"), *cols))
    for key in rules.unique:
        present = df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key]))
        dups = duplicate_keys(present, key).select(*key)
        name = "DUPLICATE_" + "_".join(k.upper() for k in key)
        parts.append(present.join(dups, list(key), "left_semi")
                     .select(F.lit(name).alias("rule"), *cols))
    for c, limit in rules.max_length.items():
        parts.append(df.where(F.char_length(F.col(c)) > limit)
                     .select(F.lit(f"{c.upper()}_TOO_LONG").alias("rule"), *cols))
    return reduce(lambda a, b: a.unionByName(b), parts)


def has_violations(df: DataFrame, rules: Constraints) -> bool:
    """Whether any rule is broken; stops at the first finding."""
    return violations(df, rules).limit(1).count() > 0
