"""Mark join: flag rows by whether a value occurs in another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_keys(df: DataFrame, col: str) -> DataFrame:
    """Distinct values of a column (null kept as one value)."""
    return df.select(F.col(col).alias("_key")).distinct()


def flag_membership(df: DataFrame, col: str, lookup: DataFrame, lookup_col: str,
                    flag: str) -> DataFrame:
    """Add boolean `flag`, never null: whether df[col] equals exactly some
    lookup[lookup_col]; a null matches only when the lookup holds a null.

    The lookup side is reduced to distinct values first, so every row joins
    at most one match and rows are never multiplied. The lookup grows with
    its table, so it is not forced into a broadcast; adaptive execution
    broadcasts it only when its measured size is small, and otherwise
    splits skewed partitions of df (a hot value, or all nulls).
    """
    keys = distinct_keys(lookup, lookup_col).withColumn("_hit", F.lit(True))
    joined = df.join(keys, df[col].eqNullSafe(keys["_key"]), "left")
    return joined.select(*[df[c] for c in df.columns],
                         F.coalesce(F.col("_hit"), F.lit(False)).alias(flag))


def matching_rows(df: DataFrame, col: str, lookup: DataFrame, lookup_col: str,
                  present: bool = True) -> DataFrame:
    """Rows whose value occurs (semi join) or does not occur (anti join) in
    the lookup, exact and null-safe."""
    keys = distinct_keys(lookup, lookup_col)
    return df.join(keys, df[col].eqNullSafe(keys["_key"]),
                   "left_semi" if present else "left_anti")
