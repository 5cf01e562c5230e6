"""Flag every row after the first of a group of look-alike rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.operators.ordering import nulls_last_key

# Copies of one identical row are regenerated in chunks of this size, so no
# single array holds more than this many elements.
_CHUNK = 4096


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]):
    """Join condition equating columns, null equal to null."""
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def flag_later_duplicates(df: DataFrame, group_cols: Sequence[str],
                          order_cols: Sequence[str], flag: str = "is_duplicate") -> DataFrame:
    """Add `flag`: false for the first row of each group, true for the rest.

    Groups are rows with equal `group_cols` (null equals null, text exact).
    Rows are ordered by `order_cols` ascending, nulls last. The frame's
    columns must be covered by group_cols and order_cols together with any
    columns that are equal within ties; identical rows get one false and
    the rest true.

    Plan: identical rows are first counted (map-side partial aggregation,
    so a row repeated millions of times costs one counter per task), then
    the first order key of each group is found by a second aggregation,
    joined back on the group key (adaptive execution splits a hot group's
    partition), and the counted rows are expanded to their copies. No
    window holds a whole group in one task.
    """
    cols = list(df.columns)
    counted = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    counted = counted.withColumn("_ord", nulls_last_key(*order_cols))
    # The group columns are renamed on the aggregated side: both sides come
    # from one frame, and equal names would make the join condition ambiguous.
    first = (counted.groupBy(*group_cols).agg(F.min("_ord").alias("_first"))
             .select(*[F.col(c).alias(f"_g_{c}") for c in group_cols], "_first"))
    cond = None
    for c in group_cols:
        term = counted[c].eqNullSafe(first[f"_g_{c}"])
        cond = term if cond is None else cond & term
    joined = (counted.join(first, cond, "inner")
              .withColumn("_is_first", F.col("_ord") == F.col("_first")))
    n = F.col("_copies")
    expanded = (joined
                .withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / _CHUNK).cast("long"))))
                .withColumn("_j", F.explode(F.sequence(
                    F.lit(1).cast("long"),
                    F.least(F.lit(_CHUNK).cast("long"), n - F.col("_chunk") * _CHUNK)))))
    copy_no = F.col("_chunk") * _CHUNK + F.col("_j")
    return expanded.select(
        *cols, (~(F.col("_is_first") & (copy_no == 1))).alias(flag))
