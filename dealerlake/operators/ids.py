"""Dense surrogate ids for new keys, assigned in parallel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.session import checkpoint_root

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_dense_index(df: DataFrame, order_cols: Sequence[str], start: int,
                     name: str = "id") -> DataFrame:
    """Add `name` = start + 1, start + 2, ... in `order_cols` order.

    A distributed zip-with-index: rows are range-partitioned and sorted,
    each row takes its position inside its partition, and each partition
    takes an offset from the counts of the partitions before it. Only the
    per-partition counts (one row per partition, a bound fixed by the
    partition count) are broadcast; no task sees more than its own
    partition. The numbered rows are checkpointed to the shared checkpoint
    folder so a lost executor cannot renumber them.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    tagged = (ranged.withColumn("_mid", F.monotonically_increasing_id())
              .withColumn("_pid", F.shiftright(F.col("_mid"), _LOCAL_BITS))
              .withColumn("_local", F.col("_mid") - F.shiftleft(F.col("_pid"), _LOCAL_BITS)))
    tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.select(
        *df.columns,
        (F.lit(start) + F.col("_offset") + F.col("_local") + 1).cast("long").alias(name))
