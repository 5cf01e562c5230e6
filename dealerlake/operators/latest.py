"""Keep one row per key: the last by a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.operators.ordering import nulls_last_key


def latest_per_key(df: DataFrame, key: Sequence[str], order_cols: Sequence[str],
                   value_cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the values of its last row by `order_cols`.

    Uses max_by in an aggregation, which combines partially on the map side:
    a key repeated on many rows never lands whole in one task.
    """
    value_cols = list(value_cols or [c for c in df.columns if c not in key])
    packed = F.struct(*[F.col(c) for c in value_cols])
    winner = F.max_by(packed, nulls_last_key(*order_cols)).alias("_w")
    return (df.groupBy(*key).agg(winner)
            .select(*key, *[F.col(f"_w.{c}").alias(c) for c in value_cols]))
