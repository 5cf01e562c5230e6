"""Keep the clean sales table and the monthly sales mart current from a
stream of new sales rows.

Each micro-batch re-flags only the look-alike groups its rows touch,
rewrites only the months holding them, and republishes those months of
the mart; both tables are published as versions tagged with the batch
id, so a replayed batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dealerlake.config import now_ts
from dealerlake.plans import incremental
from dealerlake.streaming.tags import batch_tag, refuse_other_streams


def start(spark: SparkSession, sales_stream: DataFrame, lake_dir: str, checkpoint_dir: str,
          available_now: bool = True) -> StreamingQuery:
    store = incremental.sales_clean_store(spark, lake_dir)
    mart = incremental.sales_mart_store(spark, lake_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(spark, checkpoint_dir, batch_id)
        refuse_other_streams(store, tag)
        ts = now_ts()
        batch = batch.persist()
        try:
            months = incremental.merge_sales_batch(store, batch, ts, tag)
            incremental.refresh_mart_months(mart, store, months, ts, tag)
        finally:
            batch.unpersist()

    writer = sales_stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_mart(spark: SparkSession, lake_dir: str) -> DataFrame:
    return incremental.sales_mart_store(spark, lake_dir).read()


def current_sales_clean(spark: SparkSession, lake_dir: str) -> DataFrame:
    return incremental.public_sales_clean(incremental.sales_clean_store(spark, lake_dir))
