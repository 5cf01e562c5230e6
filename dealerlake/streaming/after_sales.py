"""Workshop visits as a stream: VIN flags, daily counts and the yearly mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dealerlake import schemas
from dealerlake.config import now_ts
from dealerlake.functions import trim_upper, year_period
from dealerlake.operators.membership import distinct_keys
from dealerlake.plans.marts import aftersales_mart_frame
from dealerlake.sinks.partitioned import PartitionedTable
from dealerlake.sinks.snapshots import SnapshotTable
from dealerlake.streaming.tags import batch_tag, refuse_other_streams

VISIT_COUNTS = T.StructType([
    T.StructField("periode", T.StringType(), True),
    T.StructField("vin", T.StringType(), True),
    T.StructField("customer_id", T.LongType(), True),
    T.StructField("tickets", T.LongType(), True),
])
DAILY_COUNTS = T.StructType([
    T.StructField("day", T.DateType(), True),
    T.StructField("service_type", T.StringType(), True),
    T.StructField("visits", T.LongType(), True),
    T.StructField("tickets", T.LongType(), True),
])


def _finish(writer, checkpoint_dir: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_flags(spark: SparkSession, visits_stream: DataFrame, sales: DataFrame, sink_dir: str,
                checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Append each visit with vin_in_sales to after_sales_clean (a Parquet
    file sink: exactly once, neither losing nor repeating rows).

    A stream-static left join against the distinct sold VINs, null-safe;
    the static side is re-read every micro-batch, so new sales count.
    """
    keys = distinct_keys(sales, "vin").withColumn("_hit", F.lit(True))
    flagged = visits_stream.join(keys, visits_stream["vin"].eqNullSafe(keys["_key"]), "left")
    out = flagged.select(*[visits_stream[c] for c in schemas.AFTER_SALES_RAW.fieldNames()],
                         F.coalesce(F.col("_hit"), F.lit(False)).alias("vin_in_sales"),
                         F.localtimestamp().alias("cleaned_at"))
    writer = out.writeStream.format("parquet").option("path", sink_dir).outputMode("append")
    return _finish(writer, checkpoint_dir, available_now)


def start_daily_counts(spark: SparkSession, visits_stream: DataFrame, table_dir: str,
                       checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Running visits and tickets per entry day and service type.

    A streaming aggregation over one-day event-time windows of the
    zone-less created_at (calendar days whatever the session time zone),
    in update mode: each micro-batch emits the windows it changed, which
    replace their rows in the published table. No watermark, so late rows
    still count in their own day; the state holds one row per (day, type).
    """
    counts = (visits_stream.where(F.col("created_at").isNotNull())
              .groupBy(F.window("created_at", "1 day").alias("w"),
                       trim_upper("service_type").alias("service_type"))
              .agg(F.count(F.lit(1)).alias("visits"), F.count("service_ticket").alias("tickets"))
              .select(F.to_date(F.col("w.start")).alias("day"), "service_type", "visits", "tickets"))
    table = SnapshotTable(spark, table_dir, DAILY_COUNTS)

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(spark, checkpoint_dir, batch_id)
        refuse_other_streams(table, tag)
        if table.has_tag(tag):
            return
        current = table.read()
        if current is None:
            current = spark.createDataFrame([], DAILY_COUNTS)
        batch = batch.persist()  # used twice; the running aggregation behind it is computed once
        try:
            cond = (current["day"].eqNullSafe(batch["day"])
                    & current["service_type"].eqNullSafe(batch["service_type"]))
            kept = current.join(batch, cond, "left_anti")
            table.write(kept.unionByName(batch.select(*DAILY_COUNTS.fieldNames())), tag)
        finally:
            batch.unpersist()

    writer = counts.writeStream.outputMode("update").foreachBatch(apply)
    return _finish(writer, checkpoint_dir, available_now)


def visit_counts_store(spark: SparkSession, lake_dir: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{lake_dir}/known_visit_counts", VISIT_COUNTS, "periode")


def aftersales_mart_store(spark: SparkSession, lake_dir: str) -> PartitionedTable:
    return PartitionedTable(spark, f"{lake_dir}/dm_aftersales_summary",
                            schemas.DM_AFTERSALES_SUMMARY, "periode")


def start_aftersales_mart(spark: SparkSession, visits_stream: DataFrame, sales: DataFrame,
                          customers: DataFrame, addresses: DataFrame, lake_dir: str,
                          checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
    """Keep the yearly after-sales mart current from streamed visits.

    Known-VIN visits (a stream-static semi join) are counted per (year,
    vin, customer) within each micro-batch and added to a year-partitioned
    table of running counts; the mart rows of the touched years are then
    recomputed from those counts and republished. Both tables are tagged
    with the batch id, so a replayed batch is skipped.
    """
    keys = distinct_keys(sales, "vin")
    known = visits_stream.join(keys, visits_stream["vin"].eqNullSafe(keys["_key"]), "left_semi")
    counts_store = visit_counts_store(spark, lake_dir)
    mart = aftersales_mart_store(spark, lake_dir)

    def apply(batch: DataFrame, batch_id: int) -> None:
        tag = batch_tag(spark, checkpoint_dir, batch_id)
        refuse_other_streams(counts_store, tag)
        ts = now_ts()
        delta = (batch.groupBy(year_period("service_date").alias("periode"), "vin", "customer_id")
                 .agg(F.count("service_ticket").alias("tickets"))).persist()
        try:
            years = counts_store.parts_of(delta)
            if not years:
                return
            if not counts_store.has_tag(tag):
                merged = (counts_store.read(years).unionByName(delta)
                          .groupBy("periode", "vin", "customer_id")
                          .agg(F.sum("tickets").alias("tickets")))
                counts_store.replace_parts(merged, years, tag, balance=False)
            if not mart.has_tag(tag):
                rows = aftersales_mart_frame(counts_store.read(years), customers, addresses, ts)
                mart.replace_parts(rows, years, tag, balance=False)
        finally:
            delta.unpersist()

    return _finish(known.writeStream.foreachBatch(apply), checkpoint_dir, available_now)
