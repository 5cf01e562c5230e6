"""Apply landed address feed files to the address table as a stream.

The landing folder is read with Structured Streaming as whole files, so
the checkpoint records which files were applied and a restart rereads
none of them. Each micro-batch applies its files with the rules of the
batch load. The table remembers the feed position (date in the name,
path, line) behind each customer's values, so a file landing late with an
older date never overwrites newer data: the result is the feed-order one
whatever the landing order. The table is kept in buckets of customers, and
a batch reads and rewrites only those its customers are in. It publishes them
as one version tagged with the batch id (a replayed batch finds its tag and
changes nothing), logs each file's outcome and row counts, and moves applied
files to the archive. Failing files change nothing, stay in the landing folder and are
logged as FAILED; each start tries those still there again.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dealerlake import schemas
from dealerlake.config import now_ts
from dealerlake.functions.audit import audit_timestamp
from dealerlake.operators.constraints import violations
from dealerlake.plans.feeds import prepare_feed, upsert_addresses
from dealerlake.sinks.partitioned import KeyedTable
from dealerlake.sinks.paths import path_exists
from dealerlake.sources.feeds import number_records, read_landed_file
from dealerlake.sources.landing import retire_files
from dealerlake.streaming.tags import batch_tag

FEED_GLOB = "*/customer_addresses_*.csv"
# A batch rewrites every bucket that its customers are in, soon the whole table, so
# batches are cut by size: many small files cost no more than a few large ones.
BYTES_PER_BATCH = 128 * 1024 * 1024

_POSITION = T.StructType([T.StructField("feed_date", T.DateType()),
                          T.StructField("source_file", T.StringType()),
                          T.StructField("line_no", T.IntegerType())])
# The stream's table: the public columns plus the feed positions behind the
# address values and created_at, so files landing out of order still give
# the feed-order result.
TRACKED_ADDRESSES = T.StructType(schemas.CUSTOMER_ADDRESSES.fields + [
    T.StructField("_addr_pos", _POSITION), T.StructField("_created_pos", _POSITION)])


def feed_file_stream(spark: SparkSession, landing_dir: str, glob: str = FEED_GLOB,
                     files_per_batch: int | None = None, bytes_per_batch: int = BYTES_PER_BATCH) -> DataFrame:
    """Lines of landed feed files as a stream of (source_file, block, line),
    read in parallel splits; each micro-batch numbers them."""
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", bytes_per_batch)
    return (spark.readStream.format("text").option(*limit)
            .option("lineSep", "\n")
            .load(f"{landing_dir.rstrip('/')}/{glob}")
            .select(F.col("_metadata.file_path").alias("source_file"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.col("value").alias("line")))


def address_store(spark: SparkSession, lake_dir: str, buckets: int = 32) -> KeyedTable:
    return KeyedTable(spark, f"{lake_dir.rstrip('/')}/customer_addresses", TRACKED_ADDRESSES, "customer_id", buckets)


def _valid(rows: DataFrame) -> bool:
    return violations(rows, schemas.CONSTRAINTS["customer_addresses"], ("id", "customer_id")).isEmpty()


def start(spark: SparkSession, landing_dir: str, lake_dir: str, checkpoint_dir: str,
          initial_table: DataFrame, archive_dir: str | None = None,
          files_per_batch: int | None = None, available_now: bool = True, buckets: int = 32,
          on_change: Callable[[DataFrame, str], None] | None = None) -> StreamingQuery:
    """Start the stream; the address table lives in `lake_dir`. The first
    run publishes `initial_table` as the starting version, in `buckets` buckets.
    A batch takes files of BYTES_PER_BATCH in all, or `files_per_batch` files if given.

    `on_change` is called after each published batch, and again if the batch is
    replayed, with the customers (customer_id) in its files and the batch's tag.
    """
    lake_dir = lake_dir.rstrip("/")
    table = address_store(spark, lake_dir, buckets)
    if not table.has_tag("initial"):
        first = initial_table.select(
            *schemas.CUSTOMER_ADDRESSES.fieldNames(),
            *[F.lit(None).cast(_POSITION).alias(c) for c in ("_addr_pos", "_created_pos")])
        if table.replace_parts(first, table.parts_of(first), "initial", check=_valid) is None:
            raise ValueError("the starting address table breaks its keys or limits")

    def apply(batch: DataFrame, batch_id: int) -> None:
        apply_lines(number_records(batch), batch_id, batch_tag(spark, checkpoint_dir, batch_id))

    def apply_lines(lines: DataFrame, batch_id: int | None, tag: str) -> None:
        ts = now_ts()
        lines = lines.persist()
        prepared = prepare_feed(lines).cache()
        try:
            _apply_files(prepared, batch_id, tag, ts)
        finally:
            prepared.release()
            lines.unpersist()

    def _apply_files(prepared, batch_id: int | None, tag: str, ts) -> None:
        files = prepared.files.select("source_file", "status", "reason").collect()
        if not files:
            return
        # A batch replayed after a crash may be published already; its files
        # are still to be logged and retired.
        published = table.has_tag(tag)
        rows = prepared.loaded_rows()
        if not published:
            parts = table.parts_of(rows)
            last_id = table.read().agg(F.max("id")).collect()[0][0] or 0
            new = upsert_addresses(table.read(parts), rows, ts, track_positions=True, last_id=last_id)
            published = table.replace_parts(new, parts, tag, check=_valid) is not None
        if published and on_change:
            on_change(rows.select("customer_id").distinct(), tag)
        log = prepared.files.select(
            "source_file",
            F.when(F.lit(published), F.col("status")).otherwise(F.lit("FAILED")).alias("status"),
            F.when(F.lit(published), F.col("reason")).otherwise(F.lit("TABLE_CHECK")).alias("reason"),
            audit_timestamp(ts).alias("run_ts"), F.lit(batch_id).cast("long").alias("batch_id"), F.lit(tag).alias("tag"),
            "rows_read", "rows_dropped",
            F.when(F.lit(published) & (F.col("status") == "LOADED"), F.col("keys")).otherwise(0).alias("rows_written"))
        known = feed_log(spark, lake_dir) if path_exists(spark, f"{lake_dir}/feed_log") else None
        if known is None or "tag" not in known.columns or not known.where(F.col("tag") == tag).limit(1).count():
            log.coalesce(1).write.mode("append").parquet(f"{lake_dir}/feed_log")
        if published and archive_dir:
            retire_files(spark, [f["source_file"] for f in files if f["status"] == "LOADED"],
                         landing_dir, archive_dir)

    failed = failed_files(spark, lake_dir)
    if failed:
        apply_lines(read_landed_file(spark, failed), None, f"retry-{uuid.uuid4().hex}")
    writer = (feed_file_stream(spark, landing_dir, files_per_batch=files_per_batch)
              .writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_table(spark: SparkSession, lake_dir: str) -> DataFrame:
    """The address table as last published by the stream."""
    return schemas.conform(address_store(spark, lake_dir).read(), schemas.CUSTOMER_ADDRESSES)


def feed_log(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Outcome of every applied or failed file, per batch, with its rows read,
    dropped for want of a key, and written (one a customer)."""
    return spark.read.option("mergeSchema", True).parquet(f"{lake_dir.rstrip('/')}/feed_log")


def failed_files(spark: SparkSession, lake_dir: str) -> list[str]:
    """Files that failed when last tried and are still in the landing folder."""
    if not path_exists(spark, f"{lake_dir.rstrip('/')}/feed_log"):
        return []
    last = (feed_log(spark, lake_dir).groupBy("source_file")
            .agg(F.count_if(F.col("status") == "LOADED").alias("loaded")).where("loaded = 0"))
    return [r[0] for r in last.select("source_file").collect() if path_exists(spark, r[0])]
