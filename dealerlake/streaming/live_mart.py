"""The yearly after-sales mart, kept right while everything it is built from still arrives.

Sales, visits and customers come as one stream, in any order. Visits are kept as
counts per year, vehicle and customer. Counts of vehicles with a known sale lie in
their year's partition; the others wait in buckets by vehicle, where a later sale
looks only for its own. A count moves from there to its year in the same step in
which the batch's own visits are added, so none is lost or counted twice. Customers
may come late as well: a year is rebuilt when one of those in its counts arrives, or
has a new address. Only the years that a batch changes are rewritten.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from dealerlake import schemas
from dealerlake.config import now_ts
from dealerlake.functions import year_period
from dealerlake.plans.marts import aftersales_mart_frame
from dealerlake.sinks.partitioned import NULL_PART, KeyedTable, PartitionedTable
from dealerlake.streaming import address_feeds
from dealerlake.streaming.after_sales import VISIT_COUNTS, aftersales_mart_store
from dealerlake.streaming.tags import batch_tag, refuse_other_streams

WAITING = "unsold-"
SOLD = T.StructType([T.StructField("vin", T.StringType())])
CUSTOMERS = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType())])
COUNTS = T.StructType([T.StructField("part", T.StringType()), *VISIT_COUNTS.fields])
_COUNT_KEY = ["part", "periode", "vin", "customer_id"]


def arrivals(sales: DataFrame, visits: DataFrame, customers: DataFrame) -> DataFrame:
    """Rows of the three streams as one, so that each batch is applied as a whole."""
    columns = {"kind": "string", "vin": "string", "customer_id": "long", "periode": "string",
               "service_ticket": "string", "name": "string"}

    def shaped(df: DataFrame, kind: str, **given) -> DataFrame:
        values = {"kind": F.lit(kind), **given}
        return df.select(*[F.lit(values.get(c)).cast(t).alias(c) if values.get(c) is None else values[c].cast(t).alias(c)
                           for c, t in columns.items()])

    return (shaped(sales, "sale", vin=F.col("vin"))
            .unionByName(shaped(visits, "visit", vin=F.col("vin"), customer_id=F.col("customer_id"),
                                periode=year_period("service_date"), service_ticket=F.col("service_ticket")))
            .unionByName(shaped(customers, "customer", customer_id=F.col("id"), name=F.col("name"))))


class LiveMart:
    """The mart and the tables behind it, in one lake folder."""

    def __init__(self, spark: SparkSession, lake_dir: str, buckets: int = 32):
        self.spark, self.lake_dir = spark, lake_dir.rstrip("/")
        self.sold = KeyedTable(spark, f"{self.lake_dir}/sold_vins", SOLD, "vin", buckets)
        self.customers = KeyedTable(spark, f"{self.lake_dir}/customers", CUSTOMERS, "id", buckets)
        self.counts = PartitionedTable(spark, f"{self.lake_dir}/visit_counts", COUNTS, "part")
        self.mart = aftersales_mart_store(spark, self.lake_dir)
        self.lock = threading.Lock()  # both streams write the mart

    def start(self, sales: DataFrame, visits: DataFrame, customers: DataFrame, checkpoint_dir: str,
              available_now: bool = True) -> StreamingQuery:
        """Start the stream of sales, visits and customers (streaming DataFrames
        with the columns of the raw tables)."""
        def apply(batch: DataFrame, batch_id: int) -> None:
            with self.lock:
                self._apply(batch, batch_tag(self.spark, checkpoint_dir, batch_id))

        writer = arrivals(sales, visits, customers).writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def start_addresses(self, landing_dir: str, checkpoint_dir: str, initial_table: DataFrame,
                        **options) -> StreamingQuery:
        """Start the stream of address feeds, with the options of address_feeds.start."""
        def changed(customer_ids: DataFrame, tag: str) -> None:
            with self.lock:
                self._rebuild(self._years_of(customer_ids), tag)

        return address_feeds.start(self.spark, landing_dir, self.lake_dir, checkpoint_dir, initial_table,
                                   on_change=changed, **options)

    def log(self) -> DataFrame:
        """Rows read, dropped and written to the mart by each batch of the stream.

        Dropped are visits and customers without a customer id, which can never
        be part of the mart.
        """
        return self.spark.read.parquet(f"{self.lake_dir}/mart_log")

    def _apply(self, batch: DataFrame, tag: str) -> None:
        refuse_other_streams(self.counts, tag)
        useless = (F.col("kind") != "sale") & F.col("customer_id").isNull()
        arrived = batch.persist()
        try:
            # Reads the batch once, into memory, for all that follows.
            read, dropped = arrived.agg(F.count(F.lit(1)), F.count_if(useless)).collect()[0]
            batch = arrived.where(~useless)
            sales = batch.where("kind = 'sale'").select("vin").distinct()
            customers = batch.where("kind = 'customer'").select(F.col("customer_id").alias("id"), "name").dropDuplicates(["id"])
            self._merge(self.sold, sales, tag)
            self._merge(self.customers, customers, tag)
            if not self.counts.has_tag(tag):
                self._count(batch.where("kind = 'visit'"), sales, tag)
            years = {p for p in self.counts.changed_parts(tag) if not p.startswith(WAITING)}
            years |= set(self._years_of(customers.select(F.col("id").alias("customer_id"))))
            written = self._rebuild(sorted(years), tag)
            if written is not None:
                (self.spark.createDataFrame([(tag, read, dropped, written)],
                                            "tag string, rows_read long, rows_dropped long, rows_written long")
                 .coalesce(1).write.mode("append").parquet(f"{self.lake_dir}/mart_log"))
        finally:
            arrived.unpersist()

    def _merge(self, table: KeyedTable, rows: DataFrame, tag: str) -> None:
        """Add rows by key; a row with a key that is there replaces it."""
        parts = [] if table.has_tag(tag) else table.parts_of(rows.select(table.part_col))
        if parts:
            same = F.col(f"old.{table.part_col}").eqNullSafe(F.col(f"new.{table.part_col}"))
            kept = table.read(parts).alias("old").join(rows.alias("new"), same, "left_anti")
            table.replace_parts(kept.unionByName(rows), parts, tag)

    def _count(self, visits: DataFrame, sales: DataFrame, tag: str) -> None:
        """Add the batch's visits, and those that waited for its sales."""
        bucket = F.concat(F.lit(WAITING), self.sold.part_token(F.col("vin")))
        year = F.coalesce("periode", F.lit(NULL_PART))
        new = visits.groupBy("periode", "vin", "customer_id").agg(F.count("service_ticket").alias("tickets"))
        waited = self.counts.read([r[0] for r in sales.select(bucket).distinct().collect()])  # at most all buckets
        sold = self.sold.read(self.sold.parts_of(new.select("vin"))).withColumn("_sold", F.lit(True))

        def placed(rows: DataFrame, known: DataFrame) -> DataFrame:
            joined = rows.alias("r").join(known.alias("k"), F.col("r.vin").eqNullSafe(F.col("k.vin")), "left")
            return joined.select(F.when(F.col("k._sold"), year).otherwise(
                F.concat(F.lit(WAITING), self.sold.part_token(F.col("r.vin")))).alias("part"),
                "r.periode", "r.vin", "r.customer_id", "r.tickets")

        moved = placed(waited.drop("part"), sales.withColumn("_sold", F.lit(True))).where(~F.col("part").startswith(WAITING))
        added = placed(new, sold).unionByName(moved).persist()
        try:
            emptied = [r[0] for r in moved.select(bucket.alias("b")).distinct().collect()]
            parts = sorted({*self.counts.parts_of(added), *emptied})
            if parts:
                still = self.counts.read(parts).alias("c").join(
                    sales.alias("s"), F.col("c.part").startswith(WAITING) & F.col("c.vin").eqNullSafe(F.col("s.vin")), "left_anti")
                total = still.unionByName(added).groupBy(*_COUNT_KEY).agg(F.sum("tickets").alias("tickets"))
                self.counts.replace_parts(total, parts, tag)
        finally:
            added.unpersist()

    def _years_of(self, customers: DataFrame) -> list[str]:
        """Years whose counts have one of these customers."""
        known = self.counts.read().where(~F.col("part").startswith(WAITING))
        return [r[0] for r in known.join(customers, "customer_id", "left_semi").select("part").distinct().collect()]

    def _rebuild(self, years: list[str], tag: str) -> int | None:
        """Rewrite the mart's rows of some years; returns their number, or None if this was done before."""
        if self.mart.has_tag(tag):
            return None
        if not years:
            return 0
        addresses = address_feeds.address_store(self.spark, self.lake_dir).read()
        self.mart.replace_parts(aftersales_mart_frame(self.counts.read(years), self.customers.read(), addresses, now_ts()),
                                years, tag, balance=False)
        return self.mart.rows_written
