"""Erasure of personal data that is no longer needed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.config import resolve_as_of
from dealerlake.session import workspace
from dealerlake.sinks.snapshots import Lake
from dealerlake.sources.feeds import key_status, parse_feed_rows
from dealerlake.sources.tables import read_table

ERASED_FROM = ("customers_raw", "customer_addresses", "address_feed_lines")


def inactive_customers(customers: DataFrame, sales: DataFrame, visits: DataFrame, as_of, years: int) -> DataFrame:
    """Customers (customer_id, last_contact) last heard of more than `years` years before as_of.

    A contact is the customer's entry, a purchase or a workshop visit. Customers
    without any date are left out: nothing tells how old they are.
    """
    contacts = (customers.select(F.col("id").alias("customer_id"), F.to_date("created_at").alias("day"), F.lit(True).alias("known"))
                .unionByName(sales.select("customer_id", F.col("invoice_date").alias("day"), F.lit(False).alias("known")))
                .unionByName(visits.select("customer_id", F.col("service_date").alias("day"), F.lit(False).alias("known"))))
    return (contacts.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(F.max("day").alias("last_contact"), F.bool_or("known").alias("known"))
            .where(F.col("known") & (F.col("last_contact") < F.add_months(F.lit(as_of), -12 * years)))
            .drop("known"))


def erase_inactive_customers(spark: SparkSession, tables_dir: str, as_of=None, years: int = 3,
                             lake_dir: str | None = None) -> DataFrame:
    """Erase the personal data of customers without contact for `years` years.

    Their name and birth date become null, and their address row and feed lines
    go, whether or not the lines' file loads. Sales and visits, which name nobody,
    stay. Tables are taken from the lake, or from `tables_dir` if it has none yet.
    All three are replaced in one step together with the log, then no earlier
    version can be read. Folders of such versions that this run didn't write are
    listed in reports/folders_to_delete. Tables built from these, such as the
    marts, hold the data until they are refreshed and expired.

    Returns this run's log: one row per customer, with the last contact, whether
    there was an address row, and the number of feed lines.
    """
    lake = Lake(spark, workspace(spark, lake_dir, "erase_inactive_customers"))
    customers, addresses, lines = (
        read_table(spark, tables_dir, name) if current is None else current
        for name in ERASED_FROM for current in [lake.table(name).read()])
    gone = inactive_customers(customers, read_table(spark, tables_dir, "sales_raw"),
                              read_table(spark, tables_dir, "after_sales_raw"), resolve_as_of(as_of), years).persist()
    try:
        ids = gone.select("customer_id")
        erased = customers.join(ids.withColumn("_gone", F.lit(True)), customers["id"] == ids["customer_id"], "left")
        erased = erased.select(*[F.when(F.col("_gone").isNull(), customers[c]).alias(c) if c in ("name", "dob")
                                 else customers[c] for c in customers.columns])
        feed_keys = parse_feed_rows(lines).select("source_file", "line_no", key_status("customer_id")[1].alias("customer_id"))
        gone_lines = feed_keys.join(ids, "customer_id", "left_semi")
        log = (gone.join(addresses.select("customer_id", F.lit(True).alias("had_address")).distinct(), "customer_id", "left")
               .join(gone_lines.groupBy("customer_id").agg(F.count(F.lit(1)).alias("feed_lines")), "customer_id", "left")
               .select("customer_id", "last_contact", F.coalesce("had_address", F.lit(False)).alias("address_removed"),
                       F.coalesce("feed_lines", F.lit(0)).cast("long").alias("feed_lines")))
        new = {"customers_raw": erased,
               "customer_addresses": addresses.join(ids, "customer_id", "left_anti").select(*addresses.columns),
               "address_feed_lines": lines.join(gone_lines, ["source_file", "line_no"], "left_anti").select(*lines.columns)}
        staged = {name: lake.table(name, schema=rows.schema).stage(rows) for name, rows in new.items()}
        log_table = lake.table("erasure_log")
        staged["erasure_log"] = log_table.stage(log)
    finally:
        gone.unpersist()
    lake.publish_together(staged)
    left = [folder for name in ERASED_FROM for folder in lake.table(name).expire(keep=1)]
    if left:
        (spark.createDataFrame([(folder,) for folder in left], "folder string").coalesce(1)
         .write.mode("append").parquet(f"{lake.root}/reports/folders_to_delete"))
    return log_table.read_staged(staged["erasure_log"])
