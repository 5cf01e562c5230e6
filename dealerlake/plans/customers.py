"""Customer records that describe the same person or company."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.config import resolve_as_of, resolve_run_ts
from dealerlake.functions import trim_upper
from dealerlake.functions.text import WHITESPACE_RUN
from dealerlake.operators.components import connected_components, star_edges
from dealerlake.plans.cleaning import clean_customers_frame
from dealerlake.plans.households import customer_vehicle_links
from dealerlake.sources.tables import read_table


def matching_signs(records: DataFrame, held: DataFrame) -> DataFrame:
    """(id, sign): records that share a sign describe the same customer.

    A sign is the name (case and spacing ignored) together with being a
    company, a birth date, or a vehicle. Null and blank names give none.
    `held` has the distinct (customer_id, vin) pairs.
    """
    named = records.select(
        "id", "dob_clean", "customer_type",
        F.regexp_replace(trim_upper("name"), WHITESPACE_RUN, " ").alias("name")).where(F.col("name") != "")

    def signs(rows: DataFrame, kind: str, value: str) -> DataFrame:
        return rows.where(F.col(value).isNotNull()).select("id", F.struct(
            "name", F.lit(kind).alias("kind"), F.col(value).cast("string").alias("value")).alias("sign"))

    return (signs(named.where(F.col("customer_type") == "CORPORATE"), "company", "customer_type")
            .unionByName(signs(named, "birth date", "dob_clean"))
            .unionByName(signs(named.join(held, F.col("id") == F.col("customer_id")), "vehicle", "vin")))


def customer_master(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """One master record per customer, merged from all records that describe them.

    The name is that of the smallest id; birth date and address come from the
    smallest id that has one. Records without an id are left out.
    """
    day = resolve_as_of(as_of)
    records = clean_customers_frame(read_table(spark, tables_dir, "customers_raw").where(F.col("id").isNotNull()),
                                    day, resolve_run_ts(None, day))
    sales, visits = (read_table(spark, tables_dir, name).withColumn("vin", trim_upper("vin")).where(F.col("vin") != "")
                     for name in ("sales_raw", "after_sales_raw"))
    signs = matching_signs(records, customer_vehicle_links(sales, visits))
    groups = connected_components(records.select(F.col("id").alias("node")).distinct(),
                                  star_edges(signs, "id", "sign"))
    addresses = read_table(spark, tables_dir, "customer_addresses").select(
        "customer_id", F.struct("customer_id", "address", "city", "province").alias("place"))
    return (records.join(groups, F.col("id") == F.col("node"))
            .join(addresses, F.col("id") == F.col("customer_id"), "left")
            .groupBy(F.col("component").alias("customer_id"))
            .agg(F.array_sort(F.collect_set("id")).alias("merged_ids"),
                 F.min(F.struct("id", "name")).alias("first"),
                 F.min(F.when(F.col("dob_clean").isNotNull(), F.struct("id", "dob_clean"))).alias("born"),
                 F.min("place").alias("place"))
            .select("customer_id", "merged_ids", "first.name", F.col("born.dob_clean").alias("dob"),
                    "place.address", "place.city", "place.province"))
