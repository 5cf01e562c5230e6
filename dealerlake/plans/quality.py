"""Data-quality checks: defect counts and key violations."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake import schemas
from dealerlake.config import resolve_as_of, resolve_run_ts
from dealerlake.functions import is_blank
from dealerlake.operators.constraints import violations
from dealerlake.operators.membership import flag_membership
from dealerlake.plans.cleaning import (AFTER_SALES_CLEAN_SQL, CUSTOMERS_CLEAN_SQL, SALES_CLEAN_SQL,
                                       clean_customers_frame, flag_sales)
from dealerlake.sources.tables import read_table


def _long_form(table: str, counts: DataFrame, checks: list[str]) -> DataFrame:
    """One row per check from a one-row frame of counts plus `total`."""
    return counts.select(F.lit(table).alias("table_name"), F.col("total").cast("long"),
                         F.explode(F.array(*[
                             F.struct(F.lit(c).alias("check"), F.col(c).cast("long").alias("rows"))
                             for c in checks])).alias("_c")) \
        .select("table_name", "_c.check", "_c.rows", "total")


def quality_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Counts of every known defect in the four raw tables, one row per
    (table, check), zero counts included. Each table is scanned once."""
    as_of = resolve_as_of(as_of)
    customers = read_table(spark, tables_dir, "customers_raw")
    sales = read_table(spark, tables_dir, "sales_raw")
    visits = read_table(spark, tables_dir, "after_sales_raw")
    addresses = read_table(spark, tables_dir, "customer_addresses")

    cust = clean_customers_frame(customers, as_of, resolve_run_ts(None, as_of)).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("dob_flag") == "NULL").alias("dob_null"),
        F.count_if(F.col("dob_flag") == "INVALID_VALUE").alias("dob_invalid"),
        F.count_if(F.col("name").isNull()).alias("name_null"))

    sale = flag_sales(sales).agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("price_clean").isNull()).alias("price_unparsed"),
        F.count_if("is_duplicate").alias("duplicate"),
        F.count_if(F.col("vin").isNull()).alias("vin_null"),
        F.count_if(F.col("customer_id").isNull()).alias("customer_null"))

    # Visits are reduced to (vin, customer) pairs before the two lookups.
    pairs = visits.groupBy("vin", "customer_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("service_ticket").isNull()).alias("no_ticket"))
    pairs = flag_membership(pairs, "vin", sales, "vin", "vin_known")
    people = customers.select(F.col("id").alias("customer_id")).distinct().withColumn("_hit", F.lit(True))
    pairs = pairs.join(people, "customer_id", "left")
    visit = pairs.agg(
        F.sum("n").alias("total"),
        F.sum(F.when(~F.col("vin_known"), F.col("n")).otherwise(0)).alias("vin_unknown"),
        F.sum("no_ticket").alias("ticket_null"),
        F.sum(F.when(F.col("customer_id").isNull(), F.col("n")).otherwise(0)).alias("customer_null"),
        F.sum(F.when(F.col("customer_id").isNotNull() & F.col("_hit").isNull(), F.col("n"))
              .otherwise(0)).alias("customer_unknown"))

    addr = addresses.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_blank("city")).alias("city_blank"),
        F.count_if(is_blank("address")).alias("address_blank"))

    parts = [
        _long_form("customers_raw", cust, ["dob_null", "dob_invalid", "name_null"]),
        _long_form("sales_raw", sale, ["price_unparsed", "duplicate", "vin_null", "customer_null"]),
        _long_form("after_sales_raw", visit.fillna(0),
                   ["vin_unknown", "ticket_null", "customer_null", "customer_unknown"]),
        _long_form("customer_addresses", addr, ["city_blank", "address_blank"]),
    ]
    return reduce(DataFrame.unionByName, parts)


def address_table_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of the address table that break its keys or length limits."""
    table = read_table(spark, tables_dir, "customer_addresses")
    return address_violations(table)


def address_violations(table: DataFrame) -> DataFrame:
    """One row per (row, broken rule) of an address table: NULL_ID,
    NULL_CUSTOMER, DUPLICATE_ID, DUPLICATE_CUSTOMER, CITY_TOO_LONG,
    PROVINCE_TOO_LONG."""
    found = violations(table, schemas.CONSTRAINTS["customer_addresses"], ("id", "customer_id"))
    names = {"NULL_CUSTOMER_ID": "NULL_CUSTOMER", "DUPLICATE_CUSTOMER_ID": "DUPLICATE_CUSTOMER"}
    rule = F.col("rule")
    for old, new in names.items():
        rule = F.when(F.col("rule") == old, F.lit(new)).otherwise(rule)
    return found.select(rule.alias("rule"), "id", "customer_id")


# Reference SQL (DuckDB) for the reports above, used to test the Spark plans.
QUALITY_COUNTS_SQL = """
WITH c AS (SELECT * FROM (""" + CUSTOMERS_CLEAN_SQL + """)),
s AS (SELECT * FROM (""" + SALES_CLEAN_SQL + """)),
a AS (SELECT * FROM (""" + AFTER_SALES_CLEAN_SQL + """)),
counts AS (
  SELECT 'customers_raw' AS table_name, 'dob_null' AS "check", count(*) FILTER (WHERE dob_flag = 'NULL') AS rows, count(*) AS total FROM c
  UNION ALL SELECT 'customers_raw', 'dob_invalid', count(*) FILTER (WHERE dob_flag = 'INVALID_VALUE'), count(*) FROM c
  UNION ALL SELECT 'customers_raw', 'name_null', count(*) FILTER (WHERE name IS NULL), count(*) FROM c
  UNION ALL SELECT 'sales_raw', 'price_unparsed', count(*) FILTER (WHERE price_clean IS NULL), count(*) FROM s
  UNION ALL SELECT 'sales_raw', 'duplicate', count(*) FILTER (WHERE is_duplicate), count(*) FROM s
  UNION ALL SELECT 'sales_raw', 'vin_null', count(*) FILTER (WHERE vin IS NULL), count(*) FROM s
  UNION ALL SELECT 'sales_raw', 'customer_null', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM s
  UNION ALL SELECT 'after_sales_raw', 'vin_unknown', count(*) FILTER (WHERE NOT vin_in_sales), count(*) FROM a
  UNION ALL SELECT 'after_sales_raw', 'ticket_null', count(*) FILTER (WHERE service_ticket IS NULL), count(*) FROM a
  UNION ALL SELECT 'after_sales_raw', 'customer_null', count(*) FILTER (WHERE customer_id IS NULL), count(*) FROM a
  UNION ALL SELECT 'after_sales_raw', 'customer_unknown',
    count(*) FILTER (WHERE customer_id IS NOT NULL
                     AND customer_id NOT IN (SELECT id FROM customers_raw)), count(*) FROM a
  UNION ALL SELECT 'customer_addresses', 'city_blank',
    count(*) FILTER (WHERE city IS NULL OR regexp_full_match(city, '\\s*')), count(*) FROM customer_addresses
  UNION ALL SELECT 'customer_addresses', 'address_blank',
    count(*) FILTER (WHERE address IS NULL OR regexp_full_match(address, '\\s*')), count(*) FROM customer_addresses
)
SELECT * FROM counts
"""

ADDRESS_TABLE_VIOLATIONS_SQL = """
SELECT 'NULL_ID' AS rule, id, customer_id FROM customer_addresses WHERE id IS NULL
UNION ALL SELECT 'NULL_CUSTOMER', id, customer_id FROM customer_addresses WHERE customer_id IS NULL
UNION ALL SELECT 'DUPLICATE_ID', id, customer_id FROM customer_addresses
  WHERE id IN (SELECT id FROM customer_addresses WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1)
UNION ALL SELECT 'DUPLICATE_CUSTOMER', id, customer_id FROM customer_addresses
  WHERE customer_id IN (SELECT customer_id FROM customer_addresses WHERE customer_id IS NOT NULL
                        GROUP BY customer_id HAVING count(*) > 1)
UNION ALL SELECT 'CITY_TOO_LONG', id, customer_id FROM customer_addresses WHERE length(city) > 100
UNION ALL SELECT 'PROVINCE_TOO_LONG', id, customer_id FROM customer_addresses WHERE length(province) > 100
"""
