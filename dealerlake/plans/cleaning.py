"""Cleaning jobs: add parsed values and quality flags to the raw tables.

Every raw row is kept, repeated rows included; bad values are flagged,
never dropped. Customers need no shuffle; sales need one aggregation for
the duplicate flag; visits need one join to the distinct sold VINs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake import schemas
from dealerlake.config import resolve_as_of, resolve_run_ts
from dealerlake.functions import (audit_timestamp, customer_type, parse_date_multi,
                                  parse_grouped_number, parse_status, within_date_range)
from dealerlake.operators.duplicates import flag_later_duplicates
from dealerlake.operators.membership import flag_membership
from dealerlake.session import workspace
from dealerlake.sinks.snapshots import Lake
from dealerlake.sources.tables import read_table

DUPLICATE_GROUP = ("customer_id", "model", "invoice_date", "price_clean")
DUPLICATE_ORDER = ("created_at", "vin", "price")

# Reference SQL (DuckDB) for the clean tables at the default business date
# and run stamp, used to test the Spark plans.
CUSTOMERS_CLEAN_SQL = r"""
WITH t AS (
  SELECT *, regexp_replace(dob, '^\s+|\s+$', '', 'g') AS d FROM customers_raw
), p AS (
  SELECT *, CAST(COALESCE(
      CASE WHEN regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(d, '%Y-%m-%d') END,
      CASE WHEN regexp_full_match(d, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(d, '%Y/%m/%d') END,
      CASE WHEN regexp_full_match(d, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(d, '%d/%m/%Y') END,
      CASE WHEN regexp_full_match(d, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}') THEN try_strptime(d, '%d-%m-%Y') END
    ) AS DATE) AS parsed
  FROM t
), c AS (
  SELECT id, name, dob, created_at,
    CASE WHEN year(parsed) > 1920 AND parsed <= DATE '2026-12-31' THEN parsed END AS dob_clean
  FROM p
)
SELECT id, name, dob, created_at, dob_clean,
  CASE WHEN dob IS NULL THEN 'NULL' WHEN dob_clean IS NULL THEN 'INVALID_VALUE' ELSE 'OK' END AS dob_flag,
  CASE WHEN name IS NULL THEN 'UNKNOWN'
       WHEN list_has_any(string_split_regex(upper(name), '\s+'),
                         ['PT', 'CV', 'UD', 'KOPERASI', 'YAYASAN', 'FIRMA', 'LTD', 'LLC']) THEN 'CORPORATE'
       ELSE 'INDIVIDUAL' END AS customer_type,
  TIMESTAMP '2026-12-31 00:00:00' AS cleaned_at
FROM c
"""

SALES_CLEAN_SQL = r"""
WITH t AS (
  SELECT *, regexp_replace(translate(price, '.,', ''), '^\s+|\s+$', '', 'g') AS digits FROM sales_raw
), p AS (
  SELECT vin, customer_id, model, invoice_date, price, created_at,
    CASE WHEN regexp_full_match(digits, '[+-]?[0-9]+') THEN TRY_CAST(digits AS BIGINT) END AS price_clean
  FROM t
)
SELECT *, row_number() OVER (
    PARTITION BY customer_id, model, invoice_date, price_clean
    ORDER BY created_at ASC NULLS LAST, vin ASC NULLS LAST, price ASC NULLS LAST) > 1 AS is_duplicate,
  TIMESTAMP '2026-12-31 00:00:00' AS cleaned_at
FROM p
"""

AFTER_SALES_CLEAN_SQL = r"""
SELECT a.*,
  EXISTS (SELECT 1 FROM sales_raw s WHERE s.vin IS NOT DISTINCT FROM a.vin) AS vin_in_sales,
  TIMESTAMP '2026-12-31 00:00:00' AS cleaned_at
FROM after_sales_raw a
"""


def clean_customers_frame(customers: DataFrame, as_of: _dt.date, run_ts: _dt.datetime) -> DataFrame:
    """customers_raw plus dob_clean, dob_flag, customer_type and cleaned_at."""
    parsed = within_date_range(parse_date_multi("dob"), as_of)
    return (customers.withColumn("dob_clean", parsed)
            .withColumn("dob_flag", parse_status("dob", "dob_clean"))
            .withColumn("customer_type", customer_type("name"))
            .withColumn("cleaned_at", audit_timestamp(run_ts)))


def with_price_clean(sales: DataFrame) -> DataFrame:
    return sales.withColumn("price_clean", parse_grouped_number("price"))


def flag_sales(sales: DataFrame) -> DataFrame:
    """sales_raw plus price_clean and is_duplicate (no audit stamp).

    A group is equal customer_id, model, invoice_date and price_clean (null
    equals null, text exact, VIN ignored); by created_at, vin, then price
    text, nulls last, its first row is kept and the rest are duplicates.
    """
    return flag_later_duplicates(with_price_clean(sales), DUPLICATE_GROUP, DUPLICATE_ORDER)


def clean_sales_frame(sales: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """sales_raw plus price_clean, is_duplicate and cleaned_at."""
    return flag_sales(sales).withColumn("cleaned_at", audit_timestamp(run_ts))


def valid_sales(sales: DataFrame) -> DataFrame:
    """Sales that count for revenue: first of their group and priced."""
    return flag_sales(sales).where(~F.col("is_duplicate") & F.col("price_clean").isNotNull())


def valid_sale_values(sales: DataFrame) -> DataFrame:
    """Buyer, model, invoice date and price of every valid sale.

    Exactly one sale of each look-alike group is valid, so the different
    values of the group columns are those of the valid sales: one
    aggregation, without finding each group's first row.
    """
    return (with_price_clean(sales).where(F.col("price_clean").isNotNull())
            .select(*DUPLICATE_GROUP).distinct())


def clean_after_sales_frame(visits: DataFrame, sales: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    """after_sales_raw plus vin_in_sales (exact, null-safe, against every
    raw sale) and cleaned_at."""
    return (flag_membership(visits, "vin", sales, "vin", "vin_in_sales")
            .withColumn("cleaned_at", audit_timestamp(run_ts)))


# ---------------------------------------------------------------- reports


def value_counts(df: DataFrame, col: str) -> DataFrame:
    """Frequency of each value, largest first, then by value."""
    return (df.groupBy(col).agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.desc("count"), F.asc_nulls_last(col)))


def _write_report(lake: Lake, name: str, df: DataFrame) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{lake.root}/reports/{name}")


# ---------------------------------------------------------------- jobs


def _lake(spark: SparkSession, lake_dir: str | None, job: str) -> Lake:
    return Lake(spark, workspace(spark, lake_dir, job))


def clean_customers(spark: SparkSession, tables_dir: str, as_of=None, run_ts=None,
                    lake_dir: str | None = None) -> DataFrame:
    """Replace customers_clean and report counts per dob_flag and type."""
    as_of = resolve_as_of(as_of)
    lake = _lake(spark, lake_dir, "clean_customers")
    frame = clean_customers_frame(read_table(spark, tables_dir, "customers_raw"), as_of,
                                  resolve_run_ts(run_ts, as_of))
    out = lake.table("customers_clean").write(frame)
    _write_report(lake, "dob_flag_counts", value_counts(out, "dob_flag"))
    _write_report(lake, "customer_type_counts", value_counts(out, "customer_type"))
    return out


def clean_sales(spark: SparkSession, tables_dir: str, run_ts=None,
                lake_dir: str | None = None) -> DataFrame:
    """Replace sales_clean and report the number of duplicate rows."""
    lake = _lake(spark, lake_dir, "clean_sales")
    frame = clean_sales_frame(read_table(spark, tables_dir, "sales_raw"), resolve_run_ts(run_ts))
    out = lake.table("sales_clean").write(frame)
    _write_report(lake, "duplicate_sales", out.agg(F.count_if("is_duplicate").alias("duplicates")))
    return out


def clean_after_sales(spark: SparkSession, tables_dir: str, run_ts=None,
                      lake_dir: str | None = None) -> DataFrame:
    """Replace after_sales_clean and report visits with an unknown VIN."""
    lake = _lake(spark, lake_dir, "clean_after_sales")
    frame = clean_after_sales_frame(read_table(spark, tables_dir, "after_sales_raw"),
                                    read_table(spark, tables_dir, "sales_raw"),
                                    resolve_run_ts(run_ts))
    out = lake.table("after_sales_clean").write(frame)
    _write_report(lake, "unknown_vin_visits",
                  out.agg(F.count_if(~F.col("vin_in_sales")).alias("unknown_vin_visits")))
    return out


def clean_tables(spark: SparkSession, tables_dir: str, lake: Lake, as_of: _dt.date,
                 run_ts: _dt.datetime) -> dict[str, DataFrame]:
    """Compute the three clean tables from raw tables only, each written with
    its declared types, then replace all three in one step: a failure leaves
    all as they were. Returns what was written."""
    customers = read_table(spark, tables_dir, "customers_raw")
    sales = read_table(spark, tables_dir, "sales_raw")
    visits = read_table(spark, tables_dir, "after_sales_raw")
    frames = {
        "customers_clean": clean_customers_frame(customers, as_of, run_ts),
        "sales_clean": clean_sales_frame(sales, run_ts),
        "after_sales_clean": clean_after_sales_frame(visits, sales, run_ts),
    }
    staged = {name: lake.table(name).stage(frame) for name, frame in frames.items()}
    lake.publish_together(staged)
    return {name: lake.table(name).read_staged(version) for name, version in staged.items()}


def clean_all(spark: SparkSession, tables_dir: str, as_of=None, run_ts=None,
              lake_dir: str | None = None) -> DataFrame:
    """Run the three cleaning jobs; one row per clean table with rows written."""
    as_of = resolve_as_of(as_of)
    lake = _lake(spark, lake_dir, "clean_all")
    written = clean_tables(spark, tables_dir, lake, as_of, resolve_run_ts(run_ts, as_of))
    counts = [(name, df.count()) for name, df in written.items()]
    return spark.createDataFrame(counts, "table_name string, rows bigint")


__all__ = [
    "clean_customers_frame", "clean_sales_frame", "clean_after_sales_frame", "flag_sales",
    "valid_sales", "valid_sale_values", "value_counts", "clean_customers", "clean_sales", "clean_after_sales",
    "clean_all", "clean_tables", "schemas",
]
