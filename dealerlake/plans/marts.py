"""The two reporting marts: monthly sales and yearly after-sales.

Both are refreshed whole: the new rows are written once to a version
folder, their keys are checked on the written rows, and only a clean
version is published, so a refused refresh keeps the previous mart.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake import schemas
from dealerlake.config import INSENSITIVE_COLLATION, resolve_run_ts
from dealerlake.functions import (audit_timestamp, format_address, month_period,
                                  price_class, service_priority, year_period)
from dealerlake.operators.constraints import violations
from dealerlake.operators.membership import matching_rows
from dealerlake.plans.cleaning import SALES_CLEAN_SQL, valid_sale_values
from dealerlake.session import workspace
from dealerlake.sinks.snapshots import Lake, SnapshotTable
from dealerlake.sources.tables import read_table


def sales_mart_order() -> list:
    """Mart order: periode, class (alphabetical), model, all ascending."""
    return [F.asc("periode"), F.asc("class"), F.asc("model")]


def aftersales_mart_order() -> list:
    """Mart order: newest year first, most visits first, then vin; name and
    address break the ties of a conflicting key."""
    return [F.desc("periode"), F.desc("count_service"), F.asc("vin"),
            F.asc("customer_name"), F.asc("address")]


# Reference SQL (DuckDB) for the monthly sales mart over the raw sales
# table, used to test the Spark plan: valid sales are clean sales that are
# not duplicates and have a parsed price.
SALES_MART_SQL = """
WITH valid AS (SELECT * FROM (""" + SALES_CLEAN_SQL + """) WHERE NOT is_duplicate AND price_clean IS NOT NULL)
SELECT strftime(invoice_date, '%Y-%m') AS periode,
  CASE WHEN price_clean BETWEEN 100000000 AND 250000000 THEN 'LOW'
       WHEN price_clean BETWEEN 250000001 AND 400000000 THEN 'MEDIUM'
       WHEN price_clean > 400000000 THEN 'HIGH'
       ELSE 'UNKNOWN' END AS class,
  model,
  CAST(SUM(price_clean) AS BIGINT) AS total,
  TIMESTAMP '2026-12-31 00:00:00' AS updated_at
FROM valid
GROUP BY 1, 2, 3
"""

# Reference SQL for the yearly after-sales mart over the raw tables.
AFTERSALES_MART_SQL = """
WITH known AS (
  SELECT a.* FROM after_sales_raw a
  WHERE EXISTS (SELECT 1 FROM sales_raw s WHERE s.vin IS NOT DISTINCT FROM a.vin)
)
SELECT strftime(k.service_date, '%Y') AS periode, k.vin, c.name AS customer_name,
  concat_ws(', ', NULLIF(trim(ca.address, ' '), ''), NULLIF(trim(ca.city, ' '), ''),
            NULLIF(trim(ca.province, ' '), '')) AS address,
  CAST(COUNT(k.service_ticket) AS INTEGER) AS count_service,
  CASE WHEN COUNT(k.service_ticket) > 10 THEN 'HIGH'
       WHEN COUNT(k.service_ticket) >= 5 THEN 'MED' ELSE 'LOW' END AS priority,
  TIMESTAMP '2026-12-31 00:00:00' AS updated_at
FROM known k
JOIN customers_raw c ON k.customer_id = c.id
LEFT JOIN customer_addresses ca ON k.customer_id = ca.customer_id
GROUP BY strftime(k.service_date, '%Y'), k.vin, c.name, ca.address, ca.city, ca.province
"""


def sales_mart_frame(valid: DataFrame, run_ts: _dt.datetime,
                     collation: str | None = None) -> DataFrame:
    """Revenue per month, price class and model over valid sales.

    With a collation, models equal under it form one group, shown by the
    group's smallest spelling in binary order.
    """
    keyed = valid.select(month_period("invoice_date").alias("periode"),
                         price_class("price_clean").alias("class"), "model", "price_clean")
    if collation:
        grouped = (keyed.groupBy("periode", "class", F.collate("model", collation).alias("_m"))
                   .agg(F.min("model").alias("model"), F.sum("price_clean").alias("total")))
    else:
        grouped = keyed.groupBy("periode", "class", "model").agg(F.sum("price_clean").alias("total"))
    return grouped.select("periode", "class", "model", F.col("total").cast("long").alias("total"),
                          audit_timestamp(run_ts).alias("updated_at"))


def known_visit_counts(visits: DataFrame, sales: DataFrame) -> DataFrame:
    """Non-null tickets per (year, vin, customer) over visits whose VIN was
    sold here.

    Visits are pre-aggregated before any join: the fleet customer with a
    tenth of all visits becomes one partial counter per task, and the
    membership test then runs on the much smaller aggregate.
    """
    pre = (visits.groupBy(year_period("service_date").alias("periode"), "vin", "customer_id")
           .agg(F.count("service_ticket").alias("tickets")))
    return matching_rows(pre, "vin", sales, "vin")


def aftersales_mart_frame(counts: DataFrame, customers: DataFrame, addresses: DataFrame,
                          run_ts: _dt.datetime, collation: str | None = None) -> DataFrame:
    """Visits per year and vehicle, with customer name, address and priority.

    `counts` holds (periode, vin, customer_id, tickets) of known-VIN visits.
    It is inner-joined to customers on id and left-joined to addresses on
    customer_id, then grouped by year, vin, the customer's name and the raw
    address parts (null equal to null). With a collation, name and address
    parts group under it and show their smallest spelling.
    """
    people = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    places = addresses.select("customer_id", "address", "city", "province")
    joined = counts.join(people, "customer_id", "inner").join(places, "customer_id", "left")
    texts = ["customer_name", "address", "city", "province"]
    if collation:
        grouped = (joined.groupBy("periode", "vin", *[F.collate(c, collation).alias(f"_k_{c}") for c in texts])
                   .agg(*[F.min(c).alias(c) for c in texts], F.sum("tickets").alias("n")))
    else:
        grouped = joined.groupBy("periode", "vin", *texts).agg(F.sum("tickets").alias("n"))
    return grouped.select(
        "periode", "vin", "customer_name",
        format_address("address", "city", "province").alias("address"),
        F.col("n").cast("int").alias("count_service"),
        service_priority(F.col("n")).alias("priority"),
        audit_timestamp(run_ts).alias("updated_at"))


def refresh(target: SnapshotTable, rows: DataFrame, name: str) -> tuple[DataFrame, bool]:
    """Write a mart version, check it, publish it only if clean.

    Returns (written rows, published). Checking the written version reads
    it back instead of recomputing the query. The mart table is created,
    empty and typed, if absent, so a refused first refresh leaves an empty
    mart rather than none.
    """
    target.ensure()
    staged = target.stage(rows)
    written = target.read_staged(staged)
    clean = violations(written, schemas.CONSTRAINTS[name]).limit(1).count() == 0
    if clean:
        target.publish(staged)
    return written, clean


# ---------------------------------------------------------------- jobs


def _inputs(spark: SparkSession, tables_dir: str):
    return {n: read_table(spark, tables_dir, n)
            for n in ("customers_raw", "sales_raw", "after_sales_raw", "customer_addresses")}


def sales_mart_from_raw(spark: SparkSession, tables_dir: str, run_ts=None,
                        collation: str | None = None) -> DataFrame:
    sales = read_table(spark, tables_dir, "sales_raw")
    return sales_mart_frame(valid_sale_values(sales), resolve_run_ts(run_ts), collation)


def aftersales_mart_from_raw(spark: SparkSession, tables_dir: str, run_ts=None,
                             collation: str | None = None, addresses: DataFrame | None = None) -> DataFrame:
    t = _inputs(spark, tables_dir)
    if addresses is None:
        addresses = t["customer_addresses"]
    counts = known_visit_counts(t["after_sales_raw"], t["sales_raw"])
    return aftersales_mart_frame(counts, t["customers_raw"], addresses,
                                 resolve_run_ts(run_ts), collation)


def dm_sales_summary(spark: SparkSession, tables_dir: str, run_ts=None,
                     lake_dir: str | None = None) -> DataFrame:
    """Refresh the monthly sales mart; returns its rows in mart order."""
    lake = Lake(spark, workspace(spark, lake_dir, "dm_sales_summary"))
    written, _ = refresh(lake.table("dm_sales_summary"),
                         sales_mart_from_raw(spark, tables_dir, run_ts), "dm_sales_summary")
    return written.orderBy(*sales_mart_order())


def dm_aftersales_summary(spark: SparkSession, tables_dir: str, run_ts=None,
                          lake_dir: str | None = None) -> DataFrame:
    """Refresh the yearly after-sales mart; returns its rows in mart order.

    Addresses are those that feed loads keep in the lake, or the raw table's
    where the lake has none.
    """
    lake = Lake(spark, workspace(spark, lake_dir, "dm_aftersales_summary"))
    written, _ = refresh(lake.table("dm_aftersales_summary"),
                         aftersales_mart_from_raw(spark, tables_dir, run_ts,
                                                  addresses=lake.table("customer_addresses").read()),
                         "dm_aftersales_summary")
    return written.orderBy(*aftersales_mart_order())


def dm_sales_summary_ci(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """The monthly sales mart with models grouped ignoring case, accents
    and trailing spaces."""
    return sales_mart_from_raw(spark, tables_dir, run_ts, INSENSITIVE_COLLATION) \
        .orderBy(*sales_mart_order())


def dm_aftersales_summary_ci(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """The yearly after-sales mart with names and address parts grouped
    ignoring case, accents and trailing spaces."""
    return aftersales_mart_from_raw(spark, tables_dir, run_ts, INSENSITIVE_COLLATION) \
        .orderBy(*aftersales_mart_order())
