"""The daily run: the day's address feeds, the clean tables, then the marts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.config import resolve_as_of, resolve_run_ts
from dealerlake.functions import year_period
from dealerlake.plans.cleaning import clean_tables
from dealerlake.plans.feeds import (latest_landed_day, log_feed_files, prepare_feed,
                                    publish_addresses, replay_address_feeds, upsert_addresses)
from dealerlake.plans.marts import (aftersales_mart_frame, dm_aftersales_summary, refresh,
                                    sales_mart_frame)
from dealerlake.session import workspace
from dealerlake.sinks.snapshots import Lake
from dealerlake.sources import feeds as feed_source
from dealerlake.sources.tables import read_table


def daily_refresh(spark: SparkSession, tables_dir: str, day=None, as_of=None, run_ts=None,
                  lake_dir: str | None = None) -> DataFrame:
    """Run one business day end to end; one row per table produced.

    1. The feed files named for `day` (default: the latest landed day) are
       applied in path order; failing files are skipped and logged; no file
       for the day stops the run with an error before anything is written.
    2. The three clean tables are rebuilt from the raw tables.
    3. Both marts are refreshed from the freshly written clean tables and
       the current address table.
    A table whose checks refuse it keeps its previous version; its row says
    published = false.
    """
    as_of = resolve_as_of(as_of)
    run_ts = resolve_run_ts(run_ts, as_of)
    lake = Lake(spark, workspace(spark, lake_dir, "daily_refresh"))
    lines = read_table(spark, tables_dir, "address_feed_lines")
    day = feed_source.parse_feed_day(day) if day is not None else latest_landed_day(lines)
    day_lines = feed_source.select_daily_feed(lines, day)

    addresses = lake.table("customer_addresses")
    base = addresses.read()
    if base is None:
        base = read_table(spark, tables_dir, "customer_addresses")
    prepared = prepare_feed(day_lines).cache()
    try:
        new_addresses, addr_published = publish_addresses(
            lake, upsert_addresses(base, prepared.loaded_rows(), run_ts))
        log_feed_files(lake, prepared.files, run_ts, addr_published)
    finally:
        prepared.release()
    current_addresses = addresses.read() if addr_published else base

    written = clean_tables(spark, tables_dir, lake, as_of, run_ts)

    sales = written["sales_clean"]
    valid = sales.where(~F.col("is_duplicate") & F.col("price_clean").isNotNull())
    sales_mart, sales_published = refresh(lake.table("dm_sales_summary"),
                                          sales_mart_frame(valid, run_ts), "dm_sales_summary")

    counts = (written["after_sales_clean"].where("vin_in_sales")
              .groupBy(year_period("service_date").alias("periode"), "vin", "customer_id")
              .agg(F.count("service_ticket").alias("tickets")))
    aftersales_mart, aftersales_published = refresh(
        lake.table("dm_aftersales_summary"),
        aftersales_mart_frame(counts, written["customers_clean"], current_addresses, run_ts),
        "dm_aftersales_summary")

    report = [
        ("customer_addresses", new_addresses.count(), addr_published),
        *[(name, df.count(), True) for name, df in written.items()],
        ("dm_sales_summary", sales_mart.count(), sales_published),
        ("dm_aftersales_summary", aftersales_mart.count(), aftersales_published),
    ]
    return spark.createDataFrame(report, "table_name string, rows bigint, published boolean")


def aftersales_mart_after_feeds(spark: SparkSession, tables_dir: str, run_ts=None,
                                lake_dir: str | None = None) -> DataFrame:
    """Load every landed address feed, then refresh the yearly after-sales mart
    on the addresses published by that load; returns the mart's rows."""
    lake_dir = workspace(spark, lake_dir, "aftersales_mart_after_feeds")
    replay_address_feeds(spark, tables_dir, run_ts, lake_dir)
    return dm_aftersales_summary(spark, tables_dir, run_ts, lake_dir)
