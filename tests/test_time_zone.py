"""Results do not depend on the session time zone: timestamps are zone-less."""

from __future__ import annotations

import datetime as dt

import pytest

from dealerlake.plans import cleaning, marts, reports
from tests.compare import rows_of_spark

JOBS = {
    "sales_mart": lambda spark, d: marts.sales_mart_from_raw(spark, d),
    "aftersales_mart": lambda spark, d: marts.aftersales_mart_from_raw(spark, d),
    "late_sales": reports.late_sales_entries,
    "customers": lambda spark, d: cleaning.clean_customers_frame(
        spark.read.parquet(f"{d}/customers_raw.parquet"), dt.date(2026, 12, 31),
        dt.datetime(2026, 12, 31)),
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_same_rows_in_any_time_zone(spark, sf0001, name):
    job = JOBS[name]
    original = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = rows_of_spark(job(spark, sf0001))
        for zone in ("Asia/Jakarta", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            assert rows_of_spark(job(spark, sf0001)) == utc, zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", original)
