"""Cleaning of the customer address table: one spelling per place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.config import resolve_run_ts
from dealerlake.functions import audit_timestamp, strip_ws
from dealerlake.functions.text import WHITESPACE_RUN
from dealerlake.session import workspace
from dealerlake.sinks.snapshots import Lake
from dealerlake.sources.tables import read_table

# Reference SQL (DuckDB), used to test the Spark plan.
ADDRESSES_CLEAN_SQL = r"""
WITH t AS (
  SELECT *, NULLIF(regexp_replace(regexp_replace(city, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS c,
    NULLIF(regexp_replace(regexp_replace(province, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), '') AS p
  FROM customer_addresses
), cities AS (
  SELECT DISTINCT ON (upper(c)) upper(c) AS k, c AS name FROM t WHERE c IS NOT NULL
  GROUP BY c ORDER BY upper(c), count(*) DESC, c
), provinces AS (
  SELECT DISTINCT ON (upper(p)) upper(p) AS k, p AS name FROM t WHERE p IS NOT NULL
  GROUP BY p ORDER BY upper(p), count(*) DESC, p
), usual AS (
  SELECT DISTINCT ON (upper(c)) upper(c) AS k, upper(p) AS province FROM t WHERE c IS NOT NULL AND p IS NOT NULL
  GROUP BY upper(c), upper(p) ORDER BY upper(c), count(*) DESC, upper(p)
)
SELECT t.id, t.customer_id, t.address, t.city, t.province, t.created_at, t.ingested_at,
  cities.name AS city_clean, provinces.name AS province_clean,
  t.p IS NULL AND usual.province IS NOT NULL AS province_filled,
  TIMESTAMP '2026-12-31 00:00:00' AS cleaned_at
FROM t LEFT JOIN cities ON cities.k = upper(t.c) LEFT JOIN usual ON usual.k = upper(t.c)
LEFT JOIN provinces ON provinces.k = coalesce(upper(t.p), usual.province)
"""


def place_name(name: str) -> Column:
    """A place's name with single spaces and none around it; null if blank."""
    return F.nullif(F.regexp_replace(strip_ws(name), WHITESPACE_RUN, " "), F.lit(""))


def most_frequent(rows: DataFrame, key: Column, value: Column) -> DataFrame:
    """(key, value): the value that most rows of a key have; ties go to the smallest."""
    counts = (rows.select(key.alias("key"), value.alias("value")).where("key IS NOT NULL AND value IS NOT NULL")
              .groupBy("key", "value").agg((-F.count(F.lit(1))).alias("order")))
    return counts.groupBy("key").agg(F.min(F.struct("order", "value")).alias("best")).select("key", "best.value")


def clean_addresses_frame(addresses: DataFrame, run_ts) -> DataFrame:
    """customer_addresses plus city_clean, province_clean, province_filled and cleaned_at.

    Places are the same if their names differ only in case and spacing; each
    gets its most frequent spelling. A missing province is that found most
    often with the same city.
    """
    read = addresses.withColumns({"_city": place_name("city"), "_province": place_name("province")})
    city, province = F.upper("_city"), F.upper("_province")
    cities = most_frequent(read, city, F.col("_city")).toDF("_city_key", "city_clean")
    usual = most_frequent(read, city, province).toDF("_usual_key", "_usual")
    provinces = most_frequent(read, province, F.col("_province")).toDF("_province_key", "province_clean")
    places = cities.join(usual, F.col("_city_key") == F.col("_usual_key"), "left")
    return (read.join(places, city == F.col("_city_key"), "left")
            .join(provinces, F.coalesce(province, "_usual") == F.col("_province_key"), "left")
            .select(*[addresses[c] for c in addresses.columns], "city_clean", "province_clean",
                    (F.col("_province").isNull() & F.col("_usual").isNotNull()).alias("province_filled"),
                    audit_timestamp(run_ts).alias("cleaned_at")))


def clean_addresses(spark: SparkSession, tables_dir: str, run_ts=None, lake_dir: str | None = None) -> DataFrame:
    """Replace customer_addresses_clean and report the number of provinces filled in."""
    lake = Lake(spark, workspace(spark, lake_dir, "clean_addresses"))
    frame = clean_addresses_frame(read_table(spark, tables_dir, "customer_addresses"), resolve_run_ts(run_ts))
    out = lake.table("customer_addresses_clean").write(frame)
    (out.agg(F.count_if("province_filled").alias("provinces_filled"))
     .write.mode("overwrite").parquet(f"{lake.root}/reports/provinces_filled"))
    return out
