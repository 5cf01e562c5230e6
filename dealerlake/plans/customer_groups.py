"""Customers in groups: segments for campaigns, and statistics safe to publish."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.config import resolve_as_of, resolve_run_ts
from dealerlake.functions import price_class, service_priority, trim_upper
from dealerlake.plans.cleaning import (CUSTOMERS_CLEAN_SQL, SALES_CLEAN_SQL, clean_customers_frame, valid_sale_values,
                                       with_price_clean)
from dealerlake.session import workspace
from dealerlake.sources.tables import read_table

SEGMENTS = 5

# Reference SQL (DuckDB) for group sizes of at least 10, used to test the Spark plan.
ANONYMOUS_CUSTOMER_STATISTICS_SQL = f"""
WITH people AS ({CUSTOMERS_CLEAN_SQL}), priced AS ({SALES_CLEAN_SQL}), records AS (
  SELECT p.customer_type, year(p.dob_clean) // 10 * 10 AS birth_decade,
    (SELECT NULLIF(upper(regexp_replace(min(province), '^\\s+|\\s+$', '', 'g')), '') FROM customer_addresses a
     WHERE a.customer_id = p.id) AS province,
    (SELECT max(price_clean) FROM priced s WHERE s.customer_id = p.id) AS price,
    (SELECT count(*) FROM after_sales_raw v WHERE v.customer_id = p.id) AS visits
  FROM people p
), banded AS (
  SELECT customer_type, birth_decade, province,
    CASE WHEN price IS NULL THEN NULL WHEN price BETWEEN 100000000 AND 250000000 THEN 'LOW'
         WHEN price BETWEEN 250000001 AND 400000000 THEN 'MEDIUM' WHEN price > 400000000 THEN 'HIGH'
         ELSE 'UNKNOWN' END AS price_class,
    CASE WHEN visits > 10 THEN 'HIGH' WHEN visits >= 5 THEN 'MED' ELSE 'LOW' END AS priority
  FROM records
), a AS (
  SELECT *, count(*) OVER (PARTITION BY ALL_COLUMNS) AS n FROM banded
), b AS (
  SELECT * EXCLUDE (n) REPLACE (CASE WHEN n >= 10 THEN province END AS province) FROM a
), c AS (
  SELECT *, count(*) OVER (PARTITION BY ALL_COLUMNS) AS n FROM b
), d AS (
  SELECT * EXCLUDE (n) REPLACE (CASE WHEN n >= 10 THEN birth_decade END AS birth_decade) FROM c
)
SELECT *, count(*) AS customers FROM d GROUP BY ALL HAVING count(*) >= 10
""".replace("ALL_COLUMNS", "customer_type, birth_decade, province, price_class, priority")


def customer_contacts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """(customer_id, days, spend, visits) of every known customer with a dated contact until `as_of`.

    Contacts are valid sales and workshop visits; `days` have passed since the latest.
    """
    today = F.lit(resolve_as_of(as_of))
    known = read_table(spark, tables_dir, "customers_raw").select(F.col("id").alias("customer_id")).distinct()
    bought = (valid_sale_values(read_table(spark, tables_dir, "sales_raw")).where(F.col("invoice_date") <= today)
              .groupBy("customer_id").agg(F.max("invoice_date").alias("day"), F.sum("price_clean").alias("spend"),
                                          F.lit(0).cast("long").alias("visits")))
    came = (read_table(spark, tables_dir, "after_sales_raw").where(F.col("service_date") <= today)
            .groupBy("customer_id").agg(F.max("service_date").alias("day"), F.lit(0).cast("long").alias("spend"),
                                        F.count(F.lit(1)).alias("visits")))
    return (bought.unionByName(came).groupBy("customer_id")
            .agg(F.date_diff(today, F.max("day")).alias("days"), F.sum("spend").alias("spend"),
                 F.sum("visits").alias("visits"))
            .join(known, "customer_id", "left_semi"))


def customer_segments(spark: SparkSession, tables_dir: str, as_of=None, seed: int = 1) -> DataFrame:
    """Five segments of customers by time since the last contact, spend and visits.

    k-means over the scaled logarithms of the three; segments are numbered by
    falling mean spend. No customers give no rows.
    """
    contacts = customer_contacts(spark, tables_dir, as_of)
    logs = {f"_{c}": F.log1p(F.greatest(F.col(c), F.lit(0)).cast("double")) for c in ("days", "spend", "visits")}
    rows = contacts.withColumns(logs).persist()
    if rows.isEmpty():
        return contacts.select("customer_id", F.lit(0).alias("segment"), "days", "spend", "visits")
    grouped = Pipeline(stages=[
        VectorAssembler(inputCols=list(logs), outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_scaled", withMean=True),
        KMeans(k=SEGMENTS, featuresCol="_scaled", predictionCol="_group", maxIter=200, tol=1e-6, seed=seed),
    ]).fit(rows).transform(rows)
    by_spend = grouped.groupBy("_group").agg(F.avg("spend").alias("mean")).orderBy(F.desc("mean"), "_group").collect()
    order = F.array(*[F.lit(r["_group"]) for r in by_spend])
    return grouped.select("customer_id", F.array_position(order, F.col("_group")).cast("int").alias("segment"),
                          "days", "spend", "visits")


def merge_small_groups(groups: DataFrame, hide: tuple[str, ...], k: int, size: str = "customers") -> DataFrame:
    """Counted groups after groups below `k` lost the columns of `hide`, one after another.

    Some can still be below `k`.
    """
    keys = [c for c in groups.columns if c != size]
    for column in hide:
        groups = (groups.withColumn(column, F.when(F.col(size) >= k, F.col(column)))
                  .groupBy(*keys).agg(F.sum(size).alias(size)))
    return groups


def anonymous_customer_statistics(spark: SparkSession, tables_dir: str, k: int = 10, as_of=None,
                                  lake_dir: str | None = None) -> DataFrame:
    """Number of customers by type, birth decade, province, price class and service priority.

    No group has fewer than `k`: small ones lose their province, then their
    birth decade, and are left out if that isn't enough. The number of
    customers left out is reported.
    """
    day = resolve_as_of(as_of)
    people = clean_customers_frame(read_table(spark, tables_dir, "customers_raw"), day, resolve_run_ts(None, day))
    homes = read_table(spark, tables_dir, "customer_addresses").groupBy("customer_id").agg(
        F.nullif(trim_upper(F.min("province")), F.lit("")).alias("province"))
    prices = with_price_clean(read_table(spark, tables_dir, "sales_raw")).groupBy("customer_id").agg(
        F.max("price_clean").alias("price"))
    visits = read_table(spark, tables_dir, "after_sales_raw").groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("visits"))
    records = people.withColumnRenamed("id", "customer_id")
    for part in (homes, prices, visits):
        records = records.join(part, "customer_id", "left")
    counted = records.groupBy(
        "customer_type", (F.floor(F.year("dob_clean") / 10) * 10).cast("int").alias("birth_decade"), "province",
        F.when(F.col("price").isNotNull(), price_class("price")).alias("price_class"),
        service_priority(F.coalesce("visits", F.lit(0))).alias("priority")).agg(F.count(F.lit(1)).alias("customers"))
    folder = workspace(spark, lake_dir, "anonymous_customer_statistics")
    merge_small_groups(counted, ("province", "birth_decade"), k).write.mode("overwrite").parquet(f"{folder}/groups")
    groups = spark.read.parquet(f"{folder}/groups")
    (groups.agg(F.coalesce(F.sum(F.when(F.col("customers") < k, F.col("customers"))), F.lit(0)).alias("left_out"))
     .write.mode("overwrite").parquet(f"{folder}/reports/customers_left_out"))
    return groups.where(F.col("customers") >= k)
