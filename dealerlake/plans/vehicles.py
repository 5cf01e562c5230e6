"""What happens to vehicles and their prices over time.

Vehicle numbers and codes are compared trimmed and in upper case. Rows are
first reduced to one per vehicle and day or month, so that a vehicle that
comes often reaches a window as few rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.config import resolve_as_of
from dealerlake.functions import month_period, trim_upper
from dealerlake.plans.cleaning import SALES_CLEAN_SQL, with_price_clean
from dealerlake.plans.feeds import address_history
from dealerlake.sources.tables import read_table


def _coded(df: DataFrame, *names: str) -> DataFrame:
    """Rows whose named codes are neither null nor blank, with the codes trimmed and in upper case."""
    for name in names:
        df = df.withColumn(name, trim_upper(name)).where(F.col(name) != "")
    return df


def repeat_repairs(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Per month and service type, the jobs done and how many came back: the
    same vehicle had the same type of job again within `days` days."""
    jobs = (_coded(read_table(spark, tables_dir, "after_sales_raw"), "vin", "service_type")
            .where(F.col("service_date").isNotNull())
            .select("vin", "service_type", "service_date").distinct())
    following = F.lead("service_date").over(Window.partitionBy("vin", "service_type").orderBy("service_date"))
    return (jobs.withColumn("again", F.date_diff(following, "service_date") <= days)
            .groupBy(month_period("service_date").alias("periode"), "service_type")
            .agg(F.count(F.lit(1)).alias("jobs"), F.count_if("again").alias("came_back"))
            .withColumn("rate", F.col("came_back") / F.col("jobs")))


def _months(later: str, earlier: str) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def service_retention_cohorts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Per month of first sale and age in months, the share of the vehicles
    that came to the workshop in that month; months without visits count too."""
    today = F.lit(resolve_as_of(as_of))
    first_sales = (_coded(read_table(spark, tables_dir, "sales_raw"), "vin").where(F.col("invoice_date") <= today)
                   .groupBy("vin").agg(F.trunc(F.min("invoice_date"), "month").alias("start")))
    visits = (_coded(read_table(spark, tables_dir, "after_sales_raw"), "vin").where(F.col("service_date") <= today)
              .select("vin", F.trunc("service_date", "month").alias("month")).distinct())
    returned = (visits.join(first_sales, "vin").groupBy("start", _months("month", "start").alias("age"))
                .agg(F.count(F.lit(1)).alias("came")))
    cohorts = first_sales.groupBy("start").agg(F.count(F.lit(1)).alias("vehicles")).withColumn("today", today)
    ages = cohorts.withColumn("age", F.explode(F.sequence(F.lit(0), _months("today", "start"))))
    return (ages.join(returned, ["start", "age"], "left")
            .select(month_period("start").alias("cohort"), "age", "vehicles",
                    F.coalesce("came", F.lit(0)).cast("long").alias("returned"))
            .withColumn("share", F.col("returned") / F.col("vehicles")))


def vehicle_ownership_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Who held each vehicle and when: a period is a run of sales and visits by
    the same customer, and ends where the next customer's begins."""
    def events(name: str, day: str, is_visit: bool) -> DataFrame:
        rows = _coded(read_table(spark, tables_dir, name), "vin")
        return (rows.where(F.col(day).isNotNull() & F.col("customer_id").isNotNull())
                .groupBy("vin", F.col(day).alias("day"), F.lit(is_visit).alias("is_visit"), "customer_id")
                .agg(F.count(F.lit(1)).alias("n")))

    in_order = Window.partitionBy("vin").orderBy("day", "is_visit", "customer_id")
    changed = ~F.lag("customer_id").over(in_order).eqNullSafe(F.col("customer_id"))
    runs = (events("sales_raw", "invoice_date", False).unionByName(events("after_sales_raw", "service_date", True))
            .withColumn("changed", changed.cast("int"))
            .withColumn("period", F.sum("changed").over(in_order).cast("int")))
    periods = runs.groupBy("vin", "period", "customer_id").agg(
        F.min("day").alias("held_from"), F.bool_or(~F.col("is_visit")).alias("bought"),
        F.sum(F.when(F.col("is_visit"), F.col("n")).otherwise(0)).alias("visits"))
    following = F.lead("held_from").over(Window.partitionBy("vin").orderBy("period"))
    return periods.select("vin", "period", "customer_id", "held_from", following.alias("held_to"),
                          "bought", "visits")


def price_outliers(spark: SparkSession, tables_dir: str, factor: float = 5) -> DataFrame:
    """Sales priced more than `factor` times above or below their model's exact median.

    The median comes from counts per different price, in price order.
    """
    priced = (with_price_clean(read_table(spark, tables_dir, "sales_raw")).where(F.col("price_clean").isNotNull())
              .withColumn("_model", trim_upper("model")))
    counts = priced.groupBy("_model", "price_clean").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("_model")
    half = F.sum("n").over(whole.orderBy("price_clean")) * 2 >= F.sum("n").over(whole)
    medians = (counts.withColumn("half", half).where("half")
               .groupBy(F.col("_model").alias("_of")).agg(F.min("price_clean").alias("median_price")))
    price, median = (F.col(c).cast("decimal(20,0)") for c in ("price_clean", "median_price"))
    return (priced.join(medians, F.col("_model").eqNullSafe(F.col("_of")))
            .where((price > median * F.lit(factor)) | (price * F.lit(factor) < median))
            .select("vin", "customer_id", "model", "invoice_date", "price", "price_clean", "median_price"))


def visits_with_address_at_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every workshop visit with the customer's address as of the day of service.

    A customer's address versions, at most one per feed file, travel as one array.
    """
    visits = read_table(spark, tables_dir, "after_sales_raw")
    values = ("address", "city", "province", "version", "valid_from", "valid_to")
    versions = (address_history(spark, tables_dir).groupBy(F.col("customer_id").alias("_customer"))
                .agg(F.collect_list(F.struct(*values)).alias("_versions")))
    day = F.col("service_date")
    held = F.filter("_versions", lambda v: (v["valid_from"].isNull() | (v["valid_from"] <= day))
                    & (v["valid_to"].isNull() | (day < v["valid_to"])))
    return (visits.join(versions, F.col("customer_id").eqNullSafe(F.col("_customer")), "left")
            .withColumn("_held", F.when(day.isNotNull(), F.try_element_at(held, F.lit(1))))
            .select(*visits.columns, "_held.address", "_held.city", "_held.province",
                    F.col("_held.version").alias("address_version")))


REPEAT_REPAIRS_SQL = r"""
WITH j AS (
  SELECT DISTINCT upper(regexp_replace(vin, '^\s+|\s+$', '', 'g')) AS vin,
    upper(regexp_replace(service_type, '^\s+|\s+$', '', 'g')) AS service_type, service_date
  FROM after_sales_raw WHERE service_date IS NOT NULL
), k AS (SELECT * FROM j WHERE vin <> '' AND service_type <> '')
SELECT strftime(service_date, '%Y-%m') AS periode, service_type, count(*) AS jobs,
  count(*) FILTER (again) AS came_back, count(*) FILTER (again) / count(*) AS rate
FROM (SELECT *, EXISTS (SELECT 1 FROM k b WHERE b.vin = a.vin AND b.service_type = a.service_type
        AND b.service_date BETWEEN a.service_date + 1 AND a.service_date + 30) AS again FROM k a)
GROUP BY ALL
"""

SERVICE_RETENTION_COHORTS_SQL = r"""
WITH s AS (
  SELECT upper(regexp_replace(vin, '^\s+|\s+$', '', 'g')) AS v, date_trunc('month', min(invoice_date)) AS start
  FROM sales_raw WHERE invoice_date <= DATE '2026-12-31' GROUP BY v HAVING v <> ''
), a AS (
  SELECT upper(regexp_replace(vin, '^\s+|\s+$', '', 'g')) AS v, date_trunc('month', service_date) AS month
  FROM after_sales_raw WHERE service_date <= DATE '2026-12-31'
), g AS (
  SELECT start, unnest(range(0, date_diff('month', start, DATE '2026-12-31') + 1)) AS age, count(*) AS vehicles
  FROM s GROUP BY start
)
SELECT strftime(start, '%Y-%m') AS cohort, age, vehicles, returned, returned / vehicles AS share
FROM (SELECT *, (SELECT count(DISTINCT s.v) FROM s JOIN a USING (v)
        WHERE s.start = g.start AND date_diff('month', s.start, a.month) = g.age) AS returned FROM g)
"""

VEHICLE_OWNERSHIP_HISTORY_SQL = r"""
WITH e AS (
  SELECT vin, invoice_date AS day, 0 AS visit, customer_id FROM sales_raw
  UNION ALL SELECT vin, service_date, 1, customer_id FROM after_sales_raw
), t AS (
  SELECT upper(regexp_replace(e.vin, '^\s+|\s+$', '', 'g')) AS vin, day, visit, customer_id, count(*) AS n
  FROM e WHERE day IS NOT NULL AND customer_id IS NOT NULL AND e.vin IS NOT NULL GROUP BY ALL
), n AS (
  SELECT *, row_number() OVER (PARTITION BY vin ORDER BY day, visit, customer_id)
    - row_number() OVER (PARTITION BY vin, customer_id ORDER BY day, visit) AS run
  FROM t WHERE vin <> ''
), p AS (
  SELECT vin, customer_id, run, min(day) AS held_from, min(visit) = 0 AS bought, sum(visit * n) AS visits,
    min((day, visit, customer_id)) AS place
  FROM n GROUP BY vin, customer_id, run
)
SELECT vin, row_number() OVER w AS period, customer_id, held_from, lead(held_from) OVER w AS held_to,
  bought, visits
FROM p WINDOW w AS (PARTITION BY vin ORDER BY place)
"""

PRICE_OUTLIERS_SQL = f"""
WITH c AS (
  SELECT *, upper(regexp_replace(model, '^\\s+|\\s+$', '', 'g')) AS m FROM ({SALES_CLEAN_SQL})
  WHERE price_clean IS NOT NULL
), d AS (SELECT m, quantile_disc(price_clean, 0.5) AS median_price FROM c GROUP BY m)
SELECT vin, customer_id, model, invoice_date, price, price_clean, median_price
FROM c JOIN d ON c.m IS NOT DISTINCT FROM d.m
WHERE price_clean::HUGEINT > 5 * median_price::HUGEINT OR 5 * price_clean::HUGEINT < median_price::HUGEINT
"""
