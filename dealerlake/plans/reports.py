"""Reporting and review queries over the raw tables.

Each report aggregates before it joins: visits and sales are first reduced
to one row per key the join needs (customer, vehicle, year), with
map-side partial aggregation, so hot customers or vehicles never reach a
join or a window as millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.config import resolve_as_of, resolve_run_ts
from dealerlake.functions import (customer_type, format_address, month_period, price_class,
                                  trim_upper, whole_days)
from dealerlake.operators.membership import matching_rows
from dealerlake.plans.cleaning import (CUSTOMERS_CLEAN_SQL, SALES_CLEAN_SQL,
                                       clean_customers_frame, valid_sale_values, valid_sales,
                                       value_counts,
                                       with_price_clean)
from dealerlake.plans.marts import AFTERSALES_MART_SQL, aftersales_mart_from_raw
from dealerlake.sources.tables import read_table


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- customers


def dob_flag_counts(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Customers per birth-date flag, largest first."""
    as_of = resolve_as_of(as_of)
    clean = clean_customers_frame(_t(spark, tables_dir, "customers_raw"), as_of,
                                  resolve_run_ts(None, as_of))
    return value_counts(clean, "dob_flag")


def customer_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers per type (company, individual, unknown), largest first."""
    typed = _t(spark, tables_dir, "customers_raw").select(customer_type("name").alias("customer_type"))
    return value_counts(typed, "customer_type")


# ---------------------------------------------------------------- sales


def sales_by_model_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units, revenue and average price per model and invoice year."""
    valid = valid_sale_values(_t(spark, tables_dir, "sales_raw"))
    return (valid.groupBy(F.year("invoice_date").alias("year"), "model")
            .agg(F.count(F.lit(1)).alias("units"), F.sum("price_clean").alias("revenue"))
            .withColumn("avg_price", F.col("revenue") / F.col("units")))


def units_by_price_class_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid sales per month and price class."""
    valid = valid_sale_values(_t(spark, tables_dir, "sales_raw"))
    return (valid.groupBy(month_period("invoice_date").alias("periode"),
                          price_class("price_clean").alias("class"))
            .agg(F.count(F.lit(1)).alias("units")))


def _sales_per_buyer_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    valid = valid_sale_values(_t(spark, tables_dir, "sales_raw"))
    return (valid.groupBy(F.year("invoice_date").alias("year"), "customer_id")
            .agg(F.count(F.lit(1)).alias("units"), F.sum("price_clean").alias("revenue")))


def customer_type_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per year from companies, individuals, unknown and
    unmatched buyers."""
    per_buyer = _sales_per_buyer_year(spark, tables_dir)
    people = _t(spark, tables_dir, "customers_raw").select(
        F.col("id").alias("customer_id"), customer_type("name").alias("_type"), F.lit(True).alias("_hit"))
    typed = per_buyer.join(people, "customer_id", "left").withColumn(
        "customer_type", F.when(F.col("_hit").isNull(), F.lit("UNMATCHED")).otherwise(F.col("_type")))
    return (typed.groupBy("year", "customer_type")
            .agg(F.sum("units").cast("long").alias("units"), F.sum("revenue").cast("long").alias("revenue")))


def revenue_by_province(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units and revenue per year and the buyer's province (trimmed, upper
    case; null without an address row or with a blank province)."""
    per_buyer = _sales_per_buyer_year(spark, tables_dir)
    places = _t(spark, tables_dir, "customer_addresses").select(
        "customer_id", F.nullif(trim_upper("province"), F.lit("")).alias("province"))
    return (per_buyer.join(places, "customer_id", "left")
            .groupBy("year", "province")
            .agg(F.sum("units").cast("long").alias("units"), F.sum("revenue").cast("long").alias("revenue")))


def late_sales_entries(spark: SparkSession, tables_dir: str, lag_days: int = 7) -> DataFrame:
    """Per invoice month: sales, those entered more than lag_days late, and
    the largest lag in days."""
    sales = _t(spark, tables_dir, "sales_raw").where(
        F.col("invoice_date").isNotNull() & F.col("created_at").isNotNull())
    lag = whole_days("invoice_date", "created_at")
    return (sales.select(month_period("invoice_date").alias("periode"), lag.alias("lag"))
            .groupBy("periode")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.count_if(F.col("lag") > lag_days).alias("late"),
                 F.max("lag").cast("int").alias("max_lag")))


def duplicate_sale_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of two or more look-alike sales, with their distinct VINs."""
    sales = with_price_clean(_t(spark, tables_dir, "sales_raw"))
    key = ["customer_id", "model", "invoice_date", "price_clean"]
    per_vin = sales.groupBy(*key, "vin").agg(F.count(F.lit(1)).alias("n"))
    return (per_vin.groupBy(*key)
            .agg(F.sum("n").cast("long").alias("rows"),
                 F.array_sort(F.collect_list("vin")).alias("vins"))
            .where(F.col("rows") >= 2))


def unknown_customer_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales whose buyer id matches no customer, per buyer id."""
    sales = _t(spark, tables_dir, "sales_raw").where(F.col("customer_id").isNotNull())
    per_vin = (sales.groupBy("customer_id", "vin")
               .agg(F.count(F.lit(1)).alias("n"), F.max("invoice_date").alias("last")))
    people = _t(spark, tables_dir, "customers_raw").select(F.col("id").alias("customer_id"))
    orphans = per_vin.join(people, "customer_id", "left_anti")
    return (orphans.groupBy("customer_id")
            .agg(F.sum("n").cast("long").alias("sales"),
                 F.array_sort(F.collect_list("vin")).alias("vins"),
                 F.max("last").alias("last_invoice")))


# ---------------------------------------------------------------- workshop


def service_visits_by_type_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits, tickets and distinct vehicles per month and service type."""
    visits = _t(spark, tables_dir, "after_sales_raw")
    return (visits.groupBy(month_period("service_date").alias("periode"),
                           trim_upper("service_type").alias("service_type"))
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count("service_ticket").alias("tickets"),
                 F.count_distinct("vin").alias("distinct_vins")))


def unknown_vin_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vehicles serviced here but never sold here, with visit statistics."""
    visits = _t(spark, tables_dir, "after_sales_raw")
    per_customer = (visits.groupBy("vin", "customer_id")
                    .agg(F.count(F.lit(1)).alias("n"),
                         F.min("service_date").alias("first"), F.max("service_date").alias("last")))
    unknown = matching_rows(per_customer, "vin", _t(spark, tables_dir, "sales_raw"), "vin", present=False)
    return (unknown.groupBy("vin")
            .agg(F.sum("n").cast("long").alias("visits"),
                 F.count("customer_id").alias("customers"),
                 F.min("first").alias("first_service"), F.max("last").alias("last_service")))


def vehicles_without_service(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sold vehicles that never came to the workshop."""
    sales = _t(spark, tables_dir, "sales_raw").where(F.col("vin").isNotNull())
    sold = sales.groupBy("vin").agg(F.min("invoice_date").alias("first_invoice"),
                                    F.min("customer_id").alias("buyer"))
    serviced = _t(spark, tables_dir, "after_sales_raw").where(F.col("vin").isNotNull()) \
        .select("vin").distinct()
    return sold.join(serviced, "vin", "left_anti")


def first_service_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from a vehicle's first sale to its first visit on or after it."""
    sold = (_t(spark, tables_dir, "sales_raw").where(F.col("vin").isNotNull())
            .groupBy("vin").agg(F.min("invoice_date").alias("sold"))
            .where(F.col("sold").isNotNull()))
    days = (_t(spark, tables_dir, "after_sales_raw")
            .where(F.col("vin").isNotNull() & F.col("service_date").isNotNull())
            .select("vin", "service_date").distinct())
    return (days.join(sold, "vin").where(F.col("service_date") >= F.col("sold"))
            .groupBy("vin", "sold").agg(F.min("service_date").alias("first_service"))
            .select("vin", "sold", "first_service",
                    F.datediff("first_service", "sold").cast("int").alias("lag_days")))


def service_interval_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, count and longest gap in days between consecutive visit days
    of a vehicle, per model (trimmed, upper case) of the later visit.

    Visits are first reduced to one row per (vehicle, day); the window per
    vehicle then holds at most one row per calendar day.
    """
    days = (_t(spark, tables_dir, "after_sales_raw")
            .where(F.col("vin").isNotNull() & F.col("service_date").isNotNull())
            .groupBy("vin", "service_date").agg(F.min(trim_upper("model")).alias("model")))
    w = Window.partitionBy("vin").orderBy("service_date")
    gaps = days.withColumn("gap", F.datediff("service_date", F.lag("service_date").over(w))) \
        .where(F.col("gap").isNotNull())
    return (gaps.groupBy("model")
            .agg(F.count(F.lit(1)).alias("intervals"),
                 F.avg("gap").alias("avg_days"), F.max("gap").cast("int").alias("max_days")))


def top_serviced_vins_per_year(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k known vehicles with the most tickets in each service year.

    The row_number filter lets Spark insert a partial group limit before
    the shuffle, so each task sends only its local top k per year.
    """
    visits = _t(spark, tables_dir, "after_sales_raw").where(
        F.col("vin").isNotNull() & F.col("service_date").isNotNull())
    per_vin = (visits.groupBy(F.year("service_date").alias("year"), "vin")
               .agg(F.count("service_ticket").alias("visits")))
    known = matching_rows(per_vin, "vin", _t(spark, tables_dir, "sales_raw"), "vin")
    w = Window.partitionBy("year").orderBy(F.desc("visits"), F.asc("vin"))
    return (known.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("year", F.col("rank").cast("int"), "vin", "visits"))


def serviced_customers_without_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers who visit the workshop but have no address row."""
    per_customer = (_t(spark, tables_dir, "after_sales_raw").where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("visits"), F.max("service_date").alias("last_service")))
    people = _t(spark, tables_dir, "customers_raw").select(F.col("id").alias("customer_id"), "name")
    places = _t(spark, tables_dir, "customer_addresses").select("customer_id")
    return (per_customer.join(people, "customer_id").join(places, "customer_id", "left_anti")
            .select("customer_id", "name", "visits", "last_service"))


def vin_ownership_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of a sold vehicle by someone who never bought it, per
    (vehicle, visitor), with the vehicle's recorded buyers."""
    sales = _t(spark, tables_dir, "sales_raw").where(F.col("vin").isNotNull())
    visits = _t(spark, tables_dir, "after_sales_raw").where(
        F.col("vin").isNotNull() & F.col("customer_id").isNotNull())
    per_visitor = (visits.groupBy("vin", "customer_id")
                   .agg(F.count(F.lit(1)).alias("visits"), F.min("service_date").alias("first_service")))
    buyer_pairs = sales.where(F.col("customer_id").isNotNull()).select("vin", "customer_id").distinct()
    buyers = buyer_pairs.groupBy("vin").agg(F.array_sort(F.collect_list("customer_id")).alias("buyers"))
    sold_vins = sales.select("vin").distinct()
    return (per_visitor.join(sold_vins, "vin", "left_semi")
            .join(buyer_pairs, ["vin", "customer_id"], "left_anti")
            .join(buyers, "vin", "left")
            .select("vin", "customer_id", "visits", "first_service",
                    F.coalesce(F.col("buyers"), F.array().cast("array<bigint>")).alias("buyers")))


def customer_lifetime_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One profile row per customer: vehicles, spend, visits, last visit
    and current city."""
    valid = valid_sales(_t(spark, tables_dir, "sales_raw"))
    bought = (valid.groupBy("customer_id")
              .agg(F.count_distinct("vin").alias("vehicles"), F.sum("price_clean").alias("spend")))
    serviced = (_t(spark, tables_dir, "after_sales_raw").groupBy("customer_id")
                .agg(F.count(F.lit(1)).alias("visits"), F.max("service_date").alias("last_service")))
    places = _t(spark, tables_dir, "customer_addresses").select("customer_id", "city")
    people = _t(spark, tables_dir, "customers_raw").select(F.col("id").alias("customer_id"), "name")
    return (people.join(bought, "customer_id", "left").join(serviced, "customer_id", "left")
            .join(places, "customer_id", "left")
            .select("customer_id", "name",
                    F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"),
                    F.coalesce("spend", F.lit(0)).cast("long").alias("spend"),
                    F.coalesce("visits", F.lit(0)).cast("long").alias("visits"),
                    "last_service", "city"))


def service_reminders(spark: SparkSession, tables_dir: str, as_of=None,
                      due_days: int = 180) -> DataFrame:
    """Sold vehicles due for a workshop visit, for reminder letters.

    Per VIN sold here: the owner is the buyer of its latest sale with a
    known buyer (by invoice date, then entry time, unknown dates first,
    then the larger customer id); the last contact is the
    later of its latest visit and latest invoice, on or before as_of. A
    vehicle is due when its last contact is more than due_days before
    as_of. address is null when the owner has no address row. Sales and visits are reduced to one row per VIN before they
    meet, and owners to one row per customer before names and addresses
    are joined.
    """
    as_of = resolve_as_of(as_of)
    day = F.lit(as_of)
    sales = _t(spark, tables_dir, "sales_raw").where(
        F.col("vin").isNotNull() & ((F.col("invoice_date") <= day) | F.col("invoice_date").isNull()))
    # Latest sale first: known dates above unknown ones, ties to the larger id.
    latest = F.struct(F.col("invoice_date").isNotNull(),
                      F.coalesce("invoice_date", F.lit("1900-01-01").cast("date")),
                      F.col("created_at").isNotNull(),
                      F.coalesce("created_at", F.lit("1900-01-01").cast("timestamp_ntz")),
                      F.col("customer_id"))
    owned = (sales.groupBy("vin").agg(
        F.max("invoice_date").alias("last_invoice"),
        F.max_by("customer_id", F.when(F.col("customer_id").isNotNull(), latest)).alias("customer_id")))
    serviced = (_t(spark, tables_dir, "after_sales_raw")
                .where(F.col("vin").isNotNull() & (F.col("service_date") <= day))
                .groupBy("vin").agg(F.max("service_date").alias("last_service")))
    contact = F.greatest("last_service", "last_invoice")
    due = (owned.join(serviced, "vin", "left")
           .withColumn("last_contact", contact)
           .where(F.col("last_contact").isNotNull()
                  & (F.datediff(day, F.col("last_contact")) > due_days)))
    people = _t(spark, tables_dir, "customers_raw").select(
        F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    places = _t(spark, tables_dir, "customer_addresses").select(
        "customer_id", format_address("address", "city", "province").alias("address"))
    return (due.join(people, "customer_id", "left").join(places, "customer_id", "left")
            .select("vin", "customer_id", "customer_name", "address", "last_invoice", "last_service",
                    F.datediff(day, F.col("last_contact")).alias("days_since")))


def _purchase_order(latest_first: bool):
    """Sort key of a purchase: invoice date, entry time, vin, each as (is
    known, value) with unknown values filled so no field is null. min_by
    takes the first purchase with unknown values last; with latest_first,
    max_by takes the latest with unknown values lowest."""
    fills = (("invoice_date", "1900-01-01", "date"), ("created_at", "1900-01-01 00:00:00", "timestamp_ntz"),
             ("vin", "", "string"))
    parts = []
    for c, fill, kind in fills:
        col = F.col(c)
        flag = col.isNotNull() if latest_first else col.isNull()
        parts += [flag, F.coalesce(col, F.lit(fill).cast(kind))]
    return F.struct(*parts)


def repeat_buyers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with more than one valid purchase, for loyalty offers.

    Per buyer: purchases, distinct vehicles, spend, first and latest
    invoice date, and the models of the first and latest purchase (by
    invoice date, entry time, then vin). One aggregation per buyer with
    partial combining, so a fleet buyer is never one task's whole input.
    """
    valid = valid_sales(_t(spark, tables_dir, "sales_raw")).where(F.col("customer_id").isNotNull())
    per_buyer = (valid.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("vin").alias("vehicles"),
        F.sum("price_clean").alias("spend"),
        F.min("invoice_date").alias("first_invoice"),
        F.max("invoice_date").alias("last_invoice"),
        F.min_by("model", _purchase_order(False)).alias("first_model"),
        F.max_by("model", _purchase_order(True)).alias("last_model"))
        .where(F.col("purchases") > 1))
    people = _t(spark, tables_dir, "customers_raw").select(F.col("id").alias("customer_id"), "name")
    return per_buyer.join(people, "customer_id", "left").select(
        "customer_id", "name", "purchases", "vehicles", F.col("spend").cast("long"),
        "first_invoice", "last_invoice", "first_model", "last_model")


# ---------------------------------------------------------------- mart reviews


def priority_mix_by_year(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """After-sales mart rows and services per year and priority."""
    mart = aftersales_mart_from_raw(spark, tables_dir, run_ts)
    return (mart.groupBy("periode", "priority")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("count_service").cast("long").alias("services")))


def aftersales_mart_key_conflicts(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """(year, vehicle) pairs on more than one after-sales mart row."""
    mart = aftersales_mart_from_raw(spark, tables_dir, run_ts)
    return (mart.groupBy("periode", "vin")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.array_sort(F.collect_set("customer_name")).alias("customer_names"))
            .where(F.col("rows") > 1))


# ---------------------------------------------------------------- approximate


def approx_distinct_vins_by_month(spark: SparkSession, tables_dir: str,
                                  relative_error: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles serviced per month."""
    visits = _t(spark, tables_dir, "after_sales_raw").where(
        F.col("service_date").isNotNull() & F.col("vin").isNotNull())
    return (visits.groupBy(month_period("service_date").alias("periode"))
            .agg(F.approx_count_distinct("vin", relative_error).cast("double").alias("vins")))


def approx_price_quantiles_by_model(spark: SparkSession, tables_dir: str,
                                    accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate median and 90th percentile of valid sale
    prices per model; each quantile is one of the model's prices, its rank
    within n/accuracy of the target rank."""
    valid = valid_sale_values(_t(spark, tables_dir, "sales_raw"))
    q = F.percentile_approx("price_clean", [0.5, 0.9], accuracy)
    return (valid.groupBy("model").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("model", "n", F.col("_q")[0].cast("long").alias("p50"),
                    F.col("_q")[1].cast("long").alias("p90")))



# ---------------------------------------------------------------- reference SQL
# DuckDB statements over the raw tables, stating what each report returns;
# the tests compare the Spark plans with them.

_VALID = ("WITH valid AS (SELECT * FROM (" + SALES_CLEAN_SQL
          + ") WHERE NOT is_duplicate AND price_clean IS NOT NULL)\n")
_CUSTOMER_TYPE = """CASE WHEN c.name IS NULL THEN 'UNKNOWN'
       WHEN list_has_any(string_split_regex(upper(c.name), '\\s+'),
                         ['PT', 'CV', 'UD', 'KOPERASI', 'YAYASAN', 'FIRMA', 'LTD', 'LLC']) THEN 'CORPORATE'
       ELSE 'INDIVIDUAL' END"""
_TRIM_UPPER = "upper(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"

DOB_FLAG_COUNTS_SQL = ("SELECT dob_flag, count(*) AS count FROM (" + CUSTOMERS_CLEAN_SQL
                       + ") GROUP BY dob_flag")

CUSTOMER_TYPE_COUNTS_SQL = ("SELECT customer_type, count(*) AS count FROM (" + CUSTOMERS_CLEAN_SQL
                            + ") GROUP BY customer_type")

SALES_BY_MODEL_YEAR_SQL = _VALID + """
SELECT CAST(year(invoice_date) AS INTEGER) AS year, model, count(*) AS units,
  CAST(sum(price_clean) AS BIGINT) AS revenue, sum(price_clean) / count(*) AS avg_price
FROM valid GROUP BY 1, 2
"""

UNITS_BY_PRICE_CLASS_MONTH_SQL = _VALID + """
SELECT strftime(invoice_date, '%Y-%m') AS periode,
  CASE WHEN price_clean BETWEEN 100000000 AND 250000000 THEN 'LOW'
       WHEN price_clean BETWEEN 250000001 AND 400000000 THEN 'MEDIUM'
       WHEN price_clean > 400000000 THEN 'HIGH' ELSE 'UNKNOWN' END AS class,
  count(*) AS units
FROM valid GROUP BY 1, 2
"""

CUSTOMER_TYPE_REVENUE_SQL = _VALID + """
SELECT CAST(year(v.invoice_date) AS INTEGER) AS year,
  CASE WHEN c.id IS NULL THEN 'UNMATCHED' ELSE """ + _CUSTOMER_TYPE + """ END AS customer_type,
  count(*) AS units, CAST(sum(v.price_clean) AS BIGINT) AS revenue
FROM valid v LEFT JOIN customers_raw c ON v.customer_id = c.id
GROUP BY 1, 2
"""

REVENUE_BY_PROVINCE_SQL = _VALID + """
SELECT CAST(year(v.invoice_date) AS INTEGER) AS year,
  NULLIF(""" + _TRIM_UPPER.format(c="a.province") + """, '') AS province,
  count(*) AS units, CAST(sum(v.price_clean) AS BIGINT) AS revenue
FROM valid v LEFT JOIN customer_addresses a ON v.customer_id = a.customer_id
GROUP BY 1, 2
"""

LATE_SALES_ENTRIES_SQL = """
SELECT strftime(invoice_date, '%Y-%m') AS periode, count(*) AS sales,
  count(*) FILTER (WHERE date_diff('day', invoice_date, CAST(created_at AS DATE)) > 7) AS late,
  CAST(max(date_diff('day', invoice_date, CAST(created_at AS DATE))) AS INTEGER) AS max_lag
FROM sales_raw WHERE invoice_date IS NOT NULL AND created_at IS NOT NULL
GROUP BY 1
"""

DUPLICATE_SALE_GROUPS_SQL = """
WITH p AS (SELECT * FROM (""" + SALES_CLEAN_SQL + """))
SELECT customer_id, model, invoice_date, price_clean, count(*) AS rows,
  list_sort(list_distinct(list(vin))) AS vins
FROM p GROUP BY customer_id, model, invoice_date, price_clean HAVING count(*) >= 2
"""

UNKNOWN_CUSTOMER_SALES_SQL = """
SELECT s.customer_id, count(*) AS sales, list_sort(list_distinct(list(s.vin))) AS vins,
  max(s.invoice_date) AS last_invoice
FROM sales_raw s
WHERE s.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM customers_raw c WHERE c.id = s.customer_id)
GROUP BY s.customer_id
"""

SERVICE_VISITS_BY_TYPE_MONTH_SQL = """
SELECT strftime(service_date, '%Y-%m') AS periode, """ + _TRIM_UPPER.format(c="service_type") + """ AS service_type,
  count(*) AS visits, count(service_ticket) AS tickets, count(DISTINCT vin) AS distinct_vins
FROM after_sales_raw GROUP BY 1, 2
"""

UNKNOWN_VIN_VISITS_SQL = """
SELECT a.vin, count(*) AS visits, count(DISTINCT a.customer_id) AS customers,
  min(a.service_date) AS first_service, max(a.service_date) AS last_service
FROM after_sales_raw a
WHERE NOT EXISTS (SELECT 1 FROM sales_raw s WHERE s.vin IS NOT DISTINCT FROM a.vin)
GROUP BY a.vin
"""

VEHICLES_WITHOUT_SERVICE_SQL = """
SELECT s.vin, min(s.invoice_date) AS first_invoice, min(s.customer_id) AS buyer
FROM sales_raw s
WHERE s.vin IS NOT NULL AND NOT EXISTS (SELECT 1 FROM after_sales_raw a WHERE a.vin = s.vin)
GROUP BY s.vin
"""

FIRST_SERVICE_LAG_SQL = """
WITH sold AS (
  SELECT vin, min(invoice_date) AS sold FROM sales_raw WHERE vin IS NOT NULL GROUP BY vin
)
SELECT s.vin, s.sold, min(a.service_date) AS first_service,
  CAST(date_diff('day', s.sold, min(a.service_date)) AS INTEGER) AS lag_days
FROM sold s JOIN after_sales_raw a ON a.vin = s.vin AND a.service_date >= s.sold
GROUP BY s.vin, s.sold
"""

SERVICE_INTERVAL_STATS_SQL = """
WITH d AS (
  SELECT vin, service_date, min(""" + _TRIM_UPPER.format(c="model") + """) AS model
  FROM after_sales_raw WHERE vin IS NOT NULL AND service_date IS NOT NULL
  GROUP BY vin, service_date
), g AS (
  SELECT model, date_diff('day', lag(service_date) OVER (PARTITION BY vin ORDER BY service_date),
                          service_date) AS gap
  FROM d
)
SELECT model, count(*) AS intervals, avg(gap) AS avg_days, CAST(max(gap) AS INTEGER) AS max_days
FROM g WHERE gap IS NOT NULL GROUP BY model
"""

TOP_SERVICED_VINS_PER_YEAR_SQL = """
WITH v AS (
  SELECT CAST(year(a.service_date) AS INTEGER) AS year, a.vin, count(a.service_ticket) AS visits
  FROM after_sales_raw a
  WHERE a.vin IS NOT NULL AND a.service_date IS NOT NULL
    AND EXISTS (SELECT 1 FROM sales_raw s WHERE s.vin = a.vin)
  GROUP BY 1, 2
), r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY visits DESC, vin ASC) AS INTEGER) AS rank
  FROM v
)
SELECT year, rank, vin, visits FROM r WHERE rank <= 10
"""

SERVICED_CUSTOMERS_WITHOUT_ADDRESS_SQL = """
SELECT c.id AS customer_id, c.name, count(*) AS visits, max(a.service_date) AS last_service
FROM customers_raw c JOIN after_sales_raw a ON a.customer_id = c.id
WHERE NOT EXISTS (SELECT 1 FROM customer_addresses ca WHERE ca.customer_id = c.id)
GROUP BY c.id, c.name
"""

VIN_OWNERSHIP_MISMATCH_SQL = """
WITH v AS (
  SELECT a.vin, a.customer_id, count(*) AS visits, min(a.service_date) AS first_service
  FROM after_sales_raw a
  WHERE a.vin IS NOT NULL AND a.customer_id IS NOT NULL
    AND EXISTS (SELECT 1 FROM sales_raw s WHERE s.vin = a.vin)
    AND NOT EXISTS (SELECT 1 FROM sales_raw s WHERE s.vin = a.vin AND s.customer_id = a.customer_id)
  GROUP BY a.vin, a.customer_id
), b AS (
  SELECT vin, list_sort(list_distinct(list(customer_id))) AS buyers FROM sales_raw
  WHERE vin IS NOT NULL GROUP BY vin
)
SELECT v.vin, v.customer_id, v.visits, v.first_service, COALESCE(b.buyers, []) AS buyers
FROM v LEFT JOIN b ON v.vin = b.vin
"""

CUSTOMER_LIFETIME_SUMMARY_SQL = _VALID + """
, bought AS (
  SELECT customer_id, count(DISTINCT vin) AS vehicles, sum(price_clean) AS spend FROM valid GROUP BY 1
), serviced AS (
  SELECT customer_id, count(*) AS visits, max(service_date) AS last_service FROM after_sales_raw GROUP BY 1
)
SELECT c.id AS customer_id, c.name, COALESCE(b.vehicles, 0) AS vehicles,
  CAST(COALESCE(b.spend, 0) AS BIGINT) AS spend, COALESCE(s.visits, 0) AS visits,
  s.last_service, ca.city
FROM customers_raw c
LEFT JOIN bought b ON b.customer_id = c.id
LEFT JOIN serviced s ON s.customer_id = c.id
LEFT JOIN customer_addresses ca ON ca.customer_id = c.id
"""

PRIORITY_MIX_BY_YEAR_SQL = ("SELECT periode, priority, count(*) AS rows, CAST(sum(count_service) AS BIGINT) AS services FROM ("
                            + AFTERSALES_MART_SQL + ") GROUP BY 1, 2")

AFTERSALES_MART_KEY_CONFLICTS_SQL = (
    "SELECT periode, vin, count(*) AS rows, list_sort(list_distinct(list(customer_name))) AS customer_names FROM ("
    + AFTERSALES_MART_SQL + ") GROUP BY 1, 2 HAVING count(*) > 1")

SERVICE_REMINDERS_SQL = """
WITH owned AS (
  SELECT vin, max(invoice_date) AS last_invoice,
    arg_max(customer_id, struct_pack(
        a := invoice_date IS NOT NULL, b := coalesce(invoice_date, DATE '1900-01-01'),
        c := created_at IS NOT NULL, d := coalesce(created_at, TIMESTAMP '1900-01-01'),
        e := customer_id))
      FILTER (WHERE customer_id IS NOT NULL) AS customer_id
  FROM sales_raw
  WHERE vin IS NOT NULL AND (invoice_date <= DATE '2026-12-31' OR invoice_date IS NULL)
  GROUP BY vin
), serviced AS (
  SELECT vin, max(service_date) AS last_service FROM after_sales_raw
  WHERE vin IS NOT NULL AND service_date <= DATE '2026-12-31' GROUP BY vin
), due AS (
  SELECT o.*, s.last_service, greatest(s.last_service, o.last_invoice) AS last_contact
  FROM owned o LEFT JOIN serviced s ON s.vin = o.vin
)
SELECT d.vin, d.customer_id, c.name AS customer_name,
  CASE WHEN a.customer_id IS NOT NULL THEN
    concat_ws(', ', NULLIF(trim(a.address, ' '), ''), NULLIF(trim(a.city, ' '), ''),
              NULLIF(trim(a.province, ' '), '')) END AS address,
  d.last_invoice, d.last_service,
  CAST(date_diff('day', d.last_contact, DATE '2026-12-31') AS INTEGER) AS days_since
FROM due d
LEFT JOIN customers_raw c ON c.id = d.customer_id
LEFT JOIN customer_addresses a ON a.customer_id = d.customer_id
WHERE d.last_contact IS NOT NULL AND date_diff('day', d.last_contact, DATE '2026-12-31') > 180
"""

REPEAT_BUYERS_SQL = _VALID + """
, b AS (
  SELECT customer_id, count(*) AS purchases, count(DISTINCT vin) AS vehicles,
    CAST(sum(price_clean) AS BIGINT) AS spend,
    min(invoice_date) AS first_invoice, max(invoice_date) AS last_invoice,
    arg_min_null(model, struct_pack(a := invoice_date IS NULL, b := coalesce(invoice_date, DATE '1900-01-01'),
                               c := created_at IS NULL, d := coalesce(created_at, TIMESTAMP '1900-01-01'),
                               e := vin IS NULL, f := coalesce(vin, ''))) AS first_model,
    arg_max_null(model, struct_pack(a := invoice_date IS NOT NULL, b := coalesce(invoice_date, DATE '1900-01-01'),
                               c := created_at IS NOT NULL, d := coalesce(created_at, TIMESTAMP '1900-01-01'),
                               e := vin IS NOT NULL, f := coalesce(vin, ''))) AS last_model
  FROM valid WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING count(*) > 1
)
SELECT b.customer_id, c.name, b.purchases, b.vehicles, b.spend, b.first_invoice, b.last_invoice,
  b.first_model, b.last_model
FROM b LEFT JOIN customers_raw c ON c.id = b.customer_id
"""
