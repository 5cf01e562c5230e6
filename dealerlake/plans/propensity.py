"""How likely vehicles are to come to the workshop soon."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions import trim_upper
from dealerlake.sources.tables import read_table

HORIZON = 180         # days ahead
MAX_VISITS = 6        # visit days in the last year from which more don't count
MAX_QUARTERS = 8      # quarters since the last contact from which more don't count


def vehicle_habits(sales: DataFrame, visits: DataFrame, day: _dt.date) -> DataFrame:
    """(vin, visits, quarters, came) of every vehicle sold before `day`.

    `visits` counts its visit days in the year before `day`, `quarters` the
    time since its last visit or sale, and `came` tells whether it had a
    visit on `day` or later.
    """
    now = F.lit(day)
    before = F.col("service_date") < now
    seen = (visits.select("vin", "service_date").distinct().groupBy("vin").agg(
        F.count_if(before & (F.col("service_date") >= F.date_sub(now, 365))).alias("visits"),
        F.max(F.when(before, F.col("service_date"))).alias("last"),
        F.max(~before).alias("came")).withColumnRenamed("vin", "_vin"))
    sold = sales.where(F.col("invoice_date") < now).groupBy("vin").agg(F.max("invoice_date").alias("sold"))
    idle = F.date_diff(now, F.greatest("sold", "last"))
    return sold.join(seen, F.col("vin") == F.col("_vin"), "left").select(
        "vin", F.least(F.coalesce("visits", F.lit(0)), F.lit(MAX_VISITS)).cast("int").alias("visits"),
        F.least(F.floor(idle / 91), F.lit(MAX_QUARTERS)).cast("int").alias("quarters"),
        F.coalesce("came", F.lit(False)).alias("came"))


def visit_propensity(spark: SparkSession, tables_dir: str, cutoff: _dt.date = _dt.date(2026, 7, 1)) -> DataFrame:
    """Score from 0 to 1 of every vehicle sold before `cutoff`: the share of
    vehicles with the same habits half a year earlier that came since.

    Only what happened before `cutoff` counts. Habits not seen then score 0.5.
    """
    sales, visits = (read_table(spark, tables_dir, name).withColumn("vin", trim_upper("vin"))
                     .where((F.col("vin") != "") & (F.col(date) < F.lit(cutoff))).select("vin", date)
                     for name, date in (("sales_raw", "invoice_date"), ("after_sales_raw", "service_date")))
    earlier = vehicle_habits(sales, visits, cutoff - _dt.timedelta(days=HORIZON))
    rates = earlier.groupBy(F.col("visits").alias("_visits"), F.col("quarters").alias("_quarters")).agg(
        ((F.count_if("came") + 1) / (F.count(F.lit(1)) + 2)).alias("rate"))
    now = vehicle_habits(sales, visits, cutoff)
    return now.join(rates, (F.col("visits") == F.col("_visits")) & (F.col("quarters") == F.col("_quarters")),
                    "left").select("vin", F.coalesce("rate", F.lit(0.5)).alias("score"))
