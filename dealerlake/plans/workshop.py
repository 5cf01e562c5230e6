"""How much work the workshop can expect."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.functions import trim_upper
from dealerlake.sources.tables import read_table

WEEKS = 13        # weeks ahead, and weeks behind that set each service type's level
TREND_WEEKS = 26  # weeks behind that set the growth


def workshop_forecast(spark: SparkSession, tables_dir: str, cutoff: _dt.date = _dt.date(2026, 7, 1)) -> DataFrame:
    """Expected visits per service type in each of the 13 weeks from `cutoff` on.

    A type's mean week of the last quarter grows on at the rate of the whole
    workshop, the slope of its logarithm over the last half year. Single types
    are too small to tell a rate of their own. Only earlier visits count.
    """
    start = F.lit(cutoff)
    ago = F.ceil(F.date_diff(start, "service_date") / 7)  # 1 is the last week before the cutoff
    weekly = (read_table(spark, tables_dir, "after_sales_raw").withColumn("service_type", trim_upper("service_type"))
              .where((F.col("service_type") != "") & (F.col("service_date") < start))
              .groupBy("service_type", ago.alias("ago")).agg(F.count(F.lit(1)).alias("visits")))
    growth = (weekly.where(F.col("ago") <= TREND_WEEKS).groupBy("ago").agg(F.sum("visits").alias("visits"))
              .agg(F.coalesce(F.regr_slope(F.log("visits"), -F.col("ago")), F.lit(0.0))).first()[0])
    level = weekly.groupBy("service_type").agg(
        (F.sum(F.when(F.col("ago") <= WEEKS, F.col("visits")).otherwise(0)) / WEEKS).alias("level"))
    # The mean week of the last quarter lies (WEEKS + 1) / 2 weeks before the cutoff.
    ahead = F.col("week") - 1 + (WEEKS + 1) / 2
    return level.withColumn("week", F.explode(F.sequence(F.lit(1), F.lit(WEEKS)))).select(
        "service_type", "week", F.date_add(start, (F.col("week") - 1) * 7).alias("week_start"),
        (F.col("level") * F.exp(growth * ahead)).alias("visits"))
