"""Vehicle numbers that were probably mistyped at the workshop."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.functions import trim_upper
from dealerlake.sources.tables import read_table

# Reference SQL (DuckDB), used to test the Spark plan; it compares all pairs.
VIN_CORRECTIONS_SQL = r"""
WITH sold AS (
  SELECT DISTINCT upper(regexp_replace(vin, '^\s+|\s+$', '', 'g')) AS s FROM sales_raw WHERE vin IS NOT NULL
), unknown AS (
  SELECT vin, upper(regexp_replace(vin, '^\s+|\s+$', '', 'g')) AS u, count(*) AS visits FROM after_sales_raw
  WHERE vin IS NOT NULL AND vin NOT IN (SELECT vin FROM sales_raw WHERE vin IS NOT NULL) GROUP BY 1, 2
), pairs AS (
  SELECT vin, s, visits, damerau_levenshtein(u, s) AS errors FROM unknown, sold
  WHERE u <> '' AND s <> '' AND abs(length(u) - length(s)) <= 1 AND damerau_levenshtein(u, s) <= 1
)
SELECT vin, s AS sold_vin, CAST(errors AS INTEGER) AS errors, visits, EXISTS (
    SELECT 1 FROM after_sales_raw a JOIN sales_raw b ON a.customer_id = b.customer_id
    WHERE a.vin = pairs.vin AND upper(regexp_replace(b.vin, '^\s+|\s+$', '', 'g')) = pairs.s) AS same_customer
FROM pairs QUALIFY errors = min(errors) OVER (PARTITION BY vin)
"""


def _without_one(text: Column) -> Column:
    """Hashes of a text and of the texts left when any one character is taken out."""
    return F.array_distinct(F.transform(F.sequence(F.lit(0), F.length(text)), lambda i: F.xxhash64(
        F.when(i == 0, text).otherwise(F.concat(text.substr(F.lit(1), i - 1), text.substr(i + 1, F.length(text)))))))


def _swapped(one: Column, two: Column) -> Column:
    """Whether two neighbouring characters of `one` swapped give `two`."""
    return F.exists(F.sequence(F.lit(1), F.length(one)), lambda i: F.concat(
        one.substr(F.lit(1), i - 1), one.substr(i + 1, F.lit(1)), one.substr(i, F.lit(1)),
        one.substr(i + 2, F.length(one))) == two)


def one_error_apart(left: DataFrame, right: DataFrame) -> DataFrame:
    """(left, right, errors) of all texts that are equal or one typing error apart.

    An error is a character replaced, missing or added, or two neighbours
    swapped. Such texts have a form in common once at most one character is
    taken out of each, so they meet in an equality join. Both inputs have one
    column of different texts.

    Each text has about as many forms as characters, which size estimates leave
    out: the forms are merged, never sent whole to every executor.
    """
    keyed = [df.toDF(name).select(name, F.explode(_without_one(F.col(name))).alias("key"))
             for df, name in ((left, "left"), (right, "right"))]
    a, b = F.col("left"), F.col("right")
    near = keyed[0].join(keyed[1].hint("merge"), "key").where((F.levenshtein(a, b) <= 1) | _swapped(a, b))
    return near.select("left", "right", (a != b).cast("int").alias("errors")).distinct()


def vin_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each serviced VIN never sold here, the sold VINs it was probably meant for.

    Those with the fewest typing errors are listed, with the visits under the
    unknown VIN and whether one of its visitors also bought the sold vehicle.
    """
    sales = read_table(spark, tables_dir, "sales_raw").select("vin", "customer_id").where("vin IS NOT NULL")
    visits = read_table(spark, tables_dir, "after_sales_raw").select("vin", "customer_id")
    unknown = (visits.where("vin IS NOT NULL").groupBy("vin").agg(F.count(F.lit(1)).alias("visits"))
               .join(sales.select("vin").distinct().hint("merge"), "vin", "left_anti")
               .withColumn("code", trim_upper("vin")).where("code <> ''"))
    sold = sales.select(trim_upper("vin").alias("sold_vin"), "customer_id").where("sold_vin <> ''").distinct()
    near = one_error_apart(unknown.select("code").distinct(), sold.select("sold_vin").distinct())
    best = near.withColumn("fewest", F.min("errors").over(Window.partitionBy("left"))).where("errors = fewest")
    pairs = unknown.join(best, F.col("code") == F.col("left")).select(
        "vin", F.col("right").alias("sold_vin"), "errors", "visits")
    shared = (pairs.select("vin", "sold_vin").join(visits.distinct(), "vin")
              .join(sold.hint("merge"), ["sold_vin", "customer_id"], "left_semi")
              .select("vin", "sold_vin").distinct().withColumn("same_customer", F.lit(True)))
    return pairs.join(shared, ["vin", "sold_vin"], "left").select(
        "vin", "sold_vin", "errors", "visits", F.coalesce("same_customer", F.lit(False)).alias("same_customer"))
