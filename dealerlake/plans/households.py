"""Households and fleets: customers linked through shared vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.operators.components import connected_components, star_edges
from dealerlake.sources.tables import read_table


def customer_vehicle_links(sales: DataFrame, visits: DataFrame) -> DataFrame:
    """Distinct (customer_id, vin) pairs held by a sale or a visit."""
    def pairs(df: DataFrame) -> DataFrame:
        return (df.where(F.col("customer_id").isNotNull() & F.col("vin").isNotNull())
                .select("customer_id", "vin"))
    return pairs(sales).unionByName(pairs(visits)).distinct()


def vehicle_customer_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each linked customer's component (its smallest customer id) and the
    component's size. Customers sharing a vehicle, as buyers or visitors,
    are connected; components are the transitive closure."""
    links = customer_vehicle_links(read_table(spark, tables_dir, "sales_raw"),
                                   read_table(spark, tables_dir, "after_sales_raw"))
    nodes = links.select(F.col("customer_id").alias("node")).distinct()
    labels = connected_components(nodes, star_edges(links, "customer_id", "vin"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    # Null-safe equality lets adaptive execution split the customers of a large component.
    sizes = sizes.withColumnRenamed("component", "_component")
    return (labels.join(sizes, F.col("component").eqNullSafe(F.col("_component")))
            .select(F.col("node").alias("customer_id"), F.col("component").cast("long"),
                    F.col("size").cast("long")))
