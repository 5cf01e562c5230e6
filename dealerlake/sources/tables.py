"""Readers for the operational tables held as Parquet in the lake."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealerlake import schemas

RAW_TABLES = ("customers_raw", "sales_raw", "after_sales_raw", "customer_addresses")


def table_path(tables_dir: str, name: str) -> str:
    """Path of a table in a folder of Parquet tables named <name>.parquet."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table, cast to its declared schema when it has one.

    Casting is a no-op projection when the stored types already match, so
    column pruning and filter pushdown still reach the Parquet scan.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    declared = schemas.DECLARED.get(name)
    if declared is None:
        return df
    return schemas.conform(df, declared)
