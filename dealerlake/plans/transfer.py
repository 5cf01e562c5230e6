"""Copy the operational tables into the lake with their declared schemas."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dealerlake import schemas
from dealerlake.session import workspace
from dealerlake.sources.jdbc import SPLIT_COLUMNS, read_table_parallel
from dealerlake.sources.tables import read_table

OPERATIONAL_TABLES = tuple(SPLIT_COLUMNS)


def copy_tables(spark: SparkSession, read: Callable[[str], DataFrame], lake_dir: str,
                names=OPERATIONAL_TABLES) -> DataFrame:
    """Write each table read by `read`, with its declared schema, to a new
    folder; one row per table with the rows read (counted while writing)
    and the rows the written table holds. Raises when the two differ; only
    a copy without differences becomes the one that latest_copy names."""
    folder = f"{lake_dir.rstrip('/')}/copies/{uuid.uuid4().hex}"
    report, broken = [], []
    for name in names:
        seen = Observation(f"read-{name}")
        rows = schemas.conform(read(name), schemas.DECLARED[name])
        path = f"{folder}/{name}.parquet"
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
        read_count = int(seen.get["rows"])
        written = spark.read.parquet(path).count()
        report.append((name, read_count, written))
        if read_count != written:
            broken.append(name)
    if broken:
        raise RuntimeError(f"row counts differ after copying: {', '.join(broken)}")
    (spark.createDataFrame([(folder,)], "folder string").withColumn("copied_at", F.current_timestamp())
     .coalesce(1).write.mode("append").parquet(f"{lake_dir.rstrip('/')}/copies_done"))
    return spark.createDataFrame(report, "table_name string, rows_read bigint, rows_written bigint")


def latest_copy(spark: SparkSession, lake_dir: str) -> str:
    """The folder of the last complete copy, to give to jobs as their tables."""
    done = spark.read.parquet(f"{lake_dir.rstrip('/')}/copies_done")
    return done.agg(F.max_by("folder", "copied_at")).first()[0]


def extract_raw_tables(spark: SparkSession, tables_dir: str | None = None,
                       lake_dir: str | None = None, jdbc_url: str | None = None,
                       jdbc_properties: dict[str, str] | None = None,
                       partitions: int = 64) -> DataFrame:
    """Copy customers_raw, sales_raw, after_sales_raw and customer_addresses
    into the lake, rows unchanged as a multiset, types as declared.

    The source is the operational database over JDBC (jdbc_url; each table
    read in parallel ranges of its key, or by month of created_at for the
    keyless ones), or a folder of the same tables exported as Parquet
    (tables_dir; read in parallel file splits).
    """
    target = workspace(spark, lake_dir, "extract_raw_tables")
    if jdbc_url:
        props = jdbc_properties or {}

        def read(name: str) -> DataFrame:
            return read_table_parallel(spark, jdbc_url, name, props, SPLIT_COLUMNS[name], partitions)
    elif tables_dir:
        def read(name: str) -> DataFrame:
            return read_table(spark, tables_dir, name)
    else:
        raise ValueError("give a JDBC URL or a folder of exported tables")
    return copy_tables(spark, read, target)
