"""Incremental refresh of the clean sales table and the monthly sales mart.

Both tables are partitioned by invoice month. Look-alike groups share an
invoice date, so a group never spans two months: a batch of new sales rows
can only change the duplicate flags of groups in the months it touches,
and only those months' mart rows. Each refresh reads and rewrites those
months alone and publishes them as one new version.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlake import schemas
from dealerlake.functions import audit_timestamp, month_period
from dealerlake.operators.duplicates import flag_later_duplicates, null_safe_on
from dealerlake.plans.cleaning import (DUPLICATE_GROUP, DUPLICATE_ORDER, clean_sales_frame,
                                       with_price_clean)
from dealerlake.plans.marts import sales_mart_frame
from dealerlake.sinks.partitioned import PartitionedTable

RAW_SALES_COLUMNS = schemas.SALES_RAW.fieldNames()


def sales_clean_store(spark: SparkSession, root: str) -> PartitionedTable:
    """The clean sales table, partitioned by invoice month."""
    return PartitionedTable(spark, f"{root}/sales_clean",
                            _with_month(schemas.SALES_CLEAN), "periode")


def sales_mart_store(spark: SparkSession, root: str) -> PartitionedTable:
    """The monthly sales mart, partitioned by its month."""
    return PartitionedTable(spark, f"{root}/dm_sales_summary", schemas.DM_SALES_SUMMARY, "periode")


def _with_month(schema: T.StructType) -> T.StructType:
    """A schema plus the invoice month the table is partitioned by."""
    return T.StructType(schema.fields + [T.StructField("periode", T.StringType(), True)])


def _month(df: DataFrame) -> DataFrame:
    return df.withColumn("periode", month_period("invoice_date"))


def initialize_sales(store: PartitionedTable, sales: DataFrame, run_ts: _dt.datetime,
                     tag: str | None = None) -> None:
    """Publish a full clean of `sales` as the store's first version."""
    clean = _month(clean_sales_frame(sales, run_ts))
    store.replace_parts(clean, store.parts_of(clean), tag)


def initialize_mart(mart: PartitionedTable, store: PartitionedTable, run_ts: _dt.datetime,
                    tag: str | None = None) -> None:
    """Publish the mart computed from the whole clean store."""
    rows = _mart_rows(store.read(), run_ts)
    mart.replace_parts(rows, mart.parts_of(rows), tag)


def merge_sales_batch(store: PartitionedTable, batch: DataFrame, run_ts: _dt.datetime,
                      tag: str | None = None) -> list[str]:
    """Clean a batch of new raw sales rows into the store.

    Only groups touched by the batch are re-flagged (their rows get the new
    cleaned_at); other rows of the touched months are carried over as they
    were; other months are not read or written. Returns the touched months.
    A batch whose tag was already published is skipped.
    """
    priced = _month(with_price_clean(batch.select(*RAW_SALES_COLUMNS)))
    months = store.parts_of(priced)
    if not months or (tag is not None and store.has_tag(tag)):
        return months
    old = store.read(months)
    groups = priced.select(*DUPLICATE_GROUP).distinct()
    cond = null_safe_on(old, groups, DUPLICATE_GROUP)
    touched = old.join(groups, cond, "left_semi")
    kept = old.join(groups, cond, "left_anti")
    regrouped = touched.select(*RAW_SALES_COLUMNS, "price_clean").unionByName(
        priced.select(*RAW_SALES_COLUMNS, "price_clean"))
    reflagged = _month(flag_later_duplicates(regrouped, DUPLICATE_GROUP, DUPLICATE_ORDER)
                       .withColumn("cleaned_at", audit_timestamp(run_ts)))
    merged = kept.unionByName(reflagged.select(*kept.columns))
    store.replace_parts(merged, months, tag)
    return months


def _mart_rows(clean: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    valid = clean.where(~F.col("is_duplicate") & F.col("price_clean").isNotNull())
    return sales_mart_frame(valid, run_ts)


def refresh_mart_months(mart: PartitionedTable, store: PartitionedTable, months: list[str],
                        run_ts: _dt.datetime, tag: str | None = None) -> None:
    """Recompute the mart rows of the given months from the clean store;
    other months keep their rows and updated_at."""
    if not months or (tag is not None and mart.has_tag(tag)):
        return
    mart.replace_parts(_mart_rows(store.read(months), run_ts), months, tag)


def public_sales_clean(store: PartitionedTable) -> DataFrame:
    """The clean sales table with its declared columns."""
    return schemas.conform(store.read(), schemas.SALES_CLEAN)
