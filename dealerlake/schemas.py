"""Declared schemas and constraints of every table the jobs read or write."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DateType(), T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


CUSTOMERS_RAW = _struct(("id", L), ("name", S), ("dob", S), ("created_at", TS))
SALES_RAW = _struct(("vin", S), ("customer_id", L), ("model", S), ("invoice_date", D),
                    ("price", S), ("created_at", TS))
AFTER_SALES_RAW = _struct(("service_ticket", S), ("vin", S), ("customer_id", L), ("model", S),
                          ("service_date", D), ("service_type", S), ("created_at", TS))
CUSTOMER_ADDRESSES = _struct(("id", L), ("customer_id", L), ("address", S), ("city", S),
                             ("province", S), ("created_at", TS), ("ingested_at", TS))
ADDRESS_FEED_LINES = _struct(("source_file", S), ("line_no", I), ("line", S))

CUSTOMERS_CLEAN = T.StructType(CUSTOMERS_RAW.fields + _struct(
    ("dob_clean", D), ("dob_flag", S), ("customer_type", S), ("cleaned_at", TS)).fields)
SALES_CLEAN = T.StructType(SALES_RAW.fields + _struct(
    ("price_clean", L), ("is_duplicate", B), ("cleaned_at", TS)).fields)
AFTER_SALES_CLEAN = T.StructType(AFTER_SALES_RAW.fields + _struct(
    ("vin_in_sales", B), ("cleaned_at", TS)).fields)
CUSTOMER_ADDRESSES_CLEAN = T.StructType(CUSTOMER_ADDRESSES.fields + _struct(
    ("city_clean", S), ("province_clean", S), ("province_filled", B), ("cleaned_at", TS)).fields)

DM_SALES_SUMMARY = _struct(("periode", S), ("class", S), ("model", S), ("total", L),
                           ("updated_at", TS))
DM_AFTERSALES_SUMMARY = _struct(("periode", S), ("vin", S), ("customer_name", S),
                                ("address", S), ("count_service", I), ("priority", S),
                                ("updated_at", TS))

DECLARED: dict[str, T.StructType] = {
    "customers_raw": CUSTOMERS_RAW,
    "sales_raw": SALES_RAW,
    "after_sales_raw": AFTER_SALES_RAW,
    "customer_addresses": CUSTOMER_ADDRESSES,
    "address_feed_lines": ADDRESS_FEED_LINES,
    "customers_clean": CUSTOMERS_CLEAN,
    "sales_clean": SALES_CLEAN,
    "after_sales_clean": AFTER_SALES_CLEAN,
    "customer_addresses_clean": CUSTOMER_ADDRESSES_CLEAN,
    "dm_sales_summary": DM_SALES_SUMMARY,
    "dm_aftersales_summary": DM_AFTERSALES_SUMMARY,
}


@dataclass(frozen=True)
class Constraints:
    """Keys and limits a table must satisfy before it is published."""

    unique: tuple[tuple[str, ...], ...] = ()
    not_null: tuple[str, ...] = ()
    max_length: dict[str, int] = field(default_factory=dict)


CONSTRAINTS: dict[str, Constraints] = {
    "customer_addresses": Constraints(
        unique=(("id",), ("customer_id",)), not_null=("id", "customer_id"),
        max_length={"city": 100, "province": 100}),
    "dm_sales_summary": Constraints(
        unique=(("periode", "class", "model"),),
        not_null=("periode", "class", "model", "total", "updated_at"),
        max_length={"periode": 7, "class": 10, "model": 50}),
    "dm_aftersales_summary": Constraints(
        unique=(("periode", "vin"),),
        not_null=("periode", "vin", "count_service", "priority", "updated_at"),
        max_length={"periode": 4, "vin": 20, "customer_name": 100, "priority": 10}),
}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Project a frame onto a declared schema: declared order and types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
