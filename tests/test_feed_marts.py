"""Marts and later loads see the addresses that earlier loads left in the lake."""

from __future__ import annotations

import datetime as dt

import pytest

from dealerlake import schemas
from dealerlake.plans import feeds, marts, refresh
from dealerlake.sinks.snapshots import Lake

# Made-up tables: one customer with one serviced vehicle, and two feed files.
HEADER = "customer_id;address;city;province;created_at"


@pytest.fixture()
def tables(spark, tmp_path) -> str:
    folder, day = str(tmp_path / "tables"), dt.date(2026, 2, 3)

    def write(name, rows, schema):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")

    write("customers_raw", [(7, "Made Up", None, None)], schemas.CUSTOMERS_RAW)
    write("sales_raw", [("V1", 7, "M", day, "1", None)], schemas.SALES_RAW)
    write("after_sales_raw", [("T1", "V1", 7, "M", day, "PM", None)], schemas.AFTER_SALES_RAW)
    write("customer_addresses", [(1, 7, "Old", "C", "P", None, None)], schemas.CUSTOMER_ADDRESSES)
    write("address_feed_lines", feed_lines("7;New;C;P;2026-03-01 10:00:00", "7;Newer;C;P;2026"),
          schemas.ADDRESS_FEED_LINES)
    return folder


def feed_lines(*rows: str) -> list[tuple]:
    return [(f"incoming/b/customer_addresses_2026030{n}.csv", line_no, text)
            for n, row in enumerate(rows, 1) for line_no, text in enumerate((HEADER, row), 1)]


def test_mart_shows_the_addresses_loaded_into_its_lake(spark, tables, lake_dir):
    assert marts.dm_aftersales_summary(spark, tables).first().address == "Old, C, P"
    assert refresh.aftersales_mart_after_feeds(spark, tables, lake_dir=lake_dir).first().address == "New, C, P"
    assert marts.dm_aftersales_summary(spark, tables, lake_dir=lake_dir).first().address == "New, C, P"


def test_only_files_not_loaded_before_are_tried_again(spark, tables, lake_dir):
    first = feeds.replay_address_feeds(spark, tables, lake_dir=lake_dir).first()
    assert (first.id, first.address) == (1, "New"), "a year alone is no time: the second file fails"
    corrected = spark.createDataFrame(feed_lines("7;Ignored;C;P;", "7;Newer;C;P;"), schemas.ADDRESS_FEED_LINES)
    lake = Lake(spark, lake_dir)
    assert feeds.load_waiting_feeds(lake, corrected).first().address == "Newer"
    assert feeds.waiting_lines(lake, corrected).count() == 0


def test_sales_mart_ignoring_case_accents_and_trailing_spaces(spark, tmp_path):
    # Made-up sales: four spellings of one model, and another model.
    day = dt.date(2026, 2, 3)
    rows = [(f"V{n}", n, model, day, "100.000.000", None)
            for n, model in enumerate(["Rio", "RIO", "río", "Rio  ", "Rio 2"])]
    spark.createDataFrame(rows, schemas.SALES_RAW).write.parquet(f"{tmp_path}/sales_raw.parquet")
    got = [(r.periode, r["class"], r.total) for r in marts.dm_sales_summary_ci(spark, str(tmp_path)).collect()]
    assert sorted(got) == [("2026-02", "LOW", 100_000_000), ("2026-02", "LOW", 400_000_000)]
