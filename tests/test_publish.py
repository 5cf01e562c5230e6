"""Versioned publishing: refused refreshes keep the previous version."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from dealerlake import schemas
from dealerlake.plans import marts, refresh
from dealerlake.sinks.partitioned import PartitionedTable
from dealerlake.sinks.snapshots import Lake

RUN_TS = dt.datetime(2026, 12, 31)


def mart_rows(spark, rows):
    return spark.createDataFrame([(*r, RUN_TS) for r in rows], schemas.DM_SALES_SUMMARY)


def test_refused_refresh_keeps_previous_mart(spark, lake_dir):
    target = Lake(spark, lake_dir).table("dm_sales_summary")
    good = mart_rows(spark, [("2025-01", "LOW", "A", 1), ("2025-01", "LOW", "B", 2)])
    _, published = marts.refresh(target, good, "dm_sales_summary")
    assert published
    for bad in ([("2025-02", "LOW", "A", 5), ("2025-02", "LOW", "A", 6)],   # repeated key
                [(None, "LOW", "A", 5)]):                                    # null key part
        written, published = marts.refresh(target, mart_rows(spark, bad), "dm_sales_summary")
        assert not published and written.count() == len(bad)
        assert sorted(r.model for r in target.read().collect()) == ["A", "B"]


def test_replayed_tag_is_detected(spark, lake_dir):
    target = Lake(spark, lake_dir).table("dm_sales_summary")
    target.write(mart_rows(spark, [("2025-01", "LOW", "A", 1)]), tag="batch-0")
    assert target.has_tag("batch-0") and not target.has_tag("batch-1")


def test_partitioned_table_rewrites_only_touched_parts(spark, lake_dir):
    table = PartitionedTable(spark, f"{lake_dir}/mart", schemas.DM_SALES_SUMMARY, "periode")
    first = mart_rows(spark, [("2025-01", "LOW", "A", 1), ("2025-02", "LOW", "A", 2), (None, "LOW", "A", 3)])
    table.replace_parts(first, table.parts_of(first))
    change = mart_rows(spark, [("2025-02", "HIGH", "A", 9)])
    table.replace_parts(change, ["2025-02"])
    got = sorted((r.periode or "", r["class"], r.total) for r in table.read().collect())
    assert got == [("", "LOW", 3), ("2025-01", "LOW", 1), ("2025-02", "HIGH", 9)]
    assert [r.total for r in table.read(["2025-01"]).collect()] == [1]


def test_emptied_partitioned_table_stays_empty_and_keeps_its_tag(spark, lake_dir):
    table = PartitionedTable(spark, f"{lake_dir}/mart", schemas.DM_SALES_SUMMARY, "periode")
    rows = mart_rows(spark, [("2025-01", "LOW", "A", 1)])
    table.replace_parts(rows, ["2025-01"])
    table.replace_parts(rows.limit(0), ["2025-01"], tag="emptied")
    assert table.read().count() == 0 and table.has_tag("emptied")
    table.replace_parts(rows, ["2025-01"])
    assert [r.total for r in table.read().collect()] == [1]


def test_copy_with_missing_rows_leaves_the_last_good_copy(spark, sf0001, tmp_path, monkeypatch):
    from dealerlake.plans import transfer
    lake = str(tmp_path / "lake")
    transfer.extract_raw_tables(spark, sf0001, lake_dir=lake)
    good = transfer.latest_copy(spark, lake)

    class Miscounted(transfer.Observation):
        @property
        def get(self):
            return {"rows": super().get["rows"] + 1}

    monkeypatch.setattr(transfer, "Observation", Miscounted)
    with pytest.raises(RuntimeError):
        transfer.extract_raw_tables(spark, sf0001, lake_dir=lake)
    assert transfer.latest_copy(spark, lake) == good


def test_daily_refresh_reports_every_table(spark, sf0001, lake_dir):
    out = {r.table_name: (r.rows, r.published)
           for r in refresh.daily_refresh(spark, sf0001, lake_dir=lake_dir).collect()}
    assert set(out) == {"customer_addresses", "customers_clean", "sales_clean", "after_sales_clean",
                        "dm_sales_summary", "dm_aftersales_summary"}
    for name in ("customers_raw", "sales_raw", "after_sales_raw"):
        raw = spark.read.parquet(f"{sf0001}/{name}.parquet").count()
        assert out[name.replace("_raw", "_clean")] == (raw, True)
    mart = marts.sales_mart_from_raw(spark, sf0001)
    blocked = mart.where(F.col("periode").isNull() | F.col("model").isNull()).count() > 0
    assert out["dm_sales_summary"] == (mart.count(), not blocked)


def test_daily_refresh_without_a_feed_stops_before_writing(spark, sf0001, lake_dir):
    with pytest.raises(FileNotFoundError):
        refresh.daily_refresh(spark, sf0001, day="2001-01-01", lake_dir=lake_dir)
    assert not os.path.exists(lake_dir)


def test_refused_replay_is_returned_logged_and_not_published(spark, tmp_path):
    from dealerlake.plans import feeds
    tables = str(tmp_path / "tables")
    # Made-up address table that already breaks its key: customer 1 twice.
    spark.createDataFrame([(1, 1, "A", "C", "P", None, None), (2, 1, "B", "C", "P", None, None)],
                          schemas.CUSTOMER_ADDRESSES).write.parquet(f"{tables}/customer_addresses.parquet")
    spark.createDataFrame([("in/b/customer_addresses_20260301.csv", 1, "customer_id;address;city;province"),
                           ("in/b/customer_addresses_20260301.csv", 2, "3;New;C;P")],
                          schemas.ADDRESS_FEED_LINES).write.parquet(f"{tables}/address_feed_lines.parquet")
    lake = str(tmp_path / "lake")
    rows = feeds.replay_address_feeds(spark, tables, run_ts=RUN_TS, lake_dir=lake)
    assert sorted(r.customer_id for r in rows.collect()) == [1, 1, 3]
    assert Lake(spark, lake).table("customer_addresses").read() is None
    log = [(r.status, r.reason) for r in spark.read.parquet(f"{lake}/feed_log").collect()]
    assert log == [("FAILED", "TABLE_CHECK")]


def test_extract_raw_tables_copies_rows_and_types(spark, sf0001, tmp_path):
    from collections import Counter

    from dealerlake.plans import transfer
    lake = str(tmp_path / "lake")
    report = {r.table_name: (r.rows_read, r.rows_written)
              for r in transfer.extract_raw_tables(spark, sf0001, lake_dir=lake).collect()}
    for name in transfer.OPERATIONAL_TABLES:
        source = spark.read.parquet(f"{sf0001}/{name}.parquet")
        copy = spark.read.parquet(f"{transfer.latest_copy(spark, lake)}/{name}.parquet")
        assert copy.dtypes == [(f.name, f.dataType.simpleString()) for f in schemas.DECLARED[name]]
        assert Counter(map(tuple, copy.collect())) == Counter(map(tuple, source.collect()))
        assert report[name] == (source.count(), source.count())


def test_rows_that_are_dealt_out_evenly_are_written_as_they_are(spark, tmp_path):
    rows = spark.range(0, 400, numPartitions=4).select(F.lit("2024").alias("year"), "id")
    table = PartitionedTable(spark, str(tmp_path), rows.schema, "year")
    table.replace_parts(rows, ["2024"], balance=False)
    assert len(table.read().inputFiles()) == 4 and table.read().count() == 400
