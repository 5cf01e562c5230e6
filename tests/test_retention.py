"""Expiry of old versions, tables published together, and erasure. All people are made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dealerlake import schemas
from dealerlake.plans import cleaning, erasure
from dealerlake.sinks.snapshots import Lake
from tests.conftest import tables_dir
from tests.test_feeds import brute_files

DAY = dt.datetime


def folders(root: str) -> set[str]:
    return {p.name for p in Path(root, "data").iterdir()}


def test_expiry_keeps_the_newest_versions_and_those_in_use(spark, lake_dir):
    table = Lake(spark, lake_dir).table("t")
    for n in range(6):
        table.write(spark.range(n).withColumn("n", F.lit(n)))
    paths = table.versions()
    assert table.expire(keep=2, in_use=[1]) == []
    assert list(table.versions()) == [1, 5, 6] and table.read_version(1).count() == 0 and table.read().count() == 5
    assert folders(table.root) == {paths[v].rpartition("/")[2] for v in (1, 5, 6)}
    assert table.expire(keep=2, in_use=[1]) == [] and list(table.versions()) == [1, 5, 6]
    with pytest.raises(KeyError):
        table.read_version(2)
    with pytest.raises(ValueError, match="at least 1"):
        table.expire(keep=0)
    # Another run may not delete these folders; it gets them back, and nobody reads them any more.
    other = Lake(spark, lake_dir).table("t")
    assert other.expire(keep=1) == [paths[1], paths[5]]
    assert list(other.versions()) == [6] and len(folders(table.root)) == 3
    assert other.publish(other.stage(spark.range(9).withColumn("n", F.lit(0)))) == 7


def raw_tables(spark, folder, **rows) -> str:
    for name in ("customers_raw", "sales_raw", "after_sales_raw", "customer_addresses", "address_feed_lines"):
        spark.createDataFrame(rows.get(name, []), schemas.DECLARED[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_clean_tables_are_replaced_together_or_not_at_all(spark, tmp_path, lake_dir, monkeypatch):
    tables = raw_tables(spark, tmp_path / "raw", customers_raw=[(1, "Ani", None, None)])
    names = ("customers_clean", "sales_clean", "after_sales_clean")
    lake = Lake(spark, lake_dir)
    assert cleaning.clean_all(spark, tables, lake_dir=lake_dir).count() == 3
    before = {n: lake.table(n).current() for n in names}
    monkeypatch.setattr(cleaning, "clean_after_sales_frame", lambda *_: spark.range(1).select(
        *[F.raise_error(F.lit("broken")).alias(c) for c in schemas.AFTER_SALES_CLEAN.fieldNames()]))
    with pytest.raises(Exception, match="broken"):
        cleaning.clean_all(spark, tables, lake_dir=lake_dir)
    assert {n: lake.table(n).current() for n in names} == before
    monkeypatch.undo()
    cleaning.clean_all(spark, tables, lake_dir=lake_dir)
    assert [lake.table(n).current()[0] for n in names] == [2, 2, 2]


def test_erased_people_are_in_no_file_left(spark, tmp_path, lake_dir):
    old, new = DAY(2020, 1, 1), DAY(2026, 1, 1)
    head = "customer_id;address;city;province"
    lines = [head, " 007 ;Jl. Rahasia;Bogor;X", "7;Jl. Rahasia;Bogor;X", "8;Jl. Tetap;Bogor;X", "9;Jl. Lama;Y;Z", ";;;"]
    bad = [head + ";phone", "7;Jl. Rahasia;Bogor;X;1"]
    tables = raw_tables(
        spark, tmp_path / "raw",
        customers_raw=[(7, "Rahasia", "1990-01-01", old), (8, "Tetap", None, old), (9, "Lama", None, DAY(2023, 12, 31)),
                       (10, "Undated", None, None), (11, "Rahasia", "1980-01-01", DAY(2023, 12, 30))],
        sales_raw=[("V", 8, "M", new.date(), "1", None), ("V", 7, "M", dt.date(2021, 1, 1), "1", None),
                   ("V", 99, "M", dt.date(2001, 1, 1), "1", None), ("V", None, "M", dt.date(2001, 1, 1), "1", None)],
        customer_addresses=[(1, 7, "Jl. Rahasia", None, None, None, None), (2, 8, "Jl. Tetap", None, None, None, None)],
        address_feed_lines=[(f"customer_addresses_2026010{f}.csv", i + 1, text) for f, texts in ((1, lines), (2, bad))
                            for i, text in enumerate(texts)])
    lake = Lake(spark, lake_dir)
    for name in erasure.ERASED_FROM:  # copies published by an earlier run
        lake.table(name).write(spark.read.parquet(f"{tables}/{name}.parquet"))
    log = erasure.erase_inactive_customers(spark, tables, lake_dir=lake_dir)
    assert sorted(tuple(r) for r in log.collect()) == [
        (7, dt.date(2021, 1, 1), True, 3), (11, dt.date(2023, 12, 30), False, 0)]
    left = {r.folder for r in spark.read.parquet(f"{lake_dir}/reports/folders_to_delete").collect()}
    assert len(left) == 3
    for name in erasure.ERASED_FROM:
        assert len(lake.table(name).versions()) == 1
        for folder in Path(lake_dir, name, "data").iterdir():
            if not any(path.endswith(folder.name) for path in left):
                assert not any("Rahasia" in str(r) for r in spark.read.parquet(str(folder)).collect())
    kept = {r.id: (r.name, r.created_at) for r in lake.table("customers_raw").read().collect()}
    assert kept == {7: (None, old), 8: ("Tetap", old), 9: ("Lama", DAY(2023, 12, 31)), 10: ("Undated", None), 11: (None, DAY(2023, 12, 30))}
    texts = sorted(r.line for r in lake.table("address_feed_lines").read().collect())
    assert texts == sorted([head, *lines[3:], bad[0]])
    assert [r.customer_id for r in lake.table("customer_addresses").read().collect()] == [8]


def test_erasure_log_matches_a_plain_count(spark):
    folder = tables_dir("odd")
    read = {n: spark.read.parquet(f"{folder}/{n}.parquet").collect() for n in (
        "customers_raw", "sales_raw", "after_sales_raw", "customer_addresses", "address_feed_lines")}
    last = {r.id: [r.created_at.date()] if r.created_at else [] for r in read["customers_raw"]}
    for name, day in (("sales_raw", "invoice_date"), ("after_sales_raw", "service_date")):
        for r in read[name]:
            if r.customer_id in last and r[day]:
                last[r.customer_id].append(r[day])
    lines = [r["key"] for f in brute_files(read["address_feed_lines"]).values() for r in f["rows"]]
    addressed = {r.customer_id for r in read["customer_addresses"]}
    expected = sorted((c, max(days), c in addressed, lines.count(c)) for c, days in last.items()
                      if days and max(days) < dt.date(2025, 12, 31))
    assert expected
    assert sorted(tuple(r) for r in erasure.erase_inactive_customers(spark, folder, years=1).collect()) == expected
