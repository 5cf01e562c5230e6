"""The live after-sales mart with rows in an unlucky order. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from dealerlake import schemas
from dealerlake.plans.marts import aftersales_mart_frame, known_visit_counts
from dealerlake.streaming import address_feeds
from dealerlake.streaming.live_mart import LiveMart
from tests.compare import rows_of_spark
from tests.test_streaming import land

COLUMNS = ["periode", "vin", "customer_name", "address", "count_service", "priority"]
HEAD = "customer_id;address;city;province\n"


def visit(vin, customer, year, ticket="T"):
    return (ticket, vin, customer, "M", year and dt.date(year, 5, 1), "PM", None)


class Feeds:
    """Three landing folders of tables, and one of address feeds."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, str(root)
        self.base = spark.createDataFrame([(1, 1, "Jl. Satu", "Kota", None, None, None)], schemas.CUSTOMER_ADDRESSES)
        self.live = LiveMart(spark, f"{self.root}/lake", buckets=4)
        self.all = {name: [] for name in ("sales_raw", "after_sales_raw", "customers_raw")}
        for name in self.all:
            self.add(**{name: []})

    def add(self, **rows):
        for name, new in rows.items():
            self.all[name] += new
            self.spark.createDataFrame(new, schemas.DECLARED[name]).coalesce(1).write.mode("append").parquet(f"{self.root}/{name}")

    def run(self):
        streams = [self.spark.readStream.schema(schemas.DECLARED[n]).parquet(f"{self.root}/{n}") for n in self.all]
        self.live.start(*streams, checkpoint_dir=f"{self.root}/rows").awaitTermination()

    def run_addresses(self):
        self.live.start_addresses(f"{self.root}/landing", f"{self.root}/feeds", self.base, buckets=4).awaitTermination()

    def check(self):
        sales, visits, customers = (self.spark.createDataFrame(r, schemas.DECLARED[n]) for n, r in self.all.items())
        addresses = address_feeds.current_table(self.spark, f"{self.root}/lake")
        full = aftersales_mart_frame(known_visit_counts(visits, sales), customers, addresses, dt.datetime(2026, 1, 1))
        assert rows_of_spark(self.live.mart.read(), COLUMNS) == rows_of_spark(full, COLUMNS)
        return {r.periode: r.updated_at for r in self.live.mart.read().collect()}


def test_late_sales_customers_and_addresses_reach_the_mart(spark, tmp_path):
    f = Feeds(spark, tmp_path)
    land(f"{f.root}/landing", "b1", "20260101", HEAD + "1;Jl. Baru;Kota;P\n", 1)
    f.run_addresses()
    f.add(after_sales_raw=[visit("A", 1, 2024), visit("A", 1, 2024), visit("B", 2, 2025), visit("B", None, 2025),
                           visit(None, 1, 2023, None), visit("C", 1, None)])
    f.run()
    assert f.check() == {}
    f.add(sales_raw=[("A", 1, "M", None, "1", None)], customers_raw=[(1, "Ani", None, None)])
    f.run()
    first = f.check()
    assert list(first) == ["2024"]
    f.add(sales_raw=[("B", 1, "M", None, "1", None), (None, 1, "M", None, "1", None), ("C", 1, "M", None, "1", None)])
    f.run()
    assert set(f.check()) == {"2024", "2023", None}
    f.add(customers_raw=[(2, "Budi", None, None)], after_sales_raw=[visit("A", 2, 2025)])
    f.run()
    second = f.check()
    assert set(second) == {"2024", "2023", "2025", None} and second["2024"] == first["2024"]
    land(f"{f.root}/landing", "b1", "20260102", HEAD + "2;Jl. Dua;Kota;P\n", 2)
    f.run_addresses()
    third = f.check()
    assert third["2025"] > second["2025"] and third["2024"] == first["2024"]
    f.run()
    f.run_addresses()
    assert f.check() == third
    log = f.live.log().agg(*[F.sum(c) for c in ("rows_read", "rows_dropped")]).collect()[0]
    assert tuple(log) == (sum(map(len, f.all.values())), 1)


def test_a_batch_that_stopped_halfway_is_finished_once(spark, tmp_path, monkeypatch):
    f, rng = Feeds(spark, tmp_path), random.Random(3)
    land(f"{f.root}/landing", "b1", "20260101", HEAD + "1;Jl. Baru;Kota;P\n", 1)
    f.run_addresses()
    for n in range(2):
        f.add(after_sales_raw=[visit(rng.choice("ABCDEFGH"), rng.randrange(4), rng.randrange(2022, 2025)) for _ in range(40)],
              sales_raw=[(v, 1, "M", None, "1", None) for v in "ABCDEFGH"[n::3]],
              customers_raw=[(2 * n + i, f"P{i}", None, None) for i in range(2)])
        step = ("_rebuild", "_count")[n]
        with monkeypatch.context() as patch:
            patch.setattr(f.live, step, lambda *_: 1 / 0)
            try:
                f.run()
            except Exception as stopped:
                assert "ZeroDivisionError" in str(stopped)
        f.run()
        f.check()
