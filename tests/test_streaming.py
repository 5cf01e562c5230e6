"""The address feed stream on small landed files made up for the test."""

from __future__ import annotations

import datetime as dt
import os

from dealerlake import schemas
from dealerlake.streaming import address_feeds

HEADER = "id;customer_id;address;city;province;created_at\n"


def land(folder: str, branch: str, day: str, body: str, mtime: int) -> str:
    path = os.path.join(folder, branch, f"customer_addresses_{day}.csv")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(body)
    os.utime(path, (mtime, mtime))
    return path


def run(spark, root, base):
    q = address_feeds.start(spark, f"{root}/landing", f"{root}/lake", f"{root}/ckpt", base,
                            archive_dir=f"{root}/archive", files_per_batch=2)
    q.awaitTermination()
    return {r.customer_id: r for r in address_feeds.current_table(spark, f"{root}/lake").collect()}


def test_stream_applies_each_file_once_in_feed_order(spark, tmp_path):
    root = str(tmp_path)
    base = spark.createDataFrame(
        [(5, 1, "Old 1", "Town", "Prov", dt.datetime(2020, 1, 1), None),
         (9, 2, "Old 2", "Town", "Prov", dt.datetime(2020, 1, 1), None)],
        schemas.CUSTOMER_ADDRESSES)
    t = 1_700_000_000
    land(f"{root}/landing", "b1", "20260301", HEADER + "1;1;New 1;City;P;2026-03-01 10:00:00\n"
         "2;3;Brand new;City;P;\n", t)
    # A file that fails: a key that is not an integer.
    bad = land(f"{root}/landing", "b1", "20260302", HEADER + "1;x1;Bad;City;P;\n", t + 1)
    land(f"{root}/landing", "b2", "20260305", "customer_id,address,city,province\r\n"
         " 2 ,\"Jl A, 3\",Kota,Prov\r\n,ignored,x,y\r\n", t + 2)
    first = run(spark, root, base)
    assert first[1].address == "New 1" and first[1].created_at == dt.datetime(2026, 3, 1, 10)
    assert first[2].address == "Jl A, 3" and first[2].created_at == dt.datetime(2020, 1, 1)
    assert first[3].address == "Brand new" and first[3].created_at is None
    assert first[1].id == 5 and first[2].id == 9 and first[3].id > 9
    assert os.path.exists(bad), "a failing file stays in the landing folder"
    log = {os.path.basename(r.source_file): r.status
           for r in address_feeds.feed_log(spark, f"{root}/lake").collect()}
    assert log == {"customer_addresses_20260301.csv": "LOADED",
                   "customer_addresses_20260302.csv": "FAILED",
                   "customer_addresses_20260305.csv": "LOADED"}
    assert sorted(os.listdir(f"{root}/archive/b1")) == ["customer_addresses_20260301.csv"]

    # Restart with nothing new: nothing is reread, the table is unchanged.
    again = run(spark, root, base)
    assert {k: tuple(v) for k, v in again.items()} == {k: tuple(v) for k, v in first.items()}

    # A file landing late with an older date must not overwrite newer data.
    land(f"{root}/landing", "b3", "20260303", HEADER + "7;2;Older;C;P;2026-03-03 08:00:00\n"
         "8;4;Fourth;C;P;\n", t + 3)
    late = run(spark, root, base)
    assert late[2].address == "Jl A, 3"
    assert late[2].created_at == dt.datetime(2026, 3, 3, 8)
    assert late[4].address == "Fourth"
    ids = [r.id for r in late.values()]
    assert len(ids) == len(set(ids))


def test_corrected_file_is_applied_at_the_next_start(spark, tmp_path):
    root = str(tmp_path)
    base = spark.createDataFrame([(5, 1, "Old 1", "Town", "Prov", None, None)], schemas.CUSTOMER_ADDRESSES)
    land(f"{root}/landing", "b1", "20260301", HEADER + "1;x1;Bad key;City;P;\n2;1;Mended;City;P;\n", 1_700_000_000)
    assert run(spark, root, base)[1].address == "Old 1"
    land(f"{root}/landing", "b1", "20260301", HEADER + "2;1;Mended;City;P;\n", 1_700_000_000)
    assert run(spark, root, base)[1].address == "Mended"
    assert os.listdir(f"{root}/landing/b1") == []
    assert run(spark, root, base)[1].address == "Mended"


def test_a_small_feed_rewrites_only_the_buckets_of_its_customers(spark, tmp_path):
    root = str(tmp_path)
    base = spark.createDataFrame([(i, i, f"Old {i}", "Town", "Prov", None, None) for i in range(1, 200)],
                                 schemas.CUSTOMER_ADDRESSES)
    run(spark, root, base)
    table = address_feeds.address_store(spark, f"{root}/lake")
    before = table._current_entries()[1]
    land(f"{root}/landing", "b1", "20260301", HEADER + "1;7;New;C;P;\n1;7;Newer;C;P;\n2;;No key;C;P;\n3;500;Added;C;P;\n", 1)
    rows = run(spark, root, base)
    after = table._current_entries()[1]
    touched = set(table.parts_of(spark.createDataFrame([(7,), (500,)], "customer_id long")))
    assert len(before) == 32 and {p for p in after if after[p] != before[p]} == touched
    assert len(rows) == 200 and (rows[7].address, rows[7].id, rows[500].id) == ("Newer", 7, 200)
    log = address_feeds.feed_log(spark, f"{root}/lake").collect()
    assert [(r.rows_read, r.rows_dropped, r.rows_written) for r in log] == [(4, 1, 2)]


def test_batch_load_of_landed_files_for_a_day(spark, tmp_path):
    from dealerlake.plans import feeds
    from dealerlake.sources.feeds import read_feed_csv
    root = str(tmp_path)
    base_dir = f"{root}/tables"
    spark.createDataFrame([(5, 1, "Old 1", "Town", "Prov", dt.datetime(2020, 1, 1), None)],
                          schemas.CUSTOMER_ADDRESSES).write.parquet(f"{base_dir}/customer_addresses.parquet")
    land(f"{root}/landing", "b1", "20260301", HEADER + "1;1;New 1;City;P;\r\n2;2;Second;C;P;\r\n", 1)
    land(f"{root}/landing", "b2", "20260301", " Customer_ID ,Address,City,Province\n1,\"Last, 1\",C,P\n", 2)
    other = land(f"{root}/landing", "b1", "20260302", HEADER + "1;1;Next day;C;P;\n", 3)
    rows = feeds.ingest_landed_feeds(spark, f"{root}/landing", f"{root}/lake", base_dir,
                                     day="2026-03-01", archive_dir=f"{root}/archive",
                                     run_ts=dt.datetime(2026, 3, 1, 6))
    got = {r.customer_id: (r.id, r.address, r.ingested_at) for r in rows.collect()}
    assert got == {1: (5, "Last, 1", dt.datetime(2026, 3, 1, 6)), 2: (6, "Second", dt.datetime(2026, 3, 1, 6))}
    assert sorted(os.listdir(f"{root}/archive")) == ["b1", "b2"] and os.path.exists(other)
    csv = read_feed_csv(spark, os.path.join(root, "archive", "b2", "customer_addresses_20260301.csv"))
    assert csv.columns == ["customer_id", "address", "city", "province"]
    assert [tuple(r) for r in csv.collect()] == [("1", "Last, 1", "C", "P")]


def test_sales_mart_stream_rewrites_only_touched_months(spark, tmp_path):
    from pyspark.sql import functions as F
    from dealerlake.streaming import sales_mart
    root = str(tmp_path)
    landing = f"{root}/landing"

    def land_sales(rows):
        spark.createDataFrame(rows, schemas.SALES_RAW).coalesce(1).write.mode("append").parquet(landing)

    def run():
        stream = spark.readStream.schema(schemas.SALES_RAW).option("maxFilesPerTrigger", 1).parquet(landing)
        sales_mart.start(spark, stream, f"{root}/lake", f"{root}/ckpt").awaitTermination()
        return {(r.periode, r["class"], r.model): (r.total, r.updated_at)
                for r in sales_mart.current_mart(spark, f"{root}/lake").collect()}

    d, ts = dt.date, dt.datetime
    land_sales([("V1", 1, "A", d(2025, 1, 5), "120.000.000", ts(2025, 1, 5)),
                ("V2", 2, "A", d(2025, 2, 5), "300.000.000", ts(2025, 2, 5))])
    land_sales([("V3", 3, "B", d(2025, 2, 9), "500,000,000", ts(2025, 2, 9)),
                ("V5", 5, "C", d(2025, 3, 1), "90.000.000", ts(2025, 3, 1))])
    first = run()
    assert {k: v[0] for k, v in first.items()} == {
        ("2025-01", "LOW", "A"): 120000000, ("2025-02", "MEDIUM", "A"): 300000000,
        ("2025-02", "HIGH", "B"): 500000000, ("2025-03", "UNKNOWN", "C"): 90000000}
    assert run() == first, "a restart with nothing new changes nothing"
    # A late entry for January, and a duplicate of the February sale of V2.
    land_sales([("V4", 4, "A", d(2025, 1, 20), "130.000.000", ts(2025, 6, 1)),
                ("V9", 2, "A", d(2025, 2, 5), "300,000,000", ts(2025, 6, 1))])
    later = run()
    assert later[("2025-01", "LOW", "A")][0] == 250000000
    assert later[("2025-02", "MEDIUM", "A")][0] == 300000000
    assert later[("2025-01", "LOW", "A")][1] != first[("2025-01", "LOW", "A")][1]
    assert later[("2025-03", "UNKNOWN", "C")] == first[("2025-03", "UNKNOWN", "C")], \
        "a month the batch does not touch keeps its rows and stamp"
    clean = sales_mart.current_sales_clean(spark, f"{root}/lake")
    assert {r.vin: r.is_duplicate for r in clean.collect()} == {
        "V1": False, "V2": False, "V3": False, "V4": False, "V5": False, "V9": True}
    assert clean.where(F.col("vin") == "V9").count() == 1


def test_batch_load_of_one_named_file(spark, tmp_path):
    import pytest
    from dealerlake.plans import feeds
    root = str(tmp_path)
    base_dir = f"{root}/tables"
    spark.createDataFrame([(5, 1, "Old 1", "Town", "Prov", None, None)],
                          schemas.CUSTOMER_ADDRESSES).write.parquet(f"{base_dir}/customer_addresses.parquet")
    named = land(f"{root}/landing", "b1", "20260301", HEADER + "1;1;Named;C;P;\n", 1)
    land(f"{root}/landing", "b2", "20260301", HEADER + "1;1;Other;C;P;\n", 2)
    rows = feeds.ingest_landed_feeds(spark, f"{root}/landing", f"{root}/lake", base_dir, path=named)
    assert [r.address for r in rows.collect()] == ["Named"]
    with pytest.raises(Exception):
        feeds.ingest_landed_feeds(spark, f"{root}/landing", f"{root}/lake", base_dir,
                                  path=f"{root}/landing/b9/customer_addresses_20260301.csv")


def test_line_numbers_of_a_file_read_in_many_splits(spark, tmp_path):
    from dealerlake.sources.feeds import read_landed_files
    # Made-up lines; some empty, some with CRLF ends, so splits fall anywhere.
    lines = [HEADER.strip()] + [
        "" if i % 97 == 0 else f"{i};{i % 50};Jl Test {i};Kota {i % 7};P;" + ("\r" if i % 3 else "")
        for i in range(1, 3000)]
    path = os.path.join(str(tmp_path), "b1", "customer_addresses_20260301.csv")
    os.makedirs(os.path.dirname(path))
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        df = read_landed_files(spark, str(tmp_path), "customer_addresses_*.csv")
        assert df.rdd.getNumPartitions() > 10
        got = sorted((r.line_no, r.line) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == [(i + 1, text) for i, text in enumerate(lines)]


def test_small_feed_files_share_a_batch(spark, tmp_path):
    branch = tmp_path / "landing" / "b000"
    branch.mkdir(parents=True)
    for day in range(1, 16):
        (branch / f"customer_addresses_202601{day:02d}.csv").write_text("customer_id;address;province\n1;Jl Sawo;Riau\n")
    batches = []
    (address_feeds.feed_file_stream(spark, str(tmp_path / "landing")).writeStream
     .foreachBatch(lambda rows, _: batches.append(rows.count())).option("checkpointLocation", str(tmp_path / "ckpt"))
     .trigger(availableNow=True).start().awaitTermination())
    assert batches == [30]
