"""Feed records that run over several lines, against Python's own CSV reader.
All addresses are made up for the tests."""

from __future__ import annotations

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from dealerlake.plans.feeds import prepare_feed
from dealerlake.sources.feeds import parse_feed_rows, read_landed_files
from dealerlake.sources.records import join_quoted_lines

PARTS = ["Jl. Melati 5", "blok; C", 'ruko "Maju"', "lantai 2,\r\n", "\n", "\n\n", 'sisi "\n" kiri', " ", "Bogor"]


def feed(rng: random.Random, sep: str, rows: int) -> str:
    out = io.StringIO()
    writer = csv.writer(out, delimiter=sep, lineterminator=rng.choice(["\n", "\r\n"]))
    writer.writerow(["customer_id", "address", "city", "province"])
    for i in range(rows):
        writer.writerow([i, "".join(rng.choices(PARTS, k=rng.randrange(6))), "Bogor", 'Jawa "Barat"' * (i % 3)])
        if rng.random() < 0.1:
            out.write("\n")
    return out.getvalue()


@pytest.fixture()
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200b")
    spark.conf.set("spark.sql.files.openCostInBytes", "0b")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_records_over_many_splits_match_a_csv_reader(spark, tmp_path, small_splits):
    rng, expected = random.Random(4), {}
    for i in range(6):
        sep = ";," [i % 2]
        text = feed(rng, sep, 80)
        (tmp_path / f"customer_addresses_2026010{i + 1}.csv").write_text(text, newline="")
        text = text.replace("\r", "")  # carriage returns are ignored
        expected[i + 1] = [tuple(v or None for v in row) for row in csv.reader(io.StringIO(text), delimiter=sep) if row][1:]
    lines = read_landed_files(spark, str(tmp_path))
    found = parse_feed_rows(lines).orderBy("feed_date", "line_no").collect()
    assert not any(r.unclosed for r in found)
    for day, rows in expected.items():
        got = [(r.customer_id, r.address, r.city, r.province) for r in found if r.feed_date.day == day]
        assert got == rows


def test_a_record_keeps_the_number_of_its_first_line(spark):
    lines = ["a;b", '1;"x', "y", '"', '2;"z"', "3;5\" pipe", '4;"', '";"', '"']
    rows = [("f", n // 2, n + 1, text) for n, text in enumerate(lines)] + [("g", 0, 1, "a"), ("g", 0, 2, "b")]
    found = join_quoted_lines(spark.createDataFrame(rows, "source_file string, block long, line_no int, line string"))
    assert sorted(tuple(r) for r in found.collect()) == [
        ("f", 1, "a;b"), ("f", 2, '1;"x\ny\n"'), ("f", 5, '2;"z"'), ("f", 6, '3;5" pipe'), ("f", 7, '4;"\n";"\n"'),
        ("g", 1, "a"), ("g", 2, "b")]


def test_a_quote_that_is_never_closed_fails_its_file_only(spark, tmp_path):
    head = "customer_id;address;city;province\n"
    (tmp_path / "customer_addresses_20260101.csv").write_text(head + '1;"Jl. A;X;Y\n2;B;X;Y\n')
    (tmp_path / "customer_addresses_20260102.csv").write_text(head + '1;"Jl.\nA";X;Y\n2;B;X;Y\n')
    files = prepare_feed(read_landed_files(spark, str(tmp_path))).files.orderBy(F.col("feed_date"))
    assert [(r.status, r.reason, r.rows_read) for r in files.collect()] == [
        ("FAILED", "UNCLOSED_QUOTE", 2), ("LOADED", None, 2)]
