"""Feed parsing and loading checked against a brute-force sequential replay.

The brute force reads each file with Python's csv module and applies the
files one by one, in feed order, to a dictionary, the way a single process
would. The Spark jobs compute the same result in one pass.
"""

from __future__ import annotations

import csv
import datetime as dt
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dealerlake import schemas
from dealerlake.plans import feeds
from dealerlake.sources import feeds as feed_source
from tests.conftest import tables_dir

RUN_TS = dt.datetime(2026, 12, 31)
FIELDS = ("id", "customer_id", "address", "city", "province", "created_at")
REQUIRED = {"customer_id", "address", "city", "province"}
KNOWN = REQUIRED | {"id", "created_at"}


def _date_of(path):
    m = re.search(r"customer_addresses_([0-9]{8})\.csv$", path)
    return dt.datetime.strptime(m.group(1), "%Y%m%d").date() if m else None


def _strip(v):
    return None if v is None else v.strip()


def brute_files(lines):
    """{path: dict} with header facts and parsed rows, per file."""
    by_file = {}
    for path, no, text in lines:
        by_file.setdefault(path, []).append((no, text))
    out = {}
    for path, rows in by_file.items():
        rows.sort()
        header = rows[0][1].replace("\r", "")
        sep = ";" if ";" in header else ","
        names = [n.strip().strip('"').strip().lower() for n in header.split(sep)]
        parsed = []
        for no, text in rows[1:]:
            t = text.replace("\r", "")
            if t == "":
                continue
            fields = next(csv.reader([t], delimiter=sep, quotechar='"', doublequote=True))
            rec = {}
            for f in FIELDS:
                v = None
                if f in names:
                    i = names.index(f)
                    v = fields[i] if i < len(fields) else None
                rec[f] = None if v == "" else v
            key = _strip(rec["customer_id"])
            if key is None or key == "":
                reason, k = "EMPTY_KEY", None
            elif re.fullmatch(r"[+-]?[0-9]+", key) and -2**63 <= int(key) < 2**63:
                reason, k = None, int(key)
            else:
                reason, k = "BAD_KEY", None
            created = _strip(rec["created_at"])
            created_ts = dt.datetime.fromisoformat(created) if created else None
            parsed.append(dict(line_no=no, raw=rec, raw_key=key, reason=reason, key=k,
                               address=_strip(rec["address"]), city=_strip(rec["city"]),
                               province=_strip(rec["province"]), created_text=created,
                               created=created_ts))
        missing = sorted(REQUIRED - set(names))
        unknown = sorted(set(names) - KNOWN)
        bad_key = any(r["reason"] == "BAD_KEY" for r in parsed)
        out[path] = dict(date=_date_of(path), sep=sep, names=names, missing=missing,
                         unknown=unknown, header_ok=not missing and not unknown,
                         loads=not missing and not unknown and not bad_key,
                         has_created="created_at" in names, rows=parsed)
    return out


def brute_replay(base_rows, files, up_to=None):
    """Apply loadable files in (date, path) order; returns (table, counts, history)."""
    table = {r["customer_id"]: dict(r) for r in base_rows}
    history = {k: [(r["address"], r["city"], r["province"], None)] for k, r in table.items()}
    counts = {}
    order = sorted(files, key=lambda p: (files[p]["date"], p))
    for path in order:
        f = files[path]
        if up_to is not None and f["date"] > up_to:
            continue
        valid = [r for r in f["rows"] if r["key"] is not None]
        keys = {r["key"] for r in valid}
        if not f["loads"]:
            counts[path] = (0, 0, "FAILED", len(keys))
            continue
        last = {}
        for r in sorted(valid, key=lambda r: r["line_no"]):
            last[r["key"]] = r
        inserted = 0
        for k, r in last.items():
            vals = (r["address"], r["city"], r["province"])
            if k not in table:
                inserted += 1
                table[k] = dict(id=None, customer_id=k, created_at=None, ingested_at=None)
                history[k] = []
            row = table[k]
            row["address"], row["city"], row["province"] = vals
            if f["has_created"]:
                row["created_at"] = r["created"]
            row["ingested_at"] = RUN_TS
            if not history[k] or history[k][-1][:3] != vals:
                history[k].append((*vals, f["date"]))
        counts[path] = (inserted, len(keys) - inserted, "LOADED", len(keys))
    return table, counts, history


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed_case(request, spark):
    folder = tables_dir(request.param)
    lines = [(r.source_file, r.line_no, r.line) for r in
             spark.read.parquet(f"{folder}/address_feed_lines.parquet").collect()]
    base = [r.asDict() for r in spark.read.parquet(f"{folder}/customer_addresses.parquet").collect()]
    return folder, brute_files(lines), base


def test_read_feed_file(spark, feed_case):
    folder, files, _ = feed_case
    got = Counter(tuple(r) for r in feeds.read_feed_file(spark, folder).select(
        "source_file", "line_no", *FIELDS).collect())
    want = Counter((p, r["line_no"], *[r["raw"][f] for f in FIELDS])
                   for p, f in files.items() for r in f["rows"])
    assert got == want


def test_check_feed_headers(spark, feed_case):
    folder, files, _ = feed_case
    got = {r.source_file: (r.separator, list(r.columns), list(r.missing), list(r.unknown), r.ok)
           for r in feeds.check_feed_headers(spark, folder).collect()}
    want = {p: (f["sep"], f["names"], f["missing"], f["unknown"], f["header_ok"])
            for p, f in files.items()}
    assert got == want


def test_feed_key_rejects(spark, feed_case, lake_dir):
    folder, files, _ = feed_case
    got = Counter(tuple(r) for r in feeds.quarantine_feed_keys(spark, folder, lake_dir=lake_dir)
                  .select("source_file", "line_no", "raw_key", "reason").collect())
    want = Counter((p, r["line_no"], r["raw_key"], r["reason"])
                   for p, f in files.items() for r in f["rows"] if r["reason"])
    assert got == want


def test_latest_feed_row_per_customer(spark, feed_case):
    folder, files, _ = feed_case
    got = {r.customer_id: (r.source_file, r.line_no, r.address, r.city, r.province, r.created_at)
           for r in feeds.latest_feed_row_per_customer(spark, folder).collect()}
    want = {}
    for p in sorted(files, key=lambda p: (files[p]["date"], p)):
        if not files[p]["loads"]:
            continue
        for r in sorted(files[p]["rows"], key=lambda r: r["line_no"]):
            if r["key"] is not None:
                want[r["key"]] = (p, r["line_no"], r["address"], r["city"], r["province"],
                                  r["created_text"])
    assert got == want


def _check_table(rows, base, table):
    got = {r.customer_id: r for r in rows}
    assert len(got) == len(rows), "one row per customer"
    assert set(got) == set(table)
    base_ids = {r["customer_id"]: r["id"] for r in base}
    top = max(base_ids.values())
    ids = [r.id for r in rows]
    assert len(set(ids)) == len(ids) and None not in ids
    for k, want in table.items():
        r = got[k]
        assert (r.address, r.city, r.province, r.created_at, r.ingested_at) == (
            want["address"], want["city"], want["province"], want["created_at"], want["ingested_at"]), k
        if k in base_ids:
            assert r.id == base_ids[k]
        else:
            assert r.id > top


def test_replay_address_feeds(spark, feed_case, lake_dir):
    folder, files, base = feed_case
    table, _, _ = brute_replay(base, files)
    rows = feeds.replay_address_feeds(spark, folder, run_ts=RUN_TS, lake_dir=lake_dir).collect()
    _check_table(rows, base, table)


def test_address_snapshot_as_of(spark, feed_case):
    folder, files, base = feed_case
    day = dt.date(2026, 6, 30)
    table, _, _ = brute_replay(base, files, up_to=day)
    rows = feeds.address_snapshot_as_of(spark, folder, day=day, run_ts=RUN_TS).collect()
    _check_table(rows, base, table)


def test_snapshot_before_every_file_is_the_table(spark, feed_case):
    folder, _, base = feed_case
    rows = feeds.address_snapshot_as_of(spark, folder, day="2000-01-01").collect()
    assert Counter(tuple(r) for r in rows) == Counter(
        tuple(b[c] for c in ("id", "customer_id", "address", "city", "province", "created_at",
                             "ingested_at")) for b in base)


def test_ingest_load_counts(spark, feed_case):
    folder, files, base = feed_case
    _, counts, _ = brute_replay(base, files)
    got = {r.source_file: (r.inserted, r.updated, r.status, r.keys, r.rows_read, r.rows_dropped)
           for r in feeds.ingest_load_counts(spark, folder).collect()}
    want = {p: (*counts[p], len(f["rows"]), sum(r["reason"] == "EMPTY_KEY" for r in f["rows"]))
            for p, f in files.items()}
    assert got == want


def test_address_history(spark, feed_case):
    folder, files, base = feed_case
    _, _, history = brute_replay(base, files)
    got = Counter(tuple(r) for r in feeds.address_history(spark, folder).select(
        "customer_id", "version", "address", "city", "province", "valid_from", "valid_to").collect())
    want = Counter()
    for k, versions in history.items():
        for i, (a, c, p, since) in enumerate(versions):
            until = versions[i + 1][3] if i + 1 < len(versions) else None
            want[(k, i + 1, a, c, p, since, until)] += 1
    assert got == want


def test_ingest_one_file_keeps_ids_and_logs(spark, feed_case, lake_dir):
    folder, files, base = feed_case
    first = min((p for p in files), key=lambda p: (files[p]["date"], p))
    one = {first: files[first]}
    table, _, _ = brute_replay(base, one)
    rows = feeds.ingest_address_feed(spark, folder, source_file=first, run_ts=RUN_TS,
                                     lake_dir=lake_dir).collect()
    _check_table(rows, base, table)
    log = spark.read.parquet(f"{lake_dir}/feed_log").collect()
    assert [(r.source_file, r.status) for r in log] == [
        (first, "LOADED" if files[first]["loads"] else "FAILED")]


def test_select_daily_feed(spark, sf001):
    lines = spark.read.parquet(f"{sf001}/address_feed_lines.parquet")
    day = feeds.latest_landed_day(lines)
    got = feeds.select_daily_feed(spark, sf001, day)
    want = lines.where(feed_source.feed_date("source_file") == F.lit(day))
    assert sorted(got.collect()) == sorted(want.collect())
    with pytest.raises(FileNotFoundError):
        feeds.select_daily_feed(spark, sf001, "2001-01-01")
    with pytest.raises(ValueError):
        feeds.select_daily_feed(spark, sf001, "2026-02-30")


def test_each_run_loads_the_next_waiting_file(spark, sf0001, lake_dir):
    from dealerlake.plans import feeds
    for _ in range(2):
        feeds.ingest_address_feed(spark, sf0001, lake_dir=lake_dir).count()
    loaded = [r.source_file for r in spark.read.parquet(f"{lake_dir}/feed_log").where("status = 'LOADED'").collect()]
    assert len(loaded) == len(set(loaded)) == 2


def test_a_bad_feed_does_not_hold_up_the_next(spark, tmp_path):
    """Made-up feeds: the first fails, the second loads."""
    head = "customer_id;address;city;province"
    lines = [("in/a/customer_addresses_20260101.csv", 1, head), ("in/a/customer_addresses_20260101.csv", 2, "x;A;B;C"),
             ("in/a/customer_addresses_20260102.csv", 1, head), ("in/a/customer_addresses_20260102.csv", 2, "7;A;B;C")]
    tables, lake = str(tmp_path / "tables"), str(tmp_path / "lake")
    spark.createDataFrame(lines, "source_file string, line_no int, line string").write.parquet(
        f"{tables}/address_feed_lines.parquet")
    spark.createDataFrame([], schemas.CUSTOMER_ADDRESSES).write.parquet(f"{tables}/customer_addresses.parquet")
    sizes = [feeds.ingest_address_feed(spark, tables, lake_dir=lake).count() for _ in range(3)]
    assert sizes == [0, 1, 1]  # the failed file is tried again once nothing else waits
    log = spark.read.parquet(f"{lake}/feed_log").groupBy("source_file").count().orderBy("source_file").collect()
    assert [r["count"] for r in log] == [2, 1]
    with pytest.raises(ValueError, match="loaded before"):
        feeds.ingest_address_feed(spark, tables, source_file=lines[2][0], lake_dir=lake)


def test_landed_records_are_kept_for_all_steps_that_read_them(spark, tmp_path, monkeypatch):
    (tmp_path / "customer_addresses_20260101.csv").write_text('customer_id;address;province\n1;"Jl Sawo\nNo 1";Riau\n')
    kept = []
    monkeypatch.setattr(feeds, "_load_files", lambda lake, base, lines, run_ts: kept.append((lines, lines.is_cached)))
    feeds.replay_landed_feeds(spark, str(tmp_path), tables_dir("sf0.001"), lake_dir=str(tmp_path / "lake"))
    assert kept[0][1] and not kept[0][0].is_cached
