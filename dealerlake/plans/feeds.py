"""Address feed jobs: validate feed files and apply them to the address table.

Applying files one after another in feed order (date in the name, then
path) is computed in one pass instead of a loop: after every file, a
customer's address columns are those of its last row in feed order, and
its created_at is that of its last row from a file that has the column.
So the final table is one keyed aggregation (max_by on the feed position)
merged into the current table with one full outer join on customer_id.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake import schemas
from dealerlake.config import FEED_FILE_PREFIX, resolve_run_ts
from dealerlake.functions.audit import audit_timestamp
from dealerlake.functions.text import strip_ws
from dealerlake.operators.constraints import violations
from dealerlake.operators.ids import with_dense_index
from dealerlake.operators.latest import latest_per_key
from dealerlake.operators.ordering import nulls_last_key
from dealerlake.session import workspace
from dealerlake.sinks.paths import path_exists
from dealerlake.sinks.snapshots import Lake
from dealerlake.sources import feeds as feed_source
from dealerlake.sources.landing import retire_files
from dealerlake.sources.tables import read_table

POSITION = ("feed_date", "source_file", "line_no")
ADDRESS_VALUES = ("address", "city", "province")
# A day, with or without a time of day. Spark's cast alone would also take a bare
# year, and would drop a zone offset.
CREATED_AT_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?)?$"
# Columns a position-tracking address table carries beyond the public ones.
POSITION_COLUMNS = ("_addr_pos", "_created_pos")


@dataclass
class PreparedFeed:
    """Parsed feed files: headers, data rows and one status row per file."""

    headers: DataFrame
    rows: DataFrame
    files: DataFrame

    def cache(self) -> "PreparedFeed":
        """Keep the parsed rows and file statuses in memory while several
        actions use them; they are recomputed from the files if lost."""
        self.rows = self.rows.persist()
        self.files = self.files.persist()
        return self

    def release(self) -> None:
        self.rows.unpersist()
        self.files.unpersist()

    def loaded_rows(self) -> DataFrame:
        """Rows with a valid key from files that load."""
        loaded = self.files.where(F.col("status") == "LOADED").select("source_file")
        return (self.rows.join(loaded, "source_file", "left_semi")
                .where(F.col("customer_id").isNotNull()))


def prepare_feed(lines: DataFrame, check_created_at: bool = True) -> PreparedFeed:
    """Parse feed lines and decide, per file, whether it loads.

    Row values are trimmed of Unicode white space (empty field null, blank
    ''); the key is read as bigint. A file fails on a missing required or an
    unknown column, a quote that is never closed, any non-integer key, and (with check_created_at) on a
    created_at that is not a timestamp; a blank created_at is null.
    """
    headers = feed_source.feed_headers(lines)
    parsed = feed_source.parse_feed_rows(lines, headers)
    key_text, key, reason = feed_source.key_status("customer_id")
    created_text = strip_ws("created_at")
    created = F.when(created_text.rlike(CREATED_AT_SHAPE), created_text.try_cast("timestamp_ntz"))
    rows = parsed.select(
        "source_file", "line_no", "feed_date",
        key_text.alias("key_text"), key.alias("customer_id"), reason.alias("reason"),
        *[strip_ws(c).alias(c) for c in ADDRESS_VALUES],
        created_text.alias("created_at_text"), created.alias("created_at"),
        (created_text.isNotNull() & (created_text != "") & created.isNull()).alias("bad_created_at"),
        "has_created_at", "unclosed")
    per_file = rows.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(F.col("reason") == "EMPTY_KEY").alias("rows_dropped"),
        F.count_if(F.col("reason") == "BAD_KEY").alias("bad_keys"),
        F.count_if(F.col("bad_created_at")).alias("bad_created_at"),
        F.count_if("unclosed").alias("unclosed"),
        F.count_distinct("customer_id").alias("keys"))
    files = headers.join(per_file, "source_file", "left").fillna(
        0, ["rows_read", "rows_dropped", "bad_keys", "bad_created_at", "unclosed", "keys"])
    bad_created = (F.col("bad_created_at") > 0) if check_created_at else F.lit(False)
    reason_expr = (F.when(F.size("missing") > 0, F.concat(F.lit("MISSING_COLUMNS: "), F.array_join("missing", ",")))
                   .when(F.size("unknown") > 0, F.concat(F.lit("UNKNOWN_COLUMNS: "), F.array_join("unknown", ",")))
                   .when(F.col("unclosed") > 0, F.lit("UNCLOSED_QUOTE"))
                   .when(F.col("bad_keys") > 0, F.lit("BAD_KEY"))
                   .when(bad_created, F.lit("BAD_CREATED_AT")))
    files = (files.withColumn("reason", reason_expr)
             .withColumn("status", F.when(F.col("reason").isNull(), F.lit("LOADED")).otherwise(F.lit("FAILED"))))
    return PreparedFeed(headers, rows, files)


def feed_key_rejects(lines: DataFrame) -> DataFrame:
    """Data lines whose key is empty (dropped) or not an integer (fails its
    file), over all files regardless of header checks."""
    parsed = feed_source.parse_feed_rows(lines)
    key_text, _, reason = feed_source.key_status("customer_id")
    return (parsed.select("source_file", "line_no", key_text.alias("raw_key"), reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def upsert_addresses(base: DataFrame, rows: DataFrame, run_ts: _dt.datetime,
                     track_positions: bool = False, last_id: int | None = None) -> DataFrame:
    """Apply valid feed rows, in feed order, to an address table.

    Known customers keep their id and take address, city and province of
    their last row verbatim (nulls included), and created_at of their last
    row from a file that has that column; new customers get fresh ids above
    every existing one. Touched rows get ingested_at = run_ts; untouched
    rows are unchanged; nothing is deleted.

    With track_positions, the table also carries, per customer, the feed
    position (name date, path, line) behind its address values and behind
    its created_at, and a row only wins over a later position. Files then
    give the feed-order result whatever order they are applied in.

    `base` may be a part of the table that holds all customers of the rows; then
    `last_id` is the highest id of the whole table.
    """
    pos = F.struct(*[F.col(c) for c in POSITION])
    winners = (latest_per_key(rows.withColumn("_pos", pos), ["customer_id"], POSITION,
                              [*ADDRESS_VALUES, "_pos"])
               .withColumn("_touched", F.lit(True)))
    created = (latest_per_key(rows.where("has_created_at").withColumn("_pos", pos), ["customer_id"],
                              POSITION, ["created_at", "_pos"])
               .select("customer_id", F.col("created_at").alias("_new_created"),
                       F.col("_pos").alias("_new_created_pos"), F.lit(True).alias("_has_created")))
    # New customers are found on the key alone, so the full table is joined once.
    start = last_id if last_id is not None else base.agg(F.max("id")).collect()[0][0] or 0
    new_keys = rows.select("customer_id").distinct().join(base.select("customer_id"), "customer_id", "left_anti")
    new_ids = with_dense_index(new_keys, ["customer_id"], int(start), name="_new_id")
    updates = winners.join(created, "customer_id", "left").join(new_ids, "customer_id", "left")
    cols = list(schemas.CUSTOMER_ADDRESSES.fieldNames())
    if track_positions:
        cols += [c for c in POSITION_COLUMNS if c in base.columns]
    b = base.select(*cols).alias("b")
    merged = b.join(updates.alias("u"), "customer_id", "full")
    touched = F.coalesce(F.col("u._touched"), F.lit(False))
    take_created = F.coalesce(F.col("u._has_created"), F.lit(False))
    if track_positions and "_addr_pos" in base.columns:
        touched = touched & (F.col("b._addr_pos").isNull() | (F.col("u._pos") > F.col("b._addr_pos")))
        take_created = take_created & (F.col("b._created_pos").isNull()
                                       | (F.col("u._new_created_pos") > F.col("b._created_pos")))
    extra = []
    if track_positions:
        old_addr = F.col("b._addr_pos") if "_addr_pos" in base.columns else F.lit(None)
        old_created = F.col("b._created_pos") if "_created_pos" in base.columns else F.lit(None)
        extra = [F.when(touched, F.col("u._pos")).otherwise(old_addr).alias("_addr_pos"),
                 F.when(take_created, F.col("u._new_created_pos")).otherwise(old_created)
                 .alias("_created_pos")]
    return merged.select(
        F.coalesce("b.id", "u._new_id").alias("id"), "customer_id",
        *[F.when(touched, F.col(f"u.{c}")).otherwise(F.col(f"b.{c}")).alias(c) for c in ADDRESS_VALUES],
        F.when(take_created, F.col("u._new_created")).otherwise(F.col("b.created_at")).alias("created_at"),
        F.when(touched, audit_timestamp(run_ts)).otherwise(F.col("b.ingested_at")).alias("ingested_at"),
        *extra)


def replay(base: DataFrame, lines: DataFrame, run_ts: _dt.datetime,
           up_to: _dt.date | None = None, cache: bool = False) -> tuple[DataFrame, PreparedFeed]:
    """Apply every feed file (optionally only those up to a day) in feed
    order to `base`, skipping failing files; returns (table, prepared).

    With cache, the parsed feed is kept in memory for the caller's several
    actions, and the caller releases it.
    """
    if up_to is not None:
        lines = lines.where(feed_source.feed_date("source_file") <= F.lit(up_to))
    prepared = prepare_feed(lines)
    if cache:
        prepared.cache()
    return upsert_addresses(base, prepared.loaded_rows(), run_ts), prepared


def latest_row_per_customer(lines: DataFrame) -> DataFrame:
    """The row that finally wins per customer across all loadable files
    (header and key checks only), with its feed position and text values."""
    prepared = prepare_feed(lines, check_created_at=False)
    values = ["source_file", "line_no", *ADDRESS_VALUES, "created_at_text"]
    return (latest_per_key(prepared.loaded_rows(), ["customer_id"], POSITION, values)
            .withColumnRenamed("created_at_text", "created_at"))


def address_versions(base: DataFrame, lines: DataFrame) -> DataFrame:
    """Every (address, city, province) version of each customer.

    Version 1 is the current table's row (valid_from null); each loaded file
    whose last row for the customer changes the three values (nulls equal)
    starts a version valid from the file's date. Windows run per customer
    over one row per (customer, file), a count bounded by the file count.
    """
    prepared = prepare_feed(lines)
    per_file = latest_per_key(prepared.loaded_rows(), ["customer_id", "feed_date", "source_file"],
                              ["line_no"], ADDRESS_VALUES)
    start = base.select("customer_id", *ADDRESS_VALUES,
                        F.lit(None).cast("date").alias("feed_date"),
                        F.lit(None).cast("string").alias("source_file"), F.lit(0).alias("_seq"))
    steps = per_file.select("customer_id", *ADDRESS_VALUES, "feed_date", "source_file",
                            F.lit(1).alias("_seq"))
    states = start.unionByName(steps)
    w = Window.partitionBy("customer_id").orderBy("_seq", "feed_date", "source_file")
    prev = F.struct(*[F.lag(c).over(w) for c in ADDRESS_VALUES])
    now = F.struct(*[F.col(c) for c in ADDRESS_VALUES])
    first = F.row_number().over(w) == 1
    changed = states.withColumn("_keep", first | ~prev.eqNullSafe(now)).where("_keep")
    wv = Window.partitionBy("customer_id").orderBy("_seq", "feed_date", "source_file")
    return changed.select(
        "customer_id", F.row_number().over(wv).cast("int").alias("version"), *ADDRESS_VALUES,
        F.col("feed_date").alias("valid_from"),
        F.lead("feed_date").over(wv).alias("valid_to"))


def load_counts(base: DataFrame, lines: DataFrame) -> DataFrame:
    """Per file: rows read, dropped, distinct keys, and how many keys it
    inserted or updated when files are applied in feed order."""
    prepared = prepare_feed(lines)
    pairs = prepared.loaded_rows().select("customer_id", "feed_date", "source_file").distinct()
    order = nulls_last_key("feed_date", "source_file")
    firsts = pairs.groupBy("customer_id").agg(F.min(order).alias("_first"))
    first_loads = (pairs.join(firsts, "customer_id")
                   .where(nulls_last_key("feed_date", "source_file") == F.col("_first"))
                   .join(base.select("customer_id"), "customer_id", "left_anti"))
    inserted = first_loads.groupBy("source_file").agg(F.count(F.lit(1)).alias("_inserted"))
    loaded = F.col("status") == "LOADED"
    files = prepared.files.join(inserted, "source_file", "left")
    ins = F.when(loaded, F.coalesce(F.col("_inserted"), F.lit(0))).otherwise(F.lit(0)).cast("long")
    return files.select(
        "source_file", F.col("rows_read").cast("long"), F.col("rows_dropped").cast("long"),
        F.col("keys").cast("long"), ins.alias("inserted"),
        F.when(loaded, F.col("keys") - ins).otherwise(F.lit(0)).cast("long").alias("updated"),
        "status")


# ---------------------------------------------------------------- jobs


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "address_feed_lines")


def _base(spark: SparkSession, lake: Lake, tables_dir: str) -> DataFrame:
    current = lake.table("customer_addresses").read()
    return current if current is not None else read_table(spark, tables_dir, "customer_addresses")


FEED_LOG_COLUMNS = ("source_file", "status", "reason", "run_ts")


def log_feed_files(lake: Lake, files: DataFrame, run_ts: _dt.datetime,
                   published: bool = True) -> None:
    """Append file outcomes to the feed log; a LOADED file counts as retired.

    When the resulting table was refused by its checks, every file is
    logged as FAILED with reason TABLE_CHECK: nothing of it was applied.
    """
    status = F.col("status") if published else F.lit("FAILED")
    reason = F.col("reason") if published else F.lit("TABLE_CHECK")
    (files.select("source_file", status.alias("status"), reason.alias("reason"),
                  audit_timestamp(run_ts).alias("run_ts"))
     .coalesce(1).write.mode("append").parquet(f"{lake.root}/feed_log"))


def tried_files(lake: Lake) -> DataFrame:
    """Feed files that a run has tried (source_file), and whether one loaded them (loaded)."""
    log = f"{lake.root}/feed_log"
    if not path_exists(lake.spark, log):
        return lake.spark.createDataFrame([], "source_file string, loaded boolean")
    return lake.spark.read.parquet(log).groupBy("source_file").agg(
        F.bool_or(F.col("status") == "LOADED").alias("loaded"))


def waiting_lines(lake: Lake, lines: DataFrame) -> DataFrame:
    """Lines of the feed files that no run has loaded into this lake yet."""
    return lines.join(tried_files(lake).where("loaded"), "source_file", "left_anti")


def next_feed_file(lake: Lake, lines: DataFrame) -> str:
    """The feed file to load next: the earliest (by name date, then path) that no
    run has tried, so a bad file holds up none after it; with none left, the
    earliest of those that failed."""
    files = (waiting_lines(lake, lines.where(F.col("line_no") == 1)).select("source_file")
             .join(tried_files(lake).withColumn("_tried", F.lit(1)), "source_file", "left"))
    first = files.orderBy(F.col("_tried").asc_nulls_first(), feed_source.feed_date("source_file").asc_nulls_last(),
                          "source_file").limit(1).collect()
    if not first:
        raise FileNotFoundError("no address feed file is waiting to be loaded")
    return first[0]["source_file"]


def publish_addresses(lake: Lake, table: DataFrame, tag: str | None = None,
                      schema=None) -> tuple[DataFrame, bool]:
    """Stage the new address table, check its keys and limits, and publish
    it only when clean; returns (staged rows, published)."""
    target = lake.table("customer_addresses", schema=schema)
    staged = target.stage(table, tag)
    rows = target.read_staged(staged)
    clean = violations(rows, schemas.CONSTRAINTS["customer_addresses"], ("id", "customer_id")) \
        .limit(1).count() == 0
    if clean:
        target.publish(staged)
    return rows, clean


def ingest_address_feed(spark: SparkSession, tables_dir: str, source_file: str | None = None,
                        run_ts=None, lake_dir: str | None = None) -> DataFrame:
    """Load one landed feed file into the customer address table.

    Without source_file, next_feed_file picks one of those that no earlier run
    loaded into this lake. A failing file leaves the table unchanged and is
    logged; a loaded file is logged as retired after the new table is published,
    and naming it again is an error.
    Returns the address table after the load.
    """
    run_ts = resolve_run_ts(run_ts)
    lake = Lake(spark, workspace(spark, lake_dir, "ingest_address_feed"))
    lines = _lines(spark, tables_dir)
    if source_file is None:
        source_file = next_feed_file(lake, lines)
    elif not tried_files(lake).where((F.col("source_file") == source_file) & F.col("loaded")).isEmpty():
        raise ValueError(f"feed file was loaded before: {source_file}")
    file_lines = lines.where(F.col("source_file") == F.lit(source_file))
    prepared = prepare_feed(file_lines).cache()
    try:
        status = prepared.files.select("status", "reason").collect()
        if not status:
            raise FileNotFoundError(f"feed file not found: {source_file}")
        base = _base(spark, lake, tables_dir)
        if status[0]["status"] != "LOADED":
            log_feed_files(lake, prepared.files, run_ts)
            return base
        table = upsert_addresses(base, prepared.loaded_rows(), run_ts)
        rows, published = publish_addresses(lake, table)
        log_feed_files(lake, prepared.files, run_ts, published)
    finally:
        prepared.release()
    return rows if published else base


def ingest_landed_feeds(spark: SparkSession, landing_dir: str, lake_dir: str, base_tables_dir: str,
                        day=None, archive_dir: str | None = None, run_ts=None,
                        path: str | None = None) -> DataFrame:
    """Load the feed files landed for `day` (default today) under a landing
    folder (any branch folder), or the one file at `path`, into the address
    table kept in `lake_dir`.

    The first load starts from the address table in `base_tables_dir`.
    Files are applied in path order with the rules of the single-file load;
    failing files are skipped and logged. The new table is published only
    when its keys and limits hold; then the loaded files are moved to the
    archive folder. No file for the day is an error. Returns the table.
    """
    run_ts = resolve_run_ts(run_ts)
    lake = Lake(spark, lake_dir)
    if path is not None:
        lines = feed_source.read_landed_file(spark, path)
        missing = f"feed file not found or empty: {path}"
    else:
        day = feed_source.parse_feed_day(day) if day is not None else _dt.date.today()
        pattern = f"{FEED_FILE_PREFIX}{day:%Y%m%d}.csv"
        lines = feed_source.read_landed_files(spark, landing_dir, pattern)
        missing = f"no address feed file for {day:%Y-%m-%d} under {landing_dir}"
    if lines.limit(1).count() == 0:
        raise FileNotFoundError(missing)
    prepared = prepare_feed(lines).cache()
    try:
        table = upsert_addresses(_base(spark, lake, base_tables_dir), prepared.loaded_rows(), run_ts)
        rows, published = publish_addresses(lake, table)
        log_feed_files(lake, prepared.files, run_ts, published)
        loaded = [r["source_file"] for r in prepared.files.where(F.col("status") == "LOADED")
                  .select("source_file").collect()]
    finally:
        prepared.release()
    if not published:
        raise ValueError("address table breaks its keys or limits; not published")
    if archive_dir:
        retire_files(spark, loaded, landing_dir, archive_dir)
    return rows


def replay_address_feeds(spark: SparkSession, tables_dir: str, run_ts=None,
                         lake_dir: str | None = None) -> DataFrame:
    """Backfill: apply every landed feed file in feed order in one run,
    publish the final table and log each file's outcome (skipped files
    with their reason). Returns the final table; when its keys or limits
    break, it is returned but not published, and the log says so."""
    lake = Lake(spark, workspace(spark, lake_dir, "replay_address_feeds"))
    return _load_files(lake, _base(spark, lake, tables_dir), _lines(spark, tables_dir), resolve_run_ts(run_ts))


def replay_landed_feeds(spark: SparkSession, landing_dir: str, tables_dir: str, run_ts=None,
                        lake_dir: str | None = None) -> DataFrame:
    """Backfill like replay_address_feeds, from all feed files under a landing
    folder, whose records may run over several lines inside quotes."""
    lake = Lake(spark, workspace(spark, lake_dir, "replay_landed_feeds"))
    # Headers, rows and outcomes are read from the records, which are put together once.
    lines = feed_source.read_landed_files(spark, landing_dir, f"{FEED_FILE_PREFIX}*.csv").persist()
    try:
        return _load_files(lake, _base(spark, lake, tables_dir), lines, resolve_run_ts(run_ts))
    finally:
        lines.unpersist()


def load_waiting_feeds(lake: Lake, lines: DataFrame, run_ts=None) -> DataFrame:
    """Apply the files that the lake has not loaded yet, such as failed ones that
    were corrected under their own name, in feed order to the lake's address
    table. An older file overwrites newer values. Returns the new table."""
    base = lake.table("customer_addresses").read()
    if base is None:
        raise ValueError("the lake has no address table yet")
    return _load_files(lake, base, waiting_lines(lake, lines), resolve_run_ts(run_ts))


def _load_files(lake: Lake, base: DataFrame, lines: DataFrame, run_ts: _dt.datetime) -> DataFrame:
    table, prepared = replay(base, lines, run_ts, cache=True)
    try:
        rows, published = publish_addresses(lake, table)
        log_feed_files(lake, prepared.files, run_ts, published)
    finally:
        prepared.release()
    return rows


def address_snapshot_as_of(spark: SparkSession, tables_dir: str, day=None,
                           run_ts=None) -> DataFrame:
    """The address table after all feed files named on or before `day`
    (default: every landed file) were applied."""
    up_to = feed_source.parse_feed_day(day) if day is not None else None
    table, _ = replay(read_table(spark, tables_dir, "customer_addresses"),
                      _lines(spark, tables_dir), resolve_run_ts(run_ts), up_to)
    return table


def address_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address version per customer with validity dates."""
    return address_versions(read_table(spark, tables_dir, "customer_addresses"),
                            _lines(spark, tables_dir))


def ingest_load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, dropped, inserted and updated per feed file."""
    return load_counts(read_table(spark, tables_dir, "customer_addresses"),
                       _lines(spark, tables_dir))


def latest_feed_row_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The finally winning feed row of every customer in the feeds."""
    return latest_row_per_customer(_lines(spark, tables_dir))


def read_feed_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed data lines as text rows under normalised header names."""
    return feed_source.parse_feed_rows(_lines(spark, tables_dir)).drop("has_created_at", "unclosed")


def check_feed_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header validation of every feed file."""
    return feed_source.feed_headers(_lines(spark, tables_dir)).select(
        "source_file", "separator", "columns", "missing", "unknown", "ok")


def quarantine_feed_keys(spark: SparkSession, tables_dir: str,
                         lake_dir: str | None = None) -> DataFrame:
    """Rows with an empty or non-integer key, written to a quarantine table."""
    lake = Lake(spark, workspace(spark, lake_dir, "feed_key_rejects"))
    rejects = feed_key_rejects(_lines(spark, tables_dir))
    target = lake.table("feed_key_rejects")
    return target.write(rejects)


def latest_landed_day(lines: DataFrame) -> _dt.date:
    """The most recent date among landed feed file names."""
    day = lines.where(F.col("line_no") == 1).agg(F.max(feed_source.feed_date("source_file"))).collect()[0][0]
    if day is None:
        raise FileNotFoundError("no address feed file is waiting to be loaded")
    return day


def select_daily_feed(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """All lines of the feed files named for `day` (default: the latest
    landed day); an error when there are none."""
    lines = _lines(spark, tables_dir)
    if day is None:
        day = latest_landed_day(lines)
    return feed_source.select_daily_feed(lines, day)
