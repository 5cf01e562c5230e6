"""Daily address feed files: locate, read and parse them.

A landed feed is a CSV file named customer_addresses_YYYYMMDD.csv under a
branch folder. Files are handled as rows of (source_file, line_no, line),
either as they are kept in a lines table or read from a landing folder. There a
record that runs over several lines inside quotes is one row. Parsing then runs
as column expressions (from_csv) on the JVM, one row per record, so a day's files
are parsed in parallel and never pass through the driver.
"""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dealerlake.config import (FEED_FILE_PATTERN, FEED_FILE_PREFIX, FEED_OPTIONAL_COLUMNS,
                               FEED_REQUIRED_COLUMNS)
from dealerlake.functions.text import strip_ws
from dealerlake.functions.numbers import parse_integer_key
from dealerlake.sources.records import join_quoted_lines, leaves_quote_open

FEED_FIELDS = ("id", "customer_id", "address", "city", "province", "created_at")


def feed_date(source_file: Column | str) -> Column:
    """The date in a feed file's name, or null when the name has none."""
    c = F.col(source_file) if isinstance(source_file, str) else source_file
    digits = F.regexp_extract(c, FEED_FILE_PATTERN, 1)
    return F.when(digits != "", F.try_to_date(digits, "yyyyMMdd"))


def _no_cr(line: Column) -> Column:
    """Carriage returns are ignored (files may have CRLF line ends)."""
    return F.regexp_replace(line, "\r", "")


def read_landed_file(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read one named feed file, or several, into (source_file, line_no, line)."""
    return number_records(_text_lines(spark.read.text(path, lineSep="\n")))


def read_landed_files(spark: SparkSession, folder: str, glob: str = "*.csv") -> DataFrame:
    """Read landed CSV files under a folder into (source_file, line_no, line).

    Files are read line by line in parallel splits, so even a very large
    file is spread over many tasks; number_records restores exact line
    numbers and joins the lines of a record. Lines end at line feeds only; carriage returns stay in the
    text and the parser ignores them.
    """
    reader = spark.read.option("recursiveFileLookup", True).option("pathGlobFilter", glob)
    return number_records(_text_lines(reader.text(folder, lineSep="\n")))


def _text_lines(df: DataFrame) -> DataFrame:
    """Text rows with the file and the start of the split they were read from."""
    return df.select(F.col("_metadata.file_path").alias("source_file"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.col("value").alias("line"))


def number_records(lines: DataFrame) -> DataFrame:
    """(source_file, block, line) rows, as read, to (source_file, line_no, line),
    one row per record.

    A split's lines are read in order into one partition, where
    monotonically_increasing_id numbers them consecutively. Per (file,
    split) the count and first id are aggregated (one row per split), a
    window over a file's splits turns counts into offsets, and each line's
    number is its split's offset plus its place in the split. No task holds
    a whole file. The scan is deterministic for unchanged files, so both
    uses of the ids agree.
    """
    tagged = lines.withColumn("_mid", F.monotonically_increasing_id())
    splits = tagged.groupBy("source_file", "block").agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy("source_file").orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = splits.select("source_file", "block", "_first",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    numbered = (tagged.join(offsets, ["source_file", "block"])
                .select("source_file", "block",
                        (F.col("_before") + F.col("_mid") - F.col("_first") + 1).cast("int").alias("line_no"),
                        "line"))
    return join_quoted_lines(numbered)


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read one feed file with Spark's CSV reader: header first, every
    column as text, separator ';' when the header holds one, else ','.
    Header names come back trimmed and lower-cased.

    For a single file; folders of files whose headers differ are read with
    read_landed_files, since the CSV reader matches columns by position.
    """
    header = spark.read.text(path).limit(1).collect()
    if not header:
        raise ValueError(f"empty feed file: {path}")
    sep = ";" if ";" in header[0][0] else ","
    df = (spark.read.option("header", True).option("sep", sep).option("quote", '"')
          .option("escape", '"').option("inferSchema", False).option("multiLine", True).csv(path))
    return df.toDF(*[c.strip().lower() for c in df.columns])


def select_daily_feed(lines: DataFrame, day: _dt.date | str) -> DataFrame:
    """All lines of the files named for `day`, in any folder.

    `day` must be a real calendar date (a date, or text 'YYYY-MM-DD' or
    'YYYYMMDD'); raises ValueError otherwise, and FileNotFoundError when no
    file carries that date.
    """
    day = parse_feed_day(day)
    picked = lines.where(feed_date("source_file") == F.lit(day))
    if picked.limit(1).count() == 0:
        raise FileNotFoundError(f"no address feed file for {day:%Y-%m-%d} "
                                f"({FEED_FILE_PREFIX}{day:%Y%m%d}.csv)")
    return picked.select("source_file", "line_no", "line")


def parse_feed_day(day: _dt.date | str) -> _dt.date:
    """A feed day from a date or text; anything but a real date is an error."""
    if isinstance(day, _dt.datetime):
        return day.date()
    if isinstance(day, _dt.date):
        return day
    text = str(day).strip()
    shapes = ((r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"), (r"[0-9]{8}", "%Y%m%d"))
    for shape, fmt in shapes:
        if re.fullmatch(shape, text):
            try:
                return _dt.datetime.strptime(text, fmt).date()
            except ValueError:
                break
    raise ValueError(f"not a calendar date: {day!r}")


def feed_headers(lines: DataFrame) -> DataFrame:
    """One row per file from its first line.

    Columns: source_file, feed_date, separator (';' if the header holds one,
    else ','), columns (names trimmed of white space and lower-cased, in
    header order), missing and unknown (sorted), ok.
    """
    header = _no_cr(F.col("line"))
    sep = F.when(F.instr(header, ";") > 0, F.lit(";")).otherwise(F.lit(","))
    raw_names = F.when(sep == ";", F.split(header, ";")).otherwise(F.split(header, ","))
    names = F.transform(raw_names, lambda n: F.lower(strip_ws(
        F.regexp_replace(n, r'^\s*"(.*)"\s*$', "$1"))))
    required = F.array(*[F.lit(c) for c in FEED_REQUIRED_COLUMNS])
    known = F.array(*[F.lit(c) for c in FEED_REQUIRED_COLUMNS + FEED_OPTIONAL_COLUMNS])
    return (lines.where(F.col("line_no") == 1)
            .select("source_file", feed_date("source_file").alias("feed_date"),
                    sep.alias("separator"), names.alias("columns"))
            .withColumn("missing", F.array_sort(F.array_except(required, F.col("columns"))))
            .withColumn("unknown", F.array_sort(F.array_except(F.col("columns"), known)))
            .withColumn("ok", (F.size("missing") == 0) & (F.size("unknown") == 0)))


def _max_width(headers: DataFrame) -> int:
    """Widest header; a scalar, computed from one row per file."""
    width = headers.agg(F.max(F.size("columns"))).collect()[0][0]
    return max(int(width or 0), len(FEED_FIELDS))


def parse_feed_rows(lines: DataFrame, headers: DataFrame | None = None) -> DataFrame:
    """One row per non-empty data line of every file.

    Columns: source_file, line_no, feed_date, the text of id, customer_id,
    address, city, province and created_at exactly as in the file (empty
    field or absent column gives null), has_created_at (whether the file's
    header has that column) and unclosed (whether a quote stays open).

    Fields are split with from_csv: the header's separator, double-quote
    quoting with doubled quotes inside. The per-file header row is joined
    to its lines; the header side has one row per file, so adaptive
    execution broadcasts it when small.
    """
    if headers is None:
        headers = feed_headers(lines)
    width = _max_width(headers)
    schema = ", ".join(f"c{i} string" for i in range(width))
    body = _no_cr(F.col("line"))
    data = (lines.where((F.col("line_no") > 1) & (body != ""))
            .select("source_file", "line_no", body.alias("_text"), leaves_quote_open(body).alias("unclosed")))
    hdr = headers.select("source_file", "feed_date", "separator", "columns")
    joined = data.join(hdr, "source_file", "inner")
    opts = {"escape": '"', "quote": '"', "mode": "PERMISSIVE"}
    as_semi = F.from_csv(F.col("_text"), schema, {**opts, "sep": ";"})
    as_comma = F.from_csv(F.col("_text"), schema, {**opts, "sep": ","})
    parsed = F.when(F.col("separator") == ";", as_semi).otherwise(as_comma)
    fields = F.array(*[parsed[f"c{i}"] for i in range(width)])
    joined = joined.withColumn("_fields", fields)

    def pick(name: str) -> Column:
        pos = F.array_position(F.col("columns"), F.lit(name))
        return F.when(pos > 0, F.try_element_at(F.col("_fields"), pos.cast("int")))

    return joined.select(
        "source_file", "line_no", "feed_date",
        *[pick(name).alias(name) for name in FEED_FIELDS],
        F.array_contains(F.col("columns"), F.lit("created_at")).alias("has_created_at"), "unclosed")


def key_status(customer_id_text: Column | str) -> tuple[Column, Column, Column]:
    """(trimmed key text, key as bigint, reason) for a feed key.

    reason is 'EMPTY_KEY' for null or '' after trimming (the row is
    dropped), 'BAD_KEY' when it is not an optional sign and digits fitting a
    bigint (the file fails), else null.
    """
    c = F.col(customer_id_text) if isinstance(customer_id_text, str) else customer_id_text
    raw = strip_ws(c)
    key = parse_integer_key(raw)
    reason = (F.when(raw.isNull() | (raw == ""), F.lit("EMPTY_KEY"))
              .when(key.isNull(), F.lit("BAD_KEY")))
    return raw, key, reason
