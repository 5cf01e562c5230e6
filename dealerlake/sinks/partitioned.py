"""Versioned tables that rewrite only the partitions a change touches.

A version is a list of (partition, folder) entries in the table's
manifest. Publishing a change writes new folders for the touched
partitions only, then appends one manifest file listing every partition
of the new version: untouched partitions keep pointing at their old
folders. Readers take the newest version, so each version appears
atomically, and reading a few partitions reads only their folders.
"""

from __future__ import annotations

import datetime as _dt
import re
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlake import schemas
from dealerlake.sinks.paths import child_folders, path_exists

NULL_PART = "__null__"
_PART_COL = "_part"
_NOTHING = "__empty__"  # stands in the manifest for a version without partitions
_SAFE = re.compile(r"^[A-Za-z0-9_\-]+$")

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("part", T.StringType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("tag", T.StringType(), True),
    T.StructField("published_at", T.TimestampNTZType(), False),
])


class PartitionedTable:
    """A table split into partitions by the text of one column."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, part_col: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.part_col = part_col
        self.rows_written = 0  # by the last replace_parts

    def part_token(self, col: Column | None = None) -> Column:
        """The partition of a row: its partition column as text, or NULL_PART."""
        c = F.col(self.part_col) if col is None else col
        return F.coalesce(c.cast("string"), F.lit(NULL_PART))

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def _manifest(self) -> DataFrame | None:
        if not path_exists(self.spark, self.manifest_path):
            return None
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path)

    def _current_entries(self) -> tuple[int, dict[str, str]]:
        manifest = self._manifest()
        if manifest is None:
            return 0, {}
        top = manifest.agg(F.max("version")).collect()[0][0]
        if top is None:
            return 0, {}
        rows = manifest.where(F.col("version") == top).select("part", "path").collect()
        return int(top), {r["part"]: r["path"] for r in rows if r["part"] != _NOTHING}

    def has_tag(self, tag: str) -> bool:
        manifest = self._manifest()
        return manifest is not None and manifest.where(F.col("tag") == tag).limit(1).count() > 0

    def _empty(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema)

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """The current version, or only some of its partitions."""
        _, entries = self._current_entries()
        if parts is not None:
            wanted = set(parts)
            entries = {p: path for p, path in entries.items() if p in wanted}
        if not entries:
            return self._empty()
        df = self.spark.read.schema(self.schema).parquet(*sorted(entries.values()))
        return schemas.conform(df, self.schema)

    def parts_of(self, df: DataFrame) -> list[str]:
        """Partitions a frame touches; one row per partition reaches the
        driver, a count bounded by the partitioning (months, years)."""
        return [r[0] for r in df.select(self.part_token().alias("p")).distinct().collect()]

    def changed_parts(self, tag: str) -> list[str]:
        """Partitions that the version with this tag wrote anew or emptied."""
        manifest = self._manifest()
        if manifest is None:
            return []
        version = manifest.where(F.col("tag") == tag).agg(F.max("version")).collect()[0][0]
        if version is None:
            return []
        paths: dict[int, dict[str, str]] = {version: {}, version - 1: {}}
        for r in manifest.where(F.col("version").isin(version - 1, version)).collect():
            if r.part != _NOTHING:
                paths[r.version][r.part] = r.path
        old, new = paths[version - 1], paths[version]
        return sorted(p for p in {*old, *new} if old.get(p) != new.get(p))

    def replace_parts(self, df: DataFrame, parts: Iterable[str], tag: str | None = None,
                      check: Callable[[DataFrame], bool] | None = None, balance: bool = True) -> int | None:
        """Publish a version whose listed partitions hold exactly df's rows
        (df must hold rows of those partitions only); others are kept.

        With a check, the rows written are handed to it first, and None is
        returned, with nothing published, if it refuses them. Without balance, the
        rows are written as they are dealt out: this saves a shuffle of rows that
        come evenly from an aggregation and go to few partitions."""
        parts = sorted(set(parts))
        for p in parts:
            if not _SAFE.match(p):
                raise ValueError(f"partition value not usable as a folder name: {p!r}")
        stamp = f"{_dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        folder = f"{self.root}/data/{stamp}"
        rows = schemas.conform(df, self.schema).withColumn(_PART_COL, self.part_token())
        # Rebalance by partition value: adaptive execution splits a hot
        # month over several tasks and packs small months together, so files
        # come out near the advisory size instead of one per task and month.
        written = Observation()
        if balance:
            rows = rows.hint("rebalance", _PART_COL)
        (rows.observe(written, F.count(F.lit(1)).alias("rows"))
         .write.mode("errorifexists").partitionBy(_PART_COL).parquet(folder))
        self.rows_written = int(written.get["rows"])
        prefix = f"{_PART_COL}="
        filled = {name[len(prefix):] for name in child_folders(self.spark, folder)
                   if name.startswith(prefix)}
        if check and not check(self.spark.read.schema(self.schema).parquet(folder)):
            return None
        version, entries = self._current_entries()
        for p in parts:
            entries.pop(p, None)
            if p in filled:
                entries[p] = f"{folder}/{_PART_COL}={p}"
        now = _dt.datetime.now().replace(tzinfo=None)
        manifest = self.spark.createDataFrame(
            [(version + 1, p, path, tag, now) for p, path in sorted(entries.items())]
            or [(version + 1, _NOTHING, folder, tag, now)], MANIFEST_SCHEMA)
        manifest.coalesce(1).write.mode("append").parquet(self.manifest_path)
        return version + 1


class KeyedTable(PartitionedTable):
    """A table split into buckets by the hash of a key, so that a small change
    rewrites, and joins, only the buckets of the keys in it.

    The number of buckets is set when the table is first written; choose it so
    that a bucket fills at least one file of a good size.
    """

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, key: str, buckets: int = 32):
        super().__init__(spark, root, schema, key)
        existing = next(iter(self._current_entries()[1]), None)
        self.buckets = int(existing.partition("of")[2]) if existing else buckets

    def part_token(self, col: Column | None = None) -> Column:
        """The bucket of a row, such as 7of32; a null key has one too."""
        bucket = F.pmod(F.xxhash64(F.col(self.part_col) if col is None else col), F.lit(self.buckets))
        return F.concat(bucket.cast("string"), F.lit(f"of{self.buckets}"))
