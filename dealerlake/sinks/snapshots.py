"""Versioned Parquet tables with atomic publishing.

Each write goes to a new version folder; a version becomes current only
when its row is appended to the table's manifest, a one-file Parquet
append committed by Spark's job commit. Readers take the newest version in
the manifest, so they never see a half-written table, and a refused or
failed write leaves the previous version current. Tables that belong together
are published by one row each in a manifest of their lake, appended as one
file, so readers see all new versions or none. This stands in for a
transaction on storage that has no MERGE or table format installed.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealerlake import schemas
from dealerlake.sinks.paths import path_exists, remove_folder

MANIFEST_SCHEMA = T.StructType([
    T.StructField("version", T.LongType(), False),
    T.StructField("path", T.StringType(), False),
    T.StructField("rows", T.LongType(), False),
    T.StructField("tag", T.StringType(), True),
    T.StructField("published_at", T.TimestampNTZType(), False),
])

LAKE_MANIFEST_SCHEMA = T.StructType([T.StructField("table_name", T.StringType(), False), *MANIFEST_SCHEMA])
EXPIRED_SCHEMA = T.StructType([T.StructField("version", T.LongType(), False)])


@dataclass(frozen=True)
class StagedVersion:
    """Rows written to a version folder, not yet published."""

    path: str
    tag: str | None = None
    rows: int | None = None


class SnapshotTable:
    """One logical table: version folders plus a manifest of published ones."""

    def __init__(self, spark: SparkSession, root: str,
                 schema: T.StructType | None = None,
                 partition_by: tuple[str, ...] = (), lake: Lake | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.lake = lake
        # Version folders written by this run; only these are ever deleted.
        self.made: set[str] = lake.made if lake else set()

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    @property
    def expired_path(self) -> str:
        return f"{self.root}/_expired"

    def _manifest(self) -> DataFrame | None:
        """All versions ever published, expired ones included."""
        parts = []
        if path_exists(self.spark, self.manifest_path):
            parts.append(self.spark.read.schema(MANIFEST_SCHEMA).parquet(self.manifest_path))
        if self.lake and path_exists(self.spark, self.lake.manifest_path):
            together = self.spark.read.schema(LAKE_MANIFEST_SCHEMA).parquet(self.lake.manifest_path)
            name = self.root.rpartition("/")[2]
            parts.append(together.where(F.col("table_name") == name).drop("table_name"))
        return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else None

    def current(self) -> tuple[int, str, str | None] | None:
        """(version, path, tag) of the newest published version, if any."""
        manifest = self._manifest()
        if manifest is None:
            return None
        row = manifest.orderBy(F.desc("version")).limit(1).collect()
        return (row[0]["version"], row[0]["path"], row[0]["tag"]) if row else None

    def has_tag(self, tag: str) -> bool:
        """Whether a version with this tag was already published."""
        manifest = self._manifest()
        if manifest is None:
            return False
        return manifest.where(F.col("tag") == tag).limit(1).count() > 0

    def read(self) -> DataFrame | None:
        """The current version, or None before the first publish."""
        cur = self.current()
        if cur is None:
            return None
        return self.spark.read.parquet(cur[1])

    def versions(self) -> dict[int, str]:
        """Number and folder of every version that can be read, oldest first."""
        manifest = self._manifest()
        if manifest is None:
            return {}
        if path_exists(self.spark, self.expired_path):
            expired = self.spark.read.schema(EXPIRED_SCHEMA).parquet(self.expired_path)
            manifest = manifest.join(expired, "version", "left_anti")
        return {r.version: r.path for r in manifest.orderBy("version").select("version", "path").collect()}

    def read_version(self, version: int) -> DataFrame:
        """An earlier version; a KeyError if it never was or has expired."""
        return self.spark.read.parquet(self.versions()[version])

    def expire(self, keep: int = 3, in_use: Collection[int] = ()) -> list[str]:
        """Remove all versions but the newest `keep` and those in use.

        They can no longer be read from then on, and the folders that this run
        wrote are deleted. Folders from earlier runs are not: they are returned,
        for an operator to delete.
        """
        if keep < 1:
            raise ValueError("the current version always stays: keep at least 1")
        versions = self.versions()
        old = [v for v in list(versions)[:-keep] if v not in in_use]
        if not old:
            return []
        (self.spark.createDataFrame([(v,) for v in old], EXPIRED_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.expired_path))
        own = [versions[v] for v in old if versions[v] in self.made]
        for path in own:
            remove_folder(self.spark, path)
            self.made.discard(path)
        return [versions[v] for v in old if versions[v] not in own]

    def ensure(self) -> None:
        """Create the table, empty and typed, if it has no version yet."""
        if self.schema is None:
            raise ValueError("a table needs a declared schema to be created empty")
        if self.current() is None:
            self.write(self.spark.createDataFrame([], self.schema), tag="created")

    def stage(self, df: DataFrame, tag: str | None = None) -> StagedVersion:
        """Write rows, with the declared types, to a fresh version folder.

        The row count is observed while writing, so publishing needs no
        second pass over the data.
        """
        if self.schema is not None:
            df = schemas.conform(df, self.schema)
        path = f"{self.root}/data/{_dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        written = Observation(f"rows-{uuid.uuid4().hex[:8]}")
        if self.partition_by:
            # Files near the advisory size per partition value: neither one
            # tiny file per task and value nor one huge file for a hot value.
            df = df.hint("rebalance", *self.partition_by)
        writer = df.observe(written, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        self.made.add(path)
        writer.parquet(path)
        return StagedVersion(path, tag, int(written.get["rows"]))

    def read_staged(self, staged: StagedVersion) -> DataFrame:
        df = self.spark.read.parquet(staged.path)
        if self.schema is not None:
            df = schemas.conform(df, self.schema)
        return df

    def entry(self, staged: StagedVersion, rows: int | None = None) -> tuple:
        """The manifest row that makes a staged version the next one."""
        cur = self.current()
        if rows is None:
            rows = staged.rows
        if rows is None:
            rows = self.spark.read.parquet(staged.path).count()
        return (cur[0] + 1 if cur else 1, staged.path, int(rows), staged.tag, _dt.datetime.now().replace(tzinfo=None))

    def publish(self, staged: StagedVersion, rows: int | None = None) -> int:
        """Make a staged version current; returns its version number."""
        entry = self.entry(staged, rows)
        (self.spark.createDataFrame([entry], MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.manifest_path))
        return entry[0]

    def write(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Stage and publish in one step; returns the published rows."""
        staged = self.stage(df, tag)
        self.publish(staged)
        return self.read_staged(staged)


class Lake:
    """A folder of snapshot tables, by name."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.made: set[str] = set()

    @property
    def manifest_path(self) -> str:
        return f"{self.root}/_manifest"

    def publish_together(self, staged: Mapping[str, StagedVersion]) -> None:
        """Make staged versions of several tables current in one step."""
        entries = [(name, *self.table(name).entry(version)) for name, version in staged.items()]
        (self.spark.createDataFrame(entries, LAKE_MANIFEST_SCHEMA).coalesce(1)
         .write.mode("append").parquet(self.manifest_path))

    def table(self, name: str, schema: T.StructType | None = None,
              partition_by: tuple[str, ...] = ()) -> SnapshotTable:
        if schema is None:
            schema = schemas.DECLARED.get(name)
        return SnapshotTable(self.spark, f"{self.root}/{name}", schema, partition_by, self)
