"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: ANSI semantics, a fixed zone so zone-less
# timestamps never shift, and adaptive execution, which measures shuffle
# output at run time to coalesce partitions, split skewed join partitions
# and switch a join to broadcast only when the measured side is small.
SESSION_DEFAULTS: dict[str, str] = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Settings read only when a session starts: checkpoint files of the label
# rounds and id assignment are removed once nothing refers to them.
STARTUP_DEFAULTS: dict[str, str] = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "dealerlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the job settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**STARTUP_DEFAULTS, **SESSION_DEFAULTS, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_settings(spark)
    return spark


def apply_job_settings(spark: SparkSession) -> None:
    """Apply the runtime settings the jobs depend on to a live session."""
    for key, value in SESSION_DEFAULTS.items():
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings can only be set at start-up
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in spark.checkpoint.dir.

    On a cluster this setting must be present. In local mode without it, a
    fresh folder is made and registered, as tests do.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if root and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    if not root:
        root = sc.getCheckpointDir()
    if root:
        return str(root).rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    root = tempfile.mkdtemp(prefix="dealerlake-ckpt-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def workspace(spark: SparkSession, lake_dir: str | None, job: str) -> str:
    """The lake folder a job writes its tables to.

    An explicit lake_dir is used as given. Otherwise each run gets a fresh
    folder under the shared checkpoint folder, so runs never interfere.
    """
    if lake_dir:
        return lake_dir.rstrip("/")
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/dealerlake/{job}-{stamp}-{uuid.uuid4().hex[:8]}"
