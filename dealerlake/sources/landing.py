"""Landing folders: files that arrive for the stream jobs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession


def retire_files(spark: SparkSession, paths: Iterable[str], landing_dir: str,
                 archive_dir: str) -> list[str]:
    """Move applied files from the landing folder to the archive folder,
    keeping their path below the landing folder; returns the new paths.

    Uses the Hadoop file system of each path, so it works on any storage
    Spark reads. Only files that a job has applied are passed here.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    Path = jvm.org.apache.hadoop.fs.Path
    landing_prefix = Path(landing_dir).toUri().getPath().rstrip("/") + "/"
    moved = []
    for p in paths:
        src = Path(p)
        fs = src.getFileSystem(conf)
        local = src.toUri().getPath()
        rel = local[len(landing_prefix):] if local.startswith(landing_prefix) else src.getName()
        dst = Path(f"{archive_dir.rstrip('/')}/{rel}")
        fs.mkdirs(dst.getParent())
        if fs.rename(src, dst):
            moved.append(str(dst))
    return moved
