"""Tags that tell which stream, and which of its batches, wrote a table version."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def query_id(spark: SparkSession, checkpoint_dir: str) -> str:
    """The id that a stream keeps in its checkpoint folder over restarts."""
    return json.loads(spark.read.text(f"{checkpoint_dir.rstrip('/')}/metadata").first()[0])["id"]


def batch_tag(spark: SparkSession, checkpoint_dir: str, batch_id: int) -> str:
    """A tag no other stream gives, though each numbers its batches from 0."""
    return f"stream-{query_id(spark, checkpoint_dir)}-batch-{batch_id}"


def refuse_other_streams(table, tag: str) -> None:
    """Fail if another stream fed the table: its rows would count twice or be lost."""
    manifest = table._manifest()
    own = tag.rpartition("-batch-")[0]
    if manifest is not None and manifest.where(
            F.col("tag").startswith("stream-") & ~F.col("tag").startswith(own)).limit(1).count():
        raise RuntimeError("this table is fed by another stream; restart that stream with its own "
                           "checkpoint folder, or start this one on a new lake folder")
