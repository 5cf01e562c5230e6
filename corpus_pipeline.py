"""From raw documents to sampled training encodings.

Each stage takes (spark, docs, folder of the source tables) and returns the
documents it keeps, in the columns of the documents table; the last returns
encodings. Stages run one after another through Parquet, so that a lost
executor costs no more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm import lines, segmentations, simhash, toxicity, winnowing
from dealerlake.llm.texts import read_source
from dealerlake.session import checkpoint_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model accepts. The model learns from the source tables."""
    sample = toxicity.training_sample(read_source(spark, sf_dir, "documents"),
                                      read_source(spark, sf_dir, "labels"))
    return toxicity.drop_toxic(docs, toxicity.train(*sample))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines repeated across sites; those with nothing else go."""
    cleaned = lines.drop_spread_lines(docs)
    cleaned = cleaned.where((F.col("lines_dropped") == 0) | (F.trim("text") != "")).drop("lines_dropped")
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't hold benchmark passages."""
    return winnowing.drop_contaminated(docs, read_source(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sampled encodings of the documents that are left."""
    return segmentations.encode_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_boilerplate),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_source(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
