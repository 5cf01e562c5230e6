"""Near-duplicate documents by SimHash, searched with the pigeonring filter.

A document's fingerprint has 64 bits: each is the majority vote of that bit
over the hashes of the document's word shingles. Documents whose
fingerprints differ in few bits are linked, and linked documents form
components.

Candidates come from the pigeonring principle. Cut the 64 bits into m
segments on a ring. If two fingerprints differ in at most k bits, some
segment starts a chain in which the first l segments differ in at most
l * k / m bits together, for every l. With m = k + 1 the first segment must
be equal and the first two may differ in one bit, so a pair meets in an
equality join on two segments once that bit is flipped on one side. The
longer chains are tested on the joined pair, before its full distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealerlake.llm.texts import map_texts, read_source
from dealerlake.operators.components import connected_components
from dealerlake.session import checkpoint_root

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
_BLOCK = 1 << 15  # shingles whose bits are unpacked at a time


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as a signed 64-bit integer; 0 for a text without words.

    Words are separated by ASCII white space and compared without the case
    of A-Z. A text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for start in range(0, count, _BLOCK):
        hashes = [digest(b" ".join(words[i:i + shingle_words]), HASH_SEED)
                  for i in range(start, min(count, start + _BLOCK))]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > count).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, print) of every row of `docs`; a null text counts as empty."""

    def run(batch: pa.RecordBatch) -> dict:
        return {"doc_id": batch.column("doc_id"),
                "print": [fingerprint(t, shingle_words) for t in batch.column("text").to_pylist()]}

    return map_texts(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")),
                     run, "doc_id bigint, print bigint")


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(offset, width) of each ring segment."""
    edges = [round(i * 64 / (max_bits + 1)) for i in range(max_bits + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:], strict=False)]


def _bits(value: Column, segment: tuple[int, int]) -> Column:
    offset, width = segment
    return F.shiftrightunsigned(value, offset).bitwiseAND(F.lit((1 << width) - 1))


def similar_prints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs (a, b) of different fingerprints that differ in at most `max_bits` bits.

    `prints` has one row per distinct `print`. A pair may come out once for
    each segment that starts a valid chain.
    """
    if max_bits < 1:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).where(F.lit(False))
    ring = _segments(max_bits)
    m = len(ring)
    exact, flipped = [], []
    for i, segment in enumerate(ring):
        after = ring[(i + 1) % m]
        value = F.col("print")
        key = F.shiftleft(_bits(value, segment), after[1]).bitwiseOR(_bits(value, after))
        exact.append(F.struct(F.lit(i).alias("start"), key.alias("key")))
        flipped += [F.struct(F.lit(i).alias("start"), key.bitwiseXOR(F.lit(flip)).alias("key"))
                    for flip in (0, *(1 << b for b in range(after[1])))]
    left = prints.select(F.col("print").alias("a"), F.inline(F.array(*exact)))
    right = prints.select(F.col("print").alias("b"), F.inline(F.array(*flipped)))
    differing = F.col("a").bitwiseXOR(F.col("b"))

    def chain(start: int) -> Column:
        held = F.lit(True)
        for length in range(3, m):
            spent = sum((F.bit_count(_bits(differing, ring[(start + j) % m])) for j in range(length)),
                        F.lit(0))
            held = held & (spent <= length * max_bits // m)
        return held

    chains = F.lit(False)
    for i in range(m):
        chains = chains | ((left["start"] == i) & chain(i))
    met = (left["start"] == right["start"]) & (left["key"] == right["key"]) & (F.col("a") < F.col("b"))
    return left.join(right, met & chains & (F.bit_count(differing) <= max_bits)).select("a", "b")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """(doc_id, print, component_id) of every row of `docs`.

    component_id is the smallest doc_id reachable over links of at most
    `max_bits` differing bits, the document's own included. Equal
    fingerprints are searched once, whatever their number of copies. Rows
    without a doc_id get a fingerprint, and the component of the others in
    their group, if any. Other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    marked = fingerprints(docs, shingle_words).checkpoint()
    groups = marked.groupBy("print").agg(F.min("doc_id").alias("first_doc")).checkpoint()
    pairs = similar_prints(groups.select("print"), max_bits).distinct().select(
        F.col("a").alias("src"), F.col("b").alias("dst"))
    joined = connected_components(groups.select(F.col("print").alias("node")), pairs)
    first = joined.join(groups, joined["node"] == groups["print"]).groupBy("component").agg(
        F.min("first_doc").alias("component_id"))
    labels = (joined.join(first, joined["component"].eqNullSafe(first["component"]))
              .select(F.col("node"), "component_id"))
    # Null-safe equality keeps the join's own shuffle, so that the many
    # copies of one fingerprint can be split over tasks.
    return (marked.join(labels, marked["print"].eqNullSafe(labels["node"]))
            .select("doc_id", "print", "component_id"))


def keep_one_per_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                       max_bits: int = MAX_BITS) -> DataFrame:
    """`docs` without the near-duplicates of a document with a smaller doc_id.

    Rows that repeat a doc_id all stay or all go. Rows without one stay.
    """
    found = near_duplicates(docs, shingle_words, max_bits)
    later = found.where(F.col("doc_id") != F.col("component_id")).select(
        F.col("doc_id").alias("_later")).distinct()
    return docs.join(later, docs["doc_id"] == later["_later"], "left_anti")


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(read_source(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
                        "component_id")
