"""Document fingerprints against a plain Python version. All texts are made up for the tests."""

from __future__ import annotations

import struct

import numpy as np
import xxhash
from pyspark.sql import functions as F

from dealerlake.llm import syncmers

RUN, INNER = syncmers.RUN_WORDS, syncmers.INNER_WORDS


def signed(value: int) -> int:
    return value - 2**64 if value >= 2**63 else value


def chain(values: list[int], size: str = "q") -> int:
    seed = 42
    for value in values:
        seed = xxhash.xxh64_intdigest(struct.pack(f"<{size}", value), seed=seed % 2**64)
    return signed(seed)


def plain_anchors(text: str | None) -> list[tuple[int, int]]:
    hashes = [signed(xxhash.xxh64_intdigest(w.encode(), seed=42)) for w in (text or "").split()]
    if len(hashes) < RUN:
        return [(0, chain(hashes))] if hashes else []
    found = []
    for i in range(len(hashes) - RUN + 1):
        inner = [chain(hashes[j:j + INNER]) for j in range(i, i + RUN - INNER + 1)]
        if min(inner) in (inner[0], inner[-1]):
            found.append((i, chain(hashes[i:i + RUN])))
    return found


def passage(rng, words: int) -> str:
    return " ".join(f"w{i}" for i in rng.integers(5000, size=words))


def test_anchors_match_a_plain_version(spark):
    rng = np.random.default_rng(2)
    texts = [None, "", " \n", "one", "a b c d e f g", "a b c d e f g h", "x " * 50, passage(rng, 400), "é ü\t🎉 " * 9]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    found = {r.id: [tuple(a) for a in r.found] for r in frame.select("id", syncmers.anchors(F.col("text")).alias("found")).collect()}
    assert found == {i: plain_anchors(t) for i, t in enumerate(texts)}


def likenesses(spark, pairs: list[tuple[str | None, str | None]]) -> list[float]:
    frame = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(pairs)], "id long, a string, b string").select(
        "id", syncmers.fingerprint(F.col("a")).alias("a"), syncmers.fingerprint(F.col("b")).alias("b"))
    return [r.near for r in frame.select("id", syncmers.likeness(F.col("a"), F.col("b")).alias("near")).orderBy("id").collect()]


def test_a_passage_shared_by_long_texts_is_always_found(spark):
    rng = np.random.default_rng(8)
    pairs = []
    for _ in range(20):
        shared = passage(rng, 500)
        pairs.append(tuple(f"{passage(rng, int(cut))} {shared} {passage(rng, 19_500 - int(cut))}"
                           for cut in rng.integers(19_500, size=2)))
    apart = [(passage(rng, 20_000), passage(rng, 20_000)) for _ in range(3)]
    found = likenesses(spark, pairs + apart)
    assert all(0.008 < near < 0.02 for near in found[:20]) and found[20:] == [0.0] * 3


def test_anchors_must_be_equally_far_apart(spark):
    rng = np.random.default_rng(1)
    blocks = [passage(rng, 60) for _ in range(8)]
    mixed = [blocks[i] for i in (3, 0, 6, 1, 7, 4, 2, 5)]
    same, moved, none, one = likenesses(spark, [(" ".join(blocks), "\n".join(blocks)), (" ".join(blocks), " ".join(mixed)),
                                                (None, ""), ("", "word")])
    assert (same, none, one) == (1.0, 1.0, 0.0) and 0.5 < moved < 0.95


def test_odd_documents(spark, tmp_path):
    rows = [(3, None), (2, ""), (2, "a b"), (None, "c d"), (1, "e " * 30_000), (1, "e " * 30_000)]
    for name, wanted in (("some", rows), ("none", [])):
        (spark.createDataFrame(wanted, "doc_id long, text string").withColumn("prints", F.lit(1)).withColumn("next_text", F.lit(1))
         .write.parquet(f"{tmp_path}/{name}/documents.parquet"))
    found = syncmers.document_fingerprints(spark, f"{tmp_path}/some").collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(i) for i, _ in rows)
    assert len({r.fingerprint for r in found if r.doc_id == 1}) == 1
    assert syncmers.document_fingerprints(spark, f"{tmp_path}/none").count() == 0
