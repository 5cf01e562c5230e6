"""The table manifest against a plain recursive one. All rows are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from dealerlake.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
ROWS = ([(i, "big", "en", 3, f"text {i}\n") for i in range(40, 0, -1)]
        + [(i, f"s{i % 4}", None, i, "ü" * i) for i in range(10)]
        + [(7, None, "de", 1, ""), (7, None, "de", 1, ""), (7, None, "de", 1, None), (None, None, None, None, None),
           (99, "", "en", None, "x" * 200_000), (5, "Zoë", "fr", 0, "-")])


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(digests: list[str], fanout: int) -> tuple[str, list[list[tuple[str, str]]]]:
    """The top, and each leaf's siblings as (before, after) from the leaf up."""
    proofs, under = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = range(0, len(digests), fanout)
        for start in runs:
            run = digests[start:start + fanout]
            for slot, leaves in enumerate(under[start:start + fanout]):
                for i in leaves:
                    proofs[i].append(("".join(run[:slot]), "".join(run[slot + 1:])))
        under = [sum(under[s:s + fanout], []) for s in runs]
        digests = [digest("".join(digests[s:s + fanout])) for s in runs]
    return digests[0], proofs


def expected(rows, fanout: int) -> list[tuple]:
    first = lambda v: (v is not None, v or 0)
    groups = {}
    for row in sorted(rows, key=lambda r: (first(r[0]), leaf(r))):
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf(r) for r in groups[n]], fanout) for n in names]
    root, over = tree([top for top, _ in trees], fanout)
    return sorted((str(row[0]), leaf(row), top, root, str(proof + above))
                  for name, (top, proofs), above in zip(names, trees, over, strict=True)
                  for row, proof in zip(groups[name], proofs, strict=True))


@pytest.mark.parametrize("fanout", [2, 3])
def test_manifest_matches_a_recursive_one(spark, fanout):
    docs = spark.createDataFrame(ROWS, SCHEMA).select("*", *[F.lit(0).alias(c) for c in ("pos", "tree", "digest", "key")])
    found = merkle.manifest(docs.repartition(5), fanout=fanout, keep=["pos", "text"]).collect()
    assert sorted((str(r.doc_id), r.leaf, r.subroot, r.root, str([(s.before.hex(), s.after.hex()) for s in r.proof]))
                  for r in found) == expected(ROWS, fanout)
    assert sorted(str(r.text) for r in found) == sorted(str(r[4]) for r in ROWS) and {r.pos for r in found} == {0}


def test_a_proof_leads_to_the_root_for_an_unchanged_row_only(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    changed = merkle.leaf_digest([F.concat("text", F.lit(".")) if c == "text" else F.col(c) for c in merkle.FIELDS])
    found = merkle.manifest(docs.withColumn("changed", changed), keep=["changed", "text"])
    rows = found.select("root", "text", merkle.fold(F.col("leaf"), F.col("proof")).alias("same"),
                        merkle.fold(F.col("changed"), F.col("proof")).alias("other")).collect()
    assert all(r.same == r.root for r in rows)
    assert all((r.other == r.root) == (r.text is None) for r in rows)


def test_manifest_of_small_tables(spark):
    docs = spark.createDataFrame(ROWS[:1], SCHEMA)
    only = merkle.manifest(docs).collect()[0]
    assert only.leaf == only.subroot == only.root == leaf(ROWS[0]) and only.proof == []
    assert merkle.manifest(docs.limit(0)).count() == 0
