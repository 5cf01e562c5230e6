"""A Merkle manifest of a table: one digest for all of it, and a proof per row.

Rows are leaves. Each group of rows (such as a source) has a tree of its own,
whose leaves stand in row order; the tops of these trees, in group order, are the
leaves of one more tree, whose top is the root. A parent is built by a slot
pivot: conditional aggregates spread its children over one column a slot.
Joined, the columns give the parent's digest; without a child's own slot they
are its siblings. So the way down needs no search for siblings, and a row can be
checked against the root with its own proof and nothing else.

Digests are SHA-256 as lowercase hexadecimal text. Runs of children are found by
position, so a group that holds most of the rows is spread like any other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.session import checkpoint_root

FANOUT = 3
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PROOF = "array<struct<before: binary, after: binary>>"
_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row's place in the low 33 bits


def leaf_digest(values: Sequence[Column]) -> Column:
    """Digest of a row: each value as its length in bytes, ':' and its text, or '-' if null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf digest and the siblings in its proof."""
    return F.aggregate(proof, leaf, lambda below, level: F.sha2(F.concat(
        F.lower(F.hex(level["before"])), below, F.lower(F.hex(level["after"]))), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings of a proof, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.lower(F.hex(
        F.concat(level["before"], level["after"])))), ""), 256)


def _placed(nodes: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """Add pos, a row's place in its tree from 0, and size, the tree's number of rows.

    Rows are cut into sorted ranges, so a large tree is spread over many tasks;
    only the row counts per range and tree are put together.
    """
    checkpoint_root(nodes.sparkSession)
    ranged = (nodes.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_at", F.monotonically_increasing_id())
              .withColumn("_range", F.shiftright("_at", _LOCAL_BITS)).checkpoint())
    runs = ranged.groupBy(tree, "_range").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_n"))
    whole = Window.partitionBy(tree)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.select(tree, "_range", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
                       F.sum("_n").over(whole).alias("size"))
    return (ranged.join(runs, [tree, "_range"])
            .withColumn("pos", F.col("_at") - F.col("_first") + F.col("_before"))
            .drop("_at", "_range", "_first", "_before"))


def _grow(nodes: DataFrame, tree: str, fanout: int) -> tuple[list[DataFrame], DataFrame]:
    """All levels of parents over nodes (tree, pos, size, node), and the trees' tops.

    `node` is a struct with a digest. Each parent holds its children in columns
    slot0, slot1, ... A tree that has come down to one node rides along unchanged
    until the tallest tree is done.
    """
    most = nodes.agg(F.max("size")).first()[0] or 0
    levels = []
    while most > 1 or not levels:
        slots = [f"slot{i}" for i in range(fanout)]
        parents = (nodes.groupBy(tree, F.expr(f"pos div {fanout}").alias("pos"))
                   .agg(F.max("size").alias("_below"),
                        *[F.max(F.when(F.col("pos") % fanout == i, F.col("node"))).alias(s)
                          for i, s in enumerate(slots)]))
        digest = F.when(F.col("_below") == 1, F.col("slot0.digest")).otherwise(
            F.sha2(F.concat_ws("", *[f"{s}.digest" for s in slots]), 256))
        parents = parents.select(
            tree, "pos", F.ceil(F.col("_below") / fanout).alias("size"), (F.col("_below") == 1).alias("alone"),
            F.struct(digest.alias("digest")).alias("node"), *slots).checkpoint()
        levels.append(parents)
        nodes = parents.select(tree, "pos", "size", "node")
        most = -(-most // fanout)
    return levels, nodes.select(tree, F.col("node.digest").alias("digest"))


def _descend(levels: list[DataFrame], proofs: DataFrame, tree: str, carried: Sequence[str]) -> DataFrame:
    """Leaves (tree, node, proof, carried columns) from the proofs (tree, proof, ...) of the trees' tops."""
    proofs = proofs.withColumn("pos", F.lit(0).cast("long"))
    for depth, parents in enumerate(reversed(levels), 1):
        slots = [c for c in parents.columns if c.startswith("slot")]

        def joined(names: list[str]) -> Column:
            return F.unhex(F.concat_ws("", *[f"{s}.digest" for s in names]))

        children = F.array(*[F.struct(
            F.lit(i).alias("slot"), F.col(s).alias("node"),
            F.struct(joined(slots[:i]).alias("before"), joined(slots[i + 1:]).alias("after")).alias("level"))
            for i, s in enumerate(slots)])
        at_leaves = depth == len(levels)
        proofs = (parents.join(proofs, [tree, "pos"])
                  .withColumn("child", F.explode(F.filter(children, lambda c: c["node"].isNotNull())))
                  .select(tree, *carried, (F.col("pos") * len(slots) + F.col("child.slot")).alias("pos"),
                          F.when(F.col("alone"), F.col("proof")).otherwise(
                              F.concat(F.array("child.level"), "proof")).cast(PROOF).alias("proof"),
                          *([F.col("child.node").alias("node")] if at_leaves else [])))
    return proofs


def manifest(rows: DataFrame, fields: Sequence[str] = FIELDS, group: str = "source", key: str = "doc_id",
             keep: Sequence[str] = (), fanout: int = FANOUT) -> DataFrame:
    """One row per input row: its key, leaf, subroot, root and proof.

    `fields` are digested in that order. Rows stand in the order of `key` within
    their group, groups in byte order; nulls come first, and a null group is a
    group. Rows that share a key are ordered by their digests, so the manifest
    doesn't depend on how the table is stored. Columns named in `keep` are handed
    on; others are left alone, whatever their names. An empty table gives an empty
    manifest.

    A proof lists, from the leaf up, the digests `before` and `after` the row's
    own in its run of children; `fold` turns it back into the root.
    """
    leaves = rows.select(
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("key"), leaf_digest([F.col(c) for c in fields]).alias("digest"),
        F.struct(*[F.col(c) for c in keep], F.lit(0).alias("_")).alias("kept"))
    checkpoint_root(rows.sparkSession)
    leaves = leaves.checkpoint()  # long texts are read once; from here on rows are short
    placed = _placed(leaves, "tree", ["tree", "key", "digest"])
    nodes = placed.select("tree", "pos", "size", F.struct("digest", "key", "kept").alias("node"))
    levels, tops = _grow(nodes, "tree", fanout)
    groups = _placed(tops.withColumn("all", F.lit(0)), "all", ["tree"])
    over, root = _grow(groups.select("all", "pos", "size", F.struct("digest", "tree").alias("node")), "all", fanout)
    start = root.select("all", F.col("digest").alias("root"), F.array().cast(PROOF).alias("proof"))
    subroots = _descend(over, start, "all", ["root"]).select(
        F.col("node.tree").alias("tree"), "root", F.col("node.digest").alias("subroot"), "proof")
    found = _descend(levels, subroots, "tree", ["subroot", "root"])
    return found.select(F.col("node.key").alias(key), F.col("node.digest").alias("leaf"), "subroot", "root",
                        "proof", *[F.col(f"node.kept.{c}").alias(c) for c in keep])
