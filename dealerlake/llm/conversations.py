"""The prefix trie of conversations: which openings they share, and what sharing saves.

A node stands for a sequence of first turns, and the conversations that start with
it are its members. Conversations are sorted by their turns and cut into shards.
A node whose members lie in more than one shard is a common start of the two
conversations at a border, so the borders' shared starts, a trie of a few paths a
shard, hold all such nodes. This skeleton is broadcast. Each sorted shard is then
read once and finishes all its other nodes alone, with one open node a turn in
memory; for skeleton nodes it gives partial figures, which are added up. So no
node, however common, has its members in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealerlake.session import checkpoint_root

CHUNK_IDS = 100_000  # ids that a task joins into one text
BATCH_ROWS = 20_000  # rows that a task hands over at a time

# What a shard gives. node: a skeleton node's number (null: a finished node); parent:
# that of a finished node's parent, if it is in the skeleton; ends: ids of conversations
# that end at a skeleton node, from conv_id on.
_FOUND = pa.schema([
    ("node", pa.int32()), ("parent", pa.int32()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
    ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("chars", pa.int64()),
    ("ends_sha256", pa.string()), ("ends", pa.string())])
_FOUND_SQL = ("node int, parent int, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
              "n_children bigint, n_leaves bigint, saved_tokens bigint, chars bigint, ends_sha256 string, "
              "ends string")


def gather(turns: DataFrame) -> DataFrame:
    """Conversations (conv_id, path) from turns (conv_id, turn, role, text).

    A path lists, in order, each turn's digest and its length in characters.
    Turns without a number come first; turns that repeat one are ordered by role
    and digest. A null role or text counts as empty. Turns without a conv_id
    belong to no conversation and are left out. One task holds the path, not the
    texts, of a conversation at a time.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.unhex(F.left(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256), F.lit(32)))
    listed = turns.where(F.col("conv_id").isNotNull()).groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(F.struct("turn", role.alias("role"), digest.alias("digest"),
                                             F.char_length(text).alias("chars")))).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"], t["chars"])).alias("path"))


def _shared(a: Column, b: Column) -> Column:
    """The common start of two paths; null if either is null."""
    differs = F.array_position(F.zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return F.when(differs == 0, a).otherwise(F.slice(a, F.lit(1), F.greatest(differs - 1, F.lit(0)).cast("int")))


class _Skeleton:
    """The trie of the borders' shared starts; node 0 is the root."""

    def __init__(self, paths: list[list[bytes]]):
        self.below: list[dict[bytes, int]] = [{}]
        self.above: list[list[int]] = [[0]]
        for path in paths:
            at = 0
            for turn in path:
                if turn not in self.below[at]:
                    self.below[at][turn] = len(self.below)
                    self.below.append({})
                    self.above.append([*self.above[at], len(self.above)])
                at = self.below[at][turn]


class _Open:
    """A node some of whose members have been read."""

    __slots__ = ("chars", "children", "conv_id", "convs", "ends", "leaves", "node", "saved", "turn", "waiting")

    def __init__(self, turn: bytes | None, chars: int, node: int | None):
        self.turn, self.chars, self.node = turn, chars, node
        self.conv_id, self.convs, self.children, self.leaves, self.saved = None, 0, 0, 0, 0
        self.ends: Any = [] if node is not None else None
        self.waiting: list[dict] = []  # finished children, until the smallest member is known


def _read_shard(batches: Iterator[pa.RecordBatch], below: list[dict[bytes, int]]) -> Iterator[dict]:
    """Finished nodes and partial skeleton nodes of one shard, sorted by path and conv_id."""
    stack: list[_Open] = []
    empty = hashlib.sha256().hexdigest()

    def ended(top: _Open) -> dict:
        ids, top.ends = top.ends, []
        return {"node": top.node, "conv_id": ids[0], "ends": ",".join(map(str, ids))}

    def close() -> Iterator[dict]:
        top = stack.pop()
        depth = len(stack)
        yield from ({**row, "parent_conv_id": top.conv_id} for row in top.waiting)
        row = {"conv_id": top.conv_id, "depth": depth, "n_convs": top.convs, "n_children": top.children}
        if top.node is not None:
            if top.ends:
                yield ended(top)
            yield {**row, "node": top.node, "n_leaves": top.leaves, "saved_tokens": top.saved, "chars": top.chars}
            return
        leaves = top.leaves or 1
        saved = top.saved + (top.convs - 1) * top.chars
        row |= {"n_leaves": leaves, "saved_tokens": saved,
                "ends_sha256": top.ends.hexdigest() if top.ends else empty}
        parent = stack[-1]
        parent.children += 1
        parent.leaves += leaves
        parent.saved += saved
        if parent.node is None:
            parent.waiting.append(row)
        else:
            yield {**row, "parent": parent.node}

    for batch in batches:
        for conv_id, path in zip(batch["conv_id"].to_pylist(), batch["path"].to_pylist(), strict=True):
            stack = stack or [_Open(None, 0, 0)]
            same = 1
            while same < len(stack) and same <= len(path) and stack[same].turn == path[same - 1]["digest"]:
                same += 1
            while len(stack) > same:
                yield from close()
            for turn in path[same - 1:]:
                over = stack[-1].node
                stack.append(_Open(turn["digest"], turn["chars"],
                                   None if over is None else below[over].get(turn["digest"])))
            for node in stack:
                node.convs += 1
                node.conv_id = conv_id if node.conv_id is None else min(node.conv_id, conv_id)
            last = stack[-1]
            if last.node is None:
                if last.ends:
                    last.ends.update(b",%d" % conv_id)
                else:
                    last.ends = hashlib.sha256(b"%d" % conv_id)
            else:
                last.ends.append(conv_id)
                if len(last.ends) == CHUNK_IDS:
                    yield ended(last)
    while stack:
        yield from close()


def _as_batches(rows: Iterator[dict]) -> Iterator[pa.RecordBatch]:
    ready: list[dict] = []
    for row in rows:
        ready.append(row)
        if len(ready) == BATCH_ROWS:
            yield pa.RecordBatch.from_pylist(ready, schema=_FOUND)
            ready = []
    yield pa.RecordBatch.from_pylist(ready, schema=_FOUND)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest a node over its ids, which come sorted by node and first id."""
    node, digest, done = None, None, []
    for batch in batches:
        for at, ends in zip(batch["node"].to_pylist(), batch["ends"].to_pylist(), strict=True):
            if at == node:
                digest.update(b",")
            else:
                done += [(node, digest.hexdigest())] if digest else []
                node, digest = at, hashlib.sha256()
            digest.update(ends.encode())
    done += [(node, digest.hexdigest())] if digest else []
    yield pa.RecordBatch.from_arrays([pa.array([n for n, _ in done], pa.int32()),
                                      pa.array([d for _, d in done], pa.string())], ["node", "ends_sha256"])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per trie node of conversations (conv_id, path) as `gather` gives them.

    - conv_id, depth: the node is the first `depth` turns of this conversation, the
      smallest id among its members; parent_conv_id is that of its parent (root: null)
    - n_convs, n_children: members, and nodes one turn longer
    - n_leaves: nodes without children in its subtree, itself included
    - saved_tokens: characters saved if each node of the subtree is stored, or computed,
      once instead of once a member
    - ends_sha256: digest of the ids, ascending and joined by commas, of the
      conversations that end here

    A conversation without turns (an empty path) is a member of the root alone. No
    conversations, no nodes. The ids that end at one node are hashed in order, as
    the digest asks, by one task that holds a part of them at a time.
    """
    spark = conversations.sparkSession
    checkpoint_root(spark)
    order = ["path", "conv_id"]
    sorted_shards = (conversations.select("conv_id", "path").repartitionByRange(*order).sortWithinPartitions(*order)
                     .withColumn("shard", F.spark_partition_id()).checkpoint())
    borders = (sorted_shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last"))
               .select(_shared(F.transform("first", lambda t: t["digest"]),
                               F.lag(F.transform("last", lambda t: t["digest"])).over(Window.orderBy("shard")))
                       .alias("shared")))
    skeleton = _Skeleton([r.shared for r in borders.where(F.col("shared").isNotNull()).collect()])  # one path a shard
    below = spark.sparkContext.broadcast(skeleton.below)
    found = sorted_shards.select("conv_id", "path").mapInArrow(
        lambda batches: _as_batches(_read_shard(batches, below.value)), _FOUND_SQL).checkpoint()

    ends = (found.where(F.col("ends").isNotNull()).repartition("node").sortWithinPartitions("node", "conv_id")
            .select("node", "ends").mapInArrow(_hash_ends, "node int, ends_sha256 string"))
    tops = _join_parts(found.where(F.col("node").isNotNull() & F.col("ends").isNull()), skeleton)
    tops = tops.join(ends, "node", "left").fillna(hashlib.sha256().hexdigest(), ["ends_sha256"])
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    # The skeleton has at most one path a shard, so it can be broadcast.
    over = F.broadcast(tops.select(F.col("node").alias("parent"), F.col("conv_id").alias("_over")))
    finished = found.where(F.col("node").isNull()).join(over, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("parent_conv_id", "_over"))
    return finished.select(*columns).unionByName(tops.select(*columns))


def _join_parts(parts: DataFrame, skeleton: _Skeleton) -> DataFrame:
    """Whole figures of the skeleton's nodes from those of the shards.

    A part holds what lies below its node outside the skeleton; what skeleton nodes
    add of their own is handed to all nodes above them.
    """
    paths = parts.sparkSession.createDataFrame(
        [(above[-1], above[-2] if len(above) > 1 else None, above) for above in skeleton.above],
        "node int, parent int, above array<int>")
    kids = paths.groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("kids"))
    whole = (parts.groupBy("node", "depth").agg(
        F.min("conv_id").alias("conv_id"), F.max("chars").alias("chars"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
        .join(paths, "node").join(kids, "node", "left")
        .withColumn("n_children", F.col("n_children") + F.coalesce("kids", F.lit(0)))
        .withColumn("n_leaves", F.col("n_leaves") + F.when(F.col("n_children") == 0, 1).otherwise(0))
        .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars")))
    sums = whole.select(F.explode("above").alias("node"), "n_leaves", "saved_tokens").groupBy("node").agg(
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    over = whole.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return whole.drop("n_leaves", "saved_tokens").join(sums, "node").join(over, "parent", "left")
