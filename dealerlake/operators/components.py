"""Connected components of customers linked through shared vehicles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealerlake.session import checkpoint_root


def star_edges(links: DataFrame, node: str, via: str) -> DataFrame:
    """Edges (src, dst) joining every node of a `via` group to the group's
    smallest node: a star per group, linear in links, never all pairs."""
    smallest = links.groupBy(via).agg(F.min(node).alias("_hub")).withColumnRenamed(via, "_via")
    return (links.where(F.col(via).isNotNull()).join(smallest, F.col(via).eqNullSafe(F.col("_via")))
            .select(F.col(node).alias("src"), F.col("_hub").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def _canonical(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Undirected edges as distinct (lo, hi) pairs without self loops."""
    return (edges.select(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
            .where(F.col("a") != F.col("b")).distinct())


def _both_ways(edges: DataFrame) -> DataFrame:
    """Each undirected edge as (u, v) and (v, u)."""
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))


def _with_smallest(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Give each edge the smallest node around its `u`.

    Null-safe equality makes the join shuffle anew instead of keeping the
    aggregation's layout; only then can adaptive execution split a node with
    many edges over tasks.
    """
    return edges.join(smallest.withColumnRenamed("u", "_u"), F.col("u").eqNullSafe(F.col("_u")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest node around u."""
    d = _both_ways(edges)
    smallest = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return _canonical(_with_smallest(d.where(F.col("v") > F.col("u")), smallest)
                      .select(F.col("v").alias("a"), F.col("m").alias("b")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    d = _both_ways(edges).where(F.col("v") < F.col("u"))
    smallest = d.groupBy("u").agg(F.min("v").alias("m"))
    spokes = _with_smallest(d, smallest).select(F.col("v").alias("a"), F.col("m").alias("b"))
    centres = smallest.select(F.col("u").alias("a"), F.col("m").alias("b"))
    return _canonical(spokes.unionByName(centres))


def _same_edges(left: DataFrame, right: DataFrame) -> bool:
    diff = (left.withColumn("_l", F.lit(True))
            .join(right.withColumn("_r", F.lit(True)), ["a", "b"], "full")
            .where(F.col("_l").isNull() | F.col("_r").isNull()))
    return diff.limit(1).count() == 0


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id in its component.

    Alternating large-star and small-star rounds (Kiveris et al., 2014)
    rewire the edge list until every component is a star around its
    smallest node; that takes O(log^2 n) rounds where plain label
    propagation needs as many as the longest chain. Each round works on
    edges only: aggregations per node (partial, so a node with millions of
    links costs one value per task) and joins back on the node, whose
    skewed partitions adaptive execution splits. Rounds repeat until no
    edge, and so no label, changes; each round's edges are checkpointed to
    the shared checkpoint folder to cut lineage and survive lost executors.

    `nodes` has column `node`; `edges` has `src` and `dst` (undirected).
    Returns (node, component).
    """
    checkpoint_root(edges.sparkSession)
    current = _canonical(edges, "src", "dst").checkpoint(eager=True)
    while True:
        rewired = _small_star(_large_star(current)).checkpoint(eager=True)
        if _same_edges(current, rewired):
            break
        current = rewired
    d = _both_ways(current)
    labels = d.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("component"))
    return (nodes.join(labels, nodes["node"] == labels["u"], "left")
            .select("node", F.coalesce("component", "node").alias("component")))
