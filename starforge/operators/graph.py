"""Graph algorithms over edge DataFrames: connected components and PageRank.

Both iterate with joins and aggregations only.  Each round is cut from
its lineage with a reliable checkpoint so plans stay small and a lost
executor only repeats one round.  The driver reads one number per round
(how much changed), never the graph itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starforge.session import materialize


def _undirected(edges: DataFrame, src: str, dst: str) -> DataFrame:
    e = edges.select(F.col(src).alias("u"), F.col(dst).alias("v")).filter(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    )
    return e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def connected_components(
    nodes: DataFrame, edges: DataFrame, node: str, src: str, dst: str, max_rounds: int = 100
) -> DataFrame:
    """Label each node with the least node id of its connected component.

    Uses the alternating large-star / small-star contraction, which turns
    every component into a star centred on its least node in
    O(log^2 n) rounds.  Returns ``(node, component, size)``.
    """
    e = materialize(_undirected(edges, src, dst))
    for _ in range(max_rounds):
        # Large star: each node links its larger neighbours to its least neighbour.
        both = e.union(e.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = (
            both.filter(F.col("v") > F.col("u"))
            .join(least, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v"))
        )
        large = _undirected(large, "u", "v")
        # Small star: each node links itself and its smaller neighbours to the least of them.
        small_least = large.groupBy("v").agg(F.min("u").alias("m"))
        small = (
            large.join(small_least, "v")
            .select(F.col("u").alias("a"), F.col("m").alias("b"))
            .union(small_least.select(F.col("v").alias("a"), F.col("m").alias("b")))
        )
        nxt = materialize(_undirected(small, "a", "b"))
        changed = nxt.exceptAll(e).limit(1).count() + e.exceptAll(nxt).limit(1).count()
        e = nxt
        if changed == 0:
            break
    else:
        raise RuntimeError("connected components did not converge in {} rounds".format(max_rounds))
    # Every component is now a star whose centre is its least node.
    label = e.groupBy(F.col("v").alias("__n")).agg(F.min("u").alias("__c"))
    centre = e.select(F.col("u").alias("__n")).distinct().join(
        label, "__n", "left_anti"
    ).withColumn("__c", F.col("__n"))
    labels = label.unionByName(centre)
    all_nodes = nodes.select(F.col(node).alias("__n")).union(
        edges.select(F.col(src).alias("__n"))
    ).union(edges.select(F.col(dst).alias("__n"))).filter(F.col("__n").isNotNull()).distinct()
    out = all_nodes.join(labels, "__n", "left").select(
        F.col("__n").alias(node), F.coalesce("__c", "__n").alias("component")
    )
    sizes = out.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return out.join(sizes, "component").select(node, "component", "size")


def pagerank(
    nodes: DataFrame,
    edges: DataFrame,
    node: str,
    src: str,
    dst: str,
    damping: float = 0.85,
    tol: float = 1e-9,
    max_rounds: int = 200,
) -> DataFrame:
    """Stationary PageRank of a directed graph; ranks sum to 1.

    Each node keeps ``(1 - damping) / N``, passes ``damping`` of its rank
    evenly over its out-edges, and a node without out-edges spreads its
    share evenly over all ``N`` nodes.  Iterates until the L1 change is
    below ``tol``.  Returns ``(node, rank)``.

    Nodes without out-edges give nothing along edges, and what they spread is
    what the others lack to a sum of 1.  So the rounds move only numbered
    links between nodes with out-edges; a last round ranks every node.
    """
    e = materialize(
        edges.select(F.col(src).alias("s"), F.col(dst).alias("d"))
        .filter(F.col("s").isNotNull() & F.col("d").isNotNull())
        .distinct()
    )
    all_nodes = materialize(
        nodes.select(F.col(node).alias("n"))
        .union(e.select(F.col("s").alias("n")))
        .union(e.select(F.col("d").alias("n")))
        .filter(F.col("n").isNotNull())
        .distinct()
        .withColumn("id", F.monotonically_increasing_id())
    )
    n = max(all_nodes.count(), 1)

    def numbered(end: str) -> DataFrame:
        return all_nodes.select(F.col("n").alias(end), F.col("id").alias(end + "_id"))

    links = materialize(
        e.join(numbered("s"), "s").join(numbered("d"), "d").select(F.col("s_id").alias("s"), F.col("d_id").alias("d"))
    )
    ranks = materialize(
        links.groupBy(F.col("s").alias("id")).agg(F.count(F.lit(1)).alias("deg")).withColumn("r", F.lit(1.0 / n))
    )
    inner = materialize(links.join(ranks.select(F.col("id").alias("d")), "d", "left_semi").select("s", "d"))

    def passed_on(to: DataFrame, along: DataFrame, held: float) -> DataFrame:
        """``to`` with the rank ``new`` that its nodes get; ``held`` is the sum of ``ranks``."""
        flow = (
            along.join(ranks.select(F.col("id").alias("s"), (F.col("r") / F.col("deg")).alias("share")), "s")
            .groupBy(F.col("d").alias("id"))
            .agg(F.sum("share").alias("inflow"))
        )
        base = (1.0 - damping * held) / n
        return to.join(flow, "id", "left").withColumn(
            "new", F.lit(base) + F.lit(damping) * F.coalesce("inflow", F.lit(0.0))
        )

    held = ranks.agg(F.sum("r")).first()[0] or 0.0
    for _ in range(max_rounds):
        nxt = materialize(passed_on(ranks, inner, held).select("id", "deg", F.col("new").alias("r"), F.col("r").alias("prev")))
        stats = nxt.agg(F.sum(F.abs(F.col("r") - F.col("prev"))).alias("delta"), F.sum("r").alias("held")).first()
        ranks, held = nxt.drop("prev"), stats["held"] or 0.0
        # The last round changes all ranks by less than twice this.
        if (stats["delta"] or 0.0) < tol / 2:
            break
    else:
        raise RuntimeError("ranks did not converge in {} rounds".format(max_rounds))
    return passed_on(all_nodes, links, held).select(F.col("n").alias(node), F.col("new").alias("rank"))
