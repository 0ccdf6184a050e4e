"""Road chains: connected components of sites linked by predecessor and successor.

Components are found with the alternating large-star / small-star rounds of
Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014),
written as DataFrame joins and aggregations. Each round shrinks the distance
of every node to its component minimum, so the number of rounds grows with
the logarithm of the chain length, not with the chain length itself. The
edge table is checkpointed after each round to cut the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node of its neighbourhood."""
    sym = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
    m = sym.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    out = sym.join(m, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.where(F.col("u") != F.col("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(F.col("u") != F.col("v")).distinct()
    m = down.groupBy("u").agg(F.min("v").alias("m"))
    linked = down.join(m, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = m.select("u", F.col("m").alias("v"))
    return linked.unionByName(own).where(F.col("u") != F.col("v")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Component (smallest node id) of every node; ``edges`` has string columns u, v.

    Returns columns ``node``, ``component``.
    """
    current = edges.select(F.col("u").cast("string"), F.col("v").cast("string")).where(
        F.col("u").isNotNull() & F.col("v").isNotNull() & (F.col("u") != F.col("v"))
    )
    current = current.checkpoint()
    changed = 1
    while changed:
        nxt = _small_star(_large_star(current)).checkpoint()
        # Converged when the edge sets agree.
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
    # After convergence every edge points from a node to its component minimum.
    parent = current.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("component"))
    parent = parent.groupBy("node").agg(F.min("component").alias("component"))
    all_nodes = nodes.select(F.col("node").cast("string")).unionByName(
        edges.select(F.col("u").alias("node")).unionByName(edges.select(F.col("v").alias("node")))
    )
    all_nodes = all_nodes.where(F.col("node").isNotNull()).distinct()
    out = all_nodes.join(parent, "node", "left")
    return out.select("node", F.coalesce(F.col("component"), F.col("node")).alias("component"))


def site_chain_components(registry: DataFrame) -> DataFrame:
    """Sites grouped into connected road chains via predecessor and successor links."""
    site = F.col("id_meetlocatie")
    edges = registry.select(site.alias("u"), F.col("voorganger").alias("v")).unionByName(
        registry.select(site.alias("u"), F.col("opvolger").alias("v"))
    )
    edges = edges.where(F.col("v").isNotNull() & (F.col("u") != F.col("v")))
    comp = connected_components(registry.select(site.alias("node")), edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("id_meetlocatie"), "component", "component_size"
    )
