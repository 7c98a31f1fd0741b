"""Connected components by alternating stars.

Every round rewires links towards the smallest node known nearby: first each
node hands its larger neighbours to its smallest one, then its smaller
neighbours.  Distances shrink by a constant factor, so the number of rounds
grows with the logarithm of the longest chain.  Both steps are one minimum per
node, combined before the shuffle, and one join against that one-row-per-node
result, which Spark can split where a node has very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emberline.sources.tables import Scratch


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select("u", "v").unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
    # v > u and m <= u: v is handed over to m, and m keeps u through u's own pair.
    return both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.unionByName(least.select("u", F.col("m").alias("v"))).distinct()


def link_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component`` (smallest node reachable) for every node with a link.

    ``links`` holds undirected pairs in columns ``a`` and ``b``.  Pairs with a
    null and links of a node to itself are ignored, and repeated pairs count
    once; without links the result is empty.
    """
    scratch = Scratch(links.sparkSession, "links")
    low, high = F.least(a, b), F.greatest(a, b)
    edges = scratch.store(links.where(F.col(a) != F.col(b)).select(high.alias("u"), low.alias("v")).distinct())
    state = None
    while True:
        # Settled once a round changes nothing; the sum of hashes stands for the whole set of links.
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state or now[0] == 0:
            break
        state = now
        before, edges = edges, scratch.store(_small_star(_large_star(edges)))
        scratch.drop(before)
    roots = edges.select(F.col("v").alias("node")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")) \
        .unionByName(roots.select("node", F.col("node").alias("component")))


def components(edges: DataFrame, node: str = "id", value: str = "value") -> DataFrame:
    """``node``, ``component`` (smallest node in its group) and ``component_size``.

    ``edges`` holds (node, value) pairs; nodes with an equal value belong
    together, and a node with null values only is its own component.  Each
    value links its nodes to the smallest of them, so a value carried by very
    many nodes yields one link for each.
    """
    pairs = edges.where(F.col(value).isNotNull()).select(node, value)
    least = pairs.groupBy(value).agg(F.min(node).alias("_least"))
    found = link_components(pairs.join(least, value), node, "_least")
    labels = edges.select(node).distinct().join(found.withColumnRenamed("node", node), node, "left") \
        .select(node, F.coalesce("component", node).alias("component"))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select(node, "component", "component_size")


def incident_links(silver: DataFrame) -> DataFrame:
    """Components of valid ids linked by a shared incident number or call number."""
    valid = silver.where(F.col("id") != -1)
    edges = valid.select("id", F.concat(F.lit("i:"), F.col("incident_number").cast("string")).alias("value")) \
        .unionByName(valid.select("id", F.concat(F.lit("c:"), F.col("call_number").cast("string")).alias("value")))
    return components(edges)
