"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kwtally.session import materialize


def _stars(edges: DataFrame) -> DataFrame:
    """Points the neighbours of every node at the smallest of them.

    edges: (node, other). The minimum is pre-aggregated before its shuffle and
    joined back, so that a node with very many neighbours is no single group.
    """
    lowest = edges.groupBy("node").agg(F.min("other").alias("lowest"))
    lowest = lowest.withColumn("lowest", F.least("node", "lowest"))
    return edges.join(lowest, "node")


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in links (a, b); component is its smallest reachable node.

    Alternates two steps until nothing changes: every node's larger neighbours,
    then its smaller ones, are linked to the smallest node it knows. Null ends
    and links of a node to itself are ignored.
    """
    edges = materialize(
        links.filter("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct()
    )
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _stars(both).filter("other > node").select(F.col("other").alias("node"), F.col("lowest").alias("other"))
        small = _stars(large.distinct())
        edges = materialize(
            small.select(F.explode(F.array("node", "other")).alias("node"), F.col("lowest").alias("other"))
            .filter("node <> other")
            .distinct()
        )
        state = edges.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, other))")).first()
        if state == before:
            break
        before = state
    own = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return edges.select("node", F.col("other").alias("component")).unionByName(own)
