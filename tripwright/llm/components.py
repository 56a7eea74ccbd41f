"""Connected components of a link table, by alternating large-star and small-star steps.

Each step links a node's neighbours to the smallest of them, so a component
ends as a star around its smallest node after a few rounds. A step is an
aggregate joined back to the links: no node's neighbour list is ever gathered,
and adaptive execution can split the join of a node with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.llm.frames import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, label): the smallest node reachable from each node that has a link.

    links: columns a and b (bigint), in any direction and repeated as they
    come; links of a node to itself are ignored. No links give no rows.
    """
    edges = saved(_pointing_down(links.select("a", "b")), "links")
    state = _fingerprint(edges)
    while state[0]:
        edges = saved(_small_star(_large_star(edges)), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("label")).unionAll(
        edges.select(F.col("b").alias("node"), F.col("b").alias("label")).distinct())


def _pointing_down(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node a to its smaller node b."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest of the node and its neighbours."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    joined = edges.join(least, "a")
    return _pointing_down(joined.select(F.col("b").alias("a"), F.col("least").alias("b"))
                          .unionAll(least.select("a", F.col("least").alias("b"))))


def _fingerprint(edges: DataFrame) -> tuple:
    """Equal for equal sets of links; it stops changing when every component is a star."""
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
