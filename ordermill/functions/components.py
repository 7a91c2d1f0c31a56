"""Connected components of a graph given as an edge table, in a logarithmic number of rounds.

Alternating star contraction: each round first links every node's larger neighbours to its least neighbour, then
its smaller ones. Chains shrink geometrically, so a path of a thousand nodes takes about ten rounds, and the edge
table never grows. The loop ends when a round changes nothing; there is no limit on rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.session import respread, stored


def _link_larger(edges: DataFrame) -> DataFrame:
    """For each node, link its larger neighbours to the least of its neighbours and itself."""
    both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = respread(both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m")))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    """For each node, link itself and its smaller neighbours to the least of them."""
    least = respread(edges.groupBy("a").agg(F.min("b").alias("m")))
    neighbours = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return neighbours.union(least.select("a", F.col("m").alias("b"))).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and order-free checksum; equal for equal edge sets."""
    h = F.xxhash64("a", "b").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(h)).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges``, whose first two columns are the ends of each link.

    The component is the least node that can be reached. Links with a NULL end are ignored; a link from a node to
    itself gives a component of its own. Node types may be any that Spark can order and hash.
    """
    x, y = edges.columns[:2]
    pairs = edges.select(F.col(x).alias("a"), F.col(y).alias("b")).dropna()
    loops = pairs.where("a = b").select("a").distinct()
    now = stored(pairs.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                 "links")
    before, mark = None, _fingerprint(now)
    while mark != before and mark[0]:
        now = stored(_link_smaller(_link_larger(now)), "links")
        before, mark = mark, _fingerprint(now)
    members = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    linked = members.union(roots)
    alone = loops.select(F.col("a").alias("node"), F.col("a").alias("component")).join(linked, "node", "left_anti")
    return linked.union(alone)
