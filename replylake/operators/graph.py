"""Connected components, and communities of groups linked by shared members.

Components are found by star contraction: every node points its larger neighbours, then
its smaller ones, at the smallest node it knows of, until each component is one star
around its smallest node. A round is two grouped minima joined back to the edges, so a
node with very many neighbours is never gathered in one place, and the number of rounds
grows with the logarithm of the component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from replylake.functions.typed import as_long
from replylake.session import stored


def _oriented(edges: DataFrame) -> DataFrame:
    """Each edge once, from the larger to the smaller node."""
    return edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).where(
        "src <> dst").distinct()


def _are_stars(edges: DataFrame) -> bool:
    """Whether each node is either a centre or has one edge, which leads to a smaller centre."""
    ends = edges.select(F.inline(F.array(
        F.struct(F.col("src").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
        F.struct(F.col("dst").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))))
    nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
    return nodes.where("up > 1 OR (up = 1 AND down > 0)").agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """One row per node of the edges (``src``, ``dst``): ``node`` and ``component``, the
    smallest node that it is connected to. Nodes can be of any type with an order."""
    edges = stored(_oriented(edges), "components")
    while not _are_stars(edges):
        both = edges.select(F.inline(F.array(
            F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))))
        lowest = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
        large = both.where("dst > src").join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        large = _oriented(large)
        lowest = large.groupBy("src").agg(F.min("dst").alias("low"))
        small = large.join(lowest, "src").select(F.col("dst").alias("src"), F.col("low").alias("dst"))
        edges = stored(_oriented(small.unionByName(lowest.select("src", F.col("low").alias("dst")))), "components")
    return (edges.select(F.col("src").alias("node"), F.col("dst").alias("component"))
            .unionByName(edges.select(F.col("dst").alias("node"), F.col("dst").alias("component")).distinct()))


def _order_key(col: str) -> F.Column:
    """Integer ids first, in numeric order; other texts after, in text order."""
    n = as_long(F.col(col))
    return F.struct(n.isNull().alias("nonnum"), n.alias("num"), F.col(col).alias("text"))


def group_components(df: DataFrame, node: str = "group_id", via: str = "member_id") -> DataFrame:
    """One row per node: ``community`` (smallest node id of its component) and ``size``.

    Nodes that share a ``via`` value are linked to the smallest of them, so no pairs of
    nodes are formed.
    """
    nodes = df.where(F.col(node).isNotNull()).select(_order_key(node).alias("node")).distinct()
    pairs = (df.where(F.col(node).isNotNull() & F.col(via).isNotNull())
             .select(_order_key(node).alias("src"), F.col(via).alias("via")).distinct().checkpoint(eager=True))
    edges = pairs.join(pairs.groupBy("via").agg(F.min("src").alias("dst")), "via").select("src", "dst")
    labels = (nodes.join(connected_components(edges), "node", "left")
              .select("node", F.coalesce("component", "node").alias("component")).checkpoint(eager=True))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(
        F.col("node.text").alias(node), F.col("component.text").alias("community"), "size")
