"""The most similar groups by shared members: an exact top-k set-similarity join.

Groups with the same members are one node. Rare members show cheaply how similar the best
partners of a node are at least. A better partner must then share so many members that it
has one of the rarer ones, so only these look for partners, and only among nodes of a
fitting size. Very active members are mostly left out that way; where they are needed, their
groups meet in blocks, spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from replylake.session import stored

# Members of so few groups show at once which groups they link.
RARE = 16
# Groups of one member that meet in a task.
BLOCK = 1000


def _similarity(shared: str = "shared", size: str = "size", other_size: str = "other_size") -> Column:
    return F.col(shared) / (F.col(size) + F.col(other_size) - F.col(shared))


def _nodes(links: DataFrame, k: int) -> tuple[DataFrame, DataFrame]:
    """Groups with equal member sets (by 128 bits of hashes) as one node, named by the smallest: each
    group with its ``node`` and its place ``nth`` there, and each node with its size and the ids
    that can be listed for it."""
    groups = links.groupBy("group_id").agg(
        F.count(F.lit(1)).alias("size"), F.bit_xor(F.xxhash64("member_id")).alias("h1"),
        F.bit_xor(F.xxhash64(F.lit("set"), "member_id")).alias("h2"))
    same = ["size", "h1", "h2"]
    nodes = groups.groupBy(*same).agg(F.min("group_id").alias("node"))
    first = groups.withColumn("nth", F.row_number().over(Window.partitionBy(*same).orderBy("group_id"))).where(F.col("nth") <= k + 1)
    listed = first.groupBy(*same).agg(F.sort_array(F.collect_list("group_id")).alias("ids"))
    return groups.join(nodes, same).select("group_id", "node"), nodes.join(listed, same).select("node", "size", "ids")


def _floors(members: DataFrame, sizes: DataFrame, k: int) -> DataFrame:
    """For each node with ``k`` partners among its rare members: a similarity that its best ``k`` reach."""
    rare = members.where(F.col("degree") <= RARE).select("node", "member_id")
    pairs = rare.join(rare.select(F.col("node").alias("other"), "member_id"), "member_id").where("node <> other")
    pairs = pairs.groupBy("node", "other").agg(F.count(F.lit(1)).alias("shared"))
    pairs = pairs.join(sizes, "node").join(sizes.select(F.col("node").alias("other"), F.col("size").alias("other_size")), "other")
    nth = F.row_number().over(Window.partitionBy("node").orderBy(_similarity().desc()))
    return pairs.select("node", _similarity().alias("floor"), nth.alias("nth")).where(F.col("nth") == k).drop("nth")


def _seeking(members: DataFrame, floors: DataFrame) -> DataFrame:
    """The members by which each node looks for partners: without the most active ones, as long as
    fewer of them are left out than a partner must share."""
    members = members.join(floors, "node", "left").fillna(0.0, ["floor"])
    needed = F.greatest(F.lit(1), F.ceil(F.col("floor") * F.col("size") - 1e-6))
    active = Window.partitionBy("node").orderBy(F.desc("activity"))
    counts = members.groupBy("node", "activity", needed.alias("needed")).agg(F.count(F.lit(1)).alias("n"))
    left_out = counts.withColumn("n", F.sum("n").over(active)).where("n < needed")
    left_out = left_out.groupBy("node").agg(F.min("activity").alias("limit"))
    return members.join(left_out, "node", "left").where("limit IS NULL OR activity < limit")


def _candidates(members: DataFrame, seeking: DataFrame) -> DataFrame:
    """Pairs of nodes (``node`` < ``other``) that may be among the best of one of them."""
    blocks = F.ceil(F.col("degree") / BLOCK)

    def block(node: str) -> Column:
        return F.pmod(F.xxhash64(F.col(node)), blocks)

    every = F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))
    asking = seeking.select("member_id", "node", "size", "floor", block("node").alias("a"), every.alias("b"))
    asked = members.select("member_id", F.col("node").alias("other"), F.col("size").alias("other_size"), block("node").alias("b"),
                           every.alias("a"))
    fits = (F.col("other_size") >= F.col("floor") * F.col("size") - 1e-6) & (
        F.col("floor") * F.col("other_size") <= F.col("size") + 1e-6)
    found = asking.join(asked, ["member_id", "a", "b"]).where(fits & (F.col("node") != F.col("other")))
    return found.select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other")).distinct()


def similar_groups(df: DataFrame, k: int = 5) -> DataFrame:
    """For each group the ``k`` others with the greatest share of common members among the members of both.

    Takes ``group_id`` and ``member_id``; rows where one is NULL are left out and repeats change
    nothing. Returns ``group_id``, ``rank`` (from 1), ``similar_group_id``, ``shared_members`` and ``similarity``; ties
    go to more shared members, then to the smaller id. Groups without common members are
    not listed for each other.
    """
    links = df.where("group_id IS NOT NULL AND member_id IS NOT NULL").select("group_id", "member_id").distinct()
    links = stored(links, "group-members")
    groups, nodes = (stored(x, "similar-nodes") for x in _nodes(links, k))
    sizes = nodes.select("node", "size")
    members = links.withColumnRenamed("group_id", "node").join(sizes, "node")
    degrees = members.groupBy("member_id").agg(F.count(F.lit(1)).alias("degree"))
    members = members.join(degrees, "member_id").withColumn("activity", F.floor(4 * F.log2("degree")).cast("int"))
    members = stored(members, "node-members")
    pairs = stored(_candidates(members, _seeking(members, _floors(members, sizes, k))), "similar-pairs")
    # Each pair is checked by the members of its smaller node.
    other = sizes.select(F.col("node").alias("other"), F.col("size").alias("other_size"))
    pairs = pairs.join(sizes, "node").join(other, "other")
    turned = F.col("size") > F.col("other_size")
    small = pairs.select(F.when(turned, F.col("other")).otherwise(F.col("node")).alias("node"),
                         F.when(turned, F.col("node")).otherwise(F.col("other")).alias("other"))
    own = members.select("node", "member_id")
    shared = small.join(own, "node").join(own.withColumnRenamed("node", "other"), ["other", "member_id"])
    shared = shared.groupBy("node", "other").agg(F.count(F.lit(1)).alias("shared")).join(sizes, "node").join(other, "other")
    shared = stored(shared.select("node", "other", "shared", _similarity().alias("similarity")), "shared-members")
    both = shared.unionByName(shared.select(F.col("other").alias("node"), F.col("node").alias("other"), "shared", "similarity"))
    listed = nodes.select(F.col("node").alias("other"), "ids")
    order = [F.desc("similarity"), F.desc("shared"), "similar"]
    best = both.join(listed, "other").select("node", "shared", "similarity", F.explode("ids").alias("similar"))
    best = best.withColumn("nth", F.row_number().over(Window.partitionBy("node").orderBy(*order))).where(F.col("nth") <= k).drop("nth")
    equal = nodes.where(F.size("ids") > 1).select("node", F.col("size").alias("shared"), F.lit(1.0).alias("similarity"),
                                                  F.explode("ids").alias("similar"))
    found = groups.join(best.unionByName(equal), "node").where("group_id <> similar")
    rank = F.row_number().over(Window.partitionBy("group_id").orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select(
        "group_id", "rank", F.col("similar").alias("similar_group_id"), F.col("shared").alias("shared_members"), "similarity")
