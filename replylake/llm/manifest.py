"""A Merkle manifest of a dataset: one hash for all rows, and a proof for each row.

Every source has a tree over its rows, and one more tree over the sources gives the root.
A tree is built level by level. Runs of 16 nodes are windows, so that a source of any size
spreads over many tasks. In a run, lag and lead columns of fixed offsets, masked by slot and
run length, supply each node's siblings, and the run's first row hashes them all to the
parent. On the way back every node inherits the siblings of the nodes above it, which is all
that a proof needs.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, Window, functions as F

from replylake.session import stored

FANOUT = 16
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
PATH = "array<struct<left:string,right:string>>"


def _digest(*parts: Column) -> Column:
    return F.sha2(F.concat(*parts), 256)


def leaf_digest(**changed: Column) -> Column:
    """The hash of a row: each field as its length in bytes, a colon and its value, or ``-``."""
    texts = (changed.get(x, F.col(x)).cast("string") for x in FIELDS)
    return _digest(*(F.coalesce(F.concat(F.octet_length(x).cast("string"), F.lit(":"), x), F.lit("-")) for x in texts))


def _placed(leaves: DataFrame, order: list[str]) -> DataFrame:
    """The leaves with their ``place`` in their ``tree`` (from 0) and the tree's ``size``. They are
    sorted by range, and the places before each range are added up, so no tree is gathered."""
    by = ["tree", *order]
    ranges = stored(leaves.repartitionByRange(*by).sortWithinPartitions(*by).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "sorted-leaves")
    parts = ranges.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("tree")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("tree", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first")).alias("shift"),
                         F.sum("n").over(whole).alias("size"))
    return ranges.join(parts, ["tree", "part"]).withColumn("place", F.col("at") + F.col("shift")).drop("part", "at", "shift")


def _with_siblings(nodes: DataFrame) -> DataFrame:
    """Each node with the hashes ``left`` and ``right`` of it in its ``run``, joined."""
    run = Window.partitionBy("tree", "run").orderBy("place")
    slot, length = F.col("place") % FANOUT, F.least(F.lit(FANOUT), F.col("size") - F.col("run") * FANOUT)
    left = (F.when(slot >= i, F.lag("node", i).over(run)) for i in range(FANOUT - 1, 0, -1))
    right = (F.when(slot + i < length, F.lead("node", i).over(run)) for i in range(1, FANOUT))
    return nodes.withColumn("run", F.floor(F.col("place") / FANOUT)).select("*", F.concat_ws("", *left).alias("left"), F.concat_ws("", *right).alias("right"))


def _levels(leaves: DataFrame) -> Iterator[DataFrame]:
    """The nodes of all trees, from the leaves up to the level at which the largest tree ends."""
    nodes = leaves
    largest = leaves.agg(F.max("size")).first()[0] or 0
    yield nodes
    while largest > 1:
        parents = _with_siblings(nodes.select("tree", "place", "size", "node").where("size > 1")).where(
            F.col("place") % FANOUT == 0)
        nodes = stored(parents.select("tree", F.col("run").alias("place"), F.ceil(F.col("size") / FANOUT).alias("size"),
                                      _digest("node", "right").alias("node")), "nodes")
        largest = -(-largest // FANOUT)
        yield nodes


def _tops(levels: list[DataFrame]) -> DataFrame:
    """The last node of each tree."""
    tops = levels[0].where("size = 1").select("tree", "node")
    for nodes in levels[1:]:
        tops = tops.unionByName(nodes.where("size = 1").select("tree", "node"))
    return tops


def _proven(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``path``, their siblings level by level, and what else ``tops`` holds for
    each tree: the ``path`` above its last node and any other columns."""
    passed = [x for x in tops.columns if x != "tree"]
    above = None
    for nodes in reversed(levels):
        found = nodes.where("size = 1").join(tops, "tree")
        if above is not None:
            inner = _with_siblings(nodes.where("size > 1")).join(above, ["tree", "run"])
            own = F.array(F.struct("left", "right"))
            inner = inner.withColumn("path", F.concat(own, "path")).drop("run", "left", "right")
            found = found.unionByName(inner)
        above = found.select("tree", F.col("place").alias("run"), *passed)
    return found


def manifest(docs: DataFrame, tampered: dict[str, Column] | None = None, check: Column | None = None) -> DataFrame:
    """Hash every row into one root, and prove that the row belongs to it.

    Takes ``doc_id`` (integer), ``source``, ``lang``, ``n_chars`` and ``text``; other columns are
    ignored. Returns one row per input row: ``doc_id``, ``leaf``, ``subroot`` (of its source),
    ``root``, ``proof_sha256`` (a digest of its siblings from the leaf to the root, left to
    right), ``folded_root`` (the root as recomputed from the leaf and its siblings) and
    ``verified``, whether that is the root. To see what a change of the data does to the
    proofs, ``tampered`` gives new values of some fields for the rows where ``check`` holds:
    their roots are recomputed from the changed row.

    Leaves are ordered by id within their source, null first; rows with equal ids by
    their hash. Repeated rows are leaves of their own. A null field differs from an empty one.
    An empty table has no rows and no root.
    """
    leaf = leaf_digest()
    seen = F.when(check, leaf_digest(**tampered)) if tampered else F.lit(None).cast("string")
    # A null source comes first and is no empty one.
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    leaves = stored(docs.select(tree.alias("tree"), F.col("doc_id").cast("long").alias("doc_id"), leaf.alias("node"),
                                seen.alias("seen")), "leaves")
    levels = list(_levels(stored(_placed(leaves, ["doc_id", "node"]), "placed-leaves")))
    sources = _tops(levels).select(F.lit("").alias("tree"), F.col("tree").alias("source"), "node")
    upper = list(_levels(stored(_placed(sources, ["source"]), "placed-sources")))
    root = _tops(upper).select("tree", F.col("node").alias("root"), F.array().cast(PATH).alias("path"))
    subroots = stored(_proven(upper, root).select(
        F.col("source").alias("tree"), F.col("node").alias("subroot"), "root", "path"), "subroots")
    folded = F.aggregate("path", F.coalesce("seen", "node"), lambda node, x: _digest(x["left"], node, x["right"]))
    siblings = F.array_join(F.transform("path", lambda x: F.concat(x["left"], x["right"])), "")
    return _proven(levels, subroots).select(
        "doc_id", F.col("node").alias("leaf"), "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded.alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
