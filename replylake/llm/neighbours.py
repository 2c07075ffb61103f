"""Approximate nearest neighbours by cross-polytope hashing.

A fast pseudo-rotation (random signs and a Hadamard transform, three times) turns each
vector, and its bucket is the signed axis nearest to it. Each table has a rotation of its
own. A query looks into the buckets of its nearest axes in every table and ranks all it
finds there by the exact inner product. How many axes that takes depends on the vectors: it is
measured on a sample of fixed size. A query that finds too few vectors meets all of them.

Equal vectors are one candidate with its smallest ids. Large buckets are cut into blocks,
and a block of queries meets a block of candidates in a task, so memory stays bounded
however many vectors share an axis.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window, functions as F, types as T

from replylake.session import stored

TABLES = 4
# Axes of a table, without their signs; a longer vector is hashed by so many of its coordinates.
AXES = 64
BLOCK = 8192
# Vectors on which the number of probes is fitted, how many of them ask, and the share of
# neighbours to find there. In the whole table neighbours are closer and found more often.
SAMPLE, SAMPLE_ASKS, SHARE = 2048, 256, 0.95


def _valid(dtype: type):
    """Ids with the vectors' bytes; without those that have no direction."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, packed = [], []
            for i, vector in enumerate(batch["vector"]):
                if vector.values is None or vector.values.null_count or not len(vector.values):
                    continue
                values = np.asarray(vector.values, dtype) + dtype(0)  # one zero only
                if np.isfinite(values).all() and values.any():
                    keep.append(i)
                    packed.append(values.tobytes())
            yield pa.RecordBatch.from_arrays([*(batch[x].take(pa.array(keep, pa.int64())) for x in ("id", "asks")),
                                              pa.array(packed, pa.binary())], names=["id", "asks", "vector"])

    return run


def _unpacked(vectors: list[bytes], dtype: type) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), dtype).reshape(len(vectors), -1).astype(np.float64)


class Rotations:
    """The pseudo-rotations of all tables, the same in every task."""

    def __init__(self, length: int, tables: int, seed: int) -> None:
        self.size = 1 << max(0, length - 1).bit_length()
        signs = np.random.Generator(np.random.PCG64(seed)).integers(0, 2, (tables, 3, self.size))
        self.signs = signs * 2.0 - 1

    def __call__(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """Coordinates along all signed axes: the positive ones, then the negative ones."""
        x = np.zeros((len(vectors), self.size))
        x[:, : vectors.shape[1]] = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        for signs in self.signs[table]:
            x *= signs
            step = 1
            while step < self.size:
                pairs = x.reshape(len(x), -1, 2, step)
                x = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(len(x), -1)
                step *= 2
        x = x[:, :AXES]
        return np.concatenate([x, -x], axis=1)


def fit_probes(vectors: np.ndarray, k: int, tables: int, seed: int) -> int:
    """The number of axes that a query must look at to find ``SHARE`` of its ``k`` neighbours."""
    turn = Rotations(vectors.shape[1], tables, seed)
    asking = vectors[:SAMPLE_ASKS]
    scores = asking @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    near = np.argsort(-scores, axis=1, kind="stable")[:, : min(k, len(vectors) - 1)]
    needed = np.full(near.shape, 2 * AXES)
    for table in range(tables):
        sides = turn(vectors, table)
        rank = np.argsort(np.argsort(-sides[: len(asking)], axis=1, kind="stable"), axis=1)
        needed = np.minimum(needed, np.take_along_axis(rank, sides.argmax(axis=1)[near], axis=1) + 1)
    return int(np.ceil(np.quantile(needed, SHARE))) if needed.size else 2 * AXES


def _buckets(dtype: type, tables: int, probes: dict[int, int], seed: int):
    """The table and axis of each vector, and the further axes that a query looks into."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rotations: dict[int, Rotations] = {}
        for batch in batches:
            data = batch["vector"].to_pylist()
            lengths = np.array([len(x) // dtype().nbytes for x in data])
            asks = np.asarray(batch["asks"].to_numpy(zero_copy_only=False), bool)
            for length in np.unique(lengths).tolist():
                rows = np.flatnonzero(lengths == length)
                turn = rotations.setdefault(length, Rotations(length, tables, seed))
                vectors = _unpacked([data[i] for i in rows], dtype)
                for table in range(tables):
                    order = np.argsort(-turn(vectors, table), axis=1, kind="stable")[:, : probes.get(length)]
                    wanted = np.zeros(order.shape, bool)
                    wanted[:, 0] = True
                    wanted[asks[rows]] = True
                    at, rank = np.nonzero(wanted)
                    n = len(at)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(n, length)), pa.array(np.full(n, table)), pa.array(order[at, rank]),
                        batch["node"].take(pa.array(rows[at])), pa.array(rank == 0), pa.array(asks[rows][at])],
                        names=["length", "table", "axis", "node", "stored", "asks"])

    return run


def _rank(dtype: type, k: int):
    """For a block of queries and a block of candidates: each query's best ``k`` candidates."""
    def run(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        names = ["query", "node", "score"]
        if not queries.num_rows or not candidates.num_rows:
            return pa.table([pa.array([], x) for x in (pa.int64(), pa.int64(), pa.float64())], names=names)
        q, c = (_unpacked(x["vector"].to_pylist(), dtype) for x in (queries, candidates))
        asking, nodes = (np.asarray(x["node"]) for x in (queries, candidates))
        order = np.argsort(np.asarray(candidates["first"]), kind="stable")  # of equal scores the smaller id comes first
        c, nodes = c[order], nodes[order]
        query, node, score = [], [], []
        for at in range(0, len(q), 256):
            scores = q[at : at + 256] @ c.T
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            # Summed in one fixed order, so that a pair has the same score in every block.
            exact = np.einsum("qd,qkd->qk", q[at : at + 256], c[best])
            query.append(np.repeat(asking[at : at + 256], best.shape[1]))
            node.append(nodes[best].ravel())
            score.append(exact.ravel())
        return pa.table([np.concatenate(x) for x in (query, node, score)], names=names)

    return run


def nearest(vectors: DataFrame, asks: Column, k: int = 20, tables: int = TABLES, probes: int | None = None,
            seed: int = 0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every row where ``asks`` holds.

    Takes ``vec_id`` and ``embedding``; other
    columns are ignored. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` (the
    inner product in double precision), nearest first, ties to the smaller id, without the
    query's own id. Rows without an id, and vectors that are null, empty, zero or hold null
    or non-finite components take no part; vectors are compared with those of their length.

    Buckets depend on direction only. Without ``probes`` a query looks at as many axes as it takes
    to find 95 of 100 true neighbours in a sample. Long vectors far from a query's direction are
    found less often. A query that finds fewer than ``k`` vectors is compared with all.
    """
    single = vectors.schema["embedding"].dataType.elementType == T.FloatType()
    dtype = np.float32 if single else np.float64
    rows = vectors.where(F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long").alias("id"), F.coalesce(asks, F.lit(False)).alias("asks"),
        F.col("embedding").cast("array<float>" if single else "array<double>").alias("vector"))
    rows = stored(rows.mapInArrow(_valid(dtype), "id long, asks boolean, vector binary").distinct(), "vectors")
    # One node for equal vectors. Only its k + 1 smallest ids can ever be returned.
    nth = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    ids = rows.select("vector", "id").distinct().withColumn("n", nth).where(F.col("n") <= k + 1)
    asked = rows.where("asks").select("vector").distinct().withColumn("asks", F.lit(True))
    nodes = ids.groupBy("vector").agg(F.min("id").alias("first"), F.collect_list("id").alias("ids"))
    nodes = stored(nodes.join(asked, "vector", "left").select(
        F.monotonically_increasing_id().alias("node"), "first", "ids", "vector",
        F.coalesce("asks", F.lit(False)).alias("asks")), "nodes")

    lengths: dict[int, list[bytes]] = {}
    for row in nodes.orderBy(F.xxhash64("vector")).select("vector").limit(SAMPLE).collect():
        lengths.setdefault(len(row["vector"]) // dtype().nbytes, []).append(bytes(row["vector"]))
    fitted = {n: probes or fit_probes(_unpacked(x, dtype), k, tables, seed) for n, x in lengths.items()}

    bucket = ["length", "table", "axis"]
    placed = stored(nodes.select("node", "vector", "asks").mapInArrow(
        _buckets(dtype, tables, fitted, seed),
        "length long, table long, axis long, node long, stored boolean, asks boolean"), "buckets")
    blocks = placed.groupBy(*bucket).agg(*(
        F.greatest(F.lit(1).cast("long"), F.ceil(F.count_if(F.col(x)) / BLOCK)).cast("long").alias(f"{x}_blocks")
        for x in ("stored", "asks")))
    placed = placed.join(blocks, bucket).join(nodes.select("node", "first", "vector"), "node")

    def side(own: str, other: str) -> GroupedData:
        """Each row in one block of its own side, once for every block of the other side."""
        block = F.pmod(F.xxhash64("node"), F.col(f"{own}_blocks")).alias(own)
        others = F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_blocks") - 1)).alias(other)
        # New names for the columns, as both sides come from one table.
        same = [F.col(x).alias(x) for x in (*bucket, "node", "first", "vector")]
        return placed.where(own).select(*same, block, others).groupBy(*bucket, "asks", "stored")

    found = side("asks", "stored").cogroup(side("stored", "asks")).applyInArrow(
        _rank(dtype, k + 1), "query long, node long, score double")
    found = stored(found.groupBy("query", "node").agg(F.max("score").alias("score")), "found")
    # Each query finds itself too.
    counts = found.join(nodes.select("node", F.size("ids").alias("n")), "node").groupBy("query").agg(F.sum("n").alias("n"))
    few = stored(counts.where(F.col("n") <= k).select(F.col("query").alias("node")), "queries-with-few")
    if not few.isEmpty():
        length = F.octet_length("vector").alias("length")
        everything = nodes.select("node", "first", "vector", length, F.spark_partition_id().alias("part"),
                                  F.floor(F.monotonically_increasing_id() % (1 << 33) / BLOCK).alias("block"))
        everything = stored(everything, "blocks")
        asking = nodes.join(few, "node").select("node", "first", "vector", length)
        by = ["length", "part", "block"]
        # New names for the columns, as both sides come from one table.
        asking = asking.join(everything.select(*(F.col(x).alias(x) for x in by)).distinct(), "length")
        rest = asking.groupBy(*by).cogroup(everything.groupBy(*by)).applyInArrow(
            _rank(dtype, k + 1), "query long, node long, score double")
        found = found.unionByName(rest).groupBy("query", "node").agg(F.max("score").alias("score"))
    found = found.join(nodes.select("node", "first", "ids"), "node")
    best = Window.partitionBy("query").orderBy(F.desc("score"), "first")
    found = found.withColumn("n", F.row_number().over(best)).where(F.col("n") <= k + 1)
    found = found.select("query", "score", F.explode("ids").alias("vec_id"))

    members = rows.where("asks").join(nodes.select("vector", F.col("node").alias("query")), "vector")
    pairs = members.select(F.col("id").alias("query_id"), "query").join(found, "query").where("query_id <> vec_id")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
