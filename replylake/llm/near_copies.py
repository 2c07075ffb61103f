"""Near-duplicate documents by SimHash, with pigeonring filtering.

The 64 bits of a fingerprint form a ring of six segments. If two fingerprints differ in at
most two bits, some chain of five consecutive segments stays within its proportional
share of them all along: no difference in the first two segments, one at most in all five.
Four segments of that chain are therefore equal, and fingerprints meet on these: every
fingerprint has the same 15 keys, however many others there are. Only those that share a
key with another one reach the full Hamming check.

Groups are never expanded into pairs. Equal fingerprints are one node. In the full check
fingerprints meet on the values one bit away from them: two fingerprints share such a
value exactly if they differ in at most two bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from replylake.llm.words import slices
from replylake.operators.graph import connected_components
from replylake.session import stored

MAX_BITS = 2
SEGMENTS = ((0, 11), (11, 22), (22, 33), (33, 44), (44, 54), (54, 64))
UPPER = bytes(range(65, 91)), bytes(range(97, 123))


def fingerprints(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), shingle: int = 3) -> DataFrame:
    """A struct of the columns in ``carry`` as ``row``, ``doc_id``, and ``fingerprint`` (64 bits as a
    long) for each row: a bit is set if it is set
    in over half of the XXH64 values (seed 42) of the text's ``shingle``-word sequences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        lower = bytes.maketrans(*UPPER)
        for batch in batches:
            for begin, stop in slices(batch["text"]):
                part = batch.slice(begin, stop - begin)
                bits = np.zeros((stop - begin, 64), bool)
                for row, text in enumerate(part["text"].to_pylist()):
                    words = (text or "").encode().translate(lower).split()
                    if not words:
                        continue
                    size = min(shingle, len(words))
                    joined = b" ".join(words)
                    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
                    starts = [0, *(ends[: len(words) - size] + 1).tolist()]
                    hashes = np.array([xxh64_intdigest(joined[a:b], 42) for a, b in zip(
                        starts, ends[size - 1 :].tolist(), strict=True)], np.uint64)
                    ones = np.zeros(64, np.int64)
                    for at in range(0, len(hashes), 1 << 16):
                        some = hashes[at : at + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8)
                        ones += np.unpackbits(some, axis=1).sum(axis=0, dtype=np.int64)
                    bits[row] = 2 * ones > len(hashes)
                values = np.packbits(bits, axis=1).view(">i8").astype(np.int64).ravel()
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], pa.array(values)], names=[
                    "row", "doc_id", "fingerprint"])

    rows = docs.select(F.struct(*carry).alias("row"), F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(run, T.StructType([*rows.schema[:2], T.StructField("fingerprint", T.LongType())]))


def _mask(start: int, end: int) -> int:
    """The bits from ``start`` up to ``end`` as a signed 64-bit number."""
    value = (1 << end) - (1 << start)
    return value - (1 << 64) if value >> 63 else value


def _chain_keys() -> list[int]:
    """Masks of the segments that are equal on a chain: its first two and two of the next three."""
    ring = [_mask(*x) for x in SEGMENTS]
    keys = set()
    for start in range(len(ring)):
        first, second, *later = (ring[(start + i) % len(ring)] for i in range(5))
        keys |= {first | second | a | b for a, b in combinations(later, 2)}
    return sorted(keys)


def links(fps: DataFrame) -> DataFrame:
    """Edges (``src``, ``dst``) that connect exactly the distinct fingerprints ``fp`` which chains
    of differences of at most ``MAX_BITS`` bits connect."""
    keys = F.array(*(F.col("fp").bitwiseAND(F.lit(x)) for x in _chain_keys()))
    keyed = fps.select("fp", F.posexplode(keys).alias("chain", "equal"))
    shared = keyed.groupBy("chain", "equal").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    chained = keyed.join(shared.select("chain", "equal"), ["chain", "equal"], "left_semi").select("fp").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(_mask(i, i + 1)) for i in range(64)))
    near = stored(chained.select("fp", F.explode(flips).alias("flip")).select(
        "fp", F.col("fp").bitwiseXOR(F.col("flip")).alias("value")), "near")
    lowest = near.groupBy("value").agg(F.min("fp").alias("dst"), F.max("fp").alias("high")).where("dst < high")
    return near.join(lowest, "value").where("fp > dst").select(F.col("fp").alias("src"), "dst").distinct()


def near_copies(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), shingle: int = 3) -> DataFrame:
    """Group documents whose fingerprints differ in at most two bits, directly or by way of
    other documents.

    Takes ``doc_id`` (integer), ``text`` and the columns in ``carry``; other columns are
    ignored. Returns one row per input row: ``row``, a struct of the columns in ``carry``,
    ``fingerprint`` (long), ``component_id``, the smallest id of the group, and ``chosen``,
    true for one row of each group, which has that id. A-Z are lower-cased and words are
    separated by ASCII white space. A text of fewer words is one sequence; an empty or null
    text has fingerprint zero, compared like any other. Null ids are never the smallest; a
    group of nothing else has a null id.
    """
    prints = stored(fingerprints(docs, carry, shingle).withColumn("id", F.monotonically_increasing_id()), "fingerprints")
    place = F.struct(F.isnull("doc_id").alias("none"), "doc_id", "id")
    fps = stored(prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min(place).alias("first")), "distinct")
    roots = connected_components(links(fps.select("fp"))).withColumnRenamed("node", "fp")
    grouped = stored(fps.join(roots, "fp", "left").select("fp", "first", F.coalesce("component", "fp").alias("root")), "roots")
    smallest = grouped.groupBy("root").agg(F.min("first").alias("smallest"))
    groups = grouped.join(smallest, "root").select(F.col("fp").alias("fingerprint"), "smallest")
    return prints.join(groups, "fingerprint").select(
        "row", "fingerprint", F.col("smallest.doc_id").alias("component_id"), (F.col("id") == F.col("smallest.id")).alias("chosen"))
