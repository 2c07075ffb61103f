"""The processed history as a star: one table of replies and four tables of the venues, members,
events and groups they name, so that dashboards join short keys instead of scanning long text.

A key is the first half of the SHA-256 of its values. It depends on nothing else, so
tables written on different days fit together and replies need no join to get their keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from replylake.functions.schema import LAYOUT, LEAF_COLUMNS
from replylake.sources import lake

DIMENSIONS: dict[str, list[str]] = {parent: list(leaves) for parent, leaves in LAYOUT if parent}
FACTS = [leaf for parent, leaves in LAYOUT if not parent for leaf in leaves]


class NotRestored(RuntimeError):
    """The star's tables do not give the processed rows back."""


def _spelled(columns: list[str]) -> Column:
    """The values as one text that no other values give; NULL differs from empty text."""
    return F.concat(*[F.coalesce(F.concat(F.octet_length(c), F.lit(":"), F.col(c)), F.lit("-")) for c in columns])


def _key(dimension: str) -> Column:
    return F.unhex(F.left(F.sha2(_spelled(DIMENSIONS[dimension]), 256), F.lit(32))).alias(f"{dimension}_key")


def _digest(rows: DataFrame) -> tuple:
    """Number of rows and two sums of row hashes, which don't depend on the order of rows."""
    text = _spelled(LEAF_COLUMNS)
    hashes = [F.xxhash64(F.lit(seed), F.coalesce(F.col("date").cast("string"), F.lit("-")), text) for seed in (1, 2)]
    return tuple(rows.agg(F.count(F.lit(1)), *[F.sum(h.cast("decimal(20,0)")) for h in hashes]).first())


def write_star(processed: DataFrame, root: str) -> None:
    """Write ``facts`` (by ``date``, repeats included) and one table for each dimension below a new
    folder ``root``, then check that joining them gives the processed rows back."""
    keys = [_key(name) for name in DIMENSIONS]
    lake.write_days(processed.select("date", *FACTS, *keys), f"{root}/facts")
    for name, columns in DIMENSIONS.items():
        processed.select(_key(name), *columns).distinct().write.parquet(f"{root}/{name}")
    restored = read_rows(processed.sparkSession, root)
    if _digest(restored) != _digest(processed):
        raise NotRestored(f"the tables below {root} do not give the processed rows back")


def read_rows(spark: SparkSession, root: str) -> DataFrame:
    """The processed rows, joined from the five tables."""
    rows = spark.read.parquet(f"{root}/facts")
    for name in DIMENSIONS:
        rows = rows.join(spark.read.parquet(f"{root}/{name}"), f"{name}_key")
    return rows.select(*LEAF_COLUMNS, "date")


def dimension_use(spark: SparkSession, root: str) -> DataFrame:
    """Each row of the dimension tables, as ``dimension`` and ``attributes``, with the number of replies that
    point to it."""
    facts, out = spark.read.parquet(f"{root}/facts"), None
    for name, columns in DIMENSIONS.items():
        used = facts.groupBy(f"{name}_key").agg(F.count(F.lit(1)).alias("facts"))
        rows = spark.read.parquet(f"{root}/{name}").join(used, f"{name}_key", "left").select(
            F.lit(name).alias("dimension"), F.array(*columns).alias("attributes"), F.coalesce("facts", F.lit(0)).alias("facts"))
        out = rows if out is None else out.unionByName(rows)
    return out


# DuckDB statement of :func:`dimension_use` over ``processed_rsvps``.
DIMENSION_USE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS dimension, [{', '.join(columns)}] AS attributes, count(*) AS facts FROM processed_rsvps GROUP BY ALL"
    for name, columns in DIMENSIONS.items())
