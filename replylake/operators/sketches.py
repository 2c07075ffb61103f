"""Mergeable distinct-count state (HyperLogLog sketches).

A sketch per (day, key) is stored as binary; any span of days is estimated by merging
the stored sketches, without rescanning rows. Sketches aggregate partially before the
shuffle, so the hot key costs no more than the long tail.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

# 2^14 registers: about 0.8% relative standard error; small sets are counted exactly.
LG_CONFIG_K = 14


def distinct_sketches(df: DataFrame, keys: Sequence[str], counted: str, name: str = "sketch") -> DataFrame:
    """One HLL sketch of the non-NULL ``counted`` values per key."""
    # Sketches skip empty strings, so every value gets a first character.
    value = F.concat(F.lit("="), F.col(counted).cast("string"))
    return df.groupBy(*keys).agg(F.hll_sketch_agg(value, LG_CONFIG_K).alias(name))


def estimate(sketch: str = "sketch") -> F.Column:
    return F.hll_sketch_estimate(F.col(sketch))


def merge_sketches(state: DataFrame, keys: Sequence[str], sketch: str = "sketch") -> DataFrame:
    """Combine stored sketches over ``keys`` (e.g. drop ``date`` to cover a period)."""
    return state.groupBy(*keys).agg(F.hll_union_agg(F.col(sketch), True).alias(sketch))
