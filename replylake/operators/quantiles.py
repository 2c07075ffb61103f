"""Exact quantiles per key without gathering a key's values in one task.

``percentile_disc`` or a window ordered within a key would hold all values of a key in
one task, which fails for a key carrying a third of the data. Instead the distinct
(key, value) counts are range-partitioned, so a large key spans many partitions; each
partition's running counts are offset by the totals of the partitions before it, and
the value at position ceil(q * n) is picked by a range join with the targets.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window, functions as F

from replylake.operators.partitioning import where_computed


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: str,
                    fractions: Mapping[str, float | str],
                    also: Callable[[Column, Column], Mapping[str, Column]] = lambda value, count: {}) -> DataFrame:
    """Per key group: ``n`` (non-NULL values) and, for each named fraction q, the value
    at position ceil(q * n) of the ascending values (q = 0.5 is the lower median).

    ``also`` names more aggregates, given each distinct value and how often it occurs, so
    that they need no second pass over the input. NULL keys form groups of their own. The ranked histogram is checkpointed, so the
    partition numbering used for the offsets is computed once and survives task retries.
    """
    keys = list(keys)
    values = where_computed(df.select(*keys, F.col(value).alias("__v")), F.col("__v").isNotNull())
    hist = values.groupBy(*keys, "__v").agg(F.count(F.lit(1)).alias("__c"))
    ranked = (hist.repartitionByRange(*keys, "__v")
              .withColumn("__pid", F.spark_partition_id())
              .checkpoint(eager=True))
    w_local = Window.partitionBy("__pid", *keys).orderBy("__v").rowsBetween(Window.unboundedPreceding, 0)
    local = ranked.withColumn("__cum", F.sum("__c").over(w_local))
    parts = ranked.groupBy("__pid", *keys).agg(F.sum("__c").alias("__part"))
    w_parts = Window.partitionBy(*keys).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("__offset", F.coalesce(F.sum("__part").over(w_parts), F.lit(0)))
    more = also(F.col("__v"), F.col("__c"))
    totals = ranked.groupBy(*keys).agg(F.sum("__c").alias("n"), *(column.alias(name) for name, column in more.items()))

    names = list(fractions)
    targets = totals.select(
        *keys, "n", *more,
        F.explode(F.array(*[
            F.struct(F.lit(name).alias("q"),
                     F.ceil(F.lit(Decimal(str(fractions[name]))).cast("decimal(12,9)") * F.col("n"))
                     .cast("bigint").alias("pos"))
            for name in names])).alias("t"),
    ).select(*keys, "n", *more, "t.q", "t.pos")

    located = local.alias("l").join(
        parts.alias("p"),
        [F.col("l.__pid") == F.col("p.__pid")] + [F.col(f"l.{k}").eqNullSafe(F.col(f"p.{k}")) for k in keys],
    ).select(*[F.col(f"l.{k}").alias(k) for k in keys], F.col("l.__v").alias("__v"),
             (F.col("p.__offset") + F.col("l.__cum")).alias("__hi"),
             (F.col("p.__offset") + F.col("l.__cum") - F.col("l.__c") + 1).alias("__lo"))
    picked = located.alias("a").join(
        targets.alias("t"),
        [F.col(f"a.{k}").eqNullSafe(F.col(f"t.{k}")) for k in keys]
        + [F.col("t.pos") >= F.col("a.__lo"), F.col("t.pos") <= F.col("a.__hi")],
    ).select(*[F.col(f"t.{k}").alias(k) for k in keys], "t.n", *(f"t.{x}" for x in more), "t.q", F.col("a.__v").alias("v"))
    return (picked.groupBy(*keys, "n", *more)
            .agg(*[F.max(F.when(F.col("q") == name, F.col("v"))).alias(name) for name in names]))
