"""Previous record in offset order within a log partition, without putting a whole
log partition in one task: offsets are cut into fixed-size blocks, ordered within a
block by a window, and each block's first record is linked to the last record of
the block before it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

BLOCK = 1_000_000


def with_previous(df: DataFrame, part: str, order: str, carry: list[str], block: int = BLOCK) -> DataFrame:
    """Adds ``prev_<order>`` and ``prev_<c>`` for each carried column: the values of the
    record just before in ``order`` within ``part`` (NULL for a partition's first)."""
    blocked = df.withColumn("__b", F.floor(F.col(order) / F.lit(block)))
    w = Window.partitionBy(part, "__b").orderBy(order)
    cols = [order] + carry
    inner = blocked.select("*", *[F.lag(c).over(w).alias(f"prev_{c}") for c in cols])
    last = (blocked.groupBy(part, "__b")
            .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("__last")))
    w_blocks = Window.partitionBy(part).orderBy("__b")
    link = last.select(part, "__b", F.lag("__last").over(w_blocks).alias("__before"))
    joined = inner.join(link, [part, "__b"], "left")
    out = joined.select(
        *[c for c in df.columns],
        *[F.coalesce(F.col(f"prev_{c}"), F.when(F.col(f"prev_{order}").isNull(), F.col(f"__before.{c}")))
          .alias(f"prev_{c}") for c in cols],
    )
    return out
