"""Mixing sources to target weights with a limit on repetition.

Capped water-filling: sources share the whole size by weight; a source that would repeat
its documents more than ``MAX_EPOCHS`` times stops there, and its excess goes to the others
by weight until no source is above its limit. Every document is then repeated as often as
its source needs: whole repetitions for all, and one more for a seeded choice of documents
that makes up the fraction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from replylake.session import stored

MAX_EPOCHS = 3
WEIGHTS = (1, 2, 3)
# Parts of a source, by hash, whose running sums are taken side by side.
PARTS = 4096
WORD = r"[^ \t\n\x0B\f\r]+"


def text_size(text: Column) -> Column:
    """Words between ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source with ``source`` and ``source_size``.

    Sources weigh ``weights`` in turn, in code point order, null last. Sorted by how soon they
    reach their limit, the sources before some point are at it and the rest share what
    remains by weight; running sums find that point without repeated rounds.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighed = sources.withColumn("weight", F.get(F.array(*map(F.lit, weights)), turn % len(weights)).cast("double"))
    weighed = weighed.withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
    soonest = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    before = soonest.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    rest = F.sum("weight").over(soonest.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    shared = weighed.withColumn("level", left / rest)
    shared = shared.withColumn("level", F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
    # The first source that stays within its limit sets the level for all after it.
    level = F.first("level", ignorenulls=True).over(soonest.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return shared.withColumn("level", level).select("source", "source_size", F.coalesce(
        F.least(F.col("level") * F.col("weight"), "limit"), "limit").alias("target"))


def mix_sources(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    Takes ``doc_id``, ``text``, ``source`` and the columns in ``carry``; other columns are
    ignored. Returns one row per input row: ``row``, a struct of the columns in ``carry``, and
    ``mixed``, a struct with ``size`` (words), ``source_size``, ``target`` (its source's),
    ``copies`` (0 to 3) and ``taken`` (words).

    Within a source, documents stand in an order set by the seed and their id and text. The
    extra repetition goes to those whose middle lies below the fraction of the source's
    size, so the words taken differ from the target by half a document at most. Reruns give
    the same result, up to which of several equal rows is taken. A null text has no words;
    null sources are one source.
    """
    # Source and size are needed apart from the row, whatever it carries.
    rows = stored(docs.select(
        F.struct(*carry).alias("row"), "source", text_size(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key"), F.monotonically_increasing_id().alias("id")), "mixing")
    slim = rows.select("id", "source", "size", "key", F.pmod("key", F.lit(PARTS)).alias("part"))
    parts = slim.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")))
    targets = targets.withColumnRenamed("source", "name")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("offset", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    parts = parts.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "name", F.col("part").alias("number"), "offset", "source_size", "target")

    within = Window.partitionBy("source", "part").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    placed = slim.withColumn("before", F.coalesce(F.sum("size").over(within), F.lit(0)))
    placed = placed.join(parts, F.col("source").eqNullSafe(F.col("name")) & (F.col("part") == F.col("number")))
    epochs = F.col("target") / F.greatest("source_size", F.lit(1))
    middle = F.col("offset") + F.col("before") + F.col("size") / 2
    extra = (middle < (epochs - F.floor(epochs)) * F.col("source_size")).cast("int")
    copies = (F.floor(epochs) + extra).cast("int")
    mixed = placed.withColumn("copies", copies).select("id", F.struct(
        "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken")).alias("mixed"))
    return rows.select("id", "row").join(mixed, "id").select("row", "mixed")
