"""A stored table of the latest version of every reply, kept current day by day.

The table is cut into ranges of ``rsvp_id``. Ids grow with time, so a day's replies fall
into few ranges, and only these are rewritten. The first day's volume sets how wide they are. A merge adds new versions of its ranges
and then one mark that makes them count, so readers see all of a merge or nothing.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from replylake import fs
from replylake.functions.typed import as_long
from replylake.operators.latest import STATE_COLUMNS, merge_state
from replylake.sources.lake import by_partition

MERGES = "_merges"
WIDTH = "_width"


def id_range(width: int) -> Column:
    return F.coalesce(F.floor(as_long(F.col("rsvp_id")) / F.lit(width)).cast("string"), F.lit("text"))


def table_width(day_rows: DataFrame, root: str, share: float = 0.5) -> int:
    """How many ids a range holds: by default about a quarter of those of the first day merged. It is kept with
    the table, and taken as a ``share`` of the middle half of the ids, so that odd ones don't matter."""
    kept = fs.read_text(day_rows.sparkSession, f"{root}/{WIDTH}")
    if kept is None:
        low, high = day_rows.select(F.percentile_approx(as_long(F.col("rsvp_id")), [0.25, 0.75]).alias("ids")).first()["ids"] or (0, 0)
        kept = str(max(1, int((high - low) * share)))
        fs.write_text(day_rows.sparkSession, f"{root}/{WIDTH}", kept)
    return int(kept)


def _newest(spark: SparkSession, root: str, ranges: list[str]) -> list[str]:
    """The folder with the newest complete version of each range that has one."""
    complete = {f"merge={x}" for x in fs.list_names(spark, f"{root}/{MERGES}")}
    found = ((x, complete.intersection(fs.list_dirs(spark, f"{root}/{x}"))) for x in ranges)
    return [f"{root}/{x}/{max(versions)}" for x, versions in found if versions]


def merge_day(day_rows: DataFrame, root: str, width: int | None = None) -> None:
    """Upsert processed rows into the table at ``root``: the higher-ranked version of each reply
    wins, so merging a day again changes nothing. One merge runs at a time. Give the same
    ``width`` to all merges of a table, or none."""
    spark = day_rows.sparkSession
    width = width or table_width(day_rows, root)
    touched = day_rows.where("rsvp_id IS NOT NULL").select(id_range(width).alias("range")).distinct().collect()
    folders = _newest(spark, root, [f"range={x['range']}" for x in touched])
    schema = day_rows.select(*STATE_COLUMNS).schema
    merged = merge_state(spark.read.schema(schema).parquet(*folders) if folders else None, day_rows)
    name = f"{time.time_ns():020d}"
    placed = merged.select(*STATE_COLUMNS, id_range(width).alias("range"), F.lit(name).alias("merge"))
    by_partition(placed, ("range",)).write.mode("append").partitionBy("range", "merge").parquet(root)
    fs.write_text(spark, f"{root}/{MERGES}/{name}", "")


def read_state(spark: SparkSession, root: str) -> DataFrame | None:
    """The latest version of every reply merged so far; None before the first merge."""
    folders = _newest(spark, root, [x for x in fs.list_dirs(spark, root) if x.startswith("range=")])
    return spark.read.parquet(*folders).select(*STATE_COLUMNS) if folders else None
