"""Erasing one person's rows from the lake on request.

Only days that hold such rows are rewritten, through the same staged swap as other day
replacements. An erasure has a name of its own: run again after an interruption, it
finishes the swap that it began and deletes the rows it had moved away.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from replylake import fs
from replylake.sources import lake


class RowsLeft(RuntimeError):
    """Work folders of other interrupted runs still hold rows to erase; an operator must remove them."""


def mentions(text: Column, member: int) -> Column:
    """Whether a text has the member's number with no digit next to it. NULL has none."""
    return F.coalesce(F.regexp_like(text, F.lit(f"(?<![0-9]){int(member)}(?![0-9])")), F.lit(False))


def _read(spark: SparkSession, folders: list[str], schema: str | None, base: str) -> DataFrame:
    reader = spark.read.option("basePath", base)
    return (reader.schema(schema) if schema else reader.option("mergeSchema", "true")).parquet(*folders)


def erase_rows(spark: SparkSession, root: str, theirs: Callable[[], Column], name: str,
               schema: str | None = None) -> DataFrame:
    """Rewrite a table partitioned by ``date`` and ``batch`` without the rows for which ``theirs`` holds.

    Returns ``date``, ``removed`` and ``kept`` for each day that had such rows. Every day's rows are counted
    again in the new files before these replace it, and a day that a stream writes into
    meanwhile stops the run (:class:`~replylake.sources.lake.DayChanged`) before anything is replaced.
    """
    run = f"erase-{hashlib.sha256(name.encode()).hexdigest()[:16]}"
    lake.resume(spark, root, run)
    lake.recover(spark, root)
    left = [x for x in lake.leftovers(spark, root) if fs.count_files(spark, x)]
    left = [x for x in left if not _read(spark, [x], schema, x).where(theirs()).isEmpty()]
    if left:
        raise RowsLeft(", ".join(left))
    before = lake.day_batches(spark, root)
    counts: list = []
    if before:
        rows = _read(spark, sorted({f"{root.rstrip('/')}/{x.split('/')[0]}" for x in before}), schema, root)
        counts = rows.groupBy("date").agg(F.count_if(theirs()).alias("removed"), F.count_if(~theirs()).alias("kept")).where(
            "removed > 0").collect()
    found = spark.createDataFrame([tuple(x) for x in counts], "date date, removed long, kept long")
    if not counts:
        return found
    days = {str(x["date"]): x["kept"] for x in counts}
    folders = [f"{root.rstrip('/')}/date={d}" for d in days]
    lake.stage(_read(spark, folders, schema, root).where(~theirs()), root, run=run)
    staged = {d: 0 for d in days}
    if any(staged_days := lake.staged_days(spark, root, run)):
        new = _read(spark, [f"{root.rstrip('/')}/_staging/{run}/date={d}" for d in staged_days], schema,
                    f"{root.rstrip('/')}/_staging/{run}")
        staged |= {str(x["date"]): x["count"] for x in new.groupBy("date").count().collect()}
    if staged != days:
        raise RuntimeError(f"expected to keep {days}, staged {staged}")
    lake.finish(spark, root, run, list(days), before)
    return found


def erase_member(spark: SparkSession, raw_root: str, processed_root: str, member: int) -> DataFrame:
    """Erase all raw messages that mention a member's number, cut-off and unreadable ones too, and the
    member's processed rows. Returns ``dataset`` (raw or processed), ``date``, ``removed`` and ``kept``."""
    raw = erase_rows(spark, raw_root, lambda: mentions(F.col("value"), member), f"member {int(member)}", lake.RAW_READ_SCHEMA)
    rows = erase_rows(spark, processed_root, lambda: mentions(F.col("member_id"), member), f"member {int(member)}")
    return raw.select(F.lit("raw").alias("dataset"), "*").unionByName(rows.select(F.lit("processed").alias("dataset"), "*"))
