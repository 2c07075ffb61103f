"""Compaction of a raw day: rewrite it into few files with exactly the same rows.

The day is written to staging first, the staged row count is checked against the
day's, and only then are the folders swapped (old day to trash, staged day in, trash
deleted). Batches that arrive later stay in the day next to the compacted files, and a
stream that retries a batch already compacted skips it. An interrupted run is finished or undone by the next one, so no row is
lost or doubled. No deduplication or sorting happens.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import SparkSession, functions as F

from replylake import fs
from replylake.sources import lake

TARGET_FILE_BYTES = 512 * 1024 * 1024


class DayStillOpen(RuntimeError):
    """The day can still receive stream batches and must not be compacted yet."""


DayChanged = lake.DayChanged


def compaction_files(spark: SparkSession, raw_root: str, day: str, target_bytes: int = TARGET_FILE_BYTES) -> int:
    """Files needed to hold a day at about ``target_bytes`` each."""
    size = fs.size_bytes(spark, f"{raw_root.rstrip('/')}/date={day}")
    return max(1, math.ceil(size / target_bytes))


def compact_day(spark: SparkSession, raw_root: str, day: dt.date | str, files: int | None = None,
                today: dt.date | None = None, min_age_days: int = 1, fail_after: str | None = None) -> dict:
    """Compact one raw day. By default the output is sized by volume (about
    ``TARGET_FILE_BYTES`` per file, written by as many tasks); ``files=1`` gives one file
    per day (a single file per day, for consumers that expect one). Days younger than ``min_age_days`` are
    refused, since a running stream may still write them; a day that receives a new
    batch folder while it is compacted (message-day ingest reopening it) is left as it is
    and ``DayChanged`` raised. ``fail_after`` ("stage", "ready", "trash") stops the run at
    that point, to exercise recovery.

    Returns row count and file counts before and after."""
    d = lake.day_text(day)
    lake.recover(spark, raw_root)
    today = today or dt.datetime.now(dt.timezone.utc).date()
    if dt.date.fromisoformat(d) > today - dt.timedelta(days=min_age_days):
        raise DayStillOpen(f"{d} may still receive stream batches")
    day_dir = f"{raw_root.rstrip('/')}/date={d}"
    batches_before = lake.day_batches(spark, raw_root, [d])
    source = lake.read_day(spark, raw_root, d, raw=True)
    expected = source.count()
    files_before = fs.count_files(spark, day_dir)
    n = files if files else compaction_files(spark, raw_root, d)
    out = source.withColumn("batch", F.lit("compacted"))
    out = out.repartition(n)
    run = lake.stage(out, raw_root, balance=False)
    if fail_after == "stage":
        raise RuntimeError("stopped after staging")
    staged = spark.read.schema(lake.RAW_READ_SCHEMA).parquet(f"{raw_root.rstrip('/')}/_staging/{run}")
    got = staged.count()
    if got != expected:
        fs.delete(spark, f"{raw_root.rstrip('/')}/_staging/{run}")
        raise RuntimeError(f"staged {got} rows for {d}, expected {expected}")
    lake.hold(spark, raw_root, run, batches_before)
    lake.mark_merged(spark, raw_root, d)
    lake.mark_ready(spark, raw_root, run)
    if fail_after == "ready":
        raise RuntimeError("stopped before the swap")
    if fail_after == "trash":
        fs.rename(spark, day_dir, f"{raw_root.rstrip('/')}/_trash/{run}/date={d}")
        raise RuntimeError("stopped between the renames")
    lake.swap_days(spark, raw_root, run)
    return {"day": d, "rows": expected, "files_before": files_before, "files_after": fs.count_files(spark, day_dir)}
