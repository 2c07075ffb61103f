"""The lake's tables: Parquet folders partitioned by ``date``.

Layout under a lake root::

    raw/date=D/batch=<writer>          one folder per stream batch, backfill or compaction
    processed/date=D/batch=<writer>    one folder per stream batch, or batch=daily
    aggregates/<name>/date=D
    <table>/_staging, <table>/_trash   work folders (ignored by readers: leading '_')
    <table>/_merged/<batch>/date=D     stream batches whose rows other folders now hold
    <table>/_covered/<run>             records of the log that a backfill has written

Every writer of raw and processed rows adds the ``batch`` level, so a replayed stream
batch overwrites its own folder instead of appending twice, and readers drop the column. Whole days are
replaced by writing them to staging first and then swapping folders (:func:`swap_days`).
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from replylake import fs

RAW_READ_SCHEMA = "value STRING, message_date DATE, date DATE, batch STRING"


class DayNotFound(LookupError):
    """A daily job was asked for a day that has no data."""


def day_text(day: dt.date | str) -> str:
    return day.isoformat() if isinstance(day, dt.date) else str(dt.date.fromisoformat(str(day)))


def previous_day(as_of: dt.date | str | None = None) -> dt.date:
    """The day before ``as_of`` (default: today's UTC date), the default day of daily jobs."""
    if as_of is None:
        as_of = dt.datetime.now(dt.timezone.utc).date()
    return dt.date.fromisoformat(day_text(as_of)) - dt.timedelta(days=1)


def read_raw(spark: SparkSession, root: str) -> DataFrame:
    """The whole raw table: value, message_date (NULL where the writer stored none), date."""
    return spark.read.schema(RAW_READ_SCHEMA).parquet(root).drop("batch")


def read_table(spark: SparkSession, root: str) -> DataFrame:
    """A date-partitioned table, or a single Parquet dataset carrying a ``date`` column."""
    return spark.read.parquet(root).drop("batch")


def _day_dir(root: str, day: dt.date | str) -> str:
    return f"{root.rstrip('/')}/date={day_text(day)}"


def read_day(spark: SparkSession, root: str, day: dt.date | str, raw: bool = False) -> DataFrame:
    """One day of a table, with ``date``. Reads only that day's folder when the table is
    partitioned by folders, otherwise filters on ``date`` (pushed to the Parquet scan).
    Raises :class:`DayNotFound` when the day has no data."""
    d = day_text(day)
    folder = _day_dir(root, d)
    if fs.exists(spark, folder):
        reader = spark.read.option("basePath", root)
        if raw:
            reader = reader.schema(RAW_READ_SCHEMA)
        return reader.parquet(folder).drop("batch")
    if not fs.exists(spark, root):
        raise DayNotFound(f"no table at {root}")
    df = read_raw(spark, root) if raw else read_table(spark, root)
    df = df.where(F.col("date") == F.lit(d).cast("date"))
    if df.limit(1).count() == 0:
        raise DayNotFound(f"no data for {d} in {root}")
    return df


def by_partition(df: DataFrame, partition_by: tuple[str, ...]) -> DataFrame:
    """Group rows of the same partition into the same tasks before a partitioned write,
    so each task writes few folders; adaptive execution splits large days over several
    tasks and merges small ones (the ``rebalance`` hint)."""
    return df.hint("rebalance", *partition_by) if partition_by else df


def write_days(df: DataFrame, root: str, partition_by: tuple[str, ...] = ("date",)) -> None:
    """Write rows partitioned by ``partition_by``, replacing only the partitions present
    in ``df`` (dynamic overwrite: output is staged and swapped in at commit)."""
    (by_partition(df, partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(root))


# ---------------------------------------------------------------------------
# Staged replacement of whole day folders


def _staging(root: str, run: str) -> str:
    return f"{root.rstrip('/')}/_staging/{run}"


def _trash(root: str, run: str) -> str:
    return f"{root.rstrip('/')}/_trash/{run}"


READY = "_READY"


def stage(df: DataFrame, root: str, partition_by: tuple[str, ...] = ("date", "batch"),
          balance: bool = True, run: str | None = None) -> str:
    """Write ``df`` to a new staging folder of the table; returns the run name.
    ``balance=False`` keeps the input's partitioning (e.g. a chosen file count)."""
    run = run or uuid.uuid4().hex[:16]
    out = by_partition(df, partition_by[:1]) if balance else df
    out.write.mode("errorifexists").partitionBy(*partition_by).parquet(_staging(root, run))
    return run


def mark_ready(spark: SparkSession, root: str, run: str) -> None:
    """Declare a staged run complete and verified; only ready runs are swapped in."""
    fs.write_text(spark, f"{_staging(root, run)}/{READY}", run)


def staged_days(spark: SparkSession, root: str, run: str) -> list[str]:
    return [d.split("=", 1)[1] for d in fs.list_dirs(spark, _staging(root, run)) if d.startswith("date=")]


DONE = "_DONE"
# Days that a run replaces even if it has no rows for them.
DAYS = "_DAYS"
# Batch folders (date=D/batch=B) whose rows a run holds; others found in a day stay in it.
HELD = "_HELD"
MERGED = "_merged"
COVERED = "_covered"


class DayChanged(RuntimeError):
    """New batch folders reached a day while a job was replacing it; run the job again."""


def day_batches(spark: SparkSession, root: str, days: list[str] | None = None) -> set[str]:
    """The batch folders (``date=D/batch=B``) of some days, or of all."""
    folders = [f"date={d}" for d in days] if days is not None else [
        d for d in fs.list_dirs(spark, root) if d.startswith("date=")]
    return {f"{d}/{batch}" for d in folders for batch in fs.list_dirs(spark, f"{root.rstrip('/')}/{d}")}


def hold(spark: SparkSession, root: str, run: str, before: set[str]) -> None:
    """Check that the days which a run replaces still have the batches they had ``before`` it read
    its input, or drop the run and raise :class:`DayChanged`. From here on, batches that
    arrive stay in their day."""
    days = {*staged_days(spark, root, run), *(fs.read_text(spark, f"{_staging(root, run)}/{DAYS}") or "").split()}
    found = day_batches(spark, root, sorted(days))
    changed = sorted({x.split("/")[0] for x in found ^ {x for x in before if x.split("/")[0].removeprefix("date=") in days}})
    if changed:
        fs.delete(spark, _staging(root, run))
        raise DayChanged(f"{', '.join(changed)} received new batches while being replaced")
    fs.write_text(spark, f"{_staging(root, run)}/{HELD}", "\n".join(sorted(found)))


def cover(spark: SparkSession, root: str, run: str, days: list[str], offsets: list[tuple[str, int, int]]) -> None:
    """Note that a run writes all of the days' records below the given offsets (topic,
    partition, next offset), so that a stream which reaches them later leaves them out."""
    fs.write_text(spark, f"{root.rstrip('/')}/{COVERED}/{run}", json.dumps({"days": days, "offsets": offsets}))


def uncover(spark: SparkSession, root: str, run: str) -> None:
    """Take back a note of :func:`cover` whose run has not replaced anything."""
    fs.delete(spark, f"{root.rstrip('/')}/{COVERED}/{run}")


def covered(spark: SparkSession, root: str) -> dict[str, dict]:
    """What each run has noted with :func:`cover`."""
    folder = f"{root.rstrip('/')}/{COVERED}"
    notes = {run: fs.read_text(spark, f"{folder}/{run}") for run in fs.list_names(spark, folder)}
    return {run: json.loads(note) for run, note in notes.items() if note}


def without_covered(rows: DataFrame, notes: dict[str, dict]) -> DataFrame:
    """Rows (with ``topic``, ``partition``, ``offset`` and ``date``) that none of the notes covers. These
    hold one entry for each topic partition and day."""
    found = [(*x, dt.date.fromisoformat(d)) for note in notes.values() for d in note["days"] for x in note["offsets"]]
    if not found:
        return rows
    ends = rows.sparkSession.createDataFrame(found, "topic string, partition int, next long, date date")
    ends = ends.groupBy("topic", "partition", "date").agg(F.max("next").alias("next"))
    return rows.join(F.broadcast(ends), ["topic", "partition", "date"], "left").where(
        "next IS NULL OR offset >= next").select(*rows.columns)


def mark_merged(spark: SparkSession, root: str, day: str) -> None:
    """Note that the day's stream batches are about to be held by another folder, so that a
    stream that retries one after a failure does not append it again. A stream can only
    retry its last batch, so one mark for each stream is enough."""
    last: dict[str, str] = {}
    for folder in fs.list_dirs(spark, _day_dir(root, day)):
        stream, dash, _ = folder.removeprefix("batch=").rpartition("-")
        if dash:
            last[stream] = folder.removeprefix("batch=")
    for batch in last.values():
        fs.mkdirs(spark, f"{root.rstrip('/')}/{MERGED}/{batch}/date={day}")


def merged_days(spark: SparkSession, root: str, batch: str) -> list[str]:
    """Days in which another folder already holds the rows of a stream's batch."""
    return [d.removeprefix("date=") for d in fs.list_dirs(spark, f"{root.rstrip('/')}/{MERGED}/{batch}")]


def _move_in(spark: SparkSession, source: str, target: str) -> None:
    """Move a staged day into place, next to batches that arrived in the meantime."""
    if not fs.exists(spark, target):
        fs.rename(spark, source, target)
        return
    for name in fs.list_names(spark, source):
        fs.rename(spark, f"{source}/{name}", f"{target}/{name}")


def swap_days(spark: SparkSession, root: str, run: str, own: bool = True) -> list[str]:
    """Move each staged day folder of a ready run into the table, replacing the day
    whole. For each day: old folder to the run's trash, staged folder in, and batches that
    reached the old folder after the run had read it back out of the trash. When the run
    is this process's own (``own``), its trash and staging folders are then deleted;
    a run finished by :func:`recover` is only marked done, and its folders are left
    for the operator (see :func:`leftovers`). A crash between steps is finished by
    :func:`recover`, so a day is never lost. One job at a time may replace days of a table."""
    emptied = (fs.read_text(spark, f"{_staging(root, run)}/{DAYS}") or "").split()
    held = fs.read_text(spark, f"{_staging(root, run)}/{HELD}")
    days = sorted({*staged_days(spark, root, run), *emptied})
    for d in days:
        staged, old, target = f"{_staging(root, run)}/date={d}", f"{_trash(root, run)}/date={d}", _day_dir(root, d)
        if fs.exists(spark, target) and not fs.exists(spark, old) and (fs.exists(spark, staged) or d in emptied):
            fs.rename(spark, target, old)
        if fs.exists(spark, staged):
            _move_in(spark, staged, target)
        if held is not None:
            for batch in fs.list_dirs(spark, old):
                if f"date={d}/{batch}" not in held.split("\n") and not fs.exists(spark, f"{target}/{batch}"):
                    fs.rename(spark, f"{old}/{batch}", f"{target}/{batch}")
    if own:
        fs.delete(spark, _trash(root, run))
        fs.delete(spark, _staging(root, run))
    else:
        fs.write_text(spark, f"{_staging(root, run)}/{DONE}", run)
    return days


def replace_days(df: DataFrame, root: str, days: list[str], partition_by: tuple[str, ...] = ("date", "batch")) -> None:
    """Replace whole the days present in ``df`` and those in ``days``, which end up without
    rows if ``df`` has none for them. Other days stay as they are. A stream that retries a
    batch of a replaced day leaves that day out."""
    spark = df.sparkSession
    recover(spark, root)
    run = stage(df, root, partition_by)
    fs.write_text(spark, f"{_staging(root, run)}/{DAYS}", "\n".join(days))
    if "batch" in partition_by:
        for d in sorted({*days, *staged_days(spark, root, run)}):
            mark_merged(spark, root, d)
    mark_ready(spark, root, run)
    swap_days(spark, root, run)


def finish(spark: SparkSession, root: str, run: str, days: list[str], before: set[str]) -> None:
    """Put a staged and verified run in place of whole ``days``, unless they have changed since
    ``before``. Streams that retry a batch of these days leave them out."""
    fs.write_text(spark, f"{_staging(root, run)}/{DAYS}", "\n".join(days))
    hold(spark, root, run, before)
    for d in days:
        mark_merged(spark, root, d)
    mark_ready(spark, root, run)
    swap_days(spark, root, run)


def resume(spark: SparkSession, root: str, run: str) -> None:
    """Go on with a run that its job had begun under the same name: finish its swap if it was ready,
    else put its days back. Then its work folders are deleted."""
    if fs.exists(spark, f"{_staging(root, run)}/{READY}"):
        swap_days(spark, root, run)
    else:
        recover(spark, root)
        fs.delete(spark, _staging(root, run))


def recover(spark: SparkSession, root: str) -> list[str]:
    """Finish or undo swaps that an earlier run left interrupted, by renames only:
    a ready run's staged days are swapped in (a day already moved to trash is replaced
    by its staged copy); for a run that is not ready, days moved to its trash are put
    back, and the run stays open, as its job may still be writing. Nothing is deleted.
    Returns the runs that were finished."""
    finished = []
    for run in fs.list_dirs(spark, f"{root.rstrip('/')}/_staging"):
        if fs.exists(spark, f"{_staging(root, run)}/{READY}"):
            if not fs.exists(spark, f"{_staging(root, run)}/{DONE}"):
                swap_days(spark, root, run, own=False)
                finished.append(run)
            continue
        for d in fs.list_dirs(spark, _trash(root, run)):
            target = f"{root.rstrip('/')}/{d}"
            if not fs.exists(spark, target):
                fs.rename(spark, f"{_trash(root, run)}/{d}", target)
    return finished


def leftovers(spark: SparkSession, root: str) -> list[str]:
    """Work folders of interrupted runs (staging and replaced data), which readers
    ignore and an operator may remove once the table has been checked."""
    base = root.rstrip("/")
    return ([f"{base}/_staging/{r}" for r in fs.list_dirs(spark, f"{base}/_staging")]
            + [f"{base}/_trash/{r}" for r in fs.list_dirs(spark, f"{base}/_trash")])
