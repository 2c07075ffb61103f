"""The pipeline's jobs over a lake: backfills, the daily processing and aggregate
jobs, and runs over ranges of days. Each job takes its table roots and day as
arguments and replaces whole days, so reruns give the same result.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F

from replylake import fs
from replylake.functions.payload import flatten_payloads, message_day, utf8_text
from replylake.functions.schema import LAYOUT, LEAF_COLUMNS, Layout, leaf_names
from replylake.functions.validate import with_rejection_reason
from replylake.operators.aggregates import daily_summary, group_responses, venues_by_city, venues_by_country
from replylake.operators.partitioning import spread_rows, where_computed
from replylake.plans.maintenance import compact_day
from replylake.sources import lake
from replylake.sources.topic import handover_offsets, publish_frame, to_raw
from replylake.streaming.sinks import write_batch

AGGREGATES: dict[str, Callable[[DataFrame], DataFrame]] = {
    "groups": group_responses,
    "countries": venues_by_country,
    "cities": venues_by_city,
}


def backfill_raw(spark: SparkSession, envelopes: DataFrame, raw_root: str, start_day: str | None = None,
                 replace: str = "days", end_day: str | None = None) -> DataFrame:
    """Rebuild raw days from a bounded read of the log, filed by message day.

    ``replace="days"`` replaces whole the days present (stream batch folders included)
    and keeps the others; ``"all"`` replaces the whole table. Records before
    ``start_day`` (e.g. the partial oldest day of the log) or after ``end_day`` are not written.
    Returns the handover offsets: where a stream should start to continue the backfill.

    The offsets are fixed before writing (one row per topic partition, so the table is small and
    is broadcast), and only records below them are written, so records that reach the
    topic while the backfill runs are left to the stream. An archiving stream can run
    meanwhile: if it has written into a covered day since the offsets were fixed, nothing is
    replaced and :class:`~replylake.sources.lake.DayChanged` is raised; batches it writes
    from then on stay in their days, without the records that the backfill holds.
    """
    before = lake.day_batches(spark, raw_root)
    found = handover_offsets(envelopes).collect()
    offsets = spark.createDataFrame(found, "topic string, partition int, first_offset bigint, "
                                           "next_offset bigint, records bigint")
    bound = F.broadcast(offsets.select("topic", "partition", "next_offset"))
    envelopes = (envelopes.join(bound, ["topic", "partition"])
                 .where(F.col("offset") < F.col("next_offset")).drop("next_offset"))
    rows = to_raw(envelopes, day_from="message")
    if start_day:
        rows = rows.where(F.col("date") >= F.lit(start_day).cast("date"))
    if end_day:
        rows = rows.where(F.col("date") <= F.lit(end_day).cast("date"))
    if replace not in ("days", "all"):
        raise ValueError("replace must be 'days' or 'all'")
    lake.recover(spark, raw_root)
    run = lake.stage(rows.withColumn("batch", F.lit("backfill")), raw_root)
    days = lake.staged_days(spark, raw_root, run)
    lake.cover(spark, raw_root, run, days, [(x["topic"], x["partition"], x["next_offset"]) for x in found])
    try:
        lake.hold(spark, raw_root, run, before)
    except lake.DayChanged:
        lake.uncover(spark, raw_root, run)
        raise
    if replace == "all":
        for d in fs.list_dirs(spark, raw_root):
            if d.startswith("date=") and d.split("=", 1)[1] not in days:
                fs.rename(spark, f"{raw_root.rstrip('/')}/{d}", f"{raw_root.rstrip('/')}/_trash/{run}/{d}")
    for d in days:
        lake.mark_merged(spark, raw_root, d)
    lake.mark_ready(spark, raw_root, run)
    lake.swap_days(spark, raw_root, run)
    return offsets


def _processed(raw: DataFrame, layout: Layout = LAYOUT) -> DataFrame:
    """Raw rows as the daily jobs store them in the processed table."""
    return flatten_payloads(spread_rows(raw), "value", keep=("date",), layout=layout).withColumn("batch", F.lit("daily"))


def archive_checked(envelopes: DataFrame, raw_root: str, quarantine_root: str, batch: str) -> None:
    """Append usable records to the raw table by message day, and the others to a quarantine
    table with the first reason that applies. ``batch`` names the run; a rerun under the
    same name replaces what it wrote."""
    checked = with_rejection_reason(spread_rows(envelopes)).persist()
    try:
        bad = checked.where(F.col("reason").isNotNull())
        write_batch(bad.select("partition", "offset", "timestamp", "value", "reason", message_day(
            F.col("timestamp")).alias("date")), quarantine_root, batch)
        write_batch(to_raw(checked.where(F.col("reason").isNull()), day_from="message"), raw_root, batch)
    finally:
        checked.unpersist()


def backfill_processed(spark: SparkSession, raw_root: str, processed_root: str, replace: str = "days") -> None:
    """Parse the whole raw table into the processed table, carrying each row's day.
    Only the days present are replaced unless ``replace="all"``."""
    out = _processed(lake.read_raw(spark, raw_root))
    days = [d.removeprefix("date=") for d in fs.list_dirs(spark, processed_root) if d.startswith("date=")]
    lake.replace_days(out, processed_root, days if replace == "all" else [])


def process_day(spark: SparkSession, raw_root: str, processed_root: str, day: dt.date | str | None = None,
                as_of: dt.date | str | None = None, files: int | None = None, compact: bool = True,
                layout: Layout = LAYOUT) -> str:
    """Daily job: compact the raw day, then parse it into ``processed/date=D`` with the ``layout``'s leaves.
    The day defaults to the day before ``as_of`` (today). A missing day raises
    :class:`~replylake.sources.lake.DayNotFound` before anything is written."""
    d = lake.day_text(day) if day else lake.previous_day(as_of).isoformat()
    if compact:
        compact_day(spark, raw_root, d, files=files)
    raw = lake.read_day(spark, raw_root, d, raw=True)
    rows = _processed(raw) if layout == LAYOUT else _processed(raw, layout)
    lake.replace_days(rows, processed_root, [d])
    return d


def aggregate_day(spark: SparkSession, processed_root: str, aggregates_root: str,
                  day: dt.date | str | None = None, as_of: dt.date | str | None = None) -> str:
    """Daily job: publish the day's groups, countries and cities aggregates, each under
    ``aggregates/<name>/date=D``, replacing that day only."""
    d = lake.day_text(day) if day else lake.previous_day(as_of).isoformat()
    rows = lake.read_day(spark, processed_root, d)
    for name, build in AGGREGATES.items():
        lake.replace_days(build(rows), f"{aggregates_root.rstrip('/')}/{name}", [d], ("date",))
    return d


def backfill_aggregates(spark: SparkSession, processed_root: str, aggregates_root: str) -> DataFrame:
    """Publish the three aggregates for every day of the processed table (only those
    days are replaced). Returns rows and measure total per (date, aggregate) written."""
    rows = lake.read_table(spark, processed_root)
    summaries = []
    for name, build in AGGREGATES.items():
        path = f"{aggregates_root.rstrip('/')}/{name}"
        lake.write_days(build(rows), path)
        measure = "response_count" if name == "groups" else "venues_count"
        summaries.append(daily_summary(spark.read.parquet(path), measure, name))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    return out


def full_history(old: DataFrame, raw: DataFrame, log: DataFrame, raw_from: str, log_from: str) -> DataFrame:
    """Processed rows of all days, each day from one source: old processed rows before ``raw_from``, then raw
    rows by their message day (so those loaded after midnight return to it), and from ``log_from``
    on the log's records, which repairs what the archive lost or doubled there."""
    first, last = F.lit(raw_from).cast("date"), F.lit(log_from).cast("date")
    day = F.coalesce("message_date", "date")
    archived = raw.where((day >= first) & (day < last)).select(F.col("value"), day.alias("date"))
    logged = log.select(utf8_text(F.col("value")).alias("value"), message_day(F.col("timestamp")).alias("date")).where(
        F.col("date") >= last)
    messages = flatten_payloads(spread_rows(archived.unionByName(logged)), "value", keep=("date",))
    return old.where(F.col("date") < first).select(*LEAF_COLUMNS, "date").unionByName(messages.select(*LEAF_COLUMNS, "date"))


def rebuild_history(old: DataFrame, raw: DataFrame, log: DataFrame, processed_root: str, aggregates_root: str,
                    raw_from: str, log_from: str) -> None:
    """Write :func:`full_history` to the processed table, replacing its days whole, and publish the
    aggregates of every day. A rerun leaves the same tables."""
    rows = full_history(old, raw, log, raw_from, log_from)
    lake.replace_days(rows.withColumn("batch", F.lit("daily")), processed_root, [])
    backfill_aggregates(rows.sparkSession, processed_root, aggregates_root)


class CountsDiffer(RuntimeError):
    """Two stages of a run hold different numbers of rows."""


def extend_layout(messages: DataFrame, processed_root: str, layout: Layout) -> list[str]:
    """Add leaves that appeared later to the processed table. Of the days that ``messages`` (``value``, ``date``)
    hold, those with a value in a new leaf are parsed anew with the extended ``layout`` and
    replaced; the files of all others stay as they are. Returns the days replaced.

    If a day to replace has more or fewer rows in the table than messages, nothing is replaced and
    :class:`CountsDiffer` is raised. Read the table with :func:`read_processed`.
    """
    spark = messages.sparkSession
    new = [leaf for leaf in leaf_names(layout) if leaf not in LEAF_COLUMNS]
    parsed = _processed(messages, layout)
    carried = where_computed(parsed, F.coalesce(*new).isNotNull()).select("date").distinct().orderBy("date")
    days = [x["date"] for x in carried.collect()]
    if not days:
        return []

    def counts(df: DataFrame) -> dict:
        return dict(tuple(x) for x in df.where(F.col("date").isin(days)).groupBy("date").count().collect())

    held, given = counts(lake.read_table(spark, processed_root)), counts(messages)
    if held != given:
        raise CountsDiffer(f"processed rows {held}, messages {given}")
    lake.replace_days(_processed(messages.where(F.col("date").isin(days)), layout), processed_root, [])
    return [d.isoformat() for d in days]


def read_processed(spark: SparkSession, processed_root: str, layout: Layout = LAYOUT) -> DataFrame:
    """The processed table with the leaves of ``layout``, which are NULL on days written without them."""
    columns = ", ".join(f"{leaf} STRING" for leaf in leaf_names(layout))
    return spark.read.schema(f"{columns}, date DATE, batch STRING").parquet(processed_root).drop("batch")


PUBLISHED = "_published"


def relay_day(lines: DataFrame, send: Callable[[DataFrame, str], None], topic: str, lake_root: str,
              day: dt.date | str) -> dict[str, int]:
    """Take a day's landed relay lines (``file``, ``line_no``, ``value``) through every stage: publish each line to
    the topic, archive and parse them, and publish the day's aggregates. Returns the rows of each
    stage; if they differ, the run stops with :class:`CountsDiffer` before the aggregates.

    A rerun replaces the day in all tables. It does not publish again: a mark notes that all
    lines were sent. A run that failed while sending sends the day again.
    """
    spark, d, root = lines.sparkSession, lake.day_text(day), lake_root.rstrip("/")
    messages = publish_frame(lines, topic)
    mark = f"{root}/{PUBLISHED}/{topic}/{d}"
    if not fs.exists(spark, mark):
        send(messages, f"relay-{d}")
        fs.write_text(spark, mark, "")
    rows = messages.select(F.col("value").cast("string").alias("value"), F.lit(d).cast("date").alias("message_date"),
                           F.lit(d).cast("date").alias("date"), F.lit("relay").alias("batch"))
    lake.replace_days(rows, f"{root}/raw", [d])
    counts = {"lines": lines.count()}
    if counts["lines"]:
        process_day(spark, f"{root}/raw", f"{root}/processed", day=d, compact=False)
    for name in ("raw", "processed"):
        folder = f"{root}/{name}/date={d}"
        counts[name] = spark.read.parquet(folder).count() if fs.exists(spark, folder) else 0
    if len(set(counts.values())) > 1:
        raise CountsDiffer(f"{d}: {counts}")
    if counts["lines"]:
        aggregate_day(spark, f"{root}/processed", f"{root}/aggregates", day=d)
    return counts


def run_days(spark: SparkSession, raw_root: str, processed_root: str, aggregates_root: str,
             first_day: str, last_day: str, files: int | None = None) -> dict[str, str]:
    """Process and aggregate each day of a range. Days are independent: a failing day
    is reported and the others still run. Returns the outcome per day."""
    outcome: dict[str, str] = {}
    d = dt.date.fromisoformat(first_day)
    end = dt.date.fromisoformat(last_day)
    while d <= end:
        try:
            process_day(spark, raw_root, processed_root, day=d, files=files)
            aggregate_day(spark, processed_root, aggregates_root, day=d)
            outcome[d.isoformat()] = "ok"
        except Exception as exc:  # one failing day must not stop the others
            outcome[d.isoformat()] = f"failed: {exc}"
        d += dt.timedelta(days=1)
    return outcome


def handover(envelopes: DataFrame) -> DataFrame:
    return handover_offsets(envelopes)
