"""Live archiving of the log into the raw table.

Each record becomes one raw row (value text, message day); nothing is parsed,
filtered or deduplicated. Rows are filed under the day the micro-batch is loaded
(``day_from="load"``) or under their message day (``"message"``, which reopens past
days and records them for reprocessing). The load day is computed in the streaming
plan from ``current_timestamp()``, which Spark fixes per batch and keeps in the
offset log, so a replayed batch lands in the same folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from replylake import fs
from replylake.functions.payload import load_day
from replylake.sources import lake
from replylake.sources.topic import to_raw
from replylake.streaming.sinks import batch_name, read_output, sink_id, start, write_batch

REOPENED = "_reopened"


PLACE = ("topic", "partition", "offset")


def archive_rows(envelopes: DataFrame, day_from: str = "load", clock: Column | None = None) -> DataFrame:
    return to_raw(envelopes, day_from=day_from, clock=clock, keep=PLACE).withColumn("load_date", load_day(clock))


def _write_uncovered(rows: DataFrame, raw_root: str, batch: str) -> None:
    """Write a batch without the records that backfills have written. If one notes its records
    while the batch is written, the batch replaces itself."""
    spark, notes = rows.sparkSession, None
    while notes != (found := lake.covered(spark, raw_root)):
        notes = found
        # An earlier attempt may have left rows in days for which none remain.
        for day in {d for note in notes.values() for d in note["days"]}:
            fs.delete(spark, f"{raw_root.rstrip('/')}/date={day}/batch={batch}")
        write_batch(lake.without_covered(rows, notes).drop(*PLACE), raw_root, batch)


def start_ingest(envelopes: DataFrame, raw_root: str, checkpoint: str, day_from: str = "load",
                 every: str = "300 seconds", available_now: bool = False, clock: Column | None = None):
    """Archive a stream of envelopes into ``raw_root``; returns the StreamingQuery."""
    spark = envelopes.sparkSession
    sid = sink_id(spark, checkpoint)
    rows = archive_rows(envelopes, day_from, clock)

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(sid, batch_id)
        _write_uncovered(batch.drop("load_date"), raw_root, name)
        if day_from == "message":
            reopened = (batch.where(F.col("date") < F.col("load_date"))
                        .select("date", "load_date").distinct())
            write_batch(reopened, f"{raw_root.rstrip('/')}/{REOPENED}", name, partition_by=())

    return start(rows, handle, checkpoint, every=every, available_now=available_now)


def reopened_days(spark: SparkSession, raw_root: str) -> DataFrame:
    """Past days that message-day ingest wrote into after they were loaded."""
    reopened = read_output(spark, f"{raw_root.rstrip('/')}/{REOPENED}", "date DATE, load_date DATE")
    return reopened.select("date").distinct()


def archived_rows(spark: SparkSession, raw_root: str, batches_of: str | None = None) -> DataFrame:
    """Raw rows written by the stream (optionally only by one sink id)."""
    df = spark.read.schema("value STRING, message_date DATE, date DATE, batch STRING").parquet(raw_root)
    if batches_of:
        df = df.where(F.col("batch").startswith(batches_of + "-"))
    return df.drop("batch")
