"""Validation during ingest: unusable messages go to a quarantine table with their
reason, the rest are archived to raw like the archiving stream does. Both outputs
are written by one foreachBatch under the same checkpoint, and every record goes to
exactly one of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from replylake.functions.payload import load_day
from replylake.functions.validate import allow_duplicate_keys, with_rejection_reason
from replylake.sources.topic import to_raw
from replylake.streaming.sinks import batch_name, sink_id, start, write_batch


def start_quarantine(envelopes: DataFrame, raw_root: str, quarantine_root: str, checkpoint: str,
                     every: str = "300 seconds", available_now: bool = False, clock: Column | None = None):
    spark = envelopes.sparkSession
    allow_duplicate_keys(spark)
    sid = sink_id(spark, checkpoint)
    checked = with_rejection_reason(envelopes)
    checked = checked.withColumn("load_ts", clock if clock is not None else F.current_timestamp())

    def handle(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(sid, batch_id)
        batch = batch.persist()
        try:
            bad = batch.where(F.col("reason").isNotNull()).select(
                "partition", "offset", "timestamp", "value", "reason", load_day(F.col("load_ts")).alias("date"))
            write_batch(bad, quarantine_root, name)
            good = to_raw(batch.where(F.col("reason").isNull()), "load", F.col("load_ts"))
            write_batch(good, raw_root, name)
        finally:
            batch.unpersist()

    return start(checked, handle, checkpoint, every=every, available_now=available_now)
