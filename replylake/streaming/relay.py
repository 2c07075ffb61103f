"""Publishing relay files to the log as they land. The file source's checkpoint
records which files were read, so no file is published twice after a restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from replylake.sources.feed import number_lines
from replylake.sources.topic import publish, publish_frame
from replylake.streaming.sinks import batch_name, sink_id, start, write_batch


def kafka_sender(brokers: str, topic: str) -> Callable[[DataFrame, str], None]:
    def send(records: DataFrame, batch: str) -> None:
        publish(records, brokers, topic)
    return send


def outbox_sender(root: str) -> Callable[[DataFrame, str], None]:
    """Keep the records that would be sent in a Parquet table (one folder per batch)."""
    def send(records: DataFrame, batch: str) -> None:
        write_batch(records, root, batch, partition_by=())
    return send


def start_relay(lines: DataFrame, send: Callable[[DataFrame, str], None], checkpoint: str, topic: str,
                every: str = "60 seconds", available_now: bool = False, partitions: int | None = None):
    """``lines`` is a stream of (file, line_no, value), or of (file, block, value) as
    :func:`~replylake.sources.feed.stream_blocks` reads large files; each batch is handed to ``send``. Give
    the number of the topic's ``partitions`` to keep each file's lines in one, in order."""
    sid = sink_id(lines.sparkSession, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = number_lines(batch) if "block" in batch.columns else batch
        send(publish_frame(batch, topic, partitions), batch_name(sid, batch_id))

    return start(lines, handle, checkpoint, every=every, available_now=available_now)
