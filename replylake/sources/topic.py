"""The message log: Spark's Kafka source and sink, plus envelope files.

The Kafka connector is a separate package; where it is absent, the same envelope
schema can be read from Parquet files, which is how the jobs are exercised in tests.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from replylake import fs
from replylake.functions.payload import load_day, message_day, payload_text
from replylake.functions.schema import ENVELOPE_SCHEMA


def read_topic_stream(spark: SparkSession, brokers: str, topic: str, starting: str = "latest",
                      max_offsets_per_trigger: int | None = None, min_partitions: int | None = None,
                      **options: str) -> DataFrame:
    """Subscribe to a topic as a stream. ``starting`` is ``latest``, ``earliest`` or a
    JSON offset map such as :func:`starting_offsets_json` returns; it only applies when
    the checkpoint is new, otherwise the stream resumes from its checkpoint.
    ``max_offsets_per_trigger`` bounds a micro-batch; ``min_partitions`` splits the offset
    ranges of large topic partitions over more tasks."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_topic(spark: SparkSession, brokers: str, topic: str, starting: str = "earliest",
               ending: str = "latest", **options: str) -> DataFrame:
    """Everything the topic retains between two offset bounds, as a batch DataFrame."""
    reader = (spark.read.format("kafka")
              .option("kafka.bootstrap.servers", brokers)
              .option("subscribe", topic)
              .option("startingOffsets", starting)
              .option("endingOffsets", ending))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def read_envelope_files(spark: SparkSession, path: str, streaming: bool = False,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Message envelopes stored as Parquet in the Kafka source's schema."""
    if not streaming:
        return spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return stream_files(spark, reader, path)


def stream_files(spark: SparkSession, reader, path: str) -> DataFrame:
    """Start a Parquet file stream on a folder, or on a single file by watching its
    folder for that file name only."""
    if fs.is_file(spark, path):
        folder, name = path.rstrip("/").rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def to_raw(envelopes: DataFrame, day_from: str = "load", clock: Column | None = None,
           zone: str = "UTC", keep: tuple[str, ...] = ()) -> DataFrame:
    """Envelope to raw row: ``value`` as text byte for byte, ``message_date`` from the log
    time, and ``date``, the directory day: the load day (``day_from="load"``) or the
    message day (``"message"``). Days are UTC days unless ``zone="session"``. Key, topic,
    partition, offset and time of day are dropped, except for the columns in ``keep``."""
    msg_day = message_day(F.col("timestamp"), zone)
    if day_from == "message":
        day = msg_day
    elif day_from == "load":
        day = load_day(clock, zone)
    else:
        raise ValueError("day_from must be 'load' or 'message'")
    return envelopes.select(payload_text(F.col("value")).alias("value"),
                            msg_day.alias("message_date"), day.alias("date"), *keep)


def handover_offsets(envelopes: DataFrame) -> DataFrame:
    """Per (topic, partition): first offset, next offset to read, and records read.
    Offsets of a partition are contiguous, so records = next - first unless some were lost."""
    return (envelopes.groupBy("topic", "partition")
            .agg(F.min("offset").alias("first_offset"),
                 (F.max("offset") + 1).alias("next_offset"),
                 F.count(F.lit(1)).alias("records")))


def starting_offsets_json(offsets: DataFrame, topic: str | None = None, partitions: int = 0) -> str:
    """Kafka ``startingOffsets`` JSON from a handover table (one small row per partition).
    Kafka wants every partition named: those of the topic's ``partitions`` that held no
    records start at the earliest one (-2)."""
    spec: dict[str, dict[str, int]] = {topic: {str(i): -2 for i in range(partitions)}} if topic else {}
    for row in offsets.select("topic", "partition", "next_offset").toLocalIterator():
        spec.setdefault(row["topic"], {})[str(row["partition"])] = int(row["next_offset"])
    return json.dumps(spec)


def publish_frame(lines: DataFrame, topic: str, partitions: int | None = None) -> DataFrame:
    """Records to send for feed lines: ``value`` is the line's UTF-8 bytes unchanged and
    ``key`` is NULL. All lines of a file go to one topic partition (chosen by hashing the
    file when ``partitions`` is given) and are handed over in line order, so the log
    keeps each file's order. ``file`` and ``line_no`` identify the line and are not sent."""
    out = lines.select(
        F.lit(None).cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        "file", "line_no",
    )
    if partitions:
        out = out.withColumn("partition", F.pmod(F.xxhash64("file"), F.lit(partitions)).cast("int"))
    return out.repartition("file").sortWithinPartitions("file", "line_no")


def publish(records: DataFrame, brokers: str, topic: str) -> None:
    """Send records to a topic with Spark's Kafka sink (batch)."""
    cols = ["key", "value"] + (["partition"] if "partition" in records.columns else [])
    (records.select(*cols).write.format("kafka")
     .option("kafka.bootstrap.servers", brokers).option("topic", topic).save())
