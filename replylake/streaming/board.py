"""A live board of events: who is coming and who has cancelled, kept current while replies arrive.

Two tables lie below the board's folder. ``replies`` holds the current record of every reply, cut
into ranges of ids; a micro-batch rewrites only the ranges its replies fall into, as new versions
under its own name. ``changes`` holds what each micro-batch added to and took from each event, and
now and then a total of all changes so far. A batch that is retried reads the versions before it
and replaces what it wrote, so nobody is counted twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from replylake import fs
from replylake.functions.payload import with_parsed
from replylake.functions.typed import as_long
from replylake.operators.partitioning import where_computed
from replylake.plans.state import id_range, table_width
from replylake.sources.lake import by_partition
from replylake.streaming.sinks import batch_name, sink_id, start

COUNTS = ["replies", "going", "headcount", "cancelled"]
# Ids in a range, as a multiple of the middle half of the first batch's.
BATCHES_PER_RANGE = 50
# Micro-batches between two totals.
TOTAL_EVERY = 50
CURRENT = ("STRUCT<mtime: BIGINT, timestamp: TIMESTAMP, partition: INT, offset: BIGINT, event_id: STRING, answer: STRING, "
           "people: DECIMAL(20,0)>")
PLACE = "STRUCT<event_id: STRING, replies: INT, going: INT, headcount: DECIMAL(20,0), cancelled: INT>"
REPLIES_SCHEMA = f"rsvp_id STRING, current {CURRENT}, said_yes BOOLEAN, before {PLACE}, after {PLACE}"
CHANGES_SCHEMA = "event_id STRING, " + ", ".join(f"{c} DECIMAL(38,0)" for c in COUNTS)


def reply_records(envelopes: DataFrame) -> DataFrame:
    """``rsvp_id`` and ``current``, which orders the records of a reply: by ``mtime``, then log time and place."""
    p = F.col("p")
    guests = as_long(p["guests"])
    rows = with_parsed(envelopes, "value", "p").select(
        p["rsvp_id"].alias("rsvp_id"),
        F.struct(as_long(p["mtime"]).alias("mtime"), "timestamp", "partition", "offset", p["event"]["event_id"].alias("event_id"),
                 F.lower(F.trim(p["response"])).alias("answer"),
                 (1 + F.when(guests >= 0, guests).otherwise(0).cast("decimal(19,0)")).cast("decimal(20,0)").alias("people")).alias("current"))
    return where_computed(rows, F.col("rsvp_id").isNotNull())


def _place(current: Column, said_yes: Column) -> Column:
    """Where a reply counts on the board, and how."""
    going = F.coalesce(current["answer"] == "yes", F.lit(False))
    cancelled = F.coalesce(current["answer"] == "no", F.lit(False)) & said_yes
    return F.when(current["event_id"].isNotNull(), F.struct(
        current["event_id"].alias("event_id"), F.lit(1).alias("replies"), going.cast("int").alias("going"),
        F.when(going, current["people"]).otherwise(0).cast("decimal(20,0)").alias("headcount"), cancelled.cast("int").alias("cancelled")))


def _versions(spark: SparkSession, root: str, ranges: list[str], batch: str) -> list[str]:
    """The newest folder of each range that the stream wrote before ``batch``."""
    stream = batch.rpartition("-")[0]
    found = []
    for name in ranges:
        names = [x for x in fs.list_dirs(spark, f"{root}/replies/{name}") if x.startswith(f"batch={stream}-") and x < f"batch={batch}"]
        found += [f"{root}/replies/{name}/{max(names)}"] if names else []
    return found


def update_board(records: DataFrame, root: str, batch: str) -> None:
    """Take one micro-batch of :func:`reply_records` into the board."""
    spark = records.sparkSession
    yes = F.coalesce(F.col("current.answer") == "yes", F.lit(False))
    new = records.groupBy("rsvp_id").agg(F.max("current").alias("current"), F.max(yes).alias("said_yes")).persist()
    try:
        place = id_range(table_width(new, root, BATCHES_PER_RANGE)).alias("range")
        touched = [f"range={x['range']}" for x in new.select(place).distinct().collect()]
        if not touched:
            return
        folders = _versions(spark, root, touched, batch)
        old = spark.read.schema(REPLIES_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], REPLIES_SCHEMA)
        both = old.select("rsvp_id", "current", "said_yes", F.col("after").alias("before")).unionByName(
            new.withColumn("before", F.lit(None).cast(PLACE)))
        merged = both.groupBy("rsvp_id").agg(F.max("current").alias("current"), F.max("said_yes").alias("said_yes"),
                                             F.max("before").alias("before"))
        merged = merged.withColumn("after", _place(F.col("current"), F.col("said_yes")))
        by_partition(merged.select("*", place, F.lit(batch).alias("batch")), ("range",)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("range", "batch").parquet(f"{root}/replies")
    finally:
        new.unpersist()
    moved = spark.read.schema(REPLIES_SCHEMA).parquet(*[f"{root}/replies/{x}/batch={batch}" for x in touched]).where(
        "NOT before <=> after")
    signed = [F.struct(F.col(f"{side}.event_id").alias("event_id"), *[(F.col(f"{side}.{c}") * sign).cast("decimal(38,0)").alias(c) for c in COUNTS])
              for side, sign in (("before", -1), ("after", 1))]
    changes = moved.select(F.explode(F.array(*signed)).alias("c")).select("c.*").where("event_id IS NOT NULL")
    _summed(changes).write.mode("overwrite").parquet(f"{root}/changes/batch={batch}")


def _summed(changes: DataFrame) -> DataFrame:
    return changes.groupBy("event_id").agg(*[F.sum(c).cast("decimal(38,0)").alias(c) for c in COUNTS])


def _changes(spark: SparkSession, root: str, before: str | None = None) -> DataFrame:
    """The newest stream's last total and the changes since, or only those ``before`` a batch."""
    names = [x.removeprefix("batch=") for x in fs.list_dirs(spark, f"{root}/changes")]
    names = [x for x in names if before is None or x < before]
    stream = max(names, default="").rpartition("-")[0]
    totals = [x.removeprefix("upto=") for x in fs.list_dirs(spark, f"{root}/totals") if x.startswith(f"upto={stream}-")]
    totals = [x for x in totals if fs.exists(spark, f"{root}/totals/upto={x}/_SUCCESS")]
    last = max(totals, default="")
    folders = [f"{root}/changes/batch={x}" for x in names if x.startswith(f"{stream}-") and x > last]
    folders += [f"{root}/totals/upto={last}"] if last else []
    return spark.read.schema(CHANGES_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], CHANGES_SCHEMA)


def read_board(spark: SparkSession, root: str) -> DataFrame:
    """One row for each event that a current reply names: ``going`` replies, the ``headcount`` they bring with
    their guests, and those ``cancelled`` after a yes."""
    board = _summed(_changes(spark, root)).where("replies > 0")
    return board.select("event_id", *[F.col(c).cast("bigint").alias(c) for c in COUNTS[1:]])


def start_board(envelopes: DataFrame, root: str, checkpoint: str, every: str = "60 seconds", available_now: bool = False):
    """Keep the board below ``root`` current from a stream of envelopes; returns the StreamingQuery."""
    spark = envelopes.sparkSession
    sid = sink_id(spark, checkpoint)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % TOTAL_EVERY == 0:
            # Earlier batches are complete, so their total never changes.
            upto = f"{root}/totals/upto={batch_name(sid, batch_id - 1)}"
            if not fs.exists(spark, f"{upto}/_SUCCESS"):
                _summed(_changes(spark, root, batch_name(sid, batch_id))).write.mode("overwrite").parquet(upto)
        update_board(batch, root, batch_name(sid, batch_id))

    return start(reply_records(envelopes), handle, checkpoint, every=every, available_now=available_now)
