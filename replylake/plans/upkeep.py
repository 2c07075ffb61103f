"""Reports for running the lake: which days are fragmented, behind or need a rerun, and how
far the archiving stream is behind the log.

They read the catalogue of the lake's files (``lake_files``) and the stream's committed
offsets (``stream_offsets``), not the data itself. Each has its result as DuckDB SQL beside it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from replylake.functions.payload import utc_day
from replylake.operators.aggregates import count_if
from replylake.plans import tables

OUTPUTS = ("processed", "groups", "countries", "cities")


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(tables.path(tables_dir, "lake_files"))


def _ingested() -> Column:
    """Files as ingest wrote them; compaction only rewrites rows."""
    return ~F.col("writer").eqNullSafe("compaction")


def compaction_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data files and bytes of each raw day as written by ingest and as they are now."""
    present = F.col("removed_at").isNull()

    def size(kept: Column) -> Column:
        return F.coalesce(F.sum(F.when(kept, F.col("size_bytes"))), F.lit(0))

    return _files(spark, tables_dir).where("dataset = 'raw'").groupBy("date").agg(
        count_if(_ingested()).alias("files_before"), size(_ingested()).alias("bytes_before"),
        count_if(present).alias("files_after"), size(present).alias("bytes_after"),
        count_if(present & _ingested()).alias("loose_files"),
        F.max(F.when(~_ingested(), F.col("written_at"))).alias("last_compaction"))


COMPACTION_FILE_REPORT_SQL = """
SELECT date, count(*) FILTER (writer IS DISTINCT FROM 'compaction'),
       coalesce(sum(size_bytes) FILTER (writer IS DISTINCT FROM 'compaction'), 0),
       count(*) FILTER (removed_at IS NULL), coalesce(sum(size_bytes) FILTER (removed_at IS NULL), 0),
       count(*) FILTER (removed_at IS NULL AND writer IS DISTINCT FROM 'compaction'),
       max(written_at) FILTER (writer = 'compaction')
FROM lake_files WHERE dataset = 'raw' GROUP BY date
"""


def reopened_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days that the stream wrote into after they were first processed, and whether their
    outputs have been written again since."""
    files = _files(spark, tables_dir)
    loaded = files.groupBy("date").agg(
        F.min(F.when(F.col("dataset") == "processed", F.col("written_at"))).alias("first_loaded"),
        *(F.max(F.when(F.col("dataset") == x, F.col("written_at"))).alias(x) for x in OUTPUTS))
    late = files.where("dataset = 'raw' AND writer = 'stream'").join(loaded, "date").where("written_at > first_loaded")
    written = F.least(*(F.coalesce(x, "first_loaded") for x in OUTPUTS))
    return late.groupBy("date", "first_loaded", written.alias("written")).agg(
        F.count_distinct("batch_id").alias("late_batches"), F.coalesce(F.sum("row_count"), F.lit(0)).alias("late_rows"),
        F.max("written_at").alias("last_late_write")).select(
        "date", "first_loaded", "late_batches", "late_rows", "last_late_write",
        (F.col("written") <= F.col("last_late_write")).alias("rerun_due"))


REOPENED_DAYS_SQL = """
WITH first AS (SELECT date, min(written_at) AS first_loaded FROM lake_files WHERE dataset = 'processed' GROUP BY date),
late AS (
  SELECT date, first_loaded, count(DISTINCT batch_id) AS batches, sum(row_count) AS n, max(written_at) AS last_write
  FROM lake_files JOIN first USING (date)
  WHERE dataset = 'raw' AND writer = 'stream' AND written_at > first_loaded GROUP BY ALL)
SELECT *, (SELECT count(DISTINCT f.dataset) FROM lake_files f WHERE f.date = late.date AND f.written_at > late.last_write
           AND f.dataset IN ('processed', 'groups', 'countries', 'cities')) < 4
FROM late
"""


def processed_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each raw day's outputs exist and are newer than the day's last batch."""
    present = F.col("removed_at").isNull()
    raw = F.col("dataset") == "raw"
    days = _files(spark, tables_dir).groupBy("date").agg(
        count_if(raw & present).alias("raw_files"),
        F.max(F.when(raw & _ingested(), F.col("written_at"))).alias("last_batch"),
        *(F.max(F.when((F.col("dataset") == x) & present, F.col("written_at"))).alias(x) for x in OUTPUTS))
    states = [F.when(F.col(x).isNull(), "missing").when(F.col("last_batch").isNull() | (F.col(x) > F.col("last_batch")), "fresh")
              .otherwise("stale").alias(x) for x in OUTPUTS]
    return days.where("raw_files > 0").select("date", "last_batch", *states).withColumn(
        "ready", F.concat_ws(",", *OUTPUTS) == ",".join(["fresh"] * len(OUTPUTS)))


PROCESSED_LAG_SQL = """
WITH raw AS (
  SELECT date, max(written_at) FILTER (writer IS DISTINCT FROM 'compaction') AS last_batch
  FROM lake_files WHERE dataset = 'raw' GROUP BY date HAVING count(*) FILTER (removed_at IS NULL) > 0),
present AS (SELECT date, dataset, max(written_at) AS written FROM lake_files WHERE removed_at IS NULL GROUP BY ALL),
states AS (
  SELECT raw.date, last_batch, d.dataset, CASE WHEN written IS NULL THEN 'missing'
         WHEN last_batch IS NULL OR written > last_batch THEN 'fresh' ELSE 'stale' END AS state
  FROM raw CROSS JOIN (VALUES ('processed'), ('groups'), ('countries'), ('cities')) d(dataset)
  LEFT JOIN present p ON p.date = raw.date AND p.dataset = d.dataset)
SELECT date, last_batch, max(state) FILTER (dataset = 'processed'), max(state) FILTER (dataset = 'groups'),
       max(state) FILTER (dataset = 'countries'), max(state) FILTER (dataset = 'cities'), bool_and(state = 'fresh')
FROM states GROUP BY date, last_batch
"""


def stream_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of each log partition that the archiving stream has not committed yet, and how
    long the oldest of them has waited."""
    committed = spark.read.parquet(tables.path(tables_dir, "stream_offsets")).groupBy("topic", "partition").agg(
        F.max("end_offset").alias("committed_offset"))
    log = tables.envelopes(spark, tables_dir).select(
        "topic", "partition", "offset", "timestamp", F.octet_length("value").alias("size"))
    waits = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    lag = log.join(committed, ["topic", "partition"], "left").groupBy("topic", "partition", "committed_offset").agg(
        (F.max("offset") + 1).alias("log_end"), count_if(waits).alias("waiting"),
        F.coalesce(F.sum(F.when(waits, F.col("size"))), F.lit(0)).alias("waiting_bytes"),
        F.min(F.when(waits, F.col("timestamp"))).alias("waiting_since"), F.max("timestamp").alias("newest"))
    # One row per partition of the log is left.
    newest = F.max(F.unix_micros("newest")).over(Window.partitionBy())
    minutes = (newest - F.unix_micros("waiting_since")) / F.lit(60_000_000.0)
    return lag.withColumn("lag_minutes", F.coalesce(minutes, F.lit(0.0))).drop("newest")


STREAM_LAG_SQL = """
WITH c AS (SELECT topic, partition, max(end_offset) AS committed FROM stream_offsets GROUP BY ALL),
r AS (SELECT t.*, committed, committed IS NULL OR "offset" >= committed AS waits
      FROM topic_records t LEFT JOIN c USING (topic, partition))
SELECT topic, partition, committed, max("offset") + 1, count(*) FILTER (waits),
       coalesce(sum(octet_length(value)) FILTER (waits), 0), min(timestamp) FILTER (waits),
       coalesce(epoch_us((SELECT max(timestamp) FROM topic_records)) - epoch_us(min(timestamp) FILTER (waits)), 0) / 6e7
FROM r GROUP BY topic, partition, committed
"""


def lake_storage_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Files and bytes of each dataset at the end of every UTC day, and the most files it held at one
    instant of the day. A file is there from when it was written until just before it was removed.

    Changes are summed by instant, then within each day, so no task sees more than a day of
    a dataset; only one row per dataset and day is left for the running total.
    """
    files = _files(spark, tables_dir).where("written_at IS NOT NULL")
    last = files.agg(F.max(utc_day(F.col("written_at"))).alias("last"))
    days = files.groupBy("dataset").agg(F.min(utc_day(F.col("written_at"))).alias("first")).join(F.broadcast(last))
    days = days.select("dataset", F.explode(F.sequence("first", "last")).alias("day"))

    def change(at: str, sign: int) -> Column:
        return F.struct(F.unix_micros(at).alias("at"), utc_day(F.col(at)).alias("day"), F.lit(sign).cast("long").alias("files"),
                        (F.col("size_bytes") * sign).alias("bytes"))

    changes = files.where("removed_at IS NULL OR removed_at > written_at").select(
        "dataset", F.explode(F.array(change("written_at", 1), change("removed_at", -1))).alias("c")).select(
        "dataset", "c.*").where("at IS NOT NULL")
    # Each day starts with what the day before left.
    midnight = days.select("dataset", (F.unix_date("day") * F.lit(86_400_000_000)).alias("at"), "day",
                           F.lit(0).cast("long").alias("files"), F.lit(0).cast("long").alias("bytes"))
    instants = changes.unionByName(midnight).groupBy("dataset", "day", "at").agg(F.sum("files").alias("files"), F.sum("bytes").alias("bytes"))
    within = F.sum("files").over(Window.partitionBy("dataset", "day").orderBy("at"))
    daily = instants.withColumn("within", within).groupBy("dataset", "day").agg(
        F.sum("files").alias("change"), F.sum("bytes").alias("bytes"), F.max("within").alias("peak"))
    so_far = Window.partitionBy("dataset").orderBy("day")
    total = F.sum("change").over(so_far)
    history = daily.select("dataset", "day", total.alias("files"), F.sum("bytes").over(so_far).alias("bytes"),
                           (total - F.col("change") + F.col("peak")).alias("peak_files"))
    return history.join(days, ["dataset", "day"], "left_semi")


LAKE_STORAGE_HISTORY_SQL = """
WITH f AS (SELECT *, timezone('UTC', written_at) AS a, coalesce(timezone('UTC', removed_at), TIMESTAMP '9999-01-01') AS z FROM lake_files),
days AS (SELECT dataset, unnest(range(min(a)::DATE::TIMESTAMP, (SELECT max(a) FROM f)::DATE::TIMESTAMP + INTERVAL 1 DAY,
                                      INTERVAL 1 DAY)) AS day FROM f GROUP BY dataset),
instants AS (SELECT dataset, day, day AS at FROM days UNION SELECT dataset, date_trunc('day', a), a FROM f),
held AS (SELECT i.dataset, i.day, i.at, count(f.path) AS n
         FROM instants i LEFT JOIN f ON f.dataset = i.dataset AND a <= i.at AND z > i.at GROUP BY ALL),
peaks AS (SELECT dataset, day, max(n) AS peak FROM held GROUP BY ALL)
SELECT d.dataset, d.day::DATE, count(f.path), coalesce(sum(size_bytes), 0), any_value(peak)
FROM days d JOIN peaks USING (dataset, day)
LEFT JOIN f ON f.dataset = d.dataset AND a < d.day + INTERVAL 1 DAY AND z >= d.day + INTERVAL 1 DAY AND z > a
GROUP BY d.dataset, d.day
"""
