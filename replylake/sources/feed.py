"""Relay feed files: one message per line, blank keep-alive lines included."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F


def lines_of_files(files: DataFrame) -> DataFrame:
    """Split whole-file rows (``path``, ``content``) into (file, line_no, value).

    Line numbers are 1-based; the break after the last line does not start a new line.
    Each relay file is rotated by the relay, so one file is a bounded unit of work.
    """
    body = F.when(F.col("content").endswith("\n"),
                  F.expr("substring(content, 1, length(content) - 1)")).otherwise(F.col("content"))
    return (files.select(F.col("path").alias("file"), F.posexplode(F.split(body, "\n", -1)).alias("pos", "value"))
            .select("file", (F.col("pos") + 1).cast("bigint").alias("line_no"), "value"))


def _by_block(lines: DataFrame) -> DataFrame:
    return lines.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), "value")


def number_lines(lines: DataFrame) -> DataFrame:
    """Number the lines (``file``, ``block``, ``value``) of each file from 1. Every block of a file is read on
    its own; the lines of the blocks before it are added to a line's place in its block."""
    placed = lines.withColumn("at", F.monotonically_increasing_id())
    blocks = placed.groupBy("file", "block").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return placed.join(blocks, ["file", "block"]).select(
        "file", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "value")


def read_lines(spark: SparkSession, path: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files under ``path`` as (file, line_no, value), as a batch or
    as a stream whose checkpoint records which files were already read. A batch splits
    large files over tasks; a stream takes each file as a whole, to number it at once. For
    large files use :func:`stream_blocks`."""
    if not streaming:
        return number_lines(_by_block(spark.read.option("lineSep", "\n").text(path)))
    reader = spark.readStream.format("text").option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(path)
    return lines_of_files(files.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")))


def stream_blocks(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the text files that land under ``path`` as a stream of (file, block, value). Large files are
    split over tasks. A micro-batch holds whole files, so :func:`number_lines` can number it."""
    reader = spark.readStream.format("text").option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return _by_block(reader.load(path))
