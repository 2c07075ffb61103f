"""Readers for a folder of the pipeline's tables stored as Parquet datasets:
``topic_records`` (message envelopes), ``raw_archive``, ``processed_rsvps`` and
``feed_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from replylake.sources.lake import read_raw
from replylake.sources.topic import read_envelope_files


def path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def envelopes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_envelope_files(spark, path(tables_dir, "topic_records"))


def raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_raw(spark, path(tables_dir, "raw_archive"))


def processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(path(tables_dir, "processed_rsvps"))


def feed_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(path(tables_dir, "feed_lines"))
