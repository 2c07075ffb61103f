"""The dashboard aggregates and other grouped counts.

Keys are compared as exact text and NULL is a key of its own (Spark's grouping does
both). Counts use partial aggregation before the shuffle, and distinct counts shuffle
on (keys, counted value), so a hot key is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, functions as F

GROUP_KEYS = ["group_name", "group_country", "group_city", "group_lat", "group_lon", "response"]


def group_responses(df: DataFrame, by: Sequence[str] = ("date",)) -> DataFrame:
    """Non-NULL responses per group name and place and response value (``response_count``).

    ``response`` is both a key and the counted column, so a NULL response gives a row
    whose count is 0; repeats count again and ``group_id`` is not a key."""
    return df.groupBy(*by, *GROUP_KEYS).agg(F.count("response").alias("response_count"))


def venues_by(df: DataFrame, keys: Sequence[str], by: Sequence[str] = ("date",)) -> DataFrame:
    """Exact distinct non-NULL ``venue_id`` per key (``venues_count``); 0 without venues."""
    return df.groupBy(*by, *keys).agg(F.count_distinct("venue_id").alias("venues_count"))


def venues_by_country(df: DataFrame, by: Sequence[str] = ("date",)) -> DataFrame:
    """Venues credited to the group's country, whatever the response."""
    return venues_by(df, ["group_country"], by)


def venues_by_city(df: DataFrame, by: Sequence[str] = ("date",)) -> DataFrame:
    """Venues per group city name; same-named cities of different countries merge."""
    return venues_by(df, ["group_city"], by)


def count_if(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def normalized_response(col: str = "response") -> Column:
    """Response trimmed and lower-cased, for yes/no counts that ignore spelling."""
    return F.lower(F.trim(F.col(col)))


def daily_summary(aggregate: DataFrame, measure: str, name: str) -> DataFrame:
    """Rows and measure total per date of a published aggregate."""
    return (aggregate.groupBy("date")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(measure).cast("bigint").alias("total"))
            .withColumn("aggregate", F.lit(name))
            .select("date", "aggregate", "rows", "total"))
