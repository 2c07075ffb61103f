"""A key for documents, to bring results back to them without carrying their texts along."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

KEY = ("__id", "__hash")
READ = ("doc_id", "text", "source")


def keyed(docs: DataFrame) -> DataFrame:
    """The documents whole as ``doc``, the columns that operators read, and two columns that are
    equal for equal ids and texts, and never null. No column of the documents can clash
    with these."""
    return docs.select(F.struct(*(F.col(f"`{x}`") for x in docs.columns)).alias("doc"), *(x for x in READ if x in docs.columns),
                       F.coalesce("doc_id", F.lit(-(1 << 63))).alias("__id"), F.xxhash64("text").alias("__hash"))


def first_of_equals(docs: DataFrame) -> DataFrame:
    """One of the rows with the same key."""
    nth = F.row_number().over(Window.partitionBy(*KEY).orderBy(*KEY))
    return docs.withColumn("__nth", nth).where("__nth = 1").drop("__nth")
