"""A corpus for training a language model, from raw documents to token ids.

Each stage takes the documents that the one before it kept. All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from replylake.llm.disclosure import sanitise
from replylake.llm.keys import KEY, first_of_equals, keyed
from replylake.llm.mixing import mix_sources
from replylake.llm.near_copies import near_copies
from replylake.llm.pieces import encode_and_decode
from replylake.llm.quality import judge_quality
from replylake.llm.queries import piece_model
from replylake.session import stored


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules accept. Null and empty texts are rejected, and repeated rows
    share one verdict, so all or none of them stay."""
    good = judge_quality(keyed(docs), KEY).where("judged.kept").select("row.*")
    return keyed(docs).join(good, [*KEY], "left_semi").select("doc.*")


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id; null ids come last.
    Of repeated rows one stays. Null and empty texts are copies of each other."""
    chosen = near_copies(keyed(docs), KEY).where("chosen").select("row.*")
    return first_of_equals(keyed(docs).join(chosen, [*KEY], "left_semi")).select("doc.*")


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, repeated rows too, with identifiers and the terms that reveal them replaced.
    Null and empty texts stay as they are."""
    return sanitise(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated, or left out, as the weights of their sources require. A null source is one
    of its own; null and empty texts are documents of no words. Repeated rows count as one
    document whose repetitions add up."""
    copies = mix_sources(keyed(docs), KEY).groupBy("row").agg(F.sum("mixed.copies").cast("int").alias("copies"))
    taken = first_of_equals(keyed(docs).join(copies.select("row.*", "copies"), [*KEY]))
    times = F.explode(F.sequence(F.lit(0), F.col("copies"))).alias("copy")
    return taken.select("doc", times).where("copy > 0").select("doc.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, one row for each row; a null or empty text has the end id only."""
    return encode_and_decode(docs, piece_model()).select("doc_id", "ids")


STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_copy),
    ("personal data", remove_personal_data),
    ("source mix", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages applied to ``documents``; each one's result is written and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
