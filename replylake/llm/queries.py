"""The operators applied to a folder of tables, with production settings.

Each function takes (spark, tables_dir) and covers the whole table it reads.
"""

from __future__ import annotations

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from replylake.llm.disclosure import KINDS, find_personal_data
from replylake.llm.licences import scan_licences
from replylake.llm.manifest import manifest
from replylake.llm.mixing import mix_sources
from replylake.llm.near_copies import near_copies
from replylake.llm.neighbours import nearest
from replylake.llm.phrases import collocations
from replylake.llm.pieces import encode_and_decode
from replylake.llm.quality import judge_quality
from replylake.llm.repeats import cut_repeats
from replylake.llm.toxicity import toxicity
from replylake.llm.url_rules import judge_urls, site_rule

SITE_RULES = (
    site_rule("allow", "org/"),
    site_rule("block", "example.org/es/"),
    site_rule("block", "example.org/en/1"),
    site_rule("allow", "com/fr/"),
    site_rule("block", "com/de/"),
)


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def piece_model() -> str:
    """The SentencePiece model among the public tokenizers in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of each document that repeat earlier passages of 20 words, and a digest of the rest."""
    return cut_repeats(_documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identifiers in each document by kind, and all spans including revealing terms."""
    found = find_personal_data(_documents(spark, tables_dir)).select("row.doc_id", "spans")
    own = F.filter("spans", lambda x: x["kind"].isin(*KINDS))

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, KINDS), F.sha2(_joined(own), 256).alias("base_sha256"),
                        _joined(F.col("spans")).alias("spans"))


def licence_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence phrases and statements in each document."""
    return scan_licences(_documents(spark, tables_dir))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and a digest of the text they decode to."""
    return encode_and_decode(_documents(spark, tables_dir), piece_model()).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's fingerprint and the smallest id among its near copies."""
    return near_copies(_documents(spark, tables_dir)).select(
        "row.doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether to crawl each page's URL."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"), SITE_RULES)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document's text and whether to keep it."""
    return judge_quality(_documents(spark, tables_dir)).select("row.doc_id", "judged.*")


def vector_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{tables_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes."""
    return mix_sources(_documents(spark, tables_dir)).select("row.doc_id", "mixed.*")


def tampered_manifest(docs: DataFrame) -> DataFrame:
    """The manifest of the documents, proven with A-Z of every fifth text (by the checksum of
    its id) in lower case."""
    lower = F.translate("text", ascii_uppercase, ascii_lowercase)
    return manifest(docs, {"text": lower}, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0)


def dataset_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A root hash of all documents, and a proof for each that shows whether its text changed."""
    return tampered_manifest(_documents(spark, tables_dir))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's phrases whose words stand together far more often than chance has it."""
    return collocations(_documents(spark, tables_dir))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document, learned from two thirds of the labels (by the checksum
    of the document's id); the others can test it."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    return toxicity(_documents(spark, tables_dir), labels, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
