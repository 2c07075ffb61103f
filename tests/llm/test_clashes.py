"""Repeated rows, and columns with the names that operators use themselves. All people are made up."""

from collections import Counter

import corpus_pipeline
from replylake.llm import licences, pieces, queries, url_rules
from tests.llm.cases import documents

NAMES = ["__id", "__hash", "__nth", "__spans", "__copies", "__copy", "spans", "doc", "copies", "row"]


def test_stages_keep_columns_of_any_name(spark):
    texts = [f"Write to ann{i % 3}@example.org about plan number {i} and the {'blue red green'.split()[i % 3]} door " * 3 for i in range(9)]
    docs = spark.createDataFrame([(i, x, "en", "s", 1, *(f"{name} {i}" for name in NAMES)) for i, x in enumerate([*texts, None, ""])],
                                 "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{x} string" for x in NAMES))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, "")
        assert found.schema.names == docs.schema.names
        for row in found.collect():
            assert [row[x] for x in NAMES] == [f"{x} {row['doc_id']}" for x in NAMES]
            assert name != "personal data" or "@" not in (row["text"] or "")


def test_repeated_rows_are_all_returned(spark):
    texts = ["under the MIT license", None, "plain", "under the MIT license"]
    docs = documents(spark, texts * 2, [1, 2, 3, 1] * 2)
    for found in (licences.scan_licences(docs), pieces.encode_and_decode(docs, queries.piece_model())):
        rows = Counter(str(x) for x in found.collect())
        assert sorted(rows.values()) == [2, 2, 4]
    pages = spark.createDataFrame([(1, "http://a.org/x")] * 3 + [(2, None)] * 2, "page_id long, url string")
    assert sorted(Counter(tuple(x) for x in url_rules.judge_urls(pages, queries.SITE_RULES).collect()).values()) == [2, 3]
