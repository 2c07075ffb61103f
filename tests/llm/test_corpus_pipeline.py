"""What each stage of the corpus pipeline keeps, on the given documents."""

import corpus_pipeline
from replylake.llm import disclosure
from tests.conftest import tables
from tests.llm.cases import given


def test_stages(spark):
    docs = spark.read.parquet(f"{tables('sf0.01')}/documents.parquet")
    columns, kept = docs.schema, []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables("sf0.01"))
        assert [(f.name, f.dataType) for f in docs.schema] == [(f.name, f.dataType) for f in columns]
        docs = corpus_pipeline.stored(docs, "test")
        kept.append(docs.toPandas())
    good, single, clean, mixed = kept
    labels = given("labels", "sf0.01")
    assert not set(labels[labels.quality == 0].doc_id) & set(good.doc_id)
    assert len(single) < len(good) and single.doc_id.is_unique and set(single.doc_id) < set(good.doc_id)
    assert single.text.is_unique
    assert set(clean.doc_id) == set(single.doc_id)
    assert any(disclosure.identifiers(x) for x in single.text)
    assert not any(disclosure.identifiers(x) for x in clean.text)
    assert set(mixed.doc_id) <= set(clean.doc_id) and mixed.doc_id.value_counts().max() <= 3
    encoded = corpus_pipeline.encode(spark, docs, "")
    assert encoded.count() == len(mixed)


def test_run(spark):
    out = corpus_pipeline.run(spark, tables("sf0.001"))
    assert out.columns == ["doc_id", "ids"] and out.count() > 0


def test_empty_documents(spark):
    docs = spark.read.parquet(f"{tables('sf0.001')}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0
