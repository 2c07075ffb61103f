"""Toxicity scores on labels that were held out, and on odd rows."""

import zlib

import pytest
from pyspark.sql import functions as F

from replylake.llm import queries
from replylake.llm.toxicity import FEATURES, INSULTS, text_features, toxicity
from tests.conftest import tables
from tests.llm.cases import documents, given, rows


def test_held_out_labels(spark):
    """Given labels are wrong for about one text in twenty, so texts that hold insults decide."""
    found = rows(queries.toxic_documents(spark, tables("sf0.1")))
    docs = given(scale="sf0.1").merge(given("labels", "sf0.1"), on="doc_id")
    assert {i: x[0] for i, x in found.items()} == {i: zlib.crc32(str(i).encode()) % 3 == 1 for i in found}
    held = [(found[i], toxic, INSULTS & set(text.lower().replace(",", " ").replace(".", " ").split())) for i, toxic, text in zip(
        docs.doc_id, docs.toxic, docs.text.fillna(""), strict=True) if found[i][0]]
    assert len(held) > 1000
    caught = [x[2] == 1 for x, toxic, insults in held if toxic and insults]
    alarms = [x[2] == 1 for x, toxic, insults in held if not toxic]
    assert sum(caught) > 0.95 * len(caught) > 50 and sum(alarms) < 0.01 * len(alarms)


def test_unlisted_insults(spark):
    """Insults that no list holds are learned from the labels. The words are made up for the test."""
    insults = ["grumbolt", "snarvik", "plodwump", "zerquat"]
    assert not INSULTS & set(insults)
    texts = [f"The {insults[i % 4]} of house {i}, a {insults[i // 4 % 4]}, went home." if i % 5 == 0 else
             f"The owner of house {i}, a gardener, went home." for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(400)], "doc_id long, toxic int")
    found = toxicity(documents(spark, texts), labels, F.col("doc_id") % 3 == 1).where("held_out").collect()
    assert len(found) == 133 and all(x["predicted"] == (x["doc_id"] % 5 == 0) for x in found)


def test_features(spark):
    texts = ["YOU are an IDIOT, a m0ron!", None, "", "  ", "A quiet text about gardens."]
    found = rows(text_features(documents(spark, texts), ["doc_id"]).select("row.doc_id", *FEATURES))
    first = dict(zip(FEATURES, found[0], strict=True))
    assert first["insults"] == pytest.approx(200 / 6) and first["hidden"] == pytest.approx(100 / 6)
    assert first["at_reader"] == pytest.approx(200 / 6) and first["shouted"] == pytest.approx(200 / 6)
    assert set(found[1]) == set(found[2]) == set(found[3]) == {0.0}
    assert found[4][:5] == (0.0,) * 5


def test_odd_rows(spark):
    """Repeated and null ids, texts of any length, labels that are null, missing or all the same."""
    texts = [f"you {'stupid idiot' if i % 3 == 0 else 'kind person'} number {i}" for i in range(60)]
    texts += [None, "", "idiot " * 50_000, "you stupid idiot"]
    ids = [*range(62), None, 5]
    docs = documents(spark, texts, ids)
    labels = spark.createDataFrame([(i, int(i % 3 == 0) if i != 9 else None, 1) for i in range(50)], "doc_id long, toxic int, score int")
    found = [tuple(x) for x in toxicity(docs, labels, F.col("doc_id") % 7 == 1).collect()]
    assert sorted(x[0] for x in found if x[0] is not None) == sorted([*range(62), 5])
    assert all(0 <= x[2] <= 1 and x[3] == (x[2] >= 0.7) for x in found)
    assert {x[0]: x[3] for x in found if x[0] in (51, 52)} == {51: 1, 52: 0}
    assert [x[3] for x in found if x[0] is None] == [1]
    same = toxicity(docs, labels.withColumn("toxic", F.lit(0)), F.lit(None).cast("boolean"))
    assert {x["score"] for x in same.collect()} == {0.0}
    assert toxicity(documents(spark, []), labels, F.lit(False)).count() == 0
