"""Measures against plain counting, and verdicts against labelled documents."""

import random
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from replylake.llm import quality, queries
from tests.conftest import tables
from tests.llm.cases import documents, given, odd_texts, rows


def measured(text: str | None) -> tuple:
    data = (text or "").encode()
    words = data.split()
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times, repeated = Counter(windows), set()
    for i, x in enumerate(windows):
        if times[x] > 1:
            repeated.update(range(i, i + 3))
    lines = [x for x in data.split(b"\n") if x.split()]
    return (len(words), sum(len(x.decode()) for x in words), sum(data.count(x) for x in b"#*$%&|<>"),
            len(lines) - len(set(lines)), len(repeated), sum(data.count(x) for x in string.punctuation.encode()))


def base_failed(x: tuple) -> bool:
    return x[0] < 50 or 100 * x[4] > 50 * x[0]


def test_odd_texts(spark):
    texts = [*odd_texts(), "a b c a b c", "a a a a", "a a", "x\n\nx\n x\nx ", "#<>&| $%* é"]
    got = {r["row"][0]: r["judged"] for r in quality.judge_quality(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        want = measured(text)
        assert tuple(got[i])[:7] == (*want, base_failed(want))
        assert not (got[i]["kept"] and got[i]["base_failed"]) and 0 <= got[i]["probability"] <= 1
    assert quality.judge_quality(documents(spark, [])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.1"])
def test_given_documents(spark, scale):
    docs, labels = given(scale=scale), given("labels", scale)
    got = rows(queries.quality_verdicts(spark, tables(scale)))
    if scale == "sf0.001":
        want = {i: measured(x) for i, x in zip(docs.doc_id, docs.text, strict=True)}
        assert {i: x[:7] for i, x in got.items()} == {i: (*x, base_failed(x)) for i, x in want.items()}
    # The labels took no part in fitting.
    good = labels[labels.quality == 1].doc_id
    bad = labels[labels.quality == 0].doc_id
    assert all(got[i][-1] for i in good if not got[i][6])
    assert sum(not got[i][-1] for i in bad) / len(bad) > 0.95


def test_fit_learns_which_rules_are_right():
    """Made-up votes: two rules follow the truth, one is a coin."""
    rng, counts = random.Random(1), Counter()
    for _ in range(5000):
        good = rng.random() < 0.7
        right = [rng.random() < 0.9 for _ in range(2)]
        counts[(*((1 if good == x else -1) for x in right), rng.choice([-1, 1]))] += 1
    fitted = quality.fit(counts)
    assert fitted[1, 1, -1] > 0.7 > 0.1 > fitted[-1, -1, 1]
    assert list(quality.fit({})) == [()]


def test_rare_bad_texts_are_rejected_and_clean_ones_kept(spark):
    """The labelled texts, with ever more clean ones for each bad one."""
    labels = spark.read.parquet(f"{tables('sf0.1')}/labels.parquet").select("doc_id", "quality")
    texts = spark.read.parquet(f"{tables('sf0.1')}/documents.parquet").join(labels, "doc_id")
    measured = texts.select("quality", quality.measures(F.col("text")).alias("m")).select("quality", "m.*")
    votes = F.array(*quality.votes()).alias("votes")
    found = {good: Counter() for good in (0, 1)}
    passed = {good: Counter() for good in (0, 1)}
    for r in measured.groupBy("quality", votes, quality.base_failed().alias("failed")).count().collect():
        found[r["quality"]][tuple(r["votes"])] += r["count"]
        passed[r["quality"]][tuple(r["votes"])] += 0 if r["failed"] else r["count"]
    for times in (1, 10, 30, 100, 1000, 10_000):
        fitted = quality.fit(found[0] + Counter({x: n * times for x, n in found[1].items()}))
        kept = {good: sum(n for x, n in own.items() if fitted[x] >= 0.5) / own.total() for good, own in passed.items()}
        assert kept[0] < 0.01 and kept[1] > 0.999, times
