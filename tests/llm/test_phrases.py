"""Collocations against plain counting."""

import random
import re
from collections import Counter, defaultdict

import pytest

from replylake.llm import phrases, queries
from replylake.llm.phrases import collocations
from tests.conftest import tables
from tests.llm.cases import given, odd_texts

LOWER = {x: x + 32 for x in range(65, 91)}


def expected(rows, least, top=2000):
    counts, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(LOWER)):
            words = tuple(re.findall("[^ \t]+", piece))
            n[lang] += len(words)
            for size in range(1, 6):
                counts[lang].update(words[i : i + size] for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        often = {x: a for x, a in found.items() if len(x) > 1 and a >= least}
        inside = Counter()
        for words, a in often.items():
            for size in range(2, len(words)):
                for i in range(len(words) - size + 1):
                    inside[words[i : i + size]] = max(inside[words[i : i + size]], a)
        scored = []
        for words, a in often.items():
            if inside[words] >= a:
                continue
            cuts = [(1000 * a * n[lang] // (found[words[:k]] * found[words[k:]]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            scored.append((-score, -a, " ".join(words).encode(), found[words[:k]], found[words[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return sorted(out)


def run(df):
    return sorted(tuple(x) for x in df.collect())


def table(spark, rows):
    return spark.createDataFrame([(*x, 1, "b") for x in rows], "lang string, text string, n long, phrase string").repartition(5)


def test_given_documents(spark):
    docs = given(scale="sf0.01").astype(object)
    want = expected(zip(docs.lang, docs.text, strict=True), 100)
    assert len(want) > 50
    assert run(queries.phrase_collocations(spark, tables("sf0.01"))) == want


@pytest.mark.parametrize("key_bits", [64, 9])
def test_odd_texts(spark, key_bits):
    """Short fingerprints make different phrases meet, which must not change any count."""
    rng = random.Random(3)
    rows = [(rng.choice(["en", "fr", None, "und", ""]), x) for x in odd_texts()]
    rows += [("en", "New York. New York! new\tYORK, a a a a a a a A")] * 40 + [("fr", "x\ny x y")] * 3
    want = expected(rows, 20, 50)
    assert {x[0] for x in want} == {"en", "fr", "und", ""}
    assert run(collocations(table(spark, rows), 20, top=50, key_bits=key_bits)) == want


def test_nothing_to_count(spark):
    assert collocations(table(spark, [])).count() == 0
    assert collocations(table(spark, [(None, None), ("en", " .")]), 1).count() == 0


def test_the_longest_ngrams_narrow_down_nothing(spark, monkeypatch):
    """No bitmap is built of them alone, since there are no longer ones to count."""
    sizes, build = [], phrases._bitmap

    def noted(keys):
        if "size" in keys.columns:
            sizes.append({x["size"] for x in keys.select("size").distinct().collect()})
        return build(keys)

    monkeypatch.setattr(phrases, "_bitmap", noted)
    docs = spark.createDataFrame([("en", "a b")] * 3, "lang string, text string")
    found = phrases.frequent_ngrams(docs, least=3, longest=2)
    assert {(x["phrase"], x["a"]) for x in found.collect()} == {("a", 3), ("b", 3), ("a b", 3)}
    assert {1} in sizes and {2} not in sizes
