"""Repeated passages against a search that compares every window of every text."""

import random
import zlib
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from replylake.llm import queries, repeats
from replylake.llm.words import WordHasher
from tests.conftest import tables
from tests.llm.cases import documents, given, odd_texts, rows


def cut(texts: list[str | None]) -> list[tuple[int, int, str]]:
    seen, out = set(), []
    for text in texts:
        words = (text or "").encode().split()
        keep = [True] * len(words)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                keep[i : i + 20] = [False] * 20
            seen.add(window)
        kept = b" ".join(w for w, k in zip(words, keep, strict=True) if k).decode()
        out.append((len(words), keep.count(False), kept))
    return out


def test_odd_texts(spark):
    texts = odd_texts()
    assert rows(repeats.cut_repeats(documents(spark, texts))) == dict(enumerate(cut(texts)))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_given_documents(spark, scale):
    docs = given(scale=scale).sort_values("doc_id")
    want = {i: (n, removed, sha256(kept.encode()).hexdigest())
            for i, (n, removed, kept) in zip(docs.doc_id, cut(docs.text), strict=True)}
    assert any(x[1] for x in want.values())
    assert rows(queries.repeated_passages(spark, tables(scale))) == want


def test_frequent_anchor_over_many_partitions(spark):
    """A passage that every document holds is cut everywhere but once."""
    passage = " ".join(f"w{i}" for i in range(25))
    texts = [f"a{i} b{i} {passage} c{i}" for i in range(400)]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        assert rows(repeats.cut_repeats(documents(spark, texts))) == dict(enumerate(cut(texts)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_repeated_rows_and_ids(spark):
    passage = " ".join(f"w{i}" for i in range(30))
    got = sorted(tuple(x) for x in repeats.cut_repeats(documents(
        spark, [passage, passage, f"x {passage}", f"y {passage}"], [5, 5, 7, None])).select("n_words", "n_removed").collect())
    # The null id comes first and keeps its passage; equal rows are judged alike.
    assert got == [(30, 30), (30, 30), (31, 0), (31, 30)]


def test_empty_table(spark):
    assert repeats.cut_repeats(documents(spark, [])).count() == 0


def test_windows_with_half_their_hash_in_common_differ(spark):
    """Lines that differ in one word only, chosen so that their hashes agree in the upper 32 bits."""
    passage = " ".join(f"w{i}" for i in range(19))
    texts = [f"x{i} {passage}" for i in range(300_000)]
    hasher = WordHasher()
    words = hasher(pa.array(texts))
    upper = hasher.spans(words.hashes, words.first[:-1], words.first[1:]) >> np.uint64(32)
    _, which, times = np.unique(upper, return_inverse=True, return_counts=True)
    alike = [texts[i] for i in np.flatnonzero(times[which] > 1)]
    assert len(alike) > 4
    assert rows(repeats.cut_repeats(documents(spark, alike))) == {i: (20, 0, x) for i, x in enumerate(alike)}


def test_rows_without_id_are_told_apart_by_their_text(spark):
    """Made-up texts with one passage, in pairs with equal CRC-32: all but one lose it."""
    rng, passage = random.Random(4), " ".join(f"w{i}" for i in range(30))
    seen, alike = {}, []
    for _ in range(300_000):
        text = f"{rng.getrandbits(64):016x} {passage}"
        other = seen.setdefault(zlib.crc32(text.encode()), text)
        alike += [other, text] if other != text else []
    assert alike
    got = repeats.cut_repeats(documents(spark, alike, [None] * len(alike))).select("n_removed").collect()
    assert sorted(x[0] for x in got) == [0] + [30] * (len(alike) - 1)
