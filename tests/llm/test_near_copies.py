"""Fingerprints and groups against all pairs of a small table."""

import random

import pytest
from xxhash import xxh64_intdigest

from replylake.llm import near_copies, queries
from tests.conftest import tables
from tests.llm.cases import documents, given, odd_texts, rows


def fingerprint(text: str | None, size: int = 3) -> int:
    words = [x.decode() for x in (text or "").encode().translate(bytes.maketrans(*near_copies.UPPER)).split()]
    shingles = [" ".join(words[i : i + size]) for i in range(max(1, len(words) - size + 1))] if words else []
    hashes = [xxh64_intdigest(x.encode(), 42) for x in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(x >> bit & 1 for x in hashes) > len(hashes))


def groups(prints: dict[int, int]) -> dict[int, int]:
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for n, i in enumerate(ids):
        for j in ids[:n]:
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in ids}


def test_odd_texts(spark):
    texts = odd_texts()
    prints = {i: fingerprint(x) for i, x in enumerate(texts)}
    want = groups(prints)
    found = near_copies.near_copies(documents(spark, texts))
    got = rows(found.select("row.doc_id", "fingerprint", "component_id"))
    assert got == {i: (x - (x >> 63 << 64), want[i]) for i, x in prints.items()}
    assert sorted(r[0] for r in found.where("chosen").select("row.doc_id").collect()) == sorted(set(want.values()))
    assert near_copies.near_copies(documents(spark, [])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_given_documents(spark, scale):
    docs = given(scale=scale)
    prints = {i: fingerprint(x) for i, x in zip(docs.doc_id, docs.text, strict=True)}
    want = groups(prints)
    assert rows(queries.near_copy_groups(spark, tables(scale))) == {i: (f"{x:016x}", want[i]) for i, x in prints.items()}


def test_links_join_exactly_the_close_fingerprints(spark):
    """Dense clusters, chains of small steps, and every place of one and two different bits."""
    rng = random.Random(5)
    values = {0, (1 << 64) - 1}
    for _ in range(12):
        value = rng.getrandbits(64)
        values.add(value)
        for _ in range(30):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(value)
            value ^= rng.choice([0, 0, 0b111 << rng.randrange(61)])
    want = groups({x: x for x in values})
    signed = {x: x - (x >> 63 << 64) for x in values}
    fps = spark.createDataFrame([(x,) for x in signed.values()], "fp long")
    found = {x: x for x in signed.values()}
    found |= {r["node"]: r["component"] for r in near_copies.connected_components(near_copies.links(fps)).collect()}

    def parts(labels: dict[int, int]) -> set[frozenset[int]]:
        return {frozenset(k for k in labels if labels[k] == v) for v in set(labels.values())}

    assert parts(found) == {frozenset(signed[x] for x in part) for part in parts(want)}


def test_null_and_repeated_ids(spark):
    text = "one two three four five"
    found = near_copies.near_copies(documents(spark, [text, text, text, "something else altogether"], [7, 7, None, None]))
    got = [tuple(x) for x in found.select("row.doc_id", "component_id").collect()]
    assert sorted(got, key=str) == [(7, 7), (7, 7), (None, 7), (None, None)]
    assert sorted((tuple(x) for x in found.where("chosen").select("row.doc_id").collect()), key=str) == [(7,), (None,)]
