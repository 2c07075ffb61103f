"""Manifests against a plain recomputation, and changed rows against their proofs."""

import hashlib
import zlib
from collections import defaultdict

import pytest

from replylake.llm import queries
from replylake.llm.manifest import manifest
from tests.conftest import tables
from tests.llm.cases import given

COLUMNS = "doc_id long, source string, lang string, n_chars long, text string, node string, path string, tree int"


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row: tuple) -> str:
    return digest(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in row))


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last node, and the siblings of each leaf level by level."""
    paths: list[list[tuple[str, str]]] = [[] for _ in nodes]
    at = list(range(len(nodes)))
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 16 * 16
            paths[i].append(("".join(nodes[first:place]), "".join(nodes[place + 1 : first + 16])))
        nodes = [digest(*nodes[i : i + 16]) for i in range(0, len(nodes), 16)]
        at = [x // 16 for x in at]
    return nodes[0], paths


def expected(rows: list[tuple]) -> list[tuple]:
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for name in names:
        own = sorted(sources[name], key=lambda x: (x[0] is not None, x[0] or 0, leaf(x)))
        trees.append((own, *tree([leaf(x) for x in own])))
    root, above = tree([subroot for _, subroot, _ in trees])
    out = []
    for (own, subroot, paths), upper in zip(trees, above, strict=True):
        for row, path in zip(own, paths, strict=True):
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 5 == 0 and row[4] is not None
            text = "".join(x.lower() if x.isascii() else x for x in row[4]) if changed else row[4]
            node = leaf((*row[:4], text))
            for left, right in [*path, *upper]:
                node = digest(left, node, right)
            proof = digest(*(a + b for a, b in [*path, *upper]))
            out.append((row[0], leaf(row), subroot, root, proof, node, node == root))
    return sorted(out, key=str)


def run(df) -> list[tuple]:
    return sorted((tuple(x) for x in df.collect()), key=str)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_given_documents(spark, scale):
    docs = given(scale=scale)[["doc_id", "source", "lang", "n_chars", "text"]].astype(object)
    rows = [tuple(None if x != x else x for x in row) for row in docs.itertuples(index=False)]
    found = run(queries.dataset_manifest(spark, tables(scale)))
    assert found == expected(rows)
    assert {x[-1] for x in found} == {True, False}


def test_odd_rows(spark):
    """Sources of one row, of exactly 16, of 17 and of over 256; nulls, empty fields and repeated rows."""
    rows = [(i, "big", "en", i, f"Text {i}") for i in range(300)]
    rows += [(1000 + i, "full", None, None, None) for i in range(16)] + [(i, "Full", "", 0, "É A") for i in range(17)]
    rows += [(7, None, "en", 1, "x"), (7, None, "en", 1, "x"), (None, "", "en", 1, "LONG " * 20_000), (5, "é", "en", 1, "")]
    rows += [(None, "none", None, None, None)] * 3 + [(9, "same", "en", 1, "a"), (9, "same", "en", 1, "b")]
    table = spark.createDataFrame([(*x, "n", "p", 3) for x in rows], COLUMNS).repartition(5)
    assert run(queries.tampered_manifest(table)) == expected(rows)
    plain = manifest(table).collect()
    assert len(plain) == len(rows) and all(x["verified"] for x in plain)


@pytest.mark.parametrize("n", [0, 1, 16, 17])
def test_one_source(spark, n):
    rows = [(i, "s", "en", 1, "A") for i in range(n)]
    found = run(queries.tampered_manifest(spark.createDataFrame([(*x, "", "", 0) for x in rows], COLUMNS)))
    assert found == (expected(rows) if n else [])
