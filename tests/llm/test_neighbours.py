"""Neighbours against comparing every query with all vectors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from replylake.llm import neighbours, queries
from tests.conftest import tables
from tests.llm.cases import given


def test_recall_on_given_vectors(spark):
    for scale in ("sf0.01", "sf0.1"):
        table = given("embeddings", scale).sort_values("vec_id")
        ids, x = table.vec_id.to_numpy(), np.stack(table.embedding).astype(float)
        got: dict[int, list] = {}
        for r in queries.vector_neighbours(spark, tables(scale)).orderBy("query_id", "rank").collect():
            got.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
        asked = ids[ids % 20 == 0]
        assert sorted(got) == asked.tolist()
        hits = 0
        for query in asked.tolist():
            scores = x @ x[ids == query][0]
            scores[ids == query] = -np.inf
            found = got[query]
            assert [r for r, _, _ in found] == list(range(1, 21))
            assert [s for _, _, s in found] == pytest.approx([scores[ids == i][0] for _, i, _ in found], rel=1e-12)
            hits += len({i for _, i, _ in found} & set(ids[np.argsort(-scores, kind="stable")[:20]].tolist()))
        assert hits / (20 * len(asked)) >= 0.9


def test_odd_vectors(spark):
    """With all axes probed the search is exact, so ties and copies can be compared."""
    rng = np.random.default_rng(3)
    some = rng.integers(-2, 3, (12, 5)).astype(float)
    vectors = [some[i % 12].tolist() for i in range(90)]
    vectors += [None, [], [0.0] * 5, [1.0, None, 0.0, 0.0, 0.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0], [-0.0, 0.0, 1.0, 0.0, 0.0]]
    rows = [(i, v, 0, "x") for i, v in enumerate(vectors)] + [(3, vectors[3], 0, "x"), (None, vectors[3], 0, "x")]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int, node string")
    got: dict[int, list] = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 4 == 0, probes=16).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    valid = {i: v for i, v in enumerate(vectors) if v and None not in v and np.isfinite(v).all() and any(v)}
    want = {}
    for i, v in valid.items():
        others = [(-float(np.dot(v, w)), j) for j, w in valid.items() if j != i and len(w) == len(v)]
        if i % 4 == 0 and others:
            want[i] = [(j, -s) for s, j in sorted(others)[:20]]
    assert got == want
    assert neighbours.nearest(df.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("length", [64, 256, 768])
def test_recall_on_vectors_of_any_length(spark, length):
    """Random directions are the hardest: true neighbours are hardly closer than others."""
    x = np.random.default_rng(length).normal(size=(3000, length))
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got: dict[int, set] = {}
    for r in neighbours.nearest(df, F.col("vec_id") % 20 == 0).collect():
        got.setdefault(r["query_id"], set()).add(r["vec_id"])
    scores = x[::20] @ x.T
    scores[np.arange(150), np.arange(0, 3000, 20)] = -np.inf
    true = np.argsort(-scores, axis=1)[:, :20]
    assert sum(len(got[20 * i] & set(row.tolist())) for i, row in enumerate(true)) / true.size >= 0.9


def test_few_candidates(spark):
    """A query gets all other vectors if there are no more than it asks for."""
    x = np.random.default_rng(1).normal(size=(22, 64))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert neighbours.nearest(df, F.col("vec_id") == 0, k=21, probes=1).count() == 21
    assert neighbours.nearest(df, F.col("vec_id") == 0, k=40).count() == 21
