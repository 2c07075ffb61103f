"""Connected components against a plain union of sets."""

import random

import pytest

from replylake.operators.graph import connected_components


def expected(edges):
    label = {x: x for edge in edges for x in edge}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return {x: label[x] for a, b in edges if a != b for x in (a, b)}


CHAIN = [(i, i + 1) for i in range(40)]
CASES = {
    "none": [],
    "loop": [(3, 3)],
    "star": [(1, 5), (6, 1), (1, 7), (5, 1), (1, 5)],
    "star around a large node": [(9, i) for i in range(9)],
    "chain": random.Random(1).sample(CHAIN, len(CHAIN)),
    "random": [tuple(random.Random(i).sample(range(60), 2)) for i in range(45)],
}


@pytest.mark.parametrize("name", CASES)
def test_components(spark, name):
    edges = CASES[name]
    found = connected_components(spark.createDataFrame(edges, "src long, dst long")).collect()
    assert len(found) == len({x["node"] for x in found})
    assert {x["node"]: x["component"] for x in found} == expected(edges)
