"""Similar groups against all pairs."""

import random
from collections import defaultdict

import pytest

from replylake.operators import similar
from replylake.plans import reports, tables as given
from tests.conftest import tables


def expected(rows, k=5):
    members = defaultdict(set)
    for group, member in rows:
        if group is not None and member is not None:
            members[group].add(member)
    out = []
    for group, own in members.items():
        found = [(-len(own & other) / len(own | other), -len(own & other), name) for name, other in members.items()
                 if name != group and own & other]
        out += [(group, rank, name, -shared, -score) for rank, (score, shared, name) in enumerate(sorted(found)[:k], 1)]
    return sorted(out)


def run(df):
    return sorted(tuple(x) for x in df.collect())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_given_groups(spark, scale):
    rows = [tuple(x) for x in given.processed(spark, tables(scale)).select("group_id", "member_id").collect()]
    assert run(reports.similar_groups(spark, tables(scale))) == expected(rows)


def test_active_members_and_equal_groups(spark, monkeypatch):
    """One member is in every group, many groups have nobody else, and some are large or nearly equal."""
    monkeypatch.setattr(similar, "BLOCK", 7)
    monkeypatch.setattr(similar, "RARE", 4)
    rng = random.Random(2)
    rows = [(f"g{i}", "everywhere") for i in range(150)]
    rows += [(f"g{i}", f"m{rng.randrange(40)}") for i in range(90) for _ in range(rng.choice([1, 2, 20]))]
    rows += [(f"h{i}", f"n{j}") for i in range(12) for j in range(60) if rng.random() < 0.9]
    rows += [("alone", "nobody else"), (None, "m1"), ("g1", None), ("", "m1"), ("g1", "m1"), ("g1", "m1")]
    table = spark.createDataFrame(rows, "group_id string, member_id string").repartition(4)
    assert run(similar.similar_groups(table)) == expected(rows)
