"""The stored table of latest replies: only touched ranges are rewritten."""

import os

from pyspark.sql import functions as F

from replylake.operators.latest import STATE_COLUMNS
from replylake.plans import state

COLUMNS = ", ".join(f"{c} {'date' if c == 'date' else 'string'}" for c in STATE_COLUMNS)


def day(spark, date, replies):
    """Made-up replies: (rsvp_id, mtime, response)."""
    rows = spark.createDataFrame([(r, m, a) for r, m, a in replies], "rsvp_id string, mtime string, response string")
    return rows.select(*(F.lit(date).cast("date").alias(c) if c == "date" else F.col(c) if c in rows.columns
                         else F.lit(None).cast("string").alias(c) for c in STATE_COLUMNS))


def versions(root):
    return {r: set(os.listdir(f"{root}/{r}")) for r in os.listdir(root) if r.startswith("range=")}


def found(spark, root):
    return {(r["rsvp_id"], r["response"]) for r in state.read_state(spark, root).collect()}


def test_only_touched_ranges_are_rewritten(spark, workdir):
    root = f"{workdir}/state"
    assert state.read_state(spark, root) is None
    state.merge_day(day(spark, "2024-01-01", [("5", "1", "no"), ("12", "1", "no"), ("x", "1", "no")]), root, width=10)
    before = versions(root)
    state.merge_day(day(spark, "2024-01-02", [("12", "2", "yes"), ("25", "1", "yes"), (None, "1", "no")]), root, width=10)
    after = versions(root)
    assert {r for r in after if after[r] != before.get(r)} == {"range=1", "range=2"}
    want = {("5", "no"), ("12", "yes"), ("x", "no"), ("25", "yes")}
    assert found(spark, root) == want
    # Merging an old day again changes nothing, nor does a merge that was cut off before its mark.
    state.merge_day(day(spark, "2024-01-01", [("12", "1", "no")]), root, width=10)
    os.makedirs(f"{root}/range=0/merge=99999999999999999999")
    assert found(spark, root) == want


def test_a_day_rewrites_a_small_part(spark, workdir):
    """Ids grow with time, and a few replies of the day before change."""
    root = f"{workdir}/state"
    for d in range(8):
        before = versions(root) if d else {}
        ids = [*range(1000 * d, 1000 * d + 1000), *range(1000 * d - 50, 1000 * d)]
        state.merge_day(day(spark, f"2024-01-0{d + 1}", [(str(i), str(d), "yes") for i in ids if i >= 0] + [(None, "1", "no")]), root)
        rewritten = [x for x in before if versions(root)[x] != before[x]]
        assert len(rewritten) <= 2
    assert len(versions(root)) >= 8 and state.read_state(spark, root).count() == 8000
