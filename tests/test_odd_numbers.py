"""Numbers too large for a time, and text that is almost JSON. All payloads are made up."""

import datetime as dt

import pytest

from replylake.functions.payload import flatten_payloads
from replylake.functions.schema import LEAF_COLUMNS
from replylake.functions.validate import unknown_key_paths
from replylake.operators import profiles, sketches

BIG = ["17" * 8 + "1", "9223372036854775807", "-9223372036854775808"]


def processed(spark, rows):
    """``rows``: dicts of leaves."""
    names = [*LEAF_COLUMNS, "date"]
    return spark.createDataFrame([tuple(r.get(x) for x in names) for r in rows], ", ".join(
        f"{x} {'date' if x == 'date' else 'string'}" for x in names))


@pytest.mark.parametrize("text", ["{'response':'yes'}", '{"rsvp_id":1,"venue":{"venue_id":5,,}}', '{"rsvp_id":NaN}'])
def test_text_that_is_no_json_gives_nulls(spark, text):
    row = flatten_payloads(spark.createDataFrame([(text,)], "value string")).first()
    assert set(row) == {None}


def test_unknown_keys_of_odd_parents(spark):
    texts = ['{"venue":"{\\"x\\":1}"}', '{"venue":{"a":1},"venue":{"b":1}}', '{"venue":{"venue_id":1,"c":2}}']
    df = spark.createDataFrame([(x,) for x in texts], "t string")
    assert [r[0] for r in df.select(unknown_key_paths(df["t"])).collect()] == [[], ["venue.b"], ["venue.c"]]


def test_sketch_counts_empty_text(spark):
    df = spark.createDataFrame([("a", ""), ("a", "x"), ("b", None)], "k string, v string")
    got = sketches.distinct_sketches(df, ["k"], "v").select("k", sketches.estimate()).collect()
    assert {tuple(r) for r in got} == {("a", 2), ("b", 0)}


def test_forecast_of_a_steady_group_with_a_short_history(spark):
    rows = [{"group_id": "1", "response": "yes", "date": dt.date(2024, 1, 1 + d)} for d in range(10) for _ in range(7)]
    assert profiles.yes_forecast(processed(spark, rows)).first()["yes_forecast"] == pytest.approx(7)
