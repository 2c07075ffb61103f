"""Rejection reasons, checked case by case and against a plain-Python classifier."""

import json
import re

import pytest
from pyspark.sql import functions as F

from replylake.functions.schema import LAYOUT, PARENTS, ROOT_KEYS
from replylake.functions.validate import allow_duplicate_keys, unknown_key_paths, with_rejection_reason
from replylake.plans import reports
from replylake.plans.tables import envelopes
from tests.conftest import tables

# Made-up payloads for the test, including deliberately broken ones.
CASES = [
    (None, "null"),
    (b"a\xffb", "invalid_utf8"),
    (b"", "blank"),
    (b"  \n\t", "blank"),
    (b'{"rsvp_id":1} x', "malformed"),
    (b'{"rsvp_id":1}{"rsvp_id":2}', "malformed"),
    (b'{"rsvp_id":1', "malformed"),
    (b"<html>502</html>", "malformed"),
    (b'"text"', "not_object"),
    (b"[1,2]", "not_object"),
    (b"42", "not_object"),
    (b'{"venue":"online","rsvp_id":1}', "bad_shape"),
    (b'{"group":[1],"rsvp_id":1}', "bad_shape"),
    (b'{"x":1}', "no_known_fields"),
    (b"{}", "no_known_fields"),
    (b'{"Response":"yes"}', "no_known_fields"),
    (b'{"venue":null,"rsvp_id":1}', None),
    (b'{"response":"yes","response":"no"}', None),
    (b' {"rsvp_id":1,"rsvp_source":"app"}\r\n', None),
]


def test_reasons(spark):
    allow_duplicate_keys(spark)
    df = spark.createDataFrame([(bytearray(v) if v is not None else None, i) for i, (v, _) in enumerate(CASES)],
                               "value binary, i int")
    got = {r["i"]: r["reason"] for r in with_rejection_reason(df).collect()}
    assert [got[i] for i in range(len(CASES))] == [r for _, r in CASES]


def python_reason(value):
    if value is None:
        return "null"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "invalid_utf8"
    if re.fullmatch(r"[ \t\r\n]*", text):
        return "blank"
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "malformed"
    if not isinstance(obj, dict):
        return "not_object"
    if any(p in obj and obj[p] is not None and not isinstance(obj[p], dict) for p in PARENTS):
        return "bad_shape"
    if not any(k in obj for k in ROOT_KEYS):
        return "no_known_fields"
    return None


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quarantine_matches_python(spark, scale):
    folder = tables(scale)
    got = {(r["partition"], r["offset"]): r["reason"] for r in reports.quarantine_bad_messages(spark, folder).collect()}
    want = {}
    for r in envelopes(spark, folder).select("partition", "offset", "value").collect():
        reason = python_reason(r["value"])
        if reason:
            want[(r["partition"], r["offset"])] = reason
    assert got == want


def python_unknown_paths(obj):
    leaves = {parent: set(ls) for parent, ls in LAYOUT if parent}
    paths = {k for k in obj if k not in ROOT_KEYS}
    for parent in PARENTS:
        if isinstance(obj.get(parent), dict):
            paths |= {f"{parent}.{k}" for k in obj[parent] if k not in leaves[parent]}
    return paths


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_drift_matches_python(spark, scale):
    folder = tables(scale)
    got = {(r["date"], r["field_path"]): (r["records"], r["first_seen"])
           for r in reports.schema_drift_report(spark, folder).collect()}
    want = {}
    rows = envelopes(spark, folder).select(F.to_date("timestamp").alias("date"), "timestamp", "value").collect()
    for r in rows:
        reason = python_reason(r["value"])
        if reason not in (None, "bad_shape", "no_known_fields"):
            continue
        for path in python_unknown_paths(json.loads(bytes(r["value"]).decode("utf-8"))):
            n, first = want.get((r["date"], path), (0, r["timestamp"]))
            want[(r["date"], path)] = (n + 1, min(first, r["timestamp"]))
    assert got == want


def test_unknown_paths_expression(spark):
    df = spark.createDataFrame([('{"rsvp_id":1,"rsvp_source":"x","group":{"group_state":"CA","group_id":2},'
                                 '"venue":"online"}',)], "t string")
    assert sorted(df.select(unknown_key_paths(F.col("t"))).first()[0]) == ["group.group_state", "rsvp_source"]
