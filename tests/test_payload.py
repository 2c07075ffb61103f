"""Parsing and flattening: an invented golden day with known aggregates, and one
case per parsing rule."""

import datetime as dt

import pytest

from replylake.functions.payload import all_leaves_null, flatten_payloads
from replylake.functions.schema import LEAF_COLUMNS
from replylake.operators.aggregates import group_responses, venues_by_city, venues_by_country

# Made-up messages for the test: ten payload lines and one empty string, all on one day.
GOLDEN = [
    '{"rsvp_id":1,"response":"yes","venue":{"venue_id":10},"group":{"group_id":1,"group_name":"Chess","group_country":"gb","group_city":"London","group_lat":51.5,"group_lon":-0.1}}',
    '{"rsvp_id":1,"response":"yes","venue":{"venue_id":10},"group":{"group_id":1,"group_name":"Chess","group_country":"gb","group_city":"London","group_lat":51.5,"group_lon":-0.1}}',
    '{"rsvp_id":2,"response":"no","venue":{"venue_id":11},"group":{"group_id":1,"group_name":"Chess","group_country":"gb","group_city":"London","group_lat":51.5,"group_lon":-0.1}}',
    '{"rsvp_id":3,"response":"yes","group":{"group_id":2,"group_name":"Chess","group_country":"gb","group_city":"London","group_lat":51.50,"group_lon":-0.1}}',
    '{"rsvp_id":4,"response":"yes","group":{"group_id":1,"group_name":"Chess","group_country":"gb","group_city":"London","group_lat":"51.50","group_lon":-0.1}}',
    '{"rsvp_id":5,"response":"yes","guests":2,"venue":{"venue_id":12},"group":{"group_id":3,"group_name":"Hiking","group_country":"ca","group_city":"London","group_lat":42.9,"group_lon":-81.2}}',
    '{"rsvp_id":6,"venue":{"venue_id":10},"group":{"group_id":3,"group_name":"Hiking","group_country":"ca","group_city":"London","group_lat":42.9,"group_lon":-81.2}}',
    '{"rsvp_id":7,"response":"yes","extra":1,"group":{"group_id":4,"group_name":"Online","group_country":"de","group_city":"Köln","group_lat":50.9,"group_lon":6.9}}',
    "{}",
    "not json",
    "",
]


@pytest.fixture
def golden(spark):
    raw = spark.createDataFrame([(v, dt.date(2024, 1, 1)) for v in GOLDEN], "value string, date date")
    return flatten_payloads(raw, "value", keep=("date",))


def test_golden_day_rows(golden):
    assert golden.columns == LEAF_COLUMNS + ["date"]
    assert golden.count() == 11
    assert golden.where(all_leaves_null()).count() == 3


def test_golden_groups(golden):
    got = {tuple(r) for r in group_responses(golden, by=()).collect()}
    assert got == {
        ("Chess", "gb", "London", "51.5", "-0.1", "yes", 3),
        ("Chess", "gb", "London", "51.5", "-0.1", "no", 1),
        ("Chess", "gb", "London", "51.50", "-0.1", "yes", 1),
        ("Hiking", "ca", "London", "42.9", "-81.2", "yes", 1),
        ("Hiking", "ca", "London", "42.9", "-81.2", None, 0),
        ("Online", "de", "Köln", "50.9", "6.9", "yes", 1),
        (None, None, None, None, None, None, 0),
    }


def test_golden_countries_and_cities(golden):
    assert {tuple(r) for r in venues_by_country(golden, by=()).collect()} == {
        ("gb", 2), ("ca", 2), ("de", 0), (None, 0)}
    assert {tuple(r) for r in venues_by_city(golden, by=()).collect()} == {
        ("London", 3), ("Köln", 0), (None, 0)}


def _leaves(spark, text):
    df = spark.createDataFrame([(text,)], "value string")
    return flatten_payloads(df).first().asDict()


@pytest.mark.parametrize("text, leaf, expected", [
    ('{"guests":7}', "guests", "7"),
    ('{"guests":true}', "guests", "true"),
    ('{"group":{"group_lat":1.50}}', "group_lat", "1.5"),
    ('{"group":{"group_lat":0.0001}}', "group_lat", "1.0E-4"),
    ('{"group":{"group_lat":1e3}}', "group_lat", "1000.0"),
    ('{"group":{"group_lat":"1.50"}}', "group_lat", "1.50"),
    ('{"group":{"group_topics":[{"urlkey": "a"}, {"urlkey": "b"}]}}', "group_topics", '[{"urlkey":"a"},{"urlkey":"b"}]'),
    ('{"Response":"yes"}', "response", None),
    ('{"response":null}', "response", None),
    ('{"response":"yes","response":"no"}', "response", "no"),
    ('{"mtime":"1705774497001"}', "mtime", "1705774497001"),
    ('{"rsvp_id":5,"x":1}  trailing', "rsvp_id", "5"),
])
def test_leaf_values(spark, text, leaf, expected):
    assert _leaves(spark, text)[leaf] == expected


def test_scalar_parent_keeps_siblings(spark):
    got = _leaves(spark, '{"venue":"online","response":"yes","rsvp_id":9}')
    assert got["venue_id"] is None and got["venue_name"] is None
    assert got["response"] == "yes" and got["rsvp_id"] == "9"


def test_cut_off_message_keeps_earlier_root_fields(spark):
    got = _leaves(spark, '{"rsvp_id":9,"response":"yes","group":{"group_id":1,"group_na')
    assert got["rsvp_id"] == "9" and got["response"] == "yes"
    assert got["group_id"] is None


@pytest.mark.parametrize("text", [None, "", "   ", "not json", "12", '"text"', "[1,2]", "<html>error</html>"])
def test_unusable_payloads_give_all_null(spark, text):
    assert all(v is None for v in _leaves(spark, text).values())


def test_binary_payload_with_invalid_utf8(spark):
    df = spark.createDataFrame([(bytearray(b'{"member":{"member_name":"a\xffb"}}'),)], "value binary")
    assert flatten_payloads(df).first()["member_name"] == "a�b"


def test_plain_parse_runs_in_its_own_projection(spark):
    """One plain parse per row in a projection of its own (so the 24 leaves do not
    repeat it), and one more only in the branch that re-reads cut-off objects."""
    df = spark.createDataFrame([("{}",)], "value string")
    plan = flatten_payloads(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == 2
    assert "AS __p1" in plan and "CASE WHEN" in plan


@pytest.mark.parametrize("text, expected", [
    ('{"rsvp_id":9,"response":"yes","mtime":17', {"rsvp_id": "9", "response": "yes", "mtime": "17"}),
    ('{"rsvp_id":9,"guests":tru', {"rsvp_id": "9", "guests": None}),
    ('{"rsvp_id":9,"guests":1.', {"rsvp_id": "9", "guests": None}),
    ('{"rsvp_id":9,"response":"ye', {"rsvp_id": "9", "response": None}),
    ('{"rsvp_id":9,"venue":{"venue_id":1},"group":{"group_id":1', {"rsvp_id": "9", "venue_id": "1", "group_id": None}),
    ('{"rsvp_id":9,"response":"yes"', {"rsvp_id": "9", "response": "yes"}),
])
def test_cut_off_rules(spark, text, expected):
    got = _leaves(spark, text)
    assert {k: got[k] for k in expected} == expected
