"""Fields that appear later in payloads. All payloads are made up."""

import datetime as dt

import pytest

from replylake import fs
from replylake.functions.schema import LAYOUT, LEAF_COLUMNS, extended, leaf_names
from replylake.plans import daily
from replylake.sources import lake

GROWN = extended(app=None, state="group")
DAYS = [dt.date(2024, 1, d) for d in (1, 2, 3)]
MESSAGES = [('{"rsvp_id":1,"group":{"group_id":5}}', DAYS[0]), ('{"rsvp_id":2,"app":"phone"}', DAYS[1]), (None, DAYS[1]),
            ('{"rsvp_id":3,"state":"root"}', DAYS[2]), ('{"rsvp_id":4,"App":"x","app":null}', DAYS[2])]


def files(spark, root):
    return {d: fs.list_names(spark, f"{root}/date={d}/batch=daily") for d in DAYS}


def test_only_days_with_new_fields_are_replaced(spark, workdir):
    root = f"{workdir}/processed"
    messages = spark.createDataFrame(MESSAGES + [('{"rsvp_id":5,"group":{"group_id":7,"state":"CA"}', DAYS[1])], "value string, date date")
    lake.replace_days(daily._processed(messages), root, [])
    before, old = files(spark, root), sorted(map(str, daily.read_processed(spark, root).collect()))
    for _ in range(2):
        assert daily.extend_layout(messages, root, GROWN) == ["2024-01-02"]
        after = files(spark, root)
        assert [before[d] == after[d] for d in DAYS] == [True, False, True]
        assert sorted(map(str, daily.read_processed(spark, root).collect())) == old
        rows = daily.read_processed(spark, root, GROWN).select("rsvp_id", "app", "state").collect()
        assert {r["rsvp_id"]: (r["app"], r["state"]) for r in rows} == {
            None: (None, None), "1": (None, None), "2": ("phone", None), "3": (None, None), "4": (None, None), "5": (None, "CA")}


def test_a_day_that_the_messages_hold_in_part_stays(spark, workdir):
    messages = spark.createDataFrame(MESSAGES, "value string, date date")
    lake.replace_days(daily._processed(messages), f"{workdir}/p", [])
    with pytest.raises(daily.CountsDiffer):
        daily.extend_layout(messages.where("value IS NOT NULL"), f"{workdir}/p", GROWN)


def test_layouts():
    assert leaf_names(LAYOUT) == LEAF_COLUMNS and leaf_names(GROWN) == [*LEAF_COLUMNS, "state", "app"]
