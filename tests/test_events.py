"""Clashing events, invitations and the star tables, compared with SQL; all invented rows are made up."""

import datetime as dt

import pytest

from replylake.functions.schema import LEAF_COLUMNS
from replylake.operators import events
from replylake.plans import reports, star, tables as given
from tests.compare import diff, rows_of_duckdb, rows_of_spark
from tests.conftest import tables

SQL = {"attendance_clashes": events.ATTENDANCE_CLASHES_SQL, "event_suggestions": events.EVENT_SUGGESTIONS_SQL,
       "star_schema": star.DIMENSION_USE_SQL}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", SQL)
def test_report_matches_sql(spark, name, scale):
    got = rows_of_spark(getattr(reports, name)(spark, tables(scale)))
    want = rows_of_duckdb(SQL[name], tables(scale), ["processed_rsvps"])
    assert want and got == want, diff(got, want)


def replies(spark, rows):
    names = [*LEAF_COLUMNS, "date"]
    rows = [tuple({"date": dt.date(2024, 1, 1), "response": "yes", **r}.get(x) for x in names) for r in rows]
    return spark.createDataFrame(rows, ", ".join(f"{x} {'date' if x == 'date' else 'string'}" for x in names))


def test_clashes_around_the_limit(spark):
    """Starts 2 hours apart don't clash, one millisecond less does, also before 1970 and at the ends of 64 bits."""
    hour = 3_600_000
    starts = {"a": 0, "b": 2 * hour - 1, "c": 4 * hour - 1, "d": -hour, "low": -2**63, "high": 2**63 - 1, "none": "soon"}
    rows = [{"rsvp_id": f"{m}{e}", "member_id": m, "event_id": e, "time": str(t)} for e, t in starts.items() for m in "xy"]
    rows += rows + [{"rsvp_id": "1", "member_id": None, "event_id": "a"}, {"rsvp_id": "2", "member_id": "z", "event_id": "a", "response": " YES "}]
    got = {r["event_id"]: tuple(r)[1:] for r in events.attendance_clashes(replies(spark, rows)).collect()}
    assert got == {"a": (3, 2, "b", 2), "b": (2, 2, "a", 2), "c": (2, 0, None, 0), "d": (2, 2, "a", 2),
                   "low": (2, 0, None, 0), "high": (2, 0, None, 0)}


def test_star_gives_rows_back(spark, workdir):
    df = given.processed(spark, tables("odd"))
    star.write_star(df, f"{workdir}/star")
    back = star.read_rows(spark, f"{workdir}/star")
    assert rows_of_spark(back) == rows_of_spark(df.select(*LEAF_COLUMNS, "date"))


def test_star_notices_lost_rows(spark, workdir, monkeypatch):
    df = replies(spark, [{"member_id": "1"}, {"member_id": "2"}])
    monkeypatch.setattr(star, "read_rows", lambda s, root: df.where("member_id = '1'"))
    with pytest.raises(star.NotRestored):
        star.write_star(df, f"{workdir}/star")
