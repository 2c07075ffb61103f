"""Backfills and daily jobs beside streams that write, lag and retry. All payloads are made up."""

import datetime as dt

import pytest

from replylake.functions.schema import ENVELOPE_SCHEMA, LEAF_COLUMNS
from replylake.operators.profiles import group_responses_latest
from replylake.plans import daily
from replylake.sources import lake
from replylake.streaming import ingest

NOON = dt.datetime(2024, 1, 1, 12)


def records(spark, *offsets, day=0):
    rows = [(None, f'{{"rsvp_id":{i}}}'.encode(), "t", 0, i, NOON + dt.timedelta(days=day), 1) for i in offsets]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def land(spark, folder, *offsets, day=0):
    records(spark, *offsets, day=day).coalesce(1).write.mode("append").parquet(folder)


def archive(spark, folder, root):
    stream = spark.readStream.schema(ENVELOPE_SCHEMA).parquet(folder)
    query = ingest.start_ingest(stream, f"{root}/raw", f"{root}/checkpoint", day_from="message", available_now=True)
    query.awaitTermination()


def values(spark, root):
    return sorted(r[0] for r in lake.read_raw(spark, f"{root}/raw").select("value").collect())


def expected(*offsets):
    return sorted(f'{{"rsvp_id":{i}}}' for i in offsets)


def test_batch_written_since_the_log_was_read_stops_the_backfill(spark, workdir, monkeypatch):
    land(spark, f"{workdir}/log", 1, 2)
    archive(spark, f"{workdir}/log", workdir)
    stage = lake.stage

    def late(*args, **kwargs):
        run = stage(*args, **kwargs)
        land(spark, f"{workdir}/log", 3)
        archive(spark, f"{workdir}/log", workdir)
        return run

    monkeypatch.setattr(lake, "stage", late)
    with pytest.raises(lake.DayChanged):
        daily.backfill_raw(spark, records(spark, 1, 2), f"{workdir}/raw")
    assert values(spark, workdir) == expected(1, 2, 3)
    assert lake.covered(spark, f"{workdir}/raw") == {}
    monkeypatch.undo()
    daily.backfill_raw(spark, records(spark, 1, 2, 3), f"{workdir}/raw")
    assert values(spark, workdir) == expected(1, 2, 3)


@pytest.mark.parametrize("moment", ["mark_ready", "swap_days"])
def test_stream_behind_the_backfill_adds_only_new_records(spark, workdir, monkeypatch, moment):
    """The stream archives records that the backfill holds and newer ones, during the swap and after it."""
    land(spark, f"{workdir}/log", 1)
    archive(spark, f"{workdir}/log", workdir)
    step = getattr(lake, moment)

    def late(*args, **kwargs):
        land(spark, f"{workdir}/log", 2, 3, 4)
        archive(spark, f"{workdir}/log", workdir)
        return step(*args, **kwargs)

    monkeypatch.setattr(lake, moment, late)
    daily.backfill_raw(spark, records(spark, 1, 2, 3), f"{workdir}/raw")
    assert values(spark, workdir) == expected(1, 2, 3, 4)
    land(spark, f"{workdir}/log", 5)
    archive(spark, f"{workdir}/log", workdir)
    assert values(spark, workdir) == expected(1, 2, 3, 4, 5)


def test_note_of_a_backfill_during_a_batch(spark, workdir, monkeypatch):
    """A backfill notes its records after the batch looked for notes, and before it is done."""
    root, write = f"{workdir}/raw", ingest.write_batch

    def slow(*args):
        write(*args)
        lake.cover(spark, root, "run", ["2024-01-01"], [("t", 0, 3)])

    monkeypatch.setattr(ingest, "write_batch", slow)
    rows = ingest.archive_rows(records(spark, 1, 2), "message").drop("load_date")
    rows = rows.unionByName(ingest.archive_rows(records(spark, 2, day=1), "message").drop("load_date"))
    ingest._write_uncovered(rows, root, "s1-0000000000")
    assert [str(r["date"]) for r in lake.read_raw(spark, root).collect()] == ["2024-01-02"]


def test_end_day(spark, workdir):
    log = records(spark, 1).unionByName(records(spark, 2, day=1))
    daily.backfill_raw(spark, log, f"{workdir}/raw", end_day="2024-01-01")
    assert values(spark, workdir) == expected(1)


def test_equal_versions_are_decided_by_the_remaining_columns(spark):
    """The greater venue name wins, although its row has the smaller place."""
    rows = [{"rsvp_id": "1", "response": "yes", "venue_name": venue, "group_lat": place} for venue, place in [("a", "9"), ("b", "1")]]
    table = spark.createDataFrame([(*map(x.get, LEAF_COLUMNS), None) for x in rows],
                                  ", ".join(f"{c} string" for c in LEAF_COLUMNS) + ", date date")
    assert [r["group_lat"] for r in group_responses_latest(table).collect()] == ["1"]
