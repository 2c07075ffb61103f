"""Storage scenarios of the batch jobs: compaction, interrupted compaction, reruns,
short retention, missing days and the default day."""

import datetime as dt
from collections import Counter

import pytest

from replylake import fs
from replylake.plans import daily, maintenance
from replylake.sources import lake
from replylake.sources.lake import DayNotFound

# Made-up payloads for the test, with a repeat, an empty value and a NULL.
PAYLOADS = [
    '{"rsvp_id":1,"response":"yes","venue":{"venue_id":10},"group":{"group_name":"Chess","group_city":"London"}}',
    '{"rsvp_id":1,"response":"yes","venue":{"venue_id":10},"group":{"group_name":"Chess","group_city":"London"}}',
    '{"rsvp_id":2,"response":"no","group":{"group_name":"Chess","group_city":"London"}}',
    "",
    None,
]


def write_raw_batches(spark, root, day, batches):
    """Write ``batches`` separate files into one raw day, as a stream would."""
    for i in range(batches):
        rows = [(p, dt.date.fromisoformat(day), dt.date.fromisoformat(day), f"s-{i:04d}") for p in PAYLOADS]
        df = spark.createDataFrame(rows, "value string, message_date date, date date, batch string")
        df.coalesce(1).write.mode("append").partitionBy("date", "batch").parquet(root)


def raw_rows(spark, root, day):
    return Counter(tuple(r) for r in lake.read_day(spark, root, day, raw=True)
                   .select("value", "message_date", "date").collect())


def test_compaction_keeps_rows_and_other_days(spark, workdir):
    root = f"{workdir}/raw"
    write_raw_batches(spark, root, "2024-01-01", 6)
    write_raw_batches(spark, root, "2024-01-02", 2)
    before = raw_rows(spark, root, "2024-01-01")
    other = raw_rows(spark, root, "2024-01-02")
    other_files = fs.count_files(spark, f"{root}/date=2024-01-02")
    report = maintenance.compact_day(spark, root, "2024-01-01", files=1)
    assert report["files_before"] == 6 and report["files_after"] == 1 and report["rows"] == 30
    assert lake.leftovers(spark, root) == []
    assert raw_rows(spark, root, "2024-01-01") == before
    assert raw_rows(spark, root, "2024-01-02") == other
    assert fs.count_files(spark, f"{root}/date=2024-01-02") == other_files


@pytest.mark.parametrize("stop", ["stage", "ready", "trash"])
def test_interrupted_compaction_recovers(spark, workdir, stop):
    root = f"{workdir}/raw"
    write_raw_batches(spark, root, "2024-01-01", 3)
    before = raw_rows(spark, root, "2024-01-01")
    with pytest.raises(RuntimeError):
        maintenance.compact_day(spark, root, "2024-01-01", files=1, fail_after=stop)
    maintenance.compact_day(spark, root, "2024-01-01", files=1)
    assert raw_rows(spark, root, "2024-01-01") == before
    assert fs.count_files(spark, f"{root}/date=2024-01-01") == 1
    assert len(lake.leftovers(spark, root)) >= 1


def test_recover_alone_restores_a_day_moved_to_trash(spark, workdir):
    root = f"{workdir}/raw"
    write_raw_batches(spark, root, "2024-01-01", 2)
    before = raw_rows(spark, root, "2024-01-01")
    with pytest.raises(RuntimeError):
        maintenance.compact_day(spark, root, "2024-01-01", fail_after="trash")
    assert not fs.exists(spark, f"{root}/date=2024-01-01")
    lake.recover(spark, root)
    assert raw_rows(spark, root, "2024-01-01") == before


def test_compaction_sizes_files_by_volume(spark, workdir):
    root = f"{workdir}/raw"
    write_raw_batches(spark, root, "2024-01-01", 4)
    assert maintenance.compaction_files(spark, root, "2024-01-01", target_bytes=10**12) == 1
    assert maintenance.compaction_files(spark, root, "2024-01-01", target_bytes=1) > 1


def test_compaction_refuses_a_day_the_stream_can_still_write(spark, workdir):
    root = f"{workdir}/raw"
    write_raw_batches(spark, root, "2024-01-01", 1)
    with pytest.raises(maintenance.DayStillOpen):
        maintenance.compact_day(spark, root, "2024-01-01", today=dt.date(2024, 1, 1))


def test_process_and_aggregate_reruns_are_stable(spark, workdir):
    raw, processed, aggs = f"{workdir}/raw", f"{workdir}/processed", f"{workdir}/aggregates"
    write_raw_batches(spark, raw, "2024-01-01", 2)
    write_raw_batches(spark, raw, "2024-01-02", 1)
    outputs = []
    for _ in range(2):
        daily.process_day(spark, raw, processed, as_of="2024-01-02")
        daily.aggregate_day(spark, processed, aggs, as_of="2024-01-02")
        outputs.append((
            Counter(tuple(r) for r in spark.read.parquet(processed).collect()),
            {n: Counter(tuple(r) for r in spark.read.parquet(f"{aggs}/{n}").collect())
             for n in ("groups", "countries", "cities")},
        ))
    assert outputs[0] == outputs[1]
    assert sum(outputs[0][0].values()) == 10
    groups = outputs[0][1]["groups"]
    assert groups[("Chess", None, "London", None, None, "yes", 4, dt.date(2024, 1, 1))] == 1
    assert not fs.exists(spark, f"{processed}/date=2024-01-02")


def test_missing_day_is_an_error_and_writes_nothing(spark, workdir):
    raw, processed, aggs = f"{workdir}/raw", f"{workdir}/processed", f"{workdir}/aggregates"
    write_raw_batches(spark, raw, "2024-01-01", 1)
    with pytest.raises(DayNotFound):
        daily.process_day(spark, raw, processed, day="2024-01-05")
    assert not fs.exists(spark, processed)
    with pytest.raises(DayNotFound):
        daily.aggregate_day(spark, processed, aggs, day="2024-01-05")
    assert not fs.exists(spark, aggs)


def test_previous_day_crosses_the_year():
    assert lake.previous_day("2024-01-01") == dt.date(2023, 12, 31)


def _envelopes(spark, days):
    rows = []
    for i, d in enumerate(days):
        ts = dt.datetime.fromisoformat(f"{d} 12:00:00")
        rows.append((None, bytearray(f'{{"rsvp_id":{i}}}'.encode()), "rsvp_stream", 0, i, ts, 1))
    return spark.createDataFrame(
        rows, "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int")


@pytest.mark.parametrize("replace, day1_kept", [("days", True), ("all", False)])
def test_short_retention_backfill(spark, workdir, replace, day1_kept):
    root = f"{workdir}/raw"
    for day in ("2024-01-01", "2024-01-02", "2024-01-03"):
        write_raw_batches(spark, root, day, 1)
    offsets = daily.backfill_raw(spark, _envelopes(spark, ["2024-01-02", "2024-01-03", "2024-01-03"]), root,
                                 replace=replace)
    after = lake.read_raw(spark, root).groupBy("date").count()
    counts = {r["date"].isoformat(): r["count"] for r in after.collect()}
    assert counts.get("2024-01-02") == 1 and counts.get("2024-01-03") == 2
    assert ("2024-01-01" in counts) == day1_kept
    assert [tuple(r) for r in offsets.collect()] == [("rsvp_stream", 0, 0, 3, 3)]


def test_backfill_processed_matches_daily_processing(spark, workdir):
    raw = f"{workdir}/raw"
    write_raw_batches(spark, raw, "2024-01-01", 2)
    write_raw_batches(spark, raw, "2024-01-02", 1)
    daily.backfill_processed(spark, raw, f"{workdir}/all")
    for day in ("2024-01-01", "2024-01-02"):
        daily.process_day(spark, raw, f"{workdir}/daily", day=day, compact=False)
    a = Counter(tuple(r) for r in spark.read.parquet(f"{workdir}/all").collect())
    b = Counter(tuple(r) for r in spark.read.parquet(f"{workdir}/daily").collect())
    assert a == b and sum(a.values()) == 15


def test_compaction_leaves_a_day_that_changed_meanwhile(spark, workdir, monkeypatch):
    root = f"{workdir}/raw"
    write_raw_batches(spark, root, "2024-01-01", 2)
    real_stage = lake.stage

    def stage_then_new_batch(df, table_root, *args, **kwargs):
        run = real_stage(df, table_root, *args, **kwargs)
        rows = [('{"rsvp_id":9}', dt.date(2024, 1, 1), dt.date(2024, 1, 1), "s-late")]
        (spark.createDataFrame(rows, "value string, message_date date, date date, batch string")
         .write.mode("append").partitionBy("date", "batch").parquet(root))
        return run

    monkeypatch.setattr(lake, "stage", stage_then_new_batch)
    with pytest.raises(maintenance.DayChanged):
        maintenance.compact_day(spark, root, "2024-01-01", files=1)
    assert sum(raw_rows(spark, root, "2024-01-01").values()) == 11
    assert fs.count_files(spark, f"{root}/date=2024-01-01") == 3
