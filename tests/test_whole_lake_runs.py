"""Runs that fill a lake from several sources or through all stages. All messages are made up."""

import json

import pytest

from replylake import fs
from replylake.plans import cli, daily, tables as given
from replylake.sources import lake
from replylake.sources.feed import stream_blocks
from replylake.streaming.relay import outbox_sender, start_relay
from tests.conftest import tables
from tests.test_feed import FILES, as_set, expected, write_files


def rows(df):
    return sorted((tuple(x) for x in df.collect()), key=str)


def test_rebuilding_again_changes_nothing(spark, workdir):
    folder = tables("odd")
    sources = given.processed(spark, folder), given.raw(spark, folder), given.envelopes(spark, folder)
    found = []
    for _ in range(2):
        daily.rebuild_history(*sources, f"{workdir}/processed", f"{workdir}/aggregates", "2024-01-11", "2024-01-21")
        found.append([rows(spark.read.parquet(f"{workdir}/{x}")) for x in ("processed", "aggregates/groups", "aggregates/cities")])
    assert found[0] == found[1]


def test_relay_day_from_the_command_line(spark, workdir, capsys):
    write_files(f"{workdir}/landed", FILES)
    command = ["relay-day", "--lake", f"{workdir}/lake", "--files", f"{workdir}/landed", "--topic", "t", "--day", "2024-01-31",
               "--outbox", f"{workdir}/outbox"]
    for _ in range(2):
        cli.main(command)
        assert json.loads(capsys.readouterr().out) == {"lines": 8, "raw": 8, "processed": 8}
        assert spark.read.parquet(f"{workdir}/outbox").count() == 8
        assert lake.read_raw(spark, f"{workdir}/lake/raw").count() == 8
        assert fs.exists(spark, f"{workdir}/lake/aggregates/cities/date=2024-01-31")


def test_relay_day_stops_if_rows_are_missing(spark, workdir, monkeypatch):
    lines = spark.createDataFrame([("f", 1, "{}"), ("f", 2, "")], "file string, line_no long, value string")
    whole = daily._processed
    monkeypatch.setattr(daily, "_processed", lambda raw: whole(raw.limit(1)))
    with pytest.raises(daily.CountsDiffer):
        daily.relay_day(lines, outbox_sender(f"{workdir}/outbox"), "t", workdir, "2024-01-31")
    assert not fs.exists(spark, f"{workdir}/aggregates")


def test_large_relay_files_are_numbered_by_block(spark, workdir):
    files = {f"feed-{i}.jsonl": [f"{i} {n}" * (n % 5) for n in range(60)] for i in range(3)}
    write_files(f"{workdir}/in", files)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50")
        start_relay(stream_blocks(spark, f"{workdir}/in"), outbox_sender(f"{workdir}/outbox"), f"{workdir}/checkpoint", "t",
                    available_now=True).awaitTermination()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert as_set(spark.read.parquet(f"{workdir}/outbox").selectExpr("file", "line_no", "string(value) AS value")) == expected(files)
