"""The command line runs the daily jobs on a lake."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from replylake.plans import cli


def test_process_and_aggregate_from_the_command_line(spark, workdir, capsys):
    # Made-up raw rows for the test.
    rows = [('{"rsvp_id":1,"response":"yes","group":{"group_city":"Oslo"}}', dt.date(2024, 1, 1),
             dt.date(2024, 1, 1), "s-1")] * 3
    (spark.createDataFrame(rows, "value string, message_date date, date date, batch string")
     .write.partitionBy("date", "batch").parquet(f"{workdir}/raw"))
    cli.main(["process-day", "--lake", workdir, "--as-of", "2024-01-02", "--files", "1"])
    cli.main(["aggregate-day", "--lake", workdir, "--day", "2024-01-01"])
    groups = spark.read.parquet(f"{workdir}/aggregates/groups")
    assert groups.where(F.col("group_city") == "Oslo").first()["response_count"] == 3
    assert "2024-01-01" in capsys.readouterr().out


def test_compact_and_range_from_the_command_line(spark, workdir, capsys):
    import json
    # Made-up raw rows for the test: two stream batches on each of two days.
    for day in (dt.date(2024, 1, 1), dt.date(2024, 1, 2)):
        for batch in ("s-1", "s-2"):
            rows = [('{"rsvp_id":1,"response":"no","venue":{"venue_id":7},"group":{"group_country":"no"}}',
                     day, day, batch)] * 2
            (spark.createDataFrame(rows, "value string, message_date date, date date, batch string").coalesce(1)
             .write.mode("append").partitionBy("date", "batch").parquet(f"{workdir}/raw"))
    cli.main(["compact-day", "--lake", workdir, "--day", "2024-01-01", "--files", "1"])
    report = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert report["rows"] == 4 and report["files_before"] == 2 and report["files_after"] == 1
    with pytest.raises(SystemExit, match="1"):  # a scheduler must notice the missing day
        cli.main(["run-days", "--lake", workdir, "--first", "2024-01-01", "--last", "2024-01-03"])
    outcome = json.loads(capsys.readouterr().out.strip().splitlines()[-1])
    assert outcome["2024-01-01"] == "ok" and outcome["2024-01-02"] == "ok"
    assert outcome["2024-01-03"].startswith("failed")
    countries = spark.read.parquet(f"{workdir}/aggregates/countries")
    assert sorted(tuple(r) for r in countries.collect()) == [("no", 1, dt.date(2024, 1, 1)), ("no", 1, dt.date(2024, 1, 2))]
