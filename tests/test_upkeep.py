"""Reports on the lake's files and the stream's offsets, compared with SQL."""

import pytest

from replylake.plans import upkeep
from tests.compare import diff, rows_of_duckdb, rows_of_spark
from tests.conftest import tables


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["compaction_file_report", "reopened_days", "processed_lag", "stream_lag", "lake_storage_history"])
def test_report_matches_sql(spark, name, scale):
    folder = tables(scale)
    got = rows_of_spark(getattr(upkeep, name)(spark, folder))
    want = rows_of_duckdb(getattr(upkeep, name.upper() + "_SQL"), folder, ["lake_files", "stream_offsets", "topic_records"])
    assert got == want, diff(got, want)
