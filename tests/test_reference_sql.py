"""Reports compared with DuckDB statements of what they return, on the given tables
and on the small copy with nulls, repeated rows and repeated keys."""

import pytest

from replylake.plans import reports
from tests.compare import diff, rows_of_duckdb, rows_of_spark
from tests.conftest import TABLES, tables

CASES = [
    "group_responses", "aggregate_day", "venues_by_country", "venues_by_city", "venues_by_country_city",
    "distinct_venues_period", "members_per_group_daily", "online_share", "field_null_rates", "member_activity",
    "top_cities_per_country", "top_groups_per_day", "top_venues_per_city", "country_daily_trend",
    "new_groups_per_day", "member_return_rate", "responses_rollup", "group_id_variants", "shared_group_names",
    "latest_rsvp_per_id", "group_responses_latest", "group_yes_rate", "event_headcount", "event_pickup_curve", "response_changes",
    "rsvp_lead_time", "heavy_hitter_groups", "venue_group_distance", "late_arrivals", "raw_duplicate_rows",
    "message_size_stats", "backfill_handover_offsets", "duplicate_payloads", "ingest_gaps", "publish_feed",
    "backfill_aggregates",
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_report_matches_sql(spark, name, scale):
    folder = tables(scale)
    got = rows_of_spark(getattr(reports, name)(spark, folder))
    want = rows_of_duckdb(getattr(reports, name.upper() + "_SQL"), folder, TABLES)
    assert got == want, diff(got, want)
