"""Reports and jobs over a folder of the pipeline's tables, as (spark, tables_dir)
functions. Jobs that write use a fresh folder under the session's scratch root
(``spark.checkpoint.dir``) and return what they read back."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from replylake.functions.schema import LEAF_COLUMNS
from replylake.functions.validate import allow_duplicate_keys
from replylake.operators import aggregates, events, logs, profiles, similar
from replylake.operators.graph import group_components
from replylake.operators.latest import STATE_COLUMNS
from replylake.operators.sketches import estimate, merge_sketches
from replylake.plans import daily, star, state, tables
from replylake.session import run_folder, scratch_root
from replylake.sources import lake
from replylake.sources.topic import publish_frame
from replylake.streaming.relay import outbox_sender
from replylake.streaming.sinks import read_output

TOPIC = "rsvp_stream"

# ----------------------------------------------------------------------------- log


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.parse_payloads(tables.envelopes(spark, tables_dir))


def hourly_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.hourly_volume(tables.envelopes(spark, tables_dir))


def message_size_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.message_size_stats(tables.envelopes(spark, tables_dir))


def duplicate_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.duplicate_payloads(tables.envelopes(spark, tables_dir))


def ingest_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.ingest_gaps(tables.envelopes(spark, tables_dir))


def relay_delay(spark: SparkSession, tables_dir: str) -> DataFrame:
    scratch_root(spark)
    return logs.relay_delay(tables.envelopes(spark, tables_dir))


def payload_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.payload_sample(tables.envelopes(spark, tables_dir))


def quarantine_bad_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sort the log into the raw table and a quarantine table, and return the latter."""
    allow_duplicate_keys(spark)
    out = run_folder(spark, "quarantine")
    daily.archive_checked(tables.envelopes(spark, tables_dir), f"{out}/raw", f"{out}/quarantine", "checked")
    schema = "partition INT, offset BIGINT, timestamp TIMESTAMP, reason STRING"
    return read_output(spark, f"{out}/quarantine", schema).select("partition", "offset", "timestamp", "reason")


def schema_drift_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    allow_duplicate_keys(spark)
    return logs.schema_drift(tables.envelopes(spark, tables_dir))


def backfill_handover_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily.handover(tables.envelopes(spark, tables_dir)).select(
        "topic", "partition", "first_offset", "next_offset", "records")


def publish_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The records handed to the log's sink for the landed relay lines."""
    return publish_frame(tables.feed_lines(spark, tables_dir), TOPIC).select("key", "value", "file", "line_no")


# ----------------------------------------------------------------------------- raw


def rows_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.rows_per_day(tables.raw(spark, tables_dir))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.late_arrivals(tables.raw(spark, tables_dir))


def raw_duplicate_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.raw_duplicate_rows(tables.raw(spark, tables_dir))


def raw_topic_reconciliation(spark: SparkSession, tables_dir: str,
                             first_day: str | None = None, last_day: str | None = None) -> DataFrame:
    """Lost or doubled messages between the log and the raw archive, over the message days
    both hold completely (derived from the data unless given)."""
    envelopes, raw = tables.envelopes(spark, tables_dir), tables.raw(spark, tables_dir)
    if first_day is None or last_day is None:
        first, last = logs.complete_overlap(envelopes, raw)
        first_day, last_day = first_day or first, last_day or last
    return logs.raw_topic_reconciliation(envelopes, raw, first_day, last_day)


def backfill_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the whole raw table into a new processed table and read it back."""
    out = run_folder(spark, "backfill-processed")
    daily.backfill_processed(spark, tables.path(tables_dir, "raw_archive"), f"{out}/processed")
    return spark.read.parquet(f"{out}/processed")


# ----------------------------------------------------------------------------- processed


def group_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.group_responses(tables.processed(spark, tables_dir))


def venues_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.venues_by_country(tables.processed(spark, tables_dir))


def venues_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return aggregates.venues_by_city(tables.processed(spark, tables_dir))


def aggregate_day(spark: SparkSession, tables_dir: str, as_of: str = "2024-01-06") -> DataFrame:
    """Publish the day before ``as_of``; returns the groups aggregate written."""
    out = run_folder(spark, "aggregate-day")
    d = daily.aggregate_day(spark, tables.path(tables_dir, "processed_rsvps"), f"{out}/aggregates", as_of=as_of)
    return lake.read_day(spark, f"{out}/aggregates/groups", d).drop("date")


def backfill_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = run_folder(spark, "backfill-aggregates")
    return daily.backfill_aggregates(spark, tables.path(tables_dir, "processed_rsvps"), f"{out}/aggregates")


def venues_by_country_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.venues_by_country_city(tables.processed(spark, tables_dir))


def distinct_venues_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.distinct_venues_period(tables.processed(spark, tables_dir))


def members_per_group_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.members_per_group_daily(tables.processed(spark, tables_dir))


def online_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.online_share(tables.processed(spark, tables_dir))


def field_null_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.field_null_rates(tables.processed(spark, tables_dir))


def member_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.member_activity(tables.processed(spark, tables_dir))


def top_cities_per_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.top_cities_per_country(tables.processed(spark, tables_dir))


def top_groups_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.top_groups_per_day(tables.processed(spark, tables_dir))


def top_venues_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.top_venues_per_city(tables.processed(spark, tables_dir))


def country_daily_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.country_daily_trend(tables.processed(spark, tables_dir))


def new_groups_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.new_groups_per_day(tables.processed(spark, tables_dir))


def member_return_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.member_return_rate(tables.processed(spark, tables_dir))


def topic_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    allow_duplicate_keys(spark)
    return profiles.topic_counts(tables.processed(spark, tables_dir))


def topic_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    allow_duplicate_keys(spark)
    return profiles.topic_pairs(tables.processed(spark, tables_dir))


def typed_rsvps(spark: SparkSession, tables_dir: str) -> DataFrame:
    allow_duplicate_keys(spark)
    return profiles.typed_rsvps(tables.processed(spark, tables_dir))


def venue_group_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.venue_group_distance(tables.processed(spark, tables_dir))


def responses_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.responses_rollup(tables.processed(spark, tables_dir))


def group_id_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.group_id_variants(tables.processed(spark, tables_dir))


def shared_group_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.shared_group_names(tables.processed(spark, tables_dir))


def latest_rsvp_per_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.latest_rsvp_per_id(tables.processed(spark, tables_dir))


def group_responses_latest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.group_responses_latest(tables.processed(spark, tables_dir))


def group_yes_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.group_yes_rate(tables.processed(spark, tables_dir))


def event_headcount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.event_headcount(tables.processed(spark, tables_dir))


def response_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    from replylake.operators.latest import response_changes as changes
    return changes(tables.processed(spark, tables_dir))


def rsvp_lead_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    scratch_root(spark)
    return profiles.rsvp_lead_time(tables.processed(spark, tables_dir))


def approx_lead_time_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_lead_time_quantiles(tables.processed(spark, tables_dir))


def approx_venues_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store per-day venue sketches per country, then estimate each day from the state."""
    folder = f"{run_folder(spark, 'venue-sketches')}/state"
    lake.write_days(profiles.venue_sketches(tables.processed(spark, tables_dir)), folder)
    stored = spark.read.parquet(folder)
    return stored.select("date", "group_country", estimate().alias("venues_count"))


def venues_for_period(spark: SparkSession, state_root: str, first_day: str, last_day: str) -> DataFrame:
    """Distinct venues per country over a span of days, from stored daily sketches."""
    days = spark.read.parquet(state_root).where(F.col("date").between(first_day, last_day))
    return merge_sketches(days, ["group_country"]).select("group_country", estimate().alias("venues_count"))


def weekly_venues_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct venues per country per week (weeks start on Monday), merged
    from the stored daily sketches rather than recounted from rows."""
    folder = f"{run_folder(spark, 'venue-sketches-weekly')}/state"
    lake.write_days(profiles.venue_sketches(tables.processed(spark, tables_dir)), folder)
    days = spark.read.parquet(folder).withColumn("week_start", F.date_trunc("week", "date").cast("date"))
    merged = merge_sketches(days, ["week_start", "group_country"])
    return merged.select("week_start", "group_country", estimate().alias("venues_count"))


def approx_members_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_members_per_group(tables.processed(spark, tables_dir))


def heavy_hitter_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.heavy_hitter_groups(tables.processed(spark, tables_dir))


def group_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    scratch_root(spark)
    return group_components(tables.processed(spark, tables_dir))


def similar_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each group the five groups whose members overlap most with its own."""
    return similar.similar_groups(tables.processed(spark, tables_dir))


def yes_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.yes_forecast(tables.processed(spark, tables_dir))


def rsvp_state_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the processed days one at a time, in date order, into a stored state table
    keyed by rsvp_id, and read the result."""
    rows = tables.processed(spark, tables_dir)
    root = run_folder(spark, "rsvp-state")
    for day in rows.select("date").distinct().orderBy("date").toLocalIterator():
        state.merge_day(rows.where(F.col("date").eqNullSafe(F.lit(day[0]))), root)
    merged = state.read_state(spark, root)
    return rows.select(*STATE_COLUMNS).limit(0) if merged is None else merged


def full_history_rebuild(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processed history of the whole month in a new lake, from the old processed days, the raw
    archive and the log, with all daily aggregates."""
    root = run_folder(spark, "full-history")
    daily.rebuild_history(tables.processed(spark, tables_dir), tables.raw(spark, tables_dir), tables.envelopes(spark, tables_dir),
                          f"{root}/processed", f"{root}/aggregates", raw_from="2024-01-11", log_from="2024-01-21")
    return lake.read_table(spark, f"{root}/processed").select(*LEAF_COLUMNS, "date")


def relay_day_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed relay day published, archived, parsed and aggregated in a new lake; returns its replies
    per group and place."""
    root, day = run_folder(spark, "relay-day"), "2024-01-31"
    daily.relay_day(tables.feed_lines(spark, tables_dir), outbox_sender(f"{root}/outbox"), "rsvp_stream", root, day)
    return lake.read_day(spark, f"{root}/aggregates/groups", day).drop("date")


def event_pickup_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.event_pickup_curve(tables.processed(spark, tables_dir))


def attendance_clashes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return events.attendance_clashes(tables.processed(spark, tables_dir))


def event_suggestions(spark: SparkSession, tables_dir: str, as_of: str = "2024-01-11") -> DataFrame:
    """Coming events for each member from the midnight (UTC) at which ``as_of`` begins."""
    return events.event_suggestions(tables.processed(spark, tables_dir), dt.datetime.fromisoformat(as_of))


def star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the processed history as a star and return its dimension rows with their replies."""
    root = run_folder(spark, "star")
    star.write_star(tables.processed(spark, tables_dir), root)
    return star.dimension_use(spark, root)


def previous_day(spark: SparkSession, tables_dir: str, as_of: str = "2024-01-06") -> DataFrame:
    """Rows of the processed table for the day before ``as_of``."""
    return lake.read_day(spark, tables.path(tables_dir, "processed_rsvps"), lake.previous_day(dt.date.fromisoformat(as_of)))


# ----------------------------------------------------------------------------- expected results as SQL
# DuckDB statements that state what some of the reports above return, over the same
# tables registered as views under their names, with the session time zone UTC.
# Integer text is read with a digits-only pattern, as Spark's try_cast reads it.


def _int(col: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({col}), '[+-]?[0-9]+') THEN TRY_CAST(trim({col}) AS BIGINT) END)"


GROUP_RESPONSES_SQL = """
SELECT date, group_name, group_country, group_city, group_lat, group_lon, response,
       count(response) AS response_count
FROM processed_rsvps GROUP BY ALL
"""

AGGREGATE_DAY_SQL = """
SELECT group_name, group_country, group_city, group_lat, group_lon, response,
       count(response) AS response_count
FROM processed_rsvps WHERE date = DATE '2024-01-05' GROUP BY ALL
"""

VENUES_BY_COUNTRY_SQL = """
SELECT date, group_country, count(DISTINCT venue_id) AS venues_count FROM processed_rsvps GROUP BY ALL
"""

VENUES_BY_CITY_SQL = """
SELECT date, group_city, count(DISTINCT venue_id) AS venues_count FROM processed_rsvps GROUP BY ALL
"""

VENUES_BY_COUNTRY_CITY_SQL = """
SELECT date, group_country, group_city, count(DISTINCT venue_id) AS venues_count
FROM processed_rsvps GROUP BY ALL
"""

DISTINCT_VENUES_PERIOD_SQL = """
SELECT group_country, count(DISTINCT venue_id) AS venues_count, count(DISTINCT date) AS days
FROM processed_rsvps GROUP BY ALL
"""

MEMBERS_PER_GROUP_DAILY_SQL = """
SELECT date, group_id, count(DISTINCT member_id) AS members, count(*) AS rows
FROM processed_rsvps WHERE group_id IS NOT NULL GROUP BY ALL
"""

ONLINE_SHARE_SQL = """
SELECT date, group_country, count(*) AS replies,
       count(*) FILTER (WHERE venue_id IS NULL) AS without_venue,
       count(*) FILTER (WHERE venue_id IS NULL) / count(*) AS share
FROM processed_rsvps WHERE rsvp_id IS NOT NULL GROUP BY ALL
"""

FIELD_NULL_RATES_SQL = "\nUNION ALL\n".join(
    f"SELECT date, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE \"{c}\" IS NULL) AS null_rows "
    f"FROM processed_rsvps GROUP BY date" for c in LEAF_COLUMNS)

MEMBER_ACTIVITY_SQL = f"""
SELECT member_id, count(*) AS messages, count(DISTINCT rsvp_id) AS rsvps, count(DISTINCT group_id) AS groups,
       count(*) FILTER (WHERE lower(trim(response)) = 'yes') AS yes_rows,
       count(*) FILTER (WHERE lower(trim(response)) = 'no') AS no_rows,
       min(make_timestamp({_int('mtime')} * 1000)) AS first_reply,
       max(make_timestamp({_int('mtime')} * 1000)) AS last_reply
FROM processed_rsvps WHERE member_id IS NOT NULL GROUP BY ALL
"""

TOP_CITIES_PER_COUNTRY_SQL = """
SELECT group_country, CAST(rank AS INTEGER) AS rank, group_city, replies FROM (
  SELECT group_country, group_city, replies,
         row_number() OVER (PARTITION BY group_country ORDER BY replies DESC, group_city) AS rank
  FROM (SELECT group_country, group_city, count(*) AS replies FROM processed_rsvps
        WHERE group_country IS NOT NULL AND group_city IS NOT NULL AND response IS NOT NULL GROUP BY ALL))
WHERE rank <= 5
"""

TOP_GROUPS_PER_DAY_SQL = """
SELECT date, CAST(rank AS INTEGER) AS rank, group_id, yes_count FROM (
  SELECT date, group_id, yes_count,
         row_number() OVER (PARTITION BY date ORDER BY yes_count DESC, group_id) AS rank
  FROM (SELECT date, group_id, count(*) AS yes_count FROM processed_rsvps
        WHERE group_id IS NOT NULL AND response = 'yes' GROUP BY ALL))
WHERE rank <= 10
"""

TOP_VENUES_PER_CITY_SQL = """
WITH r AS (SELECT * FROM processed_rsvps
           WHERE group_city IS NOT NULL AND venue_id IS NOT NULL AND response = 'yes'),
v AS (SELECT group_city, venue_id, count(*) AS yes_replies FROM r GROUP BY ALL),
nc AS (SELECT group_city, venue_id, venue_name, count(*) AS c FROM r WHERE venue_name IS NOT NULL GROUP BY ALL),
n AS (SELECT group_city, venue_id, venue_name,
             row_number() OVER (PARTITION BY group_city, venue_id ORDER BY c DESC, venue_name) AS k FROM nc),
ranked AS (SELECT v.*, row_number() OVER (PARTITION BY group_city ORDER BY yes_replies DESC, venue_id) AS rank FROM v)
SELECT ranked.group_city, CAST(rank AS INTEGER) AS rank, ranked.venue_id, n.venue_name, yes_replies
FROM ranked LEFT JOIN n ON n.group_city = ranked.group_city AND n.venue_id = ranked.venue_id AND n.k = 1
WHERE rank <= 10
"""

COUNTRY_DAILY_TREND_SQL = """
WITH d AS (SELECT group_country, date, count(response) AS replies FROM processed_rsvps GROUP BY ALL)
SELECT a.group_country, a.date, a.replies, b.replies AS previous, a.replies - b.replies AS change
FROM d a LEFT JOIN d b ON a.group_country IS NOT DISTINCT FROM b.group_country AND b.date = a.date - 1
"""

NEW_GROUPS_PER_DAY_SQL = """
WITH s AS (SELECT DISTINCT group_id, date FROM processed_rsvps WHERE group_id IS NOT NULL),
f AS (SELECT group_id, min(date) AS first FROM s GROUP BY ALL)
SELECT s.date, count(*) AS active_groups, count(*) FILTER (WHERE f.first = s.date) AS new_groups
FROM s JOIN f USING (group_id) GROUP BY s.date
"""

MEMBER_RETURN_RATE_SQL = """
WITH a AS (SELECT DISTINCT member_id, date FROM processed_rsvps WHERE member_id IS NOT NULL),
r AS (SELECT a.date, EXISTS (SELECT 1 FROM a b WHERE b.member_id = a.member_id
                             AND b.date > a.date AND b.date <= a.date + 7) AS back FROM a)
SELECT date, count(*) AS active, count(*) FILTER (WHERE back) AS returning,
       count(*) FILTER (WHERE back) / count(*) AS rate
FROM r GROUP BY date
"""

RESPONSES_ROLLUP_SQL = """
SELECT CASE grouping(group_country, group_city) WHEN 0 THEN 'city' WHEN 1 THEN 'country' ELSE 'all' END AS level,
       group_country, group_city, count(response) AS replies, count(*) AS rows
FROM processed_rsvps GROUP BY ROLLUP (group_country, group_city)
"""

GROUP_ID_VARIANTS_SQL = """
WITH v AS (SELECT group_id, count(*) AS variants FROM (
             SELECT DISTINCT group_id, group_name, group_city, group_country, group_lat, group_lon
             FROM processed_rsvps WHERE group_id IS NOT NULL) GROUP BY group_id),
r AS (SELECT group_id, count(*) AS rows FROM processed_rsvps WHERE group_id IS NOT NULL GROUP BY group_id)
SELECT v.group_id, variants, rows FROM v JOIN r USING (group_id) WHERE variants >= 2
"""

SHARED_GROUP_NAMES_SQL = """
SELECT group_name, group_country, group_city, list_sort(list(DISTINCT group_id)) AS group_ids, count(*) AS rows
FROM processed_rsvps WHERE group_id IS NOT NULL AND group_name IS NOT NULL
GROUP BY ALL HAVING count(DISTINCT group_id) >= 2
"""

_LATEST_CTE = f"""
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rsvp_id ORDER BY {_int('mtime')} DESC NULLS LAST, date DESC,
                                 response DESC NULLS LAST, guests DESC NULLS LAST, mtime DESC NULLS LAST,
                                 member_id DESC NULLS LAST, event_id DESC NULLS LAST, venue_id DESC NULLS LAST,
                                 group_id DESC NULLS LAST, group_name DESC NULLS LAST, group_city DESC NULLS LAST,
                                 group_country DESC NULLS LAST, group_lat DESC NULLS LAST,
                                 group_lon DESC NULLS LAST) AS k,
         count(*) OVER (PARTITION BY rsvp_id) AS versions
  FROM processed_rsvps WHERE rsvp_id IS NOT NULL),
latest AS (SELECT * FROM ranked WHERE k = 1)
"""

LATEST_RSVP_PER_ID_SQL = _LATEST_CTE + """
SELECT rsvp_id, mtime, response, guests, member_id, event_id, venue_id, group_id, group_name, group_city,
       group_country, date, versions FROM latest
"""

GROUP_RESPONSES_LATEST_SQL = _LATEST_CTE + """
SELECT group_name, group_country, group_city, group_lat, group_lon, response, count(response) AS people
FROM latest GROUP BY ALL
"""

GROUP_YES_RATE_SQL = _LATEST_CTE + """
SELECT group_id, count(*) FILTER (WHERE lower(trim(response)) = 'yes') AS yes,
       count(*) FILTER (WHERE lower(trim(response)) = 'no') AS no,
       CASE WHEN count(*) FILTER (WHERE lower(trim(response)) IN ('yes', 'no')) > 0
            THEN count(*) FILTER (WHERE lower(trim(response)) = 'yes')
                 / count(*) FILTER (WHERE lower(trim(response)) IN ('yes', 'no')) END AS yes_rate
FROM latest WHERE group_id IS NOT NULL GROUP BY ALL
"""

EVENT_HEADCOUNT_SQL = _LATEST_CTE + f""",
t AS (SELECT event_id, max(make_timestamp({_int('time')} * 1000)) AS event_time
      FROM processed_rsvps WHERE event_id IS NOT NULL GROUP BY ALL)
SELECT l.event_id, count(*) FILTER (WHERE lower(trim(response)) = 'yes') AS yes_replies,
       count(*) FILTER (WHERE lower(trim(response)) = 'no') AS no_replies,
       coalesce(sum(CASE WHEN lower(trim(response)) = 'yes'
                         THEN 1 + greatest(coalesce({_int('guests')}, 0), 0) END), 0) AS headcount,
       any_value(t.event_time) AS event_time
FROM latest l LEFT JOIN t USING (event_id) WHERE l.event_id IS NOT NULL GROUP BY l.event_id
"""

EVENT_PICKUP_CURVE_SQL = f"""
WITH starts AS (SELECT event_id, max({_int('time')}) AS start FROM processed_rsvps
                WHERE event_id IS NOT NULL GROUP BY event_id HAVING start IS NOT NULL),
cutoffs AS (SELECT event_id, days_before, start::HUGEINT - days_before * 86400000 AS cutoff
            FROM starts CROSS JOIN (VALUES (7), (3), (1), (0)) d(days_before)),
ranked AS (
  SELECT event_id, days_before, rsvp_id, lower(trim(response)) = 'yes' AS yes,
         greatest(coalesce({_int('guests')}, 0), 0) AS extra,
         row_number() OVER (PARTITION BY event_id, days_before, rsvp_id ORDER BY {_int('mtime')} DESC, date DESC,
                            response DESC NULLS LAST, guests DESC NULLS LAST) AS k
  FROM cutoffs JOIN processed_rsvps USING (event_id) WHERE rsvp_id IS NOT NULL AND {_int('mtime')} <= cutoff)
SELECT event_id, days_before, count(rsvp_id), count(*) FILTER (yes), coalesce(sum(1 + extra) FILTER (yes), 0)
FROM cutoffs LEFT JOIN (SELECT * FROM ranked WHERE k = 1) USING (event_id, days_before) GROUP BY ALL
"""

RESPONSE_CHANGES_SQL = f"""
WITH o AS (
  SELECT rsvp_id, response,
         lag(response) OVER w AS prev,
         row_number() OVER w AS k,
         count(*) OVER (PARTITION BY rsvp_id) AS n
  FROM processed_rsvps WHERE rsvp_id IS NOT NULL AND response IS NOT NULL
  WINDOW w AS (PARTITION BY rsvp_id ORDER BY {_int('mtime')} ASC NULLS FIRST, date, response))
SELECT rsvp_id, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> response) AS changes,
       any_value(response) FILTER (WHERE k = 1) AS first_response,
       any_value(response) FILTER (WHERE k = n) AS last_response
FROM o GROUP BY rsvp_id HAVING count(*) FILTER (WHERE prev IS NOT NULL AND prev <> response) >= 1
"""

RSVP_LEAD_TIME_SQL = f"""
WITH l AS (SELECT group_country, ({_int('time')} - {_int('mtime')}) / 3600000.0 AS lead_h
           FROM processed_rsvps WHERE {_int('time')} IS NOT NULL AND {_int('mtime')} IS NOT NULL),
r AS (SELECT group_country, lead_h, row_number() OVER (PARTITION BY group_country ORDER BY lead_h) AS k,
             count(*) OVER (PARTITION BY group_country) AS n FROM l)
SELECT group_country, any_value(n) AS measured,
       any_value(lead_h) FILTER (WHERE k = (n + 1) // 2) AS median_lead_h,
       any_value(lead_h) FILTER (WHERE k = (9 * n + 9) // 10) AS p90_lead_h,
       count(*) FILTER (WHERE lead_h < 0) AS after_start
FROM r GROUP BY group_country
"""

HEAVY_HITTER_GROUPS_SQL = """
WITH r AS (SELECT group_id FROM processed_rsvps WHERE group_id IS NOT NULL AND response IS NOT NULL),
c AS (SELECT group_id, count(*) AS replies FROM r GROUP BY ALL)
SELECT group_id, replies FROM c WHERE replies >= 0.01 * (SELECT count(*) FROM r)
"""

VENUE_GROUP_DISTANCE_SQL = """
WITH d AS (SELECT group_id, venue_id, lat, lon, group_lat, group_lon,
                  TRY_CAST(lat AS DOUBLE) AS a1, TRY_CAST(lon AS DOUBLE) AS o1,
                  TRY_CAST(group_lat AS DOUBLE) AS a2, TRY_CAST(group_lon AS DOUBLE) AS o2
           FROM processed_rsvps WHERE venue_id IS NOT NULL AND group_id IS NOT NULL)
SELECT group_id, venue_id, lat, lon, group_lat, group_lon,
       2 * 6371.0 * asin(sqrt(pow(sin((radians(a2) - radians(a1)) / 2), 2)
           + cos(radians(a1)) * cos(radians(a2)) * pow(sin((radians(o2) - radians(o1)) / 2), 2))) AS distance_km,
       count(*) AS rows
FROM d WHERE a1 IS NOT NULL AND o1 IS NOT NULL AND a2 IS NOT NULL AND o2 IS NOT NULL AND NOT (a1 = 0 AND o1 = 0)
GROUP BY ALL
"""

LATE_ARRIVALS_SQL = """
SELECT date, message_date, CAST(date - message_date AS INTEGER) AS days_late, count(*) AS late_rows
FROM raw_archive WHERE message_date IS NOT NULL AND message_date <> date GROUP BY ALL
"""

RAW_DUPLICATE_ROWS_SQL = """
WITH c AS (SELECT date, value, count(*) AS c FROM raw_archive WHERE value IS NOT NULL GROUP BY ALL)
SELECT date, count(*) FILTER (WHERE c > 1) AS repeated_values,
       coalesce(sum(c - 1) FILTER (WHERE c > 1), 0) AS extra_copies, sum(c) AS rows
FROM c GROUP BY date HAVING count(*) FILTER (WHERE c > 1) >= 1
"""

MESSAGE_SIZE_STATS_SQL = """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS date, count(*) AS records, count(*) FILTER (WHERE value IS NULL) AS null_values,
       coalesce(sum(octet_length(value)), 0) AS total_bytes, max(octet_length(value)) AS max_bytes,
       count(DISTINCT partition) AS partitions
FROM topic_records GROUP BY 1
"""

BACKFILL_HANDOVER_OFFSETS_SQL = """
SELECT topic, partition, min("offset") AS first_offset, max("offset") + 1 AS next_offset, count(*) AS records
FROM topic_records GROUP BY ALL
"""

DUPLICATE_PAYLOADS_SQL = """
SELECT value, count(*) AS copies, min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
FROM topic_records WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2
"""

INGEST_GAPS_SQL = """
WITH o AS (SELECT partition, "offset", timestamp,
                  lag("offset") OVER w AS prev_offset, lag(timestamp) OVER w AS prev_ts
           FROM topic_records WINDOW w AS (PARTITION BY partition ORDER BY "offset"))
SELECT partition, prev_offset AS after_offset, prev_ts AS gap_start, timestamp AS gap_end,
       (epoch_us(timestamp) - epoch_us(prev_ts)) / 60000000.0 AS gap_minutes
FROM o WHERE prev_offset IS NOT NULL AND (epoch_us(timestamp) - epoch_us(prev_ts)) / 60000000.0 > 15
"""

PUBLISH_FEED_SQL = """
SELECT CAST(NULL AS BLOB) AS key, encode(value) AS value, file, line_no FROM feed_lines
"""

BACKFILL_AGGREGATES_SQL = """
WITH g AS (SELECT date, count(response) AS c FROM processed_rsvps
           GROUP BY date, group_name, group_country, group_city, group_lat, group_lon, response),
co AS (SELECT date, count(DISTINCT venue_id) AS c FROM processed_rsvps GROUP BY date, group_country),
ci AS (SELECT date, count(DISTINCT venue_id) AS c FROM processed_rsvps GROUP BY date, group_city)
SELECT date, 'groups' AS aggregate, count(*) AS rows, sum(c) AS total FROM g GROUP BY date
UNION ALL
SELECT date, 'countries', count(*), sum(c) FROM co GROUP BY date
UNION ALL
SELECT date, 'cities', count(*), sum(c) FROM ci GROUP BY date
"""
