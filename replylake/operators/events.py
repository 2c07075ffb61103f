"""Reports on events that people accept: clashes between them, and invitations to coming ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from replylake.functions.typed import as_long
from replylake.operators.latest import latest_per_rsvp
from replylake.operators.similar import similar_groups

HOUR_MS = 3_600_000


def event_starts(df: DataFrame) -> DataFrame:
    """``event_id`` and ``start_ms``: the latest readable start among an event's rows."""
    return df.where("event_id IS NOT NULL").groupBy("event_id").agg(F.max(as_long(F.col("time"))).alias("start_ms")).where(
        "start_ms IS NOT NULL")


def attendance_clashes(df: DataFrame, hours: int = 2) -> DataFrame:
    """How many of the people who accept an event also accept one that starts less than ``hours``
    apart, and the event that most of them share.

    Each person's events meet by person and time slot, so only events of neighbouring slots are
    compared, and a person with many events is spread over many slots.
    """
    width = hours * HOUR_MS
    yes = latest_per_rsvp(df, with_versions=False).where(
        (F.lower(F.trim("response")) == "yes") & F.col("member_id").isNotNull())
    accepted = yes.select("member_id", "event_id").distinct().join(event_starts(df), "event_id")
    placed = accepted.withColumn("slot", F.expr(f"start_ms div {width}L"))
    other = placed.select("member_id", F.col("event_id").alias("rival"), F.col("start_ms").alias("rival_ms"),
                          F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1)).alias("slot"))
    apart = F.abs(F.col("start_ms").cast("decimal(20,0)") - F.col("rival_ms").cast("decimal(20,0)"))
    clashes = placed.join(other, ["member_id", "slot"]).where((F.col("event_id") != F.col("rival")) & (apart < width))
    shared = clashes.groupBy("event_id", "rival").agg(F.count(F.lit(1)).alias("shared"))
    rivals = shared.groupBy("event_id").agg(F.min(F.struct(-F.col("shared"), "rival")).alias("best")).select(
        "event_id", F.col("best.rival").alias("rival_event_id"), (-F.col("best.col1")).alias("shared"))
    people = clashes.select("event_id", "member_id").distinct().groupBy("event_id").agg(F.count(F.lit(1)).alias("clashing"))
    found = accepted.groupBy("event_id").agg(F.count(F.lit(1)).alias("accepted"))
    return found.join(people, "event_id", "left").join(rivals, "event_id", "left").select(
        "event_id", "accepted", F.coalesce("clashing", F.lit(0)).alias("clashing"), "rival_event_id",
        F.coalesce("shared", F.lit(0)).alias("shared"))


def event_suggestions(df: DataFrame, as_of: dt.datetime, k: int = 5) -> DataFrame:
    """For each member the next events of up to ``k`` groups that are new to them and similar to their own.

    ``as_of`` is a time in UTC. Groups are ranked by their greatest similarity to one of the
    member's groups, then by the earlier start and the smaller id.
    """
    now = int(as_of.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    coming = event_starts(df).where(F.col("start_ms") >= now)
    hosts = df.where("event_id IS NOT NULL AND group_id IS NOT NULL").select("event_id", "group_id").distinct()
    following = hosts.join(coming, "event_id").groupBy("group_id").agg(F.min(F.struct("start_ms", "event_id")).alias("event"))
    close = similar_groups(df).select(F.col("group_id").alias("own"), F.col("similar_group_id").alias("group_id"), "similarity")
    # One row for each group, so that a group with very many members is joined with a single row.
    offers = close.join(following, "group_id").groupBy("own").agg(
        F.collect_list(F.struct("group_id", "similarity", "event")).alias("offers"))
    links = df.where("member_id IS NOT NULL AND group_id IS NOT NULL").select("member_id", "group_id").distinct()
    offered = links.join(offers, links["group_id"] == offers["own"]).select("member_id", F.explode("offers").alias("o"))
    scores = offered.groupBy("member_id", "o.group_id", "o.event").agg(F.max("o.similarity").alias("score"))
    order = Window.partitionBy("member_id").orderBy(F.desc("score"), "event.start_ms", "group_id")
    ranked = scores.join(links, ["member_id", "group_id"], "left_anti").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= k).select("member_id", "rank", "group_id", "event.event_id", "event.start_ms", "score")


# DuckDB statements of the same results over ``processed_rsvps``.
_INTEGER = "(CASE WHEN regexp_full_match(trim({0}), '[+-]?[0-9]+') THEN TRY_CAST(trim({0}) AS BIGINT) END)"
_STARTS = f"""starts AS (SELECT event_id, max({_INTEGER.format('time')})::HUGEINT AS start FROM processed_rsvps
           WHERE event_id IS NOT NULL GROUP BY event_id HAVING start IS NOT NULL)"""

ATTENDANCE_CLASHES_SQL = f"""
WITH {_STARTS},
latest AS (
  SELECT *, row_number() OVER (PARTITION BY rsvp_id ORDER BY {_INTEGER.format('mtime')} DESC NULLS LAST, date DESC,
                               response DESC NULLS LAST, guests DESC NULLS LAST, mtime DESC NULLS LAST,
                               member_id DESC NULLS LAST, event_id DESC NULLS LAST) AS k
  FROM processed_rsvps WHERE rsvp_id IS NOT NULL),
accepted AS (SELECT DISTINCT member_id, event_id, start FROM latest JOIN starts USING (event_id)
             WHERE k = 1 AND lower(trim(response)) = 'yes' AND member_id IS NOT NULL),
clashes AS (SELECT a.member_id, a.event_id, b.event_id AS rival FROM accepted a JOIN accepted b USING (member_id)
            WHERE a.event_id <> b.event_id AND abs(a.start - b.start) < 7200000),
shared AS (SELECT event_id, rival, count(*) AS n, row_number() OVER (PARTITION BY event_id ORDER BY count(*) DESC, rival) AS k
           FROM clashes GROUP BY event_id, rival),
people AS (SELECT event_id, count(DISTINCT member_id) AS clashing FROM clashes GROUP BY event_id)
SELECT a.event_id, count(*), coalesce(any_value(clashing), 0), any_value(rival), coalesce(any_value(n), 0)
FROM accepted a LEFT JOIN people p ON p.event_id = a.event_id LEFT JOIN shared s ON s.event_id = a.event_id AND s.k = 1
GROUP BY a.event_id
"""

# As of 2024-01-11 00:00 UTC.
EVENT_SUGGESTIONS_SQL = f"""
WITH {_STARTS},
links AS (SELECT DISTINCT member_id, group_id FROM processed_rsvps WHERE member_id IS NOT NULL AND group_id IS NOT NULL),
sizes AS (SELECT group_id, count(*) AS size FROM links GROUP BY group_id),
pairs AS (SELECT a.group_id, b.group_id AS other, count(*) AS n FROM links a JOIN links b USING (member_id)
          WHERE a.group_id <> b.group_id GROUP BY ALL),
close AS (SELECT p.group_id, other, n, n / (a.size + b.size - n) AS similarity
            FROM pairs p JOIN sizes a ON a.group_id = p.group_id JOIN sizes b ON b.group_id = other
            QUALIFY row_number() OVER (PARTITION BY p.group_id ORDER BY similarity DESC, n DESC, other) <= 5),
following AS (SELECT DISTINCT group_id, event_id, start FROM processed_rsvps JOIN starts USING (event_id)
              WHERE group_id IS NOT NULL AND start >= 1704931200000
              QUALIFY dense_rank() OVER (PARTITION BY group_id ORDER BY start, event_id) = 1),
scores AS (SELECT member_id, other, max(similarity) AS score FROM links JOIN close USING (group_id) GROUP BY ALL)
SELECT member_id, row_number() OVER w AS rank, other, event_id, start, score
FROM scores s JOIN following f ON f.group_id = other
WHERE NOT EXISTS (SELECT 1 FROM links l WHERE l.member_id = s.member_id AND l.group_id = other)
WINDOW w AS (PARTITION BY member_id ORDER BY score DESC, start, other) QUALIFY rank <= 5
"""
