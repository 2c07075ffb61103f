"""Reports over processed replies: activity, rankings, trends, topics, places and
reply versions. Each takes the processed rows (24 text leaves plus ``date``)."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window, functions as F

from replylake.functions import typed
from replylake.functions.schema import LEAF_COLUMNS
from replylake.operators.aggregates import count_if, normalized_response, venues_by
from replylake.operators.latest import STATE_COLUMNS, latest_per_rsvp, ranked
from replylake.operators.quantiles import exact_quantiles
from replylake.operators.sketches import distinct_sketches, estimate
from replylake.operators.topk import top_k


def venues_by_country_city(df: DataFrame) -> DataFrame:
    """Distinct venues per day for each city within its country."""
    return venues_by(df, ["group_country", "group_city"])


def distinct_venues_period(df: DataFrame) -> DataFrame:
    """Distinct venues and active days per country over all the rows given."""
    return df.groupBy("group_country").agg(F.count_distinct("venue_id").alias("venues_count"),
                                           F.count_distinct("date").alias("days"))


def members_per_group_daily(df: DataFrame) -> DataFrame:
    """Exact distinct members and rows per day and group id."""
    return (df.where(F.col("group_id").isNotNull()).groupBy("date", "group_id")
            .agg(F.count_distinct("member_id").alias("members"), F.count(F.lit(1)).alias("rows")))


def online_share(df: DataFrame) -> DataFrame:
    """Share of replies per day and country that name no venue."""
    return (df.where(F.col("rsvp_id").isNotNull()).groupBy("date", "group_country")
            .agg(F.count(F.lit(1)).alias("replies"), count_if(F.col("venue_id").isNull()).alias("without_venue"))
            .withColumn("share", F.col("without_venue") / F.col("replies")))


def field_null_rates(df: DataFrame) -> DataFrame:
    """Rows and NULL rows per day for each of the 24 leaf columns (one pass, then unpivot)."""
    aggs = [F.count(F.lit(1)).alias("rows")] + [count_if(F.col(c).isNull()).alias(c) for c in LEAF_COLUMNS]
    wide = df.groupBy("date").agg(*aggs)
    pairs = ", ".join(f"'{c}', `{c}`" for c in LEAF_COLUMNS)
    return wide.select("date", "rows", F.expr(f"stack({len(LEAF_COLUMNS)}, {pairs}) AS (column_name, null_rows)")) \
        .select("date", "column_name", "rows", "null_rows")


def member_activity(df: DataFrame) -> DataFrame:
    """Per member: rows, distinct replies and groups, yes/no rows, first and last reply time."""
    r = normalized_response()
    t = typed.instant(F.col("mtime"))
    return (df.where(F.col("member_id").isNotNull()).groupBy("member_id")
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.count_distinct("rsvp_id").alias("rsvps"),
                 F.count_distinct("group_id").alias("groups"),
                 count_if(r == "yes").alias("yes_rows"),
                 count_if(r == "no").alias("no_rows"),
                 F.min(t).alias("first_reply"), F.max(t).alias("last_reply")))


def top_cities_per_country(df: DataFrame, k: int = 5) -> DataFrame:
    counts = (df.where(F.col("group_country").isNotNull() & F.col("group_city").isNotNull()
                       & F.col("response").isNotNull())
              .groupBy("group_country", "group_city").agg(F.count(F.lit(1)).alias("replies")))
    ranked = top_k(counts, ["group_country"], [F.col("replies").desc(), F.col("group_city").asc()], k)
    return ranked.select("group_country", F.col("rank").cast("int"), "group_city", "replies")


def top_groups_per_day(df: DataFrame, k: int = 10) -> DataFrame:
    counts = (df.where(F.col("group_id").isNotNull() & (F.col("response") == "yes"))
              .groupBy("date", "group_id").agg(F.count(F.lit(1)).alias("yes_count")))
    ranked = top_k(counts, ["date"], [F.col("yes_count").desc(), F.col("group_id").asc()], k)
    return ranked.select("date", F.col("rank").cast("int"), "group_id", "yes_count")


def top_venues_per_city(df: DataFrame, k: int = 10) -> DataFrame:
    """Venues with the most yes replies per group city, with their most frequent name."""
    rows = df.where(F.col("group_city").isNotNull() & F.col("venue_id").isNotNull() & (F.col("response") == "yes"))
    named = rows.groupBy("group_city", "venue_id", "venue_name").agg(F.count(F.lit(1)).alias("c"))
    name_order = F.when(F.col("venue_name").isNotNull(), F.struct((-F.col("c")).alias("neg"), F.col("venue_name")))
    per_venue = named.groupBy("group_city", "venue_id").agg(
        F.sum("c").alias("yes_replies"), F.min_by("venue_name", name_order).alias("venue_name"))
    ranked = top_k(per_venue, ["group_city"], [F.col("yes_replies").desc(), F.col("venue_id").asc()], k)
    return ranked.select("group_city", F.col("rank").cast("int"), "venue_id", "venue_name",
                         F.col("yes_replies").cast("bigint"))


def country_daily_trend(df: DataFrame) -> DataFrame:
    """Replies per country and day, beside the same country's count on the day before."""
    daily = df.groupBy("group_country", "date").agg(F.count("response").alias("replies"))
    prev = daily.select(F.col("group_country").alias("pc"), F.date_add("date", 1).alias("pd"),
                        F.col("replies").alias("previous"))
    joined = daily.join(prev, daily["group_country"].eqNullSafe(prev["pc"]) & (daily["date"] == prev["pd"]), "left")
    return joined.select("group_country", "date", "replies", "previous",
                         (F.col("replies") - F.col("previous")).alias("change"))


def new_groups_per_day(df: DataFrame) -> DataFrame:
    seen = df.where(F.col("group_id").isNotNull()).select("group_id", "date").distinct()
    active = seen.groupBy("date").agg(F.count(F.lit(1)).alias("active_groups"))
    first = seen.groupBy("group_id").agg(F.min("date").alias("date")).groupBy("date") \
        .agg(F.count(F.lit(1)).alias("new_groups"))
    return (active.join(first, "date", "left")
            .select("date", "active_groups", F.coalesce("new_groups", F.lit(0)).cast("bigint").alias("new_groups")))


def member_return_rate(df: DataFrame, days: int = 7) -> DataFrame:
    """Per day: active members and those active again within the next ``days`` days.
    Only the next active day of a member is needed, so a window over the member's
    distinct active days (at most the days in the table) suffices."""
    active = df.where(F.col("member_id").isNotNull()).select("member_id", "date").distinct()
    w = Window.partitionBy("member_id").orderBy("date")
    nxt = active.withColumn("next_date", F.lead("date").over(w))
    returning = F.col("next_date").isNotNull() & (F.datediff("next_date", "date") <= days)
    return (nxt.groupBy("date").agg(F.count(F.lit(1)).alias("active"), count_if(returning).alias("returning"))
            .withColumn("rate", F.col("returning") / F.col("active")))


def group_topics_long(df: DataFrame) -> DataFrame:
    """One row per (row, distinct topic urlkey) of the group_topics JSON array."""
    return df.select("date", "group_id", F.explode(typed.topic_keys(F.col("group_topics"))).alias("topic"))


def topic_counts(df: DataFrame) -> DataFrame:
    return (group_topics_long(df).groupBy("date", "topic")
            .agg(F.count(F.lit(1)).alias("replies"), F.count_distinct("group_id").alias("groups")))


def topic_pairs(df: DataFrame) -> DataFrame:
    """Groups carrying each pair of topics. Pairs are formed per group from its distinct
    topics, so a group contributes at most (topics in the vocabulary)^2/2 pairs however
    many rows it has."""
    carried = group_topics_long(df.where(F.col("group_id").isNotNull())).select("group_id", "topic").distinct()
    a, b = carried.alias("a"), carried.alias("b")
    pairs = a.join(b, (F.col("a.group_id") == F.col("b.group_id")) & (F.col("a.topic") < F.col("b.topic")))
    return (pairs.groupBy(F.col("a.topic").alias("topic_a"), F.col("b.topic").alias("topic_b"))
            .agg(F.count(F.lit(1)).alias("groups")))


def typed_rsvps(df: DataFrame) -> DataFrame:
    """The processed rows with numeric, time and list types; unconvertible text is NULL."""
    return df.select(
        typed.as_long(F.col("rsvp_id")).alias("rsvp_id"),
        typed.instant(F.col("mtime")).alias("mtime"),
        "response", "visibility",
        typed.as_int(F.col("guests")).alias("guests"),
        typed.as_long(F.col("member_id")).alias("member_id"),
        typed.as_long(F.col("venue_id")).alias("venue_id"),
        typed.as_double(F.col("lat")).alias("venue_lat"),
        typed.as_double(F.col("lon")).alias("venue_lon"),
        "event_id",
        typed.instant(F.col("time")).alias("event_time"),
        typed.as_long(F.col("group_id")).alias("group_id"),
        "group_name", "group_city", "group_country",
        typed.as_double(F.col("group_lat")).alias("group_lat"),
        typed.as_double(F.col("group_lon")).alias("group_lon"),
        typed.topic_list(F.col("group_topics")).alias("group_topics"),
        "date",
    )


EARTH_RADIUS_KM = 6371.0


def haversine_km(lat1, lon1, lat2, lon2) -> F.Column:
    """Great-circle distance in km between two points given in degrees."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(a))


def venue_group_distance(df: DataFrame) -> DataFrame:
    keys = ["group_id", "venue_id", "lat", "lon", "group_lat", "group_lon"]
    d = {c: typed.as_double(F.col(c)) for c in ("lat", "lon", "group_lat", "group_lon")}
    usable = (d["lat"].isNotNull() & d["lon"].isNotNull() & d["group_lat"].isNotNull() & d["group_lon"].isNotNull()
              & F.col("venue_id").isNotNull() & F.col("group_id").isNotNull()
              & ~((d["lat"] == 0) & (d["lon"] == 0)))
    counted = df.where(usable).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    dist = haversine_km(typed.as_double(F.col("lat")), typed.as_double(F.col("lon")),
                        typed.as_double(F.col("group_lat")), typed.as_double(F.col("group_lon")))
    return counted.select(*keys, dist.alias("distance_km"), "rows")


def responses_rollup(df: DataFrame) -> DataFrame:
    """Replies and rows per (country, city), per country and overall, in one pass."""
    agg = (df.rollup("group_country", "group_city")
           .agg(F.count("response").alias("replies"), F.count(F.lit(1)).alias("rows"),
                F.grouping_id().alias("gid")))
    level = F.when(F.col("gid") == 0, "city").when(F.col("gid") == 1, "country").otherwise("all")
    return agg.select(level.alias("level"), "group_country", "group_city", "replies", "rows")


def group_id_variants(df: DataFrame) -> DataFrame:
    variant = F.struct("group_name", "group_city", "group_country", "group_lat", "group_lon")
    return (df.where(F.col("group_id").isNotNull()).groupBy("group_id")
            .agg(F.count_distinct(variant).alias("variants"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("variants") >= 2))


def shared_group_names(df: DataFrame) -> DataFrame:
    """Name-and-place keys shared by two or more group ids (the ids are the output)."""
    return (df.where(F.col("group_id").isNotNull() & F.col("group_name").isNotNull())
            .groupBy("group_name", "group_country", "group_city")
            .agg(F.sort_array(F.collect_set("group_id")).alias("group_ids"), F.count(F.lit(1)).alias("rows"))
            .where(F.size("group_ids") >= 2))


def latest_rsvp_per_id(df: DataFrame) -> DataFrame:
    return latest_per_rsvp(df)


def group_responses_latest(df: DataFrame) -> DataFrame:
    """Current answers per group name and place: one latest version per rsvp_id. Versions that
    rank equal can name different places, so all remaining columns decide between them."""
    latest = latest_per_rsvp(df, extra=[c for c in df.columns if c not in STATE_COLUMNS])
    keys = ["group_name", "group_country", "group_city", "group_lat", "group_lon", "response"]
    return latest.groupBy(*keys).agg(F.count("response").alias("people"))


def group_yes_rate(df: DataFrame) -> DataFrame:
    r = F.lower(F.trim(F.col("response")))
    latest = latest_per_rsvp(df).where(F.col("group_id").isNotNull())
    out = latest.groupBy("group_id").agg(count_if(r == "yes").alias("yes"), count_if(r == "no").alias("no"))
    total = F.col("yes") + F.col("no")
    return out.withColumn("yes_rate", F.when(total > 0, F.col("yes") / total))


def _attendance() -> Column:
    """People that a reply brings: its sender and the guests; NULL unless it says yes."""
    guests = typed.as_long(F.col("guests"))
    return F.when(F.lower(F.trim(F.col("response"))) == "yes",
                  1 + F.when(guests >= 0, guests).otherwise(0).cast("decimal(20,0)"))


def event_pickup_curve(df: DataFrame, days_before: tuple[int, ...] = (7, 3, 1, 0)) -> DataFrame:
    """Replies, yes answers and expected headcount of each event as they stood some days before
    its start, from the latest version of every reply at that time."""
    start = typed.as_long(F.col("time")).cast("decimal(20,0)")
    cutoffs = df.where("event_id IS NOT NULL").groupBy("event_id").agg(F.max(start).alias("start")).where(
        "start IS NOT NULL").select("event_id", "start", F.explode(F.array(*map(F.lit, days_before))).alias("days_before"))
    age = F.col("start") - typed.as_long(F.col("mtime")).cast("decimal(20,0)")
    starts = cutoffs.select("event_id", "start").distinct()
    # Days from the reply to the start: it counts at every cutoff that is no earlier.
    timed = df.join(starts, "event_id").withColumn("days_before", F.explode(F.filter(
        F.array(*map(F.lit, days_before)), lambda days: age >= days.cast("decimal(20,0)") * 86_400_000)))
    latest = ranked(timed, ("days_before",)).groupBy("v.event_id", "v.days_before", "rsvp_id").agg(F.max("v").alias("v"))
    counted = latest.select("event_id", "days_before", "v.response", "v.guests").groupBy("event_id", "days_before").agg(
        F.count(F.lit(1)).alias("replies"), F.count(_attendance()).alias("yes_replies"), F.sum(_attendance()).alias("headcount"))
    return cutoffs.join(counted, ["event_id", "days_before"], "left").select("event_id", "days_before", *(
        F.coalesce(x, F.lit(0)).cast("long").alias(x) for x in ("replies", "yes_replies", "headcount")))


def event_headcount(df: DataFrame) -> DataFrame:
    """Current yes/no answers per event and expected attendance (1 + guests per yes)."""
    r = F.lower(F.trim(F.col("response")))
    latest = latest_per_rsvp(df).where(F.col("event_id").isNotNull())
    counts = latest.groupBy("event_id").agg(
        count_if(r == "yes").alias("yes_replies"), count_if(r == "no").alias("no_replies"),
        F.coalesce(F.sum(_attendance()), F.lit(0)).cast("bigint").alias("headcount"))
    times = (df.where(F.col("event_id").isNotNull()).groupBy("event_id")
             .agg(F.max(typed.instant(F.col("time"))).alias("event_time")))
    return counts.join(times, "event_id", "left")


def lead_hours(df: DataFrame) -> DataFrame:
    """Rows whose time and mtime read as integers, with lead_h = (time - mtime) in hours."""
    t, m = typed.as_long(F.col("time")), typed.as_long(F.col("mtime"))
    return df.where(t.isNotNull() & m.isNotNull()).select(
        "group_country", (typed.difference(t, m) / F.lit(3_600_000.0)).alias("lead_h"))


def rsvp_lead_time(df: DataFrame) -> DataFrame:
    """Exact median and 90th percentile of reply lead time per country."""
    leads = lead_hours(df)
    q = exact_quantiles(leads, ["group_country"], "lead_h", {"median_lead_h": "0.5", "p90_lead_h": "0.9"})
    after = leads.groupBy("group_country").agg(count_if(F.col("lead_h") < 0).alias("after_start"))
    return (q.join(after, q["group_country"].eqNullSafe(after["group_country"]))
            .select(q["group_country"], q["n"].alias("measured"), "median_lead_h", "p90_lead_h", "after_start"))


def approx_lead_time_quantiles(df: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile of lead time per country from a mergeable
    quantile summary (rank error about 1/accuracy), with the exact row count."""
    leads = lead_hours(df)
    p = F.percentile_approx("lead_h", [0.5, 0.9, 0.99], accuracy)
    return (leads.groupBy("group_country").agg(F.count(F.lit(1)).alias("measured"), p.alias("p"))
            .select("group_country", "measured", F.col("p")[0].alias("p50_lead_h"),
                    F.col("p")[1].alias("p90_lead_h"), F.col("p")[2].alias("p99_lead_h")))


def venue_sketches(df: DataFrame) -> DataFrame:
    """Per-day mergeable state of distinct venues per country."""
    return distinct_sketches(df, ["date", "group_country"], "venue_id")


def approx_members_per_group(df: DataFrame) -> DataFrame:
    s = distinct_sketches(df.where(F.col("group_id").isNotNull()), ["date", "group_id"], "member_id")
    return s.select("date", "group_id", estimate().alias("members"))


def heavy_hitter_groups(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Group ids carrying at least ``share`` of all rows that have a group and a response.
    Counts are exact grouped counts (partial aggregation); the total is their sum, so the rows are read once."""
    rows = df.where(F.col("group_id").isNotNull() & F.col("response").isNotNull())
    counts = rows.groupBy("group_id").agg(F.count(F.lit(1)).alias("replies")).checkpoint(eager=True)
    total = counts.agg(F.sum("replies")).first()[0] or 0
    return counts.where(F.col("replies") >= F.lit(math.ceil(Fraction(str(share)) * total)))


def yes_forecast(df: DataFrame, window_days: int = 7) -> DataFrame:
    """Next-day yes replies per group: the mean of its daily yes counts over the last
    ``window_days`` days of the table (days without replies count as 0), with the
    previous window's mean and the day-over-day trend between the two windows."""
    r = F.lower(F.trim(F.col("response")))
    first_day, last_day = df.agg(F.min("date"), F.max("date")).first()
    days = (last_day - first_day).days + 1 if last_day else 1
    # A short history fills the windows only in part.
    recent_days, prior_days = min(days, window_days), min(max(days - window_days, 0), window_days)
    start_recent = F.date_sub(F.lit(last_day), window_days - 1)
    start_prior = F.date_sub(F.lit(last_day), 2 * window_days - 1)
    rows = df.where(F.col("group_id").isNotNull())
    recent = count_if((r == "yes") & (F.col("date") >= start_recent)) / F.lit(float(recent_days))
    prior = count_if((r == "yes") & (F.col("date") >= start_prior) & (F.col("date") < start_recent)) / F.lit(
        float(prior_days)) if prior_days else recent
    out = rows.groupBy("group_id").agg(recent.alias("recent_mean"), prior.alias("prior_mean"),
                                       count_if(r == "yes").alias("yes_total"),
                                       F.count_distinct("date").alias("active_days"))
    trend = (F.col("recent_mean") - F.col("prior_mean")) / F.lit(float(window_days))
    return out.select(
        "group_id", F.date_add(F.lit(last_day), 1).alias("forecast_date"),
        F.greatest(F.lit(0.0), F.col("recent_mean") + trend).alias("yes_forecast"),
        "recent_mean", "prior_mean", "yes_total", "active_days")
