"""Reports without a SQL statement, checked against brute-force Python on the small
tables, exact laws, or accuracy bounds."""

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from replylake.operators.quantiles import exact_quantiles
from replylake.plans import reports
from replylake.plans.tables import envelopes, processed, raw
from tests.conftest import tables

SCALES = ["sf0.01", "odd"]


def as_int(text):
    if text is None:
        return None
    t = text.strip()
    if t[:1] in "+-":
        body = t[1:]
    else:
        body = t
    if not body.isdigit() or not body.isascii():
        return None
    v = int(t)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def test_exact_quantiles_against_sorting(spark):
    rng = random.Random(5)
    rows = []
    for key in [None, "a", "b", "hot"]:
        n = 3000 if key == "hot" else rng.randint(1, 40)
        rows += [(key, float(rng.randint(-50, 50)) if rng.random() > 0.05 else None) for _ in range(n)]
    df = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r["k"]: (r["n"], r["q50"], r["q90"], r["q99"]) for r in
           exact_quantiles(df, ["k"], "v", {"q50": "0.5", "q90": "0.9", "q99": "0.99"}).collect()}
    want = {}
    by = defaultdict(list)
    for k, v in rows:
        if v is not None:
            by[k].append(v)
    for k, vs in by.items():
        vs.sort()
        n = len(vs)
        want[k] = (n, vs[math.ceil(n * 5 / 10) - 1], vs[math.ceil(n * 9 / 10) - 1], vs[math.ceil(n * 99 / 100) - 1])
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_group_communities_against_union_find(spark, scale):
    rows = processed(spark, tables(scale)).select("group_id", "member_id").collect()
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_member = defaultdict(set)
    for g, m in rows:
        if g is not None:
            parent.setdefault(g, g)
            if m is not None:
                by_member[m].add(g)
    for groups in by_member.values():
        groups = list(groups)
        for g in groups[1:]:
            parent[find(g)] = find(groups[0])
    comps = defaultdict(list)
    for g in parent:
        comps[find(g)].append(g)

    def order(g):
        n = as_int(g)
        return (n is None, n if n is not None else 0, g)

    want = {}
    for members in comps.values():
        smallest = min(members, key=order)
        for g in members:
            want[g] = (smallest, len(members))
    got = {r["group_id"]: (r["community"], r["size"]) for r in reports.group_communities(spark, tables(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_topic_counts_against_python(spark, scale):
    rows = processed(spark, tables(scale)).select("date", "group_id", "group_topics").collect()
    replies, groups = Counter(), defaultdict(set)
    for d, g, t in rows:
        try:
            arr = json.loads(t) if t is not None else None
        except ValueError:
            arr = None
        if not isinstance(arr, list):
            continue
        topics = {e["urlkey"] for e in arr if isinstance(e, dict) and isinstance(e.get("urlkey"), str)}
        for topic in topics:
            replies[(d, topic)] += 1
            if g is not None:
                groups[(d, topic)].add(g)
    want = {k: (n, len(groups[k])) for k, n in replies.items()}
    got = {(r["date"], r["topic"]): (r["replies"], r["groups"]) for r in reports.topic_counts(spark, tables(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_topic_pairs_against_python(spark, scale):
    rows = processed(spark, tables(scale)).select("group_id", "group_topics").collect()
    carried = defaultdict(set)
    for g, t in rows:
        if g is None or t is None:
            continue
        try:
            arr = json.loads(t)
        except ValueError:
            continue
        if isinstance(arr, list):
            carried[g] |= {e["urlkey"] for e in arr if isinstance(e, dict) and isinstance(e.get("urlkey"), str)}
    want = Counter()
    for topics in carried.values():
        ts = sorted(topics, key=lambda s: s.encode("utf-8"))
        for i, a in enumerate(ts):
            for b in ts[i + 1:]:
                want[(a, b)] += 1
    got = {(r["topic_a"], r["topic_b"]): r["groups"] for r in reports.topic_pairs(spark, tables(scale)).collect()}
    assert got == dict(want)


def exact_distinct(rows, keys, counted):
    sets = defaultdict(set)
    for r in rows:
        k = tuple(r[c] for c in keys)
        sets[k]
        if r[counted] is not None:
            sets[k].add(r[counted])
    return {k: len(v) for k, v in sets.items()}


def within(est, exact):
    return (est == 0) == (exact == 0) and abs(est - exact) <= max(2, 0.05 * exact)


@pytest.mark.parametrize("scale", SCALES)
def test_approx_distinct_within_bounds(spark, scale):
    rows = processed(spark, tables(scale)).collect()
    venues = exact_distinct(rows, ["date", "group_country"], "venue_id")
    got = {(r[0], r[1]): r[2] for r in reports.approx_venues_by_country(spark, tables(scale)).collect()}
    assert got.keys() == venues.keys() and all(within(got[k], venues[k]) for k in venues)
    members = exact_distinct([r for r in rows if r["group_id"] is not None], ["date", "group_id"], "member_id")
    got = {(r[0], r[1]): r[2] for r in reports.approx_members_per_group(spark, tables(scale)).collect()}
    assert got.keys() == members.keys() and all(within(got[k], members[k]) for k in members)


def test_period_estimate_from_stored_sketches(spark, workdir):
    from replylake.operators.profiles import venue_sketches
    from replylake.sources.lake import write_days
    df = processed(spark, tables("sf0.01"))
    write_days(venue_sketches(df), f"{workdir}/state")
    got = {r[0]: r[1] for r in reports.venues_for_period(spark, f"{workdir}/state", "2024-01-01", "2024-01-10").collect()}
    want = exact_distinct(df.collect(), ["group_country"], "venue_id")
    assert {k[0] for k in want} == set(got) and all(within(got[k[0]], v) for k, v in want.items())


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters_bound(spark, scale):
    rows = [r for r in processed(spark, tables(scale)).select("group_id", "response").collect()
            if r[0] is not None and r[1] is not None]
    n = len(rows)
    exact = Counter(r[0] for r in rows)
    got = {r[0]: r[1] for r in reports.heavy_hitter_groups(spark, tables(scale)).collect()}
    assert {g for g, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[g] >= 0.005 * n and abs(got[g] - exact[g]) <= 0.001 * n for g in got)


@pytest.mark.parametrize("scale", SCALES)
def test_lead_time_quantiles_rank_accuracy(spark, scale):
    leads = defaultdict(list)
    for c, t, m in processed(spark, tables(scale)).select("group_country", "time", "mtime").collect():
        if as_int(t) is not None and as_int(m) is not None:
            leads[c].append((as_int(t) - as_int(m)) / 3_600_000.0)
    got = {r[0]: r for r in reports.approx_lead_time_quantiles(spark, tables(scale)).collect()}
    assert set(got) == set(leads)
    for c, vs in leads.items():
        n = len(vs)
        assert got[c]["measured"] == n
        for q, col in [(0.5, "p50_lead_h"), (0.9, "p90_lead_h"), (0.99, "p99_lead_h")]:
            v = got[c][col]
            assert sum(x <= v for x in vs) >= (q - 0.01) * n and sum(x < v for x in vs) <= (q + 0.01) * n


@pytest.mark.parametrize("scale", SCALES)
def test_payload_sample_size_and_repeatability(spark, scale):
    env = envelopes(spark, tables(scale))
    per_day = Counter(r[0] for r in env.select(F.to_date("timestamp")).collect())
    a = reports.payload_sample(spark, tables(scale)).collect()
    b = reports.payload_sample(spark, tables(scale)).collect()
    assert sorted(a) == sorted(b)
    assert Counter(r["date"] for r in a) == {d: min(100, n) for d, n in per_day.items()}
    assert len({(r[0], r[1]) for r in a}) == len(a)


@pytest.mark.parametrize("scale", SCALES)
def test_relay_delay_against_python(spark, scale):
    parsed = reports.parse_payloads(spark, tables(scale)).select("partition", "offset", "mtime")
    env = envelopes(spark, tables(scale)).select("partition", "offset", "timestamp")
    delays = defaultdict(list)
    for r in env.join(parsed, ["partition", "offset"]).collect():
        m = as_int(r["mtime"])
        if m is not None:
            micros = (r["timestamp"] - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
            delays[r["timestamp"].date()].append((micros - m * 1000) / 1e6)
    got = {r["date"]: r for r in reports.relay_delay(spark, tables(scale)).collect()}
    assert set(got) == set(delays)
    for d, vs in delays.items():
        vs.sort()
        g = got[d]
        assert (g["measured"], g["late_1h"], g["late_1d"]) == (len(vs), sum(v > 3600 for v in vs), sum(v > 86400 for v in vs))
        assert g["max_delay_s"] == pytest.approx(vs[-1]) and g["median_delay_s"] == pytest.approx(vs[(len(vs) + 1) // 2 - 1])


@pytest.mark.parametrize("scale", SCALES)
def test_reconciliation_against_python(spark, scale):
    lo, hi = dt.date(2024, 1, 21), dt.date(2024, 1, 23)
    log, arch = Counter(), Counter()
    for ts, v in envelopes(spark, tables(scale)).select("timestamp", "value").collect():
        if lo <= ts.date() <= hi:
            log[(ts.date(), bytes(v).decode("utf-8", "replace") if v is not None else None)] += 1
    for v, md in raw(spark, tables(scale)).select(F.col("value").cast("binary"), "message_date").collect():
        if md is not None and lo <= md <= hi:
            arch[(md, bytes(v).decode("utf-8", "replace") if v is not None else None)] += 1
    want = {k: (log[k], arch[k]) for k in set(log) | set(arch) if log[k] != arch[k]}
    got = {(r[0], r[1]): (r[2], r[3]) for r in reports.raw_topic_reconciliation(spark, tables(scale)).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_rows_per_day_law(spark, scale):
    counts = {r["date"]: r for r in reports.rows_per_day(spark, tables(scale)).collect()}
    parsed = reports.backfill_processed(spark, tables(scale))
    from replylake.functions.payload import all_leaves_null
    per_day = parsed.groupBy("date").agg(F.count(F.lit(1)).alias("n"),
                                         F.count(F.when(all_leaves_null(), 1)).alias("nulls")).collect()
    assert {r["date"]: (r["n"], r["nulls"]) for r in per_day} == {
        d: (r["raw_rows"], r["all_null_rows"]) for d, r in counts.items()}


def test_state_upsert_equals_latest(spark):
    folder = tables("odd")
    latest = reports.latest_rsvp_per_id(spark, folder).drop("versions")
    assert Counter(tuple(r) for r in reports.rsvp_state_upsert(spark, folder).collect()) == Counter(
        tuple(r) for r in latest.collect())


def test_state_merge_is_idempotent_and_order_free(spark):
    from replylake.operators.latest import STATE_COLUMNS, merge_state
    df = processed(spark, tables("odd"))
    days = sorted(r[0] for r in df.select("date").distinct().collect())
    state = None
    for d in reversed(days + days[:2]):
        state = merge_state(state, df.where(F.col("date") == d)).checkpoint()
    latest = reports.latest_rsvp_per_id(spark, tables("odd")).select(*STATE_COLUMNS)
    assert Counter(tuple(r) for r in state.collect()) == Counter(tuple(r) for r in latest.collect())


def test_backfill_aggregates_laws(spark):
    folder = tables("odd")
    summary = {(r[0], r[1]): (r[2], r[3]) for r in reports.backfill_aggregates(spark, folder).collect()}
    df = processed(spark, folder)
    for name, fn, measure in [("groups", reports.group_responses, "response_count"),
                              ("countries", reports.venues_by_country, "venues_count"),
                              ("cities", reports.venues_by_city, "venues_count")]:
        daily = fn(spark, folder).groupBy("date").agg(F.count(F.lit(1)), F.sum(measure)).collect()
        for d, n, total in daily:
            assert summary[(d, name)] == (n, total)
    responses = {r[0]: r[1] for r in df.where(F.col("response").isNotNull()).groupBy("date").count().collect()}
    assert all(summary[(d, "groups")][1] == responses.get(d, 0) for d, a in summary if a == "groups")


def test_weekly_venues_within_bounds(spark):
    rows = processed(spark, tables("sf0.01")).collect()
    exact = defaultdict(set)
    for r in rows:
        week = r["date"] - dt.timedelta(days=r["date"].weekday())
        exact[(week, r["group_country"])]
        if r["venue_id"] is not None:
            exact[(week, r["group_country"])].add(r["venue_id"])
    got = {(r[0], r[1]): r[2] for r in reports.weekly_venues_by_country(spark, tables("sf0.01")).collect()}
    assert got.keys() == exact.keys() and all(within(got[k], len(v)) for k, v in exact.items())


@pytest.mark.parametrize("scale", SCALES)
def test_rows_per_day_counts(spark, scale):
    import re
    per_day = defaultdict(lambda: [0, 0, 0, set()])
    for v, d in raw(spark, tables(scale)).select(F.col("value").cast("binary"), "date").collect():
        c = per_day[d]
        c[0] += 1
        if v is None:
            c[1] += 1
            continue
        if re.fullmatch(rb"[ \t\r\n]*", bytes(v)):
            c[2] += 1
        c[3].add(bytes(v))
    got = {r["date"]: (r["raw_rows"], r["null_values"], r["blank_values"], r["distinct_values"])
           for r in reports.rows_per_day(spark, tables(scale)).collect()}
    assert got == {d: (c[0], c[1], c[2], len(c[3])) for d, c in per_day.items()}


@pytest.mark.parametrize("name", ["hourly_volume", "message_size_stats", "payload_sample", "schema_drift_report",
                                  "raw_topic_reconciliation", "relay_delay"])
def test_reports_do_not_depend_on_session_time_zone(spark, name):
    folder = tables("odd")
    utc = Counter(tuple(r) for r in getattr(reports, name)(spark, folder).collect())
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = Counter(tuple(r) for r in getattr(reports, name)(spark, folder).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == utc


def test_yes_forecast_is_the_recent_daily_mean(spark):
    # Made-up replies for the test: one group, yes counts 1..14 on fourteen days.
    rows = []
    for i in range(14):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=i)
        rows += [("g1", "yes", day)] * (i + 1) + [("g1", "no", day)]
    df = spark.createDataFrame(rows, "group_id string, response string, date date")
    from replylake.operators.profiles import yes_forecast
    r = yes_forecast(df).first()
    recent, prior = sum(range(8, 15)) / 7, sum(range(1, 8)) / 7
    assert r["forecast_date"] == dt.date(2024, 1, 15)
    assert r["recent_mean"] == pytest.approx(recent) and r["prior_mean"] == pytest.approx(prior)
    assert r["yes_forecast"] == pytest.approx(recent + (recent - prior) / 7)
    assert r["yes_total"] == sum(range(1, 15)) and r["active_days"] == 14


def as_double(text):
    if text is None:
        return None
    try:
        return float(text.strip())
    except ValueError:
        return None


@pytest.mark.parametrize("scale", SCALES)
def test_typed_rsvps_against_python(spark, scale):
    rows = processed(spark, tables(scale)).collect()
    got = Counter(tuple(tuple(v) if isinstance(v, list) else v for v in r)
                  for r in reports.typed_rsvps(spark, tables(scale)).collect())
    want = Counter()
    epoch = dt.datetime(1970, 1, 1)
    for r in rows:
        def ms(text):
            v = as_int(text)
            return epoch + dt.timedelta(milliseconds=v) if v is not None else None
        try:
            arr = json.loads(r["group_topics"]) if r["group_topics"] is not None else None
        except ValueError:
            arr = None
        topics = None
        if isinstance(arr, list):
            topics = tuple((e.get("urlkey") if isinstance(e.get("urlkey"), str) else None) if isinstance(e, dict)
                           else None for e in arr)
        guests = as_int(r["guests"])
        want[(as_int(r["rsvp_id"]), ms(r["mtime"]), r["response"], r["visibility"],
              guests if guests is not None and -2**31 <= guests < 2**31 else None,
              as_int(r["member_id"]), as_int(r["venue_id"]), as_double(r["lat"]), as_double(r["lon"]),
              r["event_id"], ms(r["time"]), as_int(r["group_id"]), r["group_name"], r["group_city"],
              r["group_country"], as_double(r["group_lat"]), as_double(r["group_lon"]), topics, r["date"])] += 1
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_hourly_volume_agrees_with_parsed_records(spark, scale):
    from replylake.functions.schema import LEAF_COLUMNS
    parsed = reports.parse_payloads(spark, tables(scale)).join(
        envelopes(spark, tables(scale)).select("partition", "offset", "timestamp"), ["partition", "offset"])
    want = Counter()
    for r in parsed.collect():
        hour = r["timestamp"].replace(minute=0, second=0, microsecond=0)
        c = want.setdefault(hour, Counter())
        c["records"] += 1
        c["yes"] += r["response"] == "yes"
        c["no"] += r["response"] == "no"
        c["unusable"] += all(r[k] is None for k in LEAF_COLUMNS)
    got = {r["hour"]: (r["records"], r["yes"], r["no"], r["unusable"])
           for r in reports.hourly_volume(spark, tables(scale)).collect()}
    assert got == {h: (c["records"], c["yes"], c["no"], c["unusable"]) for h, c in want.items()}


def test_components_of_a_long_chain(spark):
    from replylake.operators.graph import group_components
    # Made-up memberships for the test: member i belongs to groups i and i+1, a chain of 300 groups.
    rows = [(str(g), f"m{i}") for i in range(299) for g in (i, i + 1)]
    df = spark.createDataFrame(rows, "group_id string, member_id string")
    got = {r[0]: (r[1], r[2]) for r in group_components(df).collect()}
    assert got == {str(g): ("0", 300) for g in range(300)}
