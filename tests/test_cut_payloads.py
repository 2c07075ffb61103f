"""Cut-off payloads: for random payloads cut at random places, the parse must keep
exactly the root members whose value was complete before the cut (a number running
to the cut counts), judged here by plain Python from the member positions."""

import json
import random
import re

from pyspark.sql import functions as F

from replylake.functions.payload import flatten_payloads

NUMBER = re.compile(r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?")
# Made-up text pieces for the test, including quotes, backslashes and non-ASCII.
ALPHABET = ['a', 'b', ' ', '"', '\\', 'é', '東', '{', '}', ',', ':', '1']


def random_text(rng):
    return "".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 6)))


def random_members(rng):
    members = {
        "rsvp_id": rng.randint(0, 10**12),
        "mtime": rng.randint(10**12, 2 * 10**12),
        "response": rng.choice(["yes", "no", "Yes", random_text(rng)]),
        "guests": rng.choice([0, 1, 2.5, -3, 1e-7, None, True]),
        "visibility": random_text(rng),
        "venue": rng.choice([{"venue_id": rng.randint(1, 99), "venue_name": random_text(rng), "lat": rng.uniform(-90, 90)},
                             "online", None]),
        "member": {"member_id": rng.randint(1, 999), "member_name": random_text(rng)},
        "group": {"group_topics": [{"urlkey": random_text(rng)} for _ in range(rng.randint(0, 3))],
                  "group_city": random_text(rng), "group_lat": round(rng.uniform(-90, 90), 3)},
        "extra": [1, {"x": random_text(rng)}],
    }
    keys = list(members)
    rng.shuffle(keys)
    return [(k, members[k]) for k in keys[: rng.randint(1, len(keys))]]


def cut_case(rng):
    separators = rng.choice([(",", ":"), (", ", ": ")])
    members = random_members(rng)
    text, spans = "{", []
    for i, (k, v) in enumerate(members):
        if i:
            text += separators[0]
        text += json.dumps(k, ensure_ascii=rng.random() < 0.5) + separators[1]
        start = len(text)
        text += json.dumps(v, ensure_ascii=rng.random() < 0.5, separators=(",", ":"))
        spans.append((k, v, start, len(text)))
    text += "}"
    cut = rng.randint(1, len(text) - 1)
    kept = []
    for k, v, start, end in spans:
        if end <= cut:
            kept.append(f"{json.dumps(k)}:{json.dumps(v, separators=(',', ':'))}")
        elif start < cut < end and isinstance(v, (int, float)) and not isinstance(v, bool) \
                and NUMBER.fullmatch(text[start:cut]):
            kept.append(f"{json.dumps(k)}:{text[start:cut]}")
    return text[:cut], "{" + ",".join(kept) + "}"


def test_cut_payloads_keep_complete_members(spark):
    rng = random.Random(2024)
    cases = [cut_case(rng) for _ in range(400)]
    df = spark.createDataFrame([(i, cut, whole) for i, (cut, whole) in enumerate(cases)],
                               "i int, cut string, whole string")
    got = {r[0]: tuple(r[1:]) for r in flatten_payloads(df.select("i", F.col("cut").alias("value")), keep=("i",))
           .select("i", *LEAVES).collect()}
    want = {r[0]: tuple(r[1:]) for r in flatten_payloads(df.select("i", F.col("whole").alias("value")), keep=("i",))
            .select("i", *LEAVES).collect()}
    bad = [(cases[i][0], got[i], want[i]) for i in got if got[i] != want[i]]
    assert not bad, bad[:3]
    # The cases cover both outcomes: some cuts keep members, some keep a cut number.
    assert sum(w != "{}" for _, w in cases) > 100
    assert any(re.search(r":-?[0-9.eE+-]+}$", w) and not c.endswith("}") for c, w in cases)


LEAVES = ["venue_name", "lat", "venue_id", "visibility", "response", "guests", "member_id", "member_name",
          "rsvp_id", "mtime", "group_topics", "group_city", "group_lat"]
