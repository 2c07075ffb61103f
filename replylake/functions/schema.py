"""The fixed RSVP payload layout, defined once.

Every leaf is read as a string, so that ids, counts, coordinates and times keep the
spelling the feed used; typed views are derived separately (see ``typed``).
"""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, DateType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)

# Parents and their leaves, in payload order. ``None`` marks leaves at the root.
Layout = list[tuple[str | None, list[str]]]
LAYOUT: Layout = [
    ("venue", ["venue_name", "lon", "lat", "venue_id"]),
    (None, ["visibility", "response", "guests"]),
    ("member", ["member_id", "photo", "member_name"]),
    (None, ["rsvp_id", "mtime"]),
    ("event", ["event_name", "event_id", "time", "event_url"]),
    ("group", ["group_topics", "group_city", "group_country", "group_id",
               "group_name", "group_lon", "group_urlname", "group_lat"]),
]

PARENTS = [parent for parent, _ in LAYOUT if parent]
ROOT_KEYS = [key for parent, leaves in LAYOUT for key in ([parent] if parent else leaves)]
LEAF_COLUMNS = [leaf for _, leaves in LAYOUT for leaf in leaves]
# Paths as they appear in the JSON text: root keys, and parent.leaf for nested leaves.
LEAF_PATHS = [f"{parent}.{leaf}" if parent else leaf for parent, leaves in LAYOUT for leaf in leaves]


def _strings(names: list[str]) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


def leaf_names(layout: Layout) -> list[str]:
    return [leaf for _, leaves in layout for leaf in leaves]


def extended(**new: str | None) -> Layout:
    """The layout with further leaves, each given with its parent (``None`` for the root)."""
    grown = [(parent, leaves + [leaf for leaf, owner in new.items() if parent and owner == parent]) for parent, leaves in LAYOUT]
    return grown + [(None, [leaf for leaf, owner in new.items() if owner is None])]


def rsvp_schema(layout: Layout = LAYOUT) -> StructType:
    fields: list[StructField] = []
    for parent, leaves in layout:
        if parent:
            fields.append(StructField(parent, StructType(_strings(leaves)), True))
        else:
            fields.extend(_strings(leaves))
    return StructType(fields)


RSVP_SCHEMA = rsvp_schema()

# Spark's Kafka source schema: the message envelope.
ENVELOPE_SCHEMA = StructType([
    StructField("key", BinaryType(), True),
    StructField("value", BinaryType(), True),
    StructField("topic", StringType(), True),
    StructField("partition", IntegerType(), True),
    StructField("offset", LongType(), True),
    StructField("timestamp", TimestampType(), True),
    StructField("timestampType", IntegerType(), True),
])

# Columns stored in raw files; ``date`` (and ``batch``) are directory levels.
RAW_SCHEMA = StructType([
    StructField("value", StringType(), True),
    StructField("message_date", DateType(), True),
])

PROCESSED_SCHEMA = StructType(_strings(LEAF_COLUMNS))
