"""Decoding, parsing and flattening of message payloads.

All of it is built-in Spark expressions, so it runs inside generated code and is
shared unchanged by batch jobs and streaming queries.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, functions as F

from replylake.functions.schema import LAYOUT, LEAF_COLUMNS, Layout, rsvp_schema


def payload_text(value: Column) -> Column:
    """Payload bytes as text, byte for byte (invalid UTF-8 is kept, not replaced)."""
    return value.cast("string")


def utf8_text(value: Column) -> Column:
    """Payload bytes as UTF-8 text with invalid sequences replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def utc_day(timestamp: Column) -> Column:
    """UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour(timestamp: Column) -> Column:
    """The instant truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_micros(F.floor(F.unix_micros(timestamp) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def message_day(timestamp: Column, zone: str = "UTC") -> Column:
    """Calendar day of a log time: in UTC by default, or in the session time zone
    (``zone="session"``)."""
    if zone == "UTC":
        return utc_day(timestamp)
    if zone == "session":
        return F.to_date(timestamp)
    raise ValueError("zone must be 'UTC' or 'session'")


def load_day(clock: Column | None = None, zone: str = "UTC") -> Column:
    """Day on which a micro-batch is loaded. ``current_timestamp`` is fixed per batch
    and kept in the offset log, so a replayed batch files its rows under the same day."""
    return message_day(clock if clock is not None else F.current_timestamp(), zone)


def parse_plain(text: Column, layout: Layout = LAYOUT) -> Column:
    """``from_json`` into the fixed RSVP struct (permissive: bad input gives NULLs)."""
    return F.from_json(text, rsvp_schema(layout), {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})


# JSON tokens: a string (possibly cut off before its closing quote), a structural
# character, or a run of other characters (numbers, literals, junk). Possessive repeats match
# long strings in a loop; others recurse for every character and overflow the stack.
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
TOKEN_PATTERN = _STRING + r'?|[{}\[\],:]|[^\s{}\[\],:"]+'
# A root member whose value is complete: a closed string, a scalar running to the end,
# or a nested value (balanced, since it ends at depth 1).
# A JSON number or literal; a cut-off number such as "1." or "-" is not one.
_SCALAR = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?|true|false|null"
COMPLETE_MEMBER = "^" + _STRING + ":(?:" + _STRING + "|" + _SCALAR + r"|[{\[].*)$"


def close_cut_object(text: Column) -> Column:
    """For an object that never closes, the text of its complete root members as a
    closed object (members cut off are dropped; a number running to the end counts as
    complete). NULL when the object closes. Runs as a fold over the text's tokens."""
    tokens = F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)
    init = F.struct(F.lit(0).alias("depth"), F.lit("").alias("kept"), F.lit("").alias("pending"),
                    F.lit(False).alias("closed"))

    def state(depth, kept, pending, closed):
        return F.struct(depth.alias("depth"), kept.alias("kept"), pending.alias("pending"), closed.alias("closed"))

    def join(kept, member):
        return F.when(kept == F.lit("{"), F.concat(kept, member)).otherwise(F.concat(kept, F.lit(","), member))

    def step(acc, t):
        d, kept, pending = acc["depth"], acc["kept"], acc["pending"]
        opening, closing = t.isin("{", "["), t.isin("}", "]")
        return (F.when(acc["closed"], acc)
                .when(d == 0, state(F.lit(1), F.lit("{"), F.lit(""), t != F.lit("{")))
                .when(opening, state(d + 1, kept, F.concat(pending, t), F.lit(False)))
                .when(closing & (d == 1), state(F.lit(0), kept, pending, F.lit(True)))
                .when(closing, state(d - 1, kept, F.concat(pending, t), F.lit(False)))
                .when((t == F.lit(",")) & (d == 1), state(d, join(kept, pending), F.lit(""), F.lit(False)))
                .otherwise(state(d, kept, F.concat(pending, t), F.lit(False))))

    def finish(acc):
        complete = (acc["depth"] == 1) & F.regexp_like(acc["pending"], F.lit(COMPLETE_MEMBER))
        body = F.when(complete, join(acc["kept"], acc["pending"])).otherwise(acc["kept"])
        return F.when(~acc["closed"], F.concat(body, F.lit("}")))

    return F.aggregate(tokens, init, step, finish)


def with_parsed(df: DataFrame, value: str = "value", out: str = "parsed", layout: Layout = LAYOUT) -> DataFrame:
    """Adds ``out``, the payload parsed into the fixed RSVP struct.

    Text is read as UTF-8 (invalid sequences become U+FFFD). Keys match case-sensitively,
    unknown keys are ignored, a repeated key keeps its last value and text after the
    first complete object is ignored. An object cut off before it closes keeps the root
    members that were complete. The plain parse runs once, in its own projection; only
    objects that parse to all NULLs are re-read through :func:`close_cut_object`.
    """
    src = df.schema[value].dataType.simpleString()
    text = utf8_text(F.col(value)) if src == "binary" else F.col(value)
    staged = df.withColumn("__text", text).withColumn("__p1", parse_plain(F.col("__text"), layout))
    suspect = F.regexp_like(F.col("__text"), F.lit(r"^\s*\{")) & parsed_all_null(F.col("__p1"), layout)
    closed = close_cut_object(F.col("__text"))
    repaired = parse_plain(F.coalesce(closed, F.col("__text")), layout)
    # A syntax error inside a nested object leaves that object NULL and the rest in place;
    # such text is no JSON, unless it is only cut off. Few rows need the second and third check.
    nested = [F.col("__p1").getField(parent).isNull() for parent, _ in LAYOUT if parent]
    broken = reduce(or_, nested) & F.json_object_keys("__text").isNull() & closed.isNull()
    return staged.withColumn(out, F.when(suspect, repaired).when(~broken, F.col("__p1"))).drop("__text", "__p1")


def leaf_columns(parsed: Column, layout: Layout = LAYOUT) -> list[Column]:
    """The leaves of a parsed payload, unprefixed and in payload order."""
    cols = []
    for parent, leaves in layout:
        for leaf in leaves:
            src = parsed.getField(parent).getField(leaf) if parent else parsed.getField(leaf)
            cols.append(src.alias(leaf))
    return cols


def flatten_payloads(df: DataFrame, value: str = "value", keep: tuple[str, ...] = (),
                     layout: Layout = LAYOUT) -> DataFrame:
    """Parse ``value`` and expand it to the layout's leaf columns (24 by default), carrying ``keep`` columns
    before (those named ``partition``/``offset``) or after (everything else) the leaves.

    One row out per row in; empty, blank, NULL or unparseable payloads give all-NULL rows.
    Parsing is done by :func:`with_parsed`.
    """
    lead = [c for c in keep if c in ("partition", "offset")]
    tail = [c for c in keep if c not in lead]
    parsed = with_parsed(df.select(*lead, value, *tail), value, "__p", layout)
    return parsed.select(*lead, *leaf_columns(F.col("__p"), layout), *tail)


def all_leaves_null(prefix: str = "") -> Column:
    """True when all 24 leaf columns are NULL."""
    return F.coalesce(*[F.col(prefix + c) for c in LEAF_COLUMNS]).isNull()


def parsed_all_null(parsed: Column, layout: Layout = LAYOUT) -> Column:
    """True when a parsed payload flattens to NULLs only."""
    return F.coalesce(*leaf_columns(parsed, layout)).isNull()
