"""Payload validation: why a message is not a usable RSVP object, and which of its
keys fall outside the fixed layout.

The checks parse the text as a variant (exact JSON types) after wrapping it as
``[payload, "<end marker>"]``: a single complete value then gives a two-element array
ending in the marker, while cut-off text, trailing text or a second value do not.
Duplicate keys are allowed (``spark.sql.variant.allowDuplicateKeys``), as JSON
readers keep the last one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from replylake.functions.schema import LAYOUT, PARENTS, ROOT_KEYS

END_MARKER = "~end-of-payload~"

REASONS = ["null", "invalid_utf8", "blank", "malformed", "not_object", "bad_shape", "no_known_fields"]


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Variant parsing rejects repeated keys unless this is on; JSON readers keep the last."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _wrapped(text: Column) -> Column:
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{END_MARKER}"]')))


def _complete(w: Column) -> Column:
    return (F.try_variant_get(w, "$[1]", "string") == F.lit(END_MARKER)) & F.try_variant_get(
        w, "$[2]", "variant").isNull()


def single_value(text: Column) -> Column:
    """The payload as one JSON variant, or NULL unless the text is exactly one value
    apart from surrounding white space."""
    w = _wrapped(text)
    return F.when(_complete(w), F.variant_get(w, "$[0]", "variant"))


# Reading a variant as a struct succeeds exactly for JSON objects (any keys); the
# probe field name only has to be a valid one. Cheaper than computing its schema.
OBJECT_PROBE = "struct<__probe__: variant>"


def _is_object(v: Column) -> Column:
    return F.try_variant_get(v, "$", OBJECT_PROBE).isNotNull()


def with_rejection_reason(df: DataFrame, value: str = "value", out: str = "reason") -> DataFrame:
    """Adds ``out``: the first reason that applies to a binary or text payload, or NULL
    if it passes.

    null, invalid_utf8, blank, malformed, not_object, bad_shape (venue, member, event
    or group present and not null but not an object), no_known_fields (none of the nine
    root keys). Unknown, repeated or missing keys alone do not fail a payload.
    The payload is parsed once, in its own projection, and the checks read the result.
    """
    text = F.col(value).cast("string")
    staged = df.withColumn("__w", _wrapped(text))
    staged = staged.withColumn("__v", F.when(_complete(F.col("__w")), F.variant_get("__w", "$[0]", "variant")))
    children = [F.variant_get("__v", f"$.{p}", "variant").alias(f"__k_{p}") for p in PARENTS]
    staged = staged.select("*", _is_object(F.col("__v")).alias("__kind"), *children,
                           F.json_object_keys(text).alias("__keys"))
    bad_parent = F.lit(False)
    for p in PARENTS:
        k = F.col(f"__k_{p}")
        bad_parent = bad_parent | (k.isNotNull() & ~F.is_variant_null(k) & ~_is_object(k))
    known = F.lit(False)
    for key in ROOT_KEYS:
        known = known | F.array_contains("__keys", key)
    reason = (
        F.when(F.col(value).isNull(), "null")
        .when(~F.is_valid_utf8(text), "invalid_utf8")
        .when(F.regexp_like(text, F.lit(r"^[ \t\r\n]*$")), "blank")
        .when(F.col("__v").isNull(), "malformed")
        .when(~F.col("__kind"), "not_object")
        .when(bad_parent, "bad_shape")
        .when(~known, "no_known_fields")
    )
    temp = ["__w", "__v", "__kind", "__keys"] + [f"__k_{p}" for p in PARENTS]
    return staged.withColumn(out, reason).drop(*temp)


def unknown_key_paths(text: Column) -> Column:
    """Distinct key paths of a JSON object payload outside the layout: root keys, and
    ``parent.key`` for keys directly inside an object-valued venue, member, event or group.
    Compared case-sensitively; array elements are not examined. The text is parsed once."""
    return F.flatten(F.transform(F.array(F.try_parse_json(text)), _unknown_paths))


def _members(value: Column) -> Column:
    """The members of a variant that holds an object, else an empty map."""
    return F.coalesce(F.try_variant_get(value, "$", "map<string,variant>"), F.create_map().cast("map<string,variant>"))


def _unknown_paths(payload: Column) -> Column:
    def unknown(keys: Column, known: list[str]) -> Column:
        return F.filter(keys, lambda k: ~k.isin(known))

    def below(parent: str, keys: Column) -> Column:
        return F.transform(keys, lambda k: F.concat(F.lit(parent + "."), k))

    nested = []
    for parent, leaves in LAYOUT:
        if parent:
            # The last copy of a repeated key counts, and text that looks like an object is text.
            child = F.map_keys(_members(F.try_variant_get(payload, f"$.{parent}", "variant")))
            nested.append(below(parent, unknown(child, leaves)))
    return F.concat(unknown(F.map_keys(_members(payload)), ROOT_KEYS), *nested)
