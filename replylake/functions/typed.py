"""Typed readings of the text leaves. Nothing here raises: text that does not
convert gives NULL, also with ANSI mode on."""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Epoch milliseconds of the first and last instant with a four-digit year.
FIRST_MS, LAST_MS = -62_135_596_800_000, 253_402_300_799_999


def as_long(text: Column) -> Column:
    """64-bit integer from integer text (surrounding spaces allowed), or NULL."""
    return text.try_cast("bigint")


def as_int(text: Column) -> Column:
    return text.try_cast("int")


def as_double(text: Column) -> Column:
    """Double from text ("37.780" gives 37.78), or NULL."""
    return text.try_cast("double")


def instant(text: Column) -> Column:
    """UTC instant from epoch-millisecond text (quoted digits included), or NULL, also for
    numbers outside the years 1 to 9999."""
    ms = as_long(text)
    return F.when(ms.between(FIRST_MS, LAST_MS), F.timestamp_millis(ms))


def difference(a: Column, b: Column) -> Column:
    """``a - b`` of integers as a double, also where the difference exceeds 64 bits."""
    return (a.cast("decimal(30,0)") - b.cast("decimal(30,0)")).cast("double")


def _topic_elements(group_topics: Column) -> Column:
    """Elements of a JSON array as variants; NULL when the text is not an array."""
    return F.try_variant_get(F.try_parse_json(group_topics), "$", "array<variant>")


def topic_list(group_topics: Column) -> Column:
    """The ``urlkey`` of each element of the topics array, in order (NULL entries for
    elements without one); NULL when the text is not a JSON array."""
    return F.transform(_topic_elements(group_topics),
                       lambda e: F.try_variant_get(e, "$.urlkey", "string"))


def topic_keys(group_topics: Column) -> Column:
    """Distinct urlkeys that are JSON strings, for counting topics. Rows whose text is
    NULL or not an array, and elements without a string urlkey, give an empty array."""
    elements = F.coalesce(_topic_elements(group_topics), F.array().cast("array<variant>"))
    keys = F.transform(
        elements,
        lambda e: F.when(
            F.schema_of_variant(F.variant_get(e, "$.urlkey", "variant")) == F.lit("STRING"),
            F.variant_get(e, "$.urlkey", "string"),
        ),
    )
    return F.array_distinct(F.filter(keys, lambda k: k.isNotNull()))
