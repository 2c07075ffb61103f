"""Versions of a reply: the latest version of each ``rsvp_id`` and answer changes.

A reply can be sent again with the same ``rsvp_id``: a retry repeats it byte for byte,
a change carries a later ``mtime``. Versions are ranked by ``mtime`` read as an integer
(unreadable lowest), then ``date``, then ``response`` and ``guests`` as text (NULL lowest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from replylake.functions.typed import as_long

STATE_COLUMNS = ["rsvp_id", "mtime", "response", "guests", "member_id", "event_id", "venue_id",
                 "group_id", "group_name", "group_city", "group_country", "date"]


def ranked(df: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows with a non-NULL rsvp_id and a struct that orders its versions. The remaining
    columns follow in the struct, so equal ranks still resolve the same way every run."""
    rest = [c for c in STATE_COLUMNS if c not in ("rsvp_id",)] + list(extra)
    return df.where(F.col("rsvp_id").isNotNull()).select(
        "rsvp_id",
        F.struct(as_long(F.col("mtime")).alias("k_mtime"), F.col("date").alias("k_date"),
                 F.col("response").alias("k_response"), F.col("guests").alias("k_guests"),
                 *[F.col(c) for c in rest]).alias("v"),
    )


def latest_per_rsvp(df: DataFrame, with_versions: bool = True, extra: tuple[str, ...] | list[str] = ()) -> DataFrame:
    """One row per rsvp_id: the highest-ranked version, and how many rows it has.

    A grouped ``max`` over the ranking struct, so it aggregates partially before the
    shuffle and a much-repeated id does not land whole in one task."""
    aggs = [F.max("v").alias("v")]
    if with_versions:
        aggs.append(F.count(F.lit(1)).alias("versions"))
    out = ranked(df, tuple(extra)).groupBy("rsvp_id").agg(*aggs)
    cols = ["rsvp_id"] + [F.col("v." + c).alias(c) for c in STATE_COLUMNS[1:] + list(extra)]
    if with_versions:
        cols.append("versions")
    return out.select(*cols)


def merge_state(state: DataFrame | None, day_rows: DataFrame) -> DataFrame:
    """Upsert one day's rows into a per-rsvp_id state: the higher-ranked version wins.
    The merge is a max, so merging a day twice or days out of order gives the same state."""
    incoming = latest_per_rsvp(day_rows, with_versions=False)
    both = incoming if state is None else state.select(*STATE_COLUMNS).unionByName(incoming)
    return latest_per_rsvp(both, with_versions=False)


def response_changes(df: DataFrame) -> DataFrame:
    """RSVPs whose answer changed: number of adjacent versions with different response
    text, with the first and last answer. Identical (mtime, date, response) rows are
    collapsed first, which cannot change the count, so the ordered window only sees
    the distinct versions of each id."""
    versions = (df.where(F.col("rsvp_id").isNotNull() & F.col("response").isNotNull())
                .select("rsvp_id", as_long(F.col("mtime")).alias("m"), "date", "response")
                .distinct())
    w = Window.partitionBy("rsvp_id").orderBy(F.col("m").asc_nulls_first(), "date", "response")
    flagged = versions.withColumn(
        "changed", (F.lag("response").over(w).isNotNull() & (F.lag("response").over(w) != F.col("response"))).cast("int"))
    order = F.struct(F.col("m"), F.col("date"), F.col("response"))
    return (flagged.groupBy("rsvp_id")
            .agg(F.sum("changed").cast("bigint").alias("changes"),
                 F.min_by("response", order).alias("first_response"),
                 F.max_by("response", order).alias("last_response"))
            .where(F.col("changes") >= 1))
