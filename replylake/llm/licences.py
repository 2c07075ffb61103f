"""Licence scans: an exact set-similarity join of text blocks with licence templates.

A text matches a template if a run of its words, twice as long as the template but at least
``RUN`` words, holds at least ``CONTAINMENT`` of the template's different words, however they
are spread over lines. Blocks overlap so that each run lies whole in one of them. Words are ordered by how many documents hold them, rarest first. Two
sets that share enough words must share one among their first few in that order (prefix
filter), the block must be long enough (length filter), and the words after the shared one
must suffice (positional filter); only pairs that pass all three are compared in full.

Some statements differ in one word. A template gives no label where a better match has all
the words that it found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from replylake.session import stored

CONTAINMENT = 0.8
RUN = 16  # about a line of prose
OTHER = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
WORD = OTHER.replace("[", "[^", 1) + "+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Usual statements of public licences, with the label each one gives.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3.0",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
    "Public License as published by the Free Software Foundation": "gpl",
    "Released under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "Licensed under CC BY 4.0": "cc-by",
    "Licensed under CC BY-NC 4.0": "cc-by-nc",
    "Licensed under CC BY-SA 4.0": "cc-by-sa",
    "All rights reserved": "all-rights-reserved",
}


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit(WORD), F.lit(0))


def _count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD))


def _templates(docs: DataFrame, templates: dict[str, str], containment: float) -> DataFrame:
    """A row for each template: ``label``, its words rarest first, how many must be found, and
    in how long a run of words (``reach``)."""
    given = docs.sparkSession.range(1).select(F.inline(F.array(*(
        F.struct(F.lit(text).alias("statement"), F.lit(label).alias("label")) for text, label in templates.items()))))
    given = given.select("label", "statement", F.explode(F.array_distinct(_words(F.col("statement")))).alias("word"))
    known = sorted({x["word"] for x in given.select("word").distinct().collect()})
    held = F.array_intersect(_words(F.col("text")), F.array(*map(F.lit, known)))
    frequency = docs.select(F.explode(held).alias("word")).groupBy("word").count()
    ranked = given.join(F.broadcast(frequency), "word", "left").withColumn("ranked", F.struct(
        F.coalesce("count", F.lit(0)).alias("count"), "word"))
    return ranked.groupBy("statement", "label").agg(F.sort_array(F.collect_list("ranked")).alias("ranked")).select(
        "label", "ranked", F.ceil(F.size("ranked") * F.lit(containment) - 1e-9).cast("int").alias("need"),
        F.greatest(2 * F.size(_words(F.col("statement"))), F.lit(RUN)).alias("reach"))


def matching_blocks(docs: DataFrame, templates: dict[str, str] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Every pair of a block and a template it contains, unless a better match there (a higher
    score, or as high with more words) has all the words found of it: the document's ``doc_id`` and ``text_hash``,
    ``block`` (from 0), ``label`` and ``score``, the largest share of the template's words in a run."""
    # One row per template: as small as the list given.
    table = stored(_templates(docs, templates, containment), "templates")
    rows = table.collect()
    order = sorted({(x["count"], x["word"]) for row in rows for x in row["ranked"]})
    ordered = F.array(*(F.lit(word) for _, word in order))
    firsts = sorted({x["word"] for row in rows for x in row["ranked"][: len(row["ranked"]) - row["need"] + 1]})
    least = min((row["need"] for row in rows), default=0)

    step = max((row["reach"] for row in rows), default=1)

    def cut(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - 1, F.lit(0)), F.lit(step))
        return F.transform(starts, lambda i: F.slice(words, i + 1, F.lit(2 * step)))

    starts = F.col("text").rlike(rf"(?i)(?<!{WORD[:-1]})(?:{'|'.join(firsts)})(?!{WORD[:-1]})")
    # The words are a variable of the outer function, so that they are taken from the text once.
    blocks = docs.where(starts).select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(
        F.transform(F.array(_words(F.col("text"))), cut)[0]).alias("block", "all"))
    # The first argument sets the order, so the words of a block come rarest first.
    blocks = blocks.withColumn("words", F.array_intersect(ordered, "all"))
    blocks = blocks.where(F.size("words") >= least)
    prefix = F.slice("words", 1, F.size("words") - least + 1)
    found = blocks.select("*", F.posexplode(prefix).alias("at", "word"))

    own = table.select("label", "need", "reach", F.col("ranked.word").alias("wanted"))
    own = own.select("*", F.posexplode(F.slice("wanted", 1, F.size("wanted") - F.col("need") + 1)).alias("from", "word"))
    rest = F.least(F.size("words") - F.col("at"), F.size("wanted") - F.col("from"))
    pairs = found.join(F.broadcast(own), "word").where((F.size("words") >= F.col("need")) & (rest >= F.col("need")))
    pairs = pairs.where(F.size(F.array_intersect("words", "wanted")) >= F.col("need")).drop("at", "from", "word", "words").distinct()
    # The best run can begin with a word of the template.
    begins = F.filter(F.sequence(F.lit(1), F.size("all")), lambda i: F.array_contains("wanted", F.get("all", i - 1)))
    runs = F.transform(begins, lambda i: F.sort_array(F.array_intersect("wanted", F.slice("all", i, F.col("reach")))))
    best = F.array_max(F.transform(runs, lambda x: F.struct(F.size(x).alias("n"), x.alias("words"))))["words"]
    pairs = pairs.withColumn("shared", best).where(F.size("shared") >= F.col("need"))
    match = F.struct((F.size("shared") / F.size("wanted")).alias("score"), F.size("wanted").alias("size"), "shared", "label")
    matches = pairs.groupBy("doc_id", "text_hash", "block").agg(F.collect_set(match).alias("matches"))

    def beaten(x: Column) -> Column:
        return F.exists("matches", lambda y: (F.struct(y["score"], y["size"]) > F.struct(x["score"], x["size"]))
                        & (F.size(F.array_except(x["shared"], y["shared"])) == 0))

    return matches.select("doc_id", "text_hash", "block", F.inline(F.filter("matches", lambda x: ~beaten(x)))).select(
        "doc_id", "text_hash", "block", "label", "score").distinct()


def scan_licences(docs: DataFrame, templates: dict[str, str] = TEMPLATES, containment: float = CONTAINMENT) -> DataFrame:
    """Licence phrases and statements in every whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``n_words``, ``n_base`` (places where the words of a known phrase stand next to
    each other), ``first_word`` and ``last_word`` (their smallest and largest word number from
    0, else null), ``base_labels``, ``labels`` (also those of matching templates) and ``score``
    (the best containment; 1 if there is a phrase, 0 if nothing matches). A-Z are lower-cased;
    a word is a run of letters, digits and characters beyond ASCII. A null text has no words.
    Repeated rows are scanned alike and all returned.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    joined = {phrase: phrase.replace(" ", f"{OTHER}+") for phrase in PHRASES}
    places = rf"(?i)(?<!{WORD[:-1]})(?:{'|'.join(joined.values())})(?!{WORD[:-1]})"
    before_first = F.regexp_extract("text", rf"(?s)^(.*?){places}", 1)
    before_last = F.regexp_extract("text", rf"(?s)^(.*){places}", 1)
    has = F.col("text").rlike(places)
    base = F.array_compact(F.array(*(F.when(F.col("text").rlike(
        rf"(?i)(?<!{WORD[:-1]}){joined[phrase]}(?!{WORD[:-1]})"), label) for phrase, label in PHRASES.items())))
    own = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _count(F.col("text")).cast("long").alias("n_words"),
        F.when(has, F.regexp_count("text", F.lit(places))).otherwise(0).cast("long").alias("n_base"),
        F.when(has, _count(before_first)).cast("long").alias("first_word"),
        F.when(has, _count(before_last)).cast("long").alias("last_word"),
        F.when(has, F.array_sort(F.array_distinct(base))).otherwise(F.array().cast("array<string>")).alias("base"))
    added = matching_blocks(docs, templates, containment).groupBy("doc_id", "text_hash").agg(
        F.collect_set("label").alias("added"), F.max("score").alias("best"))
    added = added.withColumnsRenamed({"doc_id": "d", "text_hash": "h"})
    labels = F.array_sort(F.array_union("base", F.coalesce("added", F.array().cast("array<string>"))))
    return own.join(added, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")), "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word", F.array_join("base", ",").alias("base_labels"),
        F.array_join(labels, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score"))
