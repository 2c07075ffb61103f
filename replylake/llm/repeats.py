"""Removal of long passages that repeat within and across documents.

Seed and extend: every window of ``WINDOW`` words chooses one of its ``GRAM``-word
sequences as anchor (winnowing: the one with the smallest hash, the leftmost of equals),
so equal windows choose equal anchors. Documents are joined on their anchors by sorting.
Around a shared anchor, matches are extended both ways by comparing the windows that
chose it; windows that start earlier elsewhere unite to the maximal repeats, which are
cut. One row per anchor travels instead of one per window, and no pair of documents is
ever formed: a window is compared with its first occurrence only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from replylake.llm.words import WordHasher, slices
from replylake.session import stored

WINDOW = 20
GRAM = 8
CHOICES = WINDOW - GRAM + 1  # sequences a window chooses from; 16 at most fit the code below
NO_ID = -(1 << 63)
PLACED = "doc bigint, hash bigint, place int"


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of windows with the same anchor: its hash, the document, the
    hash of its text, the run's first window, and each window's hash."""
    hasher = WordHasher()
    for batch in batches:
        for begin, stop in slices(batch["text"]):
            texts = batch["text"].slice(begin, stop - begin)
            words = hasher(texts)
            n = len(words.hashes) - WINDOW + 1
            if n < 1:
                continue
            at = np.arange(n + CHOICES - 1)
            grams = hasher.spans(words.hashes, at, at + GRAM)
            best = np.full(n, ~np.uint64(0))
            for i in range(CHOICES):  # the lowest four bits tell which sequence it is
                np.minimum(best, (grams[i : i + n] & ~np.uint64(15)) | np.uint64(i), out=best)
            anchor = at[:n] + (best & np.uint64(15)).astype(np.int64)
            row = np.repeat(np.arange(stop - begin), np.diff(words.first))[:n]
            whole = np.flatnonzero(at[:n] + WINDOW <= words.first[row + 1])  # windows within one text
            if not len(whole):
                continue
            windows = hasher.spans(words.hashes, whole, whole + WINDOW)
            run = np.flatnonzero(np.diff(anchor[whole], prepend=-1))
            first = whole[run]
            place = (first - words.first[row[first]]).astype(np.int32)
            ends = np.append(run, len(whole)).astype(np.int32) * 8
            yield pa.RecordBatch.from_arrays([
                pa.array(grams[anchor[first]].view(np.int64)),
                *(batch[x].slice(begin, stop - begin).take(pa.array(row[first])) for x in ("doc", "hash")),
                pa.array(place),
                pa.Array.from_buffers(pa.binary(), len(run), [None, pa.py_buffer(ends), pa.py_buffer(windows)]),
            ], names=["anchor", "doc", "hash", "place", "windows"])


def _repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by anchor, document and place: the windows that occur earlier, as a bit
    for each window of a run. The first and last anchor of a partition may go on in its
    neighbours; their first windows are returned for comparison, with anchor and window."""
    names = ["doc", "hash", "place", "mask", "anchor", "window"]
    opening = None
    held: tuple = (None, *(np.zeros(0, x) for x in (np.uint64, np.int64, np.int64, np.int32, np.int64)))

    def undecided(anchor: int, window: np.ndarray, *placed: np.ndarray):
        return pa.RecordBatch.from_arrays([*map(pa.array, placed), pa.array(
            np.full(len(window), anchor)), pa.array(window.view(np.int64))], names=names)

    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, doc, text, place = (np.asarray(batch[x]) for x in ("anchor", "doc", "hash", "place"))
        opening = anchor[0] if opening is None else opening
        ends = np.frombuffer(batch["windows"].buffers()[1], np.int32)[batch["windows"].offset:][: len(doc) + 1] // 8
        window = np.frombuffer(batch["windows"].buffers()[2], np.uint64)[ends[0] : ends[-1]]
        group = np.cumsum(np.diff(anchor, prepend=anchor[0]) != 0)
        # An anchor that occurs once has nothing to compare, unless it may go on elsewhere.
        shared = (np.bincount(group) > 1)[group] | (group == 0) | (group == group[-1])
        row = np.repeat(np.arange(len(doc)), np.diff(ends))
        bit = np.left_shift(1, np.arange(len(row)) - (ends[:-1] - ends[0])[row])
        used = shared[row]
        row, bit, window = row[used], bit[used], window[used]
        before = held[1:] if held[0] == anchor[0] else tuple(x[:0] for x in held[1:])
        # Equal windows have equal anchors, so their hashes can be compared across anchors.
        key, groups = np.concatenate([before[0], window]), np.concatenate([np.zeros(len(before[0]), np.int64), group[row]])
        docs, texts, places, bits = (np.concatenate(x) for x in zip(
            before[1:], (doc[row], text[row], place[row], bit), strict=True))
        _, first, which = np.unique(key, return_index=True, return_inverse=True)
        new = np.logical_and.reduce([x == x[first][which] for x in (docs, texts, places)])
        old = ~new[len(before[0]):]
        mask = np.bincount(row[old], bit[old], len(doc)).astype(np.int64)
        hit = np.flatnonzero(mask)
        none = pa.nulls(len(hit), pa.int64())
        yield pa.RecordBatch.from_arrays([*(pa.array(x[hit]) for x in (doc, text, place, mask)), none, none], names=names)
        if anchor[0] == opening:
            own = np.flatnonzero(new & (groups == 0))
            own = own[own >= len(before[0])]
            yield undecided(opening, key[own], docs[own], texts[own], places[own], bits[own])
        last = first[groups[first] == group[-1]]
        held = (anchor[-1], key[last], docs[last], texts[last], places[last], bits[last])
    if held[0] is not None and held[0] != opening:
        yield undecided(*held)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for begin, stop in slices(batch["text"]):
            part = batch.slice(begin, stop - begin)
            n_words, n_removed, kept = [], [], []
            for text, places, masks in zip(*(part[x].to_pylist() for x in ("text", "places", "masks")), strict=True):
                data = (text or "").encode()
                words = data.split()
                if places:
                    places, masks = np.array(places), np.array(masks)
                    starts = places[:, None] + np.arange(CHOICES)
                    starts = starts[masks[:, None] >> np.arange(CHOICES) & 1 == 1]
                    change = np.bincount(starts, minlength=len(words) + 1) - np.bincount(
                        starts + WINDOW, minlength=len(words) + 1)
                    keep = np.cumsum(change[:-1]) == 0
                    left = list(compress(words, keep.tolist()))
                else:
                    left = words
                n_words.append(len(words))
                n_removed.append(len(words) - len(left))
                kept.append(b" ".join(left).decode())
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(n_words, pa.int64()), pa.array(
                n_removed, pa.int64()), pa.array(kept, pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])


def _order(doc_id: Column) -> Column:
    return F.coalesce(doc_id.cast("long"), F.lit(NO_ID))


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Cut every word that lies in a window of 20 words which also starts earlier: in a
    document with a smaller ``doc_id``, or earlier in the same text.

    Takes ``doc_id`` (integer) and ``text``; other columns are ignored. Returns one row per
    input row: ``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` (kept words joined
    by one space). Words are separated by ASCII white space. A null text has no words; a
    null id comes before all others. Equal rows count as one document and do not cut each
    other; different texts under one id are ordered by their hash.
    """
    docs = docs.select("doc_id", "text", _order(F.col("doc_id")).alias("doc"), F.xxhash64("text").alias("hash"))
    anchors = docs.select("doc", "hash", "text").mapInArrow(
        _anchors, f"anchor bigint, {PLACED}, windows binary")
    # Sorted by document below the anchor, so that a frequent anchor spreads over many tasks.
    by = ["anchor", "doc", "hash", "place"]
    found = stored(anchors.repartitionByRange(*by).sortWithinPartitions(*by).mapInArrow(
        _repeated, f"{PLACED}, mask bigint, anchor bigint, window bigint"), "repeats")
    undecided = found.where(F.col("anchor").isNotNull())
    first = undecided.groupBy("anchor", "window").agg(F.min(F.struct("doc", "hash", "place")).alias("first"))
    late = undecided.join(first, ["anchor", "window"]).where(F.struct("doc", "hash", "place") > F.col("first"))
    hits = (found.where(F.col("anchor").isNull()).select("doc", "hash", "place", "mask")
            .unionByName(late.select("doc", "hash", "place", "mask"))
            # Equal rows have equal places: one of each is enough for all of them.
            .groupBy("doc", "hash", "place").agg(F.bit_or("mask").alias("mask"))
            .groupBy("doc", "hash").agg(F.collect_list("place").alias("places"), F.collect_list("mask").alias("masks")))
    return (docs.join(hits, ["doc", "hash"], "left")
            .select("doc_id", "text", "places", "masks")
            .mapInArrow(_cut, "doc_id long, n_words long, n_removed long, kept_text string"))
