"""Collocations: phrases whose words stand together far more often than chance has it.

Rabin-Karp fingerprints: running polynomial sums over a text's words give the hash of every
n-gram at once. Tasks count the n-grams they see by fingerprint; a shuffle adds the counts up.
A phrase is frequent only if its parts are, so each length counts only n-grams whose two
shorter parts may be frequent, which a bitmap of fixed size tells. For frequent fingerprints
a place is kept where one stands, and only these phrases are read back from the texts. The
sum of a second hash shows whether different n-grams met in one fingerprint; these are
counted again by their text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from replylake.llm.words import SLICE_BYTES, WordHasher, mix, slices, text_bytes
from replylake.session import stored

LONGEST = 5
LEAST = 100
BREAKS = b".,;:!?\n\x0b\f\r"
BLANKS = b" \t"
# Bits of the map of frequent n-grams: 16 MB, whatever the size of the corpus.
MAP_BITS = 1 << 27
# Bits that a row of Spark's own bitmap functions holds.
ROW_BITS = 1 << 15
# N-grams a task holds before it counts them.
HELD = 1 << 21
# One in so many places is offered at first. A frequent phrase has ``LEAST`` places or more, so few
# are left without one, and these are offered all places.
OFFERED = 16
# Second hashes are summed by this number.
MODULUS = 1 << 31
PLACED = "lang string, size int, key long, check long, doc long, place int"
ALL_BITS = (1 << 64) - 1
SALT = np.uint64(0xD6E8FEB86659FD93)


class Grams:
    """The n-grams of slices of texts, hashed together with their language. ``mask`` keeps
    some bits of each fingerprint."""

    def __init__(self, mask: int) -> None:
        self._words = WordHasher(BREAKS + BLANKS, lower_ascii=True)
        self._breaks = np.zeros(256, np.int32)
        self._breaks[list(BREAKS)] = 1
        self._mask = np.uint64(mask)

    def read(self, langs: pa.Array, texts: pa.Array) -> None:
        """Take a slice of texts."""
        data, at = text_bytes(texts)
        self.data, self.words = data, self._words(texts)
        count = np.diff(self.words.first)
        self.row = np.repeat(np.arange(len(count)), count)
        # Words of one piece of one text have the same number.
        self._piece = np.cumsum(self._breaks[data])[self.words.start] + self.row if len(data) else self.row
        coded = langs.dictionary_encode()
        own = np.array([hash_text(x) for x in coded.dictionary.to_pylist()], np.uint64)
        self._lang = own[np.asarray(coded.indices)][self.row] if len(self.row) else np.zeros(0, np.uint64)

    def starts(self, size: int) -> np.ndarray:
        """The first words of all n-grams of ``size`` words."""
        last = len(self.row) - size + 1
        return np.flatnonzero(self._piece[:last] == self._piece[size - 1 :]) if last > 0 else np.zeros(0, np.int64)

    def whole(self, starts: np.ndarray, size: int) -> np.ndarray:
        """All 64 bits of the n-grams' hashes."""
        return mix(self._words.spans(self.words.hashes, starts, starts + size) + self._lang[starts])

    def keys(self, whole: np.ndarray) -> np.ndarray:
        return whole & self._mask

    def text(self, start: int, size: int) -> str:
        words = self.words
        return " ".join(self.data[words.start[i] : words.end[i]].tobytes().decode() for i in range(
            start, start + size)).translate(LOWER)


LOWER = {x: x + 32 for x in range(65, 91)}


def hash_text(text: str) -> int:
    from xxhash import xxh64_intdigest

    return xxh64_intdigest(text.encode())


def _likely(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether the bitmap has each key: true for all keys in it, and for few others."""
    bit = keys % np.uint64(MAP_BITS)
    return bitmap[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1


def _group(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """An order that sorts the keys (one at least), and where each key begins in it."""
    order = np.argsort(keys)
    ordered = keys[order]
    return order, np.flatnonzero(np.append(True, ordered[1:] != ordered[:-1]))


def _check(whole: np.ndarray) -> np.ndarray:
    return (mix(whole ^ SALT) % np.uint64(MODULUS)).astype(np.int64)


def _count(size: int, mask: int, shorter: object):
    """Counts of the n-grams of ``size`` words by fingerprint, and the sums of their second hashes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams(mask)
        bitmap = None if shorter is None else np.frombuffer(shorter.value, np.uint8)
        held: list[np.ndarray] = []

        def counted() -> Iterator[pa.RecordBatch]:
            whole = np.concatenate(held) if held else np.zeros(0, np.uint64)
            held.clear()
            if len(whole):
                keys = grams.keys(whole)
                order, first = _group(keys)
                n = np.diff(np.append(first, len(keys))).astype(np.int64)
                sums = np.add.reduceat(_check(whole)[order], first) % MODULUS
                yield pa.RecordBatch.from_arrays([pa.array(keys[order[first]].view(np.int64)), pa.array(n), pa.array(sums)],
                                                 names=["key", "n", "sum"])

        for batch in batches:
            for begin, stop in slices(batch["text"]):
                part = batch.slice(begin, stop - begin)
                grams.read(part["lang"], part["text"])
                starts = grams.starts(size)
                if bitmap is not None and len(starts):
                    every = np.arange(len(grams.row) - size + 2)
                    known = _likely(bitmap, grams.keys(grams.whole(every, size - 1)))
                    starts = starts[known[starts] & known[starts + 1]]
                held.append(grams.whole(starts, size))
                if sum(map(len, held)) > HELD:
                    yield from counted()
        yield from counted()

    return run


def _place(longest: int, mask: int, wanted: object, offered: int):
    """Places of the n-grams in a bitmap, one in ``offered`` of all, with their second hashes. A size
    of 0 stands for all words of a language, whose number is in ``check``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams(mask)
        bitmap = np.frombuffer(wanted.value, np.uint8)
        for batch in batches:
            for begin, stop in slices(batch["text"], 4 * SLICE_BYTES):
                part = batch.slice(begin, stop - begin)
                grams.read(part["lang"], part["text"])
                doc, coded = np.asarray(part["doc"]), part["lang"].dictionary_encode()
                langs, index = coded.dictionary, np.asarray(coded.indices)
                words = np.bincount(index, np.diff(grams.words.first), len(langs)).astype(np.int64)
                none = np.zeros(len(langs), np.int64)
                yield _rows(langs, 0, none, words, none, none)
                place = np.arange(len(grams.row)) - grams.words.first[grams.row]
                lot = mix(doc[grams.row].view(np.uint64) + place.astype(np.uint64)) % np.uint64(offered) == 0
                for size in range(1, longest + 1):
                    starts = grams.starts(size)
                    starts = starts[lot[starts]]
                    whole = grams.whole(starts, size)
                    likely = _likely(bitmap, grams.keys(whole))
                    starts, whole = starts[likely], whole[likely]
                    if len(starts):
                        order, first = _group(whole)
                        at = order[first]
                        row = grams.row[starts[at]]
                        yield _rows(langs.take(pa.array(index[row])), size, grams.keys(whole[at]).view(np.int64), _check(whole[at]),
                                    doc[row], place[starts[at]])

    return run


def _rows(langs: pa.Array, size: int, key: np.ndarray, check: np.ndarray, doc: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([
        langs, pa.array(np.full(len(key), size, np.int32)), pa.array(key), pa.array(check), pa.array(doc),
        pa.array(place.astype(np.int32))], names=[x.split()[0] for x in PLACED.split(", ")])


def _texts_in(wanted: object):
    """The texts whose hashes may be in a bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = np.frombuffer(wanted.value, np.uint8)
        for batch in batches:
            yield batch.filter(pa.array(_likely(bitmap, np.asarray(batch["doc"]).view(np.uint64))))

    return run


def _read_back(mask: int):
    """The text of each n-gram whose place is given."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams(mask)
        for batch in batches:
            for i, places in enumerate(batch["places"].to_pylist()):
                grams.read(pa.array([""]), batch["text"].slice(i, 1))
                yield pa.RecordBatch.from_arrays([
                    pa.array([x["lang"] for x in places]), pa.array([x["size"] for x in places], pa.int32()),
                    pa.array([x["a"] for x in places], pa.int64()),
                    pa.array([grams.text(x["place"], x["size"]) for x in places])], names=["lang", "size", "a", "phrase"])

    return run


def _spell(longest: int, mask: int, wanted: object):
    """The texts of all n-grams whose fingerprints may be in a bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams = Grams(mask)
        bitmap = np.frombuffer(wanted.value, np.uint8)
        for batch in batches:
            for begin, stop in slices(batch["text"]):
                part = batch.slice(begin, stop - begin)
                grams.read(part["lang"], part["text"])
                for size in range(1, longest + 1):
                    starts = grams.starts(size)
                    keys = grams.keys(grams.whole(starts, size))
                    chosen = _likely(bitmap, keys)
                    yield pa.RecordBatch.from_arrays([
                        part["lang"].take(pa.array(grams.row[starts[chosen]])), pa.array(np.full(chosen.sum(), size, np.int32)),
                        pa.array(keys[chosen].view(np.int64)),
                        pa.array([grams.text(i, size) for i in starts[chosen].tolist()], pa.string())],
                        names=["lang", "size", "key", "phrase"])

    return run


def _bitmap(keys: DataFrame) -> object:
    """A bitmap of the column ``key``, sent to all tasks. It is built by Spark in rows of fixed size."""
    bit = F.pmod(F.col("key"), F.lit(MAP_BITS))
    rows = keys.groupBy(F.floor(bit / ROW_BITS).alias("row")).agg(F.bitmap_construct_agg(bit % ROW_BITS).alias("bits"))
    whole = bytearray(MAP_BITS // 8)
    for row in rows.toLocalIterator():
        at = row["row"] * ROW_BITS // 8
        whole[at : at + ROW_BITS // 8] = row["bits"]
    return keys.sparkSession.sparkContext.broadcast(bytes(whole))


def frequent_ngrams(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, key_bits: int = 64) -> DataFrame:
    """All phrases of up to ``longest`` words that occur ``least`` times or more in a language.

    Takes ``lang`` and ``text``. Returns ``lang``, ``size``, ``phrase``, ``a`` (its occurrences, overlaps
    included) and ``n`` (all words of the language).
    """
    mask = (1 << key_bits) - 1
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "doc", F.xxhash64("text"))
    frequent, shorter = None, None
    for size in range(1, longest + 1):
        found = texts.mapInArrow(_count(size, mask, shorter), "key long, n long, sum long").groupBy("key").agg(
            F.sum("n").alias("a"), F.pmod(F.sum("sum"), F.lit(MODULUS)).alias("sum"))
        found = stored(found.where(F.col("a") >= least).withColumn("size", F.lit(size)), "frequent")
        if size < longest:
            shorter = _bitmap(found)
        frequent = found if frequent is None else frequent.unionByName(found)

    def places(wanted: DataFrame, offered: int) -> DataFrame:
        """One place for each key, in the text with the smallest hash, so that few texts are needed."""
        found = texts.mapInArrow(_place(longest, mask, _bitmap(wanted), offered), PLACED)
        return stored(found.groupBy("lang", "size", "key").agg(
            F.min("doc").alias("doc"), F.min_by("place", "doc").alias("place"), F.min_by("check", "doc").alias("check"),
            F.sum(F.when(F.col("size") == 0, F.col("check"))).alias("n")), "places")

    placed = places(frequent, OFFERED)
    total = placed.where("size = 0").select("lang", "n")
    missing = stored(frequent.join(placed, ["size", "key"], "left_anti"), "missing")
    placed = placed.where("size > 0")
    if not missing.isEmpty():
        placed = placed.unionByName(places(missing, 1).where("size > 0").join(missing, ["size", "key"], "left_semi"))
    placed = placed.drop("n").join(frequent, ["size", "key"])
    # All n-grams of a fingerprint have one second hash, unless different ones met.
    single = F.pmod(F.pmod("a", F.lit(MODULUS)) * F.col("check"), F.lit(MODULUS)) == F.col("sum")
    placed = stored(placed.withColumn("single", single), "checked")
    mixed = placed.where("NOT single").select("size", "key").distinct()
    by_text = stored(placed.where("single").groupBy("doc").agg(
        F.collect_list(F.struct("lang", "size", "a", "place")).alias("places")), "places-by-text")
    # Copies of a text stand for each other.
    sources = texts.select("doc", "text").mapInArrow(_texts_in(_bitmap(by_text.select(F.col("doc").alias("key")))), "doc long, text string")
    sources = sources.groupBy("doc").agg(F.first("text").alias("text"))
    exact = sources.join(by_text, "doc").select("text", "places").mapInArrow(
        _read_back(mask), "lang string, size int, a long, phrase string")
    if not mixed.isEmpty():
        again = texts.mapInArrow(_spell(longest, mask, _bitmap(mixed)), "lang string, size int, key long, phrase string")
        again = again.groupBy("lang", "size", "key", "phrase").agg(F.count(F.lit(1)).alias("a")).where(F.col("a") >= least)
        exact = exact.unionByName(again.join(mixed, ["size", "key"], "left_semi").select("lang", "size", "a", "phrase"))
    return stored(exact.join(total, "lang"), "phrases")


def _part(first: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice("words", first, length), " ")


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = 2000, key_bits: int = 64) -> DataFrame:
    """Each language's ``top`` phrases by how much more often their words stand together than apart.

    Takes ``lang`` and ``text``; other columns are ignored. A phrase is 2 to ``longest`` words
    within a piece of text between punctuation marks or line ends, with A-Z in lower case; it counts
    if it occurs ``least`` times (``a``). Cut in two parts that occur ``l`` and ``r`` times among ``n`` words, it
    scores 1000 a n / (l r), rounded down; its worst cut counts, the earliest of equals. A phrase
    that never stands outside some longer one is left out. Returns ``lang``, ``rank`` (from 1), ``phrase``,
    ``a``, ``l``, ``r``, ``n`` and ``score``; ties go to the more frequent, then to the smaller phrase.

    Rows without a language are one language, ``und``. Null and empty texts have no phrases;
    repeated rows count again. ``key_bits`` shortens the fingerprints, which changes no result.
    """
    ngrams = frequent_ngrams(docs, least, longest, key_bits)
    counts = ngrams.select("lang", "phrase", "a")
    phrases = ngrams.where("size > 1").withColumn("words", F.split("phrase", " "))
    cut = phrases.select("lang", "phrase", "a", "n", "words", "size", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "n", "k", _part(1, F.col("k")).alias("head"),
                     _part(F.col("k") + 1, F.col("size") - F.col("k")).alias("tail"))
    scored = (cut.join(counts.select("lang", F.col("phrase").alias("head"), F.col("a").alias("l")), ["lang", "head"])
              .join(counts.select("lang", F.col("phrase").alias("tail"), F.col("a").alias("r")), ["lang", "tail"]))
    whole = {x: F.col(x).cast("decimal(19,0)") for x in "anlr"}
    scored = scored.withColumn("chance", whole["l"] * whole["r"]).withColumn(
        "together", (whole["a"] * whole["n"]).cast("decimal(34,0)") * F.lit(1000).cast("decimal(4,0)"))
    worst = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(
        F.expr("together div chance").alias("score"), "k", "l", "r")).alias("cut"))
    inner = phrases.where("size > 2").select("lang", "a", "words", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("lang", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("at"))
    inner = inner.groupBy("lang", _part(F.col("at"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    kept = worst.join(inner, ["lang", "phrase"], "left").where("longer IS NULL OR longer < a")
    best = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    return kept.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
