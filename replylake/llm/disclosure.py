"""Personal data: direct identifiers, and terms that give them away.

Addresses and numbers are found by their form. Which other terms reveal them is estimated
from the whole corpus: the share of a term's information that points to one entity, from
how many documents hold both and how many hold the term at all (pointwise mutual
information over the entity's own information). Terms above the threshold are removed
wherever they occur, also in texts that do not name the entity, which is itself
generalised to its kind.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F, types as T

from replylake.llm.keys import KEY, keyed
from replylake.llm.words import WordHasher, slices, text_bytes
from replylake.session import stored

KINDS = ("email", "ip", "card", "phone")
TERM = "term"
# An address begins with a run of local characters; the run is taken as a whole.
EMAIL = re.compile(r"[A-Za-z0-9._%+-]++(@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)?")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
SEPARATORS = bytes(x for x in range(128) if not chr(x).isalnum())
UPPER = {i: i + 32 for i in range(65, 91)}

# Words on each side of an entity that count as near it.
REACH = 10
# Different surroundings in which a term must stand near an entity.
SUPPORT = 3
# Share of the entity's information that a term may disclose.
DISCLOSURE = 0.9
# Groups of 64 bits in the filter that finds possible terms: its size is fixed, and with more
# terms it only lets more other words through to the join.
FILTER = 1 << 17


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(x), 10)) for x in even)) % 10 == 0


def identifiers(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of each address or number, in order; kinds as numbered in ``KINDS``."""
    found = []
    if "@" in text:
        found += [(m.start(), 0, m.end()) for m in EMAIL.finditer(text) if m[1]]
    if DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in IP.finditer(text)
                  if all(len(n := x.lstrip("0")) < 4 and int(n or 0) <= 255 for x in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in PHONE.finditer(text) if 10 <= len(DIGIT.findall(m[0])) <= 15]
    return sorted(found)


def _entity(text: str, start: int, kind: int, end: int) -> str:
    return f"{KINDS[kind]}:{text[start:end].translate(UPPER)}"


def _near(text: str, found: list[tuple[int, int, int]]) -> list[dict]:
    """The words around each entity, outside all entities, with a hash of all of them."""
    from xxhash import xxh64_intdigest

    words = [(m.start(), m.end()) for m in WORD.finditer(text)]
    starts = [x[0] for x in words]
    inside = set()
    for start, _, end in found:
        inside.update(range(bisect_left(starts, start), bisect_left(starts, end)))
    out = []
    for start, kind, end in found:
        entity = _entity(text, start, kind, end)
        first, after = bisect_left(starts, start), bisect_left(starts, end)
        near = [i for i in range(max(0, first - REACH), min(len(words), after + REACH)) if i not in inside]
        terms = [text[slice(*words[i])].translate(UPPER) for i in near]
        around = xxh64_intdigest(" ".join(terms).encode()) >> 1
        out += [{"entity": entity, "term": term, "around": around} for term in terms]
    return out


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different identifiers of each text and the words near them."""
    near = pa.list_(pa.struct([("entity", pa.string()), ("term", pa.string()), ("around", pa.int64())]))
    for batch in batches:
        for begin, stop in slices(batch["text"]):
            texts = [x or "" for x in batch["text"].slice(begin, stop - begin).to_pylist()]
            found = [identifiers(x) for x in texts]
            yield pa.RecordBatch.from_arrays([
                pa.array([list({_entity(text, *x) for x in xs}) for text, xs in zip(texts, found, strict=True)], pa.list_(pa.string())),
                pa.array([_near(text, xs) if xs else [] for text, xs in zip(texts, found, strict=True)], near)],
                names=["entities", "near"])


def _passing(hashes: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The places of the hashes that pass the filter ``wanted``."""
    group = (hashes >> np.uint64(6)) & np.uint64(FILTER - 1)
    return np.flatnonzero(wanted[group] >> (hashes & np.uint64(63)) & np.uint64(1))


def _scan(wanted: np.ndarray):
    """The rows with the identifiers found in their texts, and all words that pass the filter
    ``wanted``; those outside identifiers are ``free``."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SEPARATORS, lower_ascii=True)
        for batch in batches:
            for begin, stop in slices(batch["text"]):
                part = batch.slice(begin, stop - begin)
                texts = [x or "" for x in part["text"].to_pylist()]
                found = [identifiers(x) for x in texts]
                words = hasher(part["text"])
                hit = _passing(words.hashes, wanted)
                data, at = text_bytes(part["text"])
                points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # code points before each byte
                row = np.searchsorted(words.first, hit, "right") - 1
                start, end = (points[x[hit]] - points[at[row]] for x in (words.start, words.end))
                first = np.searchsorted(hit, words.first)
                free = np.ones(len(hit), bool)
                for i, spans in enumerate(found):
                    if spans and first[i] < first[i + 1]:
                        own = slice(first[i], first[i + 1])
                        ends = np.maximum.accumulate([0, *(x[2] for x in spans)])
                        free[own] = start[own] >= ends[np.searchsorted([x[0] for x in spans], start[own], "right")]
                values = pa.StructArray.from_arrays([*map(pa.array, (words.hashes[hit].view(np.int64), start, end, free))],
                                                    names=["hash", "start", "end", "free"])
                yield pa.RecordBatch.from_arrays([
                    part["row"],
                    pa.array([[dict(zip(("start", "kind", "end"), x, strict=True)) for x in xs] for xs in found], span),
                    pa.array([list({_entity(text, *x) for x in xs}) for text, xs in zip(texts, found, strict=True)],
                             pa.list_(pa.string())),
                    pa.ListArray.from_arrays(pa.array(first.astype(np.int32)), values)],
                    names=["row", "found", "entities", "words"])

    return run


def _term_counts(wanted: np.ndarray):
    """In how many texts of a slice each word occurs that passes the filter ``wanted``, by its hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher(SEPARATORS, lower_ascii=True)
        for batch in batches:
            for begin, stop in slices(batch["text"]):
                words = hasher(batch["text"].slice(begin, stop - begin))
                hit = _passing(words.hashes, wanted)
                value, row = words.hashes[hit], np.searchsorted(words.first, hit, "right") - 1
                order = np.lexsort((row, value))
                value, row = value[order], row[order]
                new = np.ones(len(value), bool)
                new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
                term, count = np.unique(value[new], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(term.view(np.int64)), pa.array(count)], names=["hash", "n"])

    return run


def _term_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    hasher = WordHasher(SEPARATORS, lower_ascii=True)
    for batch in batches:
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hasher(batch["term"]).hashes.view(np.int64))],
                                         names=[*batch.schema.names, "hash"])


def _disclosed(together: Column, n_docs: int) -> Column:
    """log(p(entity | term) / p(entity)) / -log(p(entity)), from numbers of documents."""
    overall = F.least(F.col("n_entity") / F.lit(max(n_docs, 1)), F.lit(0.5))
    return 1 - F.log(F.least(together / F.col("n_term"), F.lit(1.0))) / F.log(overall)


def possible_terms(docs: DataFrame, near: DataFrame, n_docs: int, support: int, disclosure: float) -> DataFrame:
    """Each ``entity`` and the ``hash`` of a term that stands near it in at least ``support``
    different surroundings (those of copies are equal), with the number of documents that hold
    each; without terms too frequent to reveal the entity even if all its documents held them."""
    entities = near.select(F.explode("entities").alias("entity")).groupBy("entity").agg(F.count(F.lit(1)).alias("n_entity"))
    places = near.select(F.inline("near")).select("entity", "term", "around").distinct()
    pairs = places.groupBy("entity", "term").count().where(F.col("count") >= support).select("entity", "term")
    pairs = stored(pairs.mapInArrow(_term_hashes, "entity string, term string, hash long").drop("term"), "pairs")
    # Of all words, only those near an entity are counted.
    counts = docs.select("text").mapInArrow(_term_counts(_filter(pairs)), "hash long, n long")
    counts = counts.groupBy("hash").agg(F.sum("n").alias("n_term"))
    return pairs.join(counts, "hash").join(entities, "entity").where(_disclosed(F.col("n_entity"), n_docs) >= disclosure)


def revealing_terms(found: DataFrame, possible: DataFrame, n_docs: int, disclosure: float) -> DataFrame:
    """The ``hash`` of each term that discloses at least ``disclosure`` of the information of
    some entity."""
    held = found.select("id", F.explode(F.array_distinct("words.hash")).alias("hash"))
    named = found.select("id", F.explode("entities").alias("entity"))
    both = held.join(possible, "hash").join(named, ["id", "entity"], "left_semi")
    both = both.groupBy("entity", "hash", "n_entity", "n_term").count()
    return both.where(_disclosed(F.col("count"), n_docs) >= disclosure).select("hash").distinct()


def _filter(terms: DataFrame) -> np.ndarray:
    """A bit for the hash of each term, in ``FILTER`` groups of 64."""
    group = F.shiftright("hash", 6).bitwiseAND(F.lit(FILTER - 1)).alias("group")
    bits = terms.groupBy(group).agg(F.expr("bit_or(shiftleft(1L, cast(hash & 63 as int)))").alias("bits")).collect()
    wanted = np.zeros(FILTER, np.int64)
    wanted[[x["group"] for x in bits]] = [x["bits"] for x in bits]
    return wanted.view(np.uint64)


def find_personal_data(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), support: int = SUPPORT,
                       disclosure: float = DISCLOSURE) -> DataFrame:
    """Personal data in every whole text.

    Takes ``text`` and the columns in ``carry``; other columns are ignored. Returns one row per
    input row: ``row``, a struct of the columns in ``carry``, and ``spans``: start, kind
    (``email``, ``ip``, ``card``, ``phone``, or ``term`` for a revealing word) and end
    (exclusive) of each span in code points, by start. A null text has none. Repeated rows are
    found alike, and count as one surrounding.
    """
    near = stored(docs.select("text").mapInArrow(
        _surroundings, "entities array<string>, near array<struct<entity:string,term:string,around:long>>"), "surroundings")
    n_docs = near.count()
    possible = stored(possible_terms(docs, near, n_docs, support, disclosure), "terms")
    rows = docs.select(F.struct(*carry).alias("row"), "text")
    span = "array<struct<start:long,kind:int,end:long>>"
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL(
        f"found {span}, entities array<string>, words array<struct<hash:long,start:long,end:long,free:boolean>>")])
    found = stored(rows.mapInArrow(_scan(_filter(possible)), schema).withColumn("id", F.monotonically_increasing_id()), "personal")
    term = F.struct("start", F.lit(len(KINDS)).alias("kind"), "end")
    terms = revealing_terms(found, possible, n_docs, disclosure)
    added = found.select("id", F.inline("words")).where("free").join(terms, "hash").groupBy("id").agg(F.collect_list(term).alias("added"))
    spans = F.array_sort(F.concat("found", F.coalesce("added", F.array().cast(span))))
    names = F.array(*map(F.lit, (*KINDS, TERM)))
    return found.join(added, "id", "left").select("row", F.transform(spans, lambda x: F.struct(
        x["start"].alias("start"), F.get(names, x["kind"]).alias("kind"), x["end"].alias("end"))).alias("spans"))


def sanitise(docs: DataFrame, support: int = SUPPORT, disclosure: float = DISCLOSURE) -> DataFrame:
    """The documents with each identifier in ``text`` replaced by its kind in brackets, and each
    revealing term by ``[...]``. Other columns stay as they are, whatever their names; a null text
    stays null. Repeated rows are all returned."""
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = dict(zip(names, batch["doc"].flatten(), strict=True))
            texts = []
            for text, spans in zip(columns["text"].to_pylist(), batch["spans"].to_pylist(), strict=True):
                parts, end = [], 0
                for x in spans or ():
                    if x["end"] > end:  # identifiers can overlap, as a card number in an address
                        parts += [text[end : x["start"]], "[...]" if x["kind"] == TERM else f"[{x['kind']}]"]
                        end = x["end"]
                texts.append("".join([*parts, text[end:]]) if parts else text)
            columns["text"] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(list(columns.values()), names=names)

    schema, docs = docs.schema, keyed(docs)
    found = find_personal_data(docs, KEY, support, disclosure).where(F.size("spans") > 0)
    found = found.select("row.*", "spans").dropDuplicates([*KEY])
    return docs.join(found, [*KEY], "left").select("doc", "spans").mapInArrow(run, schema)
