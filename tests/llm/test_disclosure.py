"""Identifiers against the plain patterns, and terms that reveal them. All personal data
here is made up."""

import re
from hashlib import sha256

import pytest

from replylake.llm import disclosure, queries
from tests.conftest import tables
from tests.llm.cases import documents, given, odd_texts, rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def valid(kind: str, text: str) -> bool:
    digits = [int(x) for x in text if x.isdigit()]
    if kind == "ip":
        return all(len(x.lstrip("0")) < 4 and int(x[-3:]) <= 255 for x in text.split("."))
    if kind == "card":
        doubled = [x if i % 2 == 0 else (2 * x - 9 if x > 4 else 2 * x) for i, x in enumerate(reversed(digits))]
        return 14 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 10 <= len(digits) <= 15


def spans(text: str | None) -> list[str]:
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, pattern) in enumerate(PATTERNS.items())
             for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
    return [x[2] for x in sorted(found)]


ODD = ["a@b.com_x@y.z", "@a.b", "a@b", "a@b.c.", "é.a@b-c.de😀 1.2.3.4", "1.2.3.4.5.6.7.8", "1.2.3.256", "01.002.0003.4", "4111 1111-1111 1111",
       "4111  1111 1111 1111", "+1 (234) 567-8901 +1234", "+12345678901234567", "1+1 2 3 4 5 6 7 8 9 0", "x@4111111111111111.com", "0" * 5000 + ".1.1.1",
       "a" * 200_000 + "@", "1" * 200_000, "a@a.a@a.a", "..@..", "+1" * 50]


def test_identifiers_in_odd_texts(spark):
    texts = odd_texts() + ODD
    slow = {i for i, x in enumerate(texts) if x and len(x) >= 200_000}  # the plain patterns take too long
    got = {r["row"][0]: [f"{x['kind']}:{x['start']}:{x['end']}" for x in r["spans"]] for r in
           disclosure.find_personal_data(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert [x for x in got[i] if not x.startswith("term")] == ([] if i in slow else spans(text)), text[:50]
    assert disclosure.find_personal_data(documents(spark, [])).count() == 0


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_given_documents(spark, scale):
    docs = given(scale=scale)
    got = rows(queries.personal_data(spark, tables(scale)))
    for i, text in zip(docs.doc_id, docs.text, strict=True):
        want = spans(text)
        assert got[i][:4] == tuple(sum(x.startswith(kind) for x in want) for kind in PATTERNS)
        assert got[i][4] == sha256(",".join(want).encode()).hexdigest()
        assert [x for x in got[i][5].split(",") if x and not x.startswith("term")] == want


def test_terms_that_stand_with_one_entity_are_removed(spark):
    """A nickname occurs only near one address; ordinary words and copied texts reveal nothing."""
    people = [f"word{i} Zaphod wrote from z@x.org about thing{i}" for i in range(5)]
    texts = people + [f"word{i} wrote about thing{i} from here" for i in range(40)] + ["unique surroundings of q@y.org"] * 6 + [None]
    docs = documents(spark, texts)
    got = {r["doc_id"]: r["text"] for r in disclosure.sanitise(docs).collect()}
    assert [got[i] for i in range(5)] == [f"word{i} [...] wrote from [email] about thing{i}" for i in range(5)]
    assert all(got[i] == texts[i] for i in range(5, 45))
    assert {got[i] for i in range(45, 51)} == {"unique surroundings of [email]"} and got[51] is None
    assert disclosure.sanitise(docs).schema == docs.schema


def test_revealing_terms_are_removed_everywhere(spark):
    """Far from the address, in texts without it, and beside characters of several bytes."""
    texts = [f"word{i} Zaphod wrote from z@x.org about thing{i}" for i in range(30)]
    far = " ".join(f"far{i}" for i in range(30))
    texts += [f"é😀 ZAPHOD, {far} z@x.org {far} zaphod", "😀 é: Zaphod! zaphod@x.org"]
    texts += [f"word{i} wrote about thing{i} from here" for i in range(300)]
    got = {r["doc_id"]: r["text"] for r in disclosure.sanitise(documents(spark, texts)).collect()}
    assert got[30] == f"é😀 [...], {far} [email] {far} [...]"
    assert got[31] == "😀 é: [...]! [email]"
    assert all(got[i] == texts[i] for i in range(32, len(texts)))


def test_copies_hide_no_revealing_terms(spark):
    """Every text ten times; the name also stands far from the address in half of its texts."""
    far = " ".join(f"far{i}" for i in range(12))
    people = [f"word{i} Zaphod {far if i % 2 else ''} wrote from z@x.org about thing{i}" for i in range(10)]
    texts = 10 * (people + [f"word{i} wrote about thing{i} from here, {far}" for i in range(100)])
    got = {r["doc_id"]: r["text"] for r in disclosure.sanitise(documents(spark, texts)).collect()}
    assert all(got[i] == x.replace("Zaphod", "[...]").replace("z@x.org", "[email]") for i, x in enumerate(texts))


def test_only_words_near_identifiers_are_counted(spark):
    """Other words of the corpus would be most of what is shuffled."""
    term = spark.createDataFrame([("Zaphod",)], "term string").mapInArrow(disclosure._term_hashes, "term string, hash long")
    texts = ["Zaphod and zaphod wrote", "about this and that", None, "to ZAPHOD"]
    wanted = disclosure._filter(term)
    counted = documents(spark, texts).select("text").mapInArrow(disclosure._term_counts(wanted), "hash long, n long")
    assert counted.groupBy("hash").sum("n").collect() == [(term.first()["hash"], 2)]
