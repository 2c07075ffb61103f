"""URL rules against a plain reading of them, and globs against regular expressions."""

import random
import re

from replylake.llm import queries, url_rules
from tests.conftest import tables
from tests.llm.cases import given, rows

PLACES = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("allow", "com/fr/"),
          ("block", "com/de/")]


def judge(url: str | None) -> tuple:
    rest = (url or "").partition("://")[2]
    cut = re.search(r"[/?#]|\Z", rest).start()
    host = "".join(x.lower() if x.isascii() else x for x in rest[:cut])
    path = re.split(r"[?#]", rest[cut:])[0]
    best = (None, "allow")
    for verdict, place in PLACES:
        site, _, start = place.partition("/")
        if (host == site or host.endswith("." + site)) and path.startswith("/" + start):
            best = max(best, (place, verdict), key=lambda x: len(x[0] or ""))
    return host, path, *best


def test_odd_urls(spark):
    urls = [None, "", "x", "http://", "://ORG/", "http://a.ÉORG/", "HTTP://A.Example.ORG/es/x?y#z", "http://example.org/es",
            "http://notexample.org/es/", "http://x.com/a.example.org/es/", "http://x.com?u=http://y.org/", "http://org",
            "http://example.org/en/1", "http://example.org/en/12", "ftp://u:p@b.com:80/de/\n/x", "http://com/fr/a\nb", "a://b://c.org/",
            "http://x.com/" + "de/" * 100_000, "http://x.com/😀/de/", "http://x.com/de/😀"]
    df = spark.createDataFrame([(i, x, "h", "r") for i, x in enumerate(urls)], "page_id long, url string, html string, rule string")
    assert rows(url_rules.judge_urls(df, queries.SITE_RULES)) == {i: judge(x) for i, x in enumerate(urls)}
    assert url_rules.judge_urls(df.limit(0), queries.SITE_RULES).count() == 0


def test_given_pages(spark):
    pages = given("pages", "sf0.01")
    want = {i: judge(x) for i, x in zip(pages.page_id, pages.url, strict=True)}
    assert {"allow", "block"} == {x[3] for x in want.values()}
    assert rows(queries.url_verdicts(spark, tables("sf0.01"))) == want


def test_globs_equal_regular_expressions():
    rng = random.Random(2)
    patterns = ["".join(rng.choices(["a", "b", "/", ".", "*", "**"], k=rng.randint(0, 9))).replace("***", "**") for _ in range(60)]
    texts = ["".join(rng.choices("ab/.c", k=rng.randint(0, 12))) for _ in range(500)]
    # Two wildcards in a row read as a wide one from the left, as in the automaton.
    compiled = [re.compile("".join({"**": "(?s:.*)", "*": "[^/]*"}.get(x, re.escape(x)) for x in re.findall(r"\*\*|.", p))) for p in patterns]
    got = url_rules.GlobAutomaton(patterns).fits(texts)
    assert got.tolist() == [[bool(x.fullmatch(text)) for x in compiled] for text in texts]
    assert url_rules.GlobAutomaton(patterns).fits([]).shape == (0, 60)
