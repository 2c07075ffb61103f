"""Document quality by weak supervision.

Each rule votes that a text is good (1), bad (-1) or abstains (0). Expectation maximisation
estimates from the votes alone how often each rule is right, and the posterior probability
that a text is good decides, instead of requiring that it pass every rule. Only the number
of texts with each combination of votes reaches the driver: at most three to the power of
the number of rules.
"""

from __future__ import annotations

from itertools import product
from math import exp, log

from pyspark.sql import Column, DataFrame, functions as F

from replylake.session import stored

SPACE = r"[ \t\n\x0B\f\r]+"
WORD = r"[^ \t\n\x0B\f\r]+"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_punctuation")
# What the votes of a rule look like before any are seen: rules seldom accuse a good text,
# and each of them misses most kinds of bad text.
EXPECTED = {1: {-1: 0.02, 1: 0.98}, -1: {-1: 0.45, 1: 0.55}}
# Number of texts that this expectation counts as, beside the votes of all texts.
TRUST = 20
# Share of good texts that every text is judged by. It is not estimated: where bad texts are
# rare, that would excuse each of them.
GOOD = 0.8


def _let(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _repeat_words(words: Column) -> Column:
    """Words in three-word windows that the text holds twice or more, the first included."""
    def covered(places: Column) -> Column:
        # Each window adds the words up to the next repeated window, three at most.
        steps = F.transform(places, lambda x, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - x, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    def repeated(windows: Column) -> Column:
        same = F.filter(windows, lambda x, i: (x["hash"] == F.get(windows, i + 1)["hash"])
                        | (x["hash"] == F.get(windows, i - 1)["hash"]))
        return _let(F.sort_array(F.transform(same, lambda x: x["at"])), covered)

    hashes = F.transform(F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), lambda x, i: F.struct(
        F.xxhash64(x, F.get(words, i + 1), F.get(words, i + 2)).alias("hash"), i.alias("at")))
    return _let(F.sort_array(hashes), repeated)


def measures(text: Column) -> Column:
    """What the rules look at, as a struct of longs named as in ``MEASURES``."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))

    def of(words: Column) -> Column:
        return F.struct(*(x.cast("long").alias(name) for name, x in zip(MEASURES, (
            F.size(words), F.length(F.concat_ws("", words)), F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))), _repeat_words(words),
            F.length(F.regexp_replace(text, r"[^!-/:-@\[-`{-~]+", ""))), strict=True)))

    return _let(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), of)


def base_failed() -> Column:
    """Texts that are rejected whatever the rules say: under 50 words, or mostly repetition."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _vote(bad: Column, good: Column) -> Column:
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> list[Column]:
    """The rules: each calls clear cases bad or good and abstains between them."""
    def share(measure: str) -> Column:
        return F.col(measure) / F.greatest(F.col("n_words"), F.lit(1))

    return [
        _vote(~share("word_chars").between(2.5, 12), share("word_chars").between(3, 10)),
        _vote(share("n_symbols") > 0.05, share("n_symbols") < 0.01),
        _vote(share("n_punctuation") > 0.6, share("n_punctuation") < 0.4),
        _vote(share("n_dup_lines") > 0.03, F.col("n_dup_lines") == 0),
        _vote(share("n_repeat_words") > 0.25, share("n_repeat_words") < 0.1),
    ]


def fit(counts: dict[tuple[int, ...], int], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """The probability that a text is good, for every combination of votes.

    ``counts`` has the number of texts with each combination. Votes are taken as independent
    given the quality, and an abstention says nothing about it. What is expected of a rule
    counts as a few more texts of either quality, so its votes soon outweigh it, yet a rule
    can become neither infallible nor, by a few texts, the opposite of what it says.
    """
    rules = len(next(iter(counts), ()))
    likely = {q: [EXPECTED[q]] * rules for q in EXPECTED}

    def posterior(vote: tuple[int, ...]) -> float:
        odds = log(GOOD / (1 - GOOD)) + sum(log(likely[1][i][v] / likely[-1][i][v]) for i, v in enumerate(vote) if v)
        return 1 / (1 + exp(-odds))

    for _ in range(rounds if counts else 0):
        share = {1: {x: n * posterior(x) for x, n in counts.items()}}
        share[-1] = {x: n - share[1][x] for x, n in counts.items()}
        seen = {q: [{v: sum(n for x, n in own.items() if x[i] == v) + TRUST * expected
                     for v, expected in EXPECTED[q].items()} for i in range(rules)] for q, own in share.items()}
        likely = {q: [{v: n / sum(x.values()) for v, n in x.items()} for x in own] for q, own in seen.items()}
    return {x: posterior(x) for x in product((-1, 0, 1), repeat=rules)}


def judge_quality(docs: DataFrame, carry: tuple[str, ...] = ("doc_id",), least: float = 0.5) -> DataFrame:
    """Measure every text and decide whether to keep it.

    Takes ``text`` and the columns in ``carry``; other columns are ignored. Returns one row per
    input row: ``row``, a struct of the columns in ``carry``, and ``judged``, a struct with the
    measures of the whole text, ``base_failed``, ``probability`` (that the text is good) and
    ``kept``: true if the base limits hold and the probability is at least ``least``. A null
    text has no words and is rejected. Repeated rows are judged alike, each on its own.
    """
    rows = stored(docs.select(F.struct(*carry).alias("row"), measures(F.col("text")).alias("measures")), "quality")
    rows = rows.select("row", "measures.*")
    pattern = F.concat_ws(",", *votes())
    counted = rows.groupBy(pattern.alias("votes")).count().collect()
    fitted = fit({tuple(map(int, x["votes"].split(","))): x["count"] for x in counted})
    table = F.create_map(*(F.lit(x) for vote, p in fitted.items() for x in (",".join(map(str, vote)), p)))
    judged = rows.withColumns({"base_failed": base_failed(), "probability": F.element_at(table, pattern)}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("probability") >= least))
    return judged.select("row", F.struct(*MEASURES, "base_failed", "probability", "kept").alias("judged"))
