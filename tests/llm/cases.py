"""Small made-up tables with odd rows, and the given documents for comparison."""

from __future__ import annotations

import random

import pandas as pd

from tests.conftest import tables

DOCUMENT = "doc_id long, text string, source string, lang string, n_words long, spans string, __row string"


def odd_texts(seed: int = 1, n: int = 120) -> list[str | None]:
    """Texts that share passages, with nulls, repeats, odd spaces, and one very long text."""
    rng = random.Random(seed)
    words = ["alpha", "Beta", "gamma", "é", "x", "😀", "delta,", "of", "the", "1.5"]
    passages = [[rng.choice(words) for _ in range(rng.randint(15, 60))] for _ in range(8)]
    out: list[str | None] = [None, "", " \t\n", "one", "re " * 90, "  a b", "a b " * 30]
    while len(out) < n:
        text = []
        for _ in range(rng.randint(1, 5)):
            passage = rng.choice(passages)
            a = rng.randint(0, len(passage))
            text += passage[a:] if rng.random() < 0.3 else passage[:a] if rng.random() < 0.3 else passage
            text += [rng.choice(words) for _ in range(rng.randint(0, 30))]
        out.append("".join(x + rng.choice([" ", "  ", "\n", "\t", " \x0b"]) for x in text))
    return [*out, " ".join(rng.choice(words) for _ in range(30_000)), out[20], out[20], out[30]]


def documents(spark, texts, ids=None):
    """Rows with columns beside those needed, some named like results."""
    ids = list(range(len(texts))) if ids is None else ids
    return spark.createDataFrame([(i, x, f"s{n % 4}" if n % 7 else None, "en", -1, "x", "y") for n, (i, x) in enumerate(
        zip(ids, texts, strict=True))], DOCUMENT).repartition(5)


def given(name: str = "documents", scale: str = "sf0.001") -> pd.DataFrame:
    return pd.read_parquet(f"{tables(scale)}/{name}.parquet")


def rows(df) -> dict:
    """Result rows by their first column, which must be unique."""
    found = [tuple(x) for x in df.collect()]
    assert len({x[0] for x in found}) == len(found)
    return {x[0]: x[1:] for x in found}
