"""URL allow and block rules as one bit-parallel wildcard automaton.

All rules are laid end to end as positions of a multiword bit mask (extended Shift-And).
Reading one character moves every position of every rule at once; wildcards are positions
that stay active while they accept what follows. A batch of URLs is read column by column,
so each step is a handful of array operations for the whole batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

WORD = 64
STARS = ("*", "**")
# Characters of URLs read side by side; a longer URL is read alone, as a whole.
BATCH_CHARS = 1 << 20


class Rule(NamedTuple):
    """``pattern`` is compared with ``.host/path``: ``*`` stands for any characters but ``/``,
    ``**`` for any characters. Of the rules that fit, the one with the longest ``name`` wins,
    or the first of equals."""

    verdict: str
    pattern: str
    name: str | None


def site_rule(verdict: str, place: str) -> Rule:
    """A rule for a host, all its subdomains, and the paths that begin as ``place`` goes on."""
    return Rule(verdict, f"*.{place}**", place)


class GlobAutomaton:
    """Runs all patterns over many strings simultaneously."""

    def __init__(self, patterns: Sequence[str]) -> None:
        steps: list[str] = []
        self._starts, self._ends = [], []
        for pattern in patterns:
            self._starts.append(len(steps))
            # An empty step is active before the first character only.
            steps += ["", *re.findall(r"(?s)\*\*|.", pattern)]
            self._ends.append(len(steps) - 1)
        self._width = -(-len(steps) // WORD)
        self._stars = self._bits(i for i, step in enumerate(steps) if step in STARS)
        self._begin = self._close(self._bits(self._starts)[None])
        chars = sorted({*"".join(steps)} | {"/"})
        self._codes = np.array([ord(x) for x in chars], np.uint32)
        # Row 0 is for characters that no pattern names.
        self._accepts = np.stack([self._bits(i for i, step in enumerate(steps) if self._takes(step, char))
                                  for char in (None, *chars)])

    @staticmethod
    def _takes(step: str, char: str | None) -> bool:
        return char != "/" if step == "*" else step in ("**", char)

    def _bits(self, positions) -> np.ndarray:
        out = np.zeros(self._width, np.uint64)
        for i in positions:
            out[i // WORD] |= np.uint64(1 << i % WORD)
        return out

    @staticmethod
    def _shift(state: np.ndarray) -> np.ndarray:
        moved = state << np.uint64(1)
        moved[:, 1:] |= state[:, :-1] >> np.uint64(WORD - 1)
        return moved

    def _close(self, state: np.ndarray) -> np.ndarray:
        """A wildcard may stand for nothing: it is active as soon as the position before it is."""
        while True:
            more = state | self._shift(state) & self._stars
            if (more == state).all():
                return state
            state = more

    def fits(self, texts: Sequence[str]) -> np.ndarray:
        """A row for each text, a column for each pattern: whether it fits the whole text."""
        length = np.array([len(x) for x in texts], np.int64)
        order = np.argsort(-length, kind="stable")
        out = np.empty((len(texts), len(self._ends)), bool)
        begin = 0
        while begin < len(order):
            # Texts of similar length share a table of characters, bounded in size.
            stop = begin + max(1, BATCH_CHARS // max(1, int(length[order[begin]])))
            rows = order[begin:stop]
            out[rows] = self._run([texts[i] for i in rows], length[rows])
            begin = stop
        return out

    def _run(self, texts: list[str], length: np.ndarray) -> np.ndarray:
        """``texts`` come longest first, so those that go on are always the first rows."""
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        at = np.minimum(np.searchsorted(self._codes, codes), len(self._codes) - 1)
        kind = np.where(self._codes[at] == codes, at + 1, 0)
        first = np.cumsum(length) - length
        state = np.repeat(self._begin, len(texts), axis=0)
        going = np.searchsorted(-length, -np.arange(length[0] if len(length) else 0), side="left")
        for i, n in enumerate(going.tolist()):
            active = state[:n]
            moved = (self._shift(active) | active & self._stars) & self._accepts[kind[first[:n] + i]]
            state[:n] = self._close(moved)
        ends = np.array(self._ends)
        return (state[:, ends // WORD] >> (ends % WORD).astype(np.uint64) & np.uint64(1)).astype(bool)


def judge_urls(pages: DataFrame, rules: Sequence[Rule], default: str = "allow") -> DataFrame:
    """Judge every URL by the rules.

    Takes ``page_id`` and ``url``; other columns are ignored. Returns one row per input row:
    ``page_id``, ``host`` (after the first ``://``, A-Z lower-cased), ``path`` (without query
    and fragment), ``rule`` (the name of the rule that decided, else null) and ``verdict``.
    A null URL, or one without ``://``, has an empty host and path. Where no rule fits, the
    verdict is ``default``. Repeated rows are judged alike and all returned.
    """
    rules = list(rules)
    # Longest name first; a stable sort keeps the first of equals ahead.
    rules.sort(key=lambda x: -len(x.name or ""))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = GlobAutomaton([x.pattern for x in rules])
        for batch in batches:
            places = zip(batch["host"].to_pylist(), batch["path"].to_pylist(), strict=True)
            fits = automaton.fits([f".{host}{path}" for host, path in places])
            best = np.where(fits.any(axis=1), fits.argmax(axis=1), len(rules)).tolist()
            yield pa.RecordBatch.from_arrays([
                batch["page_id"], batch["host"], batch["path"],
                pa.array([rules[i].name if i < len(rules) else None for i in best], pa.string()),
                pa.array([rules[i].verdict if i < len(rules) else default for i in best], pa.string())],
                names=["page_id", "host", "path", "rule", "verdict"])

    rest = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    path = F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)
    parts = pages.select("page_id", F.coalesce(lower, F.lit("")).alias("host"), F.coalesce(path, F.lit("")).alias("path"))
    return parts.mapInArrow(run, "page_id long, host string, path string, rule string, verdict string")
