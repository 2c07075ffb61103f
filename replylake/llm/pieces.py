"""SentencePiece byte-pair encoding and decoding in vectorised merge rounds.

The distinct words of a slice of texts lie end to end in one flat array of symbols. Each
round finds the best-ranked pair of every word at once, merges its leftmost occurrences
in all words together, and closes the gaps; words without a mergeable pair drop out. A merge
can't influence others that are more than the longest piece away, so a long word (text
without spaces) merges the best pair of every such neighbourhood in one round.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from replylake.llm.words import slices

SPACE = "▁"  # stands for a space inside pieces
CACHED_WORDS = 200_000
NO_RANK = 1 << 30
# Symbols from which a word is merged by neighbourhoods.
LONG_WORD = 64
SLOTS = 1 << 20


def _slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left * 40503 + right) & (SLOTS - 1)


def _lowest_near(values: np.ndarray, reach: int) -> np.ndarray:
    """The smallest value within ``reach`` places of each place."""
    out = np.pad(values, reach, constant_values=NO_RANK)
    width, covered = 2 * reach + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        out = np.minimum(out[: len(out) - step], out[step:])
        covered += step
    return out


class PieceCodec:
    """Encodes and decodes with the pieces and scores of a BPE model with byte fallback that
    keeps white space and puts one space before a text, given as a serialised model."""

    def __init__(self, model: bytes) -> None:
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        if source.normalize(" ①  a") != f"{SPACE}{SPACE}①{SPACE}{SPACE}a":
            raise ValueError("the model changes characters or white space before encoding")
        size = source.get_piece_size()
        plain = [i for i in range(size) if not (source.is_control(i) or source.is_unknown(i) or source.is_byte(i))]
        self._ids = {source.id_to_piece(i): i for i in plain}
        self.end_id = source.eos_id()
        self._bytes = [b""] * size
        self._byte_ids = [0] * 256
        for i in range(size):
            if source.is_byte(i):
                value = int(source.id_to_piece(i)[3:5], 16)
                self._bytes[i], self._byte_ids[value] = bytes([value]), i
        for piece, i in self._ids.items():
            self._bytes[i] = piece.replace(SPACE, " ").encode()
        # Equal scores share a rank; the leftmost pair then goes first.
        scores = {i: source.get_score(i) for i in plain}
        order = {score: rank for rank, score in enumerate(sorted(set(scores.values()), reverse=True))}
        rank = {i: order[score] for i, score in scores.items()}
        # Symbols are piece ids; other characters have their code points above them.
        self._symbols = np.arange(size, size + sys.maxunicode + 1)
        for piece, i in self._ids.items():
            if len(piece) == 1:
                self._symbols[ord(piece)] = i
        pairs, self._alone = {}, np.zeros(size, bool)
        for piece, i in self._ids.items():
            for cut in range(1, len(piece)):
                left, right = self._ids.get(piece[:cut], -1), self._ids.get(piece[cut:], -1)
                # A character without a piece of its own can still be part of one.
                if min(left, right) < 0:
                    if len(piece[:cut]) == 1 and left < 0 or len(piece[cut:]) == 1 and right < 0:
                        raise ValueError("the model has pieces with characters that are no pieces")
                    continue
                pairs[(left << 32) | right] = (rank[i], i)
                # A merge can make an equal or better pair possible.
                for part in (left, right):
                    self._alone[part] |= rank[i] <= rank[part]
        self._reach = max(map(len, self._ids)) + 1
        self._pairs = np.array(sorted(pairs), np.int64)
        self._ranks, self._merged = np.array([pairs[x] for x in self._pairs.tolist()], np.int64).T.copy()
        # Most neighbours are no pair, which a table of marks tells faster than a search.
        self._maybe = np.zeros(SLOTS, bool)
        self._maybe[_slot(self._pairs >> 32, self._pairs & 0xFFFFFFFF)] = True
        joined = {a + b for piece in self._ids for a, b in zip(piece, piece[1:], strict=False)}
        if any(pair[1] == SPACE != pair[0] for pair in joined):
            raise ValueError("the model has pieces that end one word and begin the next")
        # A line break can't be merged with its neighbours if no piece holds it.
        inner = "" if any("\n" in pair for pair in joined) else "\n"
        self._split = re.compile(f"{SPACE}*[^{SPACE}{inner}]+|{SPACE}+" + (f"|{inner}+" if inner else "")).findall
        self._known: dict[str, tuple[int, ...]] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        rank, merged = np.full(len(left), NO_RANK), np.zeros(len(left), np.int64)
        some = np.flatnonzero(self._maybe[_slot(left, right)])
        key = (left[some] << 32) | right[some]
        at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
        found = self._pairs[at] == key
        some, at = some[found], at[found]
        rank[some], merged[some] = self._ranks[at], self._merged[at]
        return rank, merged

    def _together(self, at: np.ndarray, rank: np.ndarray, merged: np.ndarray, symbols: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Which of the pairs ``at`` can be merged in one round as if one by one from the left."""
        # Of pairs that overlap (as in "aaa") every second one, counted from their true beginning.
        fresh = np.diff(at, prepend=-2) != 1
        run = np.maximum.accumulate(np.where(fresh, np.arange(len(at)), 0))
        begin = at[run]
        take = ((at - begin) % 2 == 0) & ((begin == 0) | (rank[begin - 1] != rank[begin]))
        # A merge that makes an equal or better pair goes before those that this pair can reach.
        first = take & self._alone[merged[at]]
        some = at[first]
        if len(some):
            new, last = merged[some], len(symbols) - 1
            after = np.minimum(some + 2, last)
            pairs = ((symbols[np.maximum(some - 1, 0)], new), (new, symbols[after]), (new, merged[after]))
            first[first] = np.minimum.reduce([self._rank(*x)[0] for x in pairs]) <= rank[some]
            before = np.maximum.accumulate(np.where(first, at, -1))
            before = np.append(-1, before[:-1])
            take &= (before < 0) | (word[before] != word[at]) | ((at - before > self._reach) & (before < begin))
        return take

    def _merge(self, words: list[str]) -> list[tuple[int, ...]]:
        """The ids of each word (which isn't empty)."""
        text = "".join(words)
        chars = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        symbols = self._symbols[chars]
        word = np.repeat(np.arange(len(words)), [len(x) for x in words])
        done_word, done = [], []
        while len(symbols):
            rank, merged = self._rank(symbols[:-1], symbols[1:])
            rank, merged = np.append(rank, NO_RANK), np.append(merged, 0)
            rank[:-1][word[1:] != word[:-1]] = NO_RANK
            start = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(rank, start)
            length = np.diff(np.append(start, len(word)))
            # Words without a pair are ready and leave the arrays.
            ready = np.repeat(best == NO_RANK, length)
            done_word.append(word[ready])
            done.append(symbols[ready])
            lowest = np.repeat(best, length)
            large = np.flatnonzero(np.repeat(length > LONG_WORD, length))
            if len(large):
                lowest[large] = _lowest_near(rank[large], self._reach)
            at = np.flatnonzero((rank == lowest) & (rank < NO_RANK))
            if len(at):
                at = at[self._together(at, rank, merged, symbols, word)]
            symbols[at] = merged[at]
            stay = ~ready
            stay[at + 1] = False
            symbols, word = symbols[stay], word[stay]
        word, symbols = np.concatenate(done_word), np.concatenate(done)
        order = np.argsort(word, kind="stable")
        ends = np.cumsum(np.bincount(word, minlength=len(words))).tolist()
        ids = symbols[order].tolist()
        out = [tuple(ids[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
        for w in np.unique(word[symbols >= len(self._bytes)]).tolist():
            out[w] = tuple(chain.from_iterable(
                (x,) if x < len(self._bytes) else (self._byte_ids[y] for y in chr(x - len(self._bytes)).encode()) for x in out[w]))
        return out

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text, ending with the end id."""
        split = [self._split((SPACE + x).replace(" ", SPACE)) if x else [] for x in texts]
        new = list({word for words in split for word in words if word not in self._known})
        if len(self._known) + len(new) > CACHED_WORDS:
            self._known = {}
            new = list({word for words in split for word in words})
        self._known.update(zip(new, self._merge(new) if new else [], strict=True))
        known, out = self._known, []
        for words in split:
            ids: list[int] = []
            for word in words:
                ids += known[word]
            ids.append(self.end_id)
            out.append(ids)
        return out

    def decode(self, texts: list[list[int]]) -> list[str]:
        """The text of each list of ids: without control ids and the space put before it.
        Bytes that are no UTF-8 become U+FFFD each."""
        out = []
        for ids in texts:
            data = b"".join(map(self._bytes.__getitem__, ids))
            out.append(data.removeprefix(b" ").decode(errors="replace"))
        return out


def encode_and_decode(docs: DataFrame, model_path: str) -> DataFrame:
    """Token ids of every whole text and the text they decode to.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row:
    ``doc_id``, ``ids`` (the end id last) and ``decoded``. A null or empty text has the end
    id only; repeated rows are encoded each. ``model_path`` is a file on the driver, sent along with the tasks.
    """
    model = Path(model_path).read_bytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = PieceCodec(model)
        for batch in batches:
            for begin, stop in slices(batch["text"]):
                part = batch.slice(begin, stop - begin)
                ids = codec.encode(part["text"].to_pylist())
                ends = np.fromiter(accumulate(map(len, ids), initial=0), np.int32, len(ids) + 1)
                flat = np.fromiter((x for text in ids for x in text), np.int32, ends[-1])
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)),
                    pa.array(codec.decode(ids), pa.string())], names=["doc_id", "ids", "decoded"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>, decoded string")
