"""Words of many texts at once, as numpy arrays over their UTF-8 bytes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes of text handled at once; a longer text is handled alone, as a whole.
SLICE_BYTES = 1 << 20
SPACE_BYTES = bytes([9, 10, 11, 12, 13, 32])
MULTIPLIER = 0x9E3779B97F4A7C15


class Words(NamedTuple):
    """Words of a slice of texts, in order; those of text i are ``first[i]:first[i + 1]``.
    ``start`` and ``end`` are places in the bytes of all texts end to end."""

    first: np.ndarray
    hashes: np.ndarray
    start: np.ndarray
    end: np.ndarray


def slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``limit`` bytes of text each, one row at least."""
    sizes = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    begin = total = 0
    for row, size in enumerate(sizes.tolist()):
        if total and total + size > limit:
            yield begin, row
            begin, total = row, 0
        total += size
    if begin < len(sizes):
        yield begin, len(sizes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of the texts end to end, and where each text begins (nulls are empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    at = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    return data, at - at[0]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread each value's information over all 64 bits (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class SpanHasher:
    """64-bit hashes of spans of a sequence, all from one running sum: each value is weighted
    by a power of an odd number, and the weight of the span's start is divided out."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.ones(1, np.uint64)

    def __call__(self, values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        size = len(values) + 1
        if size > len(self._powers):
            inverse = pow(MULTIPLIER, -1, 1 << 64)
            self._powers, self._inverses = (
                np.multiply.accumulate(np.concatenate([np.ones(1, np.uint64), np.full(size, x, np.uint64)]))
                for x in (MULTIPLIER, inverse))
        total = np.zeros(size, np.uint64)
        np.cumsum(values * self._powers[: size - 1], out=total[1:])
        return mix((total[end] - total[start]) * self._inverses[start])


class WordHasher:
    """Splits slices of texts into words and hashes each word."""

    def __init__(self, separators: bytes = SPACE_BYTES, lower_ascii: bool = False) -> None:
        self._inside = np.ones(256, bool)
        self._inside[list(separators)] = False
        byte = np.arange(256, dtype=np.uint64)
        if lower_ascii:
            byte[ord("A") : ord("Z") + 1] += np.uint64(32)
        self._values = mix(byte + np.uint64(MULTIPLIER))
        self.spans = SpanHasher()

    def __call__(self, texts: pa.Array) -> Words:
        data, at = text_bytes(texts)
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = self._inside[data]
        before, after = inside[:-2].copy(), inside[2:].copy()
        before[at[:-1][at[:-1] < len(data)]] = False
        after[at[1:][at[1:] > 0] - 1] = False
        start = np.flatnonzero(inside[1:-1] & ~before)
        end = np.flatnonzero(inside[1:-1] & ~after) + 1
        return Words(np.searchsorted(start, at), self.spans(self._values[data], start, end), start, end)
