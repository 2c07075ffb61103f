"""Chat transcripts in a text template that can be read back exactly.

A turn is written as::

    ### role: text
    </turn>

A control string (``### `` or ``</turn>``) with a backslash before it is ordinary text. Each
turn is first written as it is and read back by the parser; if that does not give the same
role and text, the conflicting parts are escaped, and the result must read back identically.
Every turn is a row of its own, so no conversation has to fit in memory; the rows of a
conversation one after the other are its transcript.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

HEAD, MIDDLE, TAIL = "### ", ": ", "</turn>"
CONTROL = re.compile(rf"(?<!\\)(\\*+)({HEAD}|{TAIL})")
LEARNED_ROLE = "assistant"


def unescape(text: str) -> str:
    """Take one backslash from each control string that has any."""
    return CONTROL.sub(lambda m: m[1][1:] + m[2], text)


def read_turns(transcript: str) -> list[tuple[str, str]] | None:
    """The (role, text) of each turn, or None if the transcript isn't well formed."""
    turns, end, begin = [], 0, None
    for found in CONTROL.finditer(transcript):
        if found[1]:
            continue
        if found[2] == HEAD:
            if begin is not None or found.start() != end:
                return None
            begin = found.end()
        else:
            role, middle, text = transcript[begin : found.start()].partition(MIDDLE)
            end = found.end() + 1
            if begin is None or not middle or text[-1:] != "\n" or transcript[end - 1 : end] != "\n":
                return None
            turns.append((unquote(role), unescape(text[:-1])))
            begin = None
    return turns if begin is None and end == len(transcript) else None


def write_turn(role: str, text: str) -> tuple[str, int, int]:
    """The turn in the template, and where its text begins and ends in it."""
    escaped = CONTROL.sub(r"\\\1\2", text)
    for name, body in ((role, text), (role, escaped), (quote(role), escaped)):
        start = len(HEAD) + len(name) + len(MIDDLE)
        out = f"{HEAD}{name}{MIDDLE}{body}\n{TAIL}\n"
        if read_turns(out) == [(role, text)]:
            return out, start, start + len(body)
    raise ValueError("a turn does not read back as it was written")


def format_turns(conversations: DataFrame) -> DataFrame:
    """Write every turn in the template.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Returns one
    row per input row: ``conv_id``, ``turn``, ``formatted``, and ``loss_start`` and
    ``loss_end``, the code points of ``formatted`` to learn from: an assistant's text, else
    an empty range. A null role or text is empty; repeated rows are turns of their own.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roles = [x or "" for x in batch["role"].to_pylist()]
            written = [write_turn(role, text or "") for role, text in zip(roles, batch["text"].to_pylist(), strict=True)]
            starts = [start if role == LEARNED_ROLE else end for role, (_, start, end) in zip(roles, written, strict=True)]
            yield pa.RecordBatch.from_arrays([
                batch["conv_id"], batch["turn"], pa.array([x[0] for x in written], pa.string()),
                pa.array(starts, pa.int64()), pa.array([x[2] for x in written], pa.int64())],
                names=["conv_id", "turn", "formatted", "loss_start", "loss_end"])

    return conversations.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").mapInArrow(
        run, "conv_id long, turn long, formatted string, loss_start long, loss_end long")


def read_back(formatted: DataFrame) -> DataFrame:
    """What the transcripts of ``format_turns`` say: one row per conversation with ``n_turns``,
    ``turns_sha256`` (of role, line break, text, line break for each turn), ``loss_chars`` and
    ``loss_sha256`` (of the text to learn from, unescaped), and ``formatted_chars``.

    Turns are read in order (null first, equal numbers in text order) and digested as they
    come, so a conversation of any length takes no more memory than its longest turn.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]

    def row(conv_id, turns, said, loss_chars, learned, chars) -> pa.RecordBatch:
        values = [conv_id, turns, said.hexdigest(), loss_chars, learned.hexdigest(), chars]
        return pa.RecordBatch.from_arrays([pa.array([x], pa.string() if isinstance(x, str) else pa.int64())
                                           for x in values], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for batch in batches:
            for conv_id, text, start, end in zip(*(batch[x].to_pylist() for x in (
                    "conv_id", "formatted", "loss_start", "loss_end")), strict=True):
                if now is None or now[0] != conv_id:
                    if now:
                        yield row(*now)
                    now = [conv_id, 0, sha256(), 0, sha256(), 0]
                for role, said in read_turns(text):
                    now[1] += 1
                    now[2].update(f"{role}\n{said}\n".encode())
                learned = unescape(text[start:end])
                now[3] += len(learned)
                now[4].update(learned.encode())
                now[5] += len(text)
        if now:
            yield row(*now)

    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted").mapInArrow(
        run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"))


def transcript_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and report what reads back from the result."""
    return read_back(format_turns(conversations))
