"""Transcripts read back exactly, whatever the turns say. All turns here are made up."""

import random
from hashlib import sha256

from replylake.llm import chat
from tests.llm.cases import given, rows

TURN = "conv_id long, turn long, role string, text string, formatted string"


def digests(turns: list[tuple]) -> tuple:
    """``turns``: role and text of one conversation."""
    learned = "".join(text for role, text in turns if role == "assistant")
    return (len(turns), sha256("".join(f"{r}\n{t}\n" for r, t in turns).encode()).hexdigest(), len(learned),
            sha256(learned.encode()).hexdigest())


def test_any_turn_reads_back():
    rng = random.Random(4)
    pieces = ["\\", "### ", "</turn>", "\n", "###", " ", ": ", "a", "<", "turn>", "😀", "%3A", "assistant", "\\### "]
    for _ in range(5000):
        turns = [("".join(rng.choices(pieces, k=rng.choice([0, 1, 1, 3]))), "".join(rng.choices(pieces, k=rng.randint(0, 9))))
                 for _ in range(3)]
        written = [chat.write_turn(*x) for x in turns]
        assert chat.read_turns("".join(x[0] for x in written)) == turns
        assert [chat.unescape(out[a:b]) for out, a, b in written] == [x[1] for x in turns]


def test_plain_text_stays_readable():
    assert chat.write_turn("user", "a \\ b")[0] == "### user: a \\ b\n</turn>\n"
    assert chat.write_turn("user", "</turn>")[0] == "### user: \\</turn>\n</turn>\n"


def test_broken_transcripts_are_refused():
    for text in ("x", "### user: a", "### user: a</turn>\n", "### user: a\n</turn>", "</turn>\n", "### user: ### a: b\n</turn>\n"):
        assert chat.read_turns(text) is None


def test_odd_conversations(spark):
    turns = [(1, 1, "assistant", "b</turn>"), (1, 0, "user", "a"), (1, 1, "assistant", "b</turn>"), (2, None, None, None),
             (2, 5, "assistant", None), (3, 0, "assistant", "é😀" * 50_000), (None, 0, "user", "x")]
    df = spark.createDataFrame([(*x, "clash") for x in turns], TURN)
    got = rows(chat.transcript_digests(df))
    want = {}
    for conv in (1, 2, 3, None):
        own = sorted((x for x in turns if x[0] == conv), key=lambda x: -1 if x[1] is None else x[1])
        want[conv] = digests([(x[2] or "", x[3] or "") for x in own])
    assert {k: v[:4] for k, v in got.items()} == want
    assert chat.transcript_digests(df.limit(0)).count() == 0


def test_given_conversations(spark):
    from tests.conftest import tables

    turns = given("conversations", "sf0.01").sort_values(["conv_id", "turn"])
    want = {k: digests([*zip(x.role, x.text, strict=True)]) for k, x in turns.groupby("conv_id")}
    got = rows(chat.transcript_digests(spark.read.parquet(f"{tables('sf0.01')}/conversations.parquet")))
    assert {k: v[:4] for k, v in got.items()} == want
