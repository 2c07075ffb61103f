"""The live board of events against a walk over all records, whatever the order of arrival."""

import pytest
from pyspark.sql import functions as F

from replylake.functions.payload import flatten_payloads
from replylake.plans.tables import envelopes
from replylake.sources.topic import read_envelope_files
from replylake.streaming import board
from tests.conftest import tables


def number(text):
    try:
        value = int(text)
    except (TypeError, ValueError):
        return None
    return value if abs(value) < 2**63 else None


def expected(df):
    """The board by a plain walk over the parsed records."""
    flat = flatten_payloads(df.select("partition", "offset", "value", "timestamp"), "value", keep=("partition", "offset", "timestamp"))
    current, said_yes = {}, set()
    for r in flat.where("rsvp_id IS NOT NULL").collect():
        mtime = number(r["mtime"])
        order = (mtime is not None, mtime or 0, r["timestamp"], r["partition"], r["offset"])
        answer = (r["response"] or "").strip(" ").lower()
        if answer == "yes":
            said_yes.add(r["rsvp_id"])
        if r["rsvp_id"] not in current or order > current[r["rsvp_id"]][0]:
            current[r["rsvp_id"]] = (order, r["event_id"], answer, 1 + max(number(r["guests"]) or 0, 0))
    out = {}
    for name, (_, event, answer, people) in current.items():
        if event is not None:
            row = out.setdefault(event, [0, 0, 0])
            row[0] += answer == "yes"
            row[1] += people if answer == "yes" else 0
            row[2] += answer == "no" and name in said_yes
    return {event: tuple(row) for event, row in out.items()}


def rows(df):
    found = [tuple(r) for r in df.collect()]
    assert len(found) == len({r[0] for r in found})
    return {r[0]: r[1:] for r in found}


def test_many_batches_a_restart_and_retried_batches(spark, workdir, monkeypatch):
    """Records arrive in any order over many batches; one batch fails after it was written."""
    monkeypatch.setattr(board, "TOTAL_EVERY", 3)
    monkeypatch.setattr(board, "BATCHES_PER_RANGE", 0.5)
    log = envelopes(spark, tables("sf0.001"))
    log.orderBy(F.xxhash64("partition", "offset")).repartition(8).write.parquet(f"{workdir}/log")
    update, failed = board.update_board, []

    def failing(records, root, batch):
        update(records, root, batch)
        if batch.endswith(("3", "5")) and batch not in failed:
            failed.append(batch)
            raise RuntimeError("lost after writing")

    monkeypatch.setattr(board, "update_board", failing)
    for _ in range(3):
        stream = read_envelope_files(spark, f"{workdir}/log", streaming=True, max_files_per_trigger=1)
        query = board.start_board(stream, f"{workdir}/board", f"{workdir}/checkpoint", available_now=True)
        try:
            query.awaitTermination()
        except Exception as error:
            assert "lost after writing" in str(error)
    assert len(failed) == 2
    assert rows(board.read_board(spark, f"{workdir}/board")) == expected(log)
