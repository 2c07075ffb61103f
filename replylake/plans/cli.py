"""Command line for the lake's jobs, for ``spark-submit`` or a scheduler.

    spark-submit replylake/plans/cli.py process-day --lake /lake --day 2024-01-15
    python -m replylake.plans.cli aggregate-day --lake /lake            # yesterday
    python -m replylake.plans.cli ingest --lake /lake --brokers b:9092 --topic rsvp_stream
"""

from __future__ import annotations

import argparse
import json

from replylake.plans import daily, erasure, maintenance
from replylake.session import build_session
from replylake.sources.feed import read_lines, stream_blocks
from replylake.sources.topic import read_topic, read_topic_stream, starting_offsets_json
from replylake.streaming.ingest import start_ingest
from replylake.streaming.relay import kafka_sender, outbox_sender, start_relay


def _paths(lake: str) -> dict[str, str]:
    base = lake.rstrip("/")
    return {"raw": f"{base}/raw", "processed": f"{base}/processed", "aggregates": f"{base}/aggregates",
            "checkpoints": f"{base}/_checkpoints"}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="replylake")
    sub = parser.add_subparsers(dest="job", required=True)

    def job(name: str, help_text: str) -> argparse.ArgumentParser:
        p = sub.add_parser(name, help=help_text)
        p.add_argument("--lake", required=True, help="lake root folder")
        return p

    for name, text in [("process-day", "compact a raw day and parse it"),
                       ("aggregate-day", "publish a day's three aggregates"),
                       ("compact-day", "compact a raw day")]:
        p = job(name, text)
        p.add_argument("--day", help="day to run (default: yesterday of --as-of or today)")
        p.add_argument("--as-of", help="run date; the day is the one before")
        if name != "aggregate-day":
            p.add_argument("--files", type=int, help="output files (default: sized by volume)")
    p = job("run-days", "process and aggregate a range of days")
    p.add_argument("--first", required=True)
    p.add_argument("--last", required=True)
    p.add_argument("--files", type=int)
    p = job("backfill-raw", "rebuild raw days from the topic")
    p.add_argument("--brokers", required=True)
    p.add_argument("--topic", required=True)
    p.add_argument("--start-day")
    p.add_argument("--end-day", help="last day to replace, such as yesterday beside a running stream")
    p.add_argument("--partitions", type=int, default=0, help="partitions of the topic, to name the empty ones too")
    p.add_argument("--replace", choices=["days", "all"], default="days")
    job("backfill-processed", "parse the whole raw table").add_argument("--replace", choices=["days", "all"],
                                                                       default="days")
    job("backfill-aggregates", "publish aggregates for every processed day")
    p = job("ingest", "archive the live topic")
    p.add_argument("--brokers", required=True)
    p.add_argument("--topic", required=True)
    p.add_argument("--day-from", choices=["load", "message"], default="load")
    p.add_argument("--every", default="300 seconds")
    p.add_argument("--starting-offsets", default="latest",
                   help="used only with a new checkpoint: latest, earliest or a JSON offset map")
    p = job("relay", "publish landed relay files to the topic as they arrive")
    p.add_argument("--files", required=True, help="folder in which relay files land")
    p.add_argument("--brokers", required=True)
    p.add_argument("--topic", required=True)
    p.add_argument("--partitions", type=int, required=True, help="partitions of the topic")
    p = job("relay-day", "publish, archive, parse and aggregate a landed relay day")
    p.add_argument("--files", required=True, help="folder with the day's relay files")
    p.add_argument("--topic", required=True)
    p.add_argument("--day", required=True)
    sent = p.add_mutually_exclusive_group(required=True)
    sent.add_argument("--brokers")
    sent.add_argument("--outbox", help="folder for the records instead of a broker")
    p = job("erase-member", "erase one person's messages and replies")
    p.add_argument("--member", type=int, required=True)
    args = parser.parse_args(argv)

    spark = build_session(app_name=f"replylake-{args.job}")
    paths = _paths(args.lake)
    if args.job == "process-day":
        print(daily.process_day(spark, paths["raw"], paths["processed"], day=args.day, as_of=args.as_of,
                                files=args.files))
    elif args.job == "aggregate-day":
        print(daily.aggregate_day(spark, paths["processed"], paths["aggregates"], day=args.day, as_of=args.as_of))
    elif args.job == "compact-day":
        from replylake.sources.lake import previous_day
        day = args.day or previous_day(args.as_of).isoformat()
        print(json.dumps(maintenance.compact_day(spark, paths["raw"], day, files=args.files)))
    elif args.job == "run-days":
        outcome = daily.run_days(spark, paths["raw"], paths["processed"], paths["aggregates"],
                                 args.first, args.last, files=args.files)
        print(json.dumps(outcome))
        if any(x != "ok" for x in outcome.values()):
            raise SystemExit(1)
    elif args.job == "backfill-raw":
        offsets = daily.backfill_raw(spark, read_topic(spark, args.brokers, args.topic), paths["raw"],
                                     start_day=args.start_day, replace=args.replace, end_day=args.end_day)
        print(starting_offsets_json(offsets, args.topic, args.partitions))
    elif args.job == "backfill-processed":
        daily.backfill_processed(spark, paths["raw"], paths["processed"], replace=args.replace)
    elif args.job == "backfill-aggregates":
        daily.backfill_aggregates(spark, paths["processed"], paths["aggregates"]).show(truncate=False)
    elif args.job == "ingest":
        stream = read_topic_stream(spark, args.brokers, args.topic, starting=args.starting_offsets)
        query = start_ingest(stream, paths["raw"], f"{paths['checkpoints']}/ingest-{args.day_from}",
                             day_from=args.day_from, every=args.every)
        query.awaitTermination()
    elif args.job == "relay-day":
        send = kafka_sender(args.brokers, args.topic) if args.brokers else outbox_sender(args.outbox)
        print(json.dumps(daily.relay_day(read_lines(spark, args.files), send, args.topic, args.lake, args.day)))
    elif args.job == "erase-member":
        erasure.erase_member(spark, paths["raw"], paths["processed"], args.member).show(1000, truncate=False)
    elif args.job == "relay":
        start_relay(stream_blocks(spark, args.files), kafka_sender(args.brokers, args.topic),
                    f"{paths['checkpoints']}/relay", args.topic, partitions=args.partitions).awaitTermination()


if __name__ == "__main__":
    main()
