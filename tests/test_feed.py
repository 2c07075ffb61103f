"""Relay files read as numbered lines, as a batch and as a stream."""

import os

from replylake.sources.feed import read_lines

# Made-up relay files: payload lines, blank keep-alive lines and a cut-off line.
FILES = {
    "feed-a.jsonl": ['{"rsvp_id":1}', "", '{"rsvp_id":2}', '{"rsvp_id":3,"respo'],
    "feed-b.jsonl": ["", "", '{"rsvp_id":4}', ""],
}


def write_files(folder, files):
    os.makedirs(folder, exist_ok=True)
    for name, lines in files.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as f:
            f.write("".join(line + "\n" for line in lines))


def expected(files):
    return {(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)}


def as_set(df):
    return {(r["file"].rsplit("/", 1)[1], r["line_no"], r["value"]) for r in df.collect()}


def test_batch_lines(spark, workdir):
    write_files(f"{workdir}/in", FILES)
    assert as_set(read_lines(spark, f"{workdir}/in")) == expected(FILES)


def test_lines_of_files_read_in_many_blocks(spark, workdir):
    files = {f"feed-{i}.jsonl": [f"{i} {n}" * (n % 5) for n in range(60)] for i in range(3)}
    write_files(f"{workdir}/in", files)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "50")
        assert spark.read.text(f"{workdir}/in").rdd.getNumPartitions() > len(files)
        assert as_set(read_lines(spark, f"{workdir}/in")) == expected(files)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_stream_lines_each_file_once(spark, workdir):
    write_files(f"{workdir}/in", {"feed-a.jsonl": FILES["feed-a.jsonl"]})

    def run():
        q = (read_lines(spark, f"{workdir}/in", streaming=True, max_files_per_trigger=1)
             .writeStream.format("parquet").option("path", f"{workdir}/out")
             .option("checkpointLocation", f"{workdir}/ck").trigger(availableNow=True).start())
        q.awaitTermination()

    run()
    write_files(f"{workdir}/in", {"feed-b.jsonl": FILES["feed-b.jsonl"]})
    run()
    out = spark.read.parquet(f"{workdir}/out")
    assert out.count() == 8
    assert as_set(out) == expected(FILES)


def test_publish_frame_keeps_each_file_in_one_ordered_partition(spark):
    from pyspark.sql import functions as F

    from replylake.sources.topic import publish_frame

    lines = [(f"f{i % 5}", n, f"line {n}") for i in range(5) for n in range(1, 200)]
    df = spark.createDataFrame(lines, "file string, line_no bigint, value string").repartition(7)
    frame = publish_frame(df, "rsvp_stream", partitions=3)
    rows = frame.select("file", "line_no", "key", "partition", F.spark_partition_id().alias("task")).collect()
    seen = {}
    for r in rows:
        assert r["key"] is None
        task, last, part = seen.get(r["file"], (r["task"], 0, r["partition"]))
        assert task == r["task"] and part == r["partition"] and r["line_no"] > last
        seen[r["file"]] = (task, r["line_no"], part)
    assert len(rows) == len(lines)
