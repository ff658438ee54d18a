"""Landed files of any size are read by line, through commit logs, and landing goes on in a lake that holds objects."""

import glob
import json
import os

from pyspark.sql import functions as F

from ledgerlake.operators.lake import lake_credit_report, lake_records
from ledgerlake.sources.lake import read_lake_lines
from ledgerlake.sources.text_lines import file_lines, number_lines
from ledgerlake.sources.topic import read_topic
from ledgerlake.streaming.landing import read_landed, resume_topics


def test_line_numbers_of_files_read_in_blocks(spark, scratch_dir):
    texts = {"a.txt": "".join(f"{n}\n" * (n % 3 > 0) + "\n" * (n % 3 == 0) for n in range(900)), "b.txt": "x\r\n\ny", "empty.txt": ""}
    for name, text in texts.items():
        with open(os.path.join(scratch_dir, name), "w", newline="") as f:
            f.write(text)
    expected = sorted((name, i + 1, line) for name, text in texts.items() for i, line in enumerate(text.removesuffix("\n").split("\n")) if text)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512")
    try:
        lines = file_lines(spark.read, scratch_dir)
        assert lines.select("path", "block").distinct().count() > 5
        for most in (100, 0):
            got = number_lines(lines, broadcast_blocks=most).collect()
            assert sorted((os.path.basename(r["path"]), r["line_no"], r["line"]) for r in got) == expected
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_landing_goes_on_in_a_lake_with_objects(spark, scratch_dir):
    lake, checkpoints, topic = f"{scratch_dir}/lake", f"{scratch_dir}/checkpoints", "made-up"
    # Messages made up for this test; another program landed the first four of partition 0.
    old = f"{lake}/{topic}/partition=0/{topic}+0+0000000000.json"
    os.makedirs(os.path.dirname(old))
    with open(old, "w") as f:
        f.writelines(json.dumps({"CAD$": str(n + 1)}) + "\n" for n in range(4))
    before = os.stat(old)

    def send(partition, offsets):
        rows = [(json.dumps({"CAD$": str(100 * partition + n + 1)}).encode(), topic, partition, n) for n in offsets]
        frame = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long")
        frame.withColumn("timestamp", F.current_timestamp()).write.mode("append").parquet(f"{scratch_dir}/sent")

    def resume(start):
        starts = spark.createDataFrame([(topic, 0, start), (topic, 1, 0)], "topic string, partition int, start_offset long")
        resume_topics(read_topic(spark, f"{scratch_dir}/sent", fmt="parquet"), starts, lake, checkpoints, [topic])

    def amounts():
        credits = lake_credit_report(lake_records(read_lake_lines(spark, lake)))
        return sorted(int(r["amount_cad"]) for r in credits.collect())

    send(0, range(7))
    send(1, range(3))
    resume(4)
    assert amounts() == [1, 2, 3, 4, 5, 6, 7, 101, 102, 103]
    # A crash in the middle of the next batch: its files are there, but neither the sink nor the query recorded them.
    send(0, range(7, 9))
    resume(7)
    last = max(int(os.path.basename(p)) for p in glob.glob(f"{checkpoints}/{topic}/commits/[0-9]*"))
    for log in (f"{checkpoints}/{topic}/commits", f"{lake}/{topic}/_spark_metadata"):
        os.remove(f"{log}/{last}")
        os.remove(f"{log}/.{last}.crc")
    assert amounts() == [1, 2, 3, 4, 5, 6, 7, 101, 102, 103]
    for _ in range(2):
        resume(9)
        assert amounts() == [1, 2, 3, 4, 5, 6, 7, 8, 9, 101, 102, 103]
    assert sorted((r["partition"], r["offset"]) for r in read_landed(spark, lake, [topic]).collect()) == [(0, n) for n in range(4, 9)] + [(1, n) for n in range(3)]
    assert (os.stat(old).st_mtime_ns, os.stat(old).st_ino) == (before.st_mtime_ns, before.st_ino)
