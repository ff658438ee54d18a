"""Landing: tombstones never land, restarts land nothing twice, files respect the record cap."""

import os

from pyspark.sql import functions as F

from ledgerlake.sources.tables import table_path
from ledgerlake.sources.topic import read_topic
from ledgerlake.streaming.landing import land_topics, read_landed
from tests.conftest import sf_dir


def test_land_restart_and_file_cap(spark, scratch_dir):
    source = table_path(sf_dir("odd"), "topic_messages")
    stream = read_topic(spark, source, fmt="parquet", streaming=True)
    topics = ["bank-statements", "card-statements"]
    lake, ckpt = f"{scratch_dir}/lake", f"{scratch_dir}/ckpt"
    land_topics(stream, lake, ckpt, topics, max_records_per_file=50)
    first = read_landed(spark, lake, topics)
    n = first.count()
    land_topics(read_topic(spark, source, fmt="parquet", streaming=True), lake, ckpt, topics, max_records_per_file=50)
    assert read_landed(spark, lake, topics).count() == n
    batch = spark.read.parquet(source)
    expected = batch.where(F.col("value").isNotNull()).select("topic", "partition", "offset").distinct().count()
    assert n == expected
    assert first.groupBy("topic", "partition", "offset").count().where("count > 1").count() == 0
    for root, _, files in os.walk(lake):
        for f in files:
            if f.endswith(".json") and "_spark_metadata" not in root:
                with open(os.path.join(root, f), encoding="utf-8") as fh:
                    assert sum(1 for _ in fh) <= 50


def test_landed_files_respect_cap_and_starts(spark, scratch_dir):
    from ledgerlake.streaming.landing import landed_file_starts

    source = table_path(sf_dir("sf0.001"), "topic_messages")
    lake, ckpt = f"{scratch_dir}/lake", f"{scratch_dir}/ckpt"
    land_topics(read_topic(spark, source, fmt="parquet", streaming=True), lake, ckpt, ["card-statements"], max_records_per_file=7)
    files = landed_file_starts(spark, lake, "card-statements").collect()
    assert files and all(r["records"] <= 7 for r in files)
    landed = read_landed(spark, lake, ["card-statements"])
    assert sum(r["records"] for r in files) == landed.count()


def test_restart_counts_each_message_once(spark, scratch_dir):
    from ledgerlake.operators.messages import typed_transactions, usable_transactions
    from ledgerlake.operators.spending import MONEY
    from ledgerlake.streaming import aggregates
    from ledgerlake.streaming.runner import read_latest, run_append, run_updates

    topic = spark.read.parquet(table_path(sf_dir("odd"), "topic_messages"))
    src = f"{scratch_dir}/src"
    early = topic.where(F.col("timestamp") < F.lit("2024-07-01 00:00:00+00:00").cast("timestamp"))
    early.write.parquet(f"{src}/part=a")
    keys = ["account_number", "txn_date"]

    def run():
        stream = read_topic(spark, src, fmt="parquet", streaming=True)
        run_updates(aggregates.daily_spend(stream), f"{scratch_dir}/log", f"{scratch_dir}/ck-spend")
        stream = read_topic(spark, src, fmt="parquet", streaming=True)
        run_append(aggregates.credit_alerts(stream), f"{scratch_dir}/alerts", f"{scratch_dir}/ck-alerts")
        stream = read_topic(spark, src, fmt="parquet", streaming=True)
        run_append(aggregates.dedupe_messages(stream), f"{scratch_dir}/dedup", f"{scratch_dir}/ck-dedup")

    run()
    # The second file repeats every early message (a re-read) and adds the rest.
    topic.write.parquet(f"{src}/part=b")
    run()
    run()

    a = F.col("amount_cad")
    expected = (
        usable_transactions(typed_transactions(topic))
        .groupBy(*keys)
        .agg(
            F.sum(F.when(a < 0, -a).otherwise(0)).cast(MONEY).alias("spend"),
            F.sum(F.when(a > 0, a).otherwise(0)).cast(MONEY).alias("credits"),
            F.count(F.lit(1)).alias("txns"),
        )
    )
    got = read_latest(spark, f"{scratch_dir}/log", keys).select(*keys, "spend", "credits", "txns")
    assert sorted(tuple(r) for r in got.collect()) == sorted(tuple(r) for r in expected.collect())

    alerts = spark.read.parquet(f"{scratch_dir}/alerts")
    assert alerts.count() == alerts.select("topic", "partition", "offset").distinct().count()
    assert alerts.count() == typed_transactions(topic).where(a >= 1000).count()

    dedup = spark.read.parquet(f"{scratch_dir}/dedup")
    assert dedup.count() == topic.select("topic", "partition", "offset").distinct().count()


def test_resume_twice_adds_nothing(spark, scratch_dir):
    from ledgerlake.operators.lake import resume_start_offsets
    from ledgerlake.sources.tables import read_table
    from ledgerlake.streaming.landing import resume_from_commits

    folder = sf_dir("sf0.001")
    source = table_path(folder, "topic_messages")
    starts = resume_start_offsets(read_table(spark, folder, "committed_offsets"), read_table(spark, folder, "topic_messages"))
    topics = ["bank-statements", "card-statements"]
    lake, ckpt = f"{scratch_dir}/lake", f"{scratch_dir}/ckpt"
    for _ in range(2):
        stream = read_topic(spark, source, fmt="parquet", streaming=True)
        land_topics(resume_from_commits(stream, starts), lake, ckpt, topics)
    landed = read_landed(spark, lake, topics)
    keys = landed.select("topic", "partition", "offset")
    assert keys.count() == keys.distinct().count()
    low = {(r["topic"], r["partition"]): r["start_offset"] for r in starts.collect()}
    assert all(r["offset"] >= low[(r["topic"], r["partition"])] for r in keys.collect())


def test_resume_join_same_with_or_without_copying_starts(spark, capsys):
    from ledgerlake.operators.lake import resume_start_offsets
    from ledgerlake.sources.tables import read_table
    from ledgerlake.streaming.landing import resume_from_commits

    folder = sf_dir("sf0.001")
    starts = resume_start_offsets(read_table(spark, folder, "committed_offsets"), read_table(spark, folder, "topic_messages"))
    envelope = read_topic(spark, table_path(folder, "topic_messages"), fmt="parquet", streaming=False)
    copied = resume_from_commits(envelope, starts)
    shuffled = resume_from_commits(envelope, starts, broadcast_rows=0)
    capsys.readouterr()
    copied.explain("formatted")
    assert "BroadcastHashJoin" in capsys.readouterr().out
    keys = ["topic", "partition", "offset"]
    assert copied.select(keys).exceptAll(shuffled.select(keys)).count() == 0
    assert shuffled.select(keys).exceptAll(copied.select(keys)).count() == 0
    assert copied.count() == shuffled.count()


def test_credit_report_reads_the_landed_lake(spark, scratch_dir):
    from ledgerlake.operators.lake import lake_credit_report, read_lake_records
    from ledgerlake.sources.lake import read_lake_objects

    # Messages made up for this test, around the hour that Toronto's clocks repeat in autumn.
    values = ['{"Account Number": "1", "CAD$": "12.50"}', '{"CAD$": 7}', '{"CAD$": "-3"}', "oops", '{"CAD$": "5"} junk', None]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        start = 1_730_611_800_000_000  # 2024-11-03 05:30 UTC
        rows = [(None, v and v.encode(), "made-up", 0, n, start + n * 1_800_000_000, 0) for n, v in enumerate(values)]
        frame = spark.createDataFrame(rows * 2, "key binary, value binary, topic string, partition int, offset long, t long, timestampType int")
        source = frame.selectExpr("key", "value", "topic", "partition", "offset", "timestamp_micros(t) AS timestamp", "timestampType")
        source.write.parquet(f"{scratch_dir}/source")
        stream = read_topic(spark, f"{scratch_dir}/source", fmt="parquet", streaming=True)
        land_topics(stream, f"{scratch_dir}/lake", f"{scratch_dir}/checkpoint", ["made-up"])
        landed = read_landed(spark, f"{scratch_dir}/lake", ["made-up"]).select("offset", F.unix_micros("timestamp"), "corrupt_record").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    corrupt = {3: "oops", 4: '{"CAD$": "5"} junk'}
    assert sorted(map(tuple, landed)) == [(n, start + n * 1_800_000_000, corrupt.get(n)) for n in range(5)]
    records = read_lake_records(read_lake_objects(spark, f"{scratch_dir}/lake"))
    credits = lake_credit_report(records).select("account_number", "cad_text", F.col("amount_cad").cast("double")).collect()
    assert sorted(map(tuple, credits), key=str) == [("1", "12.50", 12.5), (None, "7.0", 7.0)]
    assert {r["corrupt_record"] for r in records.where("corrupt_record IS NOT NULL").collect()} == set(corrupt.values())
    assert {(r["topic"], r["partition"]) for r in records.collect()} == {("made-up", 0)}


def test_daily_spend_decodes_only_the_fields_it_uses(spark, capsys):
    from ledgerlake.streaming import aggregates

    source = table_path(sf_dir("odd"), "topic_messages")
    aggregates.daily_spend(read_topic(spark, source, fmt="parquet", streaming=True)).explain()
    plan = capsys.readouterr().out
    assert "[CAD$]" in plan and "[Description 1]" not in plan and "[USD$]" not in plan


def test_daily_spend_of_incomplete_transactions(spark):
    from decimal import Decimal

    from ledgerlake.schema import ENVELOPE
    from ledgerlake.streaming import aggregates
    from tests.test_history import START, message

    # Made-up transactions: a refund, one message read twice, and rows that lack an account, a date or an amount.
    full = {"Account_Number": "1", "Transaction_Date": "3/5/2024", "CAD$": "-2.50"}
    lacking = [full | {name: text} for name in full for text in (None, "", "?") if (name, text) != ("Account_Number", "?")]
    rows = [message(0, 0, **full), message(0, 0, **full), message(1, 0, **full | {"CAD$": 4}), message(2, 0, **full | {"CAD$": "0"})]
    rows += [message(3 + i, 0, **fields) for i, fields in enumerate(lacking)] + [(None, None, "t", 0, 99, START, 0), (None, bytearray(b"oops"), "t", 0, 100, START, 0)]
    got = aggregates.daily_spend(spark.createDataFrame(rows, ENVELOPE)).collect()
    assert [(r["account_number"], str(r["txn_date"]), r["spend"], r["credits"], r["txns"]) for r in got] == [("1", "2024-03-05", Decimal("2.50"), Decimal(4), 3)]
