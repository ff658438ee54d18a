"""Streaming jobs over the topic, each run as a bounded stream and read back.

The topic is the `topic_messages` table read as a file stream (the stand-in
for a Kafka subscription).  Each job writes to a fresh folder under the
session's checkpoint folder and returns what it wrote.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import lake, progress
from ledgerlake.sources.tables import read_table, table_path
from ledgerlake.sources.topic import read_topic
from ledgerlake.streaming import aggregates, landing
from ledgerlake.streaming.runner import read_latest, run_append, run_updates, scratch_root


def _stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_topic(spark, table_path(data_dir, "topic_messages"), fmt="parquet", streaming=True)


def _topics(spark: SparkSession, data_dir: str) -> list[str]:
    # The subscription: a handful of topic names, not data.
    return sorted(r["topic"] for r in read_table(spark, data_dir, "topic_messages").select("topic").distinct().collect())


def land_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_root(spark, "land_topic")
    topics = _topics(spark, data_dir)
    landing.land_topics(_stream(spark, data_dir), f"{root}/lake", f"{root}/checkpoints", topics)
    return landing.read_landed(spark, f"{root}/lake", topics)


def resume_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_root(spark, "resume_landing")
    topics = _topics(spark, data_dir)
    starts = lake.resume_start_offsets(
        read_table(spark, data_dir, "committed_offsets"), read_table(spark, data_dir, "topic_messages")
    )
    landing.resume_topics(_stream(spark, data_dir), starts, f"{root}/lake", f"{root}/checkpoints", topics)
    return landing.read_landed(spark, f"{root}/lake", topics)


def dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_root(spark, "dedupe_messages")
    run_append(aggregates.dedupe_messages(_stream(spark, data_dir)), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def stream_credit_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_root(spark, "stream_credit_alerts")
    run_append(aggregates.credit_alerts(_stream(spark, data_dir)), f"{root}/out", f"{root}/checkpoint")
    return spark.read.parquet(f"{root}/out")


def _summary(spark: SparkSession, name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    root = scratch_root(spark, name)
    run_updates(df, f"{root}/log", f"{root}/checkpoint")
    return read_latest(spark, f"{root}/log", keys)


def stream_daily_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(spark, "stream_daily_spend", aggregates.daily_spend(_stream(spark, data_dir)), ["account_number", "txn_date"])


def stream_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(spark, "stream_late_arrivals", aggregates.late_arrivals(_stream(spark, data_dir)), ["topic", "arrival_month"])


def stream_hourly_message_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _summary(
        spark, "stream_hourly_message_rates", aggregates.hourly_message_rates(_stream(spark, data_dir)), ["topic", "window_start"]
    )


def stream_partition_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counters are kept by the stream; backwards steps need offset order, so they
    are computed over the de-duplicated messages the same stream lands."""
    root = scratch_root(spark, "stream_partition_progress")
    stream = _stream(spark, data_dir)
    run_updates(aggregates.partition_counters(stream), f"{root}/counters", f"{root}/checkpoint-counters")
    run_append(
        aggregates.dedupe_messages(stream).select("topic", "partition", "offset", "timestamp"),
        f"{root}/messages",
        f"{root}/checkpoint-messages",
    )
    counters = read_latest(spark, f"{root}/counters", ["topic", "partition"])
    return progress.partition_progress(spark.read.parquet(f"{root}/messages"), counters)


def statement_send_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    root = scratch_root(spark, "statement_send_sessions")
    run_append(
        aggregates.dedupe_messages(_stream(spark, data_dir)).select("topic", "partition", "offset", "timestamp"),
        f"{root}/messages",
        f"{root}/checkpoint",
    )
    return progress.send_sessions(spark.read.parquet(f"{root}/messages"))
