"""Jobs over the landed lake and the consumers' commit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import analyses, history, lake, refill, tables
from ledgerlake.operators.messages import typed_transactions
from ledgerlake.schema import TYPED_COLUMNS
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.versioned import read_current, write_version
from ledgerlake.streaming.runner import scratch_root


def _objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_objects")


def read_lake_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.read_lake_records(_objects(spark, data_dir))


def lake_credit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.lake_credit_report(lake.read_lake_records(_objects(spark, data_dir)))


def lake_credit_report_legacy(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.lake_credit_report_legacy(lake.read_lake_records(_objects(spark, data_dir)))


def list_lake_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.list_lake_objects(_objects(spark, data_dir))


def typed_lake_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.typed_lake_records(lake.read_lake_records(_objects(spark, data_dir)))


def lake_topic_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.lake_topic_reconciliation(_objects(spark, data_dir), read_table(spark, data_dir, "topic_messages"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return lake.consumer_lag(
        read_table(spark, data_dir, "committed_offsets"), read_table(spark, data_dir, "topic_messages")
    )


def typed_lake_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the typed lake table to a fresh location and read the published version."""
    root = scratch_root(spark, "typed_lake_table")
    records = lake.typed_lake_records(lake.read_lake_records(_objects(spark, data_dir)))
    tables.write_typed_lake_table(records, root)
    return read_current(spark, root).select(*lake.TYPED_LAKE_COLUMNS)


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake's records into a fresh location and read the compacted layout."""
    root = scratch_root(spark, "lake_compaction")
    lake.compact_lake(lake.read_lake_records(_objects(spark, data_dir)), root, max_records_per_file=1000)
    return lake.read_compacted(spark, root)


def merge_messages_into_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge messages sent before 2024-07-01, then all messages, then all again."""
    root = scratch_root(spark, "merge_messages_into_table")
    # Decoded once for all batches; copies of a message are left to the merge.
    messages = typed_transactions(read_table(spark, data_dir, "topic_messages"), dedupe=False).persist()
    first = messages.where(F.col("msg_ts") < F.lit("2024-07-01 00:00:00+00:00").cast("timestamp"))
    for batch in (first, messages, messages):
        tables.merge_into_table(spark, batch, root)
    messages.unpersist()
    return read_current(spark, root).select(*TYPED_COLUMNS)


def run_analyzers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the supplied analyses over the landed transactions; their results are kept beside the view they read."""
    root = scratch_root(spark, "run_analyzers")
    typed_lake_records(spark, data_dir).select(*analyses.SHOWN_COLUMNS).write.parquet(f"{root}/view")
    return analyses.run_analyzers(spark.read.parquet(f"{root}/view"), analyses.SUPPLIED, f"{root}/results")


def refill_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Send the lake's records to a topic again, for which a folder stands in, and return what was sent; corrupt lines go to a table of their own."""
    root = scratch_root(spark, "refill_topic")
    records = lake.read_lake_records(_objects(spark, data_dir))
    records.where("corrupt_record is not null").write.parquet(f"{root}/corrupt")
    refill.refill_messages(records).write.parquet(f"{root}/messages")
    messages = spark.read.parquet(f"{root}/messages")
    refill.send_in_order(messages, f"{root}/sent", fmt="parquet")
    return messages


def clean_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger of all transactions as a table and read its published version."""
    root = scratch_root(spark, "clean_ledger")
    write_version(history.clean_ledger(_objects(spark, data_dir), read_table(spark, data_dir, "topic_messages")), root)
    return read_current(spark, root)
