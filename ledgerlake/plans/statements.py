"""Jobs over exported statement files held as lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators import balances, lake, statements
from ledgerlake.schema import FIELD_COLUMNS
from ledgerlake.sources.lake import read_lake_lines
from ledgerlake.sources.tables import read_table
from ledgerlake.sources.topic import read_topic
from ledgerlake.streaming.landing import land_topics
from ledgerlake.streaming.runner import scratch_root


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "statement_lines")


def publish_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the statement files to a topic, for which a folder stands in, and return what was sent."""
    root = scratch_root(spark, "publish_statements")
    return statements.publish_statement_lines(_lines(spark, data_dir), f"{root}/sent", "statements", f"{root}/quarantine", fmt="parquet")


def statement_record_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the records that can't be published to a table of their own and read it."""
    quarantine = f"{scratch_root(spark, 'statement_record_errors')}/quarantine"
    statements.statement_record_errors(_lines(spark, data_dir)).write.parquet(quarantine)
    return spark.read.parquet(quarantine)


def statement_header_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.statement_header_variants(_lines(spark, data_dir))


def duplicate_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return statements.duplicate_statement_files(_lines(spark, data_dir))


def _all_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of all statement files, those of banks that print balances included."""
    return _lines(spark, data_dir).unionByName(read_table(spark, data_dir, "balance_lines"))


def statement_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions of all statement files."""
    return statements.statement_transactions(_all_lines(spark, data_dir))


def statement_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statement files whose balances don't follow from their amounts."""
    return statements.statement_balance_check(_all_lines(spark, data_dir))


def statement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statements before which transactions of their account are missing."""
    return balances.statement_gaps(read_table(spark, data_dir, "balance_lines"))


def net_worth_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """What all accounts together are worth on each day."""
    return balances.net_worth_by_day(read_table(spark, data_dir, "balance_lines"))


def statements_to_credit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the statement files, land the topic as a JSON lake and list the credits in that lake.

    A folder stands in for the topic; its messages get their partitions and
    offsets, which a broker would give, when they are written to the log.
    """
    root, topic = scratch_root(spark, "statements_to_credit_report"), "statements"
    statements.publish_statement_lines(_lines(spark, data_dir), f"{root}/sent", topic, f"{root}/quarantine", fmt="parquet")
    log = spark.read.parquet(f"{root}/sent").select(
        F.lit(None).cast("binary").alias("key"), "value", F.lit(topic).alias("topic"), F.spark_partition_id().alias("partition"),
        F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"), F.lit(0).alias("timestampType"),
    )
    log.write.parquet(f"{root}/log")
    land_topics(read_topic(spark, f"{root}/log", fmt="parquet", streaming=True), f"{root}/lake", f"{root}/checkpoint", [topic])
    records = lake.lake_records(read_lake_lines(spark, f"{root}/lake", numbered=False))
    return lake.lake_credit_report(records).select(*FIELD_COLUMNS, "amount_cad")
