"""Typed tables kept in shared storage: the typed lake table and the merged message table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schema import MESSAGE_KEY, TYPED_COLUMNS
from ledgerlake.sources.versioned import current_version, read_current, write_version


def write_typed_lake_table(typed_records: DataFrame, root: str) -> str:
    """Write typed lake records as Parquet partitioned by topic and partition, replacing the table atomically."""
    return write_version(typed_records, root, partition_by=["topic", "partition"])


def merge_into_table(spark: SparkSession, updates: DataFrame, root: str) -> str:
    """Upsert typed transaction rows into the table at `root`, keyed by (topic, partition, offset).

    A key already present is replaced by the incoming row, a new key is
    inserted, nothing is deleted; re-applying the same batch gives the same
    table.  The merged table is written as a new version and published
    atomically.  Incoming copies of a key count once.  `updates` is read
    twice, so persist it if it is costly to compute.  This rewrites the
    table per batch; a table format with an in-place MERGE would rewrite
    only the files holding touched keys.
    """
    incoming = updates.dropDuplicates(list(MESSAGE_KEY)).select(*TYPED_COLUMNS)
    if current_version(spark, root) is None:
        merged = incoming
    else:
        existing = read_current(spark, root).select(*TYPED_COLUMNS)
        kept = existing.join(updates.select(*MESSAGE_KEY), list(MESSAGE_KEY), "left_anti")
        merged = kept.unionByName(incoming)
    return write_version(merged.repartition("topic", "partition", F.floor(F.col("offset") / 100_000)), root, partition_by=["topic"])
