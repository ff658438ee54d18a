"""Run streaming queries to completion and keep their outputs in shared storage."""

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir


def scratch_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one job's sink and checkpoints, under the checkpoint folder."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/streams/{name}-{uuid.uuid4().hex}"


def _finish(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_append(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", available_now: bool = True) -> None:
    """Append a row-level stream to an exactly-once file sink; bounded runs wait for the end."""
    writer = df.writeStream.format(fmt).outputMode("append").option("path", path).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    _finish(writer.start())


def run_updates(df: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> None:
    """Maintain a keyed summary as a change log.

    In update mode each micro-batch emits only the keys whose values
    changed; they are appended with the batch id, so a batch's write costs
    what the batch changed, not the size of the whole summary.  A batch
    replayed after a failure writes the same rows again under the same id,
    which `read_latest` treats as one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)

    writer = df.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    _finish(writer.start())


def read_latest(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The current summary from a change log: the newest row of each key."""
    log = spark.read.parquet(path)
    newest = F.max("_batch").over(Window.partitionBy(*keys))
    return log.withColumn("_newest", newest).where(F.col("_batch") == F.col("_newest")).drop("_batch", "_newest").dropDuplicates(keys)
