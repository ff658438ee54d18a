"""Topics: reading message envelopes and publishing message values.

In production the topic is Kafka (`format="kafka"`; needs the Spark Kafka
connector on the classpath).  Any other format reads or writes a folder of
envelope files, which stands in for a topic where no broker is available:
the envelope columns are the same, and the offsets come with the rows.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.schema import ENVELOPE


def stream_path(source: str) -> str:
    """A path a file stream can watch.

    A file stream watches a folder; a table stored as one file is watched
    through a glob that matches exactly that file.
    """
    if os.path.isfile(source):
        return source[:-1] + "[" + source[-1] + "]"
    return source


def read_topic(
    spark: SparkSession,
    source: str,
    topics: list[str] | None = None,
    fmt: str = "kafka",
    streaming: bool = True,
    options: dict[str, str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Envelope rows (key, value, topic, partition, offset, timestamp, timestampType).

    For Kafka, `source` is the bootstrap servers and `topics` the
    subscription, read from the earliest retained offset unless `options`
    say otherwise.  For a folder of envelope files, `source` is its path and
    `topics` filters the rows.
    """
    opts = dict(options or {})
    if fmt == "kafka":
        opts.setdefault("kafka.bootstrap.servers", source)
        opts.setdefault("subscribe", ",".join(topics or []))
        opts.setdefault("startingOffsets", "earliest")
        reader = spark.readStream if streaming else spark.read
        df = reader.format("kafka").options(**opts).load()
        return df.select(*[f.name for f in ENVELOPE.fields])
    if streaming:
        schema = spark.read.format(fmt).load(source).schema
        reader = spark.readStream.schema(schema).format(fmt).options(**opts)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        df = reader.load(stream_path(source))
    else:
        df = spark.read.format(fmt).options(**opts).load(source)
    if topics:
        df = df.where(F.col("topic").isin(topics))
    return df


def write_topic(values: DataFrame, target: str, topic: str | None = None, fmt: str = "kafka", options: dict[str, str] | None = None) -> None:
    """Publish each row's `value` (and `key` when present) as one message.

    Messages go to `topic`, or without one to the topic in each row; a
    `partition` column says which of its partitions they go to.  A task sends its
    rows in their order.  A batch write returns only after every task has flushed
    its producer, so all messages are sent when this returns; a task that is run
    again sends its messages again.  For a folder stand-in the rows are appended
    with the topic name.
    """
    out = values.select(*[F.col(c).cast("binary").alias(c) for c in ("value", "key") if c in values.columns],
                        *[c for c in ("partition",) if c in values.columns], (F.col("topic") if topic is None else F.lit(topic)).alias("topic"))
    if fmt == "kafka":
        out.write.format("kafka").options(**{"kafka.bootstrap.servers": target, **(options or {})}).save()
    else:
        out.write.mode("append").format(fmt).options(**(options or {})).save(target)
