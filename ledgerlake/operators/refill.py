"""Send what the lake holds back to a topic that has lost it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.lake import EXTRA_LAKE_KEYS
from ledgerlake.operators.messages import record_json
from ledgerlake.schema import FIELD_COLUMNS, HEADER
from ledgerlake.sources.topic import write_topic

# Line numbers of an object that are put in order together.
BUCKET_LINES = 1 << 16


def refill_messages(records: DataFrame, bucket_lines: int = BUCKET_LINES) -> DataFrame:
    """The message that each well-formed lake record came from: path, line_no, topic, partition, position, value.

    `position` counts the records of a topic partition from 1, by their object's
    start offset, its path and their line.  The value holds the fields under the
    header names as texts; NULL fields are left out.

    Records are numbered within parts of their objects.  Only one row for each
    part is put in order over a whole topic partition.
    """
    names = {**dict(zip(HEADER, FIELD_COLUMNS)), **EXTRA_LAKE_KEYS}
    value = record_json({name: F.col(c) for name, c in names.items()}, nulls=False)
    part = F.expr(f"line_no div {int(bucket_lines)}").alias("_part")
    good = records.where(F.col("corrupt_record").isNull()).select("path", "line_no", "topic", "partition", "start_offset", part, value.alias("value"))

    parts = good.groupBy("topic", "partition", "start_offset", "path", "_part").agg(F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("topic", "partition").orderBy("start_offset", "path", "_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("path", "_part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("_before"))
    nth = F.row_number().over(Window.partitionBy("path", "_part").orderBy("line_no"))
    numbered = good.withColumn("_nth", nth).join(parts, ["path", "_part"])
    return numbered.select("path", "line_no", "topic", "partition", (F.col("_before") + F.col("_nth")).alias("position"), "value")


def send_in_order(messages: DataFrame, target: str, fmt: str = "kafka", options: dict[str, str] | None = None) -> None:
    """Publish messages to the topic and partition they name, in order of `position`.

    A partition keeps the order in which it gets its messages, so one task sends
    all of one partition, sorted outside memory where needed; partitions are sent
    side by side.
    """
    dealt = messages.repartition("topic", "partition").sortWithinPartitions("topic", "partition", "position")
    write_topic(dealt, target, fmt=fmt, options=options)
