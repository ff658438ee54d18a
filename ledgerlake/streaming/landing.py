"""Land the statement topic into a JSON lake and read the landed records back.

Each subscribed topic gets its own file sink under `<lake>/<topic>/`,
partitioned into `partition=<n>/` folders, with its own checkpoint.  The
file sink commits files and offsets together, so a restart lands nothing
twice.  Records keep the statement's header names as keys, so the jobs over the
lake read them as they read any other.  Tombstones are skipped; values that are not JSON objects are landed
with their raw text in `corrupt_record`, so nothing vanishes silently.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.json_text import computed_once, utf8_text, with_object
from ledgerlake.operators.messages import field_texts
from ledgerlake.operators.messages_sql import utf8_text_sql
from ledgerlake.schema import FIELD_COLUMNS, HEADER
from ledgerlake.sources.versioned import current_version, read_current, write_version
from ledgerlake.streaming.dedupe import drop_reread_copies

LANDED_SCHEMA = T.StructType(
    [
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        *[T.StructField(h, T.StringType()) for h in HEADER],
        T.StructField("corrupt_record", T.StringType()),
    ]
)

# Message times keep their microseconds in the landed JSON.
TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

LANDED_COLUMNS = ("topic", "partition", "offset", "timestamp", *FIELD_COLUMNS, "corrupt_record")


def landing_records(envelope: DataFrame) -> DataFrame:
    """Envelope rows -> rows to land: one per message with a value.

    Re-read copies of a (topic, partition, offset) are dropped; a stream
    keeps the seen offset ranges of each topic partition as its state.
    """
    msgs = envelope.where(F.col("value").isNotNull())
    msgs = drop_reread_copies(msgs) if msgs.isStreaming else msgs.dropDuplicates(["topic", "partition", "offset"])
    msgs = computed_once(msgs.select("topic", "partition", "offset", "timestamp", "value"), utf8_text(F.col("value")).alias("text"))
    records = with_object(msgs, F.col("text"))
    corrupt = F.when(F.col("_obj").isNull(), F.col("text")).alias("corrupt_record")
    return records.select("topic", "partition", "offset", "timestamp", *field_texts(F.col("_obj")), corrupt)


def start_landing(
    envelope: DataFrame,
    lake_root: str,
    checkpoint_root: str,
    topic: str,
    max_records_per_file: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
    fmt: str = "json",
):
    """Start the file sink for one topic; returns the StreamingQuery.

    `max_records_per_file` caps records per landed file (files also end at
    task and micro-batch boundaries).  By default the query processes what
    is available and stops; pass `processing_time` to run continuously.
    `fmt="parquet"` lands typed-ready columnar files instead of JSON.
    """
    rows = landing_records(envelope.where(F.col("topic") == topic)).drop("topic").withColumnsRenamed(dict(zip(FIELD_COLUMNS, HEADER)))
    writer = (
        rows.writeStream.format(fmt)
        .outputMode("append")
        .partitionBy("partition")
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .option("path", f"{lake_root.rstrip('/')}/{topic}")
        .option("checkpointLocation", f"{checkpoint_root.rstrip('/')}/{topic}")
        .queryName(f"land-{topic}")
    )
    if max_records_per_file:
        writer = writer.option("maxRecordsPerFile", int(max_records_per_file))
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def land_topics(envelope: DataFrame, lake_root: str, checkpoint_root: str, topics: list[str], **kwargs) -> None:
    """Land every topic of the subscription and wait for the bounded runs to finish."""
    queries = [start_landing(envelope, lake_root, checkpoint_root, t, **kwargs) for t in topics]
    for q in queries:
        q.awaitTermination()
    for q in queries:
        if q.exception() is not None:
            raise q.exception()


def read_landed(spark: SparkSession, lake_root: str, topics: list[str]) -> DataFrame:
    """The landed records of the given topics, read through each sink's commit log.

    Reading each sink's root (not a glob) honours its `_spark_metadata`, so
    files of unfinished batches are never read.
    """
    schema = T.StructType([*LANDED_SCHEMA.fields, T.StructField("partition", T.IntegerType())])
    frames = [
        spark.read.schema(schema)
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(f"{lake_root.rstrip('/')}/{t}")
        .withColumn("topic", F.lit(t))
        for t in topics
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.withColumnsRenamed(dict(zip(HEADER, FIELD_COLUMNS))).select(*LANDED_COLUMNS)


def landed_file_starts(spark: SparkSession, lake_root: str, topic: str) -> DataFrame:
    """Per landed file of a topic: partition, first offset, record count.

    Spark names the files it writes, so the start offset that an object
    store sink would put in the name is read from the records instead.
    """
    landed = (
        spark.read.schema(T.StructType([*LANDED_SCHEMA.fields, T.StructField("partition", T.IntegerType())]))
        .option("timestampFormat", TIMESTAMP_FORMAT)
        .json(f"{lake_root.rstrip('/')}/{topic}")
    )
    return landed.groupBy(F.col("_metadata.file_path").alias("file"), "partition").agg(
        F.min("offset").alias("start_offset"), F.count(F.lit(1)).alias("records")
    )


# Most (topic, partition) start rows copied to every task instead of shuffled.
BROADCAST_START_ROWS = 100_000


def resume_from_commits(
    envelope: DataFrame, starts: DataFrame, broadcast_rows: int = BROADCAST_START_ROWS
) -> DataFrame:
    """Keep messages at or after each partition's start offset.

    `starts` has one row per (topic, partition) (see
    `operators.lake.resume_start_offsets`): a bounded table joined to the
    stream.  With Kafka the same table becomes the `startingOffsets` option
    of a fresh query (see `kafka_starting_offsets`).
    """
    # A topic has at most a few thousand partitions; the copy to every task is
    # made only after counting, and a larger table takes the shuffle join.
    small = starts.limit(broadcast_rows + 1).count() <= broadcast_rows
    joined = envelope.join(F.broadcast(starts) if small else starts, ["topic", "partition"])
    return joined.where(F.col("offset") >= F.col("start_offset")).drop("start_offset")


def resume_topics(envelope: DataFrame, starts: DataFrame, lake_root: str, checkpoint_root: str, topics: list[str], **kwargs) -> None:
    """Land all messages from each partition's start offset on into a lake that may already hold objects.

    Nothing in the lake is rewritten.  Spark records its progress after every
    batch, but only from where this landing began.  So the start offsets are
    kept with the checkpoints when it first runs, and later runs use these,
    whatever `starts` says by then: a commit made since can neither skip
    messages nor land them twice.
    """
    spark, kept = starts.sparkSession, f"{checkpoint_root.rstrip('/')}/start_offsets"
    if current_version(spark, kept) is None:
        write_version(starts, kept)
    land_topics(resume_from_commits(envelope, read_current(spark, kept)), lake_root, checkpoint_root, topics, **kwargs)


def kafka_starting_offsets(starts: DataFrame) -> str:
    """The `startingOffsets` JSON for Kafka from a (topic, partition, start_offset) table."""
    import json

    offsets: dict[str, dict[str, int]] = {}
    for r in starts.collect():
        offsets.setdefault(r["topic"], {})[str(r["partition"])] = int(r["start_offset"])
    return json.dumps(offsets)


_LAND_CTE = r"""
m AS (SELECT topic, "partition", "offset", any_value("timestamp") AS "timestamp", any_value(value) AS value
      FROM topic_messages GROUP BY ALL),
d AS (SELECT *, """ + utf8_text_sql("value") + r""" AS s FROM m WHERE value IS NOT NULL),
o AS (SELECT *, coalesce(json_valid(s) AND json_type(CASE WHEN json_valid(s) THEN s END) = 'OBJECT', false) AS ok FROM d),
f AS (
  SELECT *, list_transform(['Account Type','Account Number','Transaction Date','Cheque Number',
                    'Description 1','Description 2','CAD$','USD$'],
      lambda k: CASE WHEN NOT ok THEN NULL ELSE CASE json_type(json_extract(CASE WHEN ok THEN s ELSE '{}' END, '$."' || k || '"'))
             WHEN 'VARCHAR' THEN json_extract_string(CASE WHEN ok THEN s ELSE '{}' END, '$."' || k || '"')
             WHEN 'NULL' THEN NULL
             ELSE CAST(CAST(json_extract(CASE WHEN ok THEN s ELSE '{}' END, '$."' || k || '"') AS DOUBLE) AS VARCHAR) END END) AS fl
  FROM o
), landed AS (
  SELECT topic, "partition", "offset", "timestamp", fl[1] AS account_type, fl[2] AS account_number,
         fl[3] AS transaction_date, fl[4] AS cheque_number, fl[5] AS description_1, fl[6] AS description_2,
         fl[7] AS cad_text, fl[8] AS usd_text, CASE WHEN NOT ok THEN s END AS corrupt_record
  FROM f
)"""

LAND_TOPIC_SQL = "WITH " + _LAND_CTE + "\nSELECT * FROM landed"

RESUME_LANDING_SQL = "WITH " + _LAND_CTE + """
, c AS (SELECT topic, "partition", arg_max(next_offset, (committed_at, next_offset)) AS committed
        FROM committed_offsets WHERE consumer_group = 'lake-sink' GROUP BY ALL),
lo AS (SELECT topic, "partition", MIN("offset") AS low FROM topic_messages GROUP BY ALL),
st AS (SELECT lo.topic, lo."partition", coalesce(c.committed, lo.low) AS start_offset
       FROM lo LEFT JOIN c USING (topic, "partition"))
SELECT landed.* FROM landed JOIN st USING (topic, "partition") WHERE landed."offset" >= st.start_offset
"""
