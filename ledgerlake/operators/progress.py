"""Order-dependent reports per topic partition: timestamps running backwards, send sessions.

Both need each message's predecessor in an order (offset, or time) within a
topic partition, and a topic partition can be very large.  Instead of one
window over a whole partition, rows are cut into fixed buckets of the
order key; a window finds predecessors inside a bucket, and the first row
of a bucket takes the last row of the nearest earlier non-empty bucket from
a small per-bucket summary.  The result is exact and no task ever holds
more than one bucket of one partition.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OFFSET_BUCKET = 1 << 16
TIME_BUCKET_SECONDS = 6 * 3600


def _previous_in_order(df: DataFrame, group: list[str], order: str, carry: str, bucket_size: int) -> DataFrame:
    """Add `_prev`: the `carry` value of the previous row in `order` within `group`.

    Rows with equal `order` values are ordered arbitrarily among
    themselves; callers use it only where ties do not matter.
    """
    b = F.floor(F.col(order) / bucket_size)
    rows = df.withColumn("_b", b)
    in_bucket = Window.partitionBy(*group, "_b").orderBy(order)
    rows = rows.withColumn("_prev_in", F.lag(carry).over(in_bucket)).withColumn(
        "_first", F.row_number().over(in_bucket) == 1
    )
    lasts = rows.groupBy(*group, "_b").agg(F.max_by(carry, F.col(order)).alias("_last"))
    across = Window.partitionBy(*group).orderBy("_b")
    lasts = lasts.select(*group, "_b", F.lag("_last").over(across).alias("_prev_bucket"))
    joined = rows.join(lasts, [*group, "_b"])
    return joined.withColumn("_prev", F.when(F.col("_first"), F.col("_prev_bucket")).otherwise(F.col("_prev_in"))).drop(
        "_prev_in", "_first", "_prev_bucket"
    )


def backwards_counts(msgs: DataFrame) -> DataFrame:
    """Per topic partition: messages whose timestamp is earlier than the previous offset's."""
    ts = msgs.select("topic", "partition", "offset", F.unix_micros("timestamp").alias("_ts"))
    prev = _previous_in_order(ts, ["topic", "partition"], "offset", "_ts", OFFSET_BUCKET)
    return prev.groupBy("topic", "partition").agg(F.count(F.when(F.col("_ts") < F.col("_prev"), 1)).alias("backwards"))


def partition_progress(msgs: DataFrame, counters: DataFrame | None = None) -> DataFrame:
    """Per topic partition: messages, offset range, offset gaps, latest time, backwards steps.

    `msgs` holds each message once.  `counters` may carry the streaming
    counts already; otherwise they are computed here.
    """
    if counters is None:
        counters = msgs.groupBy("topic", "partition").agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.max("timestamp").alias("max_ts"),
        )
    out = counters.join(backwards_counts(msgs), ["topic", "partition"])
    return out.select(
        "topic",
        "partition",
        "messages",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "max_ts",
        "backwards",
    )


PARTITION_PROGRESS_SQL = """
WITH m AS (SELECT topic, "partition", "offset", any_value("timestamp") AS ts FROM topic_messages GROUP BY ALL),
p AS (SELECT *, lag(ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS prev FROM m)
SELECT topic, "partition", COUNT(*) AS messages, MIN("offset") AS min_offset, MAX("offset") AS max_offset,
       MAX("offset") - MIN("offset") + 1 - COUNT(*) AS missing_offsets, MAX(ts) AS max_ts,
       COUNT(*) FILTER (WHERE ts < prev) AS backwards
FROM p GROUP BY ALL
"""


def send_sessions(msgs: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Split each topic partition's messages into sessions separated by more than `gap_seconds`.

    A new session starts at a message whose time is more than the gap
    after the previous message's time.  Each message then belongs to the
    latest session start at or before it: found inside its time bucket, or
    carried over from the nearest earlier bucket that has a start.
    """
    group = ["topic", "partition"]
    ts = msgs.select(*group, F.unix_micros("timestamp").alias("_t"))
    prev = _previous_in_order(ts, group, "_t", "_t", TIME_BUCKET_SECONDS * 1_000_000)
    starts = prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col("_t") - F.col("_prev") > gap_seconds * 1_000_000), F.col("_t"))
    )
    in_bucket = Window.partitionBy(*group, "_b").orderBy("_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = starts.withColumn("_start_in", F.max("_start").over(in_bucket))
    bucket_starts = starts.groupBy(*group, "_b").agg(F.max("_start").alias("_bs"))
    across = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bucket_starts = bucket_starts.select(*group, "_b", F.max("_bs").over(across).alias("_carry"))
    owned = starts.join(bucket_starts, [*group, "_b"]).withColumn("_session", F.coalesce("_start_in", "_carry"))
    sessions = owned.groupBy(*group, "_session").agg(F.max("_t").alias("_end"), F.count(F.lit(1)).alias("messages"))
    return sessions.select(
        *group,
        F.timestamp_micros("_session").alias("session_start"),
        F.timestamp_micros("_end").alias("session_end"),
        "messages",
    )


SEND_SESSIONS_SQL = """
WITH m AS (SELECT topic, "partition", "offset", any_value("timestamp") AS ts FROM topic_messages GROUP BY ALL),
p AS (SELECT *, lag(ts) OVER (PARTITION BY topic, "partition" ORDER BY ts) AS prev FROM m),
s AS (SELECT *, SUM(CASE WHEN prev IS NULL OR ts - prev > INTERVAL 10 MINUTE THEN 1 ELSE 0 END)
        OVER (PARTITION BY topic, "partition" ORDER BY ts ROWS UNBOUNDED PRECEDING) AS sid FROM p)
SELECT topic, "partition", MIN(ts) AS session_start, MAX(ts) AS session_end, COUNT(*) AS messages
FROM s GROUP BY topic, "partition", sid
"""
