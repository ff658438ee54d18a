"""Continuously maintained results over the topic stream.

Every job de-duplicates re-read records by (topic, partition, offset) with
streaming state (seen offset ranges per topic partition), then aggregates.  Results that are keyed summaries run in
complete mode and each micro-batch rewrites the (small, key-bounded)
summary; row-level outputs (alerts, de-duplicated messages) are appended
through an exactly-once file sink.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.fields import utc_date, utc_hour_start
from ledgerlake.functions.json_text import is_utf8, utf8_text, with_object
from ledgerlake.operators import spending
from ledgerlake.operators.messages import typed_transactions, usable_transactions
from ledgerlake.operators.messages_sql import with_typed
from ledgerlake.schema import MESSAGE_KEY, TYPED_COLUMNS
from ledgerlake.streaming.dedupe import drop_reread_copies


def dedupe_messages(envelope: DataFrame) -> DataFrame:
    """Re-read copies dropped; equal values at different offsets kept.

    A stream keeps the seen offsets of each topic partition as ranges
    (`dedupe.drop_reread_copies`); a batch uses a hash aggregate on the key.
    """
    if envelope.isStreaming:
        return drop_reread_copies(envelope)
    return envelope.dropDuplicates(list(MESSAGE_KEY))


def _stream_typed(envelope: DataFrame, columns: Iterable[str] = TYPED_COLUMNS) -> DataFrame:
    """Typed transactions of a stream; only what they are read from goes through the de-duplication."""
    needed = envelope.select(*MESSAGE_KEY, "timestamp", "value")
    return typed_transactions(dedupe_messages(needed), dedupe=False, columns=columns)


def daily_spend(envelope: DataFrame) -> DataFrame:
    """Spend, credits and count per account and transaction day."""
    txns = usable_transactions(_stream_typed(envelope, columns=("account_number", "txn_date", "amount_cad")))
    a = F.col("amount_cad")
    return txns.groupBy("account_number", "txn_date").agg(
        F.sum(F.when(a < 0, -a).otherwise(F.lit(0))).cast(spending.MONEY).alias("spend"),
        F.sum(F.when(a > 0, a).otherwise(F.lit(0))).cast(spending.MONEY).alias("credits"),
        F.count(F.lit(1)).alias("txns"),
    )


def late_arrivals(envelope: DataFrame, days: int = 45) -> DataFrame:
    """Per topic and UTC arrival month: messages, and those arriving over `days` days late."""
    txns = _stream_typed(envelope).where(F.col("txn_date").isNotNull())
    day = 86_400_000_000  # in microseconds, so that a moment over the limit counts
    late = (F.unix_micros("msg_ts") - F.unix_date("txn_date").cast("bigint") * day) > days * day
    month = F.trunc(utc_date(F.col("msg_ts")), "month")
    return txns.groupBy("topic", month.alias("arrival_month")).agg(
        F.count(F.lit(1)).alias("messages"), F.count(F.when(late, 1)).alias("late")
    )


def hourly_message_rates(envelope: DataFrame) -> DataFrame:
    """Per topic and UTC hour of message time: messages, tombstones, undecodable values."""
    v = F.col("value")
    msgs = with_object(dedupe_messages(envelope), utf8_text(v))
    undecodable = v.isNotNull() & (~is_utf8(v) | F.col("_obj").isNull())
    return msgs.groupBy("topic", utc_hour_start(F.col("timestamp")).alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(v.isNull(), 1)).alias("tombstones"),
        F.count(F.when(undecodable, 1)).alias("undecodable"),
    )


def credit_alerts(envelope: DataFrame, minimum: int = 1000) -> DataFrame:
    """One alert per incoming credit of at least `minimum` dollars."""
    txns = _stream_typed(envelope)
    return txns.where(F.col("amount_cad") >= minimum).select(
        "topic", "partition", "offset", "msg_ts", "account_number", "merchant", "amount_cad"
    )


def partition_counters(envelope: DataFrame) -> DataFrame:
    """Per topic partition: distinct messages, offset range and latest timestamp."""
    msgs = dedupe_messages(envelope)
    return msgs.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.max("timestamp").alias("max_ts"),
    )


_USABLE = "account_number IS NOT NULL AND txn_date IS NOT NULL AND amount_cad IS NOT NULL"

DEDUPE_MESSAGES_SQL = """
SELECT any_value(key) AS key, any_value(value) AS value, topic, "partition", "offset",
       any_value("timestamp") AS "timestamp", any_value("timestampType") AS "timestampType"
FROM topic_messages GROUP BY topic, "partition", "offset"
"""

DAILY_SPEND_SQL = with_typed("""
SELECT account_number, txn_date,
       CAST(COALESCE(SUM(CASE WHEN amount_cad < 0 THEN -amount_cad END), 0) AS DECIMAL(38,2)) AS spend,
       CAST(COALESCE(SUM(CASE WHEN amount_cad > 0 THEN amount_cad END), 0) AS DECIMAL(38,2)) AS credits,
       COUNT(*) AS txns
FROM usable GROUP BY ALL
""")

LATE_ARRIVALS_SQL = with_typed("""
SELECT topic, CAST(date_trunc('month', msg_ts) AS DATE) AS arrival_month, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE epoch(msg_ts) - epoch(CAST(txn_date AS TIMESTAMP)) > 45 * 86400) AS late
FROM typed WHERE txn_date IS NOT NULL GROUP BY ALL
""")

HOURLY_MESSAGE_RATES_SQL = """
WITH m AS (SELECT topic, "partition", "offset", any_value(value) AS value, any_value("timestamp") AS ts
           FROM topic_messages GROUP BY ALL),
d AS (SELECT *, TRY(decode(value)) AS s FROM m)
SELECT topic, date_trunc('hour', ts) AS window_start, COUNT(*) AS messages,
       COUNT(*) FILTER (WHERE value IS NULL) AS tombstones,
       COUNT(*) FILTER (WHERE value IS NOT NULL AND NOT coalesce(s IS NOT NULL AND json_valid(s)
            AND json_type(CASE WHEN json_valid(s) THEN s END) = 'OBJECT', false)) AS undecodable
FROM d GROUP BY ALL
"""

CREDIT_ALERTS_SQL = with_typed("""
SELECT topic, "partition", "offset", msg_ts, account_number, merchant, amount_cad FROM typed WHERE amount_cad >= 1000
""")
