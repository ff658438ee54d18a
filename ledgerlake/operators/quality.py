"""Message quality reports: decode status, validation counts, parse failures, re-sends."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.fields import parse_amount, parse_statement_date, strip_blanks
from ledgerlake.functions.json_text import utf8_text, value_text
from ledgerlake.operators.messages import (
    distinct_messages,
    extra_keys,
    message_status,
    missing_header,
    with_record,
)
from ledgerlake.operators.messages_sql import TYPED_TRANSACTIONS_CTE, with_typed

_CHECKED_FIELDS = ("CAD$", "USD$", "Transaction Date")


def _non_blank(c):
    return c.isNotNull() & (strip_blanks(c) != "")


def message_validation_report(envelope: DataFrame) -> DataFrame:
    """Per topic partition: message counts by quality problem.

    `redelivered` counts re-read copies (rows minus distinct messages); the
    other counts are over distinct messages.  All counters are computed in
    one aggregation after a per-key pre-aggregation of the copies.
    """
    per_key = envelope.groupBy("topic", "partition", "offset").agg(
        F.first("value").alias("value"), F.count(F.lit(1)).alias("_rows")
    )
    msgs = with_record(per_key)
    obj = F.col("_obj")
    status = message_status(F.col("value"))
    ok = status == "ok"
    cad, date = value_text(obj["CAD$"]), value_text(obj["Transaction Date"])
    flags = msgs.select(
        "topic",
        "partition",
        "_rows",
        (status == "tombstone").alias("tomb"),
        (F.col("value").isNotNull() & ~ok).alias("undecodable"),
        ok.alias("ok"),
        (ok & missing_header(obj)).alias("missing"),
        (ok & (F.size(extra_keys(obj)) > 0)).alias("extra"),
        (ok & _non_blank(cad) & parse_amount(cad).isNull()).alias("bad_amount"),
        (ok & _non_blank(date) & parse_statement_date(date).isNull()).alias("bad_date"),
    )

    def n(c):
        return F.count(F.when(F.col(c), 1))

    return flags.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        n("tomb").alias("tombstones"),
        n("undecodable").alias("undecodable"),
        n("ok").alias("decoded"),
        n("missing").alias("missing_fields"),
        n("extra").alias("extra_fields"),
        n("bad_amount").alias("bad_amount"),
        n("bad_date").alias("bad_date"),
        (F.sum("_rows") - F.count(F.lit(1))).alias("redelivered"),
    )


_DECODE_CTE = r"""
m AS (
  SELECT topic, "partition", "offset", any_value(value) AS value, COUNT(*) AS nrows
  FROM topic_messages GROUP BY ALL
), d AS (
  SELECT *, TRY(decode(value)) AS s FROM m
), st AS (
  SELECT *, CASE WHEN value IS NULL THEN 'tombstone'
                 WHEN s IS NULL THEN 'not_utf8'
                 WHEN NOT json_valid(s) OR trim(s) = '' THEN 'not_json'
                 WHEN json_type(s) <> 'OBJECT' THEN 'not_object'
                 ELSE 'ok' END AS status
  FROM d
), f AS (
  SELECT *,
    list_transform(['Account Type','Account Number','Transaction Date','Cheque Number',
                    'Description 1','Description 2','CAD$','USD$'],
      lambda k: CASE WHEN status <> 'ok' THEN NULL ELSE CASE json_type(json_extract(s, '$."' || k || '"'))
             WHEN 'VARCHAR' THEN json_extract_string(s, '$."' || k || '"')
             WHEN 'NULL' THEN NULL
             WHEN 'BIGINT' THEN CAST(CAST(json_extract(s, '$."' || k || '"') AS DOUBLE) AS VARCHAR)
             WHEN 'UBIGINT' THEN CAST(CAST(json_extract(s, '$."' || k || '"') AS DOUBLE) AS VARCHAR)
             WHEN 'DOUBLE' THEN CAST(CAST(json_extract(s, '$."' || k || '"') AS DOUBLE) AS VARCHAR)
             ELSE CAST(json_extract(s, '$."' || k || '"') AS VARCHAR) END END) AS fl,
    CASE WHEN status = 'ok' THEN json_keys(s) END AS keys
  FROM st
)"""

MESSAGE_VALIDATION_REPORT_SQL = "WITH " + _DECODE_CTE + r"""
SELECT topic, "partition", COUNT(*) AS messages,
  COUNT(*) FILTER (WHERE status = 'tombstone') AS tombstones,
  COUNT(*) FILTER (WHERE status NOT IN ('tombstone', 'ok')) AS undecodable,
  COUNT(*) FILTER (WHERE status = 'ok') AS decoded,
  COUNT(*) FILTER (WHERE status = 'ok' AND len(list_intersect(keys, ['Account Type','Account Number','Transaction Date',
      'Cheque Number','Description 1','Description 2','CAD$','USD$'])) < 8) AS missing_fields,
  COUNT(*) FILTER (WHERE status = 'ok' AND len(list_filter(keys, lambda k: k NOT IN ('Account Type','Account Number',
      'Transaction Date','Cheque Number','Description 1','Description 2','CAD$','USD$'))) > 0) AS extra_fields,
  COUNT(*) FILTER (WHERE status = 'ok' AND regexp_replace(coalesce(fl[7], ''), '^\s+|\s+$', '', 'g') <> ''
      AND NOT coalesce(regexp_full_match(regexp_replace(fl[7], '^\s+|\s+$', '', 'g'),
          '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
          AND TRY_CAST(regexp_replace(fl[7], '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) IS NOT NULL, false)) AS bad_amount,
  COUNT(*) FILTER (WHERE status = 'ok' AND regexp_replace(coalesce(fl[3], ''), '^\s+|\s+$', '', 'g') <> ''
      AND NOT coalesce(regexp_full_match(fl[3], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
          AND TRY_STRPTIME(fl[3], '%m/%d/%Y') IS NOT NULL, false)) AS bad_date,
  CAST(SUM(nrows) - COUNT(*) AS BIGINT) AS redelivered
FROM f GROUP BY ALL
"""


DECODE_MESSAGES_SQL = "WITH " + _DECODE_CTE + """
SELECT topic, "partition", "offset", status,
  fl[1] AS account_type, fl[2] AS account_number, fl[3] AS transaction_date, fl[4] AS cheque_number,
  fl[5] AS description_1, fl[6] AS description_2, fl[7] AS cad_text, fl[8] AS usd_text,
  CASE WHEN status = 'ok' THEN list_sort(list_filter(keys, lambda k: k NOT IN ('Account Type','Account Number',
      'Transaction Date','Cheque Number','Description 1','Description 2','CAD$','USD$'))) END AS extra_keys
FROM f
"""


def field_parse_failures(envelope: DataFrame) -> DataFrame:
    """Distinct raw amount and date texts that fail to parse, with their message counts.

    A failure is a CAD$, USD$ or Transaction Date text that is not blank
    yet gives NULL when typed.  Counting is per distinct message.
    """
    msgs = with_record(distinct_messages(envelope).select("topic", "partition", "offset", "value"))
    msgs = msgs.where(F.col("_obj").isNotNull())
    pairs = F.array(
        *[F.struct(F.lit(h).alias("field"), value_text(F.col("_obj")[h]).alias("raw_text")) for h in _CHECKED_FIELDS]
    )
    fields = msgs.select(F.inline(pairs))
    raw = F.col("raw_text")
    failed = F.when(F.col("field") == "Transaction Date", parse_statement_date(raw).isNull()).otherwise(
        parse_amount(raw).isNull()
    )
    return (
        fields.where(_non_blank(raw) & failed)
        .groupBy("field", "raw_text")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


FIELD_PARSE_FAILURES_SQL = "WITH " + TYPED_TRANSACTIONS_CTE + r"""
, pairs AS (
  SELECT 'CAD$' AS field, f[7] AS raw_text, amount_ok FROM (
    SELECT f, regexp_full_match(regexp_replace(f[7], '^\s+|\s+$', '', 'g'),
             '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND TRY_CAST(regexp_replace(f[7], '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) IS NOT NULL AS amount_ok FROM fld)
  UNION ALL
  SELECT 'USD$', f[8], regexp_full_match(regexp_replace(f[8], '^\s+|\s+$', '', 'g'),
             '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           AND TRY_CAST(regexp_replace(f[8], '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) IS NOT NULL FROM fld
  UNION ALL
  SELECT 'Transaction Date', f[3], regexp_full_match(f[3], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           AND TRY_STRPTIME(f[3], '%m/%d/%Y') IS NOT NULL FROM fld
)
SELECT field, raw_text, COUNT(*) AS occurrences FROM pairs
WHERE raw_text IS NOT NULL AND regexp_replace(raw_text, '^\s+|\s+$', '', 'g') <> '' AND NOT coalesce(amount_ok, false)
GROUP BY ALL
"""


MANGLED_NUMBER_PATTERN = r"(?i)^[0-9]+\.[0-9]+E[+-]?[0-9]+$"


def mangled_account_numbers(typed: DataFrame) -> DataFrame:
    """Account numbers that arrived in scientific notation (digits lost, accounts merged)."""
    acct = F.col("account_number")
    return (
        typed.where(strip_blanks(acct).rlike(MANGLED_NUMBER_PATTERN))
        .groupBy("account_number")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.min("txn_date").alias("first_date"),
            F.max("txn_date").alias("last_date"),
        )
    )


MANGLED_ACCOUNT_NUMBERS_SQL = with_typed(r"""
SELECT account_number, COUNT(*) AS messages, MIN(txn_date) AS first_date, MAX(txn_date) AS last_date
FROM typed WHERE regexp_full_match(regexp_replace(account_number, '^\s+|\s+$', '', 'g'), '[0-9]+\.[0-9]+[eE][+-]?[0-9]+')
GROUP BY account_number
""")


def resent_statements(envelope: DataFrame) -> DataFrame:
    """Message values sent more than once to one topic (at different offsets).

    Groups by the exact value bytes; genuine equal charges group here too,
    since the report only reports.
    """
    msgs = distinct_messages(envelope.select("topic", "partition", "offset", "value", "timestamp"))
    return (
        msgs.where(F.col("value").isNotNull())
        .groupBy("topic", "value")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.min("timestamp").alias("first_ts"),
            F.max("timestamp").alias("last_ts"),
        )
        .where(F.col("copies") >= 2)
        .select("topic", utf8_text(F.col("value")).alias("value"), "copies", "first_ts", "last_ts")
    )


RESENT_STATEMENTS_SQL = """
WITH m AS (
  SELECT topic, "partition", "offset", any_value(value) AS value, any_value("timestamp") AS ts
  FROM topic_messages GROUP BY ALL
)
SELECT topic,
  coalesce(TRY(decode(value)), array_to_string(list_transform(range(1, octet_length(value) + 1),
    lambda i: CASE WHEN CAST('0x' || substr(hex(value), 2 * i - 1, 2) AS INTEGER) < 128
                   THEN chr(CAST('0x' || substr(hex(value), 2 * i - 1, 2) AS INTEGER)) ELSE chr(65533) END), '')) AS value,
  COUNT(*) AS copies, MIN(ts) AS first_ts, MAX(ts) AS last_ts
FROM m WHERE value IS NOT NULL GROUP BY topic, value HAVING COUNT(*) >= 2
"""
