"""Reports over the landed JSON lake: records, credits, inventory, typing, reconciliation."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.fields import parse_amount, parse_legacy_amount
from ledgerlake.functions.json_text import computed_once, utf8_text, with_object, with_texts
from ledgerlake.operators.messages import distinct_messages, typed_records
from ledgerlake.schema import FIELD_COLUMNS, HEADER
from ledgerlake.sources.lake import object_lines, path_partition, path_start_offset, path_topic

# Keys landed besides the eight header names ("Balance" from some exports).
EXTRA_LAKE_KEYS = {"Balance": "balance"}


def lake_records(lines: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Parse (path, line_no, line) rows into lake records, with their `keep` columns.

    A line that is a JSON object gives field text for the eight header keys
    and `balance`; any other line is corrupt and kept whole in
    `corrupt_record`, as is the text of a message that was landed as such.
    """
    parsed = with_object(lines, F.col("line"))
    obj = F.col("_obj")
    keys = {**dict(zip(HEADER, FIELD_COLUMNS)), **EXTRA_LAKE_KEYS}
    parsed = with_texts(parsed, {c: obj[k] for k, c in keys.items()} | {"corrupt_record": obj["corrupt_record"]})
    parsed = parsed.withColumn("corrupt_record", F.when(obj.isNull(), F.col("line")).otherwise(F.col("corrupt_record")))
    return parsed.select(
        "path",
        "line_no",
        path_topic(F.col("path")).alias("topic"),
        path_partition(F.col("path")).alias("partition"),
        path_start_offset(F.col("path")).alias("start_offset"),
        *keys.values(),
        "corrupt_record",
        *keep,
    )


def read_lake_records(objects: DataFrame) -> DataFrame:
    """Every line of every lake object as a record, corrupt ones included."""
    return lake_records(object_lines(objects))


READ_LAKE_RECORDS_SQL = r"""
WITH l AS (
  SELECT path, CAST(i AS INTEGER) AS line_no, string_split(content, chr(10))[i] AS line
  FROM lake_objects, range(1, len(string_split(content, chr(10))) + 1) t(i)
), p AS (
  SELECT *, coalesce(json_valid(line) AND json_type(CASE WHEN json_valid(line) THEN line END) = 'OBJECT', false) AS ok
  FROM l WHERE line <> ''
), q AS (
  SELECT *, CASE WHEN ok THEN line ELSE '{}' END AS j FROM p
)
SELECT path, line_no,
  regexp_extract(path, '([^/]+)/partition=([0-9]+)/[^/]*\+([0-9]+)\.json$', 1) AS topic,
  CAST(regexp_extract(path, '([^/]+)/partition=([0-9]+)/[^/]*\+([0-9]+)\.json$', 2) AS INTEGER) AS "partition",
  CAST(regexp_extract(path, '([^/]+)/partition=([0-9]+)/[^/]*\+([0-9]+)\.json$', 3) AS BIGINT) AS start_offset,
  CASE WHEN ok THEN json_extract_string(j, '$."Account Type"') END AS account_type,
  CASE WHEN ok THEN json_extract_string(j, '$."Account Number"') END AS account_number,
  CASE WHEN ok THEN json_extract_string(j, '$."Transaction Date"') END AS transaction_date,
  CASE WHEN ok THEN json_extract_string(j, '$."Cheque Number"') END AS cheque_number,
  CASE WHEN ok THEN json_extract_string(j, '$."Description 1"') END AS description_1,
  CASE WHEN ok THEN json_extract_string(j, '$."Description 2"') END AS description_2,
  CASE WHEN ok THEN json_extract_string(j, '$."CAD$"') END AS cad_text,
  CASE WHEN ok THEN json_extract_string(j, '$."USD$"') END AS usd_text,
  CASE WHEN ok THEN json_extract_string(j, '$."Balance"') END AS balance,
  CASE WHEN NOT ok THEN line END AS corrupt_record
FROM q
"""

_REPORT_FIELDS = ("path", "line_no", *FIELD_COLUMNS)


def lake_credit_report(records: DataFrame) -> DataFrame:
    """The fixed analysis: every well-formed lake record with a positive CAD$ amount."""
    good = records.where(F.col("corrupt_record").isNull())
    amount = parse_amount(F.col("cad_text"))
    return good.select(*_REPORT_FIELDS, amount.alias("amount_cad")).where(F.col("amount_cad") > 0)


_AMOUNT_RE = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

LAKE_CREDIT_REPORT_SQL = (
    "WITH r AS (" + READ_LAKE_RECORDS_SQL + r"""), a AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(cad_text, '^\s+|\s+$', '', 'g'), """ + _AMOUNT_RE + r""")
    THEN TRY_CAST(regexp_replace(cad_text, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS amount_cad
  FROM r WHERE corrupt_record IS NULL)
SELECT path, line_no, account_type, account_number, transaction_date, cheque_number, description_1,
       description_2, cad_text, usd_text, amount_cad FROM a WHERE amount_cad > 0
"""
)


def lake_credit_report_legacy(records: DataFrame) -> DataFrame:
    """The credit report with integer truncation, as the old job compared text with 0.

    Credits below one dollar disappear and 111.87 is reported as 111.
    """
    good = records.where(F.col("corrupt_record").isNull())
    legacy = parse_legacy_amount(F.col("cad_text"))
    return good.select(*_REPORT_FIELDS, legacy.alias("legacy_amount")).where(F.col("legacy_amount") > 0)


LAKE_CREDIT_REPORT_LEGACY_SQL = (
    "WITH r AS (" + READ_LAKE_RECORDS_SQL + r"""), a AS (
  SELECT *, CASE WHEN regexp_full_match(regexp_replace(cad_text, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)')
    THEN TRY_CAST(trunc(TRY_CAST(regexp_replace(cad_text, '^\s+|\s+$', '', 'g') AS DECIMAL(38,18))) AS INTEGER) END AS legacy_amount
  FROM r WHERE corrupt_record IS NULL)
SELECT path, line_no, account_type, account_number, transaction_date, cheque_number, description_1,
       description_2, cad_text, usd_text, legacy_amount FROM a WHERE legacy_amount > 0
"""
)


def list_lake_objects(objects: DataFrame) -> DataFrame:
    """Per topic partition folder: object count, bytes, start-offset range, latest upload."""
    p = F.col("path")
    return (
        objects.select(
            path_topic(p).alias("topic"),
            path_partition(p).alias("partition"),
            path_start_offset(p).alias("start"),
            "size",
            "modified",
        )
        .groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("object_count"),
            F.sum("size").alias("total_bytes"),
            F.min("start").alias("first_start"),
            F.max("start").alias("last_start"),
            F.max("modified").alias("last_modified"),
        )
    )


LIST_LAKE_OBJECTS_SQL = r"""
SELECT regexp_extract(path, '([^/]+)/partition=([0-9]+)/', 1) AS topic,
       CAST(regexp_extract(path, '([^/]+)/partition=([0-9]+)/', 2) AS INTEGER) AS "partition",
       COUNT(*) AS object_count, CAST(SUM(size) AS BIGINT) AS total_bytes,
       MIN(CAST(regexp_extract(path, '\+([0-9]+)\.json$', 1) AS BIGINT)) AS first_start,
       MAX(CAST(regexp_extract(path, '\+([0-9]+)\.json$', 1) AS BIGINT)) AS last_start,
       MAX(modified) AS last_modified
FROM lake_objects GROUP BY ALL
"""

TYPED_LAKE_COLUMNS = (
    "path",
    "line_no",
    "topic",
    "partition",
    "start_offset",
    "account_type",
    "account_number",
    "txn_date",
    "cheque_number",
    "merchant",
    "memo",
    "amount_cad",
    "amount_usd",
)


def typed_lake_records(records: DataFrame) -> DataFrame:
    """Well-formed lake records typed like the transaction table."""
    good = records.where(F.col("corrupt_record").isNull())
    return good.select("path", "line_no", "topic", "partition", "start_offset", *typed_records())


TYPED_LAKE_TABLE_SQL = (
    "WITH r AS (" + READ_LAKE_RECORDS_SQL + r""")
SELECT path, line_no, topic, "partition", start_offset,
  nullif(account_type, '') AS account_type, nullif(account_number, '') AS account_number,
  CASE WHEN regexp_full_match(transaction_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
       THEN CAST(TRY_STRPTIME(transaction_date, '%m/%d/%Y') AS DATE) END AS txn_date,
  nullif(cheque_number, '') AS cheque_number, nullif(description_1, '') AS merchant,
  nullif(description_2, '') AS memo,
  CASE WHEN regexp_full_match(regexp_replace(cad_text, '^\s+|\s+$', '', 'g'), """ + _AMOUNT_RE + r""")
    THEN TRY_CAST(regexp_replace(cad_text, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS amount_cad,
  CASE WHEN regexp_full_match(regexp_replace(usd_text, '^\s+|\s+$', '', 'g'), """ + _AMOUNT_RE + r""")
    THEN TRY_CAST(regexp_replace(usd_text, '^\s+|\s+$', '', 'g') AS DECIMAL(18,2)) END AS amount_usd
FROM r WHERE corrupt_record IS NULL
"""
)


def _canonical_json(obj: Column) -> Column:
    """A JSON object as text with keys sorted and numbers normalised, for equality tests."""

    def canon(v: Column) -> Column:
        kind = F.schema_of_variant(v)
        numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
        return F.when(numeric, F.try_variant_get(v, "$", "double").cast("string")).otherwise(F.to_json(v))

    keys = F.array_sort(F.map_keys(obj))
    return F.to_json(F.transform(keys, lambda k: F.struct(k.alias("k"), canon(obj[k]).alias("v"))))


def lake_topic_reconciliation(objects: DataFrame, envelope: DataFrame) -> DataFrame:
    """Compare single-record lake objects with the topic message at the same offset.

    Only objects at or after the topic's oldest retained offset of their
    partition are checked.  Status is 'match' (equal JSON, key order
    ignored), 'differs' (unequal, tombstone or unparseable) or 'missing'.
    """
    lines = object_lines(objects)
    single = lines.groupBy("path").agg(F.count(F.lit(1)).alias("_n"), F.first("line").alias("line")).where("_n = 1")
    p = F.col("path")
    single = single.select(
        "path",
        path_topic(p).alias("topic"),
        path_partition(p).alias("partition"),
        path_start_offset(p).alias("offset"),
        "line",
    )
    msgs = distinct_messages(envelope.select("topic", "partition", "offset", "value"))
    retained = msgs.groupBy("topic", "partition").agg(F.min("offset").alias("_low"))
    checked = single.join(retained, ["topic", "partition"]).where(F.col("offset") >= F.col("_low"))
    joined = checked.join(msgs.withColumn("_found", F.lit(True)), ["topic", "partition", "offset"], "left")
    joined = with_object(joined, F.col("line")).withColumnsRenamed({"_obj": "_lake_obj", "_is_json": "_lake_json"})
    joined = with_object(joined, utf8_text(F.col("value")))
    lake_obj, msg_obj = F.col("_lake_obj"), F.col("_obj")
    same = lake_obj.isNotNull() & msg_obj.isNotNull() & (_canonical_json(lake_obj) == _canonical_json(msg_obj))
    status = F.when(F.col("_found").isNull(), "missing").when(same, "match").otherwise("differs")
    return joined.select("path", "topic", "partition", "offset", status.alias("status"))


def consumer_lag(commits: DataFrame, envelope: DataFrame) -> DataFrame:
    """Each consumer group's committed position and lag per topic partition.

    The latest commit wins (ties: the larger offset), even when it is lower
    than an earlier one.  The log end is the largest offset seen plus one.
    """
    latest = commits.groupBy("consumer_group", "topic", "partition").agg(
        F.max_by(F.struct("next_offset", "committed_at"), F.struct("committed_at", "next_offset")).alias("c")
    )
    ends = envelope.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("log_end"))
    return latest.join(ends, ["topic", "partition"], "left").select(
        "consumer_group",
        "topic",
        "partition",
        F.col("c.next_offset").alias("committed"),
        F.col("c.committed_at").alias("committed_at"),
        "log_end",
        (F.col("log_end") - F.col("c.next_offset")).alias("lag"),
    )


CONSUMER_LAG_SQL = """
WITH c AS (
  SELECT consumer_group, topic, "partition", arg_max(next_offset, (committed_at, next_offset)) AS committed,
         MAX(committed_at) AS committed_at
  FROM committed_offsets GROUP BY ALL
), e AS (SELECT topic, "partition", MAX("offset") + 1 AS log_end FROM topic_messages GROUP BY ALL)
SELECT c.consumer_group, c.topic, c."partition", c.committed, c.committed_at, e.log_end, e.log_end - c.committed AS lag
FROM c LEFT JOIN e USING (topic, "partition")
"""


def resume_start_offsets(commits: DataFrame, envelope: DataFrame, group: str = "lake-sink") -> DataFrame:
    """Where a restarted sink begins in each topic partition.

    The group's latest commit (by time, ties: larger offset) gives the
    start, even when lower than an earlier commit; partitions without a
    commit start at their oldest retained offset.  One row per partition.
    """
    latest = (
        commits.where(F.col("consumer_group") == group)
        .groupBy("topic", "partition")
        .agg(F.max_by("next_offset", F.struct("committed_at", "next_offset")).alias("committed"))
    )
    lows = envelope.groupBy("topic", "partition").agg(F.min("offset").alias("low"))
    return lows.join(latest, ["topic", "partition"], "full").select(
        "topic", "partition", F.coalesce("committed", "low").alias("start_offset")
    )


COMPACTED_COLUMNS = ("topic", "partition", *FIELD_COLUMNS, "balance", "corrupt_record")


def compact_lake(records: DataFrame, target_root: str, max_records_per_file: int = 100_000) -> str:
    """Rewrite lake records into larger JSON files per topic/partition folder.

    Records are range-partitioned by (topic, partition, path, line_no), so
    a large topic partition is spread over several tasks in order, and each
    task writes files of at most `max_records_per_file` records.  The new
    layout is published as a new version (see `sources.versioned`); the old
    layout stays readable until then.  Returns the version name.
    """
    from ledgerlake.sources.versioned import write_version

    ordered = records.repartitionByRange("topic", "partition", "path", "line_no").select(*COMPACTED_COLUMNS)
    return write_version(
        ordered,
        target_root,
        partition_by=["topic", "partition"],
        fmt="json",
        options={"maxRecordsPerFile": str(max_records_per_file)},
    )


def read_compacted(spark, target_root: str) -> DataFrame:
    """The compacted lake's records (topic and partition come from the folders)."""
    from pyspark.sql import types as T

    from ledgerlake.sources.versioned import read_current

    schema = T.StructType(
        [T.StructField(c, T.StringType()) for c in (*FIELD_COLUMNS, "balance", "corrupt_record")]
        + [T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType())]
    )
    return read_current(spark, target_root, fmt="json", schema=schema).select(*COMPACTED_COLUMNS)


LAKE_COMPACTION_SQL = (
    "WITH r AS (" + READ_LAKE_RECORDS_SQL + """)
SELECT topic, "partition", account_type, account_number, transaction_date, cheque_number, description_1,
       description_2, cad_text, usd_text, balance, corrupt_record FROM r
"""
)


def _canonical_object_sql(text: str) -> str:
    """DuckDB expression: a JSON object's sorted key/value pairs, numbers compared as doubles."""
    v = f"""json_extract({text}, '$."' || k || '"')"""
    return (
        f"list_sort(list_transform(json_keys({text}), lambda k: k || chr(1) || CASE json_type({v}) "
        f"WHEN 'VARCHAR' THEN 's' || json_extract_string({text}, '$.\"' || k || '\"') "
        f"WHEN 'BIGINT' THEN 'n' || CAST(CAST({v} AS DOUBLE) AS VARCHAR) "
        f"WHEN 'UBIGINT' THEN 'n' || CAST(CAST({v} AS DOUBLE) AS VARCHAR) "
        f"WHEN 'DOUBLE' THEN 'n' || CAST(CAST({v} AS DOUBLE) AS VARCHAR) "
        f"ELSE 'o' || CAST({v} AS VARCHAR) END))"
    )


LAKE_TOPIC_RECONCILIATION_SQL = r"""
WITH l AS (
  SELECT path, list_filter(string_split(content, chr(10)), lambda x: x <> '') AS ls FROM lake_objects
), one AS (
  SELECT path, ls[1] AS line,
    regexp_extract(path, '([^/]+)/partition=([0-9]+)/[^/]*\+([0-9]+)\.json$', 1) AS topic,
    CAST(regexp_extract(path, '([^/]+)/partition=([0-9]+)/[^/]*\+([0-9]+)\.json$', 2) AS INTEGER) AS "partition",
    CAST(regexp_extract(path, '([^/]+)/partition=([0-9]+)/[^/]*\+([0-9]+)\.json$', 3) AS BIGINT) AS "offset"
  FROM l WHERE len(ls) = 1
), m AS (
  SELECT topic, "partition", "offset", any_value(value) AS value FROM topic_messages GROUP BY ALL
), low AS (SELECT topic, "partition", MIN("offset") AS low FROM m GROUP BY ALL),
chk AS (
  SELECT one.*, m.value, m."offset" IS NOT NULL AS found,
    CASE WHEN json_valid(one.line) AND json_type(CASE WHEN json_valid(one.line) THEN one.line END) = 'OBJECT'
         THEN one.line ELSE NULL END AS lj,
    CASE WHEN TRY(decode(m.value)) IS NOT NULL AND json_valid(TRY(decode(m.value)))
          AND json_type(CASE WHEN json_valid(TRY(decode(m.value))) THEN TRY(decode(m.value)) END) = 'OBJECT'
         THEN TRY(decode(m.value)) ELSE NULL END AS mj
  FROM one JOIN low USING (topic, "partition")
  LEFT JOIN m USING (topic, "partition", "offset")
  WHERE one."offset" >= low.low
)
SELECT path, topic, "partition", "offset",
  CASE WHEN NOT found THEN 'missing'
       WHEN lj IS NOT NULL AND mj IS NOT NULL AND """ + _canonical_object_sql("coalesce(lj, '{}')") + " = " + _canonical_object_sql("coalesce(mj, '{}')") + r"""
       THEN 'match' ELSE 'differs' END AS status
FROM chk
"""
