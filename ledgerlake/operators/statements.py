"""Statement CSV files held as lines: records, headers, quarantine, copies, publishing.

`statement_lines` holds each exported file as rows of (file_name, line_no,
line).  A quoted field may run over several lines, so a record is a run of
lines.  Records are rebuilt without ordering whole files in one task (see
`statement_records`).
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.fields import parse_amount
from ledgerlake.operators.messages import typed_records
from ledgerlake.schema import FIELD_COLUMNS, HEADER
from ledgerlake.session import ensure_checkpoint_dir
from ledgerlake.sources.topic import write_topic

# One CSV field after a separator: text in quotes (with "" for a quote
# inside), if any, and plain text up to the next comma.  Records are matched
# with a comma put in front, so every field, empty ones included, is one match.
# Nothing is tried twice, so a field can be of any length.
_QUOTED = r'"[^"]*+(?:""[^"]*+)*+'
CSV_FIELD_PATTERN = f',((?:{_QUOTED}"?+)?+[^,]*+)'

BOM = "﻿"

# Line numbers per bucket when finding each line's record.
LINE_BUCKET = 1 << 16


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop a final carriage return per line and a byte-order mark at the start of a file."""
    text = F.regexp_replace(F.col("line"), "\r$", "")
    text = F.when(F.col("line_no") == 1, F.regexp_replace(text, "^" + BOM, "")).otherwise(text)
    return lines.select("file_name", "line_no", text.alias("line"))


def _ends_inside(text: Column) -> Column:
    """Whether a line that starts a record ends within a quoted field.  A quote counts only where a field begins."""
    last = F.element_at(F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(CSV_FIELD_PATTERN), 1), -1)
    return last.rlike(f"^{_QUOTED}$")


def _carried(lines: DataFrame) -> DataFrame:
    """What each bucket of a file's lines starts with: whether it is inside quotes, and the line its open record began at.

    For both ways a bucket can start it is known how it ends; going through the
    buckets of a file, one small row each, tells which way it was.
    """
    bucket = lines.groupBy("file_name", "_b").agg(
        F.max_by(F.struct(F.when(F.col("_if_out"), F.col("_in")).otherwise(F.col("_out")).alias("out"), F.when(F.col("_if_in"), F.col("_in")).otherwise(F.col("_out")).alias("in")), "line_no").alias("ends"),
        F.max(F.when(~F.col("_if_out"), F.col("line_no"))).alias("start_out"),
        F.max(F.when(~F.col("_if_in"), F.col("line_no"))).alias("start_in"),
    )
    files = bucket.groupBy("file_name").agg(F.array_sort(F.collect_list(F.struct("_b", "ends", "start_out", "start_in"))).alias("buckets"))
    state = "struct<_b:bigint,inside:boolean,start:int>"

    def step(done: Column, bucket: Column) -> Column:
        before = F.element_at(done, -1)
        inside = F.when(before["inside"], bucket["ends"]["in"]).otherwise(bucket["ends"]["out"])
        start = F.coalesce(F.when(before["inside"], bucket["start_in"]).otherwise(bucket["start_out"]), before["start"])
        # The row of a bucket is made by the one before it, and named when its turn comes.
        named = F.struct(bucket["_b"], before["inside"], before["start"]).cast(state)
        return F.concat(F.slice(done, 1, F.size(done) - 1), F.array(named, F.struct(F.lit(None), inside, start).cast(state)))

    first = F.array(F.struct(F.lit(None), F.lit(False), F.lit(None)).cast(state))
    return files.select("file_name", F.inline(F.aggregate("buckets", first, step))).where("_b is not null")


def statement_records(lines: DataFrame, bucket_lines: int = LINE_BUCKET) -> DataFrame:
    """Rebuild CSV records from lines: (file_name, line_no of first line, record text).

    Lines of one record are joined with a line feed.  Empty one-line records
    are skipped.  A quote left open runs to the end of its file.

    Each line turns one state of a CSV reader (inside quotes or not) into
    another.  Most lines keep it, some set it whatever it was, some swap it: the
    state at a line follows from the last line before that set it and the number
    of swaps since.  This is worked out within buckets of `bucket_lines` line
    numbers and carried from bucket to bucket, so a very large file is never
    ordered in one task.
    """
    text = F.col("line")
    marked = clean_lines(lines).select(
        "*",
        F.expr(f"line_no div {int(bucket_lines)}").alias("_b"),
        F.when(text.contains('"'), _ends_inside(text)).otherwise(False).alias("_out"),
        F.when(text.contains('"'), _ends_inside(F.concat(F.lit('"'), text))).otherwise(True).alias("_in"),
    )
    earlier = Window.partitionBy("file_name", "_b").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    swaps = F.count(F.when(F.col("_out") & ~F.col("_in"), 1)).over(earlier)
    last_set = F.max(F.when(F.col("_out") == F.col("_in"), F.struct("line_no", "_out", "_swaps"))).over(earlier)
    rows = marked.withColumn("_swaps", swaps).withColumn("_set", last_set)
    odd = (F.col("_swaps") - F.coalesce(F.col("_set._swaps"), F.lit(0))) % 2 == 1
    rows = rows.withColumns({"_if_out": F.coalesce(F.col("_set._out"), F.lit(False)) != odd, "_if_in": F.coalesce(F.col("_set._out"), F.lit(True)) != odd})

    owned = rows.join(_carried(rows), ["file_name", "_b"]).withColumn("_begins", ~F.when(F.col("inside"), F.col("_if_in")).otherwise(F.col("_if_out")))
    latest = F.max(F.when(F.col("_begins"), F.col("line_no"))).over(earlier.rowsBetween(Window.unboundedPreceding, 0))
    records = owned.withColumn("_start", F.coalesce(latest, F.col("start"))).groupBy("file_name", F.col("_start").alias("line_no")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("_parts")
    )
    record = F.array_join(F.transform("_parts", lambda p: p["line"]), "\n")
    return records.select("file_name", "line_no", record.alias("record"), F.size("_parts").alias("_n")).where("_n > 1 or record != ''").drop("_n")


def split_fields(record):
    """CSV record text -> array of field texts (quotes around a field removed, "" inside them made ")."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(CSV_FIELD_PATTERN), 1)

    def unquote(f):
        quoted = F.regexp_extract(f, f"^{_QUOTED}", 0)
        rest = F.regexp_replace(f, f'^{_QUOTED}"?+', "")
        return F.when(f.startswith('"'), F.concat(F.replace(F.substring(quoted, 2, (1 << 31) - 1), F.lit('""'), F.lit('"')), rest)).otherwise(f)

    return F.transform(raw, unquote)


def with_headers(records: DataFrame) -> DataFrame:
    """Attach each file's header fields to its data records.

    The header is the file's first record; data records are the others.
    """
    fields = records.withColumn("fields", split_fields(F.col("record")))
    first = fields.groupBy("file_name").agg(F.min("line_no").alias("_h"))
    headers = (
        fields.join(first, "file_name")
        .where(F.col("line_no") == F.col("_h"))
        .select("file_name", "_h", F.col("fields").alias("header"))
    )
    return fields.join(headers, "file_name").where(F.col("line_no") != F.col("_h")).drop("_h")


def record_errors(records: DataFrame) -> DataFrame:
    """Records with their header -> those whose field count differs from it, with both counts (the quarantine)."""
    n, expected = F.size("fields"), F.size("header")
    return records.where(n != expected).select(
        "file_name",
        "line_no",
        n.cast("int").alias("field_count"),
        expected.cast("int").alias("expected_count"),
        F.regexp_replace("record", "\r", "").alias("record"),
    )


def statement_record_errors(lines: DataFrame) -> DataFrame:
    """Data records whose field count differs from their file's header."""
    return record_errors(with_headers(statement_records(lines)))


def record_messages(records: DataFrame) -> DataFrame:
    """Records with their header -> one JSON message value per well-formed record.

    The value maps each header name as written to its field text, in header
    order, as compact JSON that keeps non-ASCII text.  Records whose field
    count differs from the header are left to the quarantine.  Of a repeated
    header name the last field counts.
    """
    good = records.where(F.size("fields") == F.size("header"))
    header, fields = F.col("header"), F.col("fields")
    last = F.transform(F.array_distinct(header), lambda h: F.get(fields, (F.size(header) - F.array_position(F.reverse(header), h)).cast("int")))
    value = F.to_json(F.map_from_arrays(F.array_distinct(header), last))
    return good.select("file_name", "line_no", value.alias("value"))


def publish_statements(lines: DataFrame) -> DataFrame:
    """The message of every well-formed data record (see `record_messages`).

    Copies of a file or line publish again: nothing is deduplicated.
    """
    return record_messages(with_headers(statement_records(lines)))


def named_fields(records: DataFrame, names: dict[str, str]) -> DataFrame:
    """Records with their header -> (file_name, line_no, record, complete) and the fields under some header names.

    `names` gives each name's column.  Blanks around a name in the header don't
    count, and of a repeated name the last field does.  A field is NULL if the
    header lacks its name or the record isn't `complete`, that is if its field
    count differs from the header's.
    """
    backwards = F.reverse(F.transform("header", lambda h: F.trim(h)))
    rec = records.select("file_name", "line_no", "record", "fields", backwards.alias("_names"), (F.size("fields") == F.size("header")).alias("complete"))
    at = {c: F.array_position("_names", F.lit(h)).cast("int") for h, c in names.items()}
    found = [F.when(F.col("complete") & (n > 0), F.get("fields", F.size("fields") - n)).alias(c) for c, n in at.items()]
    return rec.select("file_name", "line_no", "record", "complete", *found)


def typed_statement_records(lines: DataFrame) -> DataFrame:
    """Every data record as typed columns and balance, with `complete`; all values NULL if its field count differs from the header's."""
    texts = named_fields(with_headers(statement_records(lines)), {**dict(zip(HEADER, FIELD_COLUMNS)), "Balance": "balance_text"})
    return texts.select("file_name", "line_no", "complete", *typed_records(), parse_amount(F.col("balance_text")).alias("balance"))


def statement_transactions(lines: DataFrame) -> DataFrame:
    """Statement records as typed transactions with their stated balance, whatever the header's layout.

    A field is found by its header name without surrounding blanks, so
    reordered and additional columns change nothing.  A name that the header
    lacks gives NULL; of a repeated name the last column counts.  Records
    whose field count differs from the header are left to the quarantine.
    """
    return typed_statement_records(lines).where("complete").drop("complete")


def statement_balance_check(lines: DataFrame, bucket_lines: int = LINE_BUCKET) -> DataFrame:
    """Files in which a stated balance isn't the balance before plus the record's amount.

    A record is checked if it has an amount and a balance and the record just
    before it has a balance; one with another field count than its header keeps
    its place without values.  `difference` adds up what the breaking records
    state too much.

    The record before is looked up within buckets of line numbers; the first
    one of a bucket takes the last one of the bucket before, so no file is put
    in order in one task.
    """
    rows = typed_statement_records(lines).select("file_name", "line_no", "amount_cad", "balance")
    rows = rows.withColumn("_bucket", F.expr(f"line_no div {int(bucket_lines)}"))
    within = Window.partitionBy("file_name", "_bucket").orderBy("line_no")
    rows = rows.withColumns({"_first": F.row_number().over(within) == 1, "_before": F.lag("balance").over(within)})
    lasts = rows.groupBy("file_name", "_bucket").agg(F.max_by(F.struct("balance"), "line_no").alias("_last"))
    lasts = lasts.select("file_name", "_bucket", F.lag("_last").over(Window.partitionBy("file_name").orderBy("_bucket"))["balance"].alias("_carried"))
    before = F.when(F.col("_first"), F.col("_carried")).otherwise(F.col("_before"))
    wrong = F.col("balance") - (before + F.col("amount_cad"))
    checked = rows.join(lasts, ["file_name", "_bucket"]).select("file_name", "line_no", wrong.alias("wrong")).where("wrong is not null")
    breaks = F.col("wrong") != 0
    found = checked.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("checked"), F.count_if(breaks).alias("breaks"), F.min(F.when(breaks, F.col("line_no"))).alias("first_break"),
        F.sum("wrong").cast("decimal(38,2)").alias("difference"),
    )
    return found.where("breaks > 0")


def statement_header_variants(lines: DataFrame) -> DataFrame:
    """Distinct header layouts (first line of each file) and how many files use each."""
    head = clean_lines(lines.where(F.col("line_no") == 1))
    counts = head.groupBy(F.col("line").alias("header")).agg(F.count_distinct("file_name").alias("file_count"))
    return counts.select(
        "header", F.size(F.split(F.col("header"), ",", -1)).cast("int").alias("column_count"), "file_count"
    )


def duplicate_statement_files(lines: DataFrame) -> DataFrame:
    """Files that are exact copies of another file (same lines at every line number).

    Files are first grouped by a fingerprint: the line count and three
    order-sensitive sums of 64-bit line hashes, computed by a plain
    aggregation.  Every file is then checked line by line against its
    group's first file, so a hash collision cannot report a false copy.
    """
    h1 = F.xxhash64(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    h2 = F.xxhash64(F.col("line"), F.col("line_no"), F.lit("b")).cast("decimal(38,0)")
    h3 = F.hash(F.col("line_no"), F.col("line")).cast("decimal(38,0)")
    prints = lines.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum(h1).alias("s1"), F.sum(h2).alias("s2"), F.sum(h3).alias("s3")
    )
    g = Window.partitionBy("n", "s1", "s2", "s3")
    grouped = prints.select("file_name", "n", F.min("file_name").over(g).alias("group_first"), F.count(F.lit(1)).over(g).alias("size"))
    candidates = grouped.where(F.col("size") >= 2)
    first_lines = lines.select(F.col("file_name").alias("group_first"), "line_no", F.col("line").alias("first_line"))
    mine = lines.join(candidates.select("file_name", "group_first"), "file_name")
    checked = mine.join(first_lines, ["group_first", "line_no"], "left")
    mismatched = checked.where(F.col("first_line").isNull() | (F.col("first_line") != F.col("line"))).select(
        "file_name"
    ).distinct()
    verified = candidates.join(mismatched, "file_name", "left_anti")
    w = Window.partitionBy("group_first")
    return verified.select("file_name", "group_first", F.count(F.lit(1)).over(w).alias("copies")).where(
        F.col("copies") >= 2
    )


STATEMENT_HEADER_VARIANTS_SQL = r"""
WITH h AS (
  SELECT file_name, regexp_replace(regexp_replace(line, chr(13) || '$', ''), '^' || chr(65279), '') AS header
  FROM statement_lines WHERE line_no = 1
)
SELECT header, CAST(len(string_split(header, ',')) AS INTEGER) AS column_count, COUNT(DISTINCT file_name) AS file_count
FROM h GROUP BY header
"""

DUPLICATE_STATEMENT_FILES_SQL = r"""
WITH f AS (
  SELECT file_name, string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS body,
         COUNT(*) AS n
  FROM statement_lines GROUP BY file_name
), g AS (
  SELECT file_name, MIN(file_name) OVER (PARTITION BY body, n) AS group_first, COUNT(*) OVER (PARTITION BY body, n) AS copies
  FROM f
)
SELECT file_name, group_first, copies FROM g WHERE copies >= 2
"""


def publish_statement_lines(lines: DataFrame, target: str, topic: str, quarantine_path: str, fmt: str = "kafka", options: dict | None = None) -> DataFrame:
    """The statement producer as a batch job; returns what it sent (file_name, line_no, value).

    Records whose field count differs from their header go to the
    quarantine table at `quarantine_path` (Parquet, appended); every other
    data record is published as one keyless JSON message to `topic`.  The
    write returns after all producers have flushed.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    records = with_headers(statement_records(lines)).checkpoint()
    record_errors(records).write.mode("append").parquet(quarantine_path)
    messages = record_messages(records)
    write_topic(messages.select("value"), target, topic, fmt=fmt, options=options)
    return messages
