"""Decode topic messages into records and typed transactions.

A topic record is identified by (topic, partition, offset).  A consumer that
re-reads a partition sees the same record again, so rows equal in that key
are copies of one message and count once.  Equal values at different
offsets are different messages (a statement sent twice, or two identical
charges) and are all kept.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.functions.fields import blank_to_null, parse_amount, parse_statement_date
from ledgerlake.functions.json_text import computed_once, is_utf8, utf8_text, value_text, with_object, with_texts
from ledgerlake.schema import FIELD_COLUMNS, HEADER, MESSAGE_KEY, TYPED_COLUMNS, TYPED_FROM


def _header_array() -> Column:
    return F.array(*[F.lit(h) for h in HEADER])


def drop_tombstones(envelope: DataFrame) -> DataFrame:
    """Messages whose value is NULL delete nothing here; they are skipped."""
    return envelope.where(F.col("value").isNotNull())


def record_json(fields: dict[str, Column], nulls: bool = True) -> Column:
    """A record as a compact JSON object with its keys in the given order; NULL fields are written as null or, without `nulls`, left out."""
    return F.to_json(F.struct(*[c.alias(name) for name, c in fields.items()]), {"ignoreNullFields": str(not nulls).lower()})


def encode_records(records: DataFrame, columns: tuple[str, ...] = HEADER) -> DataFrame:
    """Each row's `columns` as a compact UTF-8 JSON object in column order (the message value).

    NULL fields are written as JSON null, so every record carries every key.
    """
    return records.select(record_json({c: F.col(f"`{c}`") for c in columns}).cast("binary").alias("value"))


def distinct_messages(envelope: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset).

    Copies of a key are identical, so any one of them represents the
    message.  This is a hash aggregate on the key with a map-side partial
    step: re-reads that land in the same input split collapse before the
    shuffle.
    """
    return envelope.dropDuplicates(list(MESSAGE_KEY))


def with_record(envelope: DataFrame, value_col: str = "value") -> DataFrame:
    """Add `_is_json` and `_obj`, the message value parsed as a JSON object (NULL otherwise)."""
    return with_object(envelope, utf8_text(F.col(value_col)))


def field_texts(obj: Column, wanted: Iterable[str] = FIELD_COLUMNS) -> list[Column]:
    """The header fields of a record whose columns are wanted, as field text."""
    wanted = set(wanted)
    return [value_text(obj[h]).alias(c) for h, c in zip(HEADER, FIELD_COLUMNS) if c in wanted]


def extra_keys(obj: Column) -> Column:
    """Sorted keys of a record other than the eight header names."""
    return F.array_sort(F.filter(F.map_keys(obj), lambda k: ~F.array_contains(_header_array(), k)))


def missing_header(obj: Column) -> Column:
    """True when a record lacks any of the eight header keys."""
    return ~F.forall(_header_array(), lambda h: F.map_contains_key(obj, h))


def message_status(value: Column) -> Column:
    """Why a message (with the columns of `with_record`) can or cannot be decoded.

    tombstone (NULL value), not_utf8, not_json (including empty text),
    not_object (valid JSON of another kind) or ok.
    """
    return (
        F.when(value.isNull(), "tombstone")
        .when(~is_utf8(value), "not_utf8")
        .when(~F.col("_is_json"), "not_json")
        .when(F.col("_obj").isNull(), "not_object")
        .otherwise("ok")
    )


def decode_messages(envelope: DataFrame) -> DataFrame:
    """Every distinct message with its decode status and field text.

    For status 'ok' the eight header fields are given as field text and
    `extra_keys` lists the record's other keys; otherwise they are NULL.
    """
    msgs = with_record(distinct_messages(envelope))
    msgs = computed_once(msgs, message_status(F.col("value")).alias("status"))
    ok = F.col("status") == "ok"
    fields = [F.when(ok, value_text(F.col("_obj")[h])).alias(c) for h, c in zip(HEADER, FIELD_COLUMNS)]
    return msgs.select(
        "topic",
        "partition",
        "offset",
        "status",
        *fields,
        F.when(ok, extra_keys(F.col("_obj"))).alias("extra_keys"),
    )


def typed_records(wanted: Iterable[str] = TYPED_FROM) -> list[Column]:
    """Typed columns from those that hold their field text."""
    read = dict.fromkeys(TYPED_FROM, blank_to_null) | {"txn_date": parse_statement_date, "amount_cad": parse_amount, "amount_usd": parse_amount}
    return [read[c](F.col(TYPED_FROM[c])).alias(c) for c in TYPED_FROM if c in wanted]


def typed_transactions(
    envelope: DataFrame, dedupe: bool = True, columns: Iterable[str] = TYPED_COLUMNS, also: dict[str, Column] | None = None
) -> DataFrame:
    """The typed transaction table: one row per message whose value is a JSON object.

    Text fields keep their case and blanks, with "" made NULL; amounts are
    exact decimal(18,2); dates are real calendar dates or NULL.  Parsing runs
    before the de-duplication shuffle, so only the typed columns cross it.
    Set `dedupe=False` when the input already holds each key once.

    Only the fields behind `columns` are decoded; the message's key and time are
    always there.  `also` adds columns made from the field texts.
    """
    columns = set(columns)
    needed = FIELD_COLUMNS if also else [TYPED_FROM[c] for c in columns if c in TYPED_FROM]
    msgs = envelope.where(F.col("value").isNotNull()).select(*MESSAGE_KEY, F.col("timestamp").alias("msg_ts"), "value")
    records = with_record(msgs).where(F.col("_obj").isNotNull())
    fields = with_texts(records, {c: F.col("_obj")[h] for h, c in zip(HEADER, FIELD_COLUMNS) if c in needed}) if needed else records
    more = [c.alias(name) for name, c in (also or {}).items()]
    typed = fields.select(*MESSAGE_KEY, "msg_ts", *typed_records(columns), *more)
    return typed.dropDuplicates(list(MESSAGE_KEY)) if dedupe else typed


def usable_transactions(typed: DataFrame) -> DataFrame:
    """Transactions that analyses count: account, date and amount all present."""
    return typed.where(
        F.col("account_number").isNotNull() & F.col("txn_date").isNotNull() & F.col("amount_cad").isNotNull()
    )
