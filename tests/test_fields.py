"""Amount, date and JSON field-text parsing on small rows built here, odd values included."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.functions.fields import parse_amount, parse_legacy_amount, parse_statement_date
from ledgerlake.operators.messages import decode_messages, typed_transactions

AMOUNTS = [
    ("0.68", Decimal("0.68"), 0),
    ("-0.5", Decimal("-0.50"), 0),
    (".5", Decimal("0.50"), 0),
    ("5.", Decimal("5.00"), 5),
    ("1.005", Decimal("1.01"), 1),
    ("111.87", Decimal("111.87"), 111),
    ("-4", Decimal("-4.00"), -4),
    ("  7  ", Decimal("7.00"), 7),
    ("1e3", Decimal("1000.00"), None),
    ("-1.216e+01", Decimal("-12.16"), None),
    ("3000000000", Decimal("3000000000.00"), None),
    ("12345678901234567", None, None),
    ("1,234.50", None, None),
    ("(12.00)", None, None),
    ("N/A", None, None),
    ("", None, None),
    (None, None, None),
]


def test_amounts(spark):
    df = spark.createDataFrame([(a,) for a, _, _ in AMOUNTS], "t string")
    got = df.select(parse_amount(F.col("t")).alias("a"), parse_legacy_amount(F.col("t")).alias("l")).collect()
    for (text, amount, legacy), row in zip(AMOUNTS, got):
        assert row["a"] == amount, text
        assert row["l"] == legacy, text


def test_dates(spark):
    cases = [("4/5/2024", "2024-04-05"), ("04/15/2024", "2024-04-15"), ("2/30/2024", None), ("13/1/2024", None),
             ("2024-04-15", None), ("4/15/24", None), ("", None), (None, None), (" 4/5/2024", None)]
    df = spark.createDataFrame([(t,) for t, _ in cases], "t string")
    got = [r["d"] for r in df.select(parse_statement_date(F.col("t")).alias("d")).collect()]
    assert [str(d) if d else None for d in got] == [e for _, e in cases]


def _envelope(spark, values):
    rows = [(None, v, "t", 0, i, None, 0) for i, v in enumerate(values)]
    schema = "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, timestampType int"
    return spark.createDataFrame(rows, schema)


def test_decode_statuses_and_number_text(spark):
    values = [
        None,
        b"\xff\xfe\x00 not json",
        b"",
        b"oops",
        b"null",
        b"[1]",
        b"{}",
        b'{"CAD$": 2.50, "USD$": -9400, "Account Type": "Visa", "Balance": "1"}',
        b'{"CAD$": "2.50", "Description 1": "Z\\u00c9N", "Cheque Number": null}',
    ]
    rows = sorted(decode_messages(_envelope(spark, values)).collect(), key=lambda r: r["offset"])
    assert [r["status"] for r in rows] == [
        "tombstone", "not_utf8", "not_json", "not_json", "not_object", "not_object", "ok", "ok", "ok"]
    assert rows[6]["extra_keys"] == [] and rows[6]["cad_text"] is None
    assert rows[7]["cad_text"] == "2.5" and rows[7]["usd_text"] == "-9400.0"
    assert rows[7]["account_type"] == "Visa" and rows[7]["extra_keys"] == ["Balance"]
    assert rows[8]["cad_text"] == "2.50" and rows[8]["description_1"] == "ZÉN" and rows[8]["cheque_number"] is None


def test_typed_keeps_one_row_per_key(spark):
    v = b'{"Account Number": "1", "Transaction Date": "1/2/2024", "CAD$": "-1.5", "Description 1": ""}'
    env = _envelope(spark, [v, v]).union(_envelope(spark, [v]))
    rows = typed_transactions(env).collect()
    assert len(rows) == 2
    assert all(r["merchant"] is None and r["amount_cad"] == Decimal("-1.50") for r in rows)
