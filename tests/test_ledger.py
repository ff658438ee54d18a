"""Refilled topics, the clean ledger, agreed answers and merchants named in questions, against plain Python."""

import json
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from ledgerlake.operators.history import clean_ledger
from ledgerlake.operators.lake import lake_records, read_lake_records
from ledgerlake.operators.refill import refill_messages, send_in_order
from ledgerlake.schema import ENVELOPE, FIELD_COLUMNS, HEADER
from tests.conftest import sf_dir
from tests.test_history import START, message

OBJECTS = "path string, content string, size long, modified timestamp"


@pytest.mark.parametrize("bucket_lines", [2, 1 << 16])
def test_refilled_messages_hold_the_records_in_order(spark, scratch_dir, bucket_lines):
    records = read_lake_records(spark.read.parquet(f"{sf_dir('odd')}/lake_objects.parquet"))
    messages = refill_messages(records, bucket_lines)
    good = [r for r in records.collect() if r["corrupt_record"] is None]
    names = dict(zip((*HEADER, "Balance"), (*FIELD_COLUMNS, "balance")))
    expected, position = set(), Counter()
    for r in sorted(good, key=lambda r: (r["start_offset"], r["path"].encode(), r["line_no"])):
        position[r["topic"], r["partition"]] += 1
        value = json.dumps({n: r[c] for n, c in names.items() if r[c] is not None}, ensure_ascii=False, separators=(",", ":"))
        expected.add((r["path"], r["line_no"], r["topic"], r["partition"], position[r["topic"], r["partition"]], value))
    assert {tuple(r) for r in messages.collect()} == expected and len(good) == len(expected)

    send_in_order(messages, f"{scratch_dir}/sent", fmt="parquet")
    sent = defaultdict(list)
    for r in spark.read.parquet(f"{scratch_dir}/sent").selectExpr("topic", "partition", "string(value) AS value", "monotonically_increasing_id() AS at").orderBy("at").collect():
        sent[r["topic"], r["partition"]].append(r["value"])
    assert {(*p, i + 1, v) for p, values in sent.items() for i, v in enumerate(values)} == {r[2:] for r in expected}
    # Landed anew, the messages give the same texts.
    again = lake_records(messages.selectExpr("path", "line_no", "value AS line")).select(*FIELD_COLUMNS, "balance").collect()
    assert Counter(map(tuple, again)) == Counter(tuple(r[c] for c in (*FIELD_COLUMNS, "balance")) for r in good)


def test_ledger_puts_right_what_goes_wrong(spark):
    account = {"Account_Type": "Visa", "Account_Number": "400882512345678"}
    charge = {**account, "CAD$": "(1,200.50)", "Transaction_Date": "2024-03-05"}
    sent = {k.replace("_", " "): v for k, v in charge.items()}
    # Made-up charges: two equal ones landed together and sent again hours later, and one under a mangled account number.
    objects = [("landing/t/partition=0/t+0+0000000001.json", "\n".join([json.dumps(sent)] * 2 + ["oops"]), 1, START)]
    rows = [message(10, 9_000, **charge), message(11, 9_001, **charge),
            message(12, 9_001, **{**account, "Account_Number": "4.00883E+14", "CAD$": "5", "Transaction_Date": "?"}),
            message(13, 9_002, Account_Type="Savings", Account_Number="4.00883E+14", **{"CAD$": "6"})]
    got = clean_ledger(spark.createDataFrame(objects, OBJECTS), spark.createDataFrame(rows, ENVELOPE))
    assert got.columns == ["topic", "account_type", "account_number", "txn_date", "cheque_number", "merchant", "memo", "amount_cad", "amount_usd"]
    short = Counter((r["account_type"], r["account_number"], str(r["txn_date"]), r["amount_cad"]) for r in got.collect())
    assert short == Counter({("Visa", "400882512345678", "2024-03-05", Decimal("-1200.50")): 2, ("Visa", "400882512345678", "None", Decimal(5)): 1,
                             ("Savings", "4.00883E+14", "None", Decimal(6)): 1})
