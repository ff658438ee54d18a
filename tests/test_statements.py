"""Statement lines -> records, quarantine and messages, checked against Python's csv module."""

import csv
import io
import json
import random

import pytest

from ledgerlake.operators.statements import (
    duplicate_statement_files,
    publish_statements,
    statement_header_variants,
    statement_record_errors,
    statement_records,
)

HEADER = "Account Type,Account Number,Transaction Date,Cheque Number,Description 1,Description 2,CAD$,USD$"

# Invented statement files: a BOM and carriage returns, a quoted field with a
# comma, doubled quotes, a field spanning two lines, a blank line, a line of
# only commas, a short and a long line, non-Latin text, and a copied file.
FILES = {
    "a.csv": ["﻿" + HEADER + "\r", 'Visa,1,1/2/2024,,"SHOP, INC",,-1.5,\r', "", ",,,,,,,",
              'Visa,1,1/3/2024,,"SAY ""HI""",,2,', "Visa,1,1/4/2024,,TOO,SHORT",
              'Visa,1,1/5/2024,,"TWO', 'LINES",,-3,', "Visa,1,1/6/2024,,CAFÉ 東京,,-4,,extra"],
    "b.csv": [HEADER, "Savings,2,2/1/2024,,X,,5,"],
    "c.csv": [HEADER, "Savings,2,2/1/2024,,X,,5,"],
}


def _lines(spark):
    rows = [(f, i + 1, line) for f, ls in FILES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def _brute():
    errors, published = [], []
    for f, ls in FILES.items():
        recs, cur = [], None
        for i, raw in enumerate(ls, 1):
            t = raw[:-1] if raw.endswith("\r") else raw
            if i == 1 and t.startswith("﻿"):
                t = t[1:]
            cur = [i, [t]] if cur is None else [cur[0], cur[1] + [t]]
            if sum(x.count('"') for x in cur[1]) % 2 == 0:
                recs.append(cur)
                cur = None
        recs = [(n, "\n".join(p)) for n, p in recs if not (len(p) == 1 and p[0] == "")]
        header = next(csv.reader(io.StringIO(recs[0][1])))
        for n, text in recs[1:]:
            fields = next(csv.reader(io.StringIO(text)))
            if len(fields) != len(header):
                errors.append((f, n, len(fields), len(header), text))
            else:
                published.append((f, n, json.dumps(dict(zip(header, fields)), ensure_ascii=False, separators=(",", ":"))))
    return sorted(errors), sorted(published)


def test_records_match_csv_module(spark):
    errors, published = _brute()
    assert sorted(tuple(r) for r in statement_record_errors(_lines(spark)).collect()) == errors
    got = sorted(tuple(r) for r in publish_statements(_lines(spark)).collect())
    assert got == published
    assert any("東京" in v for _, _, v in got) is False
    assert any('SAY \\"HI\\"' in v for _, _, v in got)
    assert any("TWO\\nLINES" in v for _, _, v in got)


def _brute_records(files):
    """Records as runs of lines, each as long as the csv module reads on."""
    out = []
    for f, ls in files.items():
        reader, before = csv.reader([line + "\n" for line in ls]), 0
        for _ in reader:
            out.append((f, before + 1, "\n".join(ls[before : reader.line_num])))
            before = reader.line_num
    return sorted(r for r in out if r[2] != "")


@pytest.mark.parametrize("bucket_lines", [1, 2, 3, 1 << 16])
def test_records_across_line_buckets(spark, bucket_lines):
    rng = random.Random(7)
    # Made-up files of short lines; some lines open or close a quoted field,
    # some are blank, and the last file leaves a quote open to its end.
    pieces = ["a,b", '"x', 'y"', '""', "", 'q,"r,s",t', '"', "plain"]
    files = {f"f{n}.csv": [rng.choice(pieces) for _ in range(rng.randint(1, 14))] for n in range(12)}
    files["open.csv"] = ["h1,h2", '"starts', "goes on", "", "to the end"]
    rows = [(f, i + 1, line) for f, ls in files.items() for i, line in enumerate(ls)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = sorted(tuple(r) for r in statement_records(lines, bucket_lines).collect())
    assert got == _brute_records(files)
    assert ("open.csv", 2, '"starts\ngoes on\n\nto the end') in got


def test_fields_of_any_length_match_csv_module(spark):
    from ledgerlake.operators.statements import split_fields

    # Made-up records with very long fields and with quotes in odd places.
    records = ['"' + "x," * 500_000 + '",1', 'a,"' + '""' * 100_000 + '",b', "y" * 1_000_000 + ",", '"a"b"c",d', 'a"b,c"d', '"",""', '"open, to the end']
    frame = spark.createDataFrame(list(enumerate(records)), "n int, record string")
    got = {r["n"]: r["f"] for r in frame.select("n", split_fields("record").alias("f")).collect()}
    csv.field_size_limit(10_000_000)
    assert got == {n: next(csv.reader([r])) for n, r in enumerate(records)}


def test_repeated_header_name_keeps_the_last_field(spark):
    rows = [("a.csv", 1, "A,B,A"), ("a.csv", 2, "1,2,3")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    assert publish_statements(lines).first()["value"] == '{"A":"3","B":"2"}'


def test_headers_and_copies(spark):
    variants = {r["header"]: (r["column_count"], r["file_count"]) for r in statement_header_variants(_lines(spark)).collect()}
    assert variants == {HEADER: (8, 3)}
    copies = {r["file_name"]: (r["group_first"], r["copies"]) for r in duplicate_statement_files(_lines(spark)).collect()}
    assert copies == {"b.csv": ("b.csv", 2), "c.csv": ("b.csv", 2)}


def test_publish_to_topic_and_quarantine(spark, scratch_dir):
    from ledgerlake.operators.messages import decode_messages
    from ledgerlake.operators.statements import publish_statement_lines

    target, quarantine = f"{scratch_dir}/topic", f"{scratch_dir}/quarantine"
    publish_statement_lines(_lines(spark), target, "statements", quarantine, fmt="parquet")
    errors, published = _brute()
    assert spark.read.parquet(quarantine).count() == len(errors)
    sent = spark.read.parquet(target)
    assert sent.count() == len(published) and "key" not in sent.columns
    values = sorted(bytes(r["value"]).decode() for r in sent.collect())
    assert values == sorted(v for _, _, v in published)
    env = sent.selectExpr("CAST(NULL AS BINARY) AS key", "value", "topic", "0 AS partition",
                          "monotonically_increasing_id() AS offset", "current_timestamp() AS timestamp", "0 AS timestampType")
    assert {r["status"] for r in decode_messages(env).collect()} == {"ok"}


def test_typed_statements_with_any_header(spark):
    from ledgerlake.operators.statements import statement_transactions

    # Made-up files: reordered columns, a blank after CAD$, a balance, a repeated name and a record that is too short.
    files = {"a.csv": ["\ufeffCAD$ ,Account Number,Balance,Transaction Date\r", "5,1,105.5,1/2/2024\r", "5,1"],
             "b.csv": ["Account Number,CAD$,Other,CAD$", "2,1,x,-3"]}
    rows = [(f, i + 1, line) for f, ls in files.items() for i, line in enumerate(ls)]
    got = statement_transactions(spark.createDataFrame(rows, "file_name string, line_no int, line string"))
    short = got.selectExpr("file_name", "line_no", "account_number", "string(txn_date)", "double(amount_cad)", "double(balance)", "merchant")
    assert sorted(map(tuple, short.collect())) == [("a.csv", 2, "1", "2024-01-02", 5.0, 105.5, None), ("b.csv", 2, "2", None, -3.0, None, None)]


def test_whole_chain_reports_every_published_credit(spark):
    from collections import Counter

    from ledgerlake.operators.lake import lake_credit_report, lake_records
    from ledgerlake.plans import statements as jobs
    from tests.conftest import sf_dir

    got = jobs.statements_to_credit_report(spark, sf_dir("odd"))
    published = jobs.publish_statements(spark, sf_dir("odd")).selectExpr("file_name AS path", "line_no", "value AS line")
    expected = lake_credit_report(lake_records(published)).select(*got.columns)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect())) and expected.count() > 0
