"""Records rebuilt from lines against the csv module, and balances against a plain loop."""

import csv
import random
from decimal import Decimal

import pytest

from ledgerlake.operators.statements import split_fields, statement_balance_check, statement_records
from ledgerlake.plans import statements as jobs
from tests.conftest import sf_dir

LINES = "file_name string, line_no int, line string"


def frame(spark, files):
    return spark.createDataFrame([(name, i + 1, line) for name, lines in files.items() for i, line in enumerate(lines)], LINES)


@pytest.mark.parametrize("bucket", [3, 7, 1 << 16])
def test_records_are_those_of_the_csv_module(spark, bucket):
    rng = random.Random(bucket)
    # Made-up fields with quotes wherever they can stand, closed or not.
    parts = ['"', '""', ",", ",", "a", "b c", '5" pipe', '"x,y"', '"open', 'shut"', '"a""b"', '"q"tail', ""]
    files = {f"f{k}": ["".join(rng.choices(parts, k=rng.randint(0, 6))) for _ in range(rng.randint(1, 40))] for k in range(120)}
    files |= {"quotes": ['"'] * 9, "plain": ['1,5" pipe,x', "2,y"], "long": ['"' + "a,b" * 20_000, '""', 'c",d']}
    records = statement_records(frame(spark, files), bucket)
    got = {}
    for r in records.select("file_name", "line_no", split_fields(records["record"]).alias("fields")).collect():
        got.setdefault(r["file_name"], []).append((r["line_no"], r["fields"]))
    for name, lines in files.items():
        reader, expected, before = csv.reader([line + "\n" for line in lines[:-1]] + lines[-1:]), [], 0
        for fields in reader:
            if fields:
                expected.append((before + 1, fields))
            before = reader.line_num
        assert sorted(got.get(name, [])) == expected, name


def plain_check(records):
    """The report of one file from its records (amount, balance, line), in order."""
    checked = breaks = 0
    first, difference, before = None, Decimal(0), None
    for amount, balance, line in records:
        if amount is not None and balance is not None and before is not None:
            checked += 1
            if balance != before + amount:
                breaks, first, difference = breaks + 1, first or line, difference + balance - before - amount
        before = balance
    return (checked, breaks, first, difference) if breaks else None


@pytest.mark.parametrize("bucket", [2, 5, 1 << 16])
def test_balances_against_a_plain_loop(spark, bucket):
    rng, files, expected = random.Random(bucket), {}, {}
    for k in range(40):
        records, balance, lines = [], Decimal(100), ["Balance ,CAD$"]
        for n in range(rng.randint(0, 14)):
            amount = Decimal(rng.randint(-500, 500)) / 100
            balance += amount if rng.random() < 0.8 else rng.choice([Decimal(1), -amount])
            records.append(rng.choice([(amount, balance)] * 8 + [(None, balance), (amount, None), (None, None)]))
            a, b = records[-1]
            lines.append("only one field" if a is None and b is None else f"{'' if b is None else b},{'' if a is None else a}")
            records[-1] = (a, b, n + 2)
        files[f"f{k}"], expected[f"f{k}"] = lines, plain_check(records)
    got = {r["file_name"]: tuple(r)[1:] for r in statement_balance_check(frame(spark, files), bucket).collect()}
    assert got == {f: r for f, r in expected.items() if r}


def test_a_constant_added_to_all_balances_changes_nothing(spark):
    rows = jobs.statement_balance_check(spark, sf_dir()).collect()
    assert rows and all(r["checked"] >= r["breaks"] > 0 for r in rows)
    files = {"a": ["CAD$,Balance", "1,1", "2,3", "2,6"], "b": ["CAD$,Balance", "1,1001", "2,1003", "2,1006"]}
    one, other = sorted(tuple(r)[1:] for r in statement_balance_check(frame(spark, files)).collect())
    assert one == other == (2, 1, 4, Decimal(1))
