"""Statement files with reordered columns, read in a batch and as they arrive; missing statements and net worth, against plain Python."""

import datetime as dt
import os
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from ledgerlake.operators.balances import net_worth_by_day, statement_gaps
from ledgerlake.operators.statements import duplicate_statement_files, publish_statement_lines, typed_statement_records
from ledgerlake.schema import HEADER
from ledgerlake.sources.statements import follow_statement_files, read_statement_csv
from tests.conftest import sf_dir

# Made-up exports of one charge: the bank's layout, and one with the amounts swapped, a blank in a name and no memo.
PLAIN = ",".join(HEADER) + '\r\nVisa,1,4/15/2024,,"A\nB",,-5,-4\r\nVisa,1\r\n'
SWAPPED = "﻿USD$,CAD$ ,Account Number,Description 1\n-4,-5,2,C\n"


def test_column_order_never_matters(spark, scratch_dir):
    for name, text in (("a.csv", PLAIN), ("b [1].csv", SWAPPED)):
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    read = read_statement_csv(spark, scratch_dir)
    assert read.columns == ["file_name", "line_no", *HEADER, "_corrupt_record"]
    got = {(r["Account Number"], r["line_no"]): (r["Description 1"], r["Description 2"], r["CAD$"], r["USD$"], r["_corrupt_record"]) for r in read.collect()}
    assert got == {("1", 2): ("A\nB", "", "-5", "-4", None), ("2", 2): ("C", None, "-5", "-4", None), (None, 4): (None, None, None, None, "Visa,1")}
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        read_statement_csv(spark, f"{scratch_dir}/missing")


def test_arriving_files_are_read_by_their_own_headers(spark, scratch_dir):
    folder, batches = f"{scratch_dir}/in", []

    def publish(lines, number):
        batches.append(number)
        publish_statement_lines(lines, f"{scratch_dir}/sent", "statements", f"{scratch_dir}/quarantine", fmt="parquet")

    os.mkdir(folder)
    for name, text in (("a.csv", PLAIN), ("b [1].csv", SWAPPED)):
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as f:
            f.write(text)
        follow_statement_files(spark, folder, publish, f"{scratch_dir}/checkpoint")
    assert batches == [0, 1]
    sent = spark.read.parquet(f"{scratch_dir}/sent").selectExpr("parse_json(string(value)) AS v")
    amounts = sent.selectExpr("v:`Account Number`::string", "coalesce(v:`CAD$`, v:`CAD$ `)::string", "v:`USD$`::string")
    assert sorted(map(tuple, amounts.collect())) == [("1", "-5", "-4"), ("2", "-5", "-4")]
    assert spark.read.parquet(f"{scratch_dir}/quarantine").count() == 1


def plain_gaps(spark, lines):
    copies = {r["file_name"] for r in duplicate_statement_files(lines).collect() if r["file_name"] != r["group_first"]}
    files, accounts = defaultdict(list), defaultdict(list)
    for r in sorted(typed_statement_records(lines).collect(), key=lambda r: r["line_no"]):
        if r["file_name"] not in copies:
            files[r["file_name"]].append(r)
    for name, rows in files.items():
        dates, own = [r["txn_date"] for r in rows if r["txn_date"]], {r["account_number"] for r in rows if r["account_number"]}
        if dates and len(own) == 1:
            accounts[own.pop()].append((min(dates), name, rows))
    found = set()
    for account, own in accounts.items():
        own.sort(key=lambda f: f[:2])
        for (_, before, earlier), (day, name, rows) in zip(own, own[1:]):
            parts = rows[0]["balance"], rows[0]["amount_cad"], earlier[-1]["balance"]
            if None not in parts and parts[0] - parts[1] != parts[2]:
                found.add((name, before, account, day, parts[0] - parts[1] - parts[2]))
    return found


def plain_net_worth(records):
    latest = defaultdict(dict)
    for r in records:
        if None not in (r["account_number"], r["txn_date"], r["balance"]):
            latest[r["account_number"]][r["txn_date"]] = max(latest[r["account_number"]].get(r["txn_date"], (0, 0)), (r["line_no"], r["balance"]))
    days = sorted({d for own in latest.values() for d in own})
    rows, now = set(), {}
    for day in (days[0] + dt.timedelta(days=i) for i in range((days[-1] - days[0]).days + 1)) if days else ():
        now.update({a: own[day][1] for a, own in latest.items() if day in own})
        assets, debts = (sum((b for b in now.values() if b * sign > 0), Decimal(0)) for sign in (1, -1))
        rows.add((day, len(now), assets, debts, assets + debts))
    return rows


def made_up_lines(spark):
    """Invented monthly statements of three accounts: some start elsewhere than the last one ended, one is a copy, one has a short record first."""
    rng, rows = random.Random(4), []
    for account in "123":
        balance = rng.randint(-50, 50)
        for month in (1, 2, 4, 5):
            balance += rng.choice([0, 0, 7])
            lines = ["Account Number,Transaction Date,CAD$,Balance"]
            for _ in range(rng.randint(1, 5)):
                amount = rng.randint(-40, 40)
                balance += amount
                lines.append(f"{account},{month}/{rng.randint(1, 28)}/2024,{amount},{balance}")
            if month == 4 and account == "2":
                lines.insert(1, "short")
            for name in (f"{account}-{month}", f"{account}-{month}-copy") if month == 2 else (f"{account}-{month}",):
                rows += [(name, i + 1, line) for i, line in enumerate(lines)]
    rows += [("two", 1, "Account Number,Transaction Date"), ("two", 2, "1,1/1/2024"), ("two", 3, "2,1/1/2024")]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


@pytest.mark.parametrize("source", ["made up", "sf0.01", "odd"])
def test_gaps_and_net_worth(spark, source):
    lines = made_up_lines(spark) if source == "made up" else spark.read.parquet(f"{sf_dir(source)}/balance_lines.parquet")
    assert Counter(map(tuple, statement_gaps(lines).collect())) == Counter(plain_gaps(spark, lines))
    records = typed_statement_records(lines).where("complete").collect()
    assert Counter(map(tuple, net_worth_by_day(lines).collect())) == Counter(plain_net_worth(records))


def test_no_statements(spark):
    none = spark.createDataFrame([], "file_name string, line_no int, line string")
    assert statement_gaps(none).count() == 0 and net_worth_by_day(none).count() == 0
