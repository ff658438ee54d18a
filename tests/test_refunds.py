"""Refund matching on small built rows, checked against a brute-force pairing."""

import datetime as dt
import random
from decimal import Decimal

from ledgerlake.operators.patterns import refund_matching

SCHEMA = (
    "topic string, partition int, offset bigint, account_number string, merchant string,"
    " amount_cad decimal(18,2), txn_date date"
)
BASE = dt.date(2024, 1, 1)


def _brute(rows, window_days=60):
    out = set()
    for c in rows:
        if c[3] is None or c[4] is None or c[5] is None or c[5] <= 0:
            continue
        best = None
        for d in rows:
            if d[3] != c[3] or d[4] != c[4] or d[5] is None or d[5] != -c[5]:
                continue
            gap = (c[6] - d[6]).days
            if not 0 <= gap <= window_days:
                continue
            rank = (-d[6].toordinal(), d[0], d[1], d[2])
            if best is None or rank < best[0]:
                best = (rank, d)
        if best:
            d = best[1]
            out.add((c[0], c[1], c[2], d[0], d[1], d[2], c[3], c[4], c[5], (c[6] - d[6]).days))
    return out


def _rows():
    rows = []
    off = iter(range(10**6))

    def add(acct, merchant, amount, day, topic="t", partition=0):
        rows.append((topic, partition, next(off), acct, merchant, Decimal(amount), BASE + dt.timedelta(days=day)))

    # Same-day debit and refund, two debits on one day (smallest key wins), exactly 60 and 61 days.
    add("A", "shop", "-10.00", 0)
    add("A", "shop", "10.00", 0)
    add("A", "shop", "-25.00", 5, partition=1)
    add("A", "shop", "-25.00", 5, partition=0)
    add("A", "shop", "25.00", 65)
    add("A", "shop", "25.00", 66)
    # Refund before its charge, other merchant, null merchant, zero amount.
    add("B", "cafe", "7.50", 3)
    add("B", "cafe", "-7.50", 4)
    add("B", "bar", "7.50", 10)
    add("B", None, "-3.00", 1)
    add("B", None, "3.00", 2)
    add("B", "cafe", "0.00", 20)
    # Refunds across bucket edges (buckets are 61 days long).
    for day in (59, 60, 61, 62, 121, 122, 183):
        add("C", "gym", "-40.00", day)
        add("C", "gym", "40.00", day + 30)
    # One hot key with many rows on many days.
    rng = random.Random(7)
    for _ in range(400):
        day = rng.randrange(0, 400)
        sign = "-" if rng.random() < 0.6 else ""
        add("H", "grocer", f"{sign}12.00", day, topic=rng.choice(["t", "u"]), partition=rng.randrange(3))
    return rows


def test_refunds_match_brute_force(spark):
    rows = _rows()
    got = {tuple(r) for r in refund_matching(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == _brute(rows)
    assert len(got) > 100
