"""Re-sent statements, lake and topic as one history, repaired fields and restored account numbers, against plain Python."""

import datetime as dt
import json
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerlake.operators import history
from ledgerlake.operators.history import full_transaction_history, transactions_without_resends, without_resends
from ledgerlake.operators.messages import decode_messages, typed_transactions
from ledgerlake.schema import ENVELOPE, FIELD_COLUMNS, TYPED_COLUMNS, TYPED_FROM

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
TYPED = [c for c in TYPED_COLUMNS if c in TYPED_FROM]


def message(offset, second, topic="t", partition=0, **fields):
    value = None if fields.get("value", "") is None else bytearray(json.dumps({k.replace("_", " "): v for k, v in fields.items()}).encode())
    return None, value, topic, partition, offset, START + dt.timedelta(seconds=second), 0


def plain_keys(envelope):
    """Keys of the transactions that stay, with all rows of a text in one list."""
    texts = {(r["topic"], r["partition"], r["offset"]): tuple(r[c] or "" for c in FIELD_COLUMNS) for r in decode_messages(envelope).where("status = 'ok'").collect()}
    groups = defaultdict(list)
    for r in typed_transactions(envelope).collect():
        key = (r["topic"], r["partition"], r["offset"])
        groups[r["topic"], texts[key]].append((r["msg_ts"], key))
    kept = set()
    for rows in groups.values():
        sendings = []
        for at, key in sorted(rows):
            if not sendings or (at - last).total_seconds() > 600:
                sendings.append([])
            sendings[-1].append(key)
            last = at
        kept.update(max(sendings, key=len))  # the first of equally long ones
    return kept


def test_resends_of_made_up_statements(spark):
    rng = random.Random(5)
    rows, offset = [], 0
    for second in sorted(rng.choice([0, 1, 599, 600, 601, 1200, 1201, 5000, 5600, 86_400]) + rng.randint(0, 2) for _ in range(400)):
        offset += 1
        rows.append(message(offset, second, Description_1=rng.choice(["a", "b", "A", " a", "c"]), **rng.choice([{}, {"USD$": ""}, {"USD$": None}])))
    rows += [message(offset + 1 + i, i % 500, Description_1="very common") for i in range(2000)]
    envelope = spark.createDataFrame(rows + rows[:50], ENVELOPE)
    got = transactions_without_resends(envelope)
    assert got.columns == list(TYPED_COLUMNS)
    keys = [(r["topic"], r["partition"], r["offset"]) for r in got.collect()]
    assert len(keys) == len(set(keys)) and set(keys) == plain_keys(envelope)


def test_rows_that_no_later_row_repeats_stay_where_they_are(spark):
    rows = [("t", bytearray([i]), START + dt.timedelta(seconds=s)) for i in range(100) for s in (0, i)]
    rows += [("t", bytearray([200]), START + dt.timedelta(hours=h)) for h in range(3)]
    stored = spark.createDataFrame(rows, "topic string, _same binary, msg_ts timestamp").repartition(5).withColumn("at", F.spark_partition_id()).checkpoint()
    kept = without_resends(stored).withColumn("now", F.spark_partition_id()).collect()
    assert len(kept) == 201 and all(r["now"] == r["at"] for r in kept if r["_same"] != bytearray([200]))


@pytest.mark.parametrize("marks", [64, history.TEXT_MARKS])
def test_resends_without_a_time_or_topic(spark, monkeypatch, marks):
    monkeypatch.setattr(history, "TEXT_MARKS", marks)  # with few marks, rows of other texts are compared as well
    times = {"a": [None, 0, 5000, 5000], "b": [None, None], "c": [0, 601, 601], "d": [0, 600, 1200], "e": [7]}
    rows = [(topic, bytearray(text.encode()), None if s is None else START + dt.timedelta(seconds=s), s) for topic in ("t", None) for text, seconds in times.items() for s in seconds]
    stored = spark.createDataFrame(rows, "topic string, _same binary, msg_ts timestamp, s int").checkpoint()
    got = Counter((r["topic"], r["_same"].decode(), r["s"]) for r in without_resends(stored).collect())
    kept = times | {"a": [None, 0], "c": [601, 601]}
    assert got == Counter([("t", t, s) for t, seconds in kept.items() for s in seconds] + [(None, t, s) for t, seconds in times.items() for s in seconds])


def lake_object(partition, start, *amounts):
    lines = "\n".join(json.dumps({"CAD$": a}) if a else "oops" for a in amounts)
    return f"landing/t/partition={partition}/t+{partition}+{start:010d}.json", lines, len(lines), START


def test_history_counts_what_both_sides_hold_once(spark):
    objects = spark.createDataFrame(
        [lake_object(0, 1, "1", "1", ""), lake_object(0, 4, "2", "2", "2", "3"), lake_object(0, 8, "9"), lake_object(1, 0, "7", "7"), lake_object(2, 5, "8")],
        "path string, content string, size long, modified timestamp",
    )
    sent = {6: "2", 7: "3", 8: "9", 9: "3"}  # the first one sent twice would be another message
    envelope = spark.createDataFrame([message(o, o, **{"CAD$": a}) for o, a in sent.items()] + [message(2, 0, partition=2, **{"CAD$": "8"}), message(9, 9, partition=3, **{"CAD$": "4"})], ENVELOPE)
    got = Counter((r["source"], r["partition"], int(r["amount_cad"])) for r in full_transaction_history(objects, envelope).collect())
    assert got == Counter([("lake", 0, 1)] * 2 + [("lake", 0, 2)] * 2 + [("topic", 0, 2), ("topic", 0, 3), ("topic", 0, 9), ("topic", 0, 3)]
                          + [("lake", 1, 7)] * 2 + [("topic", 2, 8), ("topic", 3, 4)])


def plain_fits(rows):
    """For every row with a mangled number, the known accounts that fit."""
    from fractions import Fraction

    def kind(t):
        return None if t is None else t.strip(" ").upper()

    known = {(n, kind(t)) for n, t in rows if n and n.isascii() and n.isdigit()}
    out = []
    for n, t in rows:
        if n and "E" in n.upper() and "." in n:
            mantissa, exponent = n.strip().upper().split("E")
            half = Fraction(10) ** (int(exponent) - len(mantissa.split(".")[1])) / 2
            fits = sorted(k for k, kt in known if kt == kind(t) and abs(int(k) - Fraction(mantissa) * Fraction(10) ** int(exponent)) <= half)
            out.append((n, len(fits), fits[0] if len(fits) == 1 else None))
    return Counter(out)
