"""Library functions used directly: credit filters, lake reads, landed file offsets."""

import json
import os
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlake.operators.transactions import filter_amount_above, filter_credits
from ledgerlake.sources.lake import read_lake


def test_credit_filters_on_raw_and_typed(spark):
    raw = spark.createDataFrame([("111.87",), ("0.68",), ("-4",), ("9400",), ("N/A",), ("",)], "`CAD$` string")
    assert sorted(r[0] for r in filter_credits(raw, "CAD$").collect()) == ["0.68", "111.87", "9400"]
    assert sorted(r[0] for r in filter_credits(raw, "CAD$", legacy_truncate=True).collect()) == ["111.87", "9400"]
    assert sorted(r[0] for r in filter_amount_above(raw, 10, "CAD$").collect()) == ["111.87", "9400"]
    typed = spark.createDataFrame([(Decimal("10.00"),), (Decimal("10.01"),), (None,)], "amount_cad decimal(18,2)")
    assert [r[0] for r in filter_amount_above(typed, 10).collect()] == [Decimal("10.01")]


def test_read_lake_partition_pruning(spark, scratch_dir, capsys):
    for topic, part in (("t1", 0), ("t1", 1), ("t2", 0)):
        folder = os.path.join(scratch_dir, topic, f"partition={part}")
        os.makedirs(folder)
        with open(os.path.join(folder, f"{topic}+{part}+0000000000.json"), "w") as f:
            f.write(json.dumps({"CAD$": "1.00", "Account Type": "Visa"}) + "\n")
    df = read_lake(spark, scratch_dir)
    assert sorted((r["topic"], r["partition"]) for r in df.collect()) == [("t1", 0), ("t1", 1), ("t2", 0)]
    one = df.where(F.col("partition") == 1)
    capsys.readouterr()
    one.explain("formatted")
    assert "PartitionFilters: [isnotnull(partition" in capsys.readouterr().out
    assert one.count() == 1


def test_list_objects(spark, scratch_dir):
    from ledgerlake.sources.lake import list_objects

    folder = os.path.join(scratch_dir, "t", "partition=0")
    os.makedirs(folder)
    for i in range(3):
        with open(os.path.join(folder, f"t+0+{i:010d}.json"), "w") as f:
            f.write("{}" * (i + 1))
    rows = sorted((os.path.basename(r["path"]), r["size"]) for r in list_objects(spark, scratch_dir).collect())
    assert rows == [("t+0+0000000000.json", 2), ("t+0+0000000001.json", 4), ("t+0+0000000002.json", 6)]
