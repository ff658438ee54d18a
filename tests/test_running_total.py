"""The distributed running total equals a plain per-group cumulative sum."""

import random

from pyspark.sql import functions as F

from ledgerlake.operators.analyzers import running_total


def test_running_total_with_busy_group(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        group = "hot" if i % 3 else f"g{rnd.randint(0, 40)}"
        rows.append((group, rnd.randint(0, 50), i, rnd.randint(-500, 500)))
    df = spark.createDataFrame(rows, "g string, day int, seq long, v long").repartition(13)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "17")
    try:
        out = running_total(df, "g", ["day", "seq"], "v", "total", "g string, day int, seq long, v long, total long")
        got = {(r["g"], r["seq"]): r["total"] for r in out.collect()}
        assert out.select(F.spark_partition_id()).distinct().count() > 1
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    expected = {}
    running = {}
    for g, day, seq, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        running[g] = running.get(g, 0) + v
        expected[(g, seq)] = running[g]
    assert got == expected
