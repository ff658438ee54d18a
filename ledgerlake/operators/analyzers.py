"""Running totals: a distributed ordered scan, and the balance of each account by it."""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.messages_sql import with_typed
from ledgerlake.session import ensure_checkpoint_dir


def running_total(
    df: DataFrame,
    group: str,
    order: list[str],
    value: str,
    out: str,
    schema: str,
) -> DataFrame:
    """Running sum of integer `value` within `group` in `order`, as a distributed scan.

    A window partitioned by `group` would put a whole group into one task,
    and one account may hold a large share of all rows.  Instead the rows
    are range-partitioned on (group, order), which splits a busy group over
    several sorted partitions, and checkpointed so partition ids stay fixed.
    A small table then gives, for the first group of each partition, the
    sum carried over from earlier partitions (one number per partition),
    and a pandas scan adds it while summing each partition in order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    keys = [group, *order]
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered = ordered.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)

    totals = ordered.groupBy("_pid", group).agg(F.sum(value).alias("_t"))
    firsts = totals.groupBy("_pid").agg(F.min(group).alias("_first"))
    earlier = totals.select(F.col("_pid").alias("_q"), F.col(group).alias("_g"), "_t")
    carry = (
        firsts.join(earlier, (F.col("_first") == F.col("_g")) & (F.col("_q") < F.col("_pid")))
        .groupBy("_pid")
        .agg(F.sum("_t").alias("_carry"))
    )
    # One row per partition at most: bounded by the partition count.
    carried = {int(r["_pid"]): int(r["_carry"]) for r in carry.collect()}

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        prev_group = None
        running = 0
        for pdf in batches:
            if pdf.empty:
                continue
            if prev_group is None:
                prev_group = pdf[group].iloc[0]
                running = carried.get(int(pdf["_pid"].iloc[0]), 0)
            g = pdf[group]
            starts = g.ne(g.shift())
            starts.iloc[0] = g.iloc[0] != prev_group
            run_id = starts.cumsum()
            sums = pdf[value].astype("int64").groupby(run_id).cumsum()
            if not starts.iloc[0]:
                sums = sums.where(run_id != 0, sums + running)
            pdf[out] = sums.astype("int64")
            prev_group = g.iloc[-1]
            running = int(pdf[out].iloc[-1])
            yield pdf.drop(columns=["_pid"])

    return ordered.mapInPandas(scan, schema)


def running_balance(txns: DataFrame) -> DataFrame:
    """Running balance in cents per account, by (txn_date, topic, partition, offset)."""
    rows = txns.select(
        "topic",
        "partition",
        "offset",
        "account_number",
        "txn_date",
        "amount_cad",
        (F.col("amount_cad") * 100).cast("bigint").alias("cents"),
    )
    schema = (
        "topic string, partition int, offset bigint, account_number string, txn_date date, "
        "amount_cad decimal(18,2), cents bigint, balance_cents bigint"
    )
    scanned = running_total(
        rows, "account_number", ["txn_date", "topic", "partition", "offset"], "cents", "balance_cents", schema
    )
    return scanned.drop("cents")


RUNNING_BALANCE_SQL = with_typed("""
SELECT topic, "partition", "offset", account_number, txn_date, amount_cad,
       CAST(SUM(CAST(amount_cad * 100 AS BIGINT)) OVER (
         PARTITION BY account_number ORDER BY txn_date, topic, "partition", "offset"
         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance_cents
FROM usable
""")
