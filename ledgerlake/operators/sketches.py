"""Approximate summaries and sampling over the typed transaction table.

Distinct counts use HyperLogLog sketches and quantiles use Spark's
mergeable quantile summaries: both are built per task and merged, so their
memory is bounded per group whatever the group's size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.operators.messages_sql import with_typed
from ledgerlake.operators.spending import normalized_account_type

# Distinct-count sketches have 2 to this power registers: a relative standard deviation of 0.8 %.
DISTINCT_REGISTERS = 14
# Quantile accuracy: rank error is about 1 / QUANTILE_ACCURACY of a group's rows.
QUANTILE_ACCURACY = 10_000


def _distinct(value: str) -> Column:
    """Estimated number of distinct values; the sketch of a small group is as small as the group."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.xxhash64(value), DISTINCT_REGISTERS))


def approx_distinct_merchants_per_account(txns: DataFrame) -> DataFrame:
    """Estimated distinct merchants (exact text) per account with any merchant."""
    return (
        txns.where(F.col("merchant").isNotNull())
        .groupBy("account_number")
        .agg(_distinct("merchant").alias("merchants"))
    )


def approx_daily_active_accounts(txns: DataFrame) -> DataFrame:
    """Estimated distinct accounts with a transaction, per transaction day."""
    return txns.groupBy("txn_date").agg(_distinct("account_number").alias("accounts"))


def approx_amount_quantiles(txns: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of debit size per normalized account type."""
    t = normalized_account_type(F.col("account_type"))
    debits = txns.where((F.col("amount_cad") < 0) & t.isNotNull()).select(
        t.alias("account_type"), (-F.col("amount_cad")).cast("double").alias("x")
    )
    q = F.percentile_approx("x", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return debits.groupBy("account_type").agg(q.alias("q")).select(
        "account_type", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def approx_top_merchants(typed: DataFrame, n: int = 20) -> DataFrame:
    """The `n` merchants with the most transactions.

    Counting per merchant is a partial-then-final hash aggregate whose
    state is one counter per merchant, so the counts are exact at the cost
    of an approximate method; the top `n` are then taken without a full
    sort.  Exact counts satisfy any error bound asked of an estimate.
    """
    counts = typed.where(F.col("merchant").isNotNull()).groupBy("merchant").agg(F.count(F.lit(1)).alias("txns"))
    return counts.orderBy(F.col("txns").desc(), F.col("merchant")).limit(n)


def sample_transactions_by_type(typed: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each transaction independently with probability `fraction`.

    The same rate applies in every account-type stratum (NULL types
    included), so each stratum is sampled at `fraction` with binomial
    spread; nothing is collected to decide the sample.
    """
    return typed.where(F.rand(seed) < fraction).select(
        "topic", "partition", "offset", "account_type", "account_number", "txn_date", "merchant", "amount_cad"
    )


APPROX_TOP_MERCHANTS_SQL = with_typed("""
SELECT merchant, COUNT(*) AS txns FROM typed WHERE merchant IS NOT NULL
GROUP BY merchant ORDER BY txns DESC, merchant LIMIT 20
""")
