"""Spending summaries over the typed transaction table.

Every function takes *usable* transactions (account, date and amount all
present; see `messages.usable_transactions`) unless it says otherwise, and
returns a lazy DataFrame.  Sums are exact decimals, widened to
decimal(38,2).  Aggregations run as hash aggregates with a map-side partial
step, so an account or merchant that holds a large share of the rows never
concentrates raw rows in one task: each task pre-sums its share first.
Windows run only over pre-aggregated rows (one per account and day, or per
account and merchant), whose number per key is bounded by the calendar or
the merchant list, not by the data volume.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.fields import month_start, strip_blanks
from ledgerlake.operators.messages_sql import with_typed

MONEY = "decimal(38,2)"


def _money(c: Column) -> Column:
    return c.cast(MONEY)


def _debit_spend(amount: Column) -> Column:
    """Spending of one row: -amount for debits, 0 otherwise."""
    return F.when(amount < 0, -amount).otherwise(F.lit(0))


def normalized_account_type(c: Column) -> Column:
    """Account type with surrounding blanks removed and upper-cased."""
    return F.upper(strip_blanks(c))


def merchant_spending(txns: DataFrame) -> DataFrame:
    """Per merchant (exact text): spend on debits, debit count and credits total."""
    a = F.col("amount_cad")
    return (
        txns.where(F.col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(
            _money(F.sum(_debit_spend(a))).alias("spend"),
            F.count(F.when(a < 0, 1)).alias("debits"),
            _money(F.sum(F.when(a > 0, a).otherwise(F.lit(0)))).alias("credits_total"),
        )
    )


MERCHANT_SPENDING_SQL = with_typed("""
SELECT merchant,
       CAST(COALESCE(SUM(CASE WHEN amount_cad < 0 THEN -amount_cad END), 0) AS DECIMAL(38,2)) AS spend,
       COUNT(CASE WHEN amount_cad < 0 THEN 1 END) AS debits,
       CAST(COALESCE(SUM(CASE WHEN amount_cad > 0 THEN amount_cad END), 0) AS DECIMAL(38,2)) AS credits_total
FROM usable WHERE merchant IS NOT NULL GROUP BY merchant
""")


def monthly_account_summary(txns: DataFrame) -> DataFrame:
    """Per account and calendar month: debits (negative), credits, net and count."""
    a = F.col("amount_cad")
    return (
        txns.groupBy("account_number", month_start(F.col("txn_date")).alias("month"))
        .agg(
            _money(F.sum(F.when(a < 0, a).otherwise(F.lit(0)))).alias("debits"),
            _money(F.sum(F.when(a > 0, a).otherwise(F.lit(0)))).alias("credits"),
            _money(F.sum(a)).alias("net"),
            F.count(F.lit(1)).alias("txns"),
        )
    )


MONTHLY_ACCOUNT_SUMMARY_SQL = with_typed("""
SELECT account_number, CAST(date_trunc('month', txn_date) AS DATE) AS month,
       CAST(COALESCE(SUM(CASE WHEN amount_cad < 0 THEN amount_cad END), 0) AS DECIMAL(38,2)) AS debits,
       CAST(COALESCE(SUM(CASE WHEN amount_cad > 0 THEN amount_cad END), 0) AS DECIMAL(38,2)) AS credits,
       CAST(SUM(amount_cad) AS DECIMAL(38,2)) AS net,
       COUNT(*) AS txns
FROM usable GROUP BY ALL
""")


def daily_net_by_account_type(txns: DataFrame) -> DataFrame:
    """Per normalized account type and day: net amount and count."""
    t = normalized_account_type(F.col("account_type"))
    return (
        txns.where(t.isNotNull())
        .groupBy(t.alias("account_type"), "txn_date")
        .agg(_money(F.sum("amount_cad")).alias("net"), F.count(F.lit(1)).alias("txns"))
    )


DAILY_NET_BY_ACCOUNT_TYPE_SQL = with_typed(r"""
SELECT upper(regexp_replace(account_type, '^\s+|\s+$', '', 'g')) AS account_type, txn_date,
       CAST(SUM(amount_cad) AS DECIMAL(38,2)) AS net, COUNT(*) AS txns
FROM usable WHERE account_type IS NOT NULL GROUP BY ALL
""")


def account_merchant_spend(txns: DataFrame) -> DataFrame:
    """Spend per (account, merchant) over debits with a merchant."""
    return (
        txns.where((F.col("amount_cad") < 0) & F.col("merchant").isNotNull())
        .groupBy("account_number", "merchant")
        .agg(_money(F.sum(-F.col("amount_cad"))).alias("spend"))
    )


def top_merchants_per_account(txns: DataFrame, n: int = 3) -> DataFrame:
    """The `n` merchants each account spends most at (ties by merchant text).

    The ranking window runs over one row per (account, merchant), after the
    partial aggregation, so a busy account contributes one row per merchant.
    """
    w = Window.partitionBy("account_number").orderBy(F.col("spend").desc(), F.col("merchant").asc())
    ranked = account_merchant_spend(txns).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= n).select("account_number", F.col("rank").cast("int"), "merchant", "spend")


TOP_MERCHANTS_PER_ACCOUNT_SQL = with_typed("""
, spend AS (
  SELECT account_number, merchant, CAST(SUM(-amount_cad) AS DECIMAL(38,2)) AS spend
  FROM usable WHERE amount_cad < 0 AND merchant IS NOT NULL GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY account_number ORDER BY spend DESC, merchant ASC) AS rank FROM spend
)
SELECT account_number, CAST(rank AS INTEGER) AS rank, merchant, spend FROM ranked WHERE rank <= 3
""")


def account_activity_span(txns: DataFrame) -> DataFrame:
    """Per account: first and last transaction date, active days, transactions."""
    return txns.groupBy("account_number").agg(
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
        F.count_distinct("txn_date").cast("int").alias("active_days"),
        F.count(F.lit(1)).alias("txns"),
    )


ACCOUNT_ACTIVITY_SPAN_SQL = with_typed("""
SELECT account_number, MIN(txn_date) AS first_date, MAX(txn_date) AS last_date,
       CAST(COUNT(DISTINCT txn_date) AS INTEGER) AS active_days, COUNT(*) AS txns
FROM usable GROUP BY account_number
""")


def merchant_monthly_trend(txns: DataFrame) -> DataFrame:
    """Monthly spend per merchant and the change from the preceding calendar month.

    `prev_spend` comes from the previous row of the merchant's months only
    when that row is the immediately preceding calendar month.
    """
    monthly = (
        txns.where((F.col("amount_cad") < 0) & F.col("merchant").isNotNull())
        .groupBy("merchant", month_start(F.col("txn_date")).alias("month"))
        .agg(_money(F.sum(-F.col("amount_cad"))).alias("spend"))
    )
    w = Window.partitionBy("merchant").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev = F.when(prev_month == F.add_months(F.col("month"), -1), F.lag("spend").over(w))
    out = monthly.withColumn("prev_spend", prev)
    return out.select(
        "merchant", "month", "spend", "prev_spend", _money(F.col("spend") - F.col("prev_spend")).alias("change")
    )


MERCHANT_MONTHLY_TREND_SQL = with_typed("""
, m AS (
  SELECT merchant, CAST(date_trunc('month', txn_date) AS DATE) AS month,
         CAST(SUM(-amount_cad) AS DECIMAL(38,2)) AS spend
  FROM usable WHERE amount_cad < 0 AND merchant IS NOT NULL GROUP BY ALL
)
SELECT a.merchant, a.month, a.spend, b.spend AS prev_spend, CAST(a.spend - b.spend AS DECIMAL(38,2)) AS change
FROM m a LEFT JOIN m b ON a.merchant = b.merchant AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
""")


def rolling_30day_spend(txns: DataFrame, days: int = 30) -> DataFrame:
    """For each account and each day it is active: spend and count over the trailing `days` days.

    Rows are first summed per (account, day); the range window then runs
    over at most one row per calendar day of an account.
    """
    a = F.col("amount_cad")
    daily = txns.groupBy("account_number", "txn_date").agg(
        F.sum(_debit_spend(a)).alias("day_spend"), F.count(F.lit(1)).alias("day_txns")
    )
    w = (
        Window.partitionBy("account_number")
        .orderBy(F.unix_date(F.col("txn_date")))
        .rangeBetween(-(days - 1), 0)
    )
    return daily.select(
        "account_number",
        "txn_date",
        _money(F.sum("day_spend").over(w)).alias("spend_30d"),
        F.sum("day_txns").over(w).cast("bigint").alias("txns_30d"),
    )


ROLLING_30DAY_SPEND_SQL = with_typed("""
, d AS (
  SELECT account_number, txn_date,
         COALESCE(SUM(CASE WHEN amount_cad < 0 THEN -amount_cad END), 0) AS day_spend, COUNT(*) AS day_txns
  FROM usable GROUP BY ALL
)
SELECT a.account_number, a.txn_date, CAST(SUM(b.day_spend) AS DECIMAL(38,2)) AS spend_30d,
       CAST(SUM(b.day_txns) AS BIGINT) AS txns_30d
FROM d a JOIN d b ON a.account_number = b.account_number
  AND b.txn_date BETWEEN a.txn_date - INTERVAL 29 DAY AND a.txn_date
GROUP BY a.account_number, a.txn_date
""")


def merchant_share_of_account(txns: DataFrame) -> DataFrame:
    """Each merchant's share of an account's spending (shares sum to 1 per account)."""
    spend = account_merchant_spend(txns).where(F.col("spend") > 0)
    total = F.sum("spend").over(Window.partitionBy("account_number"))
    return spend.select(
        "account_number", "merchant", "spend", (F.col("spend").cast("double") / total.cast("double")).alias("share")
    )


MERCHANT_SHARE_OF_ACCOUNT_SQL = with_typed("""
, s AS (
  SELECT account_number, merchant, CAST(SUM(-amount_cad) AS DECIMAL(38,2)) AS spend
  FROM usable WHERE amount_cad < 0 AND merchant IS NOT NULL GROUP BY ALL
)
SELECT account_number, merchant, spend,
       CAST(spend AS DOUBLE) / CAST(SUM(spend) OVER (PARTITION BY account_number) AS DOUBLE) AS share
FROM s WHERE spend > 0
""")


def weekday_spending(txns: DataFrame) -> DataFrame:
    """Per normalized account type and ISO weekday (1 Monday .. 7 Sunday): spend and debits."""
    t = normalized_account_type(F.col("account_type"))
    return (
        txns.where(t.isNotNull() & (F.col("amount_cad") < 0))
        .groupBy(t.alias("account_type"), (F.weekday("txn_date") + 1).cast("int").alias("weekday"))
        .agg(_money(F.sum(-F.col("amount_cad"))).alias("spend"), F.count(F.lit(1)).alias("debits"))
    )


WEEKDAY_SPENDING_SQL = with_typed(r"""
SELECT upper(regexp_replace(account_type, '^\s+|\s+$', '', 'g')) AS account_type,
       CAST(isodow(txn_date) AS INTEGER) AS weekday,
       CAST(SUM(-amount_cad) AS DECIMAL(38,2)) AS spend, COUNT(*) AS debits
FROM usable WHERE account_type IS NOT NULL AND amount_cad < 0 GROUP BY ALL
""")


def implied_fx_rates(typed: DataFrame) -> DataFrame:
    """Mean CAD/USD ratio per day over typed rows that carry both amounts (non-zero)."""
    c, u = F.col("amount_cad"), F.col("amount_usd")
    rows = typed.where(F.col("txn_date").isNotNull() & c.isNotNull() & u.isNotNull() & (c != 0) & (u != 0))
    return rows.groupBy("txn_date").agg(
        F.avg(c.cast("double") / u.cast("double")).alias("rate"), F.count(F.lit(1)).alias("pairs")
    )


IMPLIED_FX_RATES_SQL = with_typed("""
SELECT txn_date, AVG(CAST(amount_cad AS DOUBLE) / CAST(amount_usd AS DOUBLE)) AS rate, COUNT(*) AS pairs
FROM typed WHERE txn_date IS NOT NULL AND amount_cad <> 0 AND amount_usd <> 0 GROUP BY txn_date
""")


def dormant_accounts(txns: DataFrame, cutoff: dt.date = dt.date(2024, 12, 31), idle_days: int = 90) -> DataFrame:
    """Accounts with no transaction in the `idle_days` days up to `cutoff`.

    Transactions after the cut-off are ignored.
    """
    cut = F.lit(cutoff)
    last = txns.where(F.col("txn_date") <= cut).groupBy("account_number").agg(F.max("txn_date").alias("last_date"))
    return last.where(F.col("last_date") < F.date_sub(cut, idle_days - 1)).select(
        "account_number", "last_date", F.datediff(cut, F.col("last_date")).cast("int").alias("days_idle")
    )


DORMANT_ACCOUNTS_SQL = with_typed("""
SELECT account_number, MAX(txn_date) AS last_date, CAST(DATE '2024-12-31' - MAX(txn_date) AS INTEGER) AS days_idle
FROM usable WHERE txn_date <= DATE '2024-12-31' GROUP BY account_number
HAVING MAX(txn_date) < DATE '2024-10-03'
""")
