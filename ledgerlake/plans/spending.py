"""Jobs over the typed transaction table read from the topic."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import analyzers, graphs, patterns, sketches, spending
from ledgerlake.operators.messages import typed_transactions, usable_transactions
from ledgerlake.schema import TYPED_COLUMNS
from ledgerlake.sources.tables import read_table


def typed(spark: SparkSession, data_dir: str, columns: Iterable[str] = TYPED_COLUMNS) -> DataFrame:
    """The typed transaction table of every distinct parsed message; only the fields behind `columns` are decoded."""
    return typed_transactions(read_table(spark, data_dir, "topic_messages"), columns=columns)


def usable(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    """Typed transactions with account, date and amount present; of the other fields only those asked for."""
    return usable_transactions(typed(spark, data_dir, ["account_number", "txn_date", "amount_cad", *more]))


def merchant_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.merchant_spending(usable(spark, data_dir, "merchant"))


def monthly_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.monthly_account_summary(usable(spark, data_dir))


def daily_net_by_account_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.daily_net_by_account_type(usable(spark, data_dir, "account_type"))


def top_merchants_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.top_merchants_per_account(usable(spark, data_dir, "merchant"))


def account_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.account_activity_span(usable(spark, data_dir))


def merchant_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.merchant_monthly_trend(usable(spark, data_dir, "merchant"))


def rolling_30day_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.rolling_30day_spend(usable(spark, data_dir))


def merchant_share_of_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.merchant_share_of_account(usable(spark, data_dir, "merchant"))


def weekday_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.weekday_spending(usable(spark, data_dir, "account_type"))


def implied_fx_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.implied_fx_rates(typed(spark, data_dir, ["txn_date", "amount_cad", "amount_usd"]))


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spending.dormant_accounts(usable(spark, data_dir))


def duplicate_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.duplicate_charges(usable(spark, data_dir, "merchant"))


def recurring_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.recurring_payments(usable(spark, data_dir, "merchant"))


def transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.transfer_pairs(usable(spark, data_dir, "memo"))


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.refund_matching(usable(spark, data_dir, "merchant"))


def unusual_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.unusual_amounts(usable(spark, data_dir))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return analyzers.running_balance(usable(spark, data_dir))


def approx_distinct_merchants_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_distinct_merchants_per_account(usable(spark, data_dir, "merchant"))


def approx_daily_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_daily_active_accounts(usable(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_amount_quantiles(usable(spark, data_dir, "account_type"))


def approx_top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.approx_top_merchants(typed(spark, data_dir, ["merchant"]))


def sample_transactions_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return sketches.sample_transactions_by_type(typed(spark, data_dir, ["account_type", "account_number", "txn_date", "merchant", "amount_cad"]))


def transfer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.transfer_groups(usable(spark, data_dir, "memo"))


def merchant_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.merchant_name_variants(typed(spark, data_dir, ["merchant"]))


def merchant_name_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return graphs.merchant_name_clusters(typed(spark, data_dir, ["merchant"]))


def transfer_unmatched_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return patterns.transfer_unmatched_legs(usable(spark, data_dir, "memo"))
