"""Jobs that fit models over the transactions and questions."""

from pyspark.sql import DataFrame, SparkSession

from ledgerlake.operators import models
from ledgerlake.plans.spending import usable
from ledgerlake.sources.tables import read_table


def spending_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.spending_forecast(usable(spark, data_dir))


def account_spend_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.account_spend_clusters(usable(spark, data_dir, "merchant"))


def question_intent_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.question_intent_model(read_table(spark, data_dir, "questions"), read_table(spark, data_dir, "completions"))


def merchant_kind_spending(spark: SparkSession, data_dir: str) -> DataFrame:
    return models.merchant_kind_spending(usable(spark, data_dir, "merchant"))
