"""Filters and previews over the typed transaction table."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.functions.fields import parse_amount, parse_legacy_amount
from ledgerlake.operators.messages_sql import with_typed
from ledgerlake.schema import AMOUNT


def _amount(df: DataFrame, amount: str, legacy_truncate: bool):
    """The amount to compare: a typed decimal column, or raw text parsed on the fly.

    With `legacy_truncate`, raw text is truncated to whole dollars as a
    Spark 3.5 job did when it compared the text with an integer.
    """
    c = F.col(f"`{amount}`")
    if legacy_truncate:
        return parse_legacy_amount(c)
    if isinstance(df.schema[amount].dataType, T.StringType):
        return parse_amount(c)
    return c


def filter_credits(df: DataFrame, amount: str = "amount_cad", legacy_truncate: bool = False) -> DataFrame:
    """Rows with a positive amount, all columns kept; NULL or unparseable amounts drop out.

    `amount` may name a typed decimal column or raw text such as `CAD$`.
    """
    return df.where(_amount(df, amount, legacy_truncate) > 0)


def filter_amount_above(
    df: DataFrame, threshold: float | str | Decimal = 10, amount: str = "amount_cad", legacy_truncate: bool = False
) -> DataFrame:
    """Rows with amount strictly above `threshold` dollars (signed: debits never qualify)."""
    return df.where(_amount(df, amount, legacy_truncate) > F.lit(Decimal(str(threshold))).cast(AMOUNT))


FILTER_AMOUNT_ABOVE_SQL = with_typed("SELECT * FROM typed WHERE amount_cad > 10")


def preview(df: DataFrame, n: int = 20, order_by: list[str] | None = None) -> DataFrame:
    """The first `n` rows; with `order_by` the set is fixed (a top-n sort, no full sort)."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


PREVIEW_TRANSACTIONS_SQL = with_typed('SELECT * FROM typed ORDER BY topic, "partition", "offset" LIMIT 20')
