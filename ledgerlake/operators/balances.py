"""What the balances printed on statements tell: missing statements and what all accounts are worth."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.operators.statements import duplicate_statement_files, statement_transactions, typed_statement_records

SUM = "decimal(38,2)"


def statement_gaps(lines: DataFrame) -> DataFrame:
    """Statement files that open at another balance than the account's file before them closed at.

    A file's opening is the balance of its first record without that record's
    amount, its closing the balance of the last one.  An account's files follow
    each other by their first date, then by name; `missing_amount` is what
    happened in between.  Of copied files the first name counts.  Files without
    a date, or with no or several account numbers, are left out.

    Records are reduced to one row per file before anything is put in order.
    """
    copies = duplicate_statement_files(lines).where("file_name != group_first").select("file_name")
    records = typed_statement_records(lines.join(copies, "file_name", "left_anti"))
    files = records.groupBy("file_name").agg(
        F.min("txn_date").alias("first_date"), F.min("account_number").alias("account_number"), F.max("account_number").alias("_other"),
        F.min_by(F.struct((F.col("balance") - F.col("amount_cad")).alias("at")), "line_no")["at"].alias("opening"),
        F.max_by(F.struct(F.col("balance").alias("at")), "line_no")["at"].alias("closing"),
    ).where("account_number = _other and first_date is not null")
    in_order = Window.partitionBy("account_number").orderBy("first_date", "file_name")
    files = files.withColumns({"previous_file": F.lag("file_name").over(in_order), "_closed": F.lag("closing").over(in_order)})
    missing = (F.col("opening") - F.col("_closed")).cast(SUM)
    return files.select("file_name", "previous_file", "account_number", "first_date", missing.alias("missing_amount")).where("missing_amount != 0")


def net_worth_by_day(lines: DataFrame) -> DataFrame:
    """Assets, debts and net worth of all accounts on each day from the first to the last transaction.

    An account counts from its first record on, with the balance of its latest
    record: that with the largest date, then line number, then balance.

    Each account's balances become changes of the total on the days they happen,
    so accounts are never multiplied by days; only one row per day is put in order.
    """
    records = statement_transactions(lines).where("account_number is not null and txn_date is not null and balance is not null")
    closing = records.groupBy("account_number", "txn_date").agg(F.max(F.struct("line_no", "balance"))["balance"].alias("balance"))
    before = F.lag("balance").over(Window.partitionBy("account_number").orderBy("txn_date"))
    closing = closing.withColumn("_before", before)
    zero = F.lit(0).cast("decimal(18,2)")

    def change(side: Callable[..., Column]) -> Column:
        return F.sum(side(F.col("balance"), zero) - side(F.coalesce("_before", zero), zero))

    days = closing.groupBy("txn_date").agg(F.count_if(F.col("_before").isNull()).alias("accounts"), change(F.greatest).alias("assets"), change(F.least).alias("debts"))
    by_day = Window.orderBy("txn_date")  # of at most one row per calendar day
    totals = [F.sum(c).over(by_day).cast(kind).alias(c) for c, kind in (("accounts", "bigint"), ("assets", SUM), ("debts", SUM))]
    until = F.coalesce(F.date_sub(F.lead("txn_date").over(by_day), 1), F.col("txn_date"))
    days = days.select("txn_date", until.alias("_until"), *totals)
    return days.select(F.explode(F.sequence("txn_date", "_until")).alias("day"), "accounts", "assets", "debts", (F.col("assets") + F.col("debts")).cast(SUM).alias("net_worth"))
