"""Run callers' analyses over one view of the transactions, each failing on its own.

An analysis is a function that somebody else wrote.  It sees only the columns of
the view, its result is kept as a table, and an error in it becomes a row of the
summary instead of ending the run.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: What analyses see of the transactions.
SHOWN_COLUMNS = ("account_number", "account_type", "amount_cad", "merchant", "txn_date")

# Results of so many rows at most are put together before they go back to Spark.
RESULT_ROWS = 10_000

Batches = Iterator[pd.DataFrame]


@dataclass(frozen=True)
class Analysis:
    """One caller's function.

    Without `schema`, `function(view)` gets the whole table as a DataFrame and
    returns one.  With `schema`, the columns of its result, it is called for
    each account (rows without a number are one account) as `function(account,
    batches)`, where `batches` yields all its rows as pandas frames of bounded
    size, and yields pandas frames itself.

    `combine(account, batches)` turns results for parts of an account into that
    for the whole.  With it, an account that holds a large share of all rows is
    worked on by many tasks at once; without it, its rows stream through one.

    `amount` names the result's column that the summary adds up.
    """

    name: str
    function: Callable
    schema: str | None = None
    combine: Callable | None = None
    amount: str = "amount_cad"


def _stretches(frames: Batches, gaps: dict[str, str]) -> Iterator[tuple[str | None, pd.DataFrame]]:
    """(account, rows) for each stretch of rows of one account in frames that are sorted by `_account`."""
    for frame in frames:
        if frame.empty:
            continue
        codes, accounts = pd.factorize(frame.pop("_account"))
        missing = {c: frame.pop(gap) for c, gap in gaps.items()}
        ends = [*(np.flatnonzero(np.diff(codes)) + 1), len(frame)]
        for start, end in zip([0, *ends], ends):
            rows = frame.iloc[start:end].reset_index(drop=True)
            for c, gap in missing.items():
                null = gap.to_numpy()[start:end]
                if null.any():
                    rows[c] = rows[c].astype(object).mask(null, None) if rows[c].dtype == bool else rows[c].astype("float64").mask(null)
            yield (None if codes[start] < 0 else accounts[codes[start]]), rows


def _joined(results: Iterator[tuple[str | None, pd.DataFrame]], columns: list[str]) -> Batches:
    """Results with their account beside them, those with the same columns and types put together."""
    held, size = [], 0

    def together() -> pd.DataFrame:
        frame = pd.concat([r for _, r in held], ignore_index=True)
        accounts = np.array([account for account, _ in held], dtype=object)
        return frame.assign(_account=accounts.repeat([len(r) for _, r in held]))[columns]

    for account, result in results:
        kinds = result.dtypes
        if held and (size >= RESULT_ROWS or not kinds.equals(held_kinds)):
            yield together()
            held, size = [], 0
        held_kinds = kinds
        held.append((account, result.copy()))  # the function may go on to fill the same frame
        size += len(result) + 1
    if held:
        yield together()


def _by_account(rows: DataFrame, function: Callable, schema: T.StructType) -> DataFrame:
    """Call `function(account, batches)` for each account in each partition; the account stays beside its results.

    Handing accounts over one by one takes Spark longer than most functions
    need for an account with few rows.  So sorted rows are handed over, and are
    parted by account here.
    """
    # A null would change the pandas type of whole numbers and booleans for the other accounts in a frame.
    whole = [f.name for f in rows.schema if f.nullable and isinstance(f.dataType, (T.IntegralType, T.BooleanType))]
    gaps = {c: f"_no_{c}" for c in whole}
    filled = {c: F.coalesce(c, F.lit(0).cast(rows.schema[c].dataType)) for c in whole}
    rows = rows.select("*", *[F.col(c).isNull().alias(gap) for c, gap in gaps.items()]).withColumns(filled)

    def call(frames: Batches) -> Batches:
        accounts = groupby(_stretches(frames, gaps), key=itemgetter(0))
        results = ((account, result) for account, stretches in accounts for result in function(account, map(itemgetter(1), stretches)))
        return _joined(results, schema.names)

    return rows.sortWithinPartitions("_account").mapInPandas(call, schema)


def result_of(view: DataFrame, analysis: Analysis) -> DataFrame:
    """The analysis' result rows, not yet computed."""
    if analysis.schema is None:
        return analysis.function(view)
    schema = T.StructType([*T.StructType.fromDDL(analysis.schema).fields, T.StructField("_account", T.StringType())])
    rows = view.withColumn("_account", F.col("account_number").cast("string"))
    if not analysis.combine:
        return _by_account(rows.repartition("_account"), analysis.function, schema).drop("_account")
    # Each task gets a range of accounts; one with very many rows goes on over several tasks.
    tasks = int(view.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = rows.withColumn("_row", F.monotonically_increasing_id()).repartitionByRange(tasks, "_account", "_row").drop("_row")
    found = _by_account(ranges, analysis.function, schema)
    return _by_account(found.repartition("_account"), analysis.combine, schema).drop("_account")


def result_path(target: str, name: str) -> str:
    """Where `run_analyzers` keeps the result rows of an analysis."""
    return f"{target.rstrip('/')}/{quote(name, safe='')}"


def run_analyzers(view: DataFrame, analyses: Iterable[Analysis], target: str) -> DataFrame:
    """Run every analysis over `view` and write its result as a table of its own under `target`, a new folder.

    Returns a row for each: analyzer, status ("ok" or "failed"), result_rows,
    result_amount (0 for an empty result, null if the result has no such
    column) and error.  Nothing is written for an analysis that failed.
    """
    analyses = list(analyses)
    if len({a.name for a in analyses}) < len(analyses):
        raise ValueError("two analyses have the same name")
    spark, summaries = view.sparkSession, []
    for analysis in analyses:
        name = F.lit(analysis.name).alias("analyzer")
        path = result_path(target, analysis.name)
        try:
            result_of(view, analysis).write.parquet(path)
            result = spark.read.parquet(path)
            has_amount = analysis.amount in result.columns
            amount = F.coalesce(F.sum(analysis.amount), F.lit(0)) if has_amount else F.lit(None)
            summary = result.agg(F.count(F.lit(1)).alias("result_rows"), amount.cast("decimal(38,2)").alias("result_amount"))
            summaries.append(summary.select(name, F.lit("ok").alias("status"), "*", F.lit(None).cast("string").alias("error")))
        except Exception as e:  # whatever a caller's function raises, on the driver or in a task
            row = (analysis.name, "failed", None, None, str(e).strip() or type(e).__name__)
            summaries.append(spark.createDataFrame([row], "analyzer string, status string, result_rows long, result_amount decimal(38,2), error string"))
    return reduce(DataFrame.unionByName, summaries)


def credits(view: DataFrame) -> DataFrame:
    """Every transaction that brought money in."""
    return view.where(F.col("amount_cad") > 0)


def account_total(account: str | None, batches: Batches) -> Batches:
    """An account's amounts added up; 0 if it has none."""
    total = sum((b["amount_cad"].dropna().sum() for b in batches), Decimal(0))
    yield pd.DataFrame({"account_number": [account], "total": [total]})


def summed_totals(account: str | None, batches: Batches) -> Batches:
    """One total from those of an account's parts."""
    yield pd.DataFrame({"account_number": [account], "total": [sum((b["total"].sum() for b in batches), Decimal(0))]})


def memo_search(view: DataFrame) -> DataFrame:
    """Transactions with a memo; fails wherever memos aren't shown."""
    return view.where(F.col("memo").isNotNull())


ACCOUNT_TOTALS = Analysis("account_totals", account_total, "account_number string, total decimal(38,2)", summed_totals, "total")
SUPPLIED = (Analysis("credits", credits), ACCOUNT_TOTALS, Analysis("memo_search", memo_search))
