"""Run many different generated queries in few Spark jobs, with their errors kept apart.

Models write the same query in many spellings.  Texts are read in an order that
brings such spellings together, and queries that mean the same run once.
"""

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import batched
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.operators.query_guard import as_subquery, check_body
from ledgerlake.session import ensure_checkpoint_dir

BATCH = 24  # queries in one job
AT_ONCE = 4  # jobs that run side by side: most of a small query's time is spent waiting
QUERIES = "query long, code string, status string, error string"


class Outcomes(NamedTuple):
    """queries: query, code, status ("ok", "rejected" or "error") and error of each distinct text; results: what was kept of those that ran.

    Texts that mean the same query share its number.
    """

    queries: DataFrame
    results: DataFrame


def _message(e: Exception) -> str:
    return str(e).strip() or type(e).__name__


def write_together(frames: dict[int, DataFrame], path: str) -> dict[int, str]:
    """Write all frames below `path` in one job; returns the errors of those that can't be computed.

    If the job fails, nothing of it is kept and each half is tried again, until
    the frames that fail are alone.
    """
    if not frames:
        return {}
    try:
        reduce(DataFrame.union, frames.values()).write.parquet(f"{path}/{uuid.uuid4().hex}")
        return {}
    except Exception as e:
        if len(frames) == 1:
            return {query: _message(e) for query in frames}
    items = list(frames.items())
    half = len(items) // 2
    return write_together(dict(items[:half]), path) | write_together(dict(items[half:]), path)


def run_queries(
    codes: DataFrame, view: str, keep: Callable[[int, DataFrame], DataFrame], schema: str, body: Callable[[str], str], batch: int = BATCH
) -> Outcomes:
    """Run each distinct text of the one column of `codes` if the guard lets it pass.

    `body(code)` is the query in a text.  `keep(number, result)` says what is
    kept of a query's result, as rows of `schema`.  Texts come from the cluster a
    partition at a time.  A null text counts as empty.
    """
    spark: SparkSession = codes.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/queries-{uuid.uuid4().hex}"

    def run(texts: tuple[tuple[int, str | None], ...]) -> list[tuple]:
        """Run some texts; returns their rows of `queries`."""
        rows: list[tuple] = []
        frames: dict[int, DataFrame] = {}
        again: dict[int, DataFrame] = {}
        meanings: dict[tuple, list[tuple[int, DataFrame]]] = {}
        for number, code in texts:
            query, first = body(code or ""), number
            reason = check_body(spark, query, view)
            status, error = ("rejected", reason) if reason else ("ok", None)
            if not reason:
                try:
                    result = spark.sql(as_subquery(query))
                    alike = meanings.setdefault((result.semanticHash(), *result.columns), [])
                    first = next((n for n, other in alike if other.sameSemantics(result)), number)
                    if first == number:
                        frames[number] = keep(number, result)
                        alike.append((number, result))
                    else:
                        again[number] = result
                except Exception as e:  # a name or type that doesn't fit: the query can't be planned
                    status, error = "error", _message(e)
            rows.append((number, first, code, status, error))
        errors: dict[int, str] = {}
        for some in batched(frames.items(), batch):
            errors |= write_together(dict(some), f"{folder}/results")
        # An error quotes its query, so every spelling of one that fails gets its own.
        failed = {number: keep(number, again[number]) for number, first, *_ in rows if first != number and first in errors}
        for number, frame in failed.items():
            errors |= write_together({number: frame}, f"{folder}/results")
        return [
            (number if number in failed else first, code, "error" if number in errors else status, errors.get(number, error))
            for number, first, code, status, error in rows
        ]

    spelling = F.regexp_replace(F.lower(codes[0]), "[^a-z0-9]", "")
    texts = ((number, code) for number, (code,) in enumerate(codes.distinct().orderBy(spelling).toLocalIterator()))
    with ThreadPoolExecutor(AT_ONCE) as pool:
        for some in batched(batched(texts, 4 * batch), AT_ONCE):
            done = [row for rows in pool.map(run, some) for row in rows]
            spark.createDataFrame(done, QUERIES).coalesce(1).write.mode("append").parquet(f"{folder}/queries")
    # Written even if empty, so that both tables can be read.
    spark.createDataFrame([], QUERIES).write.mode("append").parquet(f"{folder}/queries")
    spark.createDataFrame([], schema).write.parquet(f"{folder}/results/none")
    results = spark.read.schema(schema).option("recursiveFileLookup", True).parquet(f"{folder}/results")
    return Outcomes(spark.read.schema(QUERIES).parquet(f"{folder}/queries"), results)
