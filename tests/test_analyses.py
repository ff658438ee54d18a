"""Callers' analyses over one view: whole table and by account, failures apart, results kept."""

from collections.abc import Iterator
from decimal import Decimal

import pandas as pd
import pytest

from ledgerlake.operators.analyses import ACCOUNT_TOTALS, SUPPLIED, Analysis, account_total, result_path, run_analyzers
from ledgerlake.plans import lake as lake_jobs
from tests.conftest import sf_dir

VIEW = "account_number string, account_type string, amount_cad decimal(18,2), merchant string, txn_date date"


def _view(spark, rows):
    return spark.createDataFrame([(a, None, None if x is None else Decimal(x), "m", None) for a, x in rows], VIEW)


def test_supplied_analyses_and_their_tables(spark, scratch_dir):
    rows = [("1", "2.50"), ("1", "-1"), ("2", None), (None, "4"), (None, "1"), ("1", None)]
    got = {r["analyzer"]: tuple(r)[1:] for r in run_analyzers(_view(spark, rows), SUPPLIED, scratch_dir + "/results").collect()}
    assert got["credits"] == ("ok", 3, Decimal("7.50"), None)
    assert got["account_totals"] == ("ok", 3, Decimal("6.50"), None)
    assert got["memo_search"][:3] == ("failed", None, None) and "memo" in got["memo_search"][3]
    totals = {tuple(r) for r in spark.read.parquet(result_path(scratch_dir + "/results", "account_totals")).collect()}
    assert totals == {("1", Decimal("1.50")), ("2", Decimal("0.00")), (None, Decimal("5.00"))}
    nothing = run_analyzers(_view(spark, []), SUPPLIED, scratch_dir + "/none").collect()
    assert sorted(tuple(r)[:4] for r in nothing)[:2] == [("account_totals", "ok", 0, Decimal(0)), ("credits", "ok", 0, Decimal(0))]


def test_a_common_account_is_shared_out_and_errors_in_tasks_are_kept_apart(spark, scratch_dir):
    rows = [("big", "1")] * 3000 + [(str(i), "2") for i in range(50)]
    view = _view(spark, rows).repartition(7)

    def parts(account, batches: Iterator[pd.DataFrame]):
        yield pd.DataFrame({"account_number": [account], "rows": [sum(len(b) for b in batches)]})

    def broken(account, batches):
        raise RuntimeError(f"made to fail for {account}")
        yield

    kind = "account_number string, rows long"
    analyses = [
        Analysis("one task/each", parts, kind, amount="rows"),
        Analysis("pieces", parts, kind, combine=lambda account, batches: batches, amount="rows"),
        Analysis("broken", broken, kind),
        Analysis("no table", lambda view: None),
        Analysis("no amount", lambda view: view.select("merchant").distinct()),
        ACCOUNT_TOTALS,
    ]
    got = {r["analyzer"]: r for r in run_analyzers(view, analyses, scratch_dir + "/results").collect()}
    assert (got["one task/each"]["result_rows"], got["one task/each"]["result_amount"]) == (51, Decimal(3050))
    assert got["pieces"]["result_rows"] > 51 and got["pieces"]["result_amount"] == Decimal(3050)
    assert got["broken"]["status"] == "failed" and "made to fail" in got["broken"]["error"]
    assert got["no table"]["status"] == "failed" and got["no amount"]["result_amount"] is None and got["no amount"]["result_rows"] == 1
    assert (got["account_totals"]["result_rows"], got["account_totals"]["result_amount"]) == (51, Decimal(3100))
    with pytest.raises(ValueError):
        run_analyzers(view, [ACCOUNT_TOTALS, Analysis("account_totals", account_total)], scratch_dir + "/twice")


def _kept(account, batches):
    return batches


def test_accounts_with_few_rows_are_not_taken_apart(spark, scratch_dir):
    view = _view(spark, [(str(i), "1") for i in range(200)] * 5).repartition(7)

    def count(account, batches):
        yield pd.DataFrame({"account_number": [account], "rows": [sum(len(b) for b in batches)]})

    pieces = Analysis("pieces", count, "account_number string, rows long", _kept, "rows")
    got = run_analyzers(view, [pieces], scratch_dir + "/results").first()
    borders = int(spark.conf.get("spark.sql.shuffle.partitions")) - 1  # an account may lie on each border between two tasks
    assert 200 <= got["result_rows"] <= 200 + borders and got["result_amount"] == 1000


def test_an_account_gets_its_rows_as_if_it_were_alone(spark, scratch_dir):
    large = 2**60 + 1
    rows = [("1", large, True), ("1", 2, False), ("2", None, None), ("2", 3, True), (None, 4, True), ("", 5, None)]
    view = spark.createDataFrame(rows, "account_number string, n long, flag boolean").coalesce(1)

    def seen(account, batches):
        for b in batches:
            types = f"{list(b.columns)} {b['n'].dtype} {b['flag'].dtype}"
            yield pd.DataFrame({"account": account, "types": types, "at": b.index, "n": b["n"], "flag": b["flag"]})

    def unread(account, batches):
        yield pd.DataFrame({"account": [account]})
        yield pd.DataFrame({"account": []}, dtype=object)

    kind = "account string, types string, at long, n long, flag boolean"
    analyses = [Analysis("whole", seen, kind), Analysis("parts", seen, kind, _kept), Analysis("unread", unread, "account string")]
    assert {r["status"] for r in run_analyzers(view, analyses, scratch_dir + "/results").collect()} == {"ok"}
    for name in ("whole", "parts"):
        found = [tuple(r) for r in spark.read.parquet(result_path(scratch_dir + "/results", name)).collect()]
        assert {(a, n, flag) for a, _, _, n, flag in found} == set(rows) and len(found) == len(rows)
    # Of these, an account may lie in two parts; the whole ones show what each function was given.
    whole = spark.read.parquet(result_path(scratch_dir + "/results", "whole")).collect()
    kinds = {None: "int64 bool", "": "int64 object", "1": "int64 bool", "2": "float64 object"}
    assert {(r["account"], r["types"]) for r in whole} == {(a, f"['account_number', 'n', 'flag'] {k}") for a, k in kinds.items()}
    assert sorted((r["account"] or "", r["at"]) for r in whole) == [("", 0), ("", 0), ("1", 0), ("1", 1), ("2", 0), ("2", 1)]
    assert sorted(r[0] or "" for r in spark.read.parquet(result_path(scratch_dir + "/results", "unread")).collect()) == ["", "", "1", "2"]


def test_job_over_the_lake(spark):
    typed = [r for r in lake_jobs.typed_lake_records(spark, sf_dir()).collect()]
    got = {r["analyzer"]: r for r in lake_jobs.run_analyzers(spark, sf_dir()).collect()}
    gained = [r["amount_cad"] for r in typed if r["amount_cad"] and r["amount_cad"] > 0]
    assert (got["credits"]["result_rows"], got["credits"]["result_amount"]) == (len(gained), sum(gained))
    assert got["account_totals"]["result_rows"] == len({r["account_number"] for r in typed})
    assert got["account_totals"]["result_amount"] == sum(r["amount_cad"] for r in typed if r["amount_cad"] is not None)
