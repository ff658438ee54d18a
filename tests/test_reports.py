"""Jobs without a SQL statement of their result, checked against brute-force Python."""

import collections
import csv
import io
import json
import math
import os
import textwrap

import numpy as np
import pandas as pd
import pytest
from ledgerlake.operators.messages_sql import TYPED_TRANSACTIONS_SQL
from ledgerlake.plans import lake as lake_jobs
from ledgerlake.plans import models as model_jobs
from ledgerlake.plans import spending as spending_jobs
from ledgerlake.plans import statements as statement_jobs
from tests.conftest import duck_for, sf_dir

FOLDERS = ["sf0.001", "odd"]


def _typed(folder):
    t = duck_for(sf_dir(folder)).sql(TYPED_TRANSACTIONS_SQL).df()
    t["txn_date"] = [d.date() if pd.notna(d) else None for d in pd.to_datetime(t["txn_date"])]
    return t


def _usable(folder):
    t = _typed(folder)
    return t.dropna(subset=["account_number", "txn_date", "amount_cad"])


def _within(est, exact):
    return abs(est - exact) <= (1 if exact < 20 else 0.05 * exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct(spark, folder):
    u = _usable(folder)
    exact = u.dropna(subset=["merchant"]).groupby("account_number").merchant.nunique().to_dict()
    got = {r["account_number"]: r["merchants"] for r in spending_jobs.approx_distinct_merchants_per_account(spark, sf_dir(folder)).collect()}
    assert got.keys() == exact.keys() and all(_within(got[k], v) for k, v in exact.items())
    exact = u.groupby("txn_date").account_number.nunique().to_dict()
    got = {r["txn_date"]: r["accounts"] for r in spending_jobs.approx_daily_active_accounts(spark, sf_dir(folder)).collect()}
    assert got.keys() == exact.keys() and all(_within(got[k], v) for k, v in exact.items())


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles(spark, folder):
    u = _usable(folder)
    u = u[u.account_type.notna() & (u.amount_cad < 0)]
    u = u.assign(t=u.account_type.str.strip().str.upper(), x=-u.amount_cad.astype(float))
    got = {r["account_type"]: r for r in spending_jobs.approx_amount_quantiles(spark, sf_dir(folder)).collect()}
    assert set(got) == set(u.t)
    for t, g in u.groupby("t"):
        xs = np.sort(g.x.values)
        n = len(xs)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            lo = xs[max(0, math.ceil((q - 0.01) * n) - 1)]
            hi = xs[min(n - 1, max(0, math.ceil((q + 0.01) * n) - 1))]
            assert lo <= got[t][col] <= hi, (t, q)


@pytest.mark.parametrize("folder", FOLDERS)
def test_sample_bounds(spark, folder):
    t = _typed(folder)
    s = spending_jobs.sample_transactions_by_type(spark, sf_dir(folder)).toPandas()
    keys = set(zip(t.topic, t.partition, t.offset))
    got = list(zip(s.topic, s.partition, s.offset))
    assert len(got) == len(set(got)) and set(got) <= keys
    strata = t.account_type.str.strip().str.upper().fillna("<null>")
    kept = s.account_type.str.strip().str.upper().fillna("<null>").value_counts()
    for stratum, n in strata.value_counts().items():
        assert abs(kept.get(stratum, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 2


def _canon(v):
    if isinstance(v, dict):
        return {k: _canon(x) for k, x in v.items()}
    if isinstance(v, (int, float)) and not isinstance(v, bool):
        return float(v)
    return v


@pytest.mark.parametrize("folder", FOLDERS)
def test_lake_topic_reconciliation(spark, folder):
    objs = pd.read_parquet(os.path.join(sf_dir(folder), "lake_objects.parquet"))
    msgs = pd.read_parquet(os.path.join(sf_dir(folder), "topic_messages.parquet")).drop_duplicates(["topic", "partition", "offset"])
    low = msgs.groupby(["topic", "partition"]).offset.min().to_dict()
    by_key = {(r.topic, r.partition, r.offset): r.value for r in msgs.itertuples()}
    exp = {}
    for r in objs.itertuples():
        lines = [x for x in r.content.split("\n") if x]
        if len(lines) != 1:
            continue
        tail = r.path.split("/")
        topic, part = tail[-3], int(tail[-2].split("=")[1])
        off = int(tail[-1].rsplit("+", 1)[1].split(".")[0])
        if (topic, part) not in low or off < low[(topic, part)]:
            continue
        if (topic, part, off) not in by_key:
            exp[r.path] = "missing"
            continue
        value = by_key[(topic, part, off)]
        try:
            a = json.loads(lines[0])
            b = json.loads(value.decode("utf-8", "replace")) if value is not None else None
            same = isinstance(a, dict) and isinstance(b, dict) and _canon(a) == _canon(b)
        except ValueError:
            same = False
        exp[r.path] = "match" if same else "differs"
    got = {r["path"]: r["status"] for r in lake_jobs.lake_topic_reconciliation(spark, sf_dir(folder)).collect()}
    assert got == exp


@pytest.mark.parametrize("folder", FOLDERS)
def test_statement_files(spark, folder):
    lines = pd.read_parquet(os.path.join(sf_dir(folder), "statement_lines.parquet")).drop_duplicates(["file_name", "line_no"])
    errors, published = [], []
    for fname, g in lines.sort_values("line_no").groupby("file_name"):
        recs, cur = [], None
        for r in g.itertuples():
            t = r.line[:-1] if r.line.endswith("\r") else r.line
            if r.line_no == 1 and t.startswith("﻿"):
                t = t[1:]
            cur = [r.line_no, [t]] if cur is None else [cur[0], cur[1] + [t]]
            if sum(x.count('"') for x in cur[1]) % 2 == 0:
                recs.append(cur)
                cur = None
        if cur:
            recs.append(cur)
        recs = [(n, "\n".join(p)) for n, p in recs if not (len(p) == 1 and p[0] == "")]
        header = next(csv.reader(io.StringIO(recs[0][1])))
        for n, text in recs[1:]:
            fields = next(csv.reader(io.StringIO(text)))
            if len(fields) != len(header):
                errors.append((fname, n, len(fields), len(header), text))
            else:
                published.append((fname, n, json.dumps(dict(zip(header, fields)), ensure_ascii=False, separators=(",", ":"))))
    assert sorted(tuple(r) for r in statement_jobs.statement_record_errors(spark, sf_dir(folder)).collect()) == sorted(errors)
    assert sorted(tuple(r) for r in statement_jobs.publish_statements(spark, sf_dir(folder)).collect()) == sorted(published)


@pytest.mark.parametrize("folder", FOLDERS)
def test_spending_forecast(spark, folder):
    u = _usable(folder)
    d = u[u.amount_cad < 0].assign(
        m=lambda x: pd.to_datetime(x.txn_date).dt.year * 12 + pd.to_datetime(x.txn_date).dt.month - 1,
        y=lambda x: -x.amount_cad.astype(float),
    )
    got = {r["account_number"]: r for r in model_jobs.spending_forecast(spark, sf_dir(folder)).collect()}
    assert set(got) == set(d.account_number)
    for acct, g in d.groupby("account_number"):
        monthly = g.groupby("m").y.sum()
        months = np.arange(monthly.index.min(), monthly.index.max() + 1)
        ys = np.array([monthly.get(m, 0.0) for m in months])
        if len(months) == 1:
            f = ys[0]
        else:
            slope, icpt = np.polyfit(months.astype(float), ys, 1)
            f = icpt + slope * (months[-1] + 1)
        assert abs(float(got[acct]["forecast_spend"]) - max(f, 0.0)) <= 0.02, acct
        assert got[acct]["history_months"] == len(months)


def test_intent_model_beats_majority(spark):
    out = model_jobs.question_intent_model(spark, sf_dir("sf0.01")).toPandas()
    assert out.predicted_template.notna().all() and out.question_id.is_unique
    held_out = out[out.held_out & out.template.notna()]
    assert len(held_out) > 20 and not set(held_out.text) & set(out.text[~out.held_out])
    majority = held_out.template.value_counts().iloc[0] / len(held_out)
    print("accuracy on new texts", held_out.correct.mean(), "commonest template", majority, "on all", out.correct.mean())
    assert held_out.correct.mean() > majority


def test_spend_profiles_and_clusters(spark):
    from ledgerlake.operators.models import MERCHANT_KINDS, account_spend_clusters, account_spend_profiles

    folder = sf_dir("sf0.001")
    u = _usable("sf0.001")
    d = u[(u.amount_cad < 0) & u.merchant.notna()].copy()

    def kind(m):
        found = set("".join(c if c.isalnum() else " " for c in m.upper()).split())
        for k, words in MERCHANT_KINDS:
            if found & set(words):
                return k
        return "other"

    d["kind"] = d.merchant.map(kind)
    d["x"] = -d.amount_cad.astype(float)
    spending_rows = spending_jobs.usable(spark, folder, "merchant")
    prof = {r["account_number"]: r for r in account_spend_profiles(spending_rows).collect()}
    assert set(prof) == set(d.account_number)
    for acct, g in d.groupby("account_number"):
        total = g.x.sum()
        for k, share in (g.groupby("kind").x.sum() / total).items():
            assert abs(prof[acct][f"share_{k}"] - share) < 1e-9
        assert prof[acct]["months"] == len({(t.year, t.month) for t in g.txn_date})
    clusters = account_spend_clusters(spending_rows, k=3).collect()
    assert {r["account_number"] for r in clusters} == set(prof)
    assert {r["cluster"] for r in clusters} <= {0, 1, 2}


def test_clusters_are_fitted_on_stored_profiles(spark, capsys):
    model_jobs.account_spend_clusters(spark, sf_dir("sf0.001")).explain()
    assert "FileScan" not in capsys.readouterr().out


def test_distinct_counts_of_many_small_groups(spark, capsys):
    from ledgerlake.operators.sketches import approx_distinct_merchants_per_account

    rows = spark.range(9000).selectExpr("cast(id % 3000 AS string) AS account_number", "if(id % 3 = 0, '', cast(id AS string)) AS merchant")
    found = approx_distinct_merchants_per_account(rows)
    assert {r["merchants"]: r["count"] for r in found.groupBy("merchants").count().collect()} == {1: 1000, 3: 2000}
    capsys.readouterr()
    found.explain()
    # Its groups share sorted memory; a plain hash aggregate holds a full sketch for each.
    assert "ObjectHashAggregate" in capsys.readouterr().out
