"""Physical plans: scans read only needed columns, and Python runs only where it must."""

import re

import pytest

from ledgerlake.plans import lake as lake_jobs
from ledgerlake.plans import spending as spending_jobs
from tests.conftest import sf_dir

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df, capsys) -> str:
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize(
    "job",
    [
        spending_jobs.merchant_spending,
        spending_jobs.monthly_account_summary,
        spending_jobs.refund_matching,
        spending_jobs.rolling_30day_spend,
        lake_jobs.lake_credit_report,
    ],
)
def test_no_python_in_plan(spark, capsys, job):
    plan = _plan(job(spark, sf_dir()), capsys)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_scan_prunes_columns(spark, capsys):
    text = _plan(spending_jobs.merchant_spending(spark, sf_dir()), capsys)
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint>" in text
    assert "PushedFilters: [IsNotNull(value)]" in text


@pytest.mark.parametrize("job", [ lake_jobs.lake_credit_report])
def test_json_is_parsed_once(spark, job):
    plan = job(spark, sf_dir())._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parseJson") == 1, plan


def test_every_job_takes_the_same_texts_for_records(spark):
    from ledgerlake.operators.lake import lake_records
    from ledgerlake.operators.messages import decode_messages, typed_transactions

    # Texts made up for this test: only the first three are JSON objects.
    texts = ['{"Cheque Number": 123}', ' {"Cheque Number": "a"} ', "{}", "{'Cheque Number': 'a'}", '{"CAD$": NaN}', '{"a": 1} x', '{"a": 1}, {"b": 2}',
             '{"a": 1}] [', '{"a": 1, "a": 2}', "[1]", "1", "null", ""]
    rows = [(t.encode(), "t", 0, n) for n, t in enumerate(texts)]
    envelope = spark.createDataFrame(rows, "value binary, topic string, partition int, offset long").selectExpr("*", "timestamp_micros(0) AS timestamp")
    decoded = {r["offset"]: (r["status"], r["cheque_number"]) for r in decode_messages(envelope).collect()}
    typed = {r["offset"]: r["cheque_number"] for r in typed_transactions(envelope).collect()}
    lines = spark.createDataFrame([("p", n, t) for n, t in enumerate(texts)], "path string, line_no int, line string")
    landed = {r["line_no"]: r["cheque_number"] for r in lake_records(lines).where("corrupt_record IS NULL").collect()}
    assert typed == landed == {0: "123.0", 1: "a", 2: None}
    assert [decoded[n][0] for n in range(len(texts))] == ["ok"] * 3 + ["not_json"] * 6 + ["not_object"] * 3 + ["not_json"]
    assert {n: c for n, (status, c) in decoded.items() if status == "ok"} == typed


def test_messages_are_decoded_once_for_all_merges(spark, monkeypatch):
    merge, plans = lake_jobs.tables.merge_into_table, []

    def seen(spark, updates, root):
        plans.append(updates._jdf.queryExecution().withCachedData().toString())
        return merge(spark, updates, root)

    monkeypatch.setattr(lake_jobs.tables, "merge_into_table", seen)
    lake_jobs.merge_messages_into_table(spark, sf_dir())
    assert len(plans) == 3 and all("InMemoryRelation" in plan for plan in plans), plans


@pytest.mark.parametrize("job", [lake_jobs.read_lake_records])
def test_records_are_read_by_methods_that_the_jvm_compiles(spark, capsys, job):
    """HotSpot leaves methods of more than 8000 bytes to its interpreter."""
    frame = job(spark, sf_dir())
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # an adaptive plan shows its code only after it ran
    try:
        capsys.readouterr()
        frame.select("*").explain("codegen")
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) < 8000, sizes
