"""Many generated queries at once: equal ones run once, and each text keeps its own outcome."""
from ledgerlake.operators.query_batches import run_queries
from ledgerlake.operators.query_guard import bare


def transactions(spark):
    spark.createDataFrame([("shop", "1"), ("cafe", "x")], "merchant string, memo string").createOrReplaceTempView("transactions")
    return spark.table("transactions")


def outcomes(spark, texts):
    kept = []

    def keep(number, result):
        kept.append(number)
        return result.selectExpr(f"{number}L AS query", "count(*) OVER () AS n").limit(1)

    transactions(spark)
    found = run_queries(spark.createDataFrame([(t,) for t in texts], "code string"), "transactions", keep, "query long, n long", bare)
    rows = found.queries.join(found.results, "query", "left").select("code", "status", "n", "error").collect()
    assert sorted(r["code"] for r in rows) == sorted(set(texts))
    return kept, {r["code"]: r for r in rows}


def test_spellings_of_one_query_run_once(spark):
    same = ["SELECT merchant FROM transactions", "select merchant\nfrom transactions;", "SELECT merchant FROM transactions -- all"]
    kept, rows = outcomes(spark, [*same, "SELECT merchant FROM transactions WHERE memo = '1'", "SELECT memo FROM transactions"])
    assert len(kept) == 3
    assert [rows[t]["n"] for t in same] == [2, 2, 2] and rows["SELECT merchant FROM transactions WHERE memo = '1'"]["n"] == 1


def test_spellings_of_a_failing_query_keep_their_own_errors(spark):
    bad = ["SELECT CAST(memo AS int) AS m FROM transactions ORDER BY m", "select cast(memo as int) as m from transactions order by m"]
    _, rows = outcomes(spark, [*bad, "SELECT memo FROM transactions"])
    assert [rows[t]["status"] for t in bad] == ["error", "error"] and rows["SELECT memo FROM transactions"]["status"] == "ok"
    assert all(rows[t]["n"] is None and "CAST_INVALID_INPUT" in rows[t]["error"] for t in bad)
