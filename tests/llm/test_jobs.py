"""The scoring jobs over whole tables: every document once, the right ones held out, and held-out labels met."""

import zlib

import pytest

from ledgerlake.llm import jobs
from tests.conftest import sf_dir


@pytest.mark.parametrize("job,label,folds,fold", [(jobs.document_quality, "quality", 3, 1), (jobs.document_toxicity, "toxic", 5, 0)])
def test_scores_of_all_documents(spark, job, label, folds, fold):
    data = sf_dir("sf0.01")
    scored = job(spark, data)
    assert scored.columns[:4] == ["doc_id", "held_out", "score", "predicted"]
    rows = {r["doc_id"]: r for r in scored.collect()}
    ids = [r[0] for r in spark.read.parquet(f"{data}/documents.parquet").select("doc_id").collect()]
    assert sorted(rows) == sorted(ids)
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % folds == fold) for i, r in rows.items())
    assert all(0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= 0.5) for r in rows.values())
    labels = spark.read.parquet(f"{data}/labels.parquet").select("doc_id", label).where(f"{label} is not null").collect()
    unseen = [rows[i]["predicted"] == mark for i, mark in labels if i in rows and rows[i]["held_out"]]
    assert unseen and sum(unseen) / len(unseen) > 0.9
