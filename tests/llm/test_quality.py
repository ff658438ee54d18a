"""Held-out accuracy on made-up good and bad texts."""

import random

import numpy as np

from ledgerlake.llm.quality import Voters, labelled_counts, quality, term_counts
from tests.llm.rows import documents, odd_documents


def made_up(rng, good):
    words = ["".join(rng.choices(["ti", "on", "er", "ma", "lo", "sen"], k=rng.randint(1, 4))) for _ in range(rng.randint(10, 80))]
    if good:
        return " ".join(words).capitalize() + "."
    return rng.choice([" ".join(w.upper() + "!!" for w in words), " ".join(w for w in words[:6] for _ in range(9)), " | ".join(words)])


def test_scores_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, made_up(rng, i % 4 != 0)) for i in range(20, 620)]
    labels = spark.createDataFrame([*((i, int(i % 4 != 0)) for i in range(20, 420)), (None, 1), (421, None)], "doc_id long, quality int")
    docs = documents(spark, rows + odd_documents())
    counts, marks = labelled_counts(docs, labels, "quality", 1000)
    assert counts.shape[0] == len(marks) == 400
    scored = docs.select("doc_id", quality(Voters(counts, marks))("text").alias("p")).collect()
    assert len(scored) == len(rows) + len(odd_documents()) and all(0 <= r["p"] <= 1 for r in scored)
    held_out = [(r["p"] >= 0.5) == (r["doc_id"] % 4 != 0) for r in scored if r["doc_id"] and r["doc_id"] >= 420]
    assert np.mean(held_out) > 0.97


def test_one_text_scores_alike_in_any_company():
    counts = term_counts(["good text here", "BAD!! BAD!!", None])
    voters = Voters(counts, np.array([1, 0, 1]), neighbours=1)
    alone = [voters.score([t])[0] for t in ("good text here", "BAD!! BAD!!", "", None)]
    assert np.allclose(voters.score(["good text here", "BAD!! BAD!!", "", None]), alone) and alone[:2] == [1, 0]


def test_no_labels():
    assert Voters(term_counts([]), np.zeros(0)).score(["a", None]).tolist() == [0.5, 0.5]
