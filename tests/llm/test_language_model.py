"""Token counts and base scores against plain counting, and held-out likelihood."""

import math
import random
from collections import Counter

from pyspark.sql import functions as F

from ledgerlake.llm.language_model import score_texts
from tests.llm.rows import documents, odd_documents


def made_up(rng):
    """Made-up texts of two kinds, each with its own words and word endings."""
    ending = rng.choice(["on", "elt"])
    return " ".join(f"w{int(rng.expovariate(0.05))}{ending}" for _ in range(rng.randint(0, 60)))


def test_scores(spark):
    rng = random.Random(8)
    rows = [(i, made_up(rng)) for i in range(20, 900)] + odd_documents()
    got = score_texts(documents(spark, rows), F.col("doc_id") % 4 != 0).collect()
    assert len(got) == len(rows)
    texts = [(i, (t or "").encode().lower().split() + [None]) for i, t in rows]
    counts = Counter(w for i, t in texts if i is not None and i % 4 for w in t)
    total = sum(counts.values())
    expected = sorted(
        (str(i), len(t), sum(w in counts for w in t), total, round(sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in t), 3))
        for i, t in texts
    )
    assert sorted((str(r["id"]), r["n_tokens"], r["n_known"], r["train_tokens"], round(r["base_score"], 3)) for r in got) == expected
    held_out = [r for r in got if not r["trained"] and r["id"] is not None and r["id"] >= 20]
    assert sum(r["score"] for r in held_out) > sum(r["base_score"] for r in held_out) + 0.1 * sum(r["n_tokens"] for r in held_out)
    assert all(r["score"] < 0 for r in got)


def test_learns_which_word_follows_which(spark):
    """All words end alike, so only whole words before can tell the pairs apart."""
    rng = random.Random(4)
    firsts, seconds = [f"a{i}ing" for i in range(20)], [f"b{i}ing" for i in range(20)]
    rows = [(i, " ".join(f"{firsts[k]} {seconds[k]}" for k in rng.choices(range(20), k=30))) for i in range(1, 400)]
    rows += [(1000, " ".join(f"{firsts[k]} {seconds[k]}" for k in range(20))), (1001, " ".join(f"{firsts[k]} {seconds[k - 1]}" for k in range(20)))]
    got = {r["doc_id"]: r["score"] for r in score_texts(documents(spark, rows), F.col("doc_id") < 1000).withColumnRenamed("id", "doc_id").collect()}
    assert got[1000] > got[1001] + 20  # a factor of ten and more for each pair


def test_scores_do_not_follow_the_number_of_partitions(spark):
    """One very frequent word falls into one range of words, which must not stand for the others."""
    rng = random.Random(2)
    rows = [(i, " ".join("the" if rng.random() < 0.6 else f"w{int(rng.expovariate(0.01))}" for _ in range(40))) for i in range(300)]
    before, means = spark.conf.get("spark.sql.shuffle.partitions"), []
    try:
        for ranges in (1, 12):
            spark.conf.set("spark.sql.shuffle.partitions", ranges)
            means.append(score_texts(documents(spark, rows), F.col("doc_id") % 4 != 0).agg(F.sum("score") / F.sum("n_tokens")).first()[0])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert abs(means[0] - means[1]) < 0.003, means


def test_nothing_to_learn_from(spark):
    got = score_texts(documents(spark, odd_documents()), F.lit(None).cast("boolean")).collect()
    assert len(got) == len(odd_documents()) and all(r["n_known"] == 0 and r["train_tokens"] == 0 and r["score"] <= 0 for r in got)


def test_no_rows(spark):
    assert score_texts(documents(spark, []), F.lit(True)).count() == 0
