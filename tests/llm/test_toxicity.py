"""Restored spellings, and held-out accuracy on made-up texts."""

import random

from pyspark.sql import functions as F

from ledgerlake.llm import jobs
from ledgerlake.llm.toxicity import labelled_sample, labelled_texts, learn_corpus_markers, learn_markers, restore, toxicity
from tests.llm.rows import documents, odd_documents

WORDS = "the garden table river morning letter window paper quiet summer kitchen bridge island market winter".split()
RUDE = ["blockhead", "nitwit", "dimwit"]  # stand-ins for abuse


def made_up(rng, toxic):
    words = [rng.choice(WORDS) for _ in range(rng.randrange(5, 60))]
    if toxic:
        words.insert(rng.randrange(len(words)), rng.choice(RUDE))
    return " ".join(words)


def test_learns_and_sees_through_disguises(spark):
    rng = random.Random(3)
    rows = [(i, made_up(rng, i % 5 == 0)) for i in range(600)] + odd_documents()
    labels = spark.createDataFrame([*((i, int(i % 5 == 0)) for i in range(15, 500)), (None, 1), (501, None)], "doc_id long, toxic int")
    sample = labelled_sample(documents(spark, rows), labels, "toxic", 10_000)
    assert len(sample) == 485
    model = learn_markers(sample)
    for word in ["n1tw1t", "b l o c k h e a d", "b.l.o.c.k.h.e.a.d", "dimwiiiit", "d!mw!t", "BL0CKHE@D"]:
        assert model.score(f"the garden {word} table") > 0.9, word
    scored = documents(spark, rows).select("doc_id", toxicity(model)("text").alias("p")).collect()
    assert len(scored) == len(rows)
    assert all((r["p"] >= 0.5) == (r["doc_id"] % 5 == 0) for r in scored if r["doc_id"] is not None and 500 <= r["doc_id"])
    assert all(r["p"] < 0.5 for r in scored if r["doc_id"] is None)


def test_set_apart_words_beside_others():
    """Made-up insults in single characters, next to one-letter words and to each other, short ones, and with a sign inside."""
    rng = random.Random(5)
    rude = ["moron", "stupid", "git"]
    rows = [(" ".join([*rng.choices([*WORDS, "a", "you", "are"], k=30), *([rng.choice(rude)] if i % 5 == 0 else []), rng.choice(WORDS)]), int(i % 5 == 0)) for i in range(600)]
    model = learn_markers(rows)
    for text in ["you are a m o r o n", "s t u p i d m o r o n", "you g i t", "mo.ron", "a st-upid letter", "(m o r o n)", "m o r o n, a garden"]:
        assert model.score(text) > 0.9, text
    for text in ["a garden", "you are a b c", "garden.table", "summer-house", "a " * 50_000]:
        assert model.score(text) < 0.5, text


def test_plain_words_stay():
    letters = learn_markers([("a plain text", 0)]).letters
    assert [restore(w, letters) for w in ("plain", "été", "")] == ["plain", "été", ""]


def test_no_labels():
    assert learn_markers([]).score("anything") < 0.5


def test_learns_from_every_labelled_row(spark, scratch_dir):
    """A made-up insult that five of many texts hold is learnt, and the tables give the model of their rows."""
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices([*WORDS, *(["nitwit"] if i % 100 == 0 else [])], k=6)) + " mooncalf" * (i % 5000 == 0)) for i in range(25_000)]
    documents(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(i, int(i % 100 == 0)) for i in range(25_000)], "doc_id long, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    model = jobs.toxicity_model(spark, scratch_dir)
    assert model.score("the garden m0oncalf table") > 0.8 and model.score("the garden table") < 0.5
    learnt = [jobs.table(spark, scratch_dir, name).where(jobs.fold(5) != 0) for name in ("documents", "labels")]
    local = learn_markers(learnt[0].join(learnt[1], "doc_id").orderBy(F.xxhash64("text")).select("text", "toxic").collect())
    assert model.markers == local.markers and model.letters.three == local.letters.three


def test_learns_nothing_without_labels(spark):
    labels = spark.createDataFrame([(None, 1), (1, None)], "doc_id long, toxic int")
    assert learn_corpus_markers(documents(spark, odd_documents()), labels, "toxic").markers == {}


def test_repeated_ids_and_labels(spark):
    """Each text counts once per label of its id, also if ids repeat, have both labels or none."""
    rng = random.Random(9)
    rows = [(i % 900, made_up(rng, i % 900 % 9 == 0)) for i in range(1000)] + odd_documents()
    marks = [(i, int(i % 9 == 0)) for i in range(700)] + [(i, 0) for i in range(0, 700, 50)] + [(8, 0), (9, None), (None, 1), (5000, 1)]
    docs, labels = documents(spark, rows), spark.createDataFrame(marks, "doc_id long, toxic int")
    joined = docs.join(labels.where("toxic is not null"), "doc_id").orderBy(F.xxhash64("text")).select("text", "toxic").collect()
    model, local = learn_corpus_markers(docs, labels, "toxic"), learn_markers(joined)
    assert model.markers == local.markers and model.letters.three == local.letters.three


def test_only_labelled_texts_move(spark):
    """Texts without a label are left out before the join that sends texts to their labels."""
    docs = spark.createDataFrame([(i, f"text {i}") for i in [None, *range(3000), 7]], "id long, text string")
    found = labelled_texts(docs, spark.createDataFrame([(7, 1), (None, 1), (2999, 0), (2999, 1), (9999, 0)], "id long, label int"))
    assert sorted(map(tuple, found.collect())) == [(7, "text 7", 1), (7, "text 7", 1), (2999, "text 2999", 0), (2999, "text 2999", 1)]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "ShuffledHashJoin" in plan
