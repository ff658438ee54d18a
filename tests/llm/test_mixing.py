"""Domains recognised, and their token totals brought to the targets."""

import random

import pytest

from ledgerlake.llm.mixing import learn_domains, mix, take
from tests.llm.rows import documents, odd_documents

KINDS = {"prose": "river garden letter window summer", "code": "return import class self lambda", "chat": "hey lol ok thanks bye"}


def made_up(rng, kind):
    own, common = KINDS[kind].split(), "the of and to in a is it on for".split()
    return " ".join(rng.choice(own if rng.random() < 0.3 else common) for _ in range(rng.randint(20, 90)))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(6)
    kinds = [rng.choice(["prose", "prose", "code", "chat"]) for _ in range(1500)]
    rows = [(i + 20, made_up(rng, k)) for i, k in enumerate(kinds)]
    labels = spark.createDataFrame([(i + 20, k) for i, k in enumerate(kinds[:700])] + [(None, "code"), (21, "other")], "doc_id long, domain string")
    docs = documents(spark, rows + odd_documents())
    return docs, learn_domains(docs, labels, list(KINDS)), dict(zip(range(20, 1520), kinds))


def test_totals_meet_targets(corpus):
    docs, classifier, kinds = corpus
    rows = mix(docs, classifier, {"prose": 0.8, "code": 0.15, "chat": 0.05}).collect()
    assert len(rows) == docs.count() and all(sum(r["parts"]) == 100 and min(r["parts"]) >= 0 and 0 <= r["rate"] <= 1 for r in rows)
    known = [r for r in rows if r["row"]["doc_id"] in kinds]
    right = [list(KINDS)[max(range(3), key=lambda k: r["parts"][k])] == kinds[r["row"]["doc_id"]] for r in known]
    assert sum(right) / len(right) > 0.98
    # Without the one odd text that is longer than all others of its domain together.
    rows = mix(docs.where("doc_id >= 20"), classifier, {"prose": 0.8, "code": 0.15, "chat": 0.05}).collect()
    totals = [sum(r["rate"] * r["n_words"] * r["parts"][k] for r in rows) for k in range(3)]
    assert [t / sum(totals) for t in totals] == pytest.approx([0.8, 0.15, 0.05], abs=0.01)
    assert all(r["rate"] == 1 for r in known if r["parts"][0] == 100)


def test_tells_capitals_from_signs(spark):
    """Made-up words that never come again, a third of each in capitals or signs."""
    rng = random.Random(9)

    def text(letters):
        return " ".join("".join(rng.choices("abcdefghij", k=8)) + "".join(rng.choices(letters, k=5)) for _ in range(40))

    docs = documents(spark, [(i, text(["ABCDEFGH", "!#$%&*|"][i % 2])) for i in range(400)])
    labels = spark.createDataFrame([(i, ["capitals", "signs"][i % 2]) for i in range(200)], "doc_id long, domain string")
    rows = mix(docs, learn_domains(docs, labels, ["capitals", "signs"]), {"capitals": 0.5, "signs": 0.5}).collect()
    assert all(r["parts"][r["row"]["doc_id"] % 2] > 90 for r in rows)


def test_takes_whole_rows_and_repeats_when_allowed(corpus):
    docs, classifier, kinds = corpus
    taken = take(mix(docs, classifier, {"prose": 0.4, "code": 0.5, "chat": 0.1}, most=3), "doc_id")
    assert taken.schema == docs.schema
    ids = [r["doc_id"] for r in taken.select("doc_id").collect()]
    assert ids.count(None) <= 6 and max(map(ids.count, set(ids) & kinds.keys())) in (2, 3)


def test_no_rows_or_labels(spark):
    empty = documents(spark, [])
    labels = spark.createDataFrame([], "doc_id long, domain string")
    assert mix(empty, learn_domains(empty, labels, ["a", "b"]), {"a": 1, "b": 1}).count() == 0
    docs = documents(spark, odd_documents())
    assert mix(docs, learn_domains(docs, labels, ["a", "b"]), {"a": 1, "b": 1}).count() == len(odd_documents())
