"""Linked texts against a comparison of all pairs."""

import random

import pytest

from ledgerlake.llm import near_copies
from tests.llm.rows import documents, odd_documents


def brute(rows, words, percent):
    sets = []
    for _, t in rows:
        w = (t or "").encode().lower().split()
        sets.append({tuple(w[i : i + words]) for i in range(len(w) - words + 1)} if len(w) >= words else {tuple(w)} if w else set())
    parent, links = list(range(len(rows))), [0] * len(rows)

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                links[i] += 1
                links[j] += 1
                parent[root(i)] = root(j)
    ids = {}
    for i, (id, _) in enumerate(rows):
        ids.setdefault(root(i), []).append(id)
    smallest = {r: min((i for i in v if i is not None), default=None) for r, v in ids.items()}
    return sorted([(rows[i][0], len(sets[i]), smallest[root(i)], links[i]) for i in range(len(rows))], key=str)


def made_up(seed):
    """Made-up texts with copies, edited copies, edited copies of these, and one passage that all share."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 5))) for _ in range(400)]
    passage = rng.choices(vocabulary, k=14)
    texts = [rng.choices(vocabulary, k=rng.choice([1, 2, 3, 9, 40, 90])) + passage * (i % 2) for i in range(60)]
    for _ in range(240):
        words = list(rng.choice(texts[-80:] if rng.random() < 0.6 else texts[:3]))
        for _ in range(rng.choice([0, 1, 1, 2])):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(words)
    rng.shuffle(texts)
    return [(i + 100, " ".join(w)) for i, w in enumerate(texts)] + odd_documents()


@pytest.mark.parametrize("words, percent, part", [(3, 90, 1 << 18), (5, 80, 300)])
def test_matches_all_pairs(spark, monkeypatch, words, percent, part):
    monkeypatch.setattr(near_copies, "PART_SHINGLES", part)  # small parts deal the groups over many tasks
    rows = made_up(words)
    got = near_copies.near_copies(documents(spark, rows), words, f"0.{percent}").collect()
    assert sorted([(r["id"], r["n_shingles"], r["component_id"], r["n_links"]) for r in got], key=str) == brute(rows, words, percent)


def test_no_rows(spark):
    assert near_copies.near_copies(documents(spark, [])).count() == 0
    assert near_copies.drop_near_copies(documents(spark, [])).count() == 0


def test_one_row_of_each_class_stays(spark):
    rows = made_up(5)
    docs = documents(spark, rows)
    kept = near_copies.drop_near_copies(docs)
    assert kept.schema == docs.schema
    expected = {c for _, n, c, _ in brute(rows, 5, 80) if n} - {None}
    got = [(r["doc_id"], r["text"]) for r in kept.collect()]
    with_words = [i for i, t in got if (t or "").split()]
    assert sorted(with_words) == sorted(expected)
    assert sorted(i for i, t in got if i is not None and not (t or "").split()) == [4, 6, 7]
