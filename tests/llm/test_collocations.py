"""Phrases against a plain count of every phrase of every text."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerlake.llm.collocations import Sums, collocations
from tests.llm.rows import documents, odd_documents

UPPER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


def plain(rows, least, longest, top, percent=100):
    counts, total = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(UPPER)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            counts.update((lang, *words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    frequent = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    inside = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 1, len(p) + 1)
              if 1 < j - i < len(p) - 1 and 100 * a >= percent * counts[(p[0], *p[i:j])]}
    found = {}
    for (lang, *words), a in frequent.items():
        if (lang, *words) not in inside:
            cuts = [(counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, _, (left, right) = min((1000 * a * total[lang] // (x * y), k, (x, y)) for k, (x, y) in enumerate(cuts))
            found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {(lang, k + 1, p.decode(), -a, x, y, total[lang], -s) for lang, own in found.items() for k, (s, a, p, x, y) in enumerate(sorted(own)[:top])}


@pytest.mark.parametrize("shards,bits,percent", [(1, 20, 100), (3, 20, 100), (3, 6, 60)])
def test_phrases_are_those_of_a_plain_count(spark, shards, bits, percent):
    # Made-up words; some phrases are put in often, and one third of the rows is the same text.  Six bits make every filter let everything through.
    rng = random.Random(shards)
    vocabulary = ["Ab", "ab", "été", "x y", "日本", *(f"w{i}" for i in range(30))]
    rows = []
    for k in range(400):
        words = [rng.choice(vocabulary) for _ in range(rng.randint(0, 30))]
        if k % 3 == 0:
            words[3:3] = ["new", "york", "city", "hall", "steps"][: rng.randint(2, 5)]
        rows.append(("".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"]) for w in words), rng.choice(["en", "en", "fr", None, "und"])))
    rows += [("the same words the same words the same", "en")] * 200 + [(None, "en"), ("", "fr"), ("a " * 3000, "de")]
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(5)
    got = collocations(docs, min_count=9, top=40, inside_percent=percent, shards=shards, filter_bits=bits)
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert {tuple(r) for r in got.collect()} == plain(rows, 9, 5, 40, percent)


def test_odd_documents_and_none(spark):
    rows = [(t, None) for _, t in odd_documents()]
    assert {tuple(r) for r in collocations(documents(spark, odd_documents()), min_count=2).collect()} == plain(rows, 2, 5, 2000)
    assert collocations(documents(spark, [])).count() == 0


def test_sums_give_every_count_whatever_they_hold():
    rng, expected = np.random.default_rng(1), Counter()
    sums, rows = Sums(2, most=50), []
    for k in range(40):
        keys = rng.integers(0, 1 << 32, 30, dtype=np.uint32) if k % 3 else np.full(k, 7, np.uint32)
        expected.update((1 + k % 2, int(x)) for x in keys)
        rows += sums.add(1 + k % 2, keys)
    rows += [*sums.flush(1), *sums.flush(2), *sums.flush(2)]
    got = Counter()
    for r in (r for batch in rows for r in batch.to_pylist()):
        got[r["words"], r["key"] % (1 << 32)] += r["n"]
    assert got == expected
