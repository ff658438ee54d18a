"""Recovered differences against plain sets of passages."""

import random

import numpy as np

from ledgerlake.llm.fingerprints import Sketched, compared, differing_passages, fingerprint, passages
from tests.llm.rows import documents, odd_documents


def test_differences_and_likeness_match_sets():
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=4)) for _ in range(3000)]
    left = [" ".join(rng.choices(words, k=rng.choice([0, 1, 7, 80, 3000]))) for _ in range(60)] + [None, "a\nb", "x " * 500]
    right = [" ".join([t[: len(t) // 2], rng.choice(words)]) if i % 3 else t for i, t in enumerate(t or "" for t in left)]
    numbers = np.arange(len(left))
    near = Sketched([*left, *right]).likeness(numbers, numbers + len(left))
    for i, (a, b) in enumerate(differing_passages(left, right)):
        in_left, in_right = (set(passages([t])[0].tolist()) for t in (left[i], right[i]))
        assert (a, b) == (in_left - in_right, in_right - in_left)
        total = len(in_left) + len(in_right)
        assert np.isclose(near[i], 1 - (len(a) + len(b)) / max(total, 1))


def test_equal_texts_have_equal_fingerprints(spark):
    rows = documents(spark, odd_documents()).select("text", fingerprint("text").alias("f"), compared("text", "text").alias("both")).collect()
    by_text = {}
    for r in rows:
        assert by_text.setdefault(r["text"] or "", r["f"]) == r["f"]
        assert r["both"].asDict() == {"fingerprints": [r["f"]] * 2, "likeness": [1.0]}
    assert len(set(by_text.values())) == len(by_text)
