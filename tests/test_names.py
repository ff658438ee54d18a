"""Merchant name keys and clusters against a brute-force pairwise check on made-up names."""

import random

import pytest

from ledgerlake.operators.graphs import merchant_name_clusters, merchant_name_variants


def _typed(spark, names):
    return spark.createDataFrame([(n,) for n in names], "merchant string")


def test_variants_laws(spark):
    names = ["Cafe Bleu", "CAFE  BLEU", "Ｃａｆｅ Bleu", "Café", "Café", "  ", None]
    got = {r["key"]: (r["variants"], r["txns"], r["example"]) for r in merchant_name_variants(_typed(spark, names)).collect()}
    assert got["cafe bleu"] == (3, 3, "CAFE  BLEU")
    assert got["café"][0] == 2
    assert "" not in got


def _lev(a, b):
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _pairwise_clusters(keys):
    parent = {k: k for k in keys}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, a in enumerate(keys):
        for b in keys[i + 1:]:
            if _lev(a, b) <= 2:
                ra, rb = find(a), find(b)
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for k in keys:
        comps.setdefault(find(k), []).append(k)
    return {k: (min(v), len(v)) for v in comps.values() for k in v}


def _random_names(seed, count):
    rng = random.Random(seed)
    # Made-up names over a small alphabet (with accented and wide letters) so that many are near.
    alphabet = "abcé ｶ"
    return [
        "".join(rng.choice(alphabet) for _ in range(rng.choice([1, 1, 2, 3, 4, 5, 6, 7, 9])))
        for _ in range(count)
    ]


def test_clusters_match_pairwise(spark):
    names = ["market", "markets", "mrket", "marxet", "bakery", "bakers", "bake", "zoo", "zoos", "x", "", "ab"]
    got = {r["key"]: (r["cluster_id"], r["cluster_size"]) for r in merchant_name_clusters(_typed(spark, names)).collect()}
    assert got == _pairwise_clusters(sorted({n for n in names if n}))


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_clusters_match_pairwise(spark, seed):
    names = _random_names(seed, 160)
    variants = merchant_name_variants(_typed(spark, names)).select("key").collect()
    keys = sorted(r["key"] for r in variants)
    got = {r["key"]: (r["cluster_id"], r["cluster_size"]) for r in merchant_name_clusters(_typed(spark, names)).collect()}
    expected = _pairwise_clusters(keys)
    assert got == expected
    assert len(set(expected.values())) > 3


def test_single_link_kinds(spark):
    # "abcd" -> "xbc" needs one deletion and one substitution; "mnopq" -> "mnp" two deletions;
    # "zzz" and "qqqq" are three or more edits from every other name.
    names = ["abcd", "xbc", "qqqq", "zzz", "mnopq", "mnp"]
    got = {r["key"]: r["cluster_id"] for r in merchant_name_clusters(_typed(spark, names)).collect()}
    assert got["abcd"] == got["xbc"] == "abcd"
    assert got["mnopq"] == got["mnp"] == "mnopq"
    assert got["zzz"] == "zzz" and got["qqqq"] == "qqqq"
