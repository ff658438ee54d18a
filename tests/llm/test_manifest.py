"""The tree against a plain one over sorted rows, and rows that were changed."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from ledgerlake.llm.manifest import manifest, path_digest, verified
from tests.llm.rows import documents, odd_documents

FIELDS = ["doc_id", "lang", "n_chars", "text"]
SCHEMA = "doc_id long, text string, lang string, n_chars long, path string, `group` int"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def climb(nodes):
    """(top, siblings of each node) of a list of digests."""
    at, beside = list(range(len(nodes))), [[] for _ in nodes]
    while len(nodes) > 1:
        for k, i in enumerate(at):
            beside[k] += nodes[i ^ 1 : (i ^ 1) + 1]
            at[k] = i // 2
        nodes = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], beside


def expected(rows):
    groups = {}
    for i, text, lang, n, *_ in sorted(rows):
        fields = ["-" if f is None else f"{len(str(f).encode())}:{f}" for f in (i, lang, n, text)]
        groups.setdefault(lang, []).append((i, h(*fields)))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    inner = {g: climb([leaf for _, leaf in groups[g]]) for g in names}
    root, outer = climb([inner[g][0] for g in names])
    return {i: (leaf, inner[g][0], root, h(*inner[g][1][k], *outer[names.index(g)])) for g in names for k, (i, leaf) in enumerate(groups[g])}


@pytest.mark.parametrize("sizes", [{"en": 1}, {"en": 2, None: 3}, {"en": 2100, "é": 1024, "z": 1025, None: 1, "": 7}])
def test_every_row_against_a_plain_tree(spark, sizes):
    rng = random.Random(7)
    ids = rng.sample(range(-3000, 9000), 5000) + [1 << 62, -(1 << 63), (1 << 63) - 1]
    rng.shuffle(ids)
    rows = [(ids.pop(), rng.choice(["é", None, "", "made up"]), lang, rng.choice([None, 5]), "x", 1) for lang, n in sizes.items() for _ in range(n)]
    docs = spark.createDataFrame(rows, SCHEMA)
    made = manifest(docs, FIELDS)
    got = verified(docs, made, FIELDS).select("*", path_digest(F.col("path")).alias("proof")).collect()
    assert {r["id"]: (r["leaf"], r["subroot"], r["root"], r["proof"]) for r in got} == expected(rows)
    assert len(got) == len(rows) and all(r["verified"] and r["folded_root"] == r["root"] for r in got)
    changed = docs.withColumn("n_chars", F.when(F.col("doc_id") % 3 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars")))
    for r in verified(changed, made, FIELDS).join(docs, F.col("id") == F.col("doc_id")).collect():
        assert r["verified"] == (r["doc_id"] % 3 != 0 or r["n_chars"] is None)


def test_odd_documents(spark):
    docs = documents(spark, [*odd_documents(), (9, "Another text under an id that is taken.")])
    fields = ["doc_id", "source", "lang", "n_chars", "text"]
    made = manifest(docs, fields)
    got = verified(docs, made, fields).collect()
    assert len(got) == docs.count() and made.count() == len({i for i, _ in odd_documents()} - {None})
    assert all(r["verified"] == (r["root"] is not None) for r in got if r["id"] != 9)
    assert {r["verified"] for r in got if r["id"] == 9} == {True, False} and len({r["root"] for r in got if r["root"]}) == 1
    none = documents(spark, [])
    assert verified(none, manifest(none, fields), fields).count() == 0
