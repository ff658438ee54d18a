"""Copies found by sorting against groups made with a dictionary."""

import hashlib
import random

import pytest

from ledgerlake.llm.exact_dedup import copy_groups, drop_copies
from tests.llm.rows import documents, odd_documents

LOWER = {i: i + 32 for i in range(65, 91)}


def brute(rows, best):
    groups = {}
    for i, t in rows:
        groups.setdefault((t or "").translate(LOWER), []).append(i)
    out = []
    for text, ids in groups.items():
        keep = best([i for i in ids if i is not None], default=None)
        out += [(i, keep, len(ids), hashlib.sha256(text.encode()).hexdigest()) for i in ids]
    return sorted(out, key=str), len(groups)


@pytest.mark.parametrize("keep, best", [("smallest", min), ("largest", max)])
def test_copies_match_brute_force(spark, keep, best):
    rng = random.Random(4)
    # Made-up texts: one has a third of all rows, so its copies fill several partitions.
    rows = [(i, rng.choice(["hot text", "Hot Text", f"text {rng.randrange(900)}", f"shared beginning of many texts {i % 300}"])) for i in range(3000)]
    rows += odd_documents()
    got = copy_groups(documents(spark, rows), keep=keep).collect()
    expected, groups = brute(rows, best)
    assert sorted(((r["id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got), key=str) == expected
    kept = [r for r in got if r["kept"]]
    assert len(kept) == groups and all(r["id"] == r["keep_id"] for r in kept)


def test_dropping_keeps_every_column_and_one_row_of_each_text(spark):
    docs = documents(spark, odd_documents())
    out = drop_copies(docs)
    assert out.schema == docs.schema
    rows = out.collect()
    assert len(rows) == len({(t or "").translate(LOWER) for _, t in odd_documents()})
    assert {r["doc_id"] for r in rows if (r["text"] or "").lower() == "the same words here."} == {3}


def test_no_rows(spark):
    empty = documents(spark, [])
    assert copy_groups(empty).count() == 0 and drop_copies(empty).count() == 0
