"""Counts and packed sequences against the tokenizer library itself."""

import functools
import os
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlake.llm.packing import best_cuts, pack
from ledgerlake.llm.token_counts import token_counts
from ledgerlake.llm.tokens import encoder
from tests.llm.rows import documents, odd_documents

FILES = ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@functools.cache
def library(name):
    return sentencepiece.SentencePieceProcessor(model_file=path(name)) if name.endswith(".model") else Tokenizer.from_file(path(name))


def library_ids(name, text):
    if name.endswith(".model"):
        return library(name).encode(text)
    return library(name).encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", FILES)
def test_ids_are_those_of_the_library(name):
    texts = ["", " ", "It's  a\t\ttest\n\n", "naïve 日本語 😀 x", "a <|endoftext|>  b", "1234 $$$ !!!", "don't'll"]
    assert [ids.tolist() for ids in encoder(path(name))(texts)] == [library_ids(name, t) for t in texts]


@pytest.mark.parametrize("name", FILES[:1] + FILES[2:])
def test_counts_and_store(spark, scratch_dir, name):
    rows, cache = odd_documents(), os.path.join(scratch_dir, "counts")
    expected = sorted([(i, len((t or "").encode()), len(library_ids(name, t or ""))) for i, t in rows], key=str)
    for _ in range(2):  # the second time from the store alone
        got = token_counts(documents(spark, rows), path(name), cache).collect()
        assert sorted([(r["id"], r["n_bytes"], r["n_tokens"]) for r in got], key=str) == expected
        assert spark.read.parquet(cache).count() == len({t or "" for _, t in rows})
    more = [*rows, (99, "something new")]
    token_counts(documents(spark, more), path(name), cache).collect()
    assert spark.read.parquet(cache).count() == len({t or "" for _, t in more})
    assert token_counts(documents(spark, []), path(name), cache).count() == 0


def test_packing_round_trip_and_padding(spark):
    words = "Some made up sentence of ten words or so here. "
    rows = [*odd_documents(), *((100 + i, words * (i % 37)) for i in range(400))]
    pieces = pack(documents(spark, rows), path(FILES[0])).collect()
    expected = sorted(([*library_ids(FILES[0], t or ""), 0] for i, t in rows if i is not None and i != 9), key=str)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    texts = {i: np.array([*library_ids(FILES[0], t or ""), 0], dtype="<u4") for i, t in rows}
    for i, own in by_doc.items():
        if i in (None, 9):
            continue
        own.sort(key=lambda p: p["start"])
        at = 0
        for p in own:
            assert (p["start"], p["doc_tokens"]) == (at, len(texts[i])) and p["length"] > 0
            assert p["ids_crc32"] == zlib.crc32(texts[i][at : at + p["length"]].tobytes())
            at += p["length"]
        assert at == len(texts[i])
    assert len(by_doc) - 2 == len(expected) and sum(p["length"] for p in pieces) == sum(len(library_ids(FILES[0], t or "")) + 1 for _, t in rows)
    padding = 0
    for own in by_sequence.values():
        own.sort(key=lambda p: p["offset"])
        assert [p["offset"] for p in own] == [sum(p["length"] for p in own[:k]) for k in range(len(own))]
        total = sum(p["length"] for p in own)
        assert total <= 1024
        padding += 0 if total & (total - 1) == 0 else 1024 - total
    assert padding < 0.02 * sum(p["length"] for p in pieces)
    assert pack(documents(spark, []), path(FILES[0])).count() == 0


def test_cuts_are_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(200):
        places = np.cumsum(rng.integers(1, 5, 9))
        penalties = rng.integers(0, 4, 9).astype(float)

        def cost(ends):
            starts = [0, *ends[:-1]]
            if any(b - a > 7 for a, b in zip(starts, ends)):
                return np.inf
            return sum(7 - (b - a) + penalties[places.tolist().index(b)] for a, b in zip(starts, ends))

        inner = places[:-1].tolist()
        every = [[p for k, p in enumerate(inner) if n >> k & 1] + [int(places[-1])] for n in range(256)]
        assert cost(best_cuts(places, penalties, 7)) == min(map(cost, every))
