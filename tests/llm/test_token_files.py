"""Token files: round trips, single documents, damage, and the files read by zstandard itself."""

import glob
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from pyarrow import fs

from ledgerlake.llm import jobs
from ledgerlake.llm.token_files import read_file, read_tokens, write_tokens
from tests.llm.rows import documents, odd_documents
from tests.llm.test_tokens import library_ids, path

FILE = "word_bpe_49k.json"
END = 2


def whole(text):
    return np.array([*library_ids(FILE, text or ""), END], dtype="<u4").tobytes()


@pytest.mark.parametrize("sizes", [{}, {"frame_bytes": 64, "file_bytes": 300}])
def test_round_trip_of_odd_documents(spark, scratch_dir, sizes):
    rows, target = odd_documents(), os.path.join(scratch_dir, "tokens")
    write_tokens(documents(spark, rows), path(FILE), target, END, **sizes)
    got = sorted(read_tokens(spark, target).collect(), key=lambda r: r["start"])
    assert sorted(((r["id"], bytes(r["ids"])) for r in got), key=str) == sorted(((i, whole(t)) for i, t in rows), key=str)
    assert [r["id"] for r in got] == sorted((i for i, _ in rows), key=lambda i: -1 if i is None else i)
    start = 0
    for r in got:
        assert (r["start"], r["n_tokens"]) == (start, len(r["ids"]) // 4)
        start += r["n_tokens"]
    one = read_tokens(spark, target, only=[12, 6, 999]).collect()
    assert {(r["id"], r["start"]) for r in one} == {(r["id"], r["start"]) for r in got if r["id"] in (6, 12)}
    assert all(bytes(r["ids"]) == whole(dict(rows)[r["id"]]) for r in one)


def test_no_documents(spark, scratch_dir):
    target = os.path.join(scratch_dir, "tokens")
    write_tokens(documents(spark, []), path(FILE), target, END)
    assert read_tokens(spark, target).count() == 0


def test_only_frames_asked_for_are_unpacked(spark, scratch_dir):
    target = os.path.join(scratch_dir, "tokens")
    rows = [(i, f"made up text number {i} " * 20) for i in range(50)]
    write_tokens(documents(spark, rows).coalesce(1), path(FILE), target, END, frame_bytes=2000)
    file = max(glob.glob(f"{target}/*.zst"), key=os.path.getsize)
    data = bytearray(open(file, "rb").read())
    with fs.LocalFileSystem().open_input_file(file) as source:
        frames = [(rows["id"].to_pylist(), tokens) for rows, tokens in read_file(source)]
    assert len(frames) > 3
    # Any zstandard reader gets the same ids from the first frame, and skips the tables.
    plain = zstandard.ZstdDecompressor().stream_reader(bytes(data), read_across_frames=True).read()
    assert plain == b"".join(t.astype("<u2").tobytes() for _, t in frames)
    data[20] ^= 1  # damage the first frame
    open(file, "wb").write(data)
    with fs.LocalFileSystem().open_input_file(file) as source:
        (last, tokens), = read_file(source, wanted=pa.array(frames[-1][0][-1:]))
        assert last["id"].to_pylist() == frames[-1][0][-1:] and tokens.tobytes() == whole(rows[frames[-1][0][-1]][1])
    with pytest.raises((ValueError, zstandard.ZstdError)), fs.LocalFileSystem().open_input_file(file) as source:
        list(read_file(source))


def test_job_over_a_table(spark, scratch_dir):
    rows = odd_documents()
    documents(spark, rows).write.parquet(f"{scratch_dir}/documents.parquet")
    got = jobs.token_file_contents(spark, scratch_dir)
    assert got.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert sorted(((r["doc_id"], r["ids_crc32"]) for r in got.collect()), key=str) == sorted(((i, zlib.crc32(whole(t))) for i, t in rows), key=str)
