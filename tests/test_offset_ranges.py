"""Seen-offset ranges used by streaming de-duplication, checked against Python sets."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerlake.streaming.dedupe import add_offsets, contains

EMPTY = np.empty(0, dtype=np.int64)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 200), max_size=40), max_size=8), st.lists(st.integers(-5, 210), max_size=60))
def test_ranges_equal_a_set(batches, probes):
    starts, ends = EMPTY, EMPTY
    seen = set()
    for batch in batches:
        starts, ends = add_offsets(starts, ends, np.array(batch, dtype=np.int64))
        seen.update(batch)
        assert np.all(starts <= ends)
        assert np.all(starts[1:] > ends[:-1] + 1)
        covered = set()
        for s, e in zip(starts.tolist(), ends.tolist()):
            covered.update(range(s, e + 1))
        assert covered == seen
    probe = np.array(probes, dtype=np.int64)
    assert contains(starts, ends, probe).tolist() == [p in seen for p in probes]


def test_contiguous_offsets_make_one_range():
    starts, ends = add_offsets(EMPTY, EMPTY, np.arange(1000, 0, -1, dtype=np.int64))
    starts, ends = add_offsets(starts, ends, np.array([1001, 1003], dtype=np.int64))
    assert starts.tolist() == [1, 1003] and ends.tolist() == [1001, 1003]
