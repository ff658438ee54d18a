"""Streaming de-duplication of re-read topic records with state that stays small.

A re-read copy of a record has the (topic, partition, offset) of a record
already seen.  Keeping one state entry per seen key grows with every message
ever received.  Offsets of a topic partition are nearly contiguous, so the
state here is the set of seen offsets stored as sorted disjoint ranges
[start, end]: its size follows the number of gaps in the offset sequence, not
the number of messages.  A topic partition is dealt over LANES tasks by the
remainder of its offsets; within a lane, offsets divided by LANES are nearly
contiguous again.  The result is exact whatever
order the records arrive in; a record is emitted the first time its offset
is seen and never again.

Each micro-batch's rows of one lane are handled chunk by chunk
(Arrow batches), so a busy partition is streamed through the function rather
than held whole.
"""

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

# Tasks that share a topic partition.  State is kept by lane: a changed number needs a new stream checkpoint.
LANES = 16

SEEN_RANGES = "starts array<bigint>, ends array<bigint>"


def contains(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """True where an offset lies in one of the sorted disjoint ranges."""
    if len(starts) == 0:
        return np.zeros(len(offsets), dtype=bool)
    i = np.searchsorted(starts, offsets, side="right") - 1
    return (i >= 0) & (offsets <= ends[np.clip(i, 0, None)])


def add_offsets(starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ranges with `offsets` added, merged so that touching ranges become one."""
    x = np.unique(offsets)
    if len(x) == 0:
        return starts, ends
    breaks = np.flatnonzero(np.diff(x) != 1)
    run_starts = x[np.concatenate(([0], breaks + 1))]
    run_ends = x[np.concatenate((breaks, [len(x) - 1]))]
    s = np.concatenate((starts, run_starts))
    e = np.concatenate((ends, run_ends))
    order = np.argsort(s, kind="stable")
    s, e = s[order], e[order]
    reach = np.maximum.accumulate(e)
    new_group = np.concatenate(([True], s[1:] > reach[:-1] + 1))
    first = np.flatnonzero(new_group)
    last = np.concatenate((first[1:] - 1, [len(s) - 1]))
    return s[first], reach[last]


def _first_copies(key, chunks: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    if state.exists:
        saved_starts, saved_ends = state.get
        starts = np.asarray(saved_starts, dtype=np.int64)
        ends = np.asarray(saved_ends, dtype=np.int64)
    else:
        starts = ends = np.empty(0, dtype=np.int64)
    for chunk in chunks:
        offsets = chunk["offset"].to_numpy(dtype=np.int64) // LANES
        fresh = ~contains(starts, ends, offsets) & ~pd.Series(offsets).duplicated().to_numpy()
        if fresh.any():
            yield chunk[fresh].drop(columns="_lane")
            starts, ends = add_offsets(starts, ends, offsets[fresh])
    state.update((starts.tolist(), ends.tolist()))


def drop_reread_copies(envelope: DataFrame) -> DataFrame:
    """The streaming envelope with each (topic, partition, offset) emitted once.

    Appends rows (usable with file sinks and with aggregations downstream).
    Records with a NULL topic, partition or offset cannot be told apart and
    are dropped.
    """
    keyed = envelope.where("topic IS NOT NULL AND partition IS NOT NULL AND offset IS NOT NULL")
    # Python gets times as whole microseconds: local times repeat an hour each autumn.
    times = [f.name for f in envelope.schema if isinstance(f.dataType, T.TimestampType)]
    plain = keyed.withColumns({c: F.unix_micros(c) for c in times})
    first = plain.withColumn("_lane", F.pmod("offset", F.lit(LANES))).groupBy("topic", "partition", "_lane").applyInPandasWithState(
        _first_copies,
        outputStructType=plain.schema,
        stateStructType=SEEN_RANGES,
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return first.withColumns({c: F.timestamp_micros(c) for c in times})
