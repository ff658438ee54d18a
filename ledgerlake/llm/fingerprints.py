"""Document fingerprints from which differences can be read back.

A text is cut into short passages, at line ends and at places that the text
itself determines, and the passages' digests go into an invertible Bloom
lookup table: each adds its digest, a checksum and a count to three cells.
Two tables can be subtracted cell by cell; what the texts share cancels out,
and peeling the cells that hold a single digest recovers the others one after
another.  Where the tables are too small for the difference, larger ones are
built until peeling succeeds, so the result is exact at any size.
"""

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.texts import mix, slices, span_hashes

CELLS = 24  # of a fingerprint
PASSES = 3  # cells for each digest, one in every third of the table
_SLICE_BYTES = 1 << 18  # of text worked on at once
_ROWS = 50  # worked on at once
_ROOM = 1.5  # cells for each passage; peeling needs 1.23
_CHECK = np.uint64(0xA5A5F00DCAFE1234)
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[9, 10, 11, 12, 13, 32]] = True
_LOOK_BACK = 4  # a passage ends after a word whose last bytes, so many, have an even sum


def passages(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """The digests of all passages and the number of the text each belongs to; a repeated passage gets new digests."""
    digests, owners = [np.zeros(0, dtype=np.uint64)], [np.zeros(0, dtype=np.int64)]
    for first, run in slices(texts, _SLICE_BYTES):
        data = np.frombuffer(b"\n".join([*run, b""]), dtype=np.uint8)
        sizes = np.array([len(t) + 1 for t in run])
        text_ends = np.cumsum(sizes) - 1
        sums = np.concatenate(([0], np.cumsum(data, dtype=np.int64)))
        at = np.arange(len(data))
        back = np.maximum(at - _LOOK_BACK, np.repeat(text_ends + 1 - sizes, sizes))
        ends = (data == 10) | _BREAK[data] & ((sums[at] - sums[back]) % 2 == 0)
        stops = np.flatnonzero(ends) + 1
        starts = np.concatenate(([0], stops[:-1]))
        # The line end that follows a text isn't part of it.
        own_stops = stops - np.isin(stops - 1, text_ends)
        owner = np.searchsorted(text_ends, starts)
        full = own_stops > starts
        digest, owner = span_hashes(data, starts[full], own_stops[full]), owner[full]
        order = np.lexsort((digest, owner))
        digest, owner = digest[order], owner[order]
        new = np.ones(len(digest), dtype=bool)
        new[1:] = (digest[1:] != digest[:-1]) | (owner[1:] != owner[:-1])
        at = np.flatnonzero(new)
        repeat = np.arange(len(digest)) - at[np.cumsum(new) - 1] if len(at) else np.zeros(0, dtype=np.int64)
        digests.append(mix(digest + repeat.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)))
        owners.append(owner + first)
    return np.concatenate(digests), np.concatenate(owners)


class Tables:
    """A table of sizes[i] cells for each text i, side by side; sizes are multiples of PASSES."""

    def __init__(self, sizes: np.ndarray):
        self.sizes, self.starts = sizes, np.concatenate(([0], np.cumsum(sizes)))
        self.counts = np.zeros(self.starts[-1], dtype=np.int64)
        self.sums, self.checks = np.zeros(self.starts[-1], dtype=np.uint64), np.zeros(self.starts[-1], dtype=np.uint64)

    def add(self, digests: np.ndarray, owners: np.ndarray, signs: np.ndarray | int = 1) -> np.ndarray:
        """Add each digest to its cells, one in every third of its owner's table; returns the cells."""
        signs = np.broadcast_to(np.int64(signs), len(digests))
        factor, third = signs.astype(np.uint64), self.sizes[owners] // PASSES
        spread = mix(digests + self.sizes[owners].astype(np.uint64))
        sums, checks = digests * factor, mix(digests ^ _CHECK) * factor
        touched = [self.starts[owners] + k * third + (spread >> np.uint64(20 * k)).astype(np.int64) % third for k in range(PASSES)]
        for cells in touched:
            np.add.at(self.counts, cells, signs)
            np.add.at(self.sums, cells, sums)
            np.add.at(self.checks, cells, checks)
        return np.concatenate(touched)

    def between(self, left: np.ndarray, right: np.ndarray) -> "Tables":
        """For tables of one size: those numbered `left` less those numbered `right`."""
        out = Tables(self.sizes[left])
        for name in ("counts", "sums", "checks"):
            cells = getattr(self, name).reshape(len(self.sizes), -1)
            setattr(out, name, (cells[left] - cells[right]).ravel())
        return out

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(digests, owners, signs, done): what the tables hold, and which of them could be emptied."""
        found = [(np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64))]
        changed = np.arange(len(self.counts))
        while len(changed):
            single = changed[np.abs(self.counts[changed]) == 1]
            factor = self.counts[single].astype(np.uint64)
            digests = self.sums[single] * factor
            pure = mix(digests ^ _CHECK) * factor == self.checks[single]
            single, digests = single[pure], digests[pure]
            owners, signs = np.searchsorted(self.starts, single, side="right") - 1, self.counts[single]
            order = np.lexsort((digests, owners))
            owners, signs, digests = owners[order], signs[order], digests[order]
            once = np.ones(len(order), dtype=bool)
            once[1:] = (digests[1:] != digests[:-1]) | (owners[1:] != owners[:-1])
            found.append((digests[once], owners[once], signs[once]))
            changed = self.add(digests[once], owners[once], -signs[once])
        left = np.flatnonzero((self.counts != 0) | (self.sums != 0) | (self.checks != 0))
        done = np.ones(len(self.sizes), dtype=bool)
        done[np.searchsorted(self.starts, left, side="right") - 1] = False
        return *(np.concatenate(part) for part in zip(*found)), done


class Sketched:
    """The passages and fingerprints of some texts; each distinct text is cut and hashed once."""

    def __init__(self, texts: list[str | None]):
        numbers: dict[str, int] = {}
        self.which = np.array([numbers.setdefault(t or "", len(numbers)) for t in texts], dtype=np.int64)
        self.digests, owners = passages(list(numbers))
        self.bounds = np.searchsorted(owners, np.arange(len(numbers) + 1))
        self.tables = Tables(np.full(len(numbers), CELLS))
        self.tables.add(self.digests, owners)

    def n_passages(self, texts: np.ndarray) -> np.ndarray:
        at = self.which[texts]
        return self.bounds[at + 1] - self.bounds[at]

    def passages_of(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The digests of the given texts and, for each, the position of its text in `texts`."""
        sizes = self.n_passages(texts)
        shift = self.bounds[self.which[texts]] - (np.cumsum(sizes) - sizes)
        return self.digests[np.arange(sizes.sum()) + np.repeat(shift, sizes)], np.repeat(np.arange(len(texts)), sizes)

    def fingerprints(self) -> list[bytes]:
        """The table of each text: its cells' counts (16 bits), digest sums (64) and checksums (32)."""
        parts = [self.tables.counts.astype("<u2"), self.tables.sums.astype("<u8"), self.tables.checks.astype("<u4")]
        return [b"".join(p[i * CELLS : (i + 1) * CELLS].tobytes() for p in parts) for i in self.which.tolist()]

    def differences(self, left: np.ndarray, right: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(digests, pair numbers, signs) of what pairs of texts differ in.

        The fingerprints are tried first.  A pair that they can't tell gets
        tables with room for all its passages, doubled until peeling succeeds.
        """
        tables, pairs, room = self.tables.between(self.which[left], self.which[right]), np.arange(len(left)), _ROOM
        while len(pairs):
            digests, owners, signs, done = tables.peel()
            whole = done[owners]
            yield digests[whole], pairs[owners[whole]], signs[whole]
            pairs = pairs[~done]
            total = self.n_passages(left[pairs]) + self.n_passages(right[pairs])
            tables = Tables(PASSES * (CELLS + np.ceil(total * room / PASSES).astype(np.int64)))
            tables.add(*self.passages_of(left[pairs]))
            tables.add(*self.passages_of(right[pairs]), -1)
            room *= 2

    def likeness(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Shared passages as a share of all passages of both texts: 1 for equal texts, also for two empty ones."""
        differ = np.zeros(len(left))
        for _, pairs, _ in self.differences(left, right):
            differ += np.bincount(pairs, minlength=len(left))
        return 1 - differ / np.maximum(self.n_passages(left) + self.n_passages(right), 1)


def differing_passages(left: list[str | None], right: list[str | None]) -> list[tuple[set[int], set[int]]]:
    """For each pair of texts, the digests of the passages that only the left and only the right one has."""
    out: list[tuple[set[int], set[int]]] = [(set(), set()) for _ in left]
    numbers = np.arange(len(left))
    for digests, pairs, signs in Sketched([*left, *right]).differences(numbers, numbers + len(left)):
        for digest, pair, sign in zip(digests.tolist(), pairs.tolist(), signs.tolist()):
            out[pair][sign < 0].add(digest)
    return out


@F.pandas_udf(T.StringType())
def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """A text's fingerprint; equal texts have equal ones, and null counts as the empty text."""
    for texts in batches:
        rows = texts.tolist()
        out = [base64.b64encode(f).decode() for i in range(0, len(rows), _ROWS) for f in Sketched(rows[i : i + _ROWS]).fingerprints()]
        yield pd.Series(out, dtype="object")


@F.pandas_udf(T.StructType().add("fingerprints", T.ArrayType(T.StringType())).add("likeness", T.ArrayType(T.DoubleType())))
def compared(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.DataFrame]:
    """The fingerprints of several text columns, and how much of its passages the first shares with each other one (0 to 1)."""
    for columns in batches:
        out = []
        for i in range(0, len(columns[0]), _ROWS):
            parts = [c.iloc[i : i + _ROWS].tolist() for c in columns]
            sketched, rows = Sketched([t for part in parts for t in part]), np.arange(len(parts[0]))
            prints = [base64.b64encode(f).decode() for f in sketched.fingerprints()]
            near = [sketched.likeness(rows, rows + k * len(rows)).tolist() for k in range(1, len(parts))]
            out += [(prints[r :: len(rows)], [n[r] for n in near]) for r in rows.tolist()]
        yield pd.DataFrame(out, columns=["fingerprints", "likeness"])
