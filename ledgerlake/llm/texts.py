"""Vectorised hashing of the words of many texts at once, and small text helpers."""

from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SLICE_BYTES = 1 << 20

_ODD = 0x9E3779B97F4A7C15
_INVERSE = pow(_ODD, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True
_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)


def ascii_lower(text: Column) -> Column:
    """`text` with A-Z lower-cased and every other character kept."""
    return F.translate(text, UPPER, UPPER.lower())


def as_text(text: Column) -> Column:
    """`text` as a string, null counting as the empty text."""
    return F.coalesce(text.cast("string"), F.lit(""))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base and of its inverse, modulo 2^64."""
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, 1 << (n - 1).bit_length())
        for name, base in (("up", _ODD), ("down", _INVERSE)):
            factors = np.full(size, base, dtype=np.uint64)
            factors[0] = 1
            _POWERS[name] = np.cumprod(factors, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each data[start:end]; equal bytes have equal hashes wherever they stand."""
    if not len(starts):
        return np.zeros(0, dtype=np.uint64)
    up, down = _powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def slices(texts: list[str], limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of consecutive texts in UTF-8 with their first index, each of about `limit` bytes or one longer text."""
    run, size, first = [], 0, 0
    for i, text in enumerate(texts):
        data = (text or "").encode("utf-8", "replace")
        if run and size + len(data) > limit:
            yield first, run
            run, size, first = [], 0, i
        run.append(data)
        size += len(data) + 1
    if run:
        yield first, run


class Words:
    """The blank-separated words of some texts, A-Z lower-cased.

    data: all bytes; starts, ends: of each word in it; bounds: text i has the
    words bounds[i] to bounds[i + 1].
    """

    def __init__(self, texts: list[bytes]):
        self.data = _LOWER[np.frombuffer(b" ".join([*texts, b""]), dtype=np.uint8)]
        inside = np.zeros(len(self.data) + 2, dtype=np.int8)
        inside[1:-1] = ~_BLANK[self.data]
        edges = np.diff(inside)
        self.starts, self.ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        offsets = np.concatenate(([0], np.cumsum([len(t) + 1 for t in texts])))
        self.bounds = np.searchsorted(self.starts, offsets)

    def hashes(self) -> np.ndarray:
        return span_hashes(self.data, self.starts, self.ends)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's runs of `size` words; a shorter text is one run, one without words none."""
    words = Words(texts)
    each = words.hashes()
    runs = each.copy()
    for k in range(1, size):
        runs[: len(each) - k] = runs[: len(each) - k] * np.uint64(_ODD) + each[k:]
    runs = mix(runs)
    out = []
    for a, b in zip(words.bounds[:-1], words.bounds[1:]):
        if b - a >= size:
            out.append(np.unique(runs[a : b - size + 1]))
        else:
            whole = 0
            for h in each[a:b].tolist():
                whole = (whole * _ODD + h + 1) & (1 << 64) - 1
            out.append(mix(np.array([whole] if b > a else [], dtype=np.uint64)))
    return out
