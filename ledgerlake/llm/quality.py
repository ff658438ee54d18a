"""Quality scores by the votes of the nearest labelled texts.

Texts are compared in a latent semantic space: counts of short letter
sequences and of repeated words, weighted by how telling they are and reduced
by a singular value decomposition.  The labelled texts' vectors are broadcast;
every document is multiplied with all of them, block by block, and the labels
of the most similar ones are averaged with their similarities as weights.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import Words, as_text, slices

LETTER_TERMS = 1021  # cells for sequences of three bytes
EXTRA_TERMS = 3  # repeated words, capital letters, signs
_MULTIPLIERS = np.array([7919, 104729, 1299709], dtype=np.int64)
_KIND = np.zeros((256, 2), dtype=bool)
_KIND[65:91, 0] = True
_KIND[[c for c in range(33, 127) if not chr(c).isalnum()], 1] = True


def term_counts(texts: list[str | None]) -> np.ndarray:
    """How often each term stands in each text: one row of LETTER_TERMS + EXTRA_TERMS counts."""
    out = np.zeros((len(texts), LETTER_TERMS + EXTRA_TERMS), dtype=np.float32)
    for first, run in slices(texts):
        raw = np.frombuffer(b"".join(t + b"  " for t in run), dtype=np.uint8)
        sizes = np.array([len(t) for t in run])
        owner = np.repeat(np.arange(len(run)), sizes)
        at = np.arange(len(owner)) + 2 * owner
        wide = raw.astype(np.int64)
        terms = (wide[at] * _MULTIPLIERS[0] + wide[at + 1] * _MULTIPLIERS[1] + wide[at + 2] * _MULTIPLIERS[2]) % LETTER_TERMS
        part = out[first : first + len(run)]
        part[:, :LETTER_TERMS] = np.bincount(owner * LETTER_TERMS + terms, minlength=len(run) * LETTER_TERMS).reshape(-1, LETTER_TERMS)
        words = Words(run)
        each = words.hashes()
        again = np.flatnonzero(each[1:] == each[:-1]) + 1
        of = np.searchsorted(words.bounds, again, side="right") - 1
        again_inside = again != words.bounds[of]
        part[:, LETTER_TERMS] = np.bincount(of[again_inside], minlength=len(run))[: len(run)] * 5
        for k in (0, 1):
            part[:, LETTER_TERMS + 1 + k] = np.bincount(owner, _KIND[raw[at], k], minlength=len(run))
    return out


class Voters:
    """The latent space and the labelled vectors in it."""

    def __init__(self, counts: np.ndarray, labels: np.ndarray, size: int = 48, neighbours: int = 15):
        """counts: a row of term counts for each labelled text; labels: 0 or 1 for each."""
        self.neighbours, self.labels = neighbours, labels.astype(np.float32)
        self.usual = float(labels.mean()) if len(labels) else 0.5
        self.weights = np.log((len(counts) + 1) / ((counts > 0).sum(0) + 1)).astype(np.float32) + 1
        # All extra terms together weigh as much as the letter sequences of an ordinary text.
        self.weights[LETTER_TERMS:] = 8.0
        terms = self._weighted(counts)
        _, axes = np.linalg.eigh(terms.T.astype(np.float64) @ terms)
        self.axes = np.ascontiguousarray(axes[:, ::-1][:, :size], dtype=np.float32)
        self.vectors = self._unit(terms @ self.axes)

    def _weighted(self, counts: np.ndarray) -> np.ndarray:
        rate = counts / np.maximum(counts[:, :LETTER_TERMS].sum(1, keepdims=True), 1)
        return np.sqrt(rate) * self.weights

    @staticmethod
    def _unit(vectors: np.ndarray) -> np.ndarray:
        return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)

    def score(self, texts: list[str | None], block: int = 256) -> np.ndarray:
        """The weighted share of label 1 among each text's neighbours; among all for a text without characters."""
        if not len(self.labels):
            return np.full(len(texts), self.usual)
        k = min(self.neighbours, len(self.labels))
        out = np.zeros(len(texts))
        for i in range(0, len(texts), block):
            own = self._unit(self._weighted(term_counts(texts[i : i + block])) @ self.axes)
            likeness = own @ self.vectors.T
            nearest = np.argpartition(-likeness, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(likeness, nearest, 1), 0) ** 8 + 1e-9
            votes = (weight * self.labels[nearest]).sum(1) / weight.sum(1)
            out[i : i + block] = np.where(own.any(1), votes, self.usual)
        return out


def labelled_counts(docs: DataFrame, labels: DataFrame, label: str, rows: int, id: str = "doc_id", text: str = "text") -> tuple[np.ndarray, np.ndarray]:
    """Term counts and labels of up to `rows` labelled texts, picked by a hash of the id.

    The executors count; only one row of counts per labelled text reaches the driver.
    """
    picked = (
        labels.select(F.col(id).alias("k"), F.col(label).cast("int").alias("y"))
        .where("k is not null and y in (0, 1)")
        .orderBy(F.xxhash64("k"), "k", "y")
        .limit(rows)
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = term_counts(batch["t"].tolist())
            yield pd.DataFrame({"k": batch["k"], "y": batch["y"], "counts": [c.astype("<f4").tobytes() for c in counts]})

    texts = docs.select(F.col(id).cast("string").alias("k"), as_text(F.col(text)).alias("t"))
    found = texts.join(F.broadcast(picked.withColumn("k", F.col("k").cast("string"))), "k").mapInPandas(count, "k string, y int, counts binary")
    got = sorted((r["k"], r["y"], bytes(r["counts"])) for r in found.toLocalIterator())
    counts = np.frombuffer(b"".join(c for _, _, c in got), dtype="<f4").reshape(len(got), -1 if got else LETTER_TERMS + EXTRA_TERMS)
    return counts, np.array([y for _, y, _ in got], dtype=np.float32)


def quality(voters: Voters) -> Callable[[Column], Column]:
    """A column function from text to its score (0 to 1; null counts as the empty text)."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(voters.score(texts.tolist()), dtype="float64")

    return score
