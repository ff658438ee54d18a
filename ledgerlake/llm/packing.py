"""Packing documents into training sequences of a fixed length.

The tokens of a run of documents are cut, in their order, into windows of at
most `length` tokens.  Cuts may fall after a document, after a sentence or, at
a price, inside a long sentence.  Dynamic programming over these places finds
the cuts with the least padding plus penalties; since the cost of a window is
the free room at its end, the best start of every window is the least element
of a sliding range, which a monotone queue keeps at hand.
"""

import zlib
from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import as_text, slices
from ledgerlake.llm.tokens import encoder

#: What a cut costs, in tokens of padding.
AFTER_DOCUMENT, AFTER_SENTENCE, IN_SENTENCE = 0, 4, 24
STEP = 128  # a sentence offers a cut every so many tokens
PIECES = "id {id}, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def best_cuts(places: np.ndarray, penalties: np.ndarray, length: int) -> list[int]:
    """The cheapest window ends for tokens 0 to places[-1]; two neighbouring places are at most `length` apart."""
    at, cost, before = [0, *places.tolist()], [0.0], [0]
    queue: deque[int] = deque([0])
    key = [0.0]  # cost of ending a window there plus its place: what a later window compares
    for i in range(1, len(at)):
        place = at[i]
        while at[queue[0]] < place - length:
            queue.popleft()
        start = queue[0]
        c = key[start] + length - place + penalties[i - 1]
        cost.append(c)
        before.append(start)
        k = c + place
        key.append(k)
        while queue and key[queue[-1]] >= k:
            queue.pop()
        queue.append(i)
    ends, i = [], len(at) - 1
    while i:
        ends.append(at[i])
        i = before[i]
    return ends[::-1]


class Packer:
    """Packs documents given one after another; what the last window leaves open goes on with the next ones."""

    def __init__(self, length: int, ends_sentence: np.ndarray, first_sequence: int):
        self.length, self.ends_sentence, self.sequence = length, ends_sentence, first_sequence
        self.docs: list[tuple[object, int, np.ndarray, int]] = []  # id, tokens already packed, the others, all

    def add(self, id, ids: np.ndarray) -> None:
        self.docs.append((id, 0, ids, len(ids)))

    def pack(self, last: bool) -> list[tuple]:
        """Pieces of all windows but the last, or of all if nothing follows."""
        if not self.docs:
            return []
        tokens = np.concatenate([d[2] for d in self.docs])
        ends = np.cumsum([len(d[2]) for d in self.docs])
        penalties = np.full(len(tokens) + 1, np.inf)
        steps = np.arange(STEP, len(tokens), STEP)
        penalties[steps] = IN_SENTENCE
        penalties[np.flatnonzero(self.ends_sentence[tokens]) + 1] = AFTER_SENTENCE
        penalties[ends] = AFTER_DOCUMENT
        places = np.flatnonzero(np.isfinite(penalties))
        places = places[places > 0]
        cuts = best_cuts(places, penalties[places], self.length)
        if last:
            cuts[-1:] = self._powers_of_two(cuts[-2] if len(cuts) > 1 else 0, cuts[-1])
        else:
            cuts.pop()
        pieces, k, begin = [], 0, 0
        for cut in cuts:
            offset, self.sequence = 0, self.sequence + 1
            while begin < cut:
                id, packed, ids, total = self.docs[k]
                first = int(ends[k]) - len(ids)
                end = min(cut, int(ends[k]))
                piece = ids[begin - first : end - first]
                pieces.append((id, packed + begin - first, len(piece), zlib.crc32(piece.astype("<u4").tobytes()), total, self.sequence - 1, offset))
                offset += len(piece)
                begin = end
                k += begin == ends[k]
        rest = self.docs[k:]
        if rest:
            id, packed, ids, total = rest[0]
            used = begin - (int(ends[k]) - len(ids))
            rest[0] = (id, packed + used, ids[used:], total)
        self.docs = rest
        return pieces

    def _powers_of_two(self, begin: int, end: int) -> list[int]:
        """Cut the very last window into sequences that need no padding."""
        cuts, left = [], end - begin
        while left:
            begin += 1 << left.bit_length() - 1
            left = end - begin
            cuts.append(begin)
        return cuts


def _sentence_ends(separator: int, path: str) -> np.ndarray:
    """Which ids end a sentence: those written with a full stop, question or exclamation mark or line end last."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    size = max(model.get_vocab_size(), separator + 1)
    texts = model.decode_batch([[i] for i in range(model.get_vocab_size())], skip_special_tokens=False)
    ends = np.zeros(size, dtype=bool)
    ends[: len(texts)] = [t.rstrip(" ").endswith((".", "!", "?", "\n")) for t in texts]
    return ends


def pack(docs: DataFrame, tokenizer: str, length: int = 1024, separator: int = 0, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens, sequence_id, offset.

    A document is its ids and then `separator`; a null or empty text is the
    separator alone.  Pieces of one sequence_id, ordered by offset, make a
    sequence of at most `length` tokens.  Each partition is packed on its own
    in the order of its rows, with nothing shuffled; its last few sequences are
    powers of two long, so they need no padding either.  ids_crc32 is the
    checksum of a piece's ids as little-endian 32-bit numbers.
    """
    rows = docs.select(F.col(id).alias("id"), as_text(F.col(text)).alias("text"))
    schema = PIECES.format(id=rows.schema["id"].dataType.simpleString())
    names = [c.split()[0] for c in schema.split(", ")]

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer)
        packer = Packer(length, _sentence_ends(separator, tokenizer), TaskContext.get().partitionId() << 40)
        end = np.array([separator], dtype=np.uint32)
        for rows in batches:
            ids = rows["id"].tolist()
            for first, run in slices(rows["text"].tolist()):
                for k, tokens in enumerate(encode([t.decode() for t in run])):
                    packer.add(ids[first + k], np.concatenate([tokens, end]))
                yield pd.DataFrame(packer.pack(last=False), columns=names)
        yield pd.DataFrame(packer.pack(last=True), columns=names)

    return rows.mapInPandas(packed, schema)
