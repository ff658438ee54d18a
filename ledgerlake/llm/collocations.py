"""Phrases whose words stand together more often than chance has it.

Frequent phrases are found by dynamic itemset counting.  The texts are dealt to
shards, which are read one after another in a circle.  Counting starts with
single words; as soon as both parts of a longer phrase (all words but the last,
all but the first) have reached the threshold in what was read so far, it is
counted too, beginning with the next shard, until every shard was read once with
it.  Short and long phrases are so counted in the same readings, and these end
once no shard holds anything that it wasn't asked for.

While that goes on, a phrase is a number of 32 bits, and which ones have reached
the threshold is told to the tasks by bit arrays of a fixed size.  Numbers that
are shared by chance only make a phrase be counted that turns out too rare: a
last reading counts the phrases that are left, and the longest ones, as texts.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.texts import UPPER, as_text, mix, slices, span_hashes
from ledgerlake.session import ensure_checkpoint_dir

SHARDS = 2
FILTER_BITS = 25  # 4 MB for each length of phrase
SLICE_BYTES, SLICE_ROWS = 1 << 20, 1000  # what a task works on at once
BREAKS = ".,;:!?\n\v\f\r"  # no phrase goes over these
KEYS = "words int, key int, n int"
COUNTS = "lang string, words int, phrase string, n long"

_TABLE = bytes.maketrans((UPPER + BREAKS + "\t").encode(), (UPPER.lower() + "\n" * len(BREAKS) + " ").encode())
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Filter:
    """The numbers of phrases that have reached the threshold, a bit array for each length of phrase.

    A phrase sets two bits, those that its first and its last bits name.
    """

    def __init__(self, lengths: int, bits: int, packed: bytes | None = None):
        self.bits = bits
        words = np.zeros(lengths << bits - 6, np.uint64) if packed is None else np.frombuffer(zstandard.decompress(packed), np.uint64)
        self.words = words.reshape(lengths, -1)

    def __reduce__(self) -> tuple:
        # Most bits are unset: tasks get little more than the phrases' places.
        return Filter, (len(self.words), self.bits, zstandard.compress(self.words.tobytes()))

    def with_bits(self, found: pa.Table) -> "Filter":
        """A copy with more bits set: rows of (words, at, bits), as `_filter_bits` makes them."""
        more = Filter(len(self.words), self.bits)
        more.words |= self.words
        more.words[found["words"].to_numpy() - 1, found["at"].to_numpy()] |= found["bits"].to_numpy().view(np.uint64)
        return more

    def has(self, length: int, keys: np.ndarray) -> np.ndarray:
        found = np.ones(len(keys), dtype=bool)
        for at in (keys & np.uint32((1 << self.bits) - 1), keys >> np.uint32(32 - self.bits)):
            found &= self.words[length - 1][at >> np.uint32(6)] >> (at & np.uint32(63)).astype(np.uint64) & np.uint64(1) == 1
        return found


class Sums:
    """Counts of phrases by number, added up over what a task reads, as rows of KEYS.

    At most about `most` numbers are held for each length of phrase; when they
    are more than half of that after adding up, they are given out.
    """

    def __init__(self, lengths: int, most: int = 1 << 21):
        self.most = most
        self.held: list[list[tuple[np.ndarray, np.ndarray]]] = [[] for _ in range(lengths)]

    def add(self, length: int, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        held = self.held[length - 1]
        held.append(np.unique(keys, return_counts=True))
        if sum(len(k) for k, _ in held) > self.most:
            held[:] = [self._summed(length)]
            if len(held[0][0]) > self.most // 2:
                yield from self.flush(length)

    def _summed(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = (np.concatenate(c) for c in zip(*self.held[length - 1]))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        first = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
        return keys[first], np.add.reduceat(counts[order], first)

    def flush(self, length: int) -> Iterator[pa.RecordBatch]:
        if any(len(k) for k, _ in self.held[length - 1]):
            keys, counts = self._summed(length)
            columns = [np.full(len(keys), length, np.int32), keys.view(np.int32), counts.astype(np.int32)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["words", "key", "n"])
        self.held[length - 1] = []


def _filter_bits(phrases: DataFrame, bits: int) -> DataFrame:
    """The parts of the bit arrays (words, at, bits) in which some phrases (words, key) set a bit."""
    key = F.col("key").cast("long").bitwiseAND((1 << 32) - 1)
    places = F.explode(F.array(key.bitwiseAND((1 << bits) - 1), F.shiftright(key, 32 - bits)))
    bit = F.expr("shiftleft(1L, cast(place & 63 as int))")
    return phrases.select("words", places.alias("place")).groupBy("words", F.shiftright("place", 6).alias("at")).agg(F.bit_or(bit).alias("bits"))


class Phrases:
    """The words of some texts of one language, and where phrases of them stand.

    distinct: the different words; code: which of them each word is.
    """

    def __init__(self, lang: str, texts: list[bytes]):
        data = np.frombuffer(b"\n".join([*texts, b""]).translate(_TABLE), dtype=np.uint8)
        line = data == 10
        inside = np.zeros(len(data) + 2, dtype=np.int8)
        inside[1:-1] = ~(line | (data == 32))
        edges = np.diff(inside)
        starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
        self.piece = np.cumsum(line, dtype=np.int32)[starts]
        offsets = np.concatenate(([0], np.cumsum(ends - starts)))
        letters = data[inside[1:-1].view(bool)]
        coded = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(letters)]).dictionary_encode()
        self.code, self.distinct = coded.indices.to_numpy(), coded.dictionary
        bounds = np.concatenate(([0], np.cumsum(pc.binary_length(self.distinct).to_numpy())))
        self.own = span_hashes(np.frombuffer(b"".join(self.distinct.to_numpy(zero_copy_only=False)), np.uint8), bounds[:-1], bounds[1:])
        name = np.frombuffer(lang.encode() + b"/", np.uint8)
        self.seed = span_hashes(name, np.array([0]), np.array([len(name)]))[0]

    def counted(self, longest: int, now: Filter, before: Filter | None = None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each length the places and numbers of phrases that `now` asks for and `before` didn't.

        All words are asked for from the start, longer phrases if both parts are in the filter.
        """
        at, raw = np.arange(len(self.code)), self.own[self.code]
        asked = np.ones(len(at), dtype=bool) if before is None else np.zeros(len(at), dtype=bool)
        for length in range(1, longest + 1):
            keys = (mix(raw ^ self.seed) >> np.uint64(32)).astype(np.uint32)
            yield length, at[asked], keys[asked]
            if length == longest:
                return
            known = now.has(length, keys)
            known_before = None if before is None else before.has(length, keys)
            first = np.flatnonzero(known[:-1] & known[1:] & (at[1:] == at[:-1] + 1))
            first = first[self.piece[at[first]] == self.piece[at[first + 1] + length - 1]]
            asked = np.ones(len(first), dtype=bool) if before is None else ~(known_before[first] & known_before[first + 1])
            at = at[first]
            raw = raw[first] * _FACTOR + self.own[self.code[at + length]]

    def texts(self, at: np.ndarray, length: int) -> tuple[pa.Array, np.ndarray]:
        """The different phrases of `length` words at some places, and how often each stands there."""
        group = self.code[at].astype(np.int64)
        for k in range(1, length):
            group = np.unique(group * len(self.distinct) + self.code[at + k], return_inverse=True)[1]
        _, first, n = np.unique(group, return_index=True, return_counts=True)
        first = at[first]
        parts = [self.distinct.take(pa.array(self.code[first + k])) for k in range(length)]
        return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())).cast(pa.string()), n


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, Phrases]]:
    for batch in (b.slice(first, SLICE_ROWS) for b in batches for first in range(0, b.num_rows, SLICE_ROWS)):
        langs = batch["lang"].dictionary_encode()
        for k, name in enumerate(langs.dictionary.to_pylist()):
            for _, run in slices(batch["text"].filter(pc.equal(langs.indices, k)).to_pylist(), SLICE_BYTES):
                phrases = Phrases(name, run)
                if len(phrases.code):
                    yield name, phrases


def frequent_parts(texts: DataFrame, folder: str, min_count: int, longest: int, shards: int, bits: int) -> Filter:
    """A filter that has all words and phrases of up to `longest` words found at least `min_count` times in (lang, text, shard)."""
    spark = texts.sparkSession
    asked: list[Filter | None] = [None] * shards
    now, step = Filter(longest, bits), 0
    totals: dict[int, str] = {}  # where the latest counts of each length of phrase are
    while any(a is None or not np.array_equal(a.words, now.words) for a in asked):
        shard = step % shards
        step += 1
        if asked[shard] is not None and np.array_equal(asked[shard].words, now.words):
            continue
        told = spark.sparkContext.broadcast((now, asked[shard]))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            known, before = told.value
            sums = Sums(longest)
            for _, phrases in _by_language(batches):
                for length, _, keys in phrases.counted(longest, known, before):
                    # What has reached the threshold needs no more counting here.
                    yield from sums.add(length, keys[~known.has(length, keys)])
            for length in range(1, longest + 1):
                yield from sums.flush(length)

        texts.where(F.col("shard") == shard).select("lang", "text").mapInArrow(count, KEYS).write.parquet(f"{folder}/keys/step={step}")
        told.destroy()
        asked[shard] = now
        found = spark.read.schema(KEYS).parquet(f"{folder}/keys/step={step}")
        changed = [r["words"] for r in found.select("words").distinct().collect()]
        # Rare phrases so far, one row each, are carried on instead of adding up all steps again.
        for path in {totals[words] for words in changed if words in totals}:
            lengths = [words for words in changed if totals.get(words) == path]
            found = found.union(spark.read.schema(KEYS).parquet(path).where(F.col("words").isin(lengths) & (F.col("n") < min_count)))
        path = f"{folder}/totals/step={step}"
        found.groupBy("words", "key").agg(F.least(F.sum("n"), F.lit(min_count)).cast("int").alias("n")).write.parquet(path)
        totals.update(dict.fromkeys(changed, path))
        now = now.with_bits(_filter_bits(spark.read.schema(KEYS).parquet(path).where(F.col("n") >= min_count), bits).toArrow())
    return now


def phrase_counts(docs: DataFrame, min_count: int, longest: int, lang: str, text: str, shards: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """(lang, phrase, words, n) of all phrases found at least `min_count` times, and (lang, total) words of each lang."""
    spark = docs.sparkSession
    folder = f"{ensure_checkpoint_dir(spark)}/phrases-{uuid.uuid4().hex}"
    rows = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"), as_text(F.col(text)).alias("text"))
    rows.withColumn("shard", F.spark_partition_id() % shards).write.partitionBy("shard").parquet(f"{folder}/texts")
    texts = spark.read.schema("lang string, text string, shard int").parquet(f"{folder}/texts")
    told = spark.sparkContext.broadcast(frequent_parts(texts, folder, min_count, longest - 1, shards, bits))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, phrases in _by_language(batches):
            found = [(0, pa.array([None], pa.string()), np.array([len(phrases.code)]))]
            for length, at, keys in phrases.counted(longest, told.value):
                found.append((length, *phrases.texts(at if length == longest else at[told.value.has(length, keys)], length)))
            for length, texts, n in found:
                columns = [pa.repeat(pa.scalar(name), len(n)), pa.repeat(pa.scalar(length, pa.int32()), len(n)), texts, pa.array(n)]
                yield pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "n"])

    counts = texts.select("lang", "text").mapInArrow(count, COUNTS).groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))
    counts = counts.where((F.col("n") >= min_count) | (F.col("words") == 0)).checkpoint()
    return counts.where("words > 0"), counts.where("words = 0").select("lang", F.col("n").alias("total"))


def collocations(
    docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000, inside_percent: int = 100,
    lang: str = "lang", text: str = "text", shards: int = SHARDS, filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """The `top` phrases of each lang: lang, rank, phrase, a, l, r, n, score.

    A phrase is 2 to `longest` words in a row without a sign of BREAKS between
    them, A-Z in lower case, found a >= `min_count` times; occurrences may
    overlap.  Cut in two it scores floor(1000 * a * n / (l * r)), where l and r
    count its parts and n all words of the lang; its lowest-scoring cut counts,
    the earliest of equal ones.  A phrase that stands in a longer one in at
    least `inside_percent` of its occurrences is left out.  Equal scores rank
    by a, then by the phrase's bytes.

    A null lang is `und`, a null text is empty; repeated rows count each time.
    """
    counts, totals = phrase_counts(docs, min_count, longest, lang, text, shards, filter_bits)
    words, size = F.split("phrase", " "), F.col("words")

    def joined(first: Column | int, length: Column | int) -> Column:
        return F.array_join(F.slice(words, first, length), " ")

    long_ones = counts.where("words > 1")
    # A phrase of which a share stands in some longer one has that share at least in one that is longer by a word.
    wider = long_ones.where("words > 2").select("lang", F.explode(F.array(joined(F.lit(1), size - 1), joined(F.lit(2), size - 1))).alias("phrase"), F.col("n").alias("wider"))
    wider = wider.groupBy("lang", "phrase").agg(F.max("wider").alias("wider"))
    kept = long_ones.join(wider, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("wider") < inside_percent * F.col("n"), F.lit(True)))

    cuts = kept.select("lang", "phrase", "words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    cuts = cuts.withColumns({"left": joined(F.lit(1), F.col("cut")), "right": joined(F.col("cut") + 1, size - F.col("cut"))})
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = {c: f"cast({c} as decimal(38,0))" for c in ("a", "total", "l", "r")}
    score = F.expr(f"(1000 * {exact['a']} * {exact['total']}) div ({exact['l']} * {exact['r']})")
    scored = cuts.join(totals, "lang").groupBy("lang", "phrase", "a", F.col("total").alias("n")).agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("best"))
    scored = scored.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # The best of each part of a lang first, so that no task ranks all phrases of one.
    part = F.pmod(F.xxhash64("phrase"), F.lit(16))
    best = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return best.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
