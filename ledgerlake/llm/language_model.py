"""How likely texts are under a hierarchical Pitman-Yor model of their words.

Words are customers of restaurants.  Each word that another one follows has a
restaurant of its own, and so has the start of a text; all share one parent
restaurant, whose own parent is even over the words learnt from and one more,
which stands for all others.  After a word never learnt from, the parent decides.
Tables are seated by Gibbs sampling: sweep by sweep, every word's customers are
seated anew given all tables of the sweep before, and the tables of the last
sweeps are averaged for the predictive probabilities.

Texts are read in chunks.  A chunk sends each range of word hashes its pairs of
a word and the one before, and gets back their probabilities.  The totals of a
restaurant are kept by the range that its context's hash falls in, which sums
them over all ranges between sweeps, so no task ever holds the whole vocabulary.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.texts import Words, as_text, slices

DISCOUNT, STRENGTH = 0.5, 100.0  # of the contexts' restaurants
PARENT_DISCOUNT, PARENT_STRENGTH = 0.7, 10.0
SWEEPS, KEPT_SWEEPS = 6, 4
CHUNK_WORDS = 1 << 20
SEATED_ONE_BY_ONE = 40  # customers of a word; the tables of further ones are drawn at once
_END = np.uint64(0x1D0C0FF1CE)  # the token after the last word of a text
_START = np.uint64(0x57A127)  # the context of the first word of a text
_PAIR_BYTES = 20


def _packed(word: np.ndarray, context: np.ndarray, count: np.ndarray) -> bytes:
    """Pairs as bytes, column by column, which compresses better than pair by pair."""
    return word.astype("<u8").tobytes() + context.astype("<u8").tobytes() + count.astype("<u4").tobytes()


def _unpacked(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    n = len(data) // _PAIR_BYTES
    return np.frombuffer(data, "<u8", n), np.frombuffer(data, "<u8", n, 8 * n), np.frombuffer(data, "<u4", n, 16 * n)


def _range_of(hashes: np.ndarray, ranges: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def _chunks(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """Rows (chunk, part, pairs, ids, trained, tokens, sizes).

    Part -1 has the chunk's texts: their ids, whether they train the model, and
    their tokens as numbers of (word, context) pairs; the others have the pairs.
    """
    held: list[tuple] = []
    count, id_type = 0, None

    def ended() -> pa.RecordBatch:
        ids, trained, sizes, tokens, contexts = (list(c) for c in zip(*held))
        tokens, contexts = np.concatenate(tokens), np.concatenate(contexts)
        order = np.lexsort((contexts, tokens))
        new = np.ones(len(order), dtype=bool)
        new[1:] = (tokens[order][1:] != tokens[order][:-1]) | (contexts[order][1:] != contexts[order][:-1])
        number = np.empty(len(order), dtype=np.uint32)
        number[order] = np.cumsum(new) - 1
        word, context = tokens[order][new], contexts[order][new]
        learnt = np.bincount(number, np.repeat(trained, sizes), len(word))
        bounds = np.searchsorted(_range_of(word, ranges), np.arange(ranges + 1))
        full = [p for p in range(ranges) if bounds[p] < bounds[p + 1]]
        rest = len(full)
        own = pa.array(ids, id_type)
        name = hashlib.blake2b(number.tobytes() + word[:1000].tobytes() + repr(ids[:1000]).encode(), digest_size=8).digest()
        return pa.RecordBatch.from_arrays([
            pa.array([int.from_bytes(name, signed=True)] * (rest + 1), pa.int64()), pa.array([-1, *full], pa.int32()),
            pa.array([None, *(_packed(*(x[bounds[p] : bounds[p + 1]] for x in (word, context, learnt))) for p in full)], pa.binary()),
            pa.ListArray.from_arrays(pa.array([0] + [len(ids)] * (rest + 1), pa.int32()), own),
            pa.array([np.array(trained, dtype=np.uint8).tobytes(), *[None] * rest], pa.binary()),
            pa.array([number.tobytes(), *[None] * rest], pa.binary()), pa.array([np.array(sizes, dtype="<u4").tobytes(), *[None] * rest], pa.binary()),
        ], ["chunk", "part", "pairs", "ids", "trained", "tokens", "sizes"])

    for batch in batches:
        ids, trained, id_type = batch["id"].to_pylist(), batch["trained"].to_pylist(), batch["id"].type
        for first, run in slices(batch["text"].to_pylist()):
            words = Words(run)
            each = words.hashes()
            for k, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                before = np.concatenate(([_START], each[a:b]))
                held.append((ids[first + k], bool(trained[first + k]), b - a + 1, np.append(each[a:b], _END), before))
                count += b - a + 1
            if count >= CHUNK_WORDS:
                yield ended()
                held, count = [], 0
    if held:
        yield ended()


def _tables(rng: np.random.Generator, customers: np.ndarray, weight: np.ndarray, discount: float) -> np.ndarray:
    """Draw how many tables each word's customers fill when a new table has the given weight."""
    tables = (customers > 0).astype(np.float64)
    weight = np.broadcast_to(weight, customers.shape)
    active = np.flatnonzero(customers > 1)
    for seated in range(1, SEATED_ONE_BY_ONE):
        active = active[customers[active] > seated]
        if not len(active):
            return tables
        w = weight[active]
        tables[active] += rng.random(len(active)) < w / (w + seated - discount * tables[active])
    more = active[customers[active] > SEATED_ONE_BY_ONE]
    w, rest = weight[more], customers[more] - SEATED_ONE_BY_ONE
    start = np.maximum(w + SEATED_ONE_BY_ONE - discount * tables[more], 1e-9)
    tables[more] += np.minimum(rng.poisson(w * np.log1p(rest / start)), rest)
    return tables


class _Pairs:
    """The distinct pairs of one range of words, from the pairs that its chunks sent.

    pair: the distinct pair of each one sent; count, word, context: of each
    distinct pair, the last two as numbers.  contexts: their hashes, by the range
    that owns them, first those where customers share a word (`several`).
    """

    def __init__(self, sent: list[bytes], ranges: int):
        word, context, count = (np.concatenate(x) for x in zip(*map(_unpacked, sent)))
        order = np.lexsort((context, word))
        word, context = word[order], context[order]
        new_word = np.concatenate(([True], word[1:] != word[:-1]))
        new = new_word | np.concatenate(([True], context[1:] != context[:-1]))
        self.pair = np.empty(len(order), dtype=np.int64)
        self.pair[order] = np.cumsum(new) - 1
        self.count = np.bincount(self.pair, count).astype(np.int64)
        self.word = (np.cumsum(new_word) - 1)[new]
        self.words = int(new_word.sum())
        hashes, own = np.unique(context[new], return_inverse=True)
        several = np.bincount(own[self.count > 1], minlength=len(hashes)) > 0
        owner = _range_of(hashes, ranges)
        rank = np.lexsort((~several, owner))
        place = np.empty(len(rank), dtype=np.int64)
        place[rank] = np.arange(len(rank))
        self.contexts, self.several, self.context = hashes[rank], several[rank], place[own]
        self.bounds = np.searchsorted(owner, np.arange(ranges + 1))


def _one_range(items: Iterator[tuple]) -> tuple[int, dict[str, list]]:
    """The range whose messages these are, and the messages by kind, in the order of their senders."""
    found: dict[str, list] = {}
    to = -1
    for to, (kind, *message) in items:
        found.setdefault(kind, []).append(message)
    return to, {kind: sorted(messages, key=lambda m: m[0]) for kind, messages in found.items()}


def _ask(items: Iterator[tuple], ranges: int) -> Iterator[tuple]:
    """Tell the owners of contexts which ones stand before this range's words, with their customers and single customers."""
    part, found = _one_range(items)
    if found:
        pairs = _Pairs([data for _, data in found["sent"]], ranges)
        customers = np.bincount(pairs.context, pairs.count, len(pairs.contexts)).astype(np.uint32)
        single = np.bincount(pairs.context[pairs.count == 1], minlength=len(pairs.contexts)).astype(np.uint32)
        for owner, (a, b) in enumerate(zip(pairs.bounds[:-1], pairs.bounds[1:])):
            if a < b:
                yield owner, ("ask", part, pairs.contexts[a:b], customers[a:b], single[a:b], int(pairs.several[a:b].sum()))


def _own(items: Iterator[tuple]) -> Iterator[tuple]:
    """The restaurants of one range of contexts: customers and single customers of each, and who asks for which."""
    part, found = _one_range(items)
    if found:
        asked = found["ask"]
        hashes, own = np.unique(np.concatenate([m[1] for m in asked]), return_inverse=True)
        customers, single = (np.bincount(own, np.concatenate([m[k] for m in asked]), len(hashes)) for k in (2, 3))
        own = np.split(own.astype(np.uint32), np.cumsum([len(m[1]) for m in asked])[:-1])
        yield part, ("owned", part, customers, single, {m[0]: (places, m[4]) for m, places in zip(asked, own)})


def _weigh(items: Iterator[tuple], last: bool) -> Iterator[tuple]:
    """Sum the tables of each context over all ranges of words and answer with the weight of a new table.

    In the last round every context is answered, by the weights of the parent
    and of a seated customer in the probability of a word.
    """
    part, found = _one_range(items)
    if found:
        _, customers, tables, asked = found["owned"][0]
        tables = tables.astype(np.float64)
        for sender, more in found.get("tables", []):
            places = asked[sender][0][: len(more)]
            tables[places] += more  # a sender names each context once
        new = STRENGTH + DISCOUNT * tables
        answer = np.stack((new / (STRENGTH + customers), 1 / (STRENGTH + customers))) if last else new[None]
        for sender, (places, several) in asked.items():
            places = places if last else places[:several]
            if len(places):
                yield sender, ("weights", part, answer[:, places].astype(np.float32))


def _open(items: Iterator[tuple], ranges: int) -> Iterator[tuple]:
    """What the sweeps need of one range of words, and a first seating with one table for each pair.

    Only pairs of several customers can be seated in more than one way.
    """
    part, found = _one_range(items)
    if found:
        pairs = _Pairs([data for _, data in found["sent"]], ranges)
        several = pairs.count > 1
        places = np.cumsum(pairs.several) - 1
        bounds = np.concatenate(([0], np.cumsum(pairs.several)))[pairs.bounds]
        single = np.bincount(pairs.word[pairs.count == 1], minlength=pairs.words).astype(np.uint32)
        word, context = pairs.word[several].astype(np.uint32), places[pairs.context[several]].astype(np.uint32)
        yield part, ("range", part, word, context, pairs.count[several].astype(np.uint32), single, bounds, int(pairs.count.sum()))


def _seat(items: Iterator[tuple], sweep: int, totals: np.ndarray | None) -> Iterator[tuple]:
    """Seat the customers of one range of words anew, given the tables of all ranges after the sweep before."""
    part, found = _one_range(items)
    if not found:
        return
    _, word, context, count, single, bounds, customers = found["range"][0]
    if totals is None:
        tables = np.ones(len(word))
        guests = single + np.bincount(word, tables, len(single))
        parent_tables = (guests > 0).astype(np.float64)
        mean, parent_mean = np.zeros(len(word), dtype=np.float32), np.zeros(len(single), dtype=np.float32)
    else:
        _, guests, parent_tables, mean, parent_mean, *_ = found["seated"][0]
        all_guests, all_parent_tables, distinct, _ = totals
        any_word = (PARENT_STRENGTH + PARENT_DISCOUNT * all_parent_tables) / (1 + distinct)
        share = np.maximum(guests - PARENT_DISCOUNT * parent_tables + any_word, 0) / (PARENT_STRENGTH + all_guests)
        weights = np.concatenate([m[1][0] for m in found.get("weights", [])] or [np.zeros(0)])
        rng = np.random.default_rng([part, sweep])
        tables = _tables(rng, count.astype(np.int64), weights[context] * share[word], DISCOUNT)
        guests = single + np.bincount(word, tables, len(single))
        parent_tables = _tables(rng, guests, any_word, PARENT_DISCOUNT)
        if sweep > SWEEPS - KEPT_SWEEPS:
            mean, parent_mean = mean + (tables / KEPT_SWEEPS).astype(np.float32), parent_mean + (parent_tables / KEPT_SWEEPS).astype(np.float32)
    if sweep == SWEEPS:
        tables, parent_tables = mean, parent_mean
        guests = single + np.bincount(word, mean, len(single))
    opened = np.bincount(context, tables, int(bounds[-1])).astype(np.float32)
    sums = np.array([guests.sum(), parent_tables.sum(dtype=np.float64), (guests > 0).sum(), customers], dtype=np.float64)
    yield part, ("seated", part, guests.astype(np.float32), parent_tables.astype(np.float32), mean, parent_mean, opened, bounds, sums)


def _opened(item: tuple) -> Iterator[tuple]:
    """The tables of one range of words, for the owners of their contexts."""
    part, (_, _, *_, opened, bounds, _) = item
    for owner, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])):
        if a < b:
            yield owner, ("tables", part, opened[a:b])


def _answer(items: Iterator[tuple], ranges: int, totals: np.ndarray) -> Iterator[tuple]:
    """Rows (chunk, part, seated): how often each pair's word was learnt, and the pair's probability."""
    part, found = _one_range(items)
    if not found:
        return
    pairs = _Pairs([data for _, data in found["sent"]], ranges)
    _, guests, parent_tables, mean, *_ = found["seated"][0]
    all_guests, all_parent_tables, distinct, _ = totals
    parent = guests - PARENT_DISCOUNT * parent_tables.astype(np.float64) + (PARENT_STRENGTH + PARENT_DISCOUNT * all_parent_tables) / (1 + distinct)
    parent /= PARENT_STRENGTH + all_guests
    tables = (pairs.count > 0).astype(np.float64)
    tables[pairs.count > 1] = mean
    new, seated = np.concatenate([m[1] for m in found["weights"]], axis=1).astype(np.float64)
    own = (pairs.count - DISCOUNT * tables) * seated[pairs.context] + new[pairs.context] * parent[pairs.word]
    total = np.bincount(pairs.word, pairs.count, pairs.words)[pairs.word].astype("<u4")
    own, end = own.astype("<f4"), 0
    for chunk, data in found["sent"]:
        start, end = end, end + len(data) // _PAIR_BYTES
        numbers = pairs.pair[start:end]
        yield chunk, part, total[numbers].tobytes() + own[numbers].tobytes()


def _scores(rows: pd.DataFrame, trained: float, distinct: float) -> pd.DataFrame:
    """The scores of one chunk's texts."""
    answers = rows[rows["part"] >= 0].drop_duplicates("part").sort_values("part")["seated"]
    total = np.concatenate([np.frombuffer(a, "<u4", len(a) // 8) for a in answers])
    own = np.concatenate([np.frombuffer(a, "<f4", len(a) // 8, len(a) // 2) for a in answers])
    likely = np.log10(np.maximum(own.astype(np.float64), 1e-300))
    plain = np.log10((total + 0.1) / (trained + 0.1 * (distinct + 1)))
    out = []
    for _, head in rows[rows["part"] == -1].iterrows():
        tokens, sizes = np.frombuffer(head["tokens"], dtype=np.uint32), np.frombuffer(head["sizes"], dtype="<u4").astype(np.int64)
        starts = np.cumsum(sizes) - sizes
        out.append(pd.DataFrame({
            "id": list(head["ids"]), "trained": np.frombuffer(head["trained"], dtype=np.uint8).astype(bool), "n_tokens": sizes,
            "n_known": np.add.reduceat((total > 0)[tokens].astype(np.int64), starts), "train_tokens": int(trained),
            "base_score": np.add.reduceat(plain[tokens], starts), "score": np.add.reduceat(likely[tokens], starts),
        }))
    return pd.concat(out, ignore_index=True)


def score_texts(docs: DataFrame, trained: Column, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: id, trained, n_tokens, n_known, train_tokens, base_score, score.

    `trained` says which rows the model learns from; null means no.  Tokens are
    the blank-separated words with A-Z lower-cased and one end; null texts have
    the end alone.  score is the base-10 logarithm of the text's probability,
    base_score that of its tokens' smoothed frequencies, in which all unknown
    words are one.  n_known tokens stand in the train_tokens learnt from.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id).alias("id"), as_text(F.col(text)).alias("text"), F.coalesce(trained, F.lit(False)).alias("trained"))
    id_type = texts.schema["id"].dataType.simpleString()
    sent = texts.mapInArrow(lambda it: _chunks(it, ranges), f"chunk long, part int, pairs binary, ids array<{id_type}>, trained binary, tokens binary, sizes binary")
    # Messages go to ranges by number, so what stays with a range is never sent again.
    pairs = sent.where("part >= 0").select("chunk", "part", "pairs").rdd.map(lambda r: (r["part"], ("sent", r["chunk"], bytes(r["pairs"])))).partitionBy(ranges, int)
    owned = pairs.mapPartitions(lambda it: _ask(it, ranges)).partitionBy(ranges, int).mapPartitions(_own, True).persist(StorageLevel.DISK_ONLY)
    opened = pairs.mapPartitions(lambda it: _open(it, ranges), True).persist(StorageLevel.DISK_ONLY)

    def weights(seated: RDD, last: bool) -> RDD:
        return owned.union(seated.flatMap(_opened).partitionBy(ranges, int)).mapPartitions(lambda it: _weigh(it, last)).partitionBy(ranges, int)

    seated, totals = None, None
    for sweep in range(SWEEPS + 1):
        before = seated
        known = opened if before is None else opened.union(before).union(weights(before, False))
        seated = known.mapPartitions(lambda it, sweep=sweep, totals=totals: _seat(it, sweep, totals), True).persist(StorageLevel.DISK_ONLY)
        totals = seated.map(lambda item: item[1][-1]).fold(np.zeros(4), lambda a, b: a + b)
        if before is not None:
            before.unpersist()
    answers = pairs.union(seated).union(weights(seated, True)).mapPartitions(lambda it: _answer(it, ranges, totals))
    answers = spark.createDataFrame(answers, "chunk long, part int, seated binary", verifySchema=False)
    both = answers.unionByName(sent.where("part = -1").drop("pairs"), allowMissingColumns=True)
    return both.groupBy("chunk").applyInPandas(
        lambda rows: _scores(rows, totals[3], totals[2]),
        f"id {id_type}, trained boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double",
    )
