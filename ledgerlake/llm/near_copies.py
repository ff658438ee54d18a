"""Texts that share most of their word sequences, found exactly.

Each text is the set of its runs of a few words (shingles).  Two texts are
linked when their sets' Jaccard similarity reaches a threshold.

1. Every shingle is looked up among all texts at once: texts are read in
   chunks, and a chunk sends each range of hash values its shingles there and
   gets back those that other texts have too.  Linked texts have nearly all of
   their shingles in common with another text, so most texts end here.
2. Of the texts left, two can only be linked if they share one of their
   rarest shingles and are of similar size.  Groups connected in this way are
   searched apart.
3. In a group, the texts that share enough shingles with a text are found from
   inverted lists (the T-occurrence problem) by DivideSkip: the short lists are
   merged by counting, and only texts that can still reach the threshold are
   looked up in the long lists by binary search.  A large group is dealt over
   many tasks, each of which compares one part of it with another.

A set of identical texts counts as one throughout, no list or group is cut
short, and no pair is written out but those that connect a class of texts.
Tables with a row per text are merged, never broadcast through the driver.
Sets and shingles are told apart by 64-bit hashes.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.texts import as_text, mix, shingle_sets, slices
from ledgerlake.operators.graphs import connected_components
from ledgerlake.session import ensure_checkpoint_dir

CHUNK_SHINGLES = 1 << 20  # looked up together: 8 MB
PART_SHINGLES = 1 << 18  # of a group that one task compares with as many others
_SKIP = 0.5  # how much dearer a step of binary search is than one of merging


def set_hash(shingles: np.ndarray) -> int:
    """One signed 64-bit number for a set of shingles."""
    total = (mix(shingles + np.uint64(1)).sum(dtype=np.uint64) + np.uint64(len(shingles))).reshape(1)
    return int(mix(total).astype(np.int64)[0])


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for _, run in slices(batch["text"].to_pylist()):
        yield from shingle_sets(run, size)


def _lookups(batches: Iterator[pa.RecordBatch], size: int, ranges: int) -> Iterator[pa.RecordBatch]:
    """Rows (chunk, part, texts, shingles): part -1 has the set hashes and sizes of a chunk's texts, the others its shingles by range.

    A chunk is named after its texts, so reading the table again names it alike.
    """
    held: dict[int, np.ndarray] = {}
    count = 0

    def ended() -> pa.RecordBatch:
        sizes = np.array([len(s) for s in held.values()], dtype=np.uint32)
        shingles = np.concatenate(list(held.values()))
        owner = np.repeat(np.arange(len(held), dtype=np.uint32), sizes)
        part = (shingles >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)
        order = np.argsort(part, kind="stable")
        bounds = np.searchsorted(part[order], np.arange(ranges + 1))
        full = [p for p in range(ranges) if bounds[p] < bounds[p + 1]]
        owner, shingles = owner[order], shingles[order]
        names = np.array(list(held), dtype=np.int64).tobytes()
        chunk = int.from_bytes(hashlib.blake2b(names, digest_size=8).digest(), signed=True)
        texts = [names, *(owner[bounds[p] : bounds[p + 1]].tobytes() for p in full)]
        values = [sizes.tobytes(), *(shingles[bounds[p] : bounds[p + 1]].tobytes() for p in full)]
        return pa.RecordBatch.from_arrays(
            [pa.array([chunk] * len(texts), pa.int64()), pa.array([-1, *full], pa.int32()), pa.array(texts, pa.binary()), pa.array(values, pa.binary())],
            ["chunk", "part", "texts", "shingles"],
        )

    for batch in batches:
        for shingles in _sets(batch, size):
            if len(shingles) and (name := set_hash(shingles)) not in held:
                held[name] = shingles
                count += len(shingles)
            if count >= CHUNK_SHINGLES:
                yield ended()
                held, count = {}, 0
    if held:
        yield ended()


def _shared(rows: pd.DataFrame) -> pd.DataFrame:
    """For one range of hashes: each chunk's shingles that stand in more than one text, with the number of texts."""
    shingles = np.frombuffer(b"".join(rows["shingles"]), dtype=np.uint64)
    texts = np.frombuffer(b"".join(rows["texts"]), dtype=np.uint32)
    source = np.repeat(np.arange(len(rows)), [len(s) // 8 for s in rows["shingles"]])
    order = np.argsort(shingles, kind="stable")
    starts = np.flatnonzero(np.concatenate(([True], shingles[order][1:] != shingles[order][:-1])))
    counts = np.diff([*starts, len(order)])
    spread = np.empty(len(order), dtype=np.uint32)
    spread[order] = np.repeat(counts, counts)
    kept = np.flatnonzero(spread > 1)
    bounds = np.searchsorted(source[kept], np.arange(len(rows) + 1))
    each = [kept[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    return pd.DataFrame({
        "chunk": rows["chunk"], "part": rows["part"], "texts": [texts[k].tobytes() for k in each],
        "shingles": [shingles[k].tobytes() for k in each], "spread": [spread[k].tobytes() for k in each],
    })


def _candidates(rows: pd.DataFrame, share: Fraction) -> pd.DataFrame:
    """The texts of one chunk that have enough shared shingles to be linked with any other."""
    rows = rows.drop_duplicates("part")  # of chunks with the very same texts
    head = rows[rows["part"] == -1]
    rows = rows[rows["part"] >= 0]
    names, sizes = np.frombuffer(head["texts"].iloc[0], dtype=np.int64), np.frombuffer(head["shingles"].iloc[0], dtype=np.uint32)
    texts = np.frombuffer(b"".join(rows["texts"]), dtype=np.uint32)
    shingles = np.frombuffer(b"".join(rows["shingles"]), dtype=np.uint64)
    spread = np.frombuffer(b"".join(rows["spread"]), dtype=np.uint32)
    order = np.lexsort((shingles, spread, texts))
    texts, shingles = texts[order], shingles[order]
    bounds = np.searchsorted(texts, np.arange(len(names) + 1))
    out = []
    for i, (a, b) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
        size = int(sizes[i])
        needed = math.ceil(share * size)
        if b - a >= needed:
            # The rarest shingles come first; all but the last `needed` - 1 are enough to meet a linked text.
            out.append((int(names[i]), size, shingles[a:b].tobytes(), shingles[a : b - needed + 1].view(np.int64).tolist()))
    return pd.DataFrame(out, columns=["text_set", "size", "shingles", "rare"])


def _meetings(candidates: DataFrame, share: Fraction) -> DataFrame:
    """Pairs (text_set, hub) that connect the texts which share a rare shingle and whose sizes allow a link.

    The sizes of a shingle's texts fall into runs without a gap that no link
    can bridge, and every text of a run is paired with the run's smallest.
    """
    meets = candidates.select("text_set", "size", F.explode("rare").alias("shingle"))
    by_size = Window.partitionBy("shingle").orderBy("size")
    near = F.lag("size").over(by_size) * share.denominator >= F.col("size") * share.numerator
    runs = (
        meets.groupBy("shingle", "size").agg(F.min("text_set").alias("first"))
        .withColumn("starts", F.when(near, 0).otherwise(1))
        .withColumn("run", F.sum("starts").over(by_size))
        .withColumn("hub", F.min("first").over(Window.partitionBy("shingle", "run")))
        .select("shingle", "size", "hub")
    )
    return meets.join(runs.hint("merge"), ["shingle", "size"]).where("text_set != hub").select("text_set", "hub").distinct()


class Lists:
    """Inverted lists of some sets: for every shingle the sorted numbers of the sets that have it."""

    def __init__(self, sets: list[np.ndarray], sizes: np.ndarray):
        self.sizes, self.count = sizes, len(sets)
        flat = np.concatenate(sets)
        owner = np.repeat(np.arange(self.count), [len(s) for s in sets])
        order = np.lexsort((owner, flat))
        flat, self.owners = flat[order], owner[order]
        new = np.concatenate(([True], flat[1:] != flat[:-1]))
        self.shingles, self.starts = flat[new], np.append(np.flatnonzero(new), len(flat))
        self.keys = (np.cumsum(new) - 1) * self.count + self.owners  # sorted: list, then set

    def linked(self, shingles: np.ndarray, size: int, share: Fraction) -> np.ndarray:
        """The sets whose Jaccard similarity with a set of `size` shingles is at least `share`; `shingles` are those that it shares."""
        at = np.minimum(np.searchsorted(self.shingles, shingles), len(self.shingles) - 1)
        lists = at[self.shingles[at] == shingles]
        least = math.ceil(share * size)
        if len(lists) < least:
            return np.zeros(0, dtype=np.int64)
        lengths = self.starts[lists + 1] - self.starts[lists]
        lists = lists[np.argsort(lengths, kind="stable")]
        skipped = min(least - 1, int(least / (_SKIP * math.log2(max(2, lengths.max())) + 1)))
        short, long = lists[: len(lists) - skipped], lists[len(lists) - skipped :]
        sizes = self.starts[short + 1] - self.starts[short]
        spots = np.arange(sizes.sum()) + np.repeat(self.starts[short] - np.cumsum(sizes) + sizes, sizes)
        overlap = np.bincount(self.owners[spots], minlength=self.count)
        # |A & B| >= share / (1 + share) * (|A| + |B|) says the same as Jaccard >= share.
        p, q = share.numerator, share.denominator
        needed = -(-(p * (size + self.sizes)) // (p + q))
        found = np.flatnonzero(overlap + skipped >= needed)
        for first in range(0, len(long), 16):
            if not len(found):
                break
            probes = long[first : first + 16, None] * self.count + found
            spots = np.minimum(np.searchsorted(self.keys, probes), len(self.keys) - 1)
            overlap[found] += (self.keys[spots] == probes).sum(0)
            left = max(0, len(long) - first - 16)
            found = found[overlap[found] + left >= needed[found]]
        return found[overlap[found] >= needed[found]]


def _root(parents: list[int], i: int) -> int:
    while parents[i] != i:
        parents[i] = parents[parents[i]]
        i = parents[i]
    return i


def search_group(rows: pd.DataFrame, share: Fraction) -> pd.DataFrame:
    """Link the texts of one part of a group with those of another (or of the same one).

    Returns (text_set, other, links): pairs that connect what is linked, and
    for every text the number of documents it is linked with here.
    """
    rows = rows.sort_values(["side", "text_set"], ignore_index=True)
    sets = [np.sort(np.frombuffer(s, dtype=np.uint64)) for s in rows["shingles"]]
    sizes, names, copies = rows["size"].to_numpy(), rows["text_set"].tolist(), rows["copies"].to_numpy()
    first, apart = int((rows["side"] == 0).sum()), bool(rows["low"].iloc[0] < rows["high"].iloc[0])
    if apart and first in (0, len(rows)):
        return pd.DataFrame({name: pd.array([], dtype="Int64") for name in ("text_set", "other", "links")})
    lists = Lists(sets[:first], sizes[:first])
    links, parents, pairs = np.zeros(len(rows), dtype=np.int64), list(range(len(rows))), []
    for i in range(first if apart else 0, len(rows)):
        found = lists.linked(sets[i], int(sizes[i]), share)
        if not apart:
            found = found[found < i]
        links[i] += copies[found].sum()
        links[found] += copies[i]
        for j in found.tolist():
            a, b = _root(parents, i), _root(parents, j)
            if a != b:
                parents[a] = b
                pairs.append((names[i], names[j], 0))
    counted = [(names[i], None, int(links[i])) for i in np.flatnonzero(links)]
    columns = zip(*pairs, *counted) if counted else ((), (), ())
    return pd.DataFrame({name: pd.array(list(c), dtype="Int64") for name, c in zip(("text_set", "other", "links"), columns)})


def near_copies(docs: DataFrame, words: int = 5, similarity: str = "0.8", id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: id, text_set, n_shingles, component_id, n_links.

    A text's shingles are its distinct runs of `words` blank-separated words
    with A-Z lower-cased, or all its words if it has fewer.  component_id is
    the smallest id that a chain of links reaches, the row's own included, and
    n_links the number of other rows linked directly.  Rows with equal
    text_set have the same shingles.  A null, empty or blank text has no
    shingles and is linked with nothing; its text_set is null.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    share = Fraction(similarity)
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id).alias("id"), as_text(F.col(text)).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()

    def name_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [(set_hash(s) if len(s) else None, len(s)) for s in _sets(batch, words)]
            names, sizes = (pa.array(list(c), pa.int64()) for c in zip(*sets)) if sets else (pa.array([], pa.int64()),) * 2
            yield pa.RecordBatch.from_arrays([batch["id"], names, sizes], ["id", "text_set", "n_shingles"])

    named = texts.mapInArrow(name_sets, f"id {id_type}, text_set long, n_shingles long").checkpoint(eager=True)
    classes = named.where("text_set is not null").groupBy("text_set").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"))

    # Read twice, for the shingles and for the chunks' heads: that is cheaper than storing all shingles.
    sent = texts.select("text").mapInArrow(lambda it: _lookups(it, words, ranges), "chunk long, part int, texts binary, shingles binary")
    shared = sent.where("part >= 0").groupBy("part").applyInPandas(_shared, "chunk long, part int, texts binary, shingles binary, spread binary")
    heads = sent.where("part = -1").withColumn("spread", F.lit(None).cast("binary"))
    candidates = (
        shared.unionByName(heads)
        .groupBy("chunk")
        .applyInPandas(lambda rows: _candidates(rows, share), "text_set long, size long, shingles binary, rare array<long>")
        .dropDuplicates(["text_set"])
        .join(classes.select("text_set", "copies").hint("merge"), "text_set")
        .checkpoint(eager=True)
    )

    groups = connected_components(_meetings(candidates, share), "text_set", "hub").withColumnRenamed("node", "text_set").withColumnRenamed("component", "group")
    members = candidates.select("text_set", F.octet_length("shingles").alias("bytes")).join(groups.hint("merge"), "text_set").checkpoint(eager=True)
    sizes = members.groupBy("group").agg(F.ceil(F.sum("bytes") / (8 * PART_SHINGLES)).cast("int").alias("parts"))
    placed = members.join(sizes.hint("merge"), "group").select("text_set", "group", "parts")
    dealt = (
        candidates.drop("rare").join(placed.hint("merge"), "text_set")
        .withColumn("own", F.pmod(F.xxhash64("text_set"), "parts").cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("group", F.least("own", "with").alias("low"), F.greatest("own", "with").alias("high"),
                (F.col("own") > F.col("with")).cast("int").alias("side"), "text_set", "size", "shingles", "copies")
    )
    found = dealt.groupBy("group", "low", "high").applyInPandas(
        lambda rows: search_group(rows, share), "text_set long, other long, links long"
    ).checkpoint(eager=True)

    components = connected_components(found.where("other is not null"), "text_set", "other").withColumnRenamed("node", "text_set")
    smallest = components.join(classes.hint("merge"), "text_set").groupBy("component").agg(F.min("first_id").alias("component_id"))
    linked = found.where("other is null").groupBy("text_set").agg(F.sum("links").alias("links"))
    known = (
        classes.join(components.join(smallest.hint("merge"), "component").hint("merge"), "text_set", "left")
        .join(linked.hint("merge"), "text_set", "left")
        .select("text_set", F.coalesce("component_id", "first_id").alias("component_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
        .checkpoint(eager=True)
    )
    return named.join(known.hint("merge"), "text_set", "left").select(
        "id", "text_set", "n_shingles", F.when(F.col("text_set").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
    )


def drop_near_copies(docs: DataFrame, words: int = 5, similarity: str = "0.8", id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each class of linked texts, that with the smallest id, with all its columns; null ids count as largest.

    Rows that have both id and text in common are one.  Texts without words stay.
    """
    key = F.struct(docs[id].isNull().alias("none"), docs[id].alias("id"), F.sha2(as_text(docs[text]), 256).alias("text_sha256"))
    found = near_copies(docs.select(key.alias("id"), docs[text].alias("text")), words, similarity, "id", "text")
    stay = found.where("id = component_id").select(F.col("id").alias("key")).distinct()
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), key.alias("key"))
    return rows.join(stay.hint("merge"), "key", "left_semi").dropDuplicates(["key"]).select("row.*")
