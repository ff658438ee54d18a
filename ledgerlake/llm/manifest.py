"""A Merkle tree over a dataset's rows, to prove that a row is still what it was.

Every row is a leaf.  A leaf's place is the rank of its id in its group, found
without sorting the rows: the ids of a group are merged into bitmaps of which
only words with a bit set are kept, and directories of counts say how many
ids come before each word.  Leaves then go to arrays of 1024 slots by their
place.  An array is reduced over ten levels at once and becomes one slot of the
next array, until a group has one digest left.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.session import ensure_checkpoint_dir

LEVELS = 10  # that an array of slots is reduced by at once
DIRECTORY_BITS = 16  # of the keys that one count directory tells apart


def digest(*parts: Column) -> Column:
    """SHA-256 of the concatenated parts, in lowercase hex."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(fields: list[Column]) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text; null as "-"."""
    texts = [f.cast("string") for f in fields]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _group_key(group: Column) -> Column:
    """Orders groups by the bytes of their text, null first, and is never null."""
    return F.coalesce(F.concat(F.lit("="), group.cast("string")), F.lit(""))


def _with_earlier(counts: DataFrame, bits: int) -> DataFrame:
    """Add `earlier`, the sum of `n` over the group's smaller keys.

    Keys are added up within blocks that share all but their last bits, and
    so are the blocks themselves; no window sees more than 65,536 rows.
    """
    last = bits <= DIRECTORY_BITS
    block = F.lit(0) if last else F.shiftright("key", DIRECTORY_BITS)
    inside = Window.partitionBy("group", block).orderBy("key").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("earlier", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    if last:
        return counts
    blocks = _with_earlier(counts.groupBy("group", block.alias("key")).agg(F.sum("n").alias("n")), bits - DIRECTORY_BITS)
    blocks = blocks.select("group", F.col("key").alias("_block"), F.col("earlier").alias("_earlier"))
    placed = counts.withColumn("_block", block).join(blocks, ["group", "_block"])
    return placed.withColumn("earlier", F.col("earlier") + F.col("_earlier")).drop("_block", "_earlier")


def _placed(leaves: DataFrame) -> DataFrame:
    """(group, id, digest) with distinct ids -> also `place`, the id's rank in its group from 0, and `size` of the group."""
    word = F.shiftright("id", 6)
    bit = F.expr("shiftleft(1L, cast(id & 63 as int))")
    bitmap = leaves.groupBy("group", word.alias("key")).agg(F.bit_or(bit).alias("bits")).withColumn("n", F.bit_count("bits").cast("long"))
    bitmap = bitmap.checkpoint()
    sizes = bitmap.groupBy("group").agg(F.sum("n").alias("size"))
    words = _with_earlier(bitmap, 64 - 6).join(sizes, "group").select("group", "key", "bits", "earlier", "size")
    below = F.expr("~shiftleft(-1L, cast(id & 63 as int))")
    rank = F.col("earlier") + F.bit_count(F.col("bits").bitwiseAND(below))
    return leaves.withColumn("key", word).join(words, ["group", "key"]).select("group", "id", "digest", rank.alias("place"), "size")


def _level_above(level: Column) -> Column:
    """The digests of each two neighbours; one that is left over is digested alone."""
    last = F.floor((F.size(level) - 1) / 2).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: digest(F.get(level, 2 * i), F.coalesce(F.get(level, 2 * i + 1), F.lit(""))))


def _blocks(nodes: DataFrame) -> DataFrame:
    """Nodes (group, place, size, digest, id) in arrays of slots, each with the levels above it up to its top."""
    slots = F.array_sort(F.collect_list(F.struct("place", "digest", "id")))
    blocks = nodes.groupBy("group", "size", F.shiftright("place", LEVELS).alias("block")).agg(slots.alias("slots"))
    size = F.col("size")
    height = F.when(size > 1 << LEVELS, LEVELS).when(size == 1, 0).otherwise(F.length(F.bin(size - 1)))
    steps = F.when(height > 0, F.sequence(F.lit(1), height)).otherwise(F.array().cast("array<int>"))
    leaves = F.array(F.col("slots")["digest"]).cast("array<array<string>>")
    levels = F.aggregate(steps, leaves, lambda done, _: F.concat(done, F.array(_level_above(F.element_at(done, -1)))))
    return blocks.select("group", "size", "block", F.col("slots")["id"].alias("ids"), height.alias("height"), levels.alias("levels")).checkpoint()


def _reduced(nodes: DataFrame) -> list[DataFrame]:
    """Arrays of slots round after round, until each group has one array, whose top is what the group comes to."""
    rounds = [_blocks(nodes)]
    while rounds[-1].where(F.col("size") > 1 << LEVELS).head(1):
        top, block = F.element_at("levels", -1)[0].alias("digest"), F.col("block")
        size = F.ceil(F.col("size") / (1 << LEVELS))
        rounds.append(_blocks(rounds[-1].select("group", block.alias("place"), size.alias("size"), top, block.alias("id"))))
    return rounds


def _with_paths(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Go back down: (group, path, ...) of groups -> the same for every id, with its digest as `leaf`.

    `path` has the digest beside (null if there is none) on each level from
    the leaf up, and whether that stands left.
    """

    def path(levels: Column, height: Column, slot: Column) -> Column:
        def beside(level: Column, i: Column) -> Column:
            at = F.floor(slot / F.pow(F.lit(2), i)).cast("int")
            return F.struct(F.get(level, at.bitwiseXOR(F.lit(1))).alias("digest"), (at % 2 == 1).alias("left"))

        return F.transform(F.slice(levels, F.lit(1), height), beside)

    above = above.withColumn("id", F.lit(0).cast("long"))
    for blocks in reversed(rounds):
        both = blocks.join(above.withColumnsRenamed({"id": "block", "path": "_rest"}), ["group", "block"])
        each = F.transform("ids", lambda id, i: F.struct(id.alias("id"), F.get(F.col("levels")[0], i).alias("leaf"), path(F.col("levels"), F.col("height"), i).alias("_path")))
        kept = [c for c in above.columns if c not in ("group", "id", "path", "leaf")]
        above = both.select("group", "_rest", *kept, F.inline(each)).select("group", "id", "leaf", *kept, F.concat("_path", "_rest").alias("path"))
    return above


def manifest(docs: DataFrame, fields: list[str], id: str = "doc_id", group: str = "lang") -> DataFrame:
    """One row per distinct (group, id): group, id, leaf, subroot, root and path.

    Leaves ascend by id in their group and are reduced in pairs to its subroot;
    subroots, ordered by the bytes of the group's name, null first, are reduced
    likewise to the root.  `path` leads from the leaf to the root (see
    `verified`).

    Ids are whole numbers.  A row without one has no place and is left out.  Of
    rows that share group and id but not their fields, that with the smallest
    digest is in the tree.  An empty table gives an empty manifest.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    leaves = docs.select(_group_key(F.col(group)).alias("group"), F.col(id).cast("long").alias("id"), row_digest([F.col(f) for f in fields]).alias("digest"))
    leaves = leaves.where("id is not null").groupBy("group", "id").agg(F.min("digest").alias("digest")).checkpoint()
    inner = _reduced(_placed(leaves))

    # Groups are few: their names are put in order in one task.
    order = (F.row_number().over(Window.orderBy("group")) - 1).cast("long").alias("place")
    tops = inner[-1].select("group", order, F.element_at("levels", -1)[0].alias("subroot")).checkpoint()
    groups = tops.select(F.lit("").alias("group"), "place", F.lit(tops.count()).cast("long").alias("size"), F.col("subroot").alias("digest"), F.col("place").alias("id"))
    outer = _reduced(groups)
    root = outer[-1].select("group", F.element_at("levels", -1)[0].alias("root"), F.array().cast("array<struct<digest:string,left:boolean>>").alias("path"))
    paths = _with_paths(outer, root).select(F.col("id").alias("place"), "root", "path")
    return _with_paths(inner, tops.join(paths, "place").drop("place")).select("group", "id", "leaf", "subroot", "root", "path")


def verified(docs: DataFrame, manifest: DataFrame, fields: list[str], id: str = "doc_id", group: str = "lang") -> DataFrame:
    """Check rows against a manifest: id, leaf, subroot, root, path, folded_root and verified, one row per row of `docs`.

    `folded_root` is the root that follows from the row as it is now and the
    digests beside its path.  A row whose group and id the manifest lacks isn't
    verified, and the manifest's columns are null.
    """
    now = docs.select(_group_key(F.col(group)).alias("group"), F.col(id).cast("long").alias("id"), row_digest([F.col(f) for f in fields]).alias("_now"))

    def up(below: Column, step: Column) -> Column:
        other = F.coalesce(step["digest"], F.lit(""))
        return F.when(step["left"], digest(other, below)).otherwise(digest(below, other))

    both = now.join(manifest, ["group", "id"], "left").withColumn("folded_root", F.aggregate("path", F.col("_now"), up))
    same = F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False))
    return both.select("id", "leaf", "subroot", "root", "path", "folded_root", same.alias("verified"))


def path_digest(path: Column) -> Column:
    """Digest of the digests beside a path, from the leaf up."""
    beside = F.filter(F.transform(path, lambda s: s["digest"]), lambda d: d.isNotNull())
    return F.sha2(F.array_join(beside, ""), 256)
