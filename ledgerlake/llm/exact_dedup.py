"""Exact de-duplication by sorting the texts.

Rows are dealt to range partitions by sampled splitters over the leading
characters of the normalised text, its digest and the id, and each partition
is sorted (on disk where it doesn't fit).  Equal texts then stand next to each
other, and every text is compared in full with the one before it.  Since the
id is part of the order, a text with very many copies spreads over several
partitions; what such partitions say about their first and last text is
joined up afterwards, at most two rows for each partition.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.llm.texts import as_text, ascii_lower
from ledgerlake.session import ensure_checkpoint_dir

LEADING = 32  # characters that the splitters look at before the digest
_RUN_FIELDS = [
    T.StructField("size", T.LongType()),  # rows of the run in this partition
    T.StructField("leads", T.BooleanType()),  # the row is the first of its run
    T.StructField("part", T.IntegerType()),
    T.StructField("edge", T.BooleanType()),  # the run may go on in another partition
]


def _numbered_runs(batches: Iterator[pa.RecordBatch], position: int, leads_only: bool) -> Iterator[pa.RecordBatch]:
    """Find runs of equal neighbouring texts in a sorted partition.

    The text is the column "text", or field `position` of the column "row".
    Only the rows of the run that is still open are held back between batches.
    """
    part = TaskContext.get().partitionId()
    last, held, flags, emitted = None, [], [], False

    def ended(final: bool) -> pa.RecordBatch:
        nonlocal emitted
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        starts = np.flatnonzero(np.concatenate(flags))
        sizes = np.diff([*starts, rows.num_rows])
        run = np.repeat(np.arange(len(starts)), sizes)
        edge = np.zeros(len(starts), dtype=bool)
        edge[0] |= not emitted
        edge[-1] |= final
        emitted = True
        first = np.zeros(rows.num_rows, dtype=bool)
        first[starts] = True
        more = [rows["id"].take(pa.array(starts[run])), pa.array(sizes[run].astype(np.int64)), pa.array(first),
                pa.array(np.full(rows.num_rows, part, dtype=np.int32)), pa.array(edge[run])]
        out = pa.RecordBatch.from_arrays([*rows.columns, *more], [*rows.schema.names, "best", *(f.name for f in _RUN_FIELDS)])
        return out.filter(pa.array(first)) if leads_only else out

    for batch in batches:
        if not batch.num_rows:
            continue
        if "text" in batch.schema.names:
            text = batch["text"]
            batch = batch.drop_columns(["text"])
        else:
            text = pc.fill_null(pc.cast(pc.struct_field(batch["row"], [position]), pa.string()), "")
        text = pc.ascii_lower(text)
        before = pa.concat_arrays([pa.array([last], text.type), text[:-1]])
        new = pc.fill_null(pc.not_equal(text, before), True).to_numpy(zero_copy_only=False)
        last = text[-1].as_py()
        starts = np.flatnonzero(new)
        if len(starts):
            cut = starts[-1]
            if held or cut:
                held.append(batch.slice(0, cut))
                flags.append(new[:cut])
                yield ended(False)
            held, flags = [batch.slice(cut)], [new[cut:]]
        else:
            held.append(batch)
            flags.append(new)
    if held:
        yield ended(True)


def _marked(rows: DataFrame, text, keep: str, position: int = -1, leads_only: bool = False) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError("keep is 'smallest' or 'largest'")
    ensure_checkpoint_dir(rows.sparkSession)
    keys = [F.col("lead"), F.col("text_sha256"), F.col("id").asc_nulls_last() if keep == "smallest" else F.col("id").desc_nulls_last()]
    ordered = (
        rows.withColumns({"text_sha256": F.sha2(ascii_lower(text), 256), "lead": ascii_lower(F.substring(text, 1, LEADING))})
        .repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .drop("lead")
    )
    fields = [f for f in ordered.schema.fields if f.name != "text"]
    schema = T.StructType([*fields, T.StructField("best", ordered.schema["id"].dataType), *_RUN_FIELDS])
    runs = ordered.mapInArrow(lambda it: _numbered_runs(it, position, leads_only), schema).checkpoint(eager=True)
    # Only the first and the last run of a partition can go on in another one: two rows per partition at most.
    whole = (
        runs.where("edge and leads")
        .groupBy("text_sha256")
        .agg(F.min_by("best", "part").alias("whole_best"), F.sum("size").alias("whole_size"), F.min("part").alias("first_part"))
    )
    return runs.join(F.broadcast(whole), "text_sha256", "left").select(
        *(f.name for f in rows.schema.fields if f.name != "text"),
        F.when(F.col("first_part").isNull(), F.col("best")).otherwise(F.col("whole_best")).alias("keep_id"),
        F.coalesce("whole_size", "size").alias("group_size"),
        (F.col("leads") & (F.col("part") == F.coalesce("first_part", "part"))).alias("kept"),
        "text_sha256",
    )


def copy_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """One row per row of `docs`: id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after lower-casing A-Z; null counts as
    empty.  `keep` says whether the row with the "smallest" or the "largest"
    id stays: a null id stays only where the group has no other, and of rows
    that share that id one stays.
    """
    return _marked(docs.select(F.col(id).alias("id"), as_text(F.col(text)).alias("text")), F.col("text"), keep)


def drop_copies(docs: DataFrame, id: str = "doc_id", text: str = "text", keep: str = "smallest") -> DataFrame:
    """The rows of `docs` that stay, with all their columns, whatever these are called."""
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.col(id).alias("id"))
    kept = _marked(rows, as_text(F.col("row")[text]), keep, docs.columns.index(text), leads_only=True)
    return kept.where("kept").select("row.*")
