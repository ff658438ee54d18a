"""Token ids in compressed files that give single documents without reading the rest.

A file is a row of independent zstandard frames and follows the seekable
format of that library, so any zstandard tool can unpack it:

- frames with the ids of whole documents, 2 or 4 bytes each, little-endian;
- a skippable frame with an Arrow table: id, n_tokens and frame of each document;
- a skippable frame with the seek table: packed size, size and checksum of each frame.

A reader takes the seek table from the end of the file, then the documents'
table, and unpacks only the frames that hold what it wants.
"""

import io
import struct
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm.texts import as_text, slices
from ledgerlake.llm.tokens import encoder

#: Numbers that the seekable format fixes.
INDEX_MAGIC, TABLE_MAGIC, FOOTER_MAGIC, HAS_CHECKSUMS = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1, 0x80

FILES = "file string, part int, number int, documents long, tokens long, first_id {id}, last_id {id}"
FRAME_BYTES = 1 << 18
FILE_BYTES = 1 << 30


def checksum(data: bytes) -> int:
    return xxhash.xxh64_intdigest(data) & 0xFFFFFFFF


class TokenFile:
    """Writes documents, given in order, to one file; what is held in memory is a frame and 20 bytes a document."""

    def __init__(self, out, id_type: pa.DataType, frame_bytes: int):
        self.out, self.id_type, self.frame_bytes = out, id_type, frame_bytes
        self.compressor = zstandard.ZstdCompressor()
        self.ids, self.sizes, self.frames = [], [], []
        self.table: list[tuple[int, int, int]] = []
        self.open: list[np.ndarray] = []
        self.open_tokens = self.written = 0

    def add(self, id, tokens: np.ndarray) -> None:
        if self.open and 4 * (self.open_tokens + len(tokens)) > self.frame_bytes:
            self.end_frame()
        self.ids.append(id)
        self.sizes.append(len(tokens))
        self.frames.append(len(self.table))
        self.open.append(tokens)
        self.open_tokens += len(tokens)

    def end_frame(self) -> None:
        tokens = np.concatenate(self.open)
        data = tokens.astype("<u2" if tokens.max() < 1 << 16 else "<u4").tobytes()
        self._write(self.compressor.compress(data), len(data), checksum(data))
        self.open, self.open_tokens = [], 0

    def _write(self, packed: bytes, size: int, check: int) -> None:
        self.out.write(packed)
        self.table.append((len(packed), size, check))
        self.written += len(packed)

    def close(self) -> None:
        if self.open:
            self.end_frame()
        documents = pa.table({"id": pa.array(self.ids, self.id_type), "n_tokens": np.array(self.sizes, np.int64), "frame": np.array(self.frames, np.int32)})
        index = io.BytesIO()
        with pa.ipc.new_stream(index, documents.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(documents)
        self._write(struct.pack("<II", INDEX_MAGIC, len(index.getvalue())) + index.getvalue(), 0, checksum(b""))
        entries = np.array(self.table, dtype="<u4").tobytes()
        footer = struct.pack("<IBI", len(self.table), HAS_CHECKSUMS, FOOTER_MAGIC)
        self.out.write(struct.pack("<II", TABLE_MAGIC, len(entries) + len(footer)) + entries + footer)
        self.out.close()


def read_file(source, wanted: pa.Array | None = None) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """For each frame that holds `wanted` documents (all without it): their rows (id, n_tokens, before) and all ids in turn.

    `before` counts the ids of earlier documents of the file.  Raises
    ValueError if the file or a frame isn't as it was written.
    """
    size = source.size()
    source.seek(max(size - 9, 0))
    footer = source.read(9)
    if len(footer) < 9 or footer[5:] != struct.pack("<I", FOOTER_MAGIC):
        raise ValueError("the file has no seek table")
    count = struct.unpack("<I", footer[:4])[0]
    source.seek(size - 9 - 12 * count)
    table = np.frombuffer(source.read(12 * count), dtype="<u4").reshape(count, 3)
    begins = np.concatenate(([0], np.cumsum(table[:, 0].astype(np.int64))))
    source.seek(int(begins[-2]) + 8)
    documents = pa.ipc.open_stream(source.read(int(table[-1, 0]) - 8)).read_all().combine_chunks()
    sizes, frames = documents["n_tokens"].to_numpy(), documents["frame"].to_numpy()
    before = np.cumsum(sizes) - sizes
    documents = documents.select(["id", "n_tokens"]).append_column("before", pa.array(before))
    keep = None if wanted is None else pc.is_in(documents["id"], wanted).to_numpy()
    bounds = np.searchsorted(frames, np.arange(count))
    unpack = zstandard.ZstdDecompressor()
    for k, (begin, end) in enumerate(zip(bounds[:-1], bounds[1:])):
        if keep is not None and not keep[begin:end].any():
            continue
        source.seek(int(begins[k]))
        data = unpack.decompress(source.read(int(table[k, 0])), max_output_size=int(table[k, 1]))
        if checksum(data) != table[k, 2]:
            raise ValueError(f"frame {k} is damaged")
        tokens = np.frombuffer(data, "<u2" if len(data) < 4 * sizes[begin:end].sum() else "<u4").astype("<u4")
        rows = documents.slice(begin, end - begin)
        if keep is not None:
            tokens = tokens[np.repeat(keep[begin:end], sizes[begin:end])]
            rows = rows.filter(pa.array(keep[begin:end]))
        yield rows, tokens


def write_tokens(
    docs: DataFrame, tokenizer: str, path: str, end: int, id: str = "doc_id", text: str = "text",
    frame_bytes: int = FRAME_BYTES, file_bytes: int = FILE_BYTES,
) -> None:
    """Write the ids of every document, each followed by the id `end`, in ascending order of `id`.

    `path` is a new folder that all executors reach.  Texts are dealt to
    ranges of ids and sorted there; every range writes files of about
    `file_bytes`.  The table `path/files` lists them in order.  It names only
    files of finished tasks: what a lost executor leaves behind isn't read.

    A null or empty text is `end` alone.  Null ids come first; rows that share
    an id stand together, in an order that follows from their texts.
    """
    rows = docs.select(F.col(id).alias("id"), as_text(F.col(text)).alias("text"))
    keys = [F.col("id").asc_nulls_first(), F.xxhash64("text")]
    target, root = fs.FileSystem.from_uri(path)
    target.create_dir(root)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, last = encoder(tokenizer), np.array([end], np.uint32)
        part, file, done = TaskContext.get().partitionId(), None, []

        def ended() -> None:
            file.close()
            known = [i for i in file.ids if i is not None] or [None]
            done.append((name, part, len(done), len(file.ids), sum(file.sizes), known[0], known[-1]))

        for batch in batches:
            ids = batch["id"].to_pylist()
            for first, run in slices(batch["text"].to_pylist()):
                for k, tokens in enumerate(encode([t.decode() for t in run])):
                    if file is None:
                        name = f"tokens-{part:06d}-{len(done):04d}-{uuid.uuid4().hex}.zst"
                        file = TokenFile(fs.FileSystem.from_uri(path)[0].open_output_stream(f"{root}/{name}", compression=None), batch.schema.field("id").type, frame_bytes)
                    file.add(ids[first + k], np.concatenate([tokens, last]))
                    if file.written >= file_bytes:
                        ended()
                        file = None
        if file:
            ended()
        if done:
            id_type = batch.schema.field("id").type
            types = [pa.string(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), id_type, id_type]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], ["file", "part", "number", "documents", "tokens", "first_id", "last_id"])

    ordered = rows.repartitionByRange(*keys).sortWithinPartitions(*keys)
    ordered.mapInArrow(write, FILES.format(id=rows.schema["id"].dataType.simpleString())).write.parquet(f"{path}/files")


def read_tokens(spark: SparkSession, path: str, only: list | None = None) -> DataFrame:
    """Documents of a folder that `write_tokens` made: id, start, n_tokens and ids (binary, 4 bytes each, little-endian).

    `start` counts the ids of all documents before.  `only` names the ids of
    the documents to read (null can't be asked for): of the files and frames
    that don't hold them nothing is unpacked.
    """
    files = spark.read.parquet(f"{path}/files")
    id_type = files.schema["first_id"].dataType.simpleString()
    # One row for each file, of which each holds up to a gigabyte.
    listed, start = [], 0
    for f in files.orderBy("part", "number").toLocalIterator():
        if only is None or f["first_id"] is not None and any(f["first_id"] <= i <= f["last_id"] for i in only):
            listed.append((f["file"], start))
        start += f["tokens"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, root = fs.FileSystem.from_uri(path)
        for batch in batches:
            for file, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with source.open_input_file(f"{root}/{file}") as opened:
                    for rows, tokens in read_file(opened, None if only is None else pa.array(only)):
                        offsets = np.concatenate(([0], np.cumsum(rows["n_tokens"].to_numpy()) * 4)).astype(np.int32)
                        ids = pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)])
                        columns = [rows["id"].combine_chunks(), pc.add(rows["before"], start).combine_chunks(), rows["n_tokens"].combine_chunks(), ids]
                        yield pa.RecordBatch.from_arrays(columns, ["id", "start", "n_tokens", "ids"])

    parts = spark.createDataFrame(listed, "file string, start long").repartition(max(len(listed), 1))
    return parts.mapInArrow(read, f"id {id_type}, start long, n_tokens long, ids binary")
