"""Token ids as equal-length sequences in Arrow stream files.

``write_sequences`` encodes documents in ascending ``doc_id`` order and lays
their ids end to end in shards. A shard's ``.arrows`` file holds record batches
with two fixed-size-list columns, ``ids`` and ``mask`` (false where the last
sequence is padded). Batches have no variable-length part, so a memory-mapped
file gives sequence ``i`` without copying or parsing what comes before it. A
small second stream says where each document lies.

Files are written under names of their own for each task attempt, and only the
files of attempts that succeeded are listed in the ``shards`` table. A lost
executor or a speculative copy therefore leaves nothing that a reader sees.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stopwise.llm.encoding import encoder
from stopwise.llm.storage import file_system

#: Sequences in one record batch of a shard.
BATCH = 256

_SHARDS = "shard long, sequences string, documents string, width long, n_tokens long"
_PLACES = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def write_sequences(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048) -> None:
    """Encode ``doc_id`` and ``text``, end each document with ``end_id`` and write the shards.

    A null text is empty and gives the end id alone. Rows that repeat a
    ``doc_id`` are all written, ordered by text. Other columns are ignored. An
    empty table gives an empty ``shards`` table.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        files, root = file_system(folder)
        name = f"{root}/shard-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex[:12]}"
        shard, places, at = None, None, 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if shard is None:
                files.create_dir(root, recursive=True)
                shard = _SequenceWriter(files.open_output_stream(f"{name}.arrows"), encode.dtype, length)
                sink = files.open_output_stream(f"{name}.places.arrows")
                places = pa.ipc.new_stream(sink, _PLACES)
            end = np.array([end_id], encode.dtype).tobytes()
            lengths = []
            for text in batch.column("text"):
                ids = encode.encode(text.as_py()) + end
                shard.add(ids)
                lengths.append(len(ids) // encode.dtype.itemsize)
            ends = at + np.cumsum(lengths)
            places.write_batch(pa.record_batch([batch.column("doc_id"), pa.array(ends - lengths), pa.array(lengths, pa.int64())],
                                               schema=_PLACES))
            at = int(ends[-1])
        if shard is not None:
            shard.close()
            places.close()
            sink.close()
            yield pa.RecordBatch.from_pylist([{
                "shard": TaskContext.get().partitionId(), "sequences": f"{name}.arrows",
                "documents": f"{name}.places.arrows", "width": encode.dtype.itemsize, "n_tokens": at}])

    ordered = (docs.select(F.col("doc_id").cast("long"), "text")
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    ordered.mapInArrow(write, _SHARDS).write.parquet(f"{folder}/shards")


class _SequenceWriter:
    """Cuts a stream of id bytes into fixed-length sequences and writes them in batches."""

    def __init__(self, sink: pa.NativeFile, dtype: np.dtype, length: int):
        self.sink, self.dtype, self.length = sink, dtype, length
        values = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("ids", pa.list_(values, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.stream = pa.ipc.new_stream(sink, self.schema)
        self.held = bytearray()

    def add(self, ids: bytes) -> None:
        self.held += ids
        full = BATCH * self.length * self.dtype.itemsize
        while len(self.held) >= full:
            self._write(np.frombuffer(bytes(self.held[:full]), self.dtype), BATCH * self.length)
            del self.held[:full]

    def _write(self, ids: np.ndarray, n_real: int) -> None:
        mask = np.arange(len(ids)) < n_real
        self.stream.write_batch(pa.record_batch(
            [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)], schema=self.schema))

    def close(self) -> None:
        ids = np.frombuffer(bytes(self.held), self.dtype)
        if len(ids):
            self._write(np.pad(ids, (0, -len(ids) % self.length)), len(ids))
        self.stream.close()
        self.sink.close()


def open_sequences(path: str) -> pa.Table:
    """A shard's sequences and masks; a local file is mapped into memory, not read."""
    files, path = file_system(path)
    local = files.type_name == "local"
    return pa.ipc.open_stream(pa.memory_map(path) if local else files.open_input_file(path)).read_all()


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the shards back: ``doc_id``, ``start`` (ids of all documents before it) and ``ids``.

    ``ids`` are the document's ids as little-endian unsigned 32-bit integers.
    The running total over shards has one row per file.
    """
    shards = spark.read.parquet(f"{folder}/shards")
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.withColumn("first", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                table = open_sequences(row["sequences"])
                chunks = [np.asarray(x.values) for x in table.column("ids").chunks]
                real = sum(x.values.true_count for x in table.column("mask").chunks)
                if real != row["n_tokens"]:
                    raise ValueError(f"{row['sequences']} holds {real} ids, not {row['n_tokens']}")
                yield from _documents(chunks, row)

    return (shards.repartition(max(1, shards.count()))
            .mapInArrow(read, "doc_id long, start long, ids binary"))


def _documents(chunks: list[np.ndarray], row: dict) -> Iterator[pa.RecordBatch]:
    """Cut the documents of one shard out of its batches; only one that spans two is copied together."""
    firsts = np.cumsum([0, *map(len, chunks)])
    files, path = file_system(row["documents"])
    with files.open_input_stream(path) as source:
        for places in pa.ipc.open_stream(source):
            starts, sizes = (places.column(x).to_numpy() for x in ("start", "n_tokens"))
            ids = []
            for start, size in zip(starts.tolist(), sizes.tolist()):
                parts, k = [], int(np.searchsorted(firsts, start, "right")) - 1
                while size > 0:
                    part = chunks[k][start - firsts[k]:start - firsts[k] + size]
                    parts.append(part.astype("<u4").tobytes())
                    start, size, k = start + len(part), size - len(part), k + 1
                ids.append(b"".join(parts))
            yield pa.record_batch([places.column("doc_id"), pa.array(starts + row["first"]), pa.array(ids, pa.binary())],
                                  names=["doc_id", "start", "ids"])
