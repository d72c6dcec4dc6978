"""Token ids as Arrow files of equal-length sequences.

Documents are put in order of their id, encoded, and written one after the
other into sequences of a fixed length with masks.  Each partition writes one
Arrow file whose batches hold the same number of sequences, so the place of any
id follows from its number: readers map the file into memory and take slices
without copying.  An index says where each document lies.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelrank.llm.bpe import encoder
from reelrank.llm.texts import stored

SEQUENCE_LENGTH = 2048
#: Sequences of each batch but a file's last.
BATCH_SEQUENCES = 128


class _Writer:
    """Writes ids into sequences of one file; the last sequence is filled up with zeros that its mask leaves out."""

    def __init__(self, folder: str, name: str, kind: pa.DataType, length: int) -> None:
        files, path = fs.FileSystem.from_uri(folder)
        files.create_dir(path, recursive=True)
        self.length, self.kind = length, kind
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.out = files.open_output_stream(f"{path}/{name}")
        self.file = pa.ipc.new_file(self.out, self.schema)
        self.held: list[np.ndarray] = []
        self.size = self.written = 0

    def add(self, ids: np.ndarray) -> int:
        """Append ids and return the place of the first."""
        place = self.written + self.size
        self.held.append(ids)
        self.size += len(ids)
        full = self.length * BATCH_SEQUENCES
        if self.size >= full:
            every = np.concatenate(self.held)
            for i in range(0, len(every) - full + 1, full):
                self._write(every[i:i + full])
            self.held = [every[len(every) // full * full:]]
            self.size = len(self.held[0])
        return place

    def _write(self, ids: np.ndarray) -> None:
        padded = np.zeros(-(-len(ids) // self.length) * self.length, dtype=self.kind.to_pandas_dtype())
        padded[:len(ids)] = ids
        columns = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, np.arange(len(padded)) < len(ids))]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))
        self.written += len(ids)

    def close(self) -> None:
        if self.size:
            self._write(np.concatenate(self.held))
        self.file.close()
        self.out.close()


def write_sequences(docs: DataFrame, folder: str, vocabulary: bytes, end_id: int = 0, id_col: str = "doc_id",
                    text_col: str = "text", length: int = SEQUENCE_LENGTH) -> DataFrame:
    """Encode whole texts, add ``end_id`` to each, and write them under ``folder`` in order of ``id_col``.

    ``folder`` is a path or URI that pyarrow and all executors reach.  Returns
    the index, one row for each input row: ``id_col``, ``file``, ``place`` (of its
    first id in the file), ``n_tokens`` and ``start`` (ids of all documents before
    it).  Null texts have only the end id, null ids come first, and rows of
    one id follow each other.  Ids take two bytes where the vocabulary allows.

    A task that is run again writes a new file; only files named in the index count.
    """
    kind = pa.uint16() if max(len(encoder(vocabulary).spaced) - 1, end_id) < 1 << 16 else pa.uint32()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        name, writer = f"part-{part:06d}-{uuid.uuid4().hex}.arrow", None
        for batch in batches:
            writer = writer or _Writer(folder, name, kind, length)
            places, sizes = [], []
            for ids in encoder(vocabulary)(batch.column(1)):
                places.append(writer.add(np.append(ids, end_id).astype(kind.to_pandas_dtype())))
                sizes.append(len(ids) + 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([part] * len(sizes), pa.int32()), pa.array([name] * len(sizes), pa.string()),
                                              pa.array(places, pa.int64()), pa.array(sizes, pa.int64())], ["id", "part", "file", "place", "n_tokens"])
        if writer:
            writer.close()

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind_of_id = rows.schema["id"].dataType.simpleString()
    index = stored(rows.repartitionByRange("id").sortWithinPartitions("id").mapInArrow(
        write, f"id {kind_of_id}, part int, file string, place bigint, n_tokens bigint"), "sequence-index")
    # One row for each file: how many ids the files before it hold.
    before = index.groupBy("part").agg(F.sum("n_tokens").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    return index.join(F.broadcast(before), "part").select(
        F.col("id").alias(id_col), "file", "place", "n_tokens", (F.col("before") + F.col("place")).alias("start"))


class SequenceFile:
    """Random access to the ids of one file."""

    def __init__(self, folder: str, name: str) -> None:
        files, path = fs.FileSystem.from_uri(folder)
        local = isinstance(files, fs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(f"{path}/{name}") if local else files.open_input_file(f"{path}/{name}"))
        self.batch_ids = self.file.schema.field("ids").type.list_size * BATCH_SEQUENCES

    def ids(self, place: int, n: int) -> Iterator[np.ndarray]:
        """The ``n`` ids from ``place`` on, as slices of the batches that hold them."""
        while n > 0:
            number, at = divmod(place, self.batch_ids)
            own = self.file.get_batch(number).column("ids").values.to_numpy(zero_copy_only=True)[at:at + n]
            yield own
            place, n = place + len(own), n - len(own)
