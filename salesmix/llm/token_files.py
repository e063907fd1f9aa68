"""Token ids in Arrow files of equal-length sequences, read in place.

A set of token files holds the ids of all documents one after another, in the order of a key.  Each file is an Arrow
IPC file whose record batches have two fixed-size-list columns: ``tokens`` and ``mask`` (false for the padding at the
end of a file).  All lists are equally long, so any sequence is found by arithmetic and read as a view of the mapped
file, without a copy.  Beside it lies a second Arrow file that lists the documents and their numbers of ids.

Files are written by the tasks themselves, to any file system that pyarrow can open, under names of their own for
each attempt, so a repeated task never touches what another one wrote.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from salesmix.llm.tokens import steps, word_tokenizer

#: Sequences in a record batch.
BATCH_SEQUENCES = 512


def open_file(path: str) -> pa.NativeFile:
    """A file for reading; a local one is mapped to memory."""
    system, place = fs.FileSystem.from_uri(path)
    return pa.memory_map(place) if isinstance(system, fs.LocalFileSystem) else system.open_input_file(place)


class TokenFile:
    """Random access to one token file."""

    def __init__(self, path: str) -> None:
        self.reader = pa.ipc.open_file(open_file(path))
        self.length = self.reader.schema.field("tokens").type.list_size

    def _view(self, column: str, batch: int) -> pa.Array:
        return self.reader.get_batch(batch).column(column).flatten()

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of a sequence; the ids are a view of the file."""
        batch, row = divmod(number, BATCH_SEQUENCES)
        here = slice(row * self.length, (row + 1) * self.length)
        mask = self._view("mask", batch)[here]
        return self._view("tokens", batch).to_numpy()[here], mask.to_numpy(zero_copy_only=False)

    def ids(self) -> Iterator[np.ndarray]:
        """All ids without padding, a record batch at a time."""
        for batch in range(self.reader.num_record_batches):
            mask = self._view("mask", batch)
            yield self._view("tokens", batch).to_numpy()[:mask.true_count]


class _Writer:
    """Cuts a stream of ids into sequences and writes them."""

    def __init__(self, sink: pa.NativeFile, length: int, dtype: np.dtype) -> None:
        self.length, self.dtype, self.size = length, dtype, length * BATCH_SEQUENCES
        value = pa.from_numpy_dtype(dtype)
        self.schema = pa.schema([("tokens", pa.list_(value, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)
        self.held: list[np.ndarray] = []
        self.n_held = 0

    def _batch(self, ids: np.ndarray) -> None:
        padded = -len(ids) % self.length
        tokens = np.concatenate([ids, np.zeros(padded, self.dtype)]) if padded else ids
        mask = pa.array(np.arange(len(tokens)) < len(ids))
        columns = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (pa.array(tokens), mask)]
        self.file.write_batch(pa.RecordBatch.from_arrays(columns, schema=self.schema))

    def add(self, ids: np.ndarray, last: bool = False) -> None:
        self.held.append(ids.astype(self.dtype))
        self.n_held += len(ids)
        if self.n_held >= self.size or last:
            every = np.concatenate(self.held)
            whole = len(every) if last else len(every) - len(every) % self.size
            for at in range(0, whole, self.size):
                self._batch(every[at:min(at + self.size, whole)])
            self.held, self.n_held = [every[whole:]], len(every) - whole


def write_token_files(
    documents: DataFrame,
    folder: str,
    definition: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    length: int = 2048,
) -> list[dict]:
    """Write the ids of every document, in ascending order of ``id_column``, and return the list of files.

    A document's ids are those of its whole text, without special tokens, and then ``end_id``; a missing or empty
    text has the end id alone.  Ids take two bytes each where the vocabulary allows it, else four.  The result has an
    entry per file, in order: path, documents (the path of the list of documents), first_id (ids in all files before
    it) and n_ids.  It has one entry per task, which is all that reaches the driver.  An empty table gives no files.
    """
    spark = documents.sparkSession
    id_type = dict(documents.dtypes)[id_column]
    # Two plain columns: clashing names or types of other columns play no part.
    ordered = documents.select(id_column, text_column).repartitionByRange(id_column).sortWithinPartitions(id_column)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = word_tokenizer(definition)
        dtype = np.dtype("<u2" if max(tokenizer.library.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4")
        part = TaskContext.get().partitionId()
        path = f"{folder.rstrip('/')}/part-{part:06d}-{uuid.uuid4().hex}"
        writer = listing = None
        n_ids = 0
        for batch in batches:
            for piece in steps(batch, text_column):
                if writer is None:
                    system, place = fs.FileSystem.from_uri(path)
                    system.create_dir(place.rpartition("/")[0], recursive=True)
                    sinks = [system.open_output_stream(f"{place}.{kind}.arrow") for kind in ("tokens", "documents")]
                    writer = _Writer(sinks[0], length, dtype)
                    schema = pa.schema([(id_column, piece.schema.field(id_column).type), ("n_tokens", pa.int64())])
                    listing = pa.ipc.new_file(sinks[1], schema)
                ids, offsets = tokenizer.encode(piece.column(text_column))
                writer.add(np.insert(ids, offsets[1:], end_id))
                listing.write_batch(pa.RecordBatch.from_arrays([piece.column(id_column), pa.array(np.diff(offsets) + 1)], schema=schema))
                n_ids += len(ids) + len(piece)
        if writer:
            writer.add(np.zeros(0, dtype), last=True)
            for file in (writer.file, listing, *sinks):
                file.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_ids": [n_ids]})

    rows = ordered.mapInArrow(run, "part long, path string, n_ids long").collect()
    files, before = [], 0
    for row in sorted(rows):
        files.append({"path": f"{row.path}.tokens.arrow", "documents": f"{row.path}.documents.arrow", "first_id": before, "n_ids": row.n_ids})
        before += row.n_ids
    return files


def read_token_files(spark: SparkSession, files: list[dict], id_column: str = "doc_id", id_type: str = "bigint") -> DataFrame:
    """A row per document, read back from the files: the id column, start (ids of all documents before it), n_tokens
    and ids_crc32 (the checksum of its ids as little-endian unsigned 32-bit integers)."""
    listed = spark.createDataFrame(
        [(f["path"], f["documents"], f["first_id"]) for f in files], "path string, documents string, first_id long"
    ).repartition(max(1, len(files)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in (row for batch in batches for row in batch.to_pylist()):
            start, rest = file["first_id"], np.zeros(0, dtype="<u4")
            ids = TokenFile(file["path"]).ids()
            listing = pa.ipc.open_file(open_file(file["documents"]))
            for number in range(listing.num_record_batches):
                batch = listing.get_batch(number)
                sizes, sums = batch.column("n_tokens").to_numpy(), []
                at = 0
                for size in sizes.tolist():
                    while len(rest) - at < size:
                        rest, at = np.concatenate([rest[at:], next(ids).astype("<u4")]), 0
                    sums.append(zlib.crc32(rest[at:at + size]))
                    at += size
                rest = rest[at:]
                ends = start + np.cumsum(sizes)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(id_column), pa.array(ends - sizes), pa.array(sizes), pa.array(sums, pa.int64())],
                    [id_column, "start", "n_tokens", "ids_crc32"],
                )
                start = int(ends[-1])

    return listed.mapInArrow(run, f"`{id_column}` {id_type}, start long, n_tokens long, ids_crc32 long")
