"""Token ids in seekable zstandard files, from which single documents can be read.

A file holds one independent zstandard frame per document, then a skippable frame with the
document ids, then the seek table of the zstandard seekable format: the compressed and
decompressed size and the checksum of every frame. Any zstandard program can decompress the
file, and a reader of a few documents fetches and decompresses only their frames.
"""

from __future__ import annotations

import re
import struct
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsledger.llm.tokens import word_encoder

# Values fixed by the zstandard seekable format.
INDEX_MAGIC = 0x184D2A50
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80

ID_TYPE = "<u4"
BATCH_BYTES = 8_000_000


def _open_folder(uri: str) -> tuple[FileSystem, str]:
    """The file system and path of a folder; local paths may carry a ``file:`` prefix."""
    return FileSystem.from_uri(re.sub(r"^file:/+", "/", uri))


class TokenFileWriter:
    """Appends documents to one file. Nothing is visible under the final name until close()."""

    def __init__(self, folder: str, name: str):
        self.fs, root = _open_folder(folder)
        self.fs.create_dir(root, recursive=True)
        self.path, self.unfinished = f"{root}/{name}", f"{root}/.{name}.{uuid.uuid4().hex}"
        self.out = self.fs.open_output_stream(self.unfinished)
        self.compressor = zstandard.ZstdCompressor(level=3)
        self.ids: list[int | None] = []
        self.frames: list[tuple[int, int, int]] = []

    def append(self, doc_id: int | None, token_ids: np.ndarray) -> None:
        data = token_ids.astype(ID_TYPE).tobytes()
        frame = self.compressor.compress(data)
        self.out.write(frame)
        self.ids.append(doc_id)
        self.frames.append((len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def close(self) -> None:
        known = np.array([i is not None for i in self.ids], np.uint8)
        ids = np.array([i or 0 for i in self.ids], "<i8")
        index = self.compressor.compress(known.tobytes() + ids.tobytes())
        self.out.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        self.frames.append((len(index) + 8, 0, 0))
        table = np.array(self.frames, "<u4").tobytes()
        footer = struct.pack("<IBI", len(self.frames), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.out.write(struct.pack("<II", SEEK_TABLE_MAGIC, len(table) + len(footer)) + table + footer)
        self.out.close()
        self.fs.move(self.unfinished, self.path)


class TokenFile:
    """Reads documents of one file by position; ``ids`` lists their document ids."""

    def __init__(self, folder: str, name: str):
        fs, root = _open_folder(folder)
        self.source = fs.open_input_file(f"{root}/{name}")
        size = self.source.size()
        n, _, magic = struct.unpack("<IBI", self._read(size - 9, 9))
        if magic != SEEKABLE_MAGIC:
            raise ValueError(f"{name} has no seek table")
        self.frames = np.frombuffer(self._read(size - 9 - 12 * n, 12 * n), "<u4").reshape(n, 3).astype(np.int64)
        self.starts = np.cumsum(self.frames[:, 0]) - self.frames[:, 0]
        self.decompressor = zstandard.ZstdDecompressor()
        index = self.decompressor.decompress(self._read(int(self.starts[-1]) + 8, int(self.frames[-1, 0]) - 8))
        known = np.frombuffer(index, np.uint8, n - 1)
        self.ids = [i if k else None for i, k in zip(np.frombuffer(index, "<i8", n - 1, n - 1).tolist(), known, strict=True)]

    def _read(self, at: int, size: int) -> bytes:
        self.source.seek(at)
        return self.source.read(size)

    def token_ids(self, position: int) -> np.ndarray:
        """The ids of one document, after checking them against their checksum."""
        packed, size, checksum = self.frames[position].tolist()
        data = self.decompressor.decompress(self._read(int(self.starts[position]), packed), max_output_size=size)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {position} is damaged")
        return np.frombuffer(data, ID_TYPE)


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Write the token ids of (doc_id, text) rows to files in ``folder``, by ascending doc_id.

    Every text is followed by ``end_id``; null and empty texts hold nothing else. Null ids
    come first, repeated ids are stored each time, other columns are ignored. Returns the
    list of files in order: (file, n_docs, n_tokens, start), ``start`` being the number of
    tokens in earlier files. A task that runs again writes the same file again.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = word_encoder(tokenizer), np.uint32(end_id)
        part, name, writer, tokens = TaskContext.get().partitionId(), "", None, 0
        for batch in batches:
            if writer is None and len(batch):
                name = f"part-{part:06d}.tokens.zst"
                writer = TokenFileWriter(folder, name)
            texts = encoder.encode(batch.column("text"))
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), texts, strict=True):
                with_end = np.append(np.frombuffer(ids, encoder.dtype), end)
                writer.append(doc_id, with_end)
                tokens += len(with_end)
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "file": [name], "n_docs": [len(writer.ids)], "n_tokens": [tokens]})

    spark = docs.sparkSession
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    # One small row per file comes back to the driver.
    written = sorted(ordered.mapInArrow(write, "part int, file string, n_docs long, n_tokens long").collect())
    starts = np.cumsum([0, *[f.n_tokens for f in written]]).tolist()
    rows = [(f.file, f.n_docs, f.n_tokens, start) for f, start in zip(written, starts, strict=False)]
    return spark.createDataFrame(rows, "file string, n_docs long, n_tokens long, start long")


def read_token_files(spark: SparkSession, folder: str, files: DataFrame) -> DataFrame:
    """All documents of the listed files: (doc_id, start, n_tokens, token_ids), one task per
    file. ``start`` counts the tokens of all documents before it."""
    listed = [(f.file, f.start) for f in files.select("file", "start").collect()]

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in batch.column("id").to_pylist():
                yield from _documents(folder, *listed[i])

    slots = spark.range(0, len(listed), 1, max(1, len(listed)))
    return slots.mapInArrow(load, "doc_id long, start long, n_tokens long, token_ids binary")


def _documents(folder: str, name: str, start: int) -> Iterator[pa.RecordBatch]:
    source = TokenFile(folder, name)
    rows: list[tuple] = []
    size = 0
    for position, doc_id in enumerate(source.ids):
        ids = source.token_ids(position)
        rows.append((doc_id, start, len(ids), ids.tobytes()))
        start += len(ids)
        size += ids.nbytes
        if size >= BATCH_BYTES:
            yield _as_batch(rows)
            rows, size = [], 0
    if rows:
        yield _as_batch(rows)


def _as_batch(rows: list[tuple]) -> pa.RecordBatch:
    types = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
    return pa.RecordBatch.from_arrays(columns, names=["doc_id", "start", "n_tokens", "token_ids"])


def read_documents(folder: str, name: str, doc_ids: Iterable[int]) -> dict[int, np.ndarray]:
    """Token ids of chosen documents of one file; only their frames are decompressed."""
    source, wanted = TokenFile(folder, name), set(doc_ids)
    return {i: source.token_ids(at) for at, i in enumerate(source.ids) if i in wanted}
