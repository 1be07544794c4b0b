"""Token ids in seekable zstandard files: readers decompress only the documents they ask for.

A file is a row of independent zstandard frames, each with its own checksum and whole documents
inside, then two frames that plain zstandard readers skip: an index of the documents (Arrow IPC:
doc_id, n_tokens, frame) and the seek table of the public "zstd seekable format". The ids are
little-endian unsigned 32-bit integers.

Documents are dealt by ranges of doc_id, so that the files in order hold the corpus in ascending
doc_id order. A task writes under a name of its own attempt and returns it; files of attempts that
failed appear in no manifest. The folder has to be one that all executors reach: a shared path or
an object store that pyarrow can open.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Iterator

import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velostream.llm.tables import read_table, written
from velostream.llm.tokens import default_tokenizer, encoder
from velostream.session import run_folder

FRAME_BYTES = 1 << 18  # a frame is closed once it holds so many bytes of ids
INDEX_MAGIC, SEEK_MAGIC, SEEK_FOOTER_MAGIC = 0x184D2A50, 0x184D2A5E, 0x8F92EAB1
HAS_CHECKSUMS = 0x80
FOOTER = struct.Struct("<IBI")  # frames, descriptor, magic
INDEX_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("frame", pa.int32())])


def open_folder(folder: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(folder)


class TokenFileWriter:
    def __init__(self, sink: pa.NativeFile, frame_bytes: int = FRAME_BYTES):
        self.sink, self.frame_bytes = sink, frame_bytes
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.waiting: list[bytes] = []
        self.waiting_bytes = 0
        self.frames: list[tuple[int, int, int]] = []  # compressed size, size, checksum
        self.index: list[tuple[int | None, int, int]] = []

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self.index.append((doc_id, len(ids) // 4, len(self.frames)))
        self.waiting.append(ids)
        self.waiting_bytes += len(ids)
        if self.waiting_bytes >= self.frame_bytes:
            self._end_frame()

    def _end_frame(self) -> None:
        plain = b"".join(self.waiting)
        packed = self.compressor.compress(plain)
        self.sink.write(packed)
        self.frames.append((len(packed), len(plain), xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF))
        self.waiting, self.waiting_bytes = [], 0

    def close(self) -> int:
        """End the file; returns how many ids it holds."""
        if self.waiting:
            self._end_frame()
        columns = zip(*self.index) if self.index else ([], [], [])
        batch = pa.RecordBatch.from_arrays(
            [pa.array(x, f.type) for x, f in zip(columns, INDEX_SCHEMA)], schema=INDEX_SCHEMA)
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(buffer, INDEX_SCHEMA, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_batch(batch)
        index = buffer.getvalue().to_pybytes()
        self.sink.write(struct.pack("<II", INDEX_MAGIC, len(index)) + index)
        table = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        table += FOOTER.pack(len(self.frames), HAS_CHECKSUMS, SEEK_FOOTER_MAGIC)
        self.sink.write(struct.pack("<II", SEEK_MAGIC, len(table)) + table)
        self.sink.close()
        return sum(n for _, n, _ in self.index)


class TokenFileReader:
    """Reads the seek table and the index; frames are decompressed on demand and checked."""

    def __init__(self, source: pa.NativeFile):
        self.source = source
        size = source.size()
        source.seek(size - FOOTER.size)
        n_frames, _, magic = FOOTER.unpack(source.read(FOOTER.size))
        if magic != SEEK_FOOTER_MAGIC:
            raise ValueError("the file has no seek table")
        source.seek(size - FOOTER.size - 12 * n_frames)
        self.frames = list(struct.iter_unpack("<III", source.read(12 * n_frames)))
        self.offsets = [0]
        for packed, _, _ in self.frames:
            self.offsets.append(self.offsets[-1] + packed)
        source.seek(self.offsets[-1])
        _, length = struct.unpack("<II", source.read(8))
        self.index = pa.ipc.open_stream(source.read(length)).read_all().to_pylist()

    def _frame(self, number: int) -> bytes:
        packed, size, checksum = self.frames[number]
        self.source.seek(self.offsets[number])
        plain = zstandard.ZstdDecompressor().decompress(self.source.read(packed), max_output_size=size)
        if xxhash.xxh64_intdigest(plain) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} is damaged")
        return plain

    def documents(self, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """(doc_id, ids before it in the file, ids) of all documents or of those wanted, in file order."""
        held, plain, at, before = -1, b"", 0, 0
        frame = -1
        for entry in self.index:
            if entry["frame"] != frame:
                frame, at = entry["frame"], 0
            length = 4 * entry["n_tokens"]
            if wanted is None or entry["doc_id"] in wanted:
                if held != frame:
                    held, plain = frame, self._frame(frame)
                yield entry["doc_id"], before, plain[at:at + length]
            at += length
            before += entry["n_tokens"]


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2) -> DataFrame:
    """Write the ids of ``documents`` (doc_id, text), each ended by ``end_id``; returns the manifest.

    The manifest has a row for each file, in corpus order by ``part``: part, path, n_tokens and
    first_token, the ids in the files before it. A null or empty text is the end id alone; documents
    without doc_id come first; repeated rows are written each. An empty table has no files.
    """
    end = struct.pack("<I", end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, writer, path = TaskContext.get(), None, ""
        encode = encoder(tokenizer_file).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                if writer is None:
                    store, root = open_folder(folder)
                    store.create_dir(root, recursive=True)
                    name = f"part-{task.partitionId():06d}-{uuid.uuid4().hex[:12]}.ids.zst"
                    path, writer = f"{folder}/{name}", TokenFileWriter(store.open_output_stream(f"{root}/{name}", compression=None))
                for doc_id, ids in zip(some.column(0).to_pylist(), encode(some.column(1).to_pylist())):
                    writer.add(doc_id, ids + end)
        if writer is not None:
            yield pa.RecordBatch.from_pydict(
                {"part": [task.partitionId()], "path": [path], "n_tokens": [writer.close()]})

    ordered = (documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    files = written(ordered.mapInArrow(write, "part long, path string, n_tokens long"), "token-manifest")
    # One row a file: the running total over them is small whatever the corpus holds.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(manifest: DataFrame) -> DataFrame:
    """Every document of the files: doc_id, start (ids of all documents before it) and its ids as bytes."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                store, place = open_folder(path)
                with store.open_input_file(place) as source:
                    rows, size = [], 0
                    for doc_id, before, ids in TokenFileReader(source).documents():
                        rows.append((doc_id, first + before, ids))
                        size += len(ids)
                        if size > 1 << 23:
                            yield _documents(rows)
                            rows, size = [], 0
                    if rows:
                        yield _documents(rows)

    # A fixed number of partitions: the manifest is tiny, and Spark would join it into one task.
    files = manifest.select("path", "first_token").repartition(max(manifest.count(), 1), "path")
    return files.mapInArrow(read, "doc_id long, start long, ids binary")


def _documents(rows: list[tuple]) -> pa.RecordBatch:
    ids, starts, tokens = zip(*rows)
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(tokens, pa.binary())],
        names=["doc_id", "start", "ids"])


def tokenized_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the whole corpus as token files and report each document as read back from them."""
    documents = read_table(spark, tables_dir, "documents")
    manifest = write_token_files(documents, run_folder(spark, "token-files"), default_tokenizer())
    return read_token_files(manifest).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
