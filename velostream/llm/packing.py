"""Sum-of-squares packing of token ids into fixed-length training sequences.

A document's full windows are cut off first. Its remainder goes to the open window whose fill
level lets the sum of squared level counts grow least, so that no level gathers windows that
nothing fits into. One array of counts per level is all the rule needs.

Each task packs the documents it scans, so the job has no shuffle and no hot key; a task that is
run again reads the same split and packs it in the same way. Sequence ids hold the partition's
number above 2**32 and a running number below it. Memory is bounded: beyond MAX_OPEN open
windows, and at the end of a partition, the emptiest windows are poured into the gaps of the
fullest, cutting documents where a gap ends. At most one sequence a partition stays partly filled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostream.llm.tables import read_table
from velostream.llm.tokens import default_tokenizer, encoder

MAX_OPEN = 4096
END_OF_DOCUMENT = 0
PIECE_SCHEMA = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())])


class SumOfSquaresPacker:
    """Packs (doc_id, ids) into windows of ``size`` ids; ``closed`` gathers the pieces of full windows.

    A piece is (doc_id, start in the document, ids, ids of the whole document).
    """

    def __init__(self, size: int, first_sequence: int, max_open: int = MAX_OPEN):
        self.size, self.sequence, self.max_open = size, first_sequence, max_open
        self.counts = np.zeros(size + 1, np.int64)  # open windows at each fill level
        self.open: dict[int, list[list[tuple]]] = {}
        self.closed: list[tuple] = []
        self.n_open = 0

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        total, rest = len(ids), len(ids) % self.size
        for start in range(0, total - rest, self.size):
            self._close([(doc_id, start, ids[start:start + self.size], total)])
        if rest:
            self._place((doc_id, total - rest, ids[total - rest:], total), rest)
        if self.n_open > self.max_open:
            self._pour(finish=False)

    def finish(self) -> None:
        self._pour(finish=True)

    def _level_for(self, length: int) -> int:
        """The fill level (0: a new window) whose choice adds least to the sum of squared counts."""
        before, after = self.counts[:self.size - length + 1], self.counts[length:]
        added = 2 * (after - before) + 2
        added[0] = 2 * after[0] + 1
        added[-1] = 1 - 2 * before[-1] if length < self.size else 0  # a full window leaves the count
        added[1:][before[1:] == 0] = np.iinfo(np.int64).max
        return int(added.argmin())

    def _place(self, piece: tuple, length: int) -> None:
        level = self._level_for(length)
        window = self._take(level) if level else []
        window.append(piece)
        self._put(window, level + length)

    def _take(self, level: int) -> list[tuple]:
        self.counts[level] -= 1
        self.n_open -= 1
        return self.open[level].pop()

    def _put(self, window: list[tuple], level: int) -> None:
        if level == self.size:
            self._close(window)
        else:
            self.counts[level] += 1
            self.n_open += 1
            self.open.setdefault(level, []).append(window)

    def _close(self, window: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in window:
            self.closed.append((doc_id, start, len(ids), ids.tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def _pour(self, finish: bool) -> None:
        """Fill the gaps of the fullest open windows with the pieces of the emptiest."""
        levels = [level for level in sorted(self.open, reverse=True) for _ in self.open[level]]
        windows = [(self._take(level), level) for level in levels]
        keep = sum(levels) // self.size
        loose = [piece for window, _ in windows[keep:] for piece in window]
        for window, level in windows[:keep]:
            self._fill(window, level, loose)
            self._close(window)
        if loose:
            window: list[tuple] = []
            level = self._fill(window, 0, loose)
            if finish:
                self._close(window)
            else:
                self._put(window, level)

    def _fill(self, window: list[tuple], level: int, loose: list[tuple]) -> int:
        """Move pieces from ``loose`` into a window until it is full or none are left."""
        while level < self.size and loose:
            doc_id, start, ids, total = loose.pop()
            fits = ids[:self.size - level]
            window.append((doc_id, start, fits, total))
            level += len(fits)
            if len(fits) < len(ids):
                loose.append((doc_id, start + len(fits), ids[len(fits):], total))
        return level


def pack_documents(documents: DataFrame, tokenizer_file: str, size: int = 1024) -> DataFrame:
    """Pack ``documents`` (doc_id, text; other columns are left out) into sequences of ``size`` ids.

    Each document is its text's ids and END_OF_DOCUMENT; a null or empty text is that id alone.
    Repeated rows are packed each for itself. Returns a row for each piece: doc_id, start and
    length in ids, the ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset.
    An empty table gives no rows.
    """
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = SumOfSquaresPacker(size, TaskContext.get().partitionId() << 32)

        def rows() -> pa.RecordBatch:
            made, packer.closed = packer.closed, []
            return pa.RecordBatch.from_arrays(
                [pa.array(column, field.type) for column, field in zip(zip(*made), PIECE_SCHEMA)], schema=PIECE_SCHEMA)

        encode = encoder(tokenizer_file).encode
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                some = batch.slice(at, 1000)
                for doc_id, ids in zip(some.column(0).to_pylist(), encode(some.column(1).to_pylist())):
                    packer.add(doc_id, np.frombuffer(ids + end, "<u4"))
                if packer.closed:
                    yield rows()
        packer.finish()
        if packer.closed:
            yield rows()

    return documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        pack, "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, tables_dir, "documents"), default_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")
