"""Remove passages of LENGTH bytes or more that occur more than once in a corpus.

Every LENGTH-byte window of a text is filed under its anchor, the smallest hash of the KEY-byte
strings in it; consecutive windows with one anchor form a segment. Equal windows have equal
anchors, so only segments that share an anchor need a comparison, and equal segments are compared
as one. In batches of whole anchors, suffixes are sorted and the Burrows-Wheeler transform taken;
backward extension then expands the intervals of common prefixes breadth-first. A boundary between
two neighbouring suffixes is set in the round that equals their common prefix, so the boundaries
still unset when the rounds stop at LENGTH mark the repeated windows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostream.llm.jaccard import BASE, INVERSE, _mixed, _power, _sliced
from velostream.llm.tables import read_table, written

LENGTH = 200
KEY = 80
BATCH_BYTES = 1 << 19


def _ranked(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The order of the values, the rank of each, and the first row of each rank."""
    order = np.argsort(values)
    ordered = values[order]
    differs = np.append(True, ordered[1:] != ordered[:-1])
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(differs) - 1
    return order, ranks, np.flatnonzero(differs)


def repeated_windows(text: np.ndarray, length: int) -> np.ndarray:
    """Whether the ``length`` bytes from each place, read in a circle, also start elsewhere.

    The interval of the suffixes that begin with a string w, extended by the letter c before it,
    is the interval of cw: its ends are counts of c in the transform, found by binary search.
    """
    n, known = len(text), min(8, length)
    around = np.concatenate([text, np.resize(text, known)]).astype(np.uint64)
    ranks = np.zeros(n, np.uint64)
    for k in range(known):
        ranks = (ranks << np.uint64(8)) | around[k:k + n]
    order, ranks, firsts = _ranked(ranks)
    bounded = np.zeros(n + 1, bool)
    bounded[firsts] = bounded[n] = True
    low, high = firsts, np.append(firsts[1:], n)
    covered = known
    while covered < length and len(firsts) < n:
        order, ranks, firsts = _ranked(ranks * n + np.roll(ranks, -covered))
        covered *= 2
    transform = text[order - 1].astype(np.int64)
    places = np.sort(transform * (n + 1) + np.arange(n))  # by letter, then row
    # The intervals of all strings of ``known`` bytes are at hand; each round adds a byte in front.
    for _ in range(known, length):
        sizes = high - low
        owner = np.repeat(np.arange(len(low)), sizes)
        rows = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + low[owner]
        owner, letter = np.divmod(np.unique(owner * 256 + transform[rows]), 256)
        end = np.searchsorted(places, letter * (n + 1) + high[owner])
        new = ~bounded[end]
        if not new.any():
            break
        start = np.searchsorted(places, letter[new] * (n + 1) + low[owner[new]])
        bounded[end] = True
        low, high = start, end[new]
    same = np.flatnonzero(~bounded[1:n]) + 1
    repeated = np.zeros(n, bool)
    repeated[order[same]] = repeated[order[same - 1]] = True
    return repeated


def _segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The segments of each text: anchor, hash of the content, first window and number of windows."""
    span = LENGTH - KEY + 1
    for batch in _sliced(batches):
        different = dict(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
        ids, texts = np.array(list(different), np.int64), list(different.values())
        ends = np.cumsum(list(map(len, texts)))
        data = np.frombuffer(b"".join(texts), np.uint8)
        if len(data) < LENGTH:
            continue
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data + np.uint64(1)) * _power(BASE, len(data)), dtype=np.uint64)])
        inverse = _power(INVERSE, len(data) + 1)
        keys = _mixed((sums[KEY:] - sums[:-KEY]) * inverse[:len(data) - KEY + 1])
        # The smallest key of each window, the first of equals: running minima from both ends of blocks.
        ranked = (keys & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(keys), dtype=np.uint64)
        blocks = np.concatenate([ranked, np.full(-len(ranked) % span, 2**64 - 1, np.uint64)]).reshape(-1, span)
        left = np.minimum.accumulate(blocks, axis=1).ravel()[span - 1:len(keys)]
        right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:len(left)]
        anchor = (np.minimum(left, right) & np.uint64(0xFFFFFFFF)).astype(np.int64)
        window = np.arange(len(anchor))
        owner = np.searchsorted(ends, window, side="right")
        inside = window + LENGTH <= ends[owner]
        first = inside.copy()
        first[1:] &= ~inside[:-1] | (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])
        starts = np.flatnonzero(first)
        if not len(starts):
            continue
        counts = np.add.reduceat(inside.astype(np.int64), starts)
        content = _mixed((sums[starts + counts + LENGTH - 1] - sums[starts]) * inverse[starts] + counts.astype(np.uint64))
        owner = owner[starts]
        begins = starts - np.concatenate([[0], ends])[owner]
        yield pa.RecordBatch.from_arrays(
            [pa.array(keys[anchor[starts]].view(np.int64)), pa.array(content.view(np.int64)), pa.array(ids[owner]),
             pa.array(begins.astype(np.int32)), pa.array(counts.astype(np.int32))],
            names=["anchor", "content", "id", "start", "windows"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of repeated windows in segments that come sorted by anchor."""
    waiting, size, last = [], 0, None

    def runs() -> pa.RecordBatch:
        text = np.frombuffer(b"\xff".join(x[2] for x in waiting) + b"\xff", np.uint8)
        repeated = np.append(repeated_windows(text, LENGTH), False)
        out, at = [], 0
        for anchor, content, part in waiting:
            flags = np.concatenate([[False], repeated[at:at + len(part) - LENGTH + 1], [False]])
            edges = np.flatnonzero(flags[1:] != flags[:-1])
            out += [(anchor, content, int(a), int(b)) for a, b in zip(edges[::2], edges[1::2])]
            at += len(part) + 1
        columns = list(zip(*out)) or [(), (), (), ()]
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32()),
             pa.array(columns[3], pa.int32())], names=["anchor", "content", "first", "end"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if size > BATCH_BYTES and row[0] != last:
                yield runs()
                waiting, size = [], 0
            waiting.append(row)
            size, last = size + len(row[2]), row[0]
    if waiting:
        yield runs()


def _without(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _sliced(batches):
        rows = []
        for doc_id, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
            kept, at, removed, spans = [], 0, 0, 0
            for first, end in sorted((r["first"], r["end"] + LENGTH - 1) for r in runs or ()):
                if first > at or not spans:
                    kept.append(text[at:first])
                    spans, at = spans + 1, first
                removed += max(end - at, 0)
                at = max(at, end)
            rows.append((doc_id, len(text), removed, spans, b"".join([*kept, text[at:]])))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (
            pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(documents: DataFrame) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept`` (the bytes that stay) of ``documents`` (doc_id, text).

    A byte goes if a LENGTH-byte string over it also starts anywhere else in the corpus, in the
    same text or another; all is judged on the texts as they came. A null text is empty. Rows with
    one text are copies of each other, whatever their doc_id, and go as a whole.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("id"),
                            text.cast("binary").alias("text"))
    long_rows = rows.filter(F.length("text") >= LENGTH)
    copied = (long_rows.select("doc_id", "id", F.length("text").alias("n_bytes")).groupBy("id", "n_bytes")
              .agg(F.min("doc_id").alias("first_doc"), F.count("*").alias("copies")).filter("copies > 1"))
    copied = written(copied.drop("copies"), "copied-texts")
    segments = written(long_rows.select("id", "text").mapInArrow(
        _segments, "anchor long, content long, id long, start int, windows int"), "segments")

    by_content = segments.groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "start", "windows")).alias("one"))
    by_anchor = by_content.groupBy("anchor").agg(F.count("*").alias("contents"), F.sum("n").alias("total"))
    shared = written(by_content.join(by_anchor.filter("total > 1"), "anchor")
                     .select("anchor", "content", "n", "contents", "one.*"), "shared-segments")
    # The bytes of each different segment, taken from one text that has it.
    wanted = shared.filter("contents > 1").join(copied.select("id", "first_doc"), "id", "left")
    cut = (long_rows.join(wanted, "id").filter("first_doc IS NULL OR doc_id = first_doc")
           .select("anchor", "content", F.expr(f"substring(text, start + 1, windows + {LENGTH - 1})").alias("part")))
    compared = (cut.repartition("anchor").sortWithinPartitions("anchor")
                .mapInArrow(_compared, "anchor long, content long, first int, end int"))
    whole = shared.filter("n > 1").selectExpr("anchor", "content", "0 AS first", "windows AS end")
    runs = written(compared.unionByName(whole), "repeated-runs")

    run = F.expr("struct(start + first AS first, start + end AS end)")
    placed = (segments.join(copied, "id", "left_anti").join(runs, ["anchor", "content"])
              .groupBy("id").agg(F.collect_list(run).alias("runs")))
    everything = F.array(F.struct(F.lit(0).alias("first"), (F.col("n_bytes") - LENGTH + 1).alias("end")))
    gone = placed.unionByName(copied.select("id", everything.alias("runs")))
    return rows.join(gone, "id", "left").select("doc_id", "text", "runs").mapInArrow(
        _without, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def corpus_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left once repeated passages are gone."""
    left = remove_repeats(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
