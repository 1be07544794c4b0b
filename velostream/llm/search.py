"""Rank all documents for a set of short texts (items), exactly, by dual-tree search.

A document's score for an item adds up, over the item's terms, the term's weight times its impact
in the document. Documents are taken in batches. Over each batch, and over the items, stand
hierarchies whose nodes hold the greatest value of every term below them. The product of two nodes is
therefore a bound for all their documents and items: where it lies below the weakest score that still
counts for any of these items, the whole pair of nodes is passed over, and no result is lost.

The documents are read twice, once for the statistics of the items' terms and once for the search, and
never shuffled: a task hands on the best documents that it has found for each item. Items are
searched in groups of about ITEM_BYTES, so that what the tasks hold doesn't grow with their number.

Terms are runs of ASCII letters and digits and of any other characters beyond ASCII; only the letters A to Z
are lower-cased. A null text has no terms. Equal rows of the items count once; every row of the
documents is a document of its own. A document without a doc_id comes last among equal scores.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostream.llm.tables import read_table
from velostream.operators.sequence import rank_top

BEST = 50
ITEM_BYTES = 200_000
BATCH_CELLS = 4_000_000  # documents times terms that a task holds at once
BRANCHES = 8  # of a node
SALTS = 16  # groups of an item's documents that are ranked apart first

# Between terms stand the ASCII characters that are neither letters nor digits.
TERM_BYTES = bytes(c if c > 127 or chr(c).isalnum() else 32 for c in range(256)).lower()
NO_ID = np.iinfo(np.int64).max


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, as UTF-8."""
    return (text or "").encode().translate(TERM_BYTES).split()


def _term_numbers(text: str | None, vocabulary: dict[bytes, int]) -> np.ndarray:
    """The number of each term of a text; those outside the vocabulary have its size."""
    found = terms(text)
    return np.fromiter(map(vocabulary.get, found, repeat(len(vocabulary))), np.int64, len(found))


def _statistics(texts: DataFrame, vocabulary: dict[bytes, int]) -> tuple[int, int, np.ndarray]:
    """How many documents have terms, how many terms they have, and how many documents hold each term."""
    size = len(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(size + 2, np.int64)  # the last two: documents and their terms
        for batch in batches:
            for text in batch.column(0):
                found = _term_numbers(text.as_py(), vocabulary)
                if len(found):
                    held = np.unique(found)
                    counts[held[held < size]] += 1
                    counts[size:] += 1, len(found)
        some = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(counts[some])], names=["term", "n"])

    counts = np.zeros(size + 2, np.int64)
    for term, n in texts.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect():
        counts[term] = n
    return int(counts[size]), int(counts[size + 1]), counts[:size]


class Item:
    """A node over items: its terms, their weights, its children and, for a single item, the best documents."""

    def __init__(self, held: np.ndarray, weights: np.ndarray, children: list[Item] | None = None, number: int = -1):
        self.terms, self.weights, self.children, self.number = held, weights[held], children, number
        self.scores, self.ids = np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.weakest = 1  # the least score that still counts for an item below

    def add(self, scores: np.ndarray, ids: np.ndarray, best: int) -> None:
        scores, ids = np.concatenate([self.scores, scores]), np.concatenate([self.ids, ids])
        order = np.lexsort((ids, -scores))[:best]
        self.scores, self.ids = scores[order], ids[order]
        if len(order) == best:
            self.weakest = int(self.scores[-1])


def item_tree(items: list[np.ndarray], weights: np.ndarray) -> tuple[Item, list[Item]]:
    """The root over items, given by their term numbers, and the single items. Neighbours share their commonest terms."""
    held = [x[np.argsort(weights[x], kind="stable")] for x in items]
    leaves = [Item(held[k], weights, number=k) for k in sorted(range(len(items)), key=lambda k: held[k].tolist())]
    level = leaves
    while len(level) > 1:
        groups = [level[k:k + BRANCHES] for k in range(0, len(level), BRANCHES)]
        level = [Item(np.unique(np.concatenate([x.terms for x in group])), weights, group) for group in groups]
    return level[0], leaves


class Batch:
    """The hierarchy over a batch of documents: level 0 has each one's impacts, a higher one the maxima of BRANCHES nodes."""

    def __init__(self, ids: np.ndarray, frequencies: np.ndarray, lengths: np.ndarray):
        at = np.nonzero(frequencies)
        often = frequencies[at].astype(np.int64)
        impacts = np.zeros_like(frequencies)
        impacts[at] = 1_000_000_000 * often // (1000 * often + 20 * lengths[at[0]])
        # Documents of a kind stand together: by their strongest term, then by length.
        order = np.lexsort((lengths, impacts.argmax(axis=1)))
        self.ids, self.levels = ids[order], [impacts[order]]
        while len(below := self.levels[-1]) > BRANCHES:
            self.levels.append(np.maximum.reduceat(below, np.arange(0, len(below), BRANCHES), axis=0))

    def search(self, item: Item, best: int, level: int | None = None, nodes: np.ndarray | None = None) -> None:
        """Compare an item node with document nodes, and their children where the bound allows a result."""
        if nodes is None:
            level, nodes = len(self.levels) - 1, np.arange(len(self.levels[-1]))
        bounds = self.levels[level][nodes[:, None], item.terms].astype(np.int64) @ item.weights
        open_ones = bounds >= item.weakest
        if not open_ones.any():
            return
        nodes = nodes[open_ones]
        if level:
            level -= 1
            nodes = (nodes[:, None] * BRANCHES + np.arange(BRANCHES)).ravel()
            nodes = nodes[nodes < len(self.levels[level])]
        elif not item.children:
            item.add(bounds[open_ones], self.ids[nodes], best)
            return
        for child in item.children or [item]:
            self.search(child, best, level, nodes)
        if item.children:
            item.weakest = min(child.weakest for child in item.children)


def _search_group(documents: DataFrame, items: list[tuple[int | None, str | None]], best: int) -> DataFrame:
    """The best documents for a group of items that fits into a task."""
    words = [set(terms(text)) for _, text in items]
    vocabulary = {term: k for k, term in enumerate(sorted(set().union(*words)))}
    numbered = [np.array(sorted(map(vocabulary.get, x)), np.int64) for x in words]
    n_documents, n_terms, held_by = _statistics(documents.select("text"), vocabulary)
    weights = np.array([math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)
    size = max(BRANCHES, BATCH_CELLS // (len(vocabulary) + 1))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, leaves = item_tree(numbered, weights)
        ids, lengths, frequencies = [], [], np.zeros((size, len(vocabulary)), np.int32)

        def search() -> None:
            Batch(np.array(ids, np.int64), frequencies[:len(ids)], np.array(lengths, np.int64)).search(root, best)
            ids.clear(), lengths.clear()

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                found = _term_numbers(text.as_py(), vocabulary)
                if not len(found):
                    continue
                frequencies[len(ids)] = np.bincount(found, minlength=len(vocabulary) + 1)[:-1]
                ids.append(NO_ID if doc_id is None else doc_id)
                lengths.append(100 - 50 + 50 * len(found) * n_documents // n_terms)
                if len(ids) == size:
                    search()
        if ids:
            search()
        for leaf in leaves:
            if len(leaf.ids):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([leaf.number] * len(leaf.ids), pa.int32()), pa.array(leaf.ids, mask=leaf.ids == NO_ID), pa.array(leaf.scores)],
                    names=["item", "doc_id", "score"])

    found = documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, "item int, doc_id long, score long")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Each task's best are first reduced in several groups an item, then to one.
    some = rank_top(found.withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))), ["item", "salt"], order, best)
    top = rank_top(some.drop("rank"), ["item"], order, best)
    ids = F.array(*(F.lit(x).cast("long") for x, _ in items))
    return top.select(F.get(ids, F.col("item")).alias("item_id"), F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def search_documents(documents: DataFrame, items: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) with a score above 0 for each of ``items`` (item_id, text).

    Returns item_id, rank (from 1), doc_id and score; equal scores stand by doc_id.
    """
    texts = items.select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = math.ceil(size / ITEM_BYTES) or 1
    group = F.pmod(F.xxhash64("item_id", "text"), F.lit(groups))
    found = items.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for k in range(groups):
        if some := [tuple(x) for x in texts.filter(group == k).collect()]:
            found = found.unionByName(_search_group(documents, some, best))
    return found


def benchmark_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents that are most like each benchmark item."""
    return search_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
