"""Near-duplicate vectors by sorted projection passes and complete comparison of dense regions.

A pass hashes each vector by PLANES random projections, orders the vectors by the concatenated
hashes and compares each with the WINDOW vectors before it. Similar vectors share long hash
prefixes and so stand close in most passes; PASSES passes with projections of their own leave few
pairs unseen. Vectors with a common near-duplicate have at least the cosine SAME_REGION, and the
passes gather what is that close into regions. All vectors of a region are then measured against
each other in double precision, in pairs of blocks of bounded size, so that links are counted in
full however dense a region is. Equal vectors are compared once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostream.llm.blocks import in_block_pairs, joining_links
from velostream.llm.components import connected_components
from velostream.llm.tables import read_table, written

PASSES, PLANES, WINDOW = 24, 48, 32
MIN_COSINE = 0.95
SAME_REGION = 2 * MIN_COSINE**2 - 1  # the cosine of twice the angle
BLOCK_ROWS = 2048
SEED = 20_240_917


def _planes(number: int, size: int) -> np.ndarray:
    return np.random.default_rng([SEED, number, size]).standard_normal((size, PLANES))


def _projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each vector and pass with the place in that pass's order."""
    weights = 1 << np.arange(PLANES, dtype=np.int64)[::-1]
    for batch in batches:
        lengths = np.diff(batch.column(1).offsets.to_numpy())
        values = batch.column(1).flatten().to_numpy()
        ends = np.cumsum(lengths)
        for size in np.unique(lengths):
            rows = np.flatnonzero(lengths == size)
            matrix = values[(ends[rows] - size)[:, None] + np.arange(size)]
            for number in range(PASSES):
                key = (matrix @ _planes(number, size) >= 0) @ weights
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(rows), number, np.int32)), pa.array(key), batch.column(0).take(pa.array(rows)),
                     batch.column(1).take(pa.array(rows))], names=["pass", "place", "id", "vector"])


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links that join all ids whose vectors stand within WINDOW of each other and reach SAME_REGION."""
    ids_before, before = np.empty(0, np.int64), None
    for batch in batches:
        ids = batch.column(2).to_numpy()
        lengths = np.diff(batch.column(3).offsets.to_numpy())
        for run in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(lengths)) + 1):
            if not len(run):
                continue
            part = batch.column(3).slice(run[0], len(run)).flatten().to_numpy().reshape(len(run), -1)
            unit = part / np.linalg.norm(part, axis=1, keepdims=True)
            names = ids[run]
            if before is not None and before.shape[1] == unit.shape[1]:
                unit, names = np.concatenate([before, unit]), np.concatenate([ids_before, names])
            new = len(unit) - len(run)
            found = []
            for apart in range(1, min(WINDOW, len(unit) - 1) + 1):
                first = max(apart, new)
                close = np.flatnonzero(np.einsum("ij,ij->i", unit[first:], unit[first - apart:len(unit) - apart]) >= SAME_REGION)
                found.append((close + first, close + first - apart))
            before, ids_before = unit[-WINDOW:], names[-WINDOW:]
            if found:
                a, b = (np.concatenate(x) for x in zip(*found))
                top = _tops(len(unit), a, b)
                linked = np.flatnonzero(names != names[top])
                yield pa.RecordBatch.from_arrays([pa.array(names[linked]), pa.array(names[top[linked]])], names=["a", "b"])


def _tops(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the first place that the pairs (a, b) join it with."""
    top = np.arange(n)
    while True:
        least = np.minimum(top[a], top[b])
        after = top.copy()
        for side in (a, b, top[a], top[b]):
            np.minimum.at(after, side, least)
        after = after[after]
        if (after == top).all():
            return top
        top = after


def _measured(rows: pa.Table) -> pa.Table:
    """For two blocks of a region: how many vectors each is linked with, and links that join them.

    Links within a block are counted where the block meets itself.
    """
    vectors = rows["embedding"].combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    ids, equal, own = (rows[x].to_numpy() for x in ("id", "n", "own"))
    apart = rows["low"][0].as_py() != rows["high"][0].as_py()
    found = []
    for size in np.unique(lengths):
        at = np.flatnonzero(lengths == size)
        matrix = vectors.take(pa.array(at)).flatten().to_numpy().reshape(len(at), size)
        unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        alike = unit @ unit.T >= MIN_COSINE
        alike &= ids[at][:, None] != ids[at]
        counted = alike & (own[at][:, None] != own[at]) if apart else alike
        found.append(pa.table({"a": ids[at], "b": pa.nulls(len(at), pa.int64()), "linked": counted @ equal[at]}))
        links = joining_links(ids[at], lambda row, others: alike[row, others])
        found.append(links.append_column("linked", pa.array(np.zeros(len(links), np.int64))))
    return pa.concat_tables(found)


def near_duplicates(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links and component_id for ``vectors`` (vec_id, embedding; other columns are left out).

    Vectors that are null, empty or zero, or hold null or non-finite components, link with
    nothing; neither do vectors of different lengths. A row without vec_id links with nothing, and
    rows that repeat a vec_id count as one vector for each different embedding.
    """
    cast = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = (F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
              & F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
              & F.exists("embedding", lambda x: x != 0))
    marked = cast.withColumn("usable", F.coalesce(usable, F.lit(False)))
    classes = written(marked.filter("usable").groupBy("embedding").agg(F.min("vec_id").alias("id"), F.count_distinct("vec_id").alias("n")),
                      "vector-classes")
    placed = classes.select("id", "embedding").mapInArrow(_projected, "pass int, place long, id long, vector array<double>")
    # The id ends the order, so that even vectors of one place spread over several tasks.
    ordered = placed.repartitionByRange("pass", "place", "id").sortWithinPartitions("pass", "place", "id")
    regions = connected_components(ordered.mapInArrow(_neighbours, "a long, b long")).withColumnRenamed("component", "region")
    members = written(classes.join(regions, "id"), "vector-regions")
    measured = written(in_block_pairs(members, "region", F.lit(1), BLOCK_ROWS).groupBy("region", "low", "high")
                       .applyInArrow(_measured, "a long, b long, linked long"), "vector-links")
    links = measured.filter("b is null").groupBy("a").agg(F.sum("linked").alias("linked"))
    reached = connected_components(measured.filter("b is not null").select("a", "b"))
    by_class = (classes.join(links, classes["id"] == links["a"], "left").join(reached, "id", "left")
                .select("embedding", (F.col("n") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
                        F.coalesce("component", "id").alias("component_id")))
    return (marked.filter("usable").join(by_class, "embedding").select("vec_id", "n_links", "component_id")
            .unionByName(marked.filter("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"),
                                                           F.col("vec_id").alias("component_id"))))


def vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near-duplicates of each vector; its smallest vector is kept."""
    found = near_duplicates(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
