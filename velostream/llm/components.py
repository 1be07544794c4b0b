"""Connected components of a graph given as pairs of ids, for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostream.llm.tables import written

MOST_PASSES = 60  # passes grow with the logarithm of the longest path; more would mean a fault


def connected_components(pairs: DataFrame) -> DataFrame:
    """id and component (the smallest id that links reach) of every id in ``pairs`` (a, b).

    Alternates two steps until nothing changes: every node's larger neighbours, then its smaller
    ones, are tied to the smallest node around it. Each step is a grouped minimum, which combines
    before the shuffle, and a join, which Spark can split where a node has very many neighbours.
    """
    edges = written(_downward(pairs.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))),
                    "component-edges")
    if edges.isEmpty():
        return edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    before = None
    for _ in range(MOST_PASSES):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("around"))
        large = (both.join(least, "a").filter("b > a")
                 .select(F.col("b").alias("a"), F.least("a", "around").alias("b")))
        large = written(_downward(large), "component-edges")
        least = large.groupBy("a").agg(F.min("b").alias("around"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("around").alias("b"))
        edges = written(_downward(small.unionByName(least.select("a", F.col("around").alias("b")))), "component-edges")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            tops = edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(tops)
        before = state
    raise RuntimeError("the components did not settle")


def _downward(edges: DataFrame) -> DataFrame:
    return edges.filter("a > b").distinct()
