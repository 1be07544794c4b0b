"""Comparing all rows of a group with each other in tasks of bounded size."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_block_pairs(rows: DataFrame, group: str, weight: Column, most: int) -> DataFrame:
    """``rows`` (with an ``id``) dealt over blocks of about ``most`` weight, once for each pair of blocks.

    Any two rows of a group share a value of (``group``, low, high). Rows of one block meet where
    low = high, and rows of two blocks where low < high; ``own`` is the row's block.
    """
    # Only groups of several blocks are listed, which are few at any size of the table.
    large = (rows.groupBy(group).agg(F.ceil(F.sum(weight) / most).cast("int").alias("blocks"))
             .filter("blocks > 1").withColumnRenamed(group, "large"))
    dealt = (rows.join(F.broadcast(large), F.col(group) == F.col("large"), "left")
             .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
             .withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))))
    return dealt.select(*rows.columns, "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))


def joining_links(groups: np.ndarray, alike: Callable[[int, np.ndarray], np.ndarray]) -> pa.Table:
    """Links (a, b) that join all groups with alike rows; ``alike`` compares a row with several.

    The search goes on from each row that it reaches, and compares it only with rows not reached yet.
    """
    names, of_row = np.unique(groups, return_inverse=True)
    members = np.split(np.argsort(of_row, kind="stable"), np.cumsum(np.bincount(of_row))[:-1])
    left, links = np.arange(len(groups)), []
    for start in range(len(names)):
        if not (of_row[left] == start).any():
            continue
        left = left[of_row[left] != start]
        to_do = list(members[start])
        while to_do and len(left):
            row = to_do.pop()
            reached = np.unique(of_row[left[alike(row, left)]])
            if len(reached):
                left = left[~np.isin(of_row[left], reached)]
                links += [(names[of_row[row]], names[k]) for k in reached]
                to_do += [x for k in reached for x in members[k]]
    a, b = np.array(links, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})
