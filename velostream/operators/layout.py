"""Reuse and physical layout: lineage cuts, key clustering."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostream.session import ensure_rdd_checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the session's shared checkpoint folder and cut its lineage.

    The result survives executor loss (unlike a local checkpoint) and later consumers read the
    written files instead of recomputing the plan.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def cluster_by_key(df: DataFrame, n: int, key: str, out: str = "part_no") -> DataFrame:
    """Hash-partition rows by ``key`` into ``n`` partitions and label each row with its partition."""
    return df.repartition(n, key).withColumn(out, F.spark_partition_id())


def one_file_per_partition(df: DataFrame, partition_cols: list[str]) -> DataFrame:
    """Shuffle so each output partition folder is written by exactly one task (one file).

    Unlike ``coalesce(1)`` this keeps the write parallel across folders.
    """
    return df.repartition(*partition_cols)


@contextmanager
def persisted(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Compute ``df`` once for several consumers inside the block, and release it afterwards.

    ``level`` may be an off-heap level on clusters that reserve off-heap memory.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()
