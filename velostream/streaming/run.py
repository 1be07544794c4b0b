"""Starting streaming queries with a shuffle width chosen for micro-batches."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int):
    """Set ``spark.sql.shuffle.partitions`` for the block and restore the caller's value after."""
    key = "spark.sql.shuffle.partitions"
    old = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, old)


def start(writer: DataStreamWriter, spark: SparkSession, partitions: int | None = None) -> StreamingQuery:
    """Start a streaming query whose shuffles (and state store) use ``partitions`` partitions.

    A stream runs on a copy of the session taken at start, and a stateful query keeps its state
    partition count in its checkpoint, so the width is fixed here: by default the cluster's
    total cores, which keeps each micro-batch's shuffles as wide as the cluster and no wider.
    """
    n = partitions or spark.sparkContext.defaultParallelism
    with shuffle_partitions(spark, n):
        return writer.start()
