"""Ordered look-backs that stay distributed.

A window ordered over a whole key (or over the whole feed) puts every row of that key in one
task. These helpers split each key's order into buckets (a day, an hour, ...): the look-back is
computed inside each bucket, each bucket's summary (its last value, its sum, its maximum) is
carried across buckets on a table with one row per key and bucket, and the carry is joined back.
No task ever holds more than one bucket of one key, so a hot key or a healthy feed that is one
long segment still spreads over many tasks.

Buckets must be monotone in the order column: every row of an earlier bucket sorts before every
row of a later one. Keys and buckets must be non-null, so the carry is joined back with a plain
equi-join on the partitioning the local window already produced (no second shuffle of the rows).
The bucket summaries are aggregated from the windowed rows themselves, so the input is scanned
and shuffled once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_UNBOUNDED = Window.unboundedPreceding
_UNBOUNDED_AFTER = Window.unboundedFollowing


def _keyed(df: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    """State the keys' non-nullness up front: the join back would infer it for the summary branch
    only, and the two branches must stay identical for Spark to reuse one shuffle for both."""
    cond = F.lit(True)
    for k in [*keys, bucket]:
        cond = cond & F.col(k).isNotNull()
    return df.filter(cond)


def _join_back(df: DataFrame, carry: DataFrame, keys: Sequence[str], bucket: str) -> DataFrame:
    return df.join(carry, [*keys, bucket], "left").select(*df.columns, "_carry")


def carry_forward(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                  bucket: str, include_current: bool = False) -> DataFrame:
    """Add ``out``: the last non-null ``value`` among rows of the same ``keys`` before this row.

    Rows are ordered by ``order`` (unique within a key); with ``include_current`` the row itself
    counts. Equivalent to ``last(value, ignorenulls) OVER (PARTITION BY keys ORDER BY order
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)``.
    """
    df = _keyed(df, keys, bucket)
    w = Window.partitionBy(*keys, bucket).orderBy(order)
    end = Window.currentRow if include_current else -1
    local = (df.withColumn("_local", F.last(value, ignorenulls=True).over(w.rowsBetween(_UNBOUNDED, end)))
             .withColumn("_upto", F.last(value, ignorenulls=True).over(w.rowsBetween(_UNBOUNDED, Window.currentRow))))
    summary = local.groupBy(*keys, bucket).agg(F.max_by("_upto", order).alias("_last"))
    carry_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(_UNBOUNDED, -1)
    carry = summary.select(*keys, bucket, F.last("_last", ignorenulls=True).over(carry_w).alias("_carry"))
    joined = _join_back(local.drop("_upto"), carry, keys, bucket)
    return joined.withColumn(out, F.coalesce("_local", "_carry")).drop("_local", "_carry")


def carry_backward(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                   bucket: str) -> DataFrame:
    """Add ``out``: the first non-null ``value`` among rows of the same ``keys`` after this row."""
    df = _keyed(df, keys, bucket)
    w = Window.partitionBy(*keys, bucket).orderBy(order)
    local = (df.withColumn("_local", F.first(value, ignorenulls=True).over(w.rowsBetween(1, _UNBOUNDED_AFTER)))
             .withColumn("_from", F.first(value, ignorenulls=True).over(
                 w.rowsBetween(Window.currentRow, _UNBOUNDED_AFTER))))
    summary = local.groupBy(*keys, bucket).agg(F.min_by("_from", order).alias("_first"))
    carry_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(1, _UNBOUNDED_AFTER)
    carry = summary.select(*keys, bucket, F.first("_first", ignorenulls=True).over(carry_w).alias("_carry"))
    joined = _join_back(local.drop("_from"), carry, keys, bucket)
    return joined.withColumn(out, F.coalesce("_local", "_carry")).drop("_local", "_carry")


def running_sum(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str,
                bucket: str) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same ``keys`` up to and including this row."""
    df = _keyed(df, keys, bucket)
    w = Window.partitionBy(*keys, bucket).orderBy(order).rowsBetween(_UNBOUNDED, Window.currentRow)
    local = df.withColumn("_local", F.sum(value).over(w))
    summary = local.groupBy(*keys, bucket).agg(F.max_by("_local", order).alias("_sum"))
    carry_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(_UNBOUNDED, -1)
    carry = summary.select(*keys, bucket, F.sum("_sum").over(carry_w).alias("_carry"))
    joined = _join_back(local, carry, keys, bucket)
    return joined.withColumn(out, F.col("_local") + F.coalesce("_carry", F.lit(0))).drop("_local", "_carry")


def running_max_before(df: DataFrame, keys: Sequence[str], order: Sequence[str] | str, value: str,
                       out: str, bucket: str) -> DataFrame:
    """Add ``out``: the greatest ``value`` among rows of the same ``keys`` strictly before this row."""
    df = _keyed(df, keys, bucket)
    order_cols = [order] if isinstance(order, str) else list(order)
    w = Window.partitionBy(*keys, bucket).orderBy(*order_cols)
    local = (df.withColumn("_local", F.max(value).over(w.rowsBetween(_UNBOUNDED, -1)))
             .withColumn("_upto", F.max(value).over(w.rowsBetween(_UNBOUNDED, Window.currentRow))))
    summary = local.groupBy(*keys, bucket).agg(F.max("_upto").alias("_max"))
    carry_w = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(_UNBOUNDED, -1)
    carry = summary.select(*keys, bucket, F.max("_max").over(carry_w).alias("_carry"))
    joined = _join_back(local.drop("_upto"), carry, keys, bucket)
    return joined.withColumn(out, F.greatest("_local", "_carry")).drop("_local", "_carry")


def rank_top(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int, out: str = "rank") -> DataFrame:
    """Keep the first ``n`` rows of each group by ``order`` and number them from 1.

    ``row_number() <= n`` over a group window lets Spark plan a per-partition group limit
    before the shuffle, so only ``n`` rows per group and task are exchanged.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(out, F.row_number().over(w)).filter(F.col(out) <= n)
