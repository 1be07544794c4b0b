"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def uniform_int(lo: int, hi: int, seed: int | None = None) -> Column:
    """A random integer from ``lo`` to ``hi`` inclusive (JVM-side ``rand``; pass ``seed`` to repeat)."""
    r = F.rand(seed) if seed is not None else F.rand()
    return (F.floor(r * (hi - lo + 1)) + lo).cast("bigint")


def signed_split(diff: Column) -> tuple[Column, Column]:
    """Split a difference into (fall, rise), both non-negative; null, or too large to negate, gives 0."""
    return (F.coalesce(F.greatest(diff, F.lit(0)), F.lit(0)).cast("int"),
            F.coalesce(F.greatest(F.try_subtract(F.lit(0), diff), F.lit(0)), F.lit(0)).cast("int"))
