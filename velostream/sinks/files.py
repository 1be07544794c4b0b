"""Plain file outputs: Parquet datasets and written intermediate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Replace (or append to) a Parquet dataset."""
    df.write.mode(mode).parquet(path)


def materialize_to(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once to ``path`` and return a DataFrame reading it back.

    Several outputs fed from one computation then read the same rows instead of recomputing
    (and possibly disagreeing), and the lineage is cut at a durable folder.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
