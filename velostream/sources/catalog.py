"""Tables registered in the session catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Scan a catalog table by qualified name, or by plain name in ``database``; the session's database stays."""
    return spark.table(f"{database}.{name}" if database else name)
