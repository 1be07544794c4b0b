"""Partitioned Parquet tables in the session catalog.

Files are written by path and the catalog is told about them afterwards, as a streaming job
does; partitions are replaced by pointing the catalog at newly written folders, so readers see
either the old or the new files of a partition, never a mix, and nothing is deleted in place.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from velostream.operators.layout import one_file_per_partition


def quote_name(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def ensure_database(spark: SparkSession, database: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")


def create_external_table(spark: SparkSession, name: str, ddl: str, location: str,
                          partition_cols: Sequence[str] = ()) -> None:
    """Create the database and an external Parquet table at ``location`` unless it exists."""
    if "." in name:
        ensure_database(spark, name.split(".")[0])
    partitioned = f" PARTITIONED BY ({', '.join(partition_cols)})" if partition_cols else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quote_name(name)} ({ddl}) USING parquet"
              f"{partitioned} LOCATION '{location}'")


def register_partitions(spark: SparkSession, name: str) -> None:
    """Register partition folders written by path so the table reads them."""
    spark.catalog.recoverPartitions(name)


def write_partitioned(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Append ``df`` under ``col=value`` folders: few files a folder, but large folders by several tasks."""
    (df.hint("rebalance", *partition_cols)
     .write.mode("append").partitionBy(*partition_cols).parquet(path))


def _partition_spec(values: dict[str, str]) -> str:
    return ", ".join(f"{k}='{v}'" for k, v in values.items())


def partition_values(df: DataFrame, partition_cols: Sequence[str]) -> list[dict[str, str]]:
    """Distinct partition values of ``df`` (catalog metadata: one small row per partition)."""
    return [r.asDict() for r in df.select(*partition_cols).distinct().collect()]


def table_partitions(spark: SparkSession, name: str) -> list[dict[str, str]]:
    rows = spark.sql(f"SHOW PARTITIONS {quote_name(name)}").collect()
    out = []
    for r in rows:
        out.append(dict(part.split("=", 1) for part in r[0].split("/")))
    return out


def write_version(df: DataFrame, partition_cols: Sequence[str], root: str, one_file: bool = False) -> str:
    """Write rows for whole partitions into a new folder under ``root`` and return it.

    With ``one_file`` each partition is one file, written by one task.
    """
    version = f"{root.rstrip('/')}/v-{uuid.uuid4().hex[:12]}"
    if one_file:
        one_file_per_partition(df, list(partition_cols)).write.partitionBy(*partition_cols).parquet(version)
    else:
        write_partitioned(df, version, partition_cols)
    return version


def point_partitions(spark: SparkSession, name: str, folders: Iterable[tuple[dict[str, str], str]],
                     clear: Iterable[dict[str, str]] = ()) -> None:
    """Point partitions of table ``name`` at folders, one catalog call each; drop those listed in ``clear``."""
    existing = [sorted(p.items()) for p in table_partitions(spark, name)]
    qn, new = quote_name(name), []
    for p, folder in folders:
        if sorted(p.items()) in existing:
            spark.sql(f"ALTER TABLE {qn} PARTITION ({_partition_spec(p)}) SET LOCATION '{folder}'")
        else:
            new.append(f"PARTITION ({_partition_spec(p)}) LOCATION '{folder}'")
    if new:
        spark.sql(f"ALTER TABLE {qn} ADD IF NOT EXISTS {' '.join(new)}")
    for p in clear:
        spark.sql(f"ALTER TABLE {qn} DROP IF EXISTS PARTITION ({_partition_spec(p)})")
    spark.catalog.refreshTable(name)


def written_folders(spark: SparkSession, version: str, schema: T.StructType,
                    partition_cols: Sequence[str]) -> list[tuple[dict[str, str], str]]:
    """The partitions written to ``version``, each with its folder.

    The folder names are read back with the table's own types, so '05' stays text.
    """
    values = partition_values(spark.read.schema(schema).parquet(version), partition_cols)
    return [(p, version + "/" + "/".join(f"{c}={p[c]}" for c in partition_cols)) for p in values]


def replace_partitions(spark: SparkSession, name: str, df: DataFrame, partition_cols: Sequence[str],
                       version_root: str, clear: Iterable[dict[str, str]] = (), one_file: bool = False) -> None:
    """Replace whole partitions of table ``name`` with the rows of ``df``.

    The new rows are written to a fresh version folder before the catalog is pointed at them, so
    running it again with the same rows gives the same table. Partitions listed in ``clear`` that
    receive no rows are dropped from it.
    """
    version = write_version(df, partition_cols, version_root, one_file)
    folders = written_folders(spark, version, df.schema, partition_cols)
    kept = [p for p, _ in folders]
    point_partitions(spark, name, folders, [p for p in clear if p not in kept])
