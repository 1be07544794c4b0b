"""Message logs in the shape a Kafka source delivers.

A message table has ``key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT,
timestamp TIMESTAMP, timestampType INT``; ``(topic, partition, offset)`` identifies a record.
Offline, a message log is a Parquet dataset with those columns; on a cluster the same
transformations run on ``spark.readStream.format("kafka")``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostream.functions.json import utf8

MESSAGE_DDL = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
    "timestamp TIMESTAMP, timestampType INT"
)
MESSAGE_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A message log as a batch DataFrame with Kafka's columns (timestamps as session-zone TIMESTAMP)."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(c).cast(t) for c, t in _column_types()])


def read_message_tables(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    """Several message logs read as one subscription to all their topics."""
    frames = [read_messages(spark, p) for p in paths]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def stream_messages(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landing folder of message files as a stream (the offline stand-in for a Kafka topic).

    ``max_files_per_trigger`` caps how much one micro-batch reads, like ``maxOffsetsPerTrigger``.
    """
    reader = spark.readStream.schema(MESSAGE_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, tables_dir: str, *names: str, max_files_per_trigger: int | None = None,
                 tolerate_missing: bool = False) -> DataFrame:
    """Message tables of ``tables_dir`` as one stream, each a single file or a folder of part files.

    The path is given as a pattern that only these tables match, since the file source takes a
    pattern for either form but a plain path for folders alone.

    ``tolerate_missing`` keeps the query running when a file listed for a batch has expired
    from storage before it is read (the file-source counterpart of ``failOnDataLoss=false``).
    """
    reader = spark.readStream.schema(MESSAGE_DDL)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if tolerate_missing:
        reader = reader.option("ignoreMissingFiles", "true")
    return reader.parquet(f"{tables_dir.rstrip('/')}/{{{','.join(names)}}}[.]parquet")


def stream_kafka(spark: SparkSession, servers: str, topics: str, starting: str = "earliest",
                 max_offsets: int | None = None, fail_on_data_loss: bool = False,
                 min_partitions: int | None = None) -> DataFrame:
    """Subscribe to Kafka topics (needs the Kafka connector on the cluster's classpath).

    ``starting`` is ``earliest``, ``latest`` or Kafka's JSON offsets map; it applies only when
    the query has no checkpoint yet. ``fail_on_data_loss=False`` keeps the query running when
    unread records have expired from the brokers. ``min_partitions`` splits large topic
    partitions into more read tasks than the topic has partitions.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topics)
              .option("startingOffsets", starting)
              .option("failOnDataLoss", str(fail_on_data_loss).lower()))
    if max_offsets:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    return reader.load()


def decode(messages: DataFrame, *more: str) -> DataFrame:
    """Keys and values as UTF-8 text (``KEY``, ``VALUE``), with the record's identity and ``more`` of its columns."""
    return messages.select(
        "topic", "partition", "offset",
        utf8(F.col("key")).alias("KEY"), utf8(F.col("value")).alias("VALUE"), *more,
    )


def _column_types():
    return [("key", "binary"), ("value", "binary"), ("topic", "string"), ("partition", "int"),
            ("offset", "bigint"), ("timestamp", "timestamp"), ("timestampType", "int")]
