"""Keeping message logs for good, before their source lets the records expire."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velostream.functions.time import ymd
from velostream.sinks.tables import write_partitioned
from velostream.sources.messages import MESSAGE_DDL
from velostream.streaming.run import start

ARCHIVE_DDL = MESSAGE_DDL + ", ymd STRING"
RECORD_ID = ["topic", "partition", "offset"]
# Width of a batch's shuffles. Small batches use fewer tasks; up to 200, Spark writes a shuffle without
# holding or sorting its rows.
ARCHIVE_PARTITIONS = 200


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """All archived records, with their arrival day ``ymd``."""
    return spark.read.schema(ARCHIVE_DDL).parquet(path)


def unique_records(batch: DataFrame) -> DataFrame:
    """One of each record's copies, with its arrival day ``ymd``.

    The copies are brought together first. To look for them before would make each reading task sort
    all that it reads, with keys and values.
    """
    return batch.repartition(*RECORD_ID).dropDuplicates(RECORD_ID).withColumn("ymd", ymd(F.col("timestamp")))


def archive_batch(batch: DataFrame, path: str) -> None:
    """Add the records that the archive doesn't hold yet, unchanged, by topic and arrival day.

    A record is known by topic, partition and offset, and looked for in the archive's folders of the
    batch's own days. So neither a replayed batch nor a new run over the same log adds one twice.
    """
    spark = batch.sparkSession
    records = unique_records(batch)
    # A first write of no rows makes the folder, so that it can be read.
    records.limit(0).write.mode("append").parquet(path)
    days = [r.ymd for r in batch.select(ymd(F.col("timestamp")).alias("ymd")).distinct().collect()]
    held = read_archive(spark, path).filter(F.col("ymd").isin(days)).select(*RECORD_ID)
    write_partitioned(records.join(held, RECORD_ID, "left_anti"), path, ["topic", "ymd"])


def start_archive(messages: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Archive a stream of messages; it ends when it has caught up, or runs until stopped."""
    writer = messages.writeStream.option("checkpointLocation", checkpoint).foreachBatch(lambda batch, _: archive_batch(batch, path))
    return start(writer.trigger(availableNow=True) if available_now else writer, messages.sparkSession, ARCHIVE_PARTITIONS)


def archived_days(archive: DataFrame) -> DataFrame:
    """Records and bytes of values per topic and arrival day; a null value has no bytes."""
    return archive.groupBy("topic", "ymd").agg(
        F.count("*").alias("n_records"), F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("bigint").alias("value_bytes"))
