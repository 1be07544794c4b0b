"""Stream jobs over the message logs: running totals, progress, replay, decoding.

Offline, a message table file stands in for a Kafka topic and is consumed as a file stream with
``trigger(availableNow=True)``; each job keeps its checkpoint and outputs in its own run folder
under the session's checkpoint root, and returns its final output as a batch DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostream.operators.fields import field_profile
from velostream.session import configure, run_folder
from velostream.sources.messages import decode, read_message_tables, stream_table, table_path
from velostream.streaming import archive, progress, replay, totals
from velostream.streaming.run import start as start_query

# The five message logs. Jobs about "the message stream" subscribe to all of them at once; each
# log is its own topic, so (topic, partition, offset) still names one record.
MESSAGE_TABLES = ["station_feed", "dock_increments", "person_feed", "name_feed", "people_feed"]


def station_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative rentals and returns per station and day, kept as streaming state."""
    configure(spark)
    run = run_folder(spark, "station_running_totals")
    q = totals.start_running_totals(stream_table(spark, tables_dir, "dock_increments"),
                                    run + "/totals", run + "/checkpoint")
    q.awaitTermination()
    return totals.current_totals(spark, run + "/totals")


def feed_offset_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next offset to read per topic partition after one stream has consumed every message log to the end."""
    configure(spark)
    run = run_folder(spark, "feed_offset_progress")
    progress.start_offset_progress(stream_table(spark, tables_dir, *MESSAGE_TABLES), run + "/progress",
                                   run + "/checkpoint").awaitTermination()
    return progress.current_progress(spark, run + "/progress")


def message_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every message log unchanged by topic and arrival day; records and bytes of each day, read back."""
    configure(spark)
    run = run_folder(spark, "message_archive")
    archive.start_archive(stream_table(spark, tables_dir, *MESSAGE_TABLES), run + "/archive", run + "/checkpoint").awaitTermination()
    return archive.archived_days(archive.read_archive(spark, run + "/archive"))


def message_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Binary keys and values of every message log as UTF-8 text."""
    configure(spark)
    return decode(read_message_tables(spark, [table_path(tables_dir, t) for t in MESSAGE_TABLES]))


def feed_replay_from_offsets(spark: SparkSession, tables_dir: str, start="earliest", run: str | None = None) -> DataFrame:
    """Records of every message log, read as one stream from a chosen start (``earliest``, ``latest`` or offsets).

    With the ``run`` folder of an earlier call the stream resumes from its checkpoint, and ``start``
    has no effect.
    """
    configure(spark)
    run = run or run_folder(spark, "feed_replay_from_offsets")
    present = read_message_tables(spark, [table_path(tables_dir, t) for t in MESSAGE_TABLES])
    replay.start_replay(stream_table(spark, tables_dir, *MESSAGE_TABLES), present, start, run + "/out",
                        run + "/checkpoint").awaitTermination()
    return spark.read.parquet(run + "/out")


def feed_tolerate_loss(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the station feed with a stream that keeps running if unread files expire.

    Returns the records the stream read (decoded), which is every record still present.
    """
    configure(spark)
    run = run_folder(spark, "feed_tolerate_loss")
    stream = decode(stream_table(spark, tables_dir, "station_feed", tolerate_missing=True))
    q = start_query(stream.writeStream.format("parquet").option("path", run + "/out")
                    .option("checkpointLocation", run + "/checkpoint").trigger(availableNow=True), spark)
    q.awaitTermination()
    return spark.read.parquet(run + "/out")


def message_schema_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field that the message logs hold, with its JSON types and when it was seen."""
    configure(spark)
    return field_profile(read_message_tables(spark, [table_path(tables_dir, name) for name in MESSAGE_TABLES]))
