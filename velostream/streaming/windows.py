"""Event-time window counts over the name and sighting streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from velostream.operators import names
from velostream.operators.layout import persisted
from velostream.streaming.epochs import append_epoch, epoch_rows, latest_epoch, latest_per_key, read_epochs
from velostream.streaming.run import start

WINDOW_COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("NAME", T.StringType()), T.StructField("count", T.LongType()),
])


def start_people_window_count(messages: DataFrame, out_path: str, checkpoint: str,
                              mode: str = "update", delay: str = "1 hour",
                              max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count sightings per name and five-minute window with a watermark of ``delay``.

    In ``update`` mode each batch emits only the groups it changed, rows whose window ended at
    or before the previous batch's watermark are dropped, and state of closed windows is
    released. In ``complete`` mode every group is kept and re-emitted each batch.
    """
    occ = names.explode_people(messages).filter(F.col("EVN_TS").isNotNull())
    counts = (occ.withWatermark("EVN_TS", delay)
              .groupBy(F.window("EVN_TS", names.WINDOW).alias("w"), "NAME")
              .agg(F.count("*").alias("count"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "NAME", "count"))
    return start(counts.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, epoch: append_epoch(batch, out_path, epoch))
            .trigger(availableNow=True), messages.sparkSession)


def final_window_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The latest emitted count of every (window, name)."""
    return latest_per_key(spark, out_path, WINDOW_COUNT_SCHEMA, ["window_start", "window_end", "NAME"])


GREATEST_SCHEMA = T.StructType([T.StructField("greatest", T.LongType())])  # microseconds
DROPS_SCHEMA = T.StructType([f for f in WINDOW_COUNT_SCHEMA.fields if f.name != "window_end"])


class WatermarkPaths:
    """Folders of one watermarked count: emitted counts, drops, state and the query checkpoint."""

    def __init__(self, root: str):
        self.counts = f"{root}/counts"
        self.drops = f"{root}/drops"
        self.open_windows = f"{root}/state/windows"
        self.greatest = f"{root}/state/greatest"
        self.checkpoint = f"{root}/checkpoint"


def count_batch(batch: DataFrame, epoch_id: int, paths: WatermarkPaths) -> None:
    """Add one micro-batch to the counts of the windows that are still open.

    The groups that the batch changed are emitted, as in update mode. Windows that end at or before the
    new watermark can't change any more and leave the state, which is written last; a replayed batch
    starts from the state as it was and emits the same.
    """
    spark, keys = batch.sparkSession, ["window_start", "window_end", "NAME"]
    earlier = epoch_rows(spark, paths.greatest, GREATEST_SCHEMA, epoch_id - 1).agg(F.max("greatest")).first()[0]
    with persisted(names.watermark_verdicts(batch, earlier)) as verdicts:
        new = names.watermark_counts(verdicts)
        before = epoch_rows(spark, paths.open_windows, WINDOW_COUNT_SCHEMA, epoch_id - 1)
        both = new.withColumn("new", F.lit(True)).unionByName(before.withColumn("new", F.lit(False)))
        with persisted(both.groupBy(*keys).agg(F.sum("count").alias("count"), F.max("new").alias("new"))) as totals:
            append_epoch(totals.filter("new").drop("new"), paths.counts, epoch_id)
            append_epoch(names.watermark_drops(verdicts).withColumnRenamed("dropped", "count"), paths.drops, epoch_id)
            greatest = max((x for x in (earlier, verdicts.agg(F.unix_micros(F.max("greatest"))).first()[0]) if x is not None), default=None)
            closed = F.unix_micros("window_end") <= (greatest or 0) - names.WATERMARK_DELAY_SECONDS * 1_000_000
            append_epoch(totals.filter(~closed).drop("new"), paths.open_windows, epoch_id)
    append_epoch(spark.createDataFrame([(greatest,)], GREATEST_SCHEMA), paths.greatest, epoch_id)


def start_people_watermark_count(messages: DataFrame, paths: WatermarkPaths, available_now: bool = True) -> StreamingQuery:
    """Count sightings per name and window with a one-hour watermark that moves with every message.

    However many messages a micro-batch holds, the result is that of one message per batch, so it doesn't
    depend on how the stream is split, stopped and started again.
    """
    writer = (messages.writeStream.outputMode("update").option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda batch, epoch: count_batch(batch, epoch, paths)))
    return start(writer.trigger(availableNow=True) if available_now else writer, messages.sparkSession)


def late_drops(spark: SparkSession, paths: WatermarkPaths) -> DataFrame:
    """How many sightings the watermark has dropped so far, per window and name."""
    return (read_epochs(spark, paths.drops, DROPS_SCHEMA).distinct().groupBy("window_start", "NAME")
            .agg(F.sum("count").alias("dropped")))


NAME_COUNT_SCHEMA = T.StructType([T.StructField("NAME", T.StringType()), T.StructField("count", T.LongType())])


def start_name_running_count(messages: DataFrame, out_path: str, checkpoint: str,
                             max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of every name over the name stream, re-emitted in full each batch.

    Complete mode keeps one state row per distinct name; the counts survive restarts through
    the checkpoint. Each batch's full table is written under its epoch.
    """
    counts = names.name_counts(names.explode_names(messages))
    return start(counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, epoch: append_epoch(batch, out_path, epoch))
            .trigger(availableNow=True), messages.sparkSession)


def final_name_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The table emitted by the latest batch of the running count."""
    return latest_epoch(spark, out_path, NAME_COUNT_SCHEMA)


def start_name_window_count(messages: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Names per five-minute event-time window in complete mode: no row is ever late."""
    counts = names.window_counts(names.explode_names(messages))
    return start(counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
            .foreachBatch(lambda batch, epoch: append_epoch(batch, out_path, epoch))
            .trigger(availableNow=True), messages.sparkSession)


def final_complete_counts(spark: SparkSession, out_path: str) -> DataFrame:
    """The full window-count table emitted by the latest batch of a complete-mode query."""
    return latest_epoch(spark, out_path, WINDOW_COUNT_SCHEMA)
