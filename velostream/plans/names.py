"""Jobs over the tagged-name and sighting message logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostream.operators import names
from velostream.session import configure, run_folder
from velostream.sources.messages import read_messages, stream_table, table_path
from velostream.streaming import windows


def _messages(spark: SparkSession, tables_dir: str, table: str) -> DataFrame:
    configure(spark)
    return read_messages(spark, table_path(tables_dir, table))


def name_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per name element of each name message, with its event time."""
    return names.explode_names(_messages(spark, tables_dir, "name_feed")).select(
        "partition", "offset", "pos", "NAME", "EVN_TS")


def people_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per person struct of each sightings message."""
    return names.explode_people(_messages(spark, tables_dir, "people_feed")).select(
        "partition", "offset", "pos", "NAME", "EVN_TS")


def name_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names per five-minute event-time window with no lateness limit (a complete-mode stream)."""
    configure(spark)
    run = run_folder(spark, "name_window_count")
    q = windows.start_name_window_count(stream_table(spark, tables_dir, "name_feed"), run + "/out", run + "/checkpoint")
    q.awaitTermination()
    return windows.final_complete_counts(spark, run + "/out")


def name_window_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three most frequent names in each five-minute window."""
    counts = names.window_counts(names.explode_names(_messages(spark, tables_dir, "name_feed")))
    return names.window_top(counts, 3)


def name_window_distinct_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct names per five-minute window."""
    return names.window_distinct(names.explode_names(_messages(spark, tables_dir, "name_feed")))


def name_feed_lateness_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per arrival hour, how late name events arrive relative to their event time."""
    return names.lateness_report(names.record_event_times(_messages(spark, tables_dir, "name_feed")))


def people_window_count_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per name and window from a complete-mode stream: with the one-hour watermark
    declared, complete mode still keeps every occurrence."""
    configure(spark)
    run = run_folder(spark, "people_window_count_complete")
    q = windows.start_people_window_count(stream_table(spark, tables_dir, "people_feed"), run + "/out",
                                          run + "/checkpoint", mode="complete")
    q.awaitTermination()
    return windows.final_complete_counts(spark, run + "/out")


def _watermark_count(spark: SparkSession, tables_dir: str) -> windows.WatermarkPaths:
    configure(spark)
    paths = windows.WatermarkPaths(run_folder(spark, "people_watermark_count"))
    windows.start_people_watermark_count(stream_table(spark, tables_dir, "people_feed"), paths).awaitTermination()
    return paths


def people_watermark_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """People per name and window with a one-hour watermark, as with one message per micro-batch."""
    return windows.final_window_counts(spark, _watermark_count(spark, tables_dir).counts)


def people_watermark_late_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences the one-hour watermark drops as late, per window and name."""
    return windows.late_drops(spark, _watermark_count(spark, tables_dir))


def name_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count of each name over the name stream (complete mode), as of its last batch."""
    configure(spark)
    run = run_folder(spark, "name_running_count")
    q = windows.start_name_running_count(stream_table(spark, tables_dir, "name_feed"), run + "/out", run + "/checkpoint")
    q.awaitTermination()
    return windows.final_name_counts(spark, run + "/out")
