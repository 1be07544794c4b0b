"""Text lines from files dropped into a folder, as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from velostream.streaming.run import start


def line_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame of ``value STRING``: one row per line, without its LF or CRLF."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder).select("value")


def collect_lines(spark: SparkSession, folder: str, out: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every line of the files now in ``folder`` into a Parquet folder and read it back.

    The file sink records each batch in its own log under ``out``, so a replayed batch is not
    read twice; the result is the same however the files are grouped into batches.
    """
    q = start(line_stream(spark, folder, max_files_per_trigger).writeStream
              .format("parquet").option("path", out).option("checkpointLocation", checkpoint)
              .trigger(availableNow=True), spark)
    q.awaitTermination()
    return spark.read.parquet(out)
