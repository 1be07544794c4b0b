"""Running rental and return totals per (station, day) over the increments stream.

The totals are Structured Streaming state: a streaming grouped sum checkpoints its offsets and
its state store under ``checkpoint``, so a restart resumes exactly where the last committed
batch ended, with no record counted twice or lost. Each batch's changed totals (update mode) are
appended per epoch; the current totals are the latest version of each key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velostream.operators import increments as inc
from velostream.streaming.epochs import append_epoch, latest_per_key, read_epochs
from velostream.streaming.run import start


def start_running_totals(messages: DataFrame, totals_path: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Start the running-totals query over a stream of increment messages."""
    sums = (inc.accepted(inc.parse(messages)).groupBy("stt_id", "base_dt")
            .agg(F.sum(F.coalesce(F.col("rent_cnt"), F.lit(0))).cast("bigint").alias("rent_cnt"),
                 F.sum(F.coalesce(F.col("return_cnt"), F.lit(0))).cast("bigint").alias("return_cnt")))
    writer = (sums.writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, epoch: append_epoch(batch, totals_path, epoch)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return start(writer, messages.sparkSession)


def current_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """The latest total of every (station, day) written by the running-totals query."""
    return latest_per_key(spark, totals_path, inc.TOTALS_SCHEMA, ["stt_id", "base_dt"])


def last_epoch(spark: SparkSession, totals_path: str) -> int:
    """The latest micro-batch that has stored totals (-1 if none has)."""
    newest = read_epochs(spark, totals_path, inc.TOTALS_SCHEMA).agg(F.max("epoch_id")).first()[0]
    return -1 if newest is None else newest


def totals_since_stop(spark: SparkSession, totals_path: str, stop_epoch: int) -> DataFrame:
    """Each final total beside the one that was stored when the query stopped after ``stop_epoch``.

    ``rent_at_stop`` and ``return_at_stop`` are null for a key that had no record by then.
    """
    stored = read_epochs(spark, totals_path, inc.TOTALS_SCHEMA)
    both, then = F.struct("rent_cnt", "return_cnt"), F.col("epoch_id") <= stop_epoch
    totals = stored.groupBy("stt_id", "base_dt").agg(F.max_by(both, F.when(then, F.col("epoch_id"))).alias("s"),
                                                     F.max_by(both, "epoch_id").alias("e"))
    return totals.select("stt_id", "base_dt", F.col("s.rent_cnt").alias("rent_at_stop"), F.col("s.return_cnt").alias("return_at_stop"),
                         "e.rent_cnt", "e.return_cnt")
