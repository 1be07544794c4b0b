"""Each station's last known level, kept up to date by a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from velostream.operators import snapshots as snap
from velostream.streaming.run import start

READ_COLUMNS = ["topic", "partition", "offset", "timestamp", "stt_id", "crt_dttm", "tot_prk_cnt"]


def start_latest_levels(messages: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Add the levels of all new readings to a log, by the day of the reading.

    A later copy can take back the level that a reading had, and then the station's level before it
    counts again. So the readings themselves are the state, not the latest level alone. The file sink
    records what each batch has written, so that a replayed batch isn't read twice.
    """
    levels = (snap.decode_records(messages).filter(snap.is_reading()).select(*READ_COLUMNS)
              .withColumn("day", F.to_date("crt_dttm")))
    return start(levels.writeStream.format("parquet").option("path", out_path).option("checkpointLocation", checkpoint)
                 .partitionBy("day").trigger(availableNow=True), messages.sparkSession)


def current_latest_levels(spark: SparkSession, out_path: str) -> DataFrame:
    """The level and time of each station's newest reading that has a level, its latest copy counting."""
    level = F.max_by(F.struct("tot_prk_cnt"), snap.arrival_order())
    readings = spark.read.parquet(out_path).groupBy("stt_id", "crt_dttm").agg(level.alias("r"))
    return snap.latest_levels(readings.select("stt_id", "crt_dttm", "r.tot_prk_cnt"))
