"""Rules that depend on the order in which records arrive, worked out in stretches of that order.

A stretch is a range of the arrival order with about as many rows as any other, so that neither a busy
minute nor a busy station ends up in one task. Rows are written once with the number of their stretch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostream.functions.time import seconds_between
from velostream.operators import snapshots as snap
from velostream.operators.sequence import running_max_before
from velostream.session import run_folder
from velostream.sinks.files import materialize_to

# Records arrive by timestamp, then partition and offset.
ARRIVAL_ORDER = ["timestamp", "partition", "offset", "topic"]
RECORD_ID = ["topic", "partition", "offset"]


def in_stretches(records: DataFrame, job: str) -> DataFrame:
    """Write records in arrival order, with the number of their ``stretch``, and read them back."""
    cut = records.repartitionByRange(*ARRIVAL_ORDER).withColumn("stretch", F.spark_partition_id())
    return materialize_to(cut, run_folder(records.sparkSession, job))


def late_readings(messages: DataFrame) -> DataFrame:
    """Station readings that come too late for a job that only goes forward, whole and with the reason.

    ``before_segment``: the reading is older than the start of the feed segment that is open when it
    arrives. A segment opens with the first feed time, and with each that lies more than ten minutes
    after the greatest so far. ``newer_reading``: its station has sent a reading with a later time
    before. The first reason counts; resent copies are judged like any other reading.
    """
    decoded = snap.decode_records(messages).filter(F.col("key_ok") & F.col("crt_dttm").isNotNull())
    written = in_stretches(decoded.select(*ARRIVAL_ORDER, "stt_id", "crt_dttm", "raw_key", "raw_value",
                                          (F.col("value_ok") & F.col("stt_id").isNotNull()).alias("is_reading")), "late_readings")
    times = written.drop("raw_key", "raw_value")
    seen = running_max_before(times, [], ARRIVAL_ORDER, "crt_dttm", "greatest", "stretch")
    opens = F.col("greatest").isNull() | (seconds_between(F.col("greatest"), F.col("crt_dttm")) > snap.MAX_SNAPSHOT_GAP_SECONDS)
    seen = seen.withColumn("opened", F.when(opens, F.col("crt_dttm")))
    # Each opening time is later than the one before it, so the greatest is the last.
    placed = running_max_before(seen, [], ARRIVAL_ORDER, "opened", "segment", "stretch").filter("is_reading")
    judged = running_max_before(placed, ["stt_id"], ARRIVAL_ORDER, "crt_dttm", "newest", "stretch")
    reason = (F.when(F.col("crt_dttm") < F.greatest("segment", "opened"), "before_segment")
              .when(F.col("crt_dttm") < F.col("newest"), "newer_reading"))
    late = judged.select(*RECORD_ID, reason.alias("reason")).filter(F.col("reason").isNotNull())
    return late.join(written, RECORD_ID).select(*RECORD_ID, "stt_id", "crt_dttm", "reason", "raw_key", "raw_value")
