"""Reading a message stream from a chosen start, which its checkpoint then fixes."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from velostream.operators import offsets
from velostream.sources.messages import decode
from velostream.streaming.run import start as start_query


def start_replay(messages: DataFrame, present: DataFrame, start: offsets.Start, out: str, checkpoint: str) -> StreamingQuery:
    """Write the decoded records of a stream from ``start`` on to the Parquet folder ``out``.

    ``start`` (see :func:`velostream.operators.offsets.start_offsets`) counts for a fresh stream only: the
    offsets that it stands for are stored with the checkpoint, and a query that resumes from the
    checkpoint keeps to them, whatever its own ``start``. ``present`` are the records there now.
    """
    spark, stored = messages.sparkSession, f"{checkpoint}-start"
    try:
        starts = spark.read.schema(offsets.STARTS_DDL).parquet(stored)
    except AnalysisException:  # no folder yet: a fresh stream
        offsets.start_offsets(present, start).write.parquet(stored)
        starts = spark.read.schema(offsets.STARTS_DDL).parquet(stored)
    return start_query(decode(offsets.from_start(messages, starts), "timestamp").writeStream.format("parquet").option("path", out)
                       .option("checkpointLocation", checkpoint).trigger(availableNow=True), spark)
