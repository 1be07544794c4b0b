"""Choosing where a message stream starts: earliest, latest or given offsets per partition."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


Start = str | Mapping[tuple[str, int], int]
STARTS_DDL = "topic STRING, `partition` INT, start_offset BIGINT"


def start_offsets(present: DataFrame, start: Start) -> DataFrame:
    """The first offset to read of each topic partition (STARTS_DDL); one that has no row is read from its beginning.

    ``start`` is ``"earliest"``, ``"latest"`` (after the records ``present`` now) or a map from
    ``(topic, partition)`` to an offset.
    """
    if start == "latest":
        return present.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("start_offset"))
    rows = [] if start == "earliest" else [(t, p, o) for (t, p), o in dict(start).items()]
    return present.sparkSession.createDataFrame(rows, STARTS_DDL)


def from_start(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Records at or after the start offset of their topic partition."""
    at = starts.select("topic", "partition", "start_offset")
    return (messages.join(at, ["topic", "partition"], "left")
            .filter(F.col("offset") >= F.coalesce("start_offset", "offset")).select(messages.columns))


def kafka_starting_offsets(start: Start) -> str:
    """The same start as Kafka's ``startingOffsets`` option (JSON for explicit offsets)."""
    if isinstance(start, str):
        return start
    import json
    out: dict[str, dict[str, int]] = {}
    for (topic, partition), offset in dict(start).items():
        out.setdefault(topic, {})[str(partition)] = int(offset)
    return json.dumps(out)
