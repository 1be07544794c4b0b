"""Publishing rows as keyed JSON messages (a change feed)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostream.functions.json import encode_object

# Value members of a flow change message, in the order they are written.
CHANGE_VALUE_FIELDS = ["rent_cnt", "return_cnt", "lst_prk_cnt", "stt_lttd", "stt_lgtd", "crt_dttm"]


def changed(measures: Sequence[str]) -> Column:
    """True when any measure is positive."""
    cond = F.lit(False)
    for m in measures:
        cond = cond | (F.col(m) > 0)
    return cond


def keyed_json(df: DataFrame, key_cols: Sequence[str], value_cols: Sequence[str]) -> DataFrame:
    """Add ``key`` and ``value``: JSON objects of the chosen columns, nulls written as null.

    Timestamps are written as UTC text such as ``2024-01-01T10:00:00.000Z``.
    """
    return df.withColumn("key", encode_object(key_cols)).withColumn("value", encode_object(value_cols))


def publish(feed: DataFrame, target: str, kafka_servers: str | None = None) -> None:
    """Send ``key``/``value`` text columns as messages.

    With ``kafka_servers`` the rows go to the Kafka topic ``target`` (at-least-once; consumers
    can deduplicate on the key and time). Without it, ``target`` is a folder and the messages are
    appended there as Parquet with Kafka's binary ``key``/``value`` columns.
    """
    out = feed.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    if kafka_servers:
        (out.write.format("kafka").option("kafka.bootstrap.servers", kafka_servers)
         .option("topic", target).save())
    else:
        out.write.mode("append").parquet(target)
