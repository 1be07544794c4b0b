"""Name and sighting streams: exploding arrays, event-time windows and watermark lateness.

``name_feed`` values are ``{"NAME": [text, ...], "EVN_TS": "yyyy-MM-dd HH:mm:ss"}``;
``people_feed`` values are ``{"PERSON": [{"NAME", "EVN_TS"}, ...]}``. Each array element is an
occurrence. Names compare as exact text. Windows are five minutes, aligned to the epoch,
half-open ``[start, end)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velostream.functions.json import parse_schema, parsed_once, utf8
from velostream.functions.time import parse_feed_time, seconds_between
from velostream.operators.arrival import ARRIVAL_ORDER, in_stretches
from velostream.operators.sequence import rank_top, running_max_before

# Event times are parsed as text and converted separately, so a badly formatted time nulls only
# itself and never the names next to it.
NAME_SCHEMA = "NAME ARRAY<STRING>, EVN_TS STRING"
PEOPLE_SCHEMA = "PERSON ARRAY<STRUCT<NAME: STRING, EVN_TS: STRING>>"
WINDOW = "5 minutes"
WATERMARK_DELAY_SECONDS = 3600


def _parsed(messages: DataFrame, ddl: str) -> DataFrame:
    """Records with their value parsed once into ``p``."""
    return messages.select("topic", "partition", "offset", "timestamp",
                           parsed_once(parse_schema(utf8(F.col("value")), ddl).alias("p")))


def explode_names(messages: DataFrame) -> DataFrame:
    """One row per NAME element with its 0-based position and the record's event time.

    Null or empty arrays and malformed JSON give no rows; a null element gives a null NAME.
    """
    return (_parsed(messages, NAME_SCHEMA)
            .select("topic", "partition", "offset", "timestamp",
                    F.posexplode("p.NAME").alias("pos", "NAME"), parse_feed_time(F.col("p.EVN_TS")).alias("EVN_TS")))


def explode_people(messages: DataFrame) -> DataFrame:
    """One row per PERSON struct with its position and fields; a null element gives nulls."""
    return (_parsed(messages, PEOPLE_SCHEMA)
            .select("topic", "partition", "offset", "timestamp", F.posexplode("p.PERSON").alias("pos", "e"))
            .select("topic", "partition", "offset", "timestamp", "pos",
                    F.col("e.NAME").alias("NAME"), parse_feed_time(F.col("e.EVN_TS")).alias("EVN_TS")))


def record_event_times(messages: DataFrame) -> DataFrame:
    """The parsed EVN_TS of each name record (null when missing or not in the feed format)."""
    return _parsed(messages, NAME_SCHEMA).select("topic", "partition", "offset", "timestamp",
                                                 parse_feed_time(F.col("p.EVN_TS")).alias("EVN_TS"))


def name_counts(occurrences: DataFrame) -> DataFrame:
    """Occurrences per NAME (null NAME is its own group)."""
    return occurrences.groupBy("NAME").agg(F.count("*").alias("count"))


def window_counts(occurrences: DataFrame) -> DataFrame:
    """Occurrences per five-minute event-time window and NAME; null event times are ignored."""
    return (occurrences.filter(F.col("EVN_TS").isNotNull())
            .groupBy(F.window("EVN_TS", WINDOW).alias("w"), "NAME")
            .agg(F.count("*").alias("count"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "NAME", "count"))


def window_top(counts: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` most frequent non-null names per window (ties by name), sorted by window and rank."""
    top = rank_top(counts.filter(F.col("NAME").isNotNull()), ["window_start"],
                   [F.desc("count"), F.asc("NAME")], n)
    return (top.select("window_start", F.col("rank").cast("int"), "NAME", "count")
            .orderBy("window_start", "rank"))


def window_distinct(occurrences: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact occurrences and HyperLogLog++ distinct-name estimate per window (non-null names)."""
    return (occurrences.filter(F.col("EVN_TS").isNotNull() & F.col("NAME").isNotNull())
            .groupBy(F.window("EVN_TS", WINDOW).alias("w"))
            .agg(F.count("*").alias("occurrences"),
                 F.approx_count_distinct("NAME", rsd).alias("approx_distinct"))
            .select(F.col("w.start").alias("window_start"), "occurrences", "approx_distinct"))


def lateness_report(event_times: DataFrame) -> DataFrame:
    """Per arrival hour: records with an event time, the largest lag and how many lag over an hour."""
    lag = seconds_between(F.col("EVN_TS"), F.col("timestamp"))
    return (event_times.filter(F.col("EVN_TS").isNotNull())
            .groupBy(F.date_trunc("hour", "timestamp").alias("arrival_hour"))
            .agg(F.count("*").alias("n_records"), F.max(lag).alias("max_lag_seconds"),
                 F.count(F.when(lag > 3600, 1)).alias("n_over_1h")))


def watermark_verdicts(messages: DataFrame, greatest_before: int | None = None) -> DataFrame:
    """Each sighting of ``messages``, and whether a one-hour watermark drops it, with one record per micro-batch.

    Records count in arrival order (timestamp, partition, offset). The watermark after record b is the
    greatest event time seen up to b minus one hour; a sighting of record b is dropped when its window
    ends at or before the watermark after record b-1 (as Spark's stateful operators filter late rows
    with the previous batch's watermark). ``greatest_before`` is the greatest event time of earlier
    records, in microseconds. ``greatest`` is that of the record itself.
    """
    people = F.transform("p.PERSON", lambda e: F.struct(e["NAME"].alias("NAME"), parse_feed_time(e["EVN_TS"]).alias("EVN_TS")))
    records = _parsed(messages, PEOPLE_SCHEMA).withColumn("people", people).drop("p")
    records = records.withColumn("greatest", F.array_max(F.transform("people", lambda e: e["EVN_TS"])))
    seen = running_max_before(in_stretches(records, "people_sightings"), [], ARRIVAL_ORDER, "greatest", "_before", "stretch")
    before = F.greatest("_before", F.timestamp_micros(F.lit(greatest_before).cast("bigint")))
    watermark = before - F.expr(f"INTERVAL {WATERMARK_DELAY_SECONDS} SECONDS")
    sightings = (seen.select("topic", "partition", "offset", "greatest", watermark.alias("_wm"), F.inline("people"))
                 .filter(F.col("EVN_TS").isNotNull()).withColumn("w", F.window("EVN_TS", WINDOW)))
    return sightings.select("topic", "partition", "offset", "greatest", "NAME", "EVN_TS",
                            F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                            F.coalesce(F.col("w.end") <= F.col("_wm"), F.lit(False)).alias("dropped"))


def watermark_counts(verdicts: DataFrame) -> DataFrame:
    """Kept occurrences per window and name (groups with none kept are absent)."""
    return (verdicts.filter(~F.col("dropped"))
            .groupBy("window_start", "window_end", "NAME").agg(F.count("*").alias("count")))


def watermark_drops(verdicts: DataFrame) -> DataFrame:
    """Dropped occurrences per window and name."""
    return (verdicts.filter(F.col("dropped"))
            .groupBy("window_start", "NAME").agg(F.count("*").alias("dropped")))
