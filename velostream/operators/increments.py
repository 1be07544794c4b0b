"""Rental and return increments per station and day, and their running totals.

Increment messages carry ``{"STT_ID", "BASE_DT", "RENT_CNT", "RETURN_CNT"}``. Station and day
are kept as exact text; counts are integers only when given as integer numbers or integer text.
Null counts add 0. A record whose station and day are both null has no key and is rejected; a
half-null key is its own group. Every record counts, redelivered copies included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velostream.functions.json import member, object_ok, parse_object, parsed_once, strict_int, utf8
from velostream.operators.sequence import rank_top

VALUE_FIELDS = ["STT_ID", "BASE_DT", "RENT_CNT", "RETURN_CNT"]

# Schema of the running-totals state (and of an empty seed table).
TOTALS_SCHEMA = T.StructType([
    T.StructField("stt_id", T.StringType()), T.StructField("base_dt", T.StringType()),
    T.StructField("rent_cnt", T.LongType()), T.StructField("return_cnt", T.LongType()),
])


def parse(messages: DataFrame) -> DataFrame:
    """One typed row per record, with ``valid_json`` telling whether the value is a JSON object.

    The value is parsed once per record (see :func:`velostream.functions.json.parsed_once`).
    """
    parsed = messages.select(
        "topic", "partition", "offset", utf8(F.col("value")).alias("raw_value"),
        parsed_once(parse_object(utf8(F.col("value")), VALUE_FIELDS).alias("_v")))
    v = F.col("_v")
    return parsed.select(
        "topic", "partition", "offset",
        member(v, "STT_ID").alias("stt_id"), member(v, "BASE_DT").alias("base_dt"),
        strict_int(member(v, "RENT_CNT")).alias("rent_cnt"), strict_int(member(v, "RETURN_CNT")).alias("return_cnt"),
        object_ok(v).alias("valid_json"), "raw_value")


def reject_reason():
    return (F.when(~F.col("valid_json"), F.lit("bad_json"))
            .when(F.col("stt_id").isNull() & F.col("base_dt").isNull(), F.lit("no_key")))


def rejects(parsed: DataFrame) -> DataFrame:
    """Records that cannot be added to running totals: ``bad_json`` or ``no_key``."""
    return (parsed.withColumn("reason", reject_reason()).filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason", "raw_value"))


def accepted(parsed: DataFrame) -> DataFrame:
    return parsed.filter(reject_reason().isNull())


def totals(parsed: DataFrame) -> DataFrame:
    """Sum of rentals and returns per (station, day) over the accepted records.

    A grouped sum with map-side combine: the hub station's many records collapse to one partial
    row per task before the shuffle. Used per micro-batch too, where the batch's sums are added
    to the state with :func:`merge_totals`.
    """
    return (accepted(parsed).groupBy("stt_id", "base_dt")
            .agg(F.sum(F.coalesce(F.col("rent_cnt"), F.lit(0))).cast("bigint").alias("rent_cnt"),
                 F.sum(F.coalesce(F.col("return_cnt"), F.lit(0))).cast("bigint").alias("return_cnt")))


def merge_totals(state: DataFrame, increments: DataFrame) -> DataFrame:
    """Add summed increments to the previous totals; a key missing on one side counts 0.

    Expressed as union then grouped sum (rather than a full outer join) so half-null keys group
    with themselves and repeated keys in the increments can never fan out.
    """
    cols = ["stt_id", "base_dt", "rent_cnt", "return_cnt"]
    both = state.select(*cols).unionByName(increments.select(*cols))
    return (both.groupBy("stt_id", "base_dt")
            .agg(F.sum("rent_cnt").cast("bigint").alias("rent_cnt"),
                 F.sum("return_cnt").cast("bigint").alias("return_cnt")))


def complete_keys(totals_df: DataFrame) -> DataFrame:
    return totals_df.filter(F.col("stt_id").isNotNull() & F.col("base_dt").isNotNull())


def daily_top_stations(totals_df: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` stations by rentals per day (ties by station id)."""
    top = rank_top(complete_keys(totals_df), ["base_dt"], [F.desc("rent_cnt"), F.asc("stt_id")], n)
    return top.select("base_dt", F.col("rank").cast("int"), "stt_id", "rent_cnt")


def station_share(totals_df: DataFrame) -> DataFrame:
    """Each station's share of its day's rentals and returns (null when the day total is 0).

    Day totals are a grouped sum joined back on the day (one row per day), not a window over
    the day, so a day's rows are never gathered into one task.
    """
    t = complete_keys(totals_df)
    day = t.groupBy("base_dt").agg(F.sum("rent_cnt").alias("_day_rent"), F.sum("return_cnt").alias("_day_ret"))
    j = t.join(day, "base_dt")
    return j.select("stt_id", "base_dt", _share("rent_cnt", "_day_rent").alias("rent_share"),
                    _share("return_cnt", "_day_ret").alias("return_share"))


def _share(part: str, whole: str):
    return F.when(F.col(whole) != 0, F.col(part) / F.col(whole))


def reconcile(flow_daily: DataFrame, totals_df: DataFrame) -> DataFrame:
    """Snapshot-derived daily flows against reported increments per station and day.

    Both sides are first reduced to one row per (station, day); then a union and grouped sum
    lines them up (a missing side counts 0) without a full outer join.
    """
    snap = flow_daily.select("stt_id", "ymd", F.col("rentals").alias("snap_rent"),
                             F.col("returns").alias("snap_return"),
                             F.lit(None).cast("bigint").alias("inc_rent"), F.lit(None).cast("bigint").alias("inc_return"))
    inc = complete_keys(totals_df).select(
        "stt_id", F.col("base_dt").alias("ymd"), F.lit(None).cast("bigint").alias("snap_rent"),
        F.lit(None).cast("bigint").alias("snap_return"), F.col("rent_cnt").alias("inc_rent"),
        F.col("return_cnt").alias("inc_return"))
    g = (snap.unionByName(inc).groupBy("stt_id", "ymd")
         .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)
                for c in ["snap_rent", "snap_return", "inc_rent", "inc_return"]]))
    return g.select("*", (F.col("snap_rent") - F.col("inc_rent")).alias("diff_rent"),
                    (F.col("snap_return") - F.col("inc_return")).alias("diff_return"))
