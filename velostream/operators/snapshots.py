"""Station stock snapshots: parsing, quarantine, feed segments and snapshot-to-flow.

A station feed publishes, every few minutes, one reading per station: how many bikes are parked
(the level) and how many racks it has (the capacity). Rentals and returns are not published; they
are the falls and rises of a station's level between consecutive snapshots.

Rules applied throughout:

* A record is a *reading* when its key and value are JSON objects and it names a station and a
  ``yyyy-MM-dd HH:mm:ss`` snapshot time. Repeated (station, time) readings count once: the latest
  arrival (timestamp, then partition, offset) wins.
* *Feed times* are the distinct snapshot times of records with a valid key, whatever their
  station or value. When the whole feed is silent for more than 600 s, a new *segment* starts and
  every station is forgotten; exactly 600 s is not an outage. A segment's first time is its
  warm-up snapshot: it only sets levels and yields no flow rows.
* A station's previous level is its last non-null level at an earlier time of the same segment
  (a null reading never replaces a known level). With no previous level the flow compares with 0
  (zero baseline) or with the reading's rack capacity (capacity baseline).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velostream.functions.json import member, object_ok, parse_object, parsed_once, strict_int, utf8
from velostream.functions.numbers import signed_split
from velostream.functions.time import day_bucket, hh, parse_feed_time, seconds_between, ymd
from velostream.operators.sequence import carry_forward
from velostream.session import run_folder
from velostream.sinks.files import materialize_to

# An outage longer than this many seconds (strictly) starts a new feed segment.
MAX_SNAPSHOT_GAP_SECONDS = 600

KEY_FIELDS = ["STT_ID", "CRT_DTTM"]
VALUE_FIELDS = ["STT_NM", "TOT_RACK_CNT", "TOT_PRK_CNT", "STT_LTTD", "STT_LGTD"]

READING_COLUMNS = ["stt_id", "crt_dttm", "stt_nm", "tot_rack_cnt", "tot_prk_cnt", "stt_lttd", "stt_lgtd", "arrived"]
FLOW_COLUMNS = ["stt_id", "stt_nm", "rent_cnt", "return_cnt", "lst_prk_cnt", "stt_lttd", "stt_lgtd",
                "crt_dttm", "ymd", "hh"]


def arrival_order():
    """Sort key of a record's arrival: timestamp, then partition, offset (topic breaks the rest)."""
    return F.struct("timestamp", "partition", "offset", "topic")


def decode_records(messages: DataFrame) -> DataFrame:
    """One row per message with its key and value decoded into typed snapshot fields.

    Adds ``key_ok``/``value_ok`` (the text is a JSON object), ``stt_id``, ``crt_dttm`` and the
    value fields; integers are kept only when they are integer numbers or integer text. Key and
    value are each parsed once per record (one ``from_json`` apiece, selected before any field is
    read), and the decoded rows pass a barrier so later filters are not rewritten into extra parses.
    """
    parsed = messages.select(
        "topic", "partition", "offset", "timestamp",
        utf8(F.col("key")).alias("raw_key"), utf8(F.col("value")).alias("raw_value"),
        parsed_once(parse_object(utf8(F.col("key")), KEY_FIELDS).alias("_k"),
                    parse_object(utf8(F.col("value")), VALUE_FIELDS).alias("_v")))
    k, v = F.col("_k"), F.col("_v")
    decoded = parsed.select(
        "topic", "partition", "offset", "timestamp", "raw_key", "raw_value",
        object_ok(k).alias("key_ok"), object_ok(v).alias("value_ok"),
        member(k, "STT_ID").alias("stt_id"),
        parse_feed_time(member(k, "CRT_DTTM")).alias("crt_dttm"),
        member(v, "STT_NM").alias("stt_nm"),
        strict_int(member(v, "TOT_RACK_CNT")).alias("tot_rack_cnt"),
        strict_int(member(v, "TOT_PRK_CNT")).alias("tot_prk_cnt"),
        member(v, "STT_LTTD").alias("stt_lttd"),
        member(v, "STT_LGTD").alias("stt_lgtd"),
    )
    return decoded


def is_reading():
    return (F.col("key_ok") & F.col("value_ok") & F.col("crt_dttm").isNotNull()
            & F.col("stt_id").isNotNull())


def readings(records: DataFrame) -> DataFrame:
    """Typed readings, one per (station, snapshot time), the latest arrival winning.

    A hash aggregate with map-side combine: repeats collapse before the shuffle, and no group
    can exceed the number of redeliveries of one reading.
    """
    payload = F.struct("stt_nm", "tot_rack_cnt", "tot_prk_cnt", "stt_lttd", "stt_lgtd",
                       F.col("timestamp").alias("arrived"))
    latest = (records.filter(is_reading())
              .groupBy("stt_id", "crt_dttm")
              .agg(F.max_by(payload, arrival_order()).alias("r")))
    return latest.select("stt_id", "crt_dttm", *[F.col(f"r.{c}").alias(c) for c in READING_COLUMNS[2:]])


def with_reject_reason(records: DataFrame) -> DataFrame:
    """Add ``reason``: why a record cannot enter the flow computation, or null when it can.

    Reasons in order: ``bad_json`` (key or value not a JSON object), ``no_time``, ``no_station``
    and ``duplicate`` (a later arrival carries the same station and time). Null or non-integer
    levels are not rejected.
    """
    candidate = is_reading()
    # The latest arrival of each (station, time) comes from a grouped max (map-side combined, so
    # a huge group of redeliveries shrinks to one row per task) joined back on the key; AQE's skew
    # handling splits a hot key's rows across tasks in that join. Records without a full key match
    # nothing there; ``_spread`` keeps them from meeting in one task.
    winners = (records.filter(candidate).groupBy("stt_id", "crt_dttm")
               .agg(F.max(arrival_order()).alias("_latest")).withColumn("_spread", F.lit(0).cast("bigint")))
    spread = F.when(candidate, F.lit(0)).otherwise(F.xxhash64("partition", "offset"))
    records = (records.withColumn("_spread", spread)
               .join(winners, ["stt_id", "crt_dttm", "_spread"], "left").drop("_spread"))
    latest = F.col("_latest")
    reason = (F.when(~(F.col("key_ok") & F.col("value_ok")), F.lit("bad_json"))
              .when(F.col("crt_dttm").isNull(), F.lit("no_time"))
              .when(F.col("stt_id").isNull(), F.lit("no_station"))
              .when(arrival_order() < latest, F.lit("duplicate")))
    return records.withColumn("reason", reason).drop("_latest")


def rejects(records: DataFrame) -> DataFrame:
    """Records that cannot enter the flow computation, one row each with its reason."""
    return (with_reject_reason(records).filter(F.col("reason").isNotNull())
            .select("topic", "partition", "offset", "reason", "raw_key", "raw_value"))


def feed_times(records: DataFrame) -> DataFrame:
    """Distinct snapshot times of records with a valid key (any station, any value)."""
    return (records.filter(F.col("key_ok") & F.col("crt_dttm").isNotNull())
            .select(F.col("crt_dttm").alias("ts")).distinct())


def key_times(messages: DataFrame) -> DataFrame:
    """The feed times of a message log, read from its keys alone."""
    keys = messages.select(parsed_once(parse_object(utf8(F.col("key")), KEY_FIELDS).alias("_k")))
    return feed_times(keys.select(object_ok(F.col("_k")).alias("key_ok"),
                                  parse_feed_time(member(F.col("_k"), "CRT_DTTM")).alias("crt_dttm")))


def segments(times: DataFrame) -> DataFrame:
    """Number the feed's segments over its distinct times.

    Returns one row per time: ``ts``, ``gap_seconds`` (since the previous feed time, null at the
    first), ``seg_no`` (from 0 in time order) and ``seg_start`` (the segment's warm-up time).

    Two levels keep the work distributed: gaps, breaks and break times are first found inside
    each UTC day (one task per day); a summary with one row per day then carries the previous
    day's last time, the number of earlier segments and the last earlier break across days, and
    is joined back once.
    """
    t = times.withColumn("_day", day_bucket(F.col("ts")))
    w = Window.partitionBy("_day").orderBy("ts")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    t = t.withColumn("_lag", F.lag("ts").over(w))
    internal = F.col("_lag").isNotNull() & (seconds_between(F.col("_lag"), F.col("ts")) > MAX_SNAPSHOT_GAP_SECONDS)
    t = (t.withColumn("_ibrk", internal.cast("int"))
         .withColumn("_ibrk_run", F.sum("_ibrk").over(upto))
         .withColumn("_ibrk_last", F.last(F.when(internal, F.col("ts")), ignorenulls=True).over(upto)))

    days = t.groupBy("_day").agg(F.min("ts").alias("_dmin"), F.max("ts").alias("_dmax"),
                                 F.sum("_ibrk").alias("_n_ibrk"),
                                 F.max(F.when(F.col("_ibrk") == 1, F.col("ts"))).alias("_last_ibrk"))
    dw = Window.orderBy("_day")
    before = dw.rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_prev_dmax", F.lag("_dmax").over(dw))
    first_brk = (F.col("_prev_dmax").isNull()
                 | (seconds_between(F.col("_prev_dmax"), F.col("_dmin")) > MAX_SNAPSHOT_GAP_SECONDS))
    days = (days.withColumn("_first_brk", first_brk.cast("int"))
            .withColumn("_day_last_brk", F.coalesce(F.col("_last_ibrk"),
                                                    F.when(F.col("_first_brk") == 1, F.col("_dmin")))))
    days = (days.withColumn("_segs_before", F.coalesce(
                F.sum(F.col("_n_ibrk") + F.col("_first_brk")).over(before), F.lit(0)))
            .withColumn("_carried_brk", F.last("_day_last_brk", ignorenulls=True).over(before))
            .select("_day", "_dmin", "_prev_dmax", "_first_brk", "_segs_before", "_carried_brk"))

    j = t.join(days, "_day")
    prev_ts = F.coalesce(F.col("_lag"), F.col("_prev_dmax"))
    seg_no = F.col("_segs_before") + F.col("_first_brk") + F.col("_ibrk_run") - 1
    seg_start = F.coalesce(F.col("_ibrk_last"), F.when(F.col("_first_brk") == 1, F.col("_dmin")), F.col("_carried_brk"))
    return j.select("ts", seconds_between(prev_ts, F.col("ts")).alias("gap_seconds"),
                    seg_no.cast("bigint").alias("seg_no"), seg_start.alias("seg_start"))


def segment_table(times: DataFrame) -> DataFrame:
    """Feed segments of the feed's times, written once so that Spark knows the table's size."""
    return materialize_to(segments(times), run_folder(times.sparkSession, "feed_segments"))


def segment_summary(segs: DataFrame) -> DataFrame:
    """One row per segment: first and last time, distinct times, and the outage before it."""
    return (segs.groupBy("seg_no")
            .agg(F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
                 F.count("*").alias("n_times"),
                 F.min_by("gap_seconds", "ts").alias("gap_before_seconds")))


def with_segments(reads: DataFrame, segs: DataFrame) -> DataFrame:
    """Attach each reading's segment number, segment start and gap to the previous feed time."""
    return reads.join(segs.withColumnRenamed("ts", "crt_dttm"), "crt_dttm", "inner")


def with_previous_level(reads_seg: DataFrame) -> DataFrame:
    """Add ``prev_prk_cnt``: the station's last non-null level earlier in the same segment."""
    df = reads_seg.withColumn("_day", day_bucket(F.col("crt_dttm")))
    df = carry_forward(df, ["stt_id", "seg_no"], "crt_dttm", "tot_prk_cnt", "prev_prk_cnt", "_day")
    return df.drop("_day")


def flows(reads_prev: DataFrame, baseline: str = "zero") -> DataFrame:
    """Rentals and returns per reading after its segment's warm-up time.

    ``baseline`` says what a station with no earlier level in its segment is compared with:
    ``zero`` or ``capacity`` (the reading's own rack capacity). A fall in level is rentals, a rise
    is returns; a null difference, or one beyond the integer range, gives 0 and 0.
    """
    if baseline == "zero":
        prev = F.col("prev_prk_cnt")
    elif baseline == "capacity":
        prev = F.coalesce(F.col("prev_prk_cnt"), F.col("tot_rack_cnt"))
    else:
        raise ValueError(f"unknown baseline {baseline!r}")
    rentals, returns = signed_split(F.try_subtract(prev, F.col("tot_prk_cnt")))
    return (reads_prev.filter(F.col("crt_dttm") > F.col("seg_start"))
            .select(
                "stt_id", "stt_nm", rentals.alias("rent_cnt"), returns.alias("return_cnt"),
                F.col("tot_prk_cnt").alias("lst_prk_cnt"),
                "stt_lttd", "stt_lgtd", "crt_dttm",
                ymd(F.col("crt_dttm")).alias("ymd"), hh(F.col("crt_dttm")).alias("hh")))


def placed_readings(messages: DataFrame) -> DataFrame:
    """Readings of a message log with their segment, written once as Parquet.

    The look-back reads the readings twice (rows and per-bucket summaries, which Catalyst prunes
    differently, so no shuffle can be shared); reading a written copy twice costs far less than
    parsing and deduplicating the feed twice, and each reader takes only the columns it needs.
    """
    placed = with_segments(readings(decode_records(messages)), segment_table(key_times(messages)))
    return materialize_to(placed, run_folder(messages.sparkSession, "placed_readings"))


def flows_from_messages(messages: DataFrame, baseline: str = "zero") -> DataFrame:
    """The station feed's message log to flow rows (see :func:`flows`)."""
    return flows(with_previous_level(placed_readings(messages)), baseline)


def latest_levels(reads: DataFrame) -> DataFrame:
    """Each station's last non-null level and its time; all-null stations have no row."""
    return (reads.filter(F.col("tot_prk_cnt").isNotNull())
            .groupBy("stt_id")
            .agg(F.max_by("tot_prk_cnt", "crt_dttm").alias("lst_prk_cnt"),
                 F.max("crt_dttm").alias("crt_dttm")))


def flow_state(reads: DataFrame, segs: DataFrame) -> DataFrame:
    """The state an incremental flow job holds after the whole feed.

    Only the last segment matters (an outage forgets every station): per station with a non-null
    level there, its last level and time, plus the feed's last time and the segment's start.
    """
    position = segs.agg(F.max("ts").alias("feed_last_ts"), F.max("seg_start").alias("seg_start"))
    in_last = reads.join(F.broadcast(position), reads["crt_dttm"] >= position["seg_start"], "inner")
    return (in_last.filter(F.col("tot_prk_cnt").isNotNull())
            .groupBy("stt_id", "feed_last_ts", "seg_start")
            .agg(F.max_by("tot_prk_cnt", "crt_dttm").alias("lst_prk_cnt"),
                 F.max("crt_dttm").alias("lst_dttm"))
            .select("stt_id", "lst_prk_cnt", "lst_dttm", "feed_last_ts", "seg_start"))


def directory(reads: DataFrame) -> DataFrame:
    """Current name, position and capacity of every station, with when it was first and last seen."""
    current = F.struct("stt_nm", "stt_lttd", "stt_lgtd", "tot_rack_cnt")
    return (reads.groupBy("stt_id")
            .agg(F.max_by(current, "crt_dttm").alias("c"),
                 F.min("crt_dttm").alias("first_seen"), F.max("crt_dttm").alias("last_seen"),
                 F.count("*").alias("n_readings"))
            .select("stt_id", "c.stt_nm", "c.stt_lttd", "c.stt_lgtd", "c.tot_rack_cnt",
                    "first_seen", "last_seen", "n_readings"))


def snapshot_times(records: DataFrame) -> DataFrame:
    """Distinct snapshot times with how many records and distinct stations carry each."""
    return (records.filter(F.col("crt_dttm").isNotNull())
            .groupBy("crt_dttm")
            .agg(F.count("*").alias("n_records"), F.count_distinct("stt_id").alias("n_stations")))
