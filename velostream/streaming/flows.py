"""Snapshot-to-flow as a lasting stream over the station feed, right whatever arrives late.

Each micro-batch:

1. adds its readings and feed times to the job's reading log, by day;
2. finds the hour of the earliest of them, and the newest snapshot of the job's state taken at or
   before that hour: the last level of each station in the feed segment open at the time;
3. computes the flows of all hours since that snapshot anew from the log, with the same steps as the
   one-shot job. On time, that is the current hour; a reading that is a day late costs a day;
4. publishes the flows that differ from the table as keyed JSON messages. A flow that falls to zero
   is published with both counts 0;
5. points the table's hours at the new files, and writes the new state last.

A batch that is replayed after a failure finds the state as it was and repeats these steps: at worst
messages are sent again, equal to those before. So the table equals the one-shot job's result, and
the newest message of each station and time its row, for any split into batches and any order of
arrival, across stops and restarts. Nothing is deleted in place.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from velostream.functions.json import parse_object, parsed_once, strict_int, utf8
from velostream.operators import snapshots as snap
from velostream.operators.layout import persisted
from velostream.sinks import messages as topic
from velostream.sinks.tables import (create_external_table, point_partitions, table_partitions, write_partitioned,
                                     write_version, written_folders)
from velostream.streaming.epochs import append_epoch, epoch_rows, latest_epoch, latest_per_key, read_epochs
from velostream.streaming.run import start

FLOW_TABLE_DDL = ("stt_id STRING, stt_nm STRING, rent_cnt INT, return_cnt INT, lst_prk_cnt INT, "
                  "stt_lttd STRING, stt_lgtd STRING, crt_dttm TIMESTAMP, ymd STRING, hh STRING")
LOG_DDL = ("topic STRING, `partition` INT, `offset` BIGINT, timestamp TIMESTAMP, key_ok BOOLEAN, value_ok BOOLEAN, stt_id STRING, "
           "crt_dttm TIMESTAMP, stt_nm STRING, tot_rack_cnt INT, tot_prk_cnt INT, stt_lttd STRING, stt_lgtd STRING, hour STRING, ymd STRING")
# Snapshots of the state. ``as_of`` is an hour (yyyyMMddHH): all readings of earlier hours are in. Times
# are microseconds, so that they pass through the driver unchanged.
LEVELS_SCHEMA = T.StructType([T.StructField("as_of", T.StringType()), T.StructField("stt_id", T.StringType()),
                              T.StructField("lst_prk_cnt", T.IntegerType()), T.StructField("lst_dttm", T.TimestampType())])
POSITION_SCHEMA = T.StructType([T.StructField("as_of", T.StringType()), T.StructField("levels_epoch", T.LongType()),
                                T.StructField("feed_last", T.LongType()), T.StructField("seg_start", T.LongType())])
# Where the current rows of each hour lie.
HOURS_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ("ymd", "hh", "folder")])
NOW = "9999999999"  # the snapshot after all readings
HOURLY_SNAPSHOTS = 48  # kept besides those at the start of a day


class FlowStreamPaths:
    """Folders of one flow stream: hourly table, change topic, reading log, state and the query checkpoint."""

    def __init__(self, root: str):
        self.table = f"{root}/table"
        self.topic = f"{root}/topic"
        self.log = f"{root}/readings"
        self.levels = f"{root}/state/levels"
        self.position = f"{root}/state/position"
        self.hours = f"{root}/state/hours"
        self.checkpoint = f"{root}/checkpoint"


def _hour(ts):
    return F.date_format(ts, "yyyyMMddHH")


def _log_since(spark: SparkSession, path: str, hour: str, last_day: str) -> DataFrame:
    """The reading log from an hour on; only the folders of these days are listed."""
    reader = spark.read.schema(LOG_DDL).option("basePath", path)
    if not hour:
        return reader.parquet(path)
    first, last = (date(int(d[:4]), int(d[4:6]), int(d[6:8])) for d in (hour, last_day))
    days = ",".join(f"{first + timedelta(days=k):%Y%m%d}" for k in range((last - first).days + 1))
    return reader.parquet(f"{path}/ymd={{{days}}}").filter(F.col("hour") >= hour)


def _snapshot_hours(hours: list[str], since: str) -> list[str]:
    """When to keep the state: at the start of the last hour, of the last day and of every month, and now."""
    last = max(hours)
    return sorted({h for h in (*(h[:6] + "0100" for h in hours), last[:8] + "00", last) if h > since} | {NOW})


def _compute(log: DataFrame, levels: DataFrame, resumed: tuple | None) -> tuple[DataFrame, DataFrame]:
    """Readings with their previous level, remembered levels among them (``_seed``), and the feed segments."""
    times = snap.feed_times(log)
    if resumed:
        spark = log.sparkSession
        last = spark.range(1).select(F.timestamp_micros(F.lit(resumed.feed_last)).alias("ts"))
        segs = snap.segments(times.unionByName(last)).withColumn("seg_start", F.when(
            F.col("seg_no") == 0, F.timestamp_micros(F.lit(resumed.seg_start))).otherwise(F.col("seg_start")))
    else:
        segs = snap.segments(times)
    placed = snap.with_segments(snap.readings(log), segs).withColumn("_seed", F.lit(False))
    if resumed:
        seeds = levels.select("stt_id", F.col("lst_dttm").alias("crt_dttm"), F.col("lst_prk_cnt").alias("tot_prk_cnt"),
                              F.lit(0).cast("bigint").alias("seg_no"), F.timestamp_micros(F.lit(resumed.seg_start)).alias("seg_start"),
                              F.lit(True).alias("_seed"))
        placed = placed.unionByName(seeds, allowMissingColumns=True)
    return snap.with_previous_level(placed), segs


def _positions(segs: DataFrame, since: str, epoch_id: int) -> list[tuple]:
    """Rows of POSITION_SCHEMA for the snapshots to take: the last feed time before each, and its segment."""
    per_hour = segs.groupBy(_hour("ts").alias("hour")).agg(
        F.max(F.struct(F.unix_micros("ts").alias("ts"), F.unix_micros("seg_start").alias("seg_start"))).alias("last"))
    # One row an hour; those before the resumed snapshot hold only its own last feed time.
    rows = sorted((r.hour, r.last.ts, r.last.seg_start) for r in per_hour.collect())
    found, at = [], 0
    for as_of in _snapshot_hours([hour for hour, *_ in rows], since):
        while at < len(rows) and rows[at][0] < as_of:
            at += 1
        if at:
            found.append((as_of, epoch_id, *rows[at - 1][1:]))
    return found


def _levels_at(prev: DataFrame, positions: list[tuple]) -> DataFrame:
    """Each snapshot's stations: their last known level in the segment that was open then."""
    taken = F.array(*(F.struct(F.lit(as_of).alias("as_of"), F.lit(seg).alias("seg")) for as_of, _, _, seg in positions))
    earlier = F.size(F.filter(taken, lambda x: x["as_of"] <= _hour("crt_dttm")))
    # First one row per station and stretch between snapshots, then one per snapshot that it counts for.
    last = (prev.filter(F.col("tot_prk_cnt").isNotNull())
            .groupBy("stt_id", F.unix_micros("seg_start").alias("seg"), earlier.alias("earlier"))
            .agg(F.max(F.struct("crt_dttm", "tot_prk_cnt")).alias("s")))
    counted = last.select("stt_id", "s", F.explode(F.filter(
        taken, lambda x, k: (k >= F.col("earlier")) & (x["seg"] == F.col("seg")))).alias("at"))
    return (counted.groupBy("at.as_of", "stt_id").agg(F.max("s").alias("s"))
            .select("as_of", "stt_id", F.col("s.tot_prk_cnt").alias("lst_prk_cnt"), F.col("s.crt_dttm").alias("lst_dttm")))


def changes(fresh: DataFrame, old: DataFrame) -> DataFrame:
    """The flows to publish: those with a rental or return, or that had one, unless published alike before."""
    said = F.struct("rent_cnt", "return_cnt", "lst_prk_cnt", "stt_lttd", "stt_lgtd")
    before = old.select("stt_id", "crt_dttm", said.alias("_before"))
    moved = topic.changed(["rent_cnt", "return_cnt"])
    moved_before = F.coalesce((F.col("_before.rent_cnt") > 0) | (F.col("_before.return_cnt") > 0), F.lit(False))
    return (fresh.join(before, ["stt_id", "crt_dttm"], "left")
            .filter((moved | moved_before) & ~said.eqNullSafe(F.col("_before"))).select(*snap.FLOW_COLUMNS))


def process_batch(batch: DataFrame, epoch_id: int, paths: FlowStreamPaths, table: str, baseline: str = "zero",
                  publish: bool = False) -> None:
    """Take in one micro-batch of the flow stream (see the module description)."""
    spark = batch.sparkSession
    known = epoch_rows(spark, paths.position, POSITION_SCHEMA, epoch_id - 1).collect()
    records = (snap.decode_records(batch).drop("raw_key", "raw_value").filter(F.col("key_ok") & F.col("crt_dttm").isNotNull())
               .withColumn("hour", _hour("crt_dttm")).withColumn("ymd", F.left("hour", F.lit(8))))
    seen = Observation()
    write_partitioned(records.observe(seen, F.min("hour").alias("first"), F.max("hour").alias("last")), paths.log, ["ymd"])
    first, last = seen.get["first"], seen.get["last"]
    if first is None:
        append_epoch(spark.createDataFrame(known, POSITION_SCHEMA), paths.position, epoch_id)
        return
    valid = sorted(r for r in known if r.as_of <= first)
    resumed = valid[-1] if valid else None
    since = resumed.as_of if resumed else ""
    newest = max([last, *(_day_of(r.feed_last) for r in known)])
    levels = epoch_rows(spark, paths.levels, LEVELS_SCHEMA, resumed.levels_epoch if resumed else -1).filter(F.col("as_of") == since)
    prev, segs = _compute(_log_since(spark, paths.log, since, newest), levels, resumed)
    # The readings feed two outputs, the flows and the levels; compute them once.
    with persisted(prev), persisted(segs):
        flows = snap.flows(prev.filter(~F.col("_seed")), baseline).select(*snap.FLOW_COLUMNS)
        version = write_version(flows, ["ymd", "hh"], paths.table)
        folders = written_folders(spark, version, flows.schema, ["ymd", "hh"])
        if publish:
            old = spark.table(table).filter(F.concat("ymd", "hh") >= since)
            feed = topic.keyed_json(changes(spark.read.schema(FLOW_TABLE_DDL).parquet(version), old),
                                    ["stt_id", "ymd", "hh"], topic.CHANGE_VALUE_FIELDS)
            topic.publish(feed, f"{paths.topic}/epoch_id={epoch_id}")
        append_epoch(spark.createDataFrame([(p["ymd"], p["hh"], folder) for p, folder in folders], HOURS_SCHEMA).coalesce(1),
                     paths.hours, epoch_id)
        point_partitions(spark, table, folders)
        positions = _positions(segs, since, epoch_id)
        append_epoch(_levels_at(prev, positions), paths.levels, epoch_id)
    hourly = [r for r in valid if not r.as_of.endswith("00")][-HOURLY_SNAPSHOTS:]
    kept = [tuple(r) for r in valid if r.as_of.endswith("00") or r in hourly]
    append_epoch(spark.createDataFrame([*kept, *positions], POSITION_SCHEMA).coalesce(1), paths.position, epoch_id)


def _day_of(micros: int) -> str:
    return f"{date(1970, 1, 1) + timedelta(microseconds=micros):%Y%m%d}"


def start_flow_stream(messages: DataFrame, paths: FlowStreamPaths, table: str, baseline: str = "zero", publish: bool = False,
                      available_now: bool = True) -> StreamingQuery:
    """Start the flow query over a stream of station-feed messages into the external hourly ``table``.

    With ``publish``, changed flows also go to the change topic. The query ends when it has caught up,
    or, without ``available_now``, runs until it is stopped.
    """
    spark = messages.sparkSession
    register_flow_table(spark, table, paths)
    writer = (messages.writeStream.option("checkpointLocation", paths.checkpoint)
              .foreachBatch(lambda batch, epoch: process_batch(batch, epoch, paths, table, baseline, publish)))
    return start(writer.trigger(availableNow=True) if available_now else writer, spark)


def register_flow_table(spark: SparkSession, table: str, paths: FlowStreamPaths) -> DataFrame:
    """The hourly table; created if absent, as in a session whose catalog has lost it, from the stream's files."""
    create_external_table(spark, table, FLOW_TABLE_DDL, paths.table, ["ymd", "hh"])
    if not table_partitions(spark, table):
        hours = latest_per_key(spark, paths.hours, HOURS_SCHEMA, ["ymd", "hh"]).collect()
        point_partitions(spark, table, [({"ymd": r.ymd, "hh": r.hh}, r.folder) for r in hours])
    return spark.table(table).select(*snap.FLOW_COLUMNS)


def current_state(spark: SparkSession, paths: FlowStreamPaths) -> DataFrame:
    """Remembered levels of the open segment, each with the feed's last time and the segment's start."""
    position = latest_epoch(spark, paths.position, POSITION_SCHEMA).filter(F.col("as_of") == NOW)
    levels = read_epochs(spark, paths.levels, LEVELS_SCHEMA).filter(F.col("as_of") == NOW).drop("as_of").distinct()
    return (levels.join(position, F.col("epoch_id") == F.col("levels_epoch"))
            .select("stt_id", "lst_prk_cnt", "lst_dttm", F.timestamp_micros("feed_last").alias("feed_last_ts"),
                    F.timestamp_micros("seg_start").alias("seg_start")))


def newest_changes(spark: SparkSession, paths: FlowStreamPaths) -> DataFrame:
    """What the change topic says in the end: the newest message of each station and time, without withdrawn flows."""
    sent = spark.read.schema("key BINARY, value BINARY, epoch_id BIGINT").parquet(paths.topic)
    read = sent.select("epoch_id", parsed_once(parse_object(utf8(F.col("key")), ["stt_id", "ymd", "hh"]).alias("k"),
                                               parse_object(utf8(F.col("value")), topic.CHANGE_VALUE_FIELDS).alias("v")))
    numbers = [strict_int(F.col(f"v.{c}")).alias(c) for c in ("rent_cnt", "return_cnt", "lst_prk_cnt")]
    rows = read.select("epoch_id", "k.stt_id", F.to_timestamp("v.crt_dttm").alias("crt_dttm"),
                       F.struct("k.ymd", "k.hh", *numbers, "v.stt_lttd", "v.stt_lgtd").alias("m"))
    newest = rows.groupBy("stt_id", "crt_dttm").agg(F.max_by("m", "epoch_id").alias("m"))
    return newest.select("stt_id", "crt_dttm", "m.*").filter((F.col("rent_cnt") > 0) | (F.col("return_cnt") > 0))
