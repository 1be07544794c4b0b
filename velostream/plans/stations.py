"""Jobs over the bike-station snapshot feed. Each takes ``(spark, tables_dir)``, where
``tables_dir`` holds the message logs as ``<name>.parquet``, and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velostream.operators import flow_reports as reports
from velostream.operators import snapshots as snap
from velostream.operators.arrival import late_readings
from velostream.operators.forecast import forecast_last_day
from velostream.operators.layout import materialize
from velostream.operators.nearby import nearest_with_bikes, positions
from velostream.sinks import messages
from velostream.session import configure, run_folder, unique_name
from velostream.sinks.tables import create_external_table, register_partitions, write_partitioned
from velostream.sources.messages import read_messages, stream_table, table_path
from velostream.streaming import flows as live
from velostream.streaming import levels

FLOW_TABLE_DDL = live.FLOW_TABLE_DDL
FLOW_DATABASE = "velostream"


def station_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station feed's message log."""
    configure(spark)
    return read_messages(spark, table_path(tables_dir, "station_feed"))


def station_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The station feed with keys and values decoded (one row per record)."""
    return snap.decode_records(station_messages(spark, tables_dir))


def flow_rows(spark: SparkSession, tables_dir: str, baseline: str = "zero") -> DataFrame:
    """Snapshot-to-flow rows of the whole feed (not written anywhere)."""
    return snap.flows_from_messages(station_messages(spark, tables_dir), baseline)


def write_flow_table(spark: SparkSession, flows: DataFrame, job: str) -> str:
    """Write flow rows as an hourly partitioned external table and register its partitions."""
    location = run_folder(spark, job) + "/table"
    write_partitioned(flows.select(*snap.FLOW_COLUMNS), location, ["ymd", "hh"])
    name = f"{FLOW_DATABASE}.{unique_name(job)}"
    create_external_table(spark, name, FLOW_TABLE_DDL, location, ["ymd", "hh"])
    register_partitions(spark, name)
    return name


def station_readings_parsed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed readings, one per station and snapshot time (latest arrival wins)."""
    return snap.readings(station_records(spark, tables_dir)).select(*snap.READING_COLUMNS)


def station_reading_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed records that cannot enter the flow computation, with the reason."""
    return snap.rejects(station_records(spark, tables_dir))


def feed_snapshot_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct snapshot times with their record and station counts."""
    return snap.snapshot_times(station_records(spark, tables_dir))


def feed_outage_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feed split into segments by outages longer than ten minutes."""
    segs = snap.segments(snap.key_times(station_messages(spark, tables_dir)))
    return snap.segment_summary(segs).select("seg_no", "first_ts", "last_ts", "n_times", "gap_before_seconds")


def station_previous_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each reading with the station's previous known level in the same feed segment."""
    prev = snap.with_previous_level(snap.placed_readings(station_messages(spark, tables_dir)))
    return prev.select("stt_id", "crt_dttm", "tot_prk_cnt", "prev_prk_cnt", "seg_no", "gap_seconds")


def station_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots to rentals and returns (zero baseline), stored as an hourly partitioned table.

    The rows are written by path under ``ymd=/hh=`` folders, the external table is created if
    absent and its partitions registered, and the result is read back from the table.
    """
    name = write_flow_table(spark, flow_rows(spark, tables_dir, "zero"), "station_flow")
    return spark.table(name).select(*snap.FLOW_COLUMNS)


def station_flow_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot-to-flow where a station new in its segment is compared with its rack capacity."""
    name = write_flow_table(spark, flow_rows(spark, tables_dir, "capacity"), "station_flow_capacity")
    return spark.table(name).select(*snap.FLOW_COLUMNS)


def station_latest_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's last known non-null level and when it was read, kept by a stream over the feed."""
    configure(spark)
    run = run_folder(spark, "station_latest_level")
    query = levels.start_latest_levels(stream_table(spark, tables_dir, "station_feed"), run + "/out", run + "/checkpoint")
    query.awaitTermination()
    return levels.current_latest_levels(spark, run + "/out")


def station_flow_stream_late_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings that a flow job which only goes forward has to set aside, whole and with the reason."""
    return late_readings(station_messages(spark, tables_dir))


def station_flow_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The durable state that the flow stream holds after the whole feed."""
    configure(spark)
    paths = live.FlowStreamPaths(run_folder(spark, "station_flow_state"))
    live.start_flow_stream(stream_table(spark, tables_dir, "station_feed"), paths,
                           f"{FLOW_DATABASE}.{unique_name('flow_state')}").awaitTermination()
    return live.current_state(spark, paths)


def station_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current name, position and capacity of every station seen in the feed."""
    return snap.directory(snap.readings(station_records(spark, tables_dir)))


def station_hourly_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rentals and returns per station, day and hour."""
    return reports.hourly(flow_rows(spark, tables_dir))


def station_daily_top_rentals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten stations with most rentals each day."""
    return reports.daily_top_rentals(flow_rows(spark, tables_dir), 10)


def station_net_imbalance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net bikes gained or lost per station and day, to plan rebalancing."""
    return reports.net_imbalance(flow_rows(spark, tables_dir))


def network_daily_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-wide rentals, returns, active stations and snapshots per day."""
    return reports.network_daily(flow_rows(spark, tables_dir))


def station_rentals_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average network rentals and returns by hour of day."""
    return reports.hour_of_day(flow_rows(spark, tables_dir))


def station_hourly_rentals_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of each station's hourly rentals."""
    return reports.hourly_rental_quantiles(reports.hourly(flow_rows(spark, tables_dir)))


def station_rebalancing_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations that kept draining or kept filling for two or more consecutive days."""
    return reports.rebalancing_runs(reports.net_imbalance(flow_rows(spark, tables_dir)), 2)


def station_capacity_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Readings where a station's rack capacity changed, with the old and new capacity."""
    return reports.capacity_changes(materialize(snap.readings(station_records(spark, tables_dir))))


def station_occupancy_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average fill ratio of each station per day and hour."""
    return reports.occupancy_hourly(snap.readings(station_records(spark, tables_dir)))


def station_empty_full_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seconds each station spent empty or full per day."""
    return reports.empty_full_time(snap.placed_readings(station_messages(spark, tables_dir)))


def network_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bikes in the whole network, and empty and full stations, at every snapshot time."""
    feed = station_messages(spark, tables_dir)
    segs = snap.segment_table(snap.key_times(feed))
    return reports.availability(snap.with_segments(snap.readings(snap.decode_records(feed)), segs), segs)


def station_nearby_bikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each station the three nearest others that have bikes."""
    reads = materialize(snap.readings(station_records(spark, tables_dir)))
    return nearest_with_bikes(positions(snap.directory(reads)), snap.latest_levels(reads), 3)


def station_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly rentals of each station on the feed's last day, as forecast from the earlier days, and actual."""
    return forecast_last_day(materialize(reports.hourly(flow_rows(spark, tables_dir))))


def station_feed_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly data-quality counts of the snapshot feed."""
    return reports.feed_quality(snap.with_reject_reason(station_records(spark, tables_dir)))


def station_change_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows with any rental or return, published as keyed JSON messages beside the hourly table.

    Both outputs get the same rows (capacity baseline, warm-up times excluded). The messages go
    to a change topic; offline the topic is a Parquet folder with Kafka's ``key``/``value``
    columns. Returns one row per message with its key and value as text.
    """
    changed = flow_rows(spark, tables_dir, "capacity").filter(messages.changed(["rent_cnt", "return_cnt"]))
    hourly = spark.table(write_flow_table(spark, changed, "station_change_feed"))
    feed = messages.keyed_json(hourly, ["stt_id", "ymd", "hh"], messages.CHANGE_VALUE_FIELDS)
    messages.publish(feed, run_folder(spark, "station_change_topic"))
    return feed.select("stt_id", "crt_dttm", "key", "value")


def typed_rows(spark: SparkSession, ddl: str, rows: list[tuple]) -> DataFrame:
    """A typed table from literal rows, or an empty one with the declared schema (a state seed)."""
    return spark.createDataFrame(rows, ddl)


# Seeds of the two stateful jobs: increment totals and remembered station levels.
TOTALS_SEED_DDL = "STT_ID STRING, BASE_DT STRING, RENT_CNT INT, RETURN_CNT INT"
LEVELS_SEED_DDL = "stt_id STRING, lst_prk_cnt INT"
# The sample table of literal people rows.
SAMPLE_PEOPLE_DDL = "NAME STRING, AGE INT, MARRIAGE BOOLEAN"
SAMPLE_PEOPLE_ROWS = [("Alice", 30, True), ("Bob", 25, False)]


def typed_rows_seed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sample people rows; the empty seeds of the stateful jobs share the same builder."""
    configure(spark)
    return typed_rows(spark, SAMPLE_PEOPLE_DDL, SAMPLE_PEOPLE_ROWS)
