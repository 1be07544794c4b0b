"""Station-feed jobs against their reference SQL, at two scales and on odd rows."""

from __future__ import annotations

import math
import os

import pytest

from tests.support import assert_same_rows, duckdb_rows, spark_rows
from velostream.plans import increments, increments_sql, stations, stations_sql

CASES = [
    ("station_readings_parsed", stations.station_readings_parsed, stations_sql.STATION_READINGS_SQL),
    ("station_reading_rejects", stations.station_reading_rejects, stations_sql.STATION_REJECTS_SQL),
    ("feed_snapshot_times", stations.feed_snapshot_times, stations_sql.FEED_SNAPSHOT_TIMES_SQL),
    ("feed_outage_segments", stations.feed_outage_segments, stations_sql.FEED_OUTAGE_SEGMENTS_SQL),
    ("station_previous_level", stations.station_previous_level, stations_sql.STATION_PREVIOUS_LEVEL_SQL),
    ("station_flow", stations.station_flow, stations_sql.STATION_FLOW_SQL),
    ("station_flow_capacity", stations.station_flow_capacity, stations_sql.STATION_FLOW_CAPACITY_SQL),
    ("station_latest_level", stations.station_latest_level, stations_sql.STATION_LATEST_LEVEL_SQL),
    ("station_directory", stations.station_directory, stations_sql.STATION_DIRECTORY_SQL),
    ("station_flow_state", stations.station_flow_state, stations_sql.STATION_FLOW_STATE_SQL),
    ("station_hourly_flow", stations.station_hourly_flow, stations_sql.STATION_HOURLY_FLOW_SQL),
    ("station_daily_top_rentals", stations.station_daily_top_rentals, stations_sql.STATION_DAILY_TOP_RENTALS_SQL),
    ("station_net_imbalance", stations.station_net_imbalance, stations_sql.STATION_NET_IMBALANCE_SQL),
    ("network_daily_flow", stations.network_daily_flow, stations_sql.NETWORK_DAILY_FLOW_SQL),
    ("station_rentals_hour_of_day", stations.station_rentals_hour_of_day,
     stations_sql.STATION_RENTALS_HOUR_OF_DAY_SQL),
    ("station_occupancy_hourly", stations.station_occupancy_hourly, stations_sql.STATION_OCCUPANCY_HOURLY_SQL),
    ("station_feed_quality", stations.station_feed_quality, stations_sql.STATION_FEED_QUALITY_SQL),
    ("station_empty_full_time", stations.station_empty_full_time, stations_sql.STATION_EMPTY_FULL_TIME_SQL),
    ("station_rebalancing_candidates", stations.station_rebalancing_candidates,
     stations_sql.STATION_REBALANCING_CANDIDATES_SQL),
    ("station_capacity_changes", stations.station_capacity_changes, stations_sql.STATION_CAPACITY_CHANGES_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql):
    tables_dir = f"{data_root}/{scale}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    got = spark_rows(job(spark, tables_dir))
    want = duckdb_rows(tables_dir, ["station_feed"], sql)
    assert_same_rows(got, want)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_flow_vs_increments(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    sql = increments_sql.station_flow_vs_increments_sql(stations_sql.ZERO_FLOW_WITH)
    got = spark_rows(increments.station_flow_vs_increments(spark, tables_dir))
    assert_same_rows(got, duckdb_rows(tables_dir, ["station_feed", "dock_increments"], sql))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_hourly_quantiles_are_within_rank_error(spark, data_root, scale):
    tables_dir = f"{data_root}/{scale}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    hourly = stations.station_hourly_flow(spark, tables_dir).toPandas()
    got = stations.station_hourly_rentals_quantiles(spark, tables_dir).toPandas().set_index("stt_id")
    assert set(got.index) == set(hourly.stt_id)
    for sid, grp in hourly.groupby("stt_id"):
        values = sorted(grp.rent_cnt)
        n = len(values)
        assert got.loc[sid, "n_hours"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90")]:
            target = math.ceil(q * n)
            v = got.loc[sid, col]
            assert v in values
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= 0.01 * n
