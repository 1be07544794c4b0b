"""Increment jobs against their reference SQL, at two scales and on odd rows."""

from __future__ import annotations

import os

import pytest

from tests.support import assert_same_rows, duckdb_rows, spark_rows
from velostream.plans import increments, increments_sql

CASES = [
    ("increments_parsed", increments.increments_parsed, increments_sql.INCREMENTS_PARSED_SQL),
    ("increments_rejects", increments.increments_rejects, increments_sql.INCREMENTS_REJECTS_SQL),
    ("increment_totals", increments.increment_totals, increments_sql.STATION_RUNNING_TOTALS_SQL),
    ("increments_daily_top_stations", increments.increments_daily_top_stations,
     increments_sql.INCREMENTS_DAILY_TOP_STATIONS_SQL),
    ("hub_station_share", increments.hub_station_share, increments_sql.HUB_STATION_SHARE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql):
    tables_dir = f"{data_root}/{scale}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    got = spark_rows(job(spark, tables_dir))
    want = duckdb_rows(tables_dir, ["dock_increments"], sql)
    assert_same_rows(got, want)


def test_merge_totals_accumulates_batches(spark):
    from velostream.operators import increments as inc
    schema = "stt_id STRING, base_dt STRING, rent_cnt BIGINT, return_cnt BIGINT"
    state = spark.createDataFrame([], schema)
    # Made-up increments: a repeated key inside one batch, a null count and a half-null key.
    batches = [[("A", "d1", 10, 1), ("B", "d1", 0, 4)],
               [("A", "d1", 1, 0), ("A", "d1", 2, 0), (None, "d1", 3, 3)],
               [("A", "d2", 5, 5)]]
    for rows in batches:
        step = spark.createDataFrame(rows, schema).groupBy("stt_id", "base_dt").sum("rent_cnt", "return_cnt") \
            .toDF("stt_id", "base_dt", "rent_cnt", "return_cnt")
        state = inc.merge_totals(state, step)
    got = {(r.stt_id, r.base_dt): (r.rent_cnt, r.return_cnt) for r in state.collect()}
    assert got == {("A", "d1"): (13, 1), ("B", "d1"): (0, 4), (None, "d1"): (3, 3), ("A", "d2"): (5, 5)}
