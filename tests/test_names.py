"""Name and sighting jobs against their reference SQL, plus an approximate-distinct bound."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, duckdb_rows, spark_rows
from velostream.operators import names as ops
from velostream.plans import names, names_sql

CASES = [
    ("name_explode", names.name_explode, names_sql.NAME_EXPLODE_SQL, "name_feed"),
    ("people_explode", names.people_explode, names_sql.PEOPLE_EXPLODE_SQL, "people_feed"),
    ("name_running_count", names.name_running_count, names_sql.NAME_RUNNING_COUNT_SQL, "name_feed"),
    ("name_window_count", names.name_window_count, names_sql.NAME_WINDOW_COUNT_SQL, "name_feed"),
    ("name_window_top3", names.name_window_top3, names_sql.NAME_WINDOW_TOP3_SQL, "name_feed"),
    ("name_feed_lateness_report", names.name_feed_lateness_report,
     names_sql.NAME_FEED_LATENESS_REPORT_SQL, "name_feed"),
    ("people_window_count_complete", names.people_window_count_complete,
     names_sql.PEOPLE_WINDOW_COUNT_COMPLETE_SQL, "people_feed"),
    ("people_watermark_count", names.people_watermark_count, names_sql.PEOPLE_WATERMARK_COUNT_SQL, "people_feed"),
    ("people_watermark_late_drops", names.people_watermark_late_drops,
     names_sql.PEOPLE_WATERMARK_LATE_DROPS_SQL, "people_feed"),
]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,table", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, scale, name, job, sql, table):
    tables_dir = f"{data_root}/{scale}"
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {scale} tables")
    got = spark_rows(job(spark, tables_dir))
    want = duckdb_rows(tables_dir, [table], sql)
    assert_same_rows(got, want)


def test_distinct_estimate_within_five_percent(spark, medium):
    est = names.name_window_distinct_approx(spark, medium)
    exact = (ops.explode_names(spark.read.parquet(f"{medium}/name_feed.parquet"))
             .filter(F.col("EVN_TS").isNotNull() & F.col("NAME").isNotNull())
             .groupBy(F.window("EVN_TS", "5 minutes").start.alias("window_start"))
             .agg(F.count_distinct("NAME").alias("exact"), F.count("*").alias("occ")))
    rows = est.join(exact, "window_start").collect()
    assert rows and len(rows) == est.count() == exact.count()
    for r in rows:
        assert r.occurrences == r.occ
        assert abs(r.approx_distinct - r.exact) <= 0.05 * r.exact
