"""Reports on stations and skills, against reference SQL and on small built rows."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, duckdb_rows, spark_rows
from velostream.operators import forecast, nearby, skills
from velostream.plans import postings, postings_sql, stations, stations_sql


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reports_equal_reference_sql(spark, data_root, scale):
    folder = f"{data_root}/{scale}"
    for job, tables, sql in ((stations.network_availability, ["station_feed"], stations_sql.NETWORK_AVAILABILITY_SQL),
                             (postings.skill_pairs, ["job_skills"], postings_sql.SKILL_PAIRS_SQL),
                             (postings.skill_pay, ["postings", "job_skills"], postings_sql.SKILL_PAY_SQL)):
        assert_same_rows(spark_rows(job(spark, folder)), duckdb_rows(folder, tables, sql))
    near = stations.station_nearby_bikes(spark, folder).withColumn("distance_m", F.round("distance_m", 3))
    assert_same_rows(spark_rows(near), duckdb_rows(folder, ["station_feed"], stations_sql.STATION_NEARBY_BIKES_SQL))


def test_nearest_across_the_date_line_and_the_pole(spark):
    places = [("A", 0.0, 179.999), ("B", 0.0, -179.999), ("C", 0.0, 179.99), ("D", 89.9, 10.0), ("E", 89.9, -170.0), ("F", 0.0, 0.0),
              *((f"G{k}", 50.0, 8.0) for k in range(9))]  # nine at one position
    levels = [(p[0], 0 if p[0] == "C" else 5) for p in places]
    got = nearby.nearest_with_bikes(spark.createDataFrame(places, "stt_id string, lat double, lon double"),
                                    spark.createDataFrame(levels, "stt_id string, lst_prk_cnt int"), 3).collect()
    near = {}
    for r in sorted(got, key=lambda r: r["rank"]):
        near.setdefault(r.stt_id, []).append(r.near_stt_id)
    assert near["A"][0] == "B" and near["B"][0] == "A" and near["C"][:2] == ["A", "B"] and near["D"][0] == "E"
    assert near["G0"] == ["G1", "G2", "G3"] and near["G8"] == ["G0", "G1", "G2"] and near["E"] == ["D", "G0", "G1"]
    assert {len(x) for x in near.values()} == {3}


def test_positions_that_are_no_numbers(spark):
    rows = [("a", "37.5", "127"), ("b", "37.5f", "127"), ("c", "NaN", "1"), ("d", None, "1"), ("e", "91", "1"), ("f", " -9e1 ", "-180")]
    found = nearby.positions(spark.createDataFrame(rows, "stt_id string, stt_lttd string, stt_lgtd string"))
    assert {tuple(r) for r in found.collect()} == {("a", 37.5, 127.0), ("f", -90.0, -180.0)}


def test_a_job_with_very_many_skills(spark, monkeypatch):
    monkeypatch.setattr(skills, "BLOCK_SKILLS", 7)
    rows = spark.range(60).selectExpr("1L AS job_id", "concat('s', id) AS skill_abr").union(spark.sql("SELECT 2L, 's1'"))
    got = skills.skill_pairs(rows).collect()
    assert len(got) == 60 * 59 // 2 and {r.n_jobs for r in got} == {1}


def test_forecast_ignores_the_last_day(spark, small):
    hourly = stations.station_hourly_flow(spark, f"{small}/../sf0.01").select("stt_id", "ymd", "hh", "rent_cnt").toPandas()
    last = hourly.ymd.max()
    other = hourly.copy()
    other.loc[other.ymd == last, "rent_cnt"] = 1000
    first, second = (forecast.forecast_last_day(spark.createDataFrame(x)).toPandas().set_index(["stt_id", "hh"]).sort_index() for x in (hourly, other))
    assert len(first) == (hourly.ymd == last).sum() and (first.forecast == second.forecast).all() and (first.forecast >= 0).all()
    history = hourly[hourly.ymd < last]
    mean = first.index.get_level_values(0).map(history.groupby("stt_id").rent_cnt.mean()).fillna(history.rent_cnt.mean())
    assert (first.forecast - first.rent_cnt).abs().mean() <= 1.1 * abs(first.rent_cnt - mean).mean()
    assert forecast.forecast_last_day(spark.createDataFrame(history[history.ymd == history.ymd.min()])).count() == 0
