"""Postings jobs against their reference SQL, and the laws of the layout jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, duckdb_rows, spark_rows
from velostream.plans import postings, postings_sql

SCALES = ["sf0.001", "sf0.01", "odd"]


def _dir(data_root, scale):
    d = f"{data_root}/{scale}"
    if not os.path.isdir(d):
        pytest.skip(f"no {scale} tables")
    return d


def _sql(d, sql):
    return duckdb_rows(d, ["postings", "job_skills"], sql)


@pytest.mark.parametrize("scale", SCALES)
def test_skill_demand_both_forms(spark, data_root, scale):
    d = _dir(data_root, scale)
    want = _sql(d, postings_sql.SKILL_DEMAND_REFERENCE_SQL)
    for job in (postings.skill_demand, postings.skill_demand_sql):
        df = job(spark, d)
        rows = df.collect()
        counts = [r.cnt_job_id for r in rows]
        assert counts == sorted(counts, reverse=True)
        assert_same_rows(spark_rows(df), want)


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("job,sql", [
    (postings.skill_demand_top20, postings_sql.SKILL_DEMAND_TOP20_SQL),
    (postings.postings_full_time_count, postings_sql.POSTINGS_FULL_TIME_COUNT_SQL),
    (postings.job_skills_orphans, postings_sql.JOB_SKILLS_ORPHANS_SQL),
], ids=["top20", "full_time_count", "orphans"])
def test_matches_reference_sql(spark, data_root, scale, job, sql):
    d = _dir(data_root, scale)
    assert_same_rows(spark_rows(job(spark, d)), _sql(d, sql))


@pytest.mark.parametrize("scale", SCALES)
def test_dedup_keeps_one_row_per_job(spark, data_root, scale):
    d = _dir(data_root, scale)
    df = postings.postings_dedup(spark, d)
    assert len(df.columns) == 28
    got = spark_rows(df.select("job_id", "company_id", "title", "work_type", "listed_time"))
    assert_same_rows(got, _sql(d, postings_sql.POSTINGS_DEDUP_SQL))


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_jobs_estimate(spark, data_root, scale):
    d = _dir(data_root, scale)
    got = dict(postings.skill_demand_distinct_jobs_approx(spark, d).collect())
    want = dict(_sql(d, postings_sql.SKILL_DEMAND_DISTINCT_JOBS_SQL))
    assert got.keys() == want.keys()
    for k, v in want.items():
        assert abs(got[k] - v) <= 0.05 * v


def test_cluster_by_job_laws(spark, medium):
    df = postings.postings_cluster_by_job(spark, medium, 6)
    src = spark.read.parquet(f"{medium}/postings.parquet")
    assert df.count() == src.count()
    assert df.select("part_no").distinct().count() <= 6
    assert df.groupBy("job_id").agg(F.count_distinct("part_no").alias("n")).filter("n > 1").count() == 0
    cols = ["job_id", "company_id", "work_type"]
    assert df.select(*cols).exceptAll(src.select(*cols)).count() == 0


def test_external_table_reads_back(spark, medium):
    df = postings.postings_external_table(spark, medium)
    src = spark.read.parquet(f"{medium}/postings.parquet")
    assert df.columns == src.columns
    assert df.exceptAll(src).count() == 0 and src.exceptAll(df).count() == 0
    assert df.select("JOB_ID").count() == src.count()


def test_external_table_second_run_changes_nothing(spark, medium):
    postings.postings_external_table(spark, medium)
    tables, database = spark.catalog.listTables("jobs"), spark.catalog.currentDatabase()
    again = postings.postings_external_table(spark, medium)
    assert spark.catalog.listTables("jobs") == tables
    assert spark.catalog.currentDatabase() == database == "default"
    assert again.count() == spark.read.parquet(f"{medium}/postings.parquet").count()
