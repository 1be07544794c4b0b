"""Jobs over the job-postings batch tables (``postings``, ``job_skills``)."""

from __future__ import annotations

import zlib

from pyspark.sql import DataFrame, SparkSession

from velostream.operators import layout, pay
from velostream.operators import postings as ops
from velostream.operators import skills
from velostream.session import configure, run_folder, unique_name
from velostream.sinks.tables import create_external_table
from velostream.sources.catalog import read_table
from velostream.sources.messages import table_path


def _postings(spark: SparkSession, tables_dir: str) -> DataFrame:
    configure(spark)
    return spark.read.parquet(table_path(tables_dir, "postings"))


def _skills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, "job_skills"))


def skill_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills ranked by the number of full-time posting rows that ask for them."""
    return ops.skill_demand(_postings(spark, tables_dir), _skills(spark, tables_dir))


def skill_demand_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The skill-demand ranking written as SQL over session views."""
    p, s = unique_name("postings"), unique_name("job_skills")
    _postings(spark, tables_dir).createOrReplaceTempView(p)
    _skills(spark, tables_dir).createOrReplaceTempView(s)
    return ops.skill_demand_sql(spark, p, s)


def skill_demand_top20(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most demanded skills among full-time postings."""
    return ops.top_skills(skill_demand(spark, tables_dir), 20)


def skill_demand_distinct_jobs_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct full-time jobs per skill."""
    return ops.distinct_jobs_per_skill(_postings(spark, tables_dir), _skills(spark, tables_dir))


def skill_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skills that jobs ask for together, and how much more often than by chance."""
    configure(spark)
    return skills.skill_pairs(_skills(spark, tables_dir))


def skill_pay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median yearly pay per skill, experience level and currency."""
    return skills.skill_pay(_postings(spark, tables_dir), _skills(spark, tables_dir))


def posting_pay_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stated and expected yearly pay in USD of every job, learned from the jobs that state theirs."""
    return pay.pay_estimates(_postings(spark, tables_dir), _skills(spark, tables_dir))


def postings_full_time_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postings whose displayed work type is exactly Full-time, and all postings."""
    return ops.full_time_count(_postings(spark, tables_dir))


def postings_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One posting row per job id, all columns kept."""
    return ops.dedup(_postings(spark, tables_dir))


def job_skills_orphans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Skill rows whose job id has no posting."""
    return ops.orphan_skills(_postings(spark, tables_dir), _skills(spark, tables_dir))


def postings_cluster_by_job(spark: SparkSession, tables_dir: str, n: int = 6) -> DataFrame:
    """Postings rewritten hash-partitioned by job id into ``n`` partitions, labelled ``part_no``."""
    out = run_folder(spark, "postings_cluster_by_job")
    layout.cluster_by_key(_postings(spark, tables_dir), n, "job_id").write.parquet(out)
    return spark.read.parquet(out).select("job_id", "company_id", "work_type", "part_no")


def postings_external_table(spark: SparkSession, tables_dir: str, database: str = "jobs") -> DataFrame:
    """Postings registered as an external Parquet table in ``database`` and read back by name.

    The table lies over the postings where they are, and its name follows from their place: the
    database and the table are created only if absent, and a second run changes nothing.
    """
    postings, location = _postings(spark, tables_dir), table_path(tables_dir, "postings")
    name = f"postings_{zlib.crc32(location.encode()):08x}"
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in postings.schema.fields)
    create_external_table(spark, f"{database}.{name}", ddl, location)
    return read_table(spark, name, database)
