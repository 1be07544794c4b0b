"""Job postings and their skills: demand rankings, deduplication and key clustering.

A posting is full-time when its ``work_type`` upper-cased is ``FULL-TIME`` or ``FULL_TIME``
(``full_time`` and ``Full-Time`` match; a leading blank or null does not).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Upper-cased work types that count as full-time.
FULL_TIME_TYPES = ["FULL-TIME", "FULL_TIME"]


def is_full_time(work_type: Column) -> Column:
    return F.upper(work_type).isin(*FULL_TIME_TYPES)


def skill_demand(postings: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Joined (full-time posting row, skill row) pairs per skill, most demanded first.

    Both sides are reduced before the join: posting rows to a count per job, skill rows to a
    count per (job, skill). A job's pairs for a skill are then the product of the two counts, so
    repeated rows never multiply inside the shuffle and the join carries one row per key.
    """
    jobs = (postings.filter(is_full_time(F.col("work_type")))
            .groupBy("job_id").agg(F.count("*").alias("_posting_rows")))
    skills = job_skills.groupBy("job_id", "skill_abr").agg(F.count("*").alias("_skill_rows"))
    pairs = skills.join(jobs, "job_id")
    return (pairs.groupBy("skill_abr")
            .agg(F.sum(F.col("_posting_rows") * F.col("_skill_rows")).cast("bigint").alias("cnt_job_id"))
            .orderBy(F.desc("cnt_job_id")))


# The same ranking stated in SQL over two named views (see :func:`skill_demand_sql`).
SKILL_DEMAND_SQL = """
SELECT s.skill_abr, count(*) AS cnt_job_id
FROM {postings} p JOIN {job_skills} s ON p.job_id = s.job_id
WHERE upper(p.work_type) IN ('FULL-TIME', 'FULL_TIME')
GROUP BY s.skill_abr
ORDER BY cnt_job_id DESC
"""


def skill_demand_sql(spark, postings_view: str, job_skills_view: str) -> DataFrame:
    """The skill-demand ranking written as SQL over session views."""
    return spark.sql(SKILL_DEMAND_SQL.format(postings=postings_view, job_skills=job_skills_view))


def top_skills(demand: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most demanded skills (ties by skill code), ranked from 1.

    ``orderBy().limit()`` plans a per-task top-n merged on one task, so only ``n`` rows per task
    move; numbering the at most ``n`` survivors is then trivial.
    """
    top = demand.orderBy(F.desc("cnt_job_id"), F.asc("skill_abr")).limit(n)
    w = Window.orderBy(F.desc("cnt_job_id"), F.asc("skill_abr"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "skill_abr", "cnt_job_id")


def distinct_jobs_per_skill(postings: DataFrame, job_skills: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct full-time jobs per skill (repeats do not inflate it)."""
    jobs = postings.filter(is_full_time(F.col("work_type"))).select("job_id").distinct()
    pairs = job_skills.select("job_id", "skill_abr").distinct().join(jobs, "job_id")
    return pairs.groupBy("skill_abr").agg(F.approx_count_distinct("job_id", rsd).alias("approx_jobs"))


def full_time_count(postings: DataFrame) -> DataFrame:
    """Rows whose displayed work type is exactly ``Full-time``, and all rows."""
    return postings.agg(F.count(F.when(F.col("formatted_work_type") == "Full-time", 1)).alias("n_postings"),
                        F.count("*").alias("n_rows"))


def dedup(postings: DataFrame) -> DataFrame:
    """One row per job id (repeated rows are identical copies, so any one serves)."""
    return postings.dropDuplicates(["job_id"])


def orphan_skills(postings: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Distinct (job, skill) pairs whose job has no posting, with how often each pair occurs."""
    pairs = job_skills.groupBy("job_id", "skill_abr").agg(F.count("*").alias("n_rows"))
    return pairs.join(postings.select("job_id").distinct(), "job_id", "left_anti")


def jobs_per_company(postings: DataFrame) -> DataFrame:
    """Distinct jobs and distinct full-time jobs per company (null company excluded)."""
    per_job = (postings.filter(F.col("company_id").isNotNull())
               .groupBy("company_id", "job_id")
               .agg(F.max(F.coalesce(is_full_time(F.col("work_type")), F.lit(False)).cast("int")).alias("_ft")))
    return per_job.groupBy("company_id").agg(F.count("*").alias("n_jobs"),
                                             F.sum("_ft").cast("bigint").alias("n_full_time"))


def with_company(jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """Attach each company's profile (one row per company id; text id matched to the number)."""
    profile = (companies.filter(F.col("company_id").isNotNull())
               .groupBy("company_id")
               .agg(F.first(F.struct("name", "company_size", "state", "country")).alias("c")))
    j = jobs.join(profile, jobs["company_id"].cast("string") == profile["company_id"], "left")
    return j.select(jobs["company_id"], "c.name", "c.company_size", "c.state", "c.country", "n_jobs", "n_full_time")
