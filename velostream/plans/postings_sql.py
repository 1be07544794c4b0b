"""Reference SQL (DuckDB dialect) for the postings jobs (views ``postings``, ``job_skills``)."""

SKILL_DEMAND_REFERENCE_SQL = """
SELECT s.skill_abr, count(*) AS cnt_job_id
FROM postings p JOIN job_skills s ON p.job_id = s.job_id
WHERE upper(p.work_type) IN ('FULL-TIME', 'FULL_TIME')
GROUP BY s.skill_abr"""

SKILL_DEMAND_TOP20_SQL = """
SELECT CAST(row_number() OVER (ORDER BY cnt_job_id DESC, skill_abr) AS INTEGER) AS rank, skill_abr, cnt_job_id
FROM (""" + SKILL_DEMAND_REFERENCE_SQL + """)
QUALIFY rank <= 20"""

SKILL_DEMAND_DISTINCT_JOBS_SQL = """
SELECT s.skill_abr, count(DISTINCT s.job_id) AS approx_jobs
FROM postings p JOIN job_skills s ON p.job_id = s.job_id
WHERE upper(p.work_type) IN ('FULL-TIME', 'FULL_TIME')
GROUP BY s.skill_abr"""

POSTINGS_FULL_TIME_COUNT_SQL = """
SELECT count(*) FILTER (WHERE formatted_work_type = 'Full-time') AS n_postings, count(*) AS n_rows
FROM postings"""

POSTINGS_DEDUP_SQL = """
SELECT DISTINCT job_id, company_id, title, work_type, listed_time FROM postings"""

JOB_SKILLS_ORPHANS_SQL = """
SELECT job_id, skill_abr, count(*) AS n_rows FROM job_skills
WHERE job_id NOT IN (SELECT job_id FROM postings) GROUP BY ALL"""


SKILL_PAIRS_SQL = """
WITH asked AS (SELECT DISTINCT job_id, skill_abr FROM job_skills),
     per_skill AS (SELECT skill_abr, count(*) AS n FROM asked GROUP BY skill_abr),
     pair AS (SELECT a.skill_abr AS skill_a, b.skill_abr AS skill_b, count(*) AS n_jobs
              FROM asked a JOIN asked b ON a.job_id = b.job_id AND a.skill_abr < b.skill_abr GROUP BY ALL)
SELECT skill_a, skill_b, n_jobs, n_jobs * (SELECT count(DISTINCT job_id) FROM asked) / (x.n * y.n) AS lift
FROM pair JOIN per_skill x ON x.skill_abr = skill_a JOIN per_skill y ON y.skill_abr = skill_b"""

SKILL_PAY_SQL = """
WITH paid AS (
  SELECT DISTINCT job_id, formatted_experience_level, currency,
         coalesce(med_salary, (min_salary + max_salary) / 2)
         * CASE pay_period WHEN 'YEARLY' THEN 1 WHEN 'MONTHLY' THEN 12 WHEN 'WEEKLY' THEN 52 WHEN 'HOURLY' THEN 2080 END AS pay
  FROM postings)
SELECT skill_abr, formatted_experience_level, currency, count(*) AS n_jobs, median(pay) AS median_pay
FROM (SELECT DISTINCT job_id, skill_abr FROM job_skills) JOIN paid USING (job_id)
WHERE pay IS NOT NULL GROUP BY ALL"""
