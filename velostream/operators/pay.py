"""Expected yearly pay of job postings, most of which state none."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostream.operators.skills import yearly_pay

CURRENCY = "USD"
TRAITS = ["formatted_experience_level", "work_type", "location", "company_id", "title"]
PRIOR_JOBS = 20  # a group of so many paid jobs counts half of what a very large one does
SCALE = 10_000  # pay is summed up as whole parts of its logarithm, which can be taken off again exactly


def pay_estimates(postings: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Stated and expected yearly pay of each job.

    The estimate is a weighted mean of the typical pay of all other jobs and of each group of jobs that
    share the job's level, kind of work, place, company, title or one of its skills. A group weighs more
    the more paid jobs it has and the less their pay differs, so traits that say nothing about pay hardly
    count. The job's own pay is taken off all sums first, and its estimate doesn't depend on it. Typical
    pay is the geometric mean, which a few very high salaries hardly move. Estimates are null only if no
    other job states its pay.
    """
    stated = F.when(F.col("currency") == CURRENCY, yearly_pay())
    jobs = (postings.dropDuplicates(["job_id"]).select("job_id", stated.alias("yearly_pay"), *TRAITS)
            .withColumn("log_pay", F.when(F.col("yearly_pay").isNotNull(),
                                          F.round(F.ln(F.greatest("yearly_pay", F.lit(1.0))) * SCALE).cast("bigint"))))
    overall = jobs.select(*_sums("all"))
    jobs = _without_own(jobs.join(F.broadcast(overall)), "all")  # a single row
    traits = F.array(*(F.xxhash64(F.lit(name), F.col(name)) for name in TRAITS))
    rows = jobs.select("job_id", "log_pay", "spread_all", F.explode(traits).alias("group"))
    asked = job_skills.select("job_id", F.xxhash64(F.lit("skill"), "skill_abr").alias("group")).distinct()
    rows = rows.unionByName(asked.join(jobs.select("job_id", "log_pay", "spread_all"), "job_id"))

    groups = rows.groupBy("group").agg(*_sums("group")).filter("n_group > 0")
    others = _without_own(rows.join(groups, "group"), "group").filter("n_group > 0")
    # The spread of a small group is mostly that of all jobs; 1 is far below any real spread.
    share = F.col("n_group") / (F.col("n_group") + PRIOR_JOBS)
    spread = share * F.col("spread_group") + (1 - share) * F.col("spread_all")
    weighed = others.withColumn("weight", share * F.pow((F.col("spread_all") + 1) / (spread + 1), F.lit(2)))
    known = weighed.groupBy("job_id").agg(F.sum("weight").alias("weight"), F.sum(F.col("weight") * F.col("mean_group")).alias("sum"))
    estimate = (F.col("mean_all") + F.coalesce("sum", F.lit(0.0))) / (1 + F.coalesce("weight", F.lit(0.0)))
    return jobs.join(known, "job_id", "left").select("job_id", "yearly_pay", F.exp(estimate / SCALE).alias("estimate"))


def _sums(name: str) -> list[Column]:
    pay = F.col("log_pay")
    return [F.count(pay).alias(f"n_{name}"), F.coalesce(F.sum(pay), F.lit(0)).alias(f"total_{name}"),
            F.coalesce(F.sum((pay * pay).cast("decimal(28,0)")), F.lit(0)).alias(f"squares_{name}")]


def _without_own(rows: DataFrame, name: str) -> DataFrame:
    """Number, mean and variance of the pay in ``name``'s sums without the row's own; null where none is left."""
    own = F.coalesce("log_pay", F.lit(0))
    n = F.col(f"n_{name}") - F.col("log_pay").isNotNull().cast("int")
    mean = F.when(n > 0, (F.col(f"total_{name}") - own) / n)
    squares = F.when(n > 0, (F.col(f"squares_{name}") - (own * own).cast("decimal(28,0)")).cast("double") / n)
    return (rows.withColumns({f"mean_{name}": mean, f"spread_{name}": F.greatest(squares - mean * mean, F.lit(0.0)), f"n_{name}": n})
            .drop(f"total_{name}", f"squares_{name}"))
