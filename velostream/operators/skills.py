"""Skills that employers ask for: which of them together, and at what pay."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostream.operators.sequence import running_sum

BLOCK_SKILLS = 300  # of one job that meet each other in one task
PAY_BAND = 5_000  # of yearly pay that one task sorts, for one group
PERIODS_PER_YEAR = {"YEARLY": 1, "MONTHLY": 12, "WEEKLY": 52, "HOURLY": 2080}


def skill_pairs(job_skills: DataFrame) -> DataFrame:
    """Pairs of skills that jobs ask for together: how many jobs, and how much more often than by chance.

    A job's skills are divided into blocks, and each two blocks meet under a key of their own; so a
    job with very many skills is shared between tasks. Nearly all jobs are a single block.
    """
    asked = job_skills.select("job_id", "skill_abr").distinct()
    blocks = asked.groupBy("job_id").agg(F.ceil(F.count("*") / BLOCK_SKILLS).alias("blocks"))
    rows = asked.join(blocks, "job_id").withColumn("block", F.pmod(F.xxhash64("skill_abr"), F.col("blocks")))
    others = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    left = rows.select("job_id", F.col("skill_abr").alias("skill_a"), F.col("block").alias("a"), others.alias("b"))
    right = rows.select("job_id", F.col("skill_abr").alias("skill_b"), F.col("block").alias("b"), others.alias("a"))
    pairs = (left.join(right, ["job_id", "a", "b"]).filter("skill_a < skill_b")
             .groupBy("skill_a", "skill_b").agg(F.count("*").alias("n_jobs")))
    per_skill = asked.groupBy("skill_abr").agg(F.count("*").alias("n"))
    jobs = asked.agg(F.count_distinct("job_id").alias("n"))
    counted = (pairs.join(per_skill.select(F.col("skill_abr").alias("skill_a"), F.col("n").alias("n_a")), "skill_a")
               .join(per_skill.select(F.col("skill_abr").alias("skill_b"), F.col("n").alias("n_b")), "skill_b")
               .join(F.broadcast(jobs)))  # a single row
    lift = F.col("n_jobs").cast("double") * F.col("n") / (F.col("n_a").cast("double") * F.col("n_b"))
    return counted.select("skill_a", "skill_b", "n_jobs", lift.alias("lift"))


def yearly_pay() -> Column:
    """The pay of a posting a year; null where the pay or its period is not stated."""
    times = F.create_map(*(F.lit(x) for item in PERIODS_PER_YEAR.items() for x in item))
    return F.coalesce(F.col("med_salary").cast("double"), (F.col("min_salary") + F.col("max_salary")) / 2) * times[F.col("pay_period")]


def exact_medians(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``n`` rows and the exact median of ``value`` for each group of ``keys``; nulls form their own group.

    Equal values are counted first. The counts are then summed up in order of the values, in bands of
    PAY_BAND, so that no task holds a whole group; the middle values are where the sum passes half.
    """
    counts = (rows.groupBy(F.struct(*keys).alias("group"), value).agg(F.count("*").alias("count"))
              .withColumn("band", F.floor(F.col(value) / PAY_BAND)))
    upto = running_sum(counts, ["group"], value, "count", "upto", "band")
    sizes = counts.groupBy("group").agg(F.sum("count").alias("n"))
    middle = upto.join(sizes, "group").filter(
        (F.col("upto") >= F.floor((F.col("n") + 1) / 2)) & (F.col("upto") - F.col("count") < F.floor(F.col("n") / 2) + 1))
    return (middle.groupBy("group").agg(F.max("n").alias("n"), ((F.min(value) + F.max(value)) / 2).alias("median"))
            .select("group.*", "n", "median"))


def skill_pay(postings: DataFrame, job_skills: DataFrame) -> DataFrame:
    """Jobs and median yearly pay per skill, experience level and currency; each job counts once a skill."""
    paid = (postings.withColumn("pay", yearly_pay()).filter(F.col("pay").isNotNull())
            .select("job_id", "formatted_experience_level", "currency", "pay").dropDuplicates(["job_id"]))
    rows = job_skills.select("job_id", "skill_abr").distinct().join(paid, "job_id")
    keys = ["skill_abr", "formatted_experience_level", "currency"]
    return exact_medians(rows, keys, "pay").select(*keys, F.col("n").alias("n_jobs"), F.col("median").alias("median_pay"))
