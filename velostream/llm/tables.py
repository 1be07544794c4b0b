"""Shared steps of the corpus jobs: reading a table, and keeping a result that is used twice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from velostream.session import configure, run_folder

BLANKS = " \t\n\x0b\x0c\r"  # the characters between words: x20 and x09 to x0D


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{tables_dir}/{name}.parquet")


def written(frame: DataFrame, job: str) -> DataFrame:
    """Write a frame as Parquet in the shared checkpoint folder and read it back.

    It cuts the lineage, is computed once however often it is read, and survives lost executors.
    """
    folder = run_folder(frame.sparkSession, job)
    frame.write.parquet(folder)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder)


def words(text: Column) -> Column:
    """The words of a text: runs of anything but the characters in BLANKS; a null text has none."""
    bare = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))
