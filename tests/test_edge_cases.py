"""Inputs at the edge: folders of part files, other time zones, replays, odd JSON, extreme levels."""

import datetime
import os
import time
import uuid

from pyspark.sql import functions as F

from velostream.functions.json import member, object_ok, parse_object, parse_schema, parsed_once
from velostream.functions.numbers import signed_split
from velostream.operators.postings import jobs_per_company
from velostream.plans import streams, tables
from velostream.plans.stations import flow_rows, write_flow_table
from velostream.sources.messages import read_messages, table_path
from velostream.streaming import persons


def test_streams_read_folders_of_part_files(spark, small, scratch):
    folder = f"{scratch}/parts-{uuid.uuid4().hex[:8]}"
    spark.read.parquet(table_path(small, "dock_increments")).repartition(3).write.parquet(table_path(folder, "dock_increments"))
    as_set = lambda rows: sorted(map(str, rows.collect()))
    from_parts = as_set(streams.station_running_totals(spark, folder))
    assert from_parts and from_parts == as_set(streams.station_running_totals(spark, small))


def test_backfill_keeps_other_hours_whatever_the_local_time_zone(spark, small, scratch):
    rows = flow_rows(spark, small).cache()
    name = write_flow_table(spark, rows.withColumn("rent_cnt", F.lit(-1)), "backfill_zone")
    zone = os.environ.get("TZ")
    os.environ["TZ"] = "Asia/Seoul"
    time.tzset()
    try:
        start = rows.agg(F.date_trunc("hour", F.min("crt_dttm"))).first()[0] + datetime.timedelta(hours=3)
        tables.backfill(spark, small, name, start, start + datetime.timedelta(hours=2), f"{scratch}/{uuid.uuid4().hex}")
        inside = (F.col("crt_dttm") >= F.lit(start)) & (F.col("crt_dttm") < F.lit(start + datetime.timedelta(hours=2)))
        after = spark.table(name)
        assert after.filter(inside).count() == rows.filter(inside).count() > 0
        assert after.filter(inside & (F.col("rent_cnt") < 0)).isEmpty()
        assert after.filter(~inside & (F.col("rent_cnt") == -1)).count() == rows.filter(~inside).count()
    finally:
        os.environ.pop("TZ") if zone is None else os.environ.update(TZ=zone)
        time.tzset()
        rows.unpersist()


def test_a_replayed_person_batch_replaces_its_unregistered_files(spark, small, scratch):
    root = f"{scratch}/persons-{uuid.uuid4().hex[:8]}"
    name = f"people_{uuid.uuid4().hex[:8]}.persons"
    persons.create_person_table(spark, name, f"{root}/table")
    # Some values are broken for the test, so that there are rejects.
    batch = read_messages(spark, table_path(small, "person_feed")).withColumn(
        "value", F.when(F.col("offset") % 9 == 0, F.lit(b"x")).otherwise(F.col("value")))
    persons.ingest_batch(batch, 4, name, f"{root}/rejects")
    once, refused = spark.table(name).count(), spark.read.parquet(f"{root}/rejects").count()
    spark.sql(f"ALTER TABLE {name} DROP PARTITION (epoch_id=4)")  # the files of an external table stay
    persons.ingest_batch(batch, 4, name, f"{root}/rejects")
    assert spark.table(name).count() == once > 0 and spark.read.parquet(f"{root}/rejects").count() == refused


def test_only_one_whole_object_is_valid_json(spark):
    texts = ['{"a":"1"}', ' {"a":1} ', "{}", '{"a":1}xyz', '{"a":1} {"a":2}', '{"a":1},{"a":2}', '{"a":1', '{"a":"1', "[1]", "5", "", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string").select("n", parsed_once(
        parse_object(F.col("t"), ["a"]).alias("p"), parse_schema(F.col("t"), "a STRING, b INT").alias("s")))
    got = {r.n: (r.ok, r.a, r.s) for r in rows.select("n", object_ok(F.col("p")).alias("ok"), member(F.col("p"), "a").alias("a"),
                                                     F.col("s.a").alias("s")).collect()}
    assert [got[k] for k in range(3)] == [(True, "1", "1"), (True, "1", "1"), (True, None, None)]
    assert all(got[k][1:] == (None, None) and not got[k][0] for k in range(3, len(texts)))


def test_extreme_levels_do_not_end_the_job(spark):
    differences = spark.createDataFrame([(-2**31,), (5,), (-5,), (None,)], "d int")
    assert [tuple(r) for r in differences.select(*signed_split(F.col("d"))).collect()] == [(0, 0), (5, 0), (0, 5), (0, 0)]


def test_companies_without_a_work_type_have_no_full_time_jobs(spark):
    rows = spark.createDataFrame([(1, 10, None), (1, 11, None), (2, 12, "FULL_TIME")], "company_id long, job_id long, work_type string")
    assert {tuple(r) for r in jobs_per_company(rows).collect()} == {(1, 2, 0), (2, 1, 1)}
