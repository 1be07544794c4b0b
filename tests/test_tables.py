"""Laws of the table jobs: registration, compaction, backfill, replay starts and seeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.support import assert_same_rows, spark_rows
from velostream.operators import offsets
from velostream.plans import stations, streams, tables
from velostream.sources.messages import read_messages


def _files_per_partition(df):
    return (df.select("ymd", "hh", F.input_file_name().alias("f")).distinct()
            .groupBy("ymd", "hh").agg(F.count("*").alias("n")))


def test_partition_register_reads_every_row_with_text_partitions(spark, medium):
    got = tables.station_flow_partition_register(spark, medium)
    want = stations.flow_rows(spark, medium).select(*got.columns)
    assert_same_rows(spark_rows(got), spark_rows(want))
    assert dict(got.dtypes)["hh"] == "string"
    assert got.filter(F.length("hh") != 2).count() == 0


def test_compaction_keeps_rows_and_leaves_one_file_per_hour(spark, medium):
    got = tables.station_flow_compaction(spark, medium)
    want = stations.flow_rows(spark, medium).select(*got.columns)
    assert_same_rows(spark_rows(got), spark_rows(want))
    assert _files_per_partition(got).filter("n != 1").count() == 0


def test_backfill_replaces_only_the_range_and_is_idempotent(spark, medium, scratch):
    flows = stations.flow_rows(spark, medium)
    name = stations.write_flow_table(spark, flows, "backfill_test")
    before = spark_rows(spark.table(name))
    first = spark.table(name).agg(F.date_trunc("hour", F.min("crt_dttm"))).collect()[0][0]
    start, end = first + dt.timedelta(hours=2), first + dt.timedelta(hours=5)
    root = f"{scratch}/backfill-versions"
    for _ in range(2):
        tables.backfill(spark, medium, name, start, end, root)
    after = spark_rows(spark.table(name))
    assert_same_rows(after, before)
    in_range = spark.table(name).filter((F.col("crt_dttm") >= F.lit(start)) & (F.col("crt_dttm") < F.lit(end)))
    assert in_range.count() > 0
    assert _files_per_partition(in_range).filter("n != 1").count() == 0


def test_replay_starts(spark, small):
    msgs = read_messages(spark, f"{small}/station_feed.parquet")
    n = msgs.count()

    def read(start):
        return offsets.from_start(msgs, offsets.start_offsets(msgs, start))

    assert read("earliest").count() == n
    assert read("latest").count() == 0
    topic = msgs.select("topic").first()[0]
    start = {(topic, 0): 10, (topic, 1): 10_000_000}
    got = read(start)
    want = msgs.filter(((F.col("partition") == 0) & (F.col("offset") >= 10)) | (~F.col("partition").isin(0, 1)))
    assert got.count() == want.count()
    assert offsets.kafka_starting_offsets(start) == '{"%s": {"0": 10, "1": 10000000}}' % topic
    assert streams.feed_replay_from_offsets(spark, small).count() == sum(
        read_messages(spark, f"{small}/{t}.parquet").count() for t in streams.MESSAGE_TABLES)


def test_typed_seeds(spark, small):
    people = stations.typed_rows_seed(spark, small)
    assert people.dtypes == [("NAME", "string"), ("AGE", "int"), ("MARRIAGE", "boolean")]
    assert people.count() == 2
    empty = stations.typed_rows(spark, stations.TOTALS_SEED_DDL, [])
    assert empty.count() == 0 and [c for c, _ in empty.dtypes] == ["STT_ID", "BASE_DT", "RENT_CNT", "RETURN_CNT"]
