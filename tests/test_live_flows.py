"""The lasting flow stream: late readings correct its table and its messages, whatever the batches."""

import datetime as dt
import random
import uuid

from pyspark.sql import functions as F

from tests.support import assert_same_rows, spark_rows
from tests.test_streams import _frame, _msg, _snapshot_rows, _write_batches
from velostream.operators import snapshots as snap
from velostream.sinks.messages import changed
from velostream.sources.messages import read_messages, stream_messages
from velostream.streaming import flows

CHANGE_COLUMNS = ["stt_id", "crt_dttm", "ymd", "hh", "rent_cnt", "return_cnt", "lst_prk_cnt", "stt_lttd", "stt_lgtd"]


def _run(spark, folder, paths, table):
    flows.start_flow_stream(stream_messages(spark, folder, 1), paths, table, "capacity", publish=True).awaitTermination()


def test_table_and_messages_after_late_readings_and_restarts(spark, small, scratch):
    messages = read_messages(spark, f"{small}/station_feed.parquet")
    tag = uuid.uuid4().hex[:8]
    folder, paths, table = f"{scratch}/late-{tag}", flows.FlowStreamPaths(f"{scratch}/live-{tag}"), f"velostream.live_{tag}"
    # First nine tenths in order, then what was left out, from all over the feed.
    late = F.pmod(F.xxhash64("partition", "offset"), F.lit(10)) == 0
    times = messages.approxQuantile("offset", [0.5], 0.0)[0]
    for part in (messages.filter(~late & (F.col("offset") < times)), messages.filter(~late & (F.col("offset") >= times)),
                 messages.filter(late)):
        part.coalesce(1).write.mode("append").parquet(folder)
        _run(spark, folder, paths, table)
    want = snap.flows_from_messages(messages, "capacity")
    assert_same_rows(spark_rows(spark.table(table).select(*snap.FLOW_COLUMNS)), spark_rows(want.select(*snap.FLOW_COLUMNS)))
    want_changes = spark_rows(want.filter(changed(["rent_cnt", "return_cnt"])).select(*CHANGE_COLUMNS))
    assert_same_rows(spark_rows(flows.newest_changes(spark, paths).select(*CHANGE_COLUMNS)), want_changes)
    state = snap.flow_state(snap.readings(snap.decode_records(messages)), snap.segment_table(snap.key_times(messages)))
    assert_same_rows(spark_rows(flows.current_state(spark, paths)), spark_rows(state))
    # A catalog that has lost the table gets it back from the stream's files.
    spark.sql(f"DROP TABLE {table}")
    assert flows.register_flow_table(spark, table, paths).count() == want.count()


def test_days_in_any_order(spark, scratch):
    # Made-up readings of two stations over five days, with outages and unknown levels.
    pick, rows, at = random.Random(3), [], dt.datetime(2024, 1, 30, 20)
    for k in range(300):
        at += dt.timedelta(seconds=pick.choice([120, 600, 601, 5000]))
        for station in ("A", "B"):
            value = {"TOT_RACK_CNT": 10, "TOT_PRK_CNT": pick.choice([None, 0, 3, 7])}
            rows.append(_msg({"STT_ID": station, "CRT_DTTM": f"{at}"}, value, 0, len(rows), at))
    pick.shuffle(rows)
    tag = uuid.uuid4().hex[:8]
    paths, table = flows.FlowStreamPaths(f"{scratch}/days-{tag}"), f"velostream.days_{tag}"
    _run(spark, _write_batches(spark, scratch, [rows[:100], rows[100:350], rows[350:355], rows[355:]]), paths, table)
    want = snap.flows_from_messages(_frame(spark, rows), "capacity")
    assert_same_rows(spark_rows(spark.table(table).select(*snap.FLOW_COLUMNS)), spark_rows(want.select(*snap.FLOW_COLUMNS)))


def test_runs_until_stopped(spark, scratch):
    tag = uuid.uuid4().hex[:8]
    paths, table = flows.FlowStreamPaths(f"{scratch}/on-{tag}"), f"velostream.on_{tag}"
    folder = _write_batches(spark, scratch, [_snapshot_rows()])
    query = flows.start_flow_stream(stream_messages(spark, folder), paths, table, available_now=False)
    query.processAllAvailable()
    assert query.isActive and spark.table(table).count() == 9
    query.stop()
