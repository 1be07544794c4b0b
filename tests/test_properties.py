"""Property tests of snapshot-to-flow on random small feeds built here (all made up).

Random feeds mix gaps around the 600 s outage rule, stations that come and go, null levels and
redelivered readings. The Spark job must agree with the reference SQL on every one, and with
non-null levels the flows of each station and segment must add up to its change in level.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tests.support import assert_same_rows, duckdb_rows, spark_rows
from velostream.operators import snapshots as snap
from velostream.plans import stations_sql
from velostream.sources.messages import MESSAGE_DDL

GAPS = [60, 120, 599, 600, 601, 900]
STATIONS = ["A", "B", "C", "D"]

feeds = st.lists(
    st.tuples(st.sampled_from(GAPS),
              st.lists(st.tuples(st.sampled_from(STATIONS), st.one_of(st.none(), st.integers(0, 20)),
                                 st.booleans()), min_size=1, max_size=4)),
    min_size=2, max_size=12)


def _rows(feed, allow_null=True, arrival_step=None):
    t = dt.datetime(2024, 1, 1, 23, 30)
    rows, offset = [], 0
    for gap, readings in feed:
        t = t + dt.timedelta(seconds=gap)
        for sid, level, resend in readings:
            if level is None and not allow_null:
                level = 7
            key = json.dumps({"STT_ID": sid, "CRT_DTTM": t.strftime("%Y-%m-%d %H:%M:%S")}).encode()
            value = json.dumps({"STT_NM": sid, "TOT_RACK_CNT": 20, "TOT_PRK_CNT": level}).encode()
            for _ in range(2 if resend else 1):
                lag = dt.timedelta(seconds=offset % 7) if arrival_step is None else arrival_step * offset
                rows.append((key, value, "t", 0, offset, t + lag, 0))
                offset += 1
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feeds)
def test_flows_match_reference_sql(spark, scratch, feed):
    folder = f"{scratch}/prop-{uuid.uuid4().hex[:8]}"
    os.makedirs(folder)
    spark.createDataFrame(_rows(feed), MESSAGE_DDL).coalesce(1).write.parquet(f"{folder}/station_feed.parquet")
    for baseline, sql in [("zero", stations_sql.STATION_FLOW_SQL), ("capacity", stations_sql.STATION_FLOW_CAPACITY_SQL)]:
        got = spark_rows(snap.flows_from_messages(
            spark.read.parquet(f"{folder}/station_feed.parquet"), baseline))
        assert_same_rows(got, duckdb_rows(folder, ["station_feed"], sql))


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feeds)
def test_flows_add_up_to_level_change(spark, feed):
    messages = spark.createDataFrame(_rows(feed, allow_null=False), MESSAGE_DDL)
    records = snap.decode_records(messages)
    reads = snap.with_segments(snap.readings(records), snap.segments(snap.feed_times(records))).toPandas()
    flows = snap.flows_from_messages(messages, "zero").toPandas()
    flows = flows.merge(reads[["stt_id", "crt_dttm", "seg_no"]], on=["stt_id", "crt_dttm"])
    for (sid, seg), grp in reads.sort_values("crt_dttm").groupby(["stt_id", "seg_no"]):
        f = flows[(flows.stt_id == sid) & (flows.seg_no == seg)]
        assert int(f.return_cnt.sum() - f.rent_cnt.sum()) == int(grp.tot_prk_cnt.iloc[-1] - grp.tot_prk_cnt.iloc[0])


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(feeds, st.lists(st.integers(1, 30), min_size=1, max_size=2), st.randoms(use_true_random=False))
def test_incremental_flows_equal_one_shot_for_any_order(spark, scratch, feed, cuts, order):
    from tests.test_streams import _write_batches
    from velostream.sources.messages import stream_messages
    from velostream.streaming import flows as flow_stream

    rows = _rows(feed)
    order.shuffle(rows)
    points = sorted({min(c, len(rows)) for c in cuts})
    bounds = [0, *points, len(rows)]
    batches = [rows[a:b] for a, b in zip(bounds, bounds[1:]) if b > a]
    folder = _write_batches(spark, scratch, batches)
    paths = flow_stream.FlowStreamPaths(f"{scratch}/pflow-{uuid.uuid4().hex[:8]}")
    name = f"velostream.prop_{uuid.uuid4().hex[:8]}"
    flow_stream.start_flow_stream(stream_messages(spark, folder, 1), paths, name).awaitTermination()
    got = spark_rows(flow_stream.register_flow_table(spark, name, paths))
    want = spark_rows(snap.flows_from_messages(spark.createDataFrame(rows, MESSAGE_DDL), "zero"))
    assert_same_rows(got, want)


increments = st.lists(
    st.tuples(st.sampled_from(["A", "B", None]), st.sampled_from(["20240101", "20240102", None]),
              st.one_of(st.none(), st.integers(0, 9), st.sampled_from(['"4"', '"3.7"', '"abc"'])),
              st.one_of(st.none(), st.integers(0, 9))),
    min_size=1, max_size=20)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(increments, st.integers(1, 19))
def test_running_totals_stream_equals_batch(spark, scratch, incs, cut):
    from tests.test_streams import _write_batches
    from velostream.operators import increments as inc_ops
    from velostream.sources.messages import stream_messages
    from velostream.streaming import totals

    rows = []
    for i, (sid, day, rent, ret) in enumerate(incs):
        rent_text = "null" if rent is None else str(rent)
        ret_text = "null" if ret is None else str(ret)
        value = '{"STT_ID": %s, "BASE_DT": %s, "RENT_CNT": %s, "RETURN_CNT": %s}' % (
            json.dumps(sid), json.dumps(day), rent_text, ret_text)
        rows.append((None, value.encode(), "t", 0, i, dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i), 0))
    k = min(cut, len(rows))
    batches = [b for b in (rows[:k], rows[k:]) if b]
    folder = _write_batches(spark, scratch, batches)
    run = f"{scratch}/ptot-{uuid.uuid4().hex[:8]}"
    totals.start_running_totals(stream_messages(spark, folder, 1), run + "/t", run + "/c").awaitTermination()
    got = spark_rows(totals.current_totals(spark, run + "/t"))
    want = spark_rows(inc_ops.totals(inc_ops.parse(spark.createDataFrame(rows, MESSAGE_DDL))))
    assert_same_rows(got, want)
