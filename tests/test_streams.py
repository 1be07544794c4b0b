"""Golden cases for the stateful jobs, run as real streams over small built inputs.

All rows here are made up for the tests: station readings, increments and sightings with the
gaps, nulls, repeats and late events each rule is about.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

import pytest
from pyspark.sql import functions as F

from velostream.operators import names, snapshots as snap
from velostream.sources.messages import MESSAGE_DDL, stream_messages
from velostream.streaming import archive, flows, levels, totals, windows

D = dt.datetime


def _msg(key, value, partition, offset, ts):
    enc = (lambda o: None if o is None else (o if isinstance(o, str) else json.dumps(o)).encode())
    return (enc(key), enc(value), "t", partition, offset, ts, 0)


def _frame(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_DDL)


def _snapshot_rows():
    # (time, station, capacity, level); the golden trace of the snapshot-to-flow rules.
    trace = [
        ("09:58:00", "A", 10, 5), ("09:58:00", "B", 20, 8),
        ("09:59:00", "A", 10, 3), ("09:59:00", "B", 20, 11), ("09:59:00", "C", 15, 4), ("09:59:00", None, 5, 5),
        ("10:00:00", "A", 10, None), ("10:00:00", "C", 15, 4),
        ("10:10:00", "A", 10, 6), ("10:10:00", "B", 20, 10),
        ("10:20:01", "A", 10, 1),
        ("10:21:00", "A", 10, 0), ("10:21:00", "B", 20, 2),
    ]
    rows = []
    for i, (t, sid, cap, lvl) in enumerate(trace):
        key = {"STT_ID": sid, "CRT_DTTM": f"2024-01-01 {t}"}
        value = {"STT_NM": f"n{sid}", "TOT_RACK_CNT": cap, "TOT_PRK_CNT": lvl, "STT_LTTD": "1", "STT_LGTD": "2"}
        arrival = D.fromisoformat(f"2024-01-01T{t}") + dt.timedelta(seconds=5)
        rows.append(_msg(key, value, 0, i, arrival))
    return rows


ZERO = {("A", "09:59:00"): (2, 0), ("B", "09:59:00"): (0, 3), ("C", "09:59:00"): (0, 0),
        ("A", "10:00:00"): (0, 0), ("C", "10:00:00"): (0, 0), ("A", "10:10:00"): (0, 3),
        ("B", "10:10:00"): (1, 0), ("A", "10:21:00"): (1, 0), ("B", "10:21:00"): (0, 0)}
CAPACITY = {**ZERO, ("C", "09:59:00"): (11, 0), ("B", "10:21:00"): (18, 0)}


def _as_dict(df):
    return {(r.stt_id, r.crt_dttm.strftime("%H:%M:%S")): (r.rent_cnt, r.return_cnt) for r in df.collect()}


@pytest.mark.parametrize("baseline,want", [("zero", ZERO), ("capacity", CAPACITY)])
def test_snapshot_flow_golden(spark, baseline, want):
    got = snap.flows_from_messages(_frame(spark, _snapshot_rows()), baseline)
    assert _as_dict(got) == want
    hours = {(r.stt_id, r.crt_dttm.hour, r.ymd, r.hh) for r in got.collect()}
    assert all(ymd == "20240101" and hh == f"{h:02d}" for _, h, ymd, hh in hours)


def _write_batches(spark, scratch, batches):
    """Write each batch as one Parquet file into a fresh folder, in batch order by file time."""
    tag = uuid.uuid4().hex[:8]
    folder, stage = f"{scratch}/in-{tag}", f"{scratch}/stage-{tag}"
    os.makedirs(folder)
    for i, rows in enumerate(batches):
        _frame(spark, rows).coalesce(1).write.parquet(f"{stage}/b{i:03d}")
        part = [f for f in os.listdir(f"{stage}/b{i:03d}") if f.startswith("part-") and f.endswith(".parquet")]
        target = f"{folder}/{i:03d}.parquet"
        os.replace(f"{stage}/b{i:03d}/{part[0]}", target)
        os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))
    return folder


def test_flow_stream_equals_batch_for_ordered_input(spark, scratch):
    rows = _snapshot_rows()
    # Three batches split inside a segment and right before the outage.
    folder = _write_batches(spark, scratch, [rows[:3], rows[3:9], rows[9:]])
    paths = flows.FlowStreamPaths(f"{scratch}/flow-{uuid.uuid4().hex[:8]}")
    table = f"velostream.flows_{uuid.uuid4().hex[:8]}"
    flows.start_flow_stream(stream_messages(spark, folder, 1), paths, table).awaitTermination()
    out = flows.register_flow_table(spark, table, paths)
    assert _as_dict(out) == ZERO
    # A replayed run over the same checkpoint adds nothing.
    flows.start_flow_stream(stream_messages(spark, folder, 1), paths, table).awaitTermination()
    assert out.count() == len(ZERO)
    state = {r.stt_id: r.lst_prk_cnt for r in flows.current_state(spark, paths).collect()}
    assert state == {"A": 0, "B": 2}


def _inc(sid, day, rent, ret, offset):
    value = {"STT_ID": sid, "BASE_DT": day, "RENT_CNT": rent, "RETURN_CNT": ret}
    return _msg(sid, value, 0, offset, D(2024, 1, 1, 10, 0, offset))


def test_running_totals_across_batches_and_restart(spark, scratch):
    folder = f"{scratch}/inc-{uuid.uuid4().hex[:8]}"
    run = f"{scratch}/tot-{uuid.uuid4().hex[:8]}"
    batch0 = [_inc("A", "d1", 10, 1, 0), _inc("B", "d1", None, 4, 1)]
    batch1 = [_inc("A", "d1", 1, 0, 2), _inc("A", "d1", 2, 0, 3), _inc(None, None, 9, 9, 4)]
    batch2 = [_inc("A", "d2", 5, 5, 5)]
    for i, rows in enumerate([batch0, batch1]):
        _frame(spark, rows).coalesce(1).write.parquet(f"{folder}/{i}")
    src = spark.readStream.schema(MESSAGE_DDL).option("recursiveFileLookup", "true").option("maxFilesPerTrigger", "1")
    totals.start_running_totals(src.parquet(folder), run + "/totals", run + "/ckpt").awaitTermination()
    got = {(r.stt_id, r.base_dt): (r.rent_cnt, r.return_cnt) for r in totals.current_totals(spark, run + "/totals").collect()}
    assert got == {("A", "d1"): (13, 1), ("B", "d1"): (0, 4)}
    # Restart: a new query on the same checkpoint resumes with its state and offsets.
    _frame(spark, batch2).coalesce(1).write.parquet(f"{folder}/2")
    totals.start_running_totals(src.parquet(folder), run + "/totals", run + "/ckpt").awaitTermination()
    got = {(r.stt_id, r.base_dt): (r.rent_cnt, r.return_cnt) for r in totals.current_totals(spark, run + "/totals").collect()}
    assert got == {("A", "d1"): (13, 1), ("B", "d1"): (0, 4), ("A", "d2"): (5, 5)}


def _sighting(name, t, offset):
    value = {"PERSON": [{"NAME": name, "EVN_TS": f"2024-01-01 {t}"}]}
    return _msg(None, value, 0, offset, D(2024, 1, 1, 12, 0, offset))


WATERMARK_TRACE = [("a", "10:01:00"), ("a", "12:00:00"), ("a", "10:02:00"), ("a", "10:03:00"),
                   ("b", "11:02:00"), ("c", "10:57:00")]


def test_complete_mode_keeps_everything(spark, scratch):
    rows = [_sighting(n, t, i) for i, (n, t) in enumerate(WATERMARK_TRACE)]
    folder = _write_batches(spark, scratch, [[r] for r in rows])
    out = f"{scratch}/cm-{uuid.uuid4().hex[:8]}"
    windows.start_people_window_count(stream_messages(spark, folder, 1), out + "/o", out + "/c",
                                      mode="complete").awaitTermination()
    got = {(r.window_start.strftime("%H:%M"), r.NAME): r["count"]
           for r in windows.final_window_counts(spark, out + "/o").collect()}
    assert got == {("10:00", "a"): 3, ("10:55", "c"): 1, ("11:00", "b"): 1, ("12:00", "a"): 1}


def test_change_feed_messages(spark):
    flows_df = snap.flows_from_messages(_frame(spark, _snapshot_rows()), "capacity")
    from velostream.sinks.messages import CHANGE_VALUE_FIELDS, changed, keyed_json
    feed = keyed_json(flows_df.filter(changed(["rent_cnt", "return_cnt"])), ["stt_id", "ymd", "hh"],
                      CHANGE_VALUE_FIELDS).collect()
    assert len(feed) == sum(1 for v in CAPACITY.values() if v != (0, 0))
    for r in feed:
        assert json.loads(r.key) == {"stt_id": r.stt_id, "ymd": "20240101", "hh": r.crt_dttm.strftime("%H")}
        value = json.loads(r.value)
        assert list(value) == CHANGE_VALUE_FIELDS
        assert value["crt_dttm"] == r.crt_dttm.strftime("%Y-%m-%dT%H:%M:%S.000Z")


def _land_in_chunks(spark, tables_dir, table, scratch, n):
    """Split a message table into ``n`` files by arrival time, oldest first."""
    df = spark.read.parquet(f"{tables_dir}/{table}.parquet")
    edges = df.approxQuantile("offset", [i / n for i in range(1, n)], 0.0)
    bounds = [None, *edges, None]
    batches = []
    for lo, hi in zip(bounds, bounds[1:]):
        part = df
        if lo is not None:
            part = part.filter(F.col("offset") > lo)
        if hi is not None:
            part = part.filter(F.col("offset") <= hi)
        batches.append([tuple(r) for r in part.collect()])
    return _write_batches(spark, scratch, batches)


def test_running_name_count_stream_equals_batch(spark, small, scratch):
    from velostream.plans import names as name_jobs
    folder = _land_in_chunks(spark, small, "name_feed", scratch, 3)
    out = f"{scratch}/nc-{uuid.uuid4().hex[:8]}"
    windows.start_name_running_count(stream_messages(spark, folder, 1), out + "/o", out + "/c").awaitTermination()
    got = sorted(map(tuple, windows.final_name_counts(spark, out + "/o").collect()), key=str)
    msgs = spark.read.parquet(f"{small}/name_feed.parquet")
    want = sorted(map(tuple, names.name_counts(names.explode_names(msgs)).collect()), key=str)
    assert want == sorted(map(tuple, name_jobs.name_running_count(spark, small).collect()), key=str)
    assert got == want


def test_latest_level_stream_equals_batch(spark, small, scratch):
    from velostream.plans import stations as station_jobs
    from velostream.streaming import levels
    folder = _land_in_chunks(spark, small, "station_feed", scratch, 3)
    out = f"{scratch}/lv-{uuid.uuid4().hex[:8]}"
    levels.start_latest_levels(stream_messages(spark, folder, 1), out + "/o", out + "/c").awaitTermination()
    got = sorted(map(tuple, levels.current_latest_levels(spark, out + "/o").collect()))
    want = sorted(map(tuple, station_jobs.station_latest_level(spark, small).collect()))
    assert got == want


def test_flow_stream_resumes_after_restart(spark, scratch):
    rows = _snapshot_rows()
    folder = _write_batches(spark, scratch, [rows[:4], rows[4:10]])
    paths = flows.FlowStreamPaths(f"{scratch}/restart-{uuid.uuid4().hex[:8]}")
    table = f"velostream.flows_{uuid.uuid4().hex[:8]}"
    flows.start_flow_stream(stream_messages(spark, folder, 1), paths, table).awaitTermination()
    # New readings land after the stop; a new query on the same checkpoint picks up from there.
    later = _write_batches(spark, scratch, [rows[10:]])
    for f in os.listdir(later):
        os.replace(f"{later}/{f}", f"{folder}/z{f}")
        os.utime(f"{folder}/z{f}", (1_800_000_000, 1_800_000_000))
    flows.start_flow_stream(stream_messages(spark, folder, 1), paths, table).awaitTermination()
    out = flows.register_flow_table(spark, table, paths)
    assert _as_dict(out) == ZERO


def test_flow_stream_takes_a_redelivered_null_reading_once(spark, scratch):
    rows = _snapshot_rows()
    # The 10:00:00 reading of A has a null level; its redelivery lands in the next batch.
    again = rows[6]
    resent = (again[0], again[1], again[2], again[3], 100, again[5] + dt.timedelta(seconds=1), 0)
    folder = _write_batches(spark, scratch, [rows[:7], [resent, *rows[7:]]])
    paths = flows.FlowStreamPaths(f"{scratch}/redeliver-{uuid.uuid4().hex[:8]}")
    table = f"velostream.flows_{uuid.uuid4().hex[:8]}"
    flows.start_flow_stream(stream_messages(spark, folder, 1), paths, table).awaitTermination()
    out = flows.register_flow_table(spark, table, paths)
    assert out.count() == len(ZERO)
    assert _as_dict(out) == ZERO


def test_a_level_taken_back_by_a_later_copy(spark, scratch):
    def reading(t, level, offset):
        return _msg({"STT_ID": "A", "CRT_DTTM": f"2024-01-01 {t}"}, {"TOT_PRK_CNT": level}, 0, offset, D(2024, 1, 1, 12, 0, offset))

    folder, out = f"{scratch}/back-{uuid.uuid4().hex[:8]}", f"{scratch}/lv-{uuid.uuid4().hex[:8]}"
    for rows in ([reading("10:00:00", 3, 0), reading("10:02:00", 7, 1)], [reading("10:02:00", None, 2)]):
        _frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        levels.start_latest_levels(stream_messages(spark, folder), out + "/o", out + "/c").awaitTermination()
    assert [(r.stt_id, r.lst_prk_cnt, r.crt_dttm.minute) for r in levels.current_latest_levels(spark, out + "/o").collect()] == [("A", 3, 0)]


def test_replay_keeps_its_first_start(spark, small, scratch):
    from velostream.plans import streams
    run = f"{scratch}/replay-{uuid.uuid4().hex[:8]}"
    assert streams.feed_replay_from_offsets(spark, small, "latest", run).count() == 0
    # The checkpoint overrides another start.
    assert streams.feed_replay_from_offsets(spark, small, "earliest", run).count() == 0
    topic = "bike.station-status"
    rows = streams.feed_replay_from_offsets(spark, small, {(topic, 0): 200, (topic, 1): 10**9})
    found = {(r.partition): r.o for r in rows.filter(F.col("topic") == topic).groupBy("partition").agg(F.min("offset").alias("o")).collect()}
    assert found[0] == 200 and 1 not in found and found[2] == 0


def test_archive_takes_each_record_once(spark, scratch):
    rows = [_msg("k", "v", 0, 0, D(2024, 1, 1, 23, 59)), _msg(None, None, 0, 1, D(2024, 1, 2)), _msg("k", "é", 1, 0, D(2024, 1, 2))]
    folder, path = f"{scratch}/log-{uuid.uuid4().hex[:8]}", f"{scratch}/archive-{uuid.uuid4().hex[:8]}"
    want = {("t", "20240101", 1, 1), ("t", "20240102", 2, 2)}
    _frame(spark, rows).coalesce(1).write.parquet(folder)
    for checkpoint in ("a", "a", "b"):  # a second run, and one that has lost its checkpoint
        archive.start_archive(stream_messages(spark, folder), path, f"{path}-{checkpoint}").awaitTermination()
        assert {tuple(r) for r in archive.archived_days(archive.read_archive(spark, path)).collect()} == want
    kept = {(r.partition, r.offset): (r.key, r.value) for r in archive.read_archive(spark, path).collect()}
    assert kept == {(r[3], r[4]): (r[0] and bytearray(r[0]), r[1] and bytearray(r[1])) for r in rows}


def test_archive_sorts_no_records_where_they_are_read(spark):
    records = archive.unique_records(_frame(spark, _snapshot_rows()))
    after, read = records._jdf.queryExecution().executedPlan().toString().split("Exchange")
    assert "Aggregate" in after and "Aggregate" not in read and "Sort" not in read


def test_totals_at_a_stop(spark, scratch):
    folder, run = f"{scratch}/inc-{uuid.uuid4().hex[:8]}", f"{scratch}/tot-{uuid.uuid4().hex[:8]}"
    stops = []
    for rows in ([_inc("A", "d1", 10, 1, 0), _inc("B", None, 2, 4, 1)], [_inc("A", "d1", 1, 0, 2), _inc("C", "d1", 2, 0, 3)]):
        _frame(spark, rows).coalesce(1).write.mode("append").parquet(folder)
        totals.start_running_totals(stream_messages(spark, folder), run + "/t", run + "/c").awaitTermination()
        stops.append(totals.last_epoch(spark, run + "/t"))
    got = {tuple(r) for r in totals.totals_since_stop(spark, run + "/t", stops[0]).collect()}
    assert got == {("A", "d1", 10, 1, 11, 1), ("B", None, 2, 4, 2, 4), ("C", "d1", None, None, 2, 0)}


def test_late_readings_one_by_one(spark, small):
    from velostream.operators.arrival import late_readings
    messages = spark.read.parquet(f"{small}/station_feed.parquet")
    records = snap.decode_records(messages).filter("key_ok AND crt_dttm IS NOT NULL").collect()
    greatest, segment, newest, want = None, None, {}, set()
    for r in sorted(records, key=lambda r: (r.timestamp, r.partition, r.offset)):
        if greatest is None or (r.crt_dttm - greatest).total_seconds() > 600:
            segment = r.crt_dttm
        greatest = max(greatest or r.crt_dttm, r.crt_dttm)
        if r.value_ok and r.stt_id is not None:
            reason = "before_segment" if r.crt_dttm < segment else "newer_reading" if newest.get(r.stt_id, r.crt_dttm) > r.crt_dttm else None
            if reason:
                want.add((r.partition, r.offset, reason, r.raw_value))
            newest[r.stt_id] = max(newest.get(r.stt_id, r.crt_dttm), r.crt_dttm)
    got = {(r.partition, r.offset, r.reason, r.raw_value) for r in late_readings(messages).collect()}
    assert want and got == want
