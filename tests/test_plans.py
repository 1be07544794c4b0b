"""Physical-plan properties the jobs rely on at scale."""

from __future__ import annotations
from velostream.plans import postings, stations


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flow_plan_parses_once_and_stays_in_the_jvm(spark, small):
    from velostream.operators import snapshots as snap
    records = stations.station_records(spark, small)
    # Readings: key and value parsed once each; the look-back then reads the written copy.
    assert _plan(snap.readings(records)).count("from_json(") == 2
    times = snap.key_times(stations.station_messages(spark, small))
    assert "value:binary" not in _plan(times)
    assert "BroadcastHashJoin" in _plan(snap.with_segments(snap.readings(records), snap.segment_table(times)))
    plan = _plan(stations.flow_rows(spark, small))
    assert "from_json(" not in plan
    assert "EvalPython" not in plan


def test_skill_demand_prunes_columns(spark, small):
    plan = _plan(postings.skill_demand(spark, small))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    posting_scans = [s for s in scans if "postings" in s]
    assert posting_scans
    for s in posting_scans:
        schema = s[s.index("ReadSchema"):] if "ReadSchema" in s else s
        assert "description" not in schema and "title" not in schema
