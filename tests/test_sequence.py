"""The bucketed look-backs against a plain sequential computation on random rows built here."""

from __future__ import annotations

import random

import pytest

from velostream.operators import sequence as seq


def _rows(seed: int):
    rnd = random.Random(seed)
    rows = []
    for key in ["a", "b", "c"]:
        for order in rnd.sample(range(200), 60):
            value = None if rnd.random() < 0.3 else rnd.randint(-50, 50)
            rows.append((key, order, order // 25, value))
    return rows


def _sequential(rows, fn):
    out = {}
    for key in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: r[1])
        for i, r in enumerate(ordered):
            out[(key, r[1])] = fn(ordered, i)
    return out


def _last_before(rows, i):
    vals = [r[3] for r in rows[:i] if r[3] is not None]
    return vals[-1] if vals else None


def _first_after(rows, i):
    vals = [r[3] for r in rows[i + 1:] if r[3] is not None]
    return vals[0] if vals else None


def _sum_upto(rows, i):
    vals = [r[3] for r in rows[:i + 1] if r[3] is not None]
    return sum(vals) if vals else None


def _max_before(rows, i):
    vals = [r[3] for r in rows[:i] if r[3] is not None]
    return max(vals) if vals else None


@pytest.mark.parametrize("seed", [1, 2])
def test_bucketed_lookbacks_match_sequential(spark, seed):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "k STRING, o INT, b INT, v INT")
    cases = [
        (seq.carry_forward(df, ["k"], "o", "v", "out", "b"), _last_before),
        (seq.carry_backward(df, ["k"], "o", "v", "out", "b"), _first_after),
        (seq.running_max_before(df, ["k"], "o", "v", "out", "b"), _max_before),
    ]
    for got_df, fn in cases:
        got = {(r.k, r.o): r.out for r in got_df.collect()}
        assert got == _sequential(rows, fn)
    # A running sum treats nulls as adding nothing once any value has been seen.
    got = {(r.k, r.o): r.out for r in seq.running_sum(df.fillna(0, ["v"]), ["k"], "o", "v", "out", "b").collect()}
    want = _sequential([(k, o, b, 0 if v is None else v) for k, o, b, v in rows], _sum_upto)
    assert got == want


def test_global_lookback_without_keys(spark):
    rows = [("x", o, o // 10, None if o % 7 == 0 else o) for o in range(0, 95, 3)]
    df = spark.createDataFrame(rows, "k STRING, o INT, b INT, v INT")
    got = {r.o: r.out for r in seq.carry_forward(df, [], "o", "v", "out", "b", include_current=True).collect()}
    want = {}
    last = None
    for _, o, _, v in rows:
        last = v if v is not None else last
        want[o] = last
    assert got == want
