"""Column helpers on small rows built here, including odd values."""

from __future__ import annotations

from pyspark.sql import functions as F

from velostream.functions.json import member, object_ok, parse_object, parsed_once, strict_int
from velostream.functions.numbers import signed_split, uniform_int


def test_uniform_int_stays_in_range(spark):
    vals = spark.range(5000).select(uniform_int(10, 60, seed=7).alias("v"))
    lo, hi, n = vals.agg(F.min("v"), F.max("v"), F.count_distinct("v")).first()
    assert (lo, hi, n) == (10, 60, 51)


def test_signed_split(spark):
    df = spark.createDataFrame([(3,), (-2,), (0,), (None,)], "d INT")
    down, up = signed_split(F.col("d"))
    assert [tuple(r) for r in df.select(down, up).collect()] == [(3, 0), (0, 2), (0, 0), (0, 0)]


def test_lenient_members_and_strict_ints(spark):
    texts = ['{"a":"5","b":1}', '{"a":5}', '{"a":"3.7"}', '{"a":"abc"}', '{"A":1}', '{"a":null}',
             '{"a":"-12"}', '{"a":', "[1,2]", "", None, '{"a":99999999999}']
    df = spark.createDataFrame([(t,) for t in texts], "t STRING")
    p = df.select("t", parsed_once(parse_object(F.col("t"), ["a", "b"]).alias("_p")))
    got = [tuple(r) for r in p.select(object_ok(F.col("_p")), strict_int(member(F.col("_p"), "a"))).collect()]
    assert got == [(True, 5), (True, 5), (True, None), (True, None), (True, None), (True, None),
                   (True, -12), (False, None), (False, None), (False, None), (False, None), (True, None)]
