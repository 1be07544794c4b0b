"""Field profiles of message logs, and expected pay."""

from collections import defaultdict
from datetime import datetime

import pytest

from velostream.operators import fields, pay
from velostream.plans import postings, streams
from velostream.sources.messages import MESSAGE_DDL


@pytest.mark.parametrize("text, expected", [
    (None, {("", "missing")}), (b"", {("", "invalid")}), (b"\xff", {("", "invalid")}), (b'{"a":1} x', {("", "invalid")}),
    (b"NaN", {("", "invalid")}), (b"01", {("", "invalid")}), (b"{'a':1}", {("", "invalid")}), (b"[" * 100_000, {("", "invalid")}),
    (b" 7 ", {("", "integer")}), (b"-1" + b"0" * 9000, {("", "integer")}), (b"1e2", {("", "number")}), (b"1.0", {("", "number")}),
    (b'{"P":[{"n ":null},{"n ":"x","n ":true},3]}', {("", "object"), ("P", "array"), ("P[]", "object"), ("P[]", "integer"),
                                                    ("P[].n ", "null"), ("P[].n ", "string"), ("P[].n ", "boolean")}),
])
def test_paths_of_odd_texts(text, expected):
    assert fields.typed_paths(text) == expected


def test_profile_counts_each_record_once(spark):
    rows = [(b"k", b'{"a":[1,2]}', "t", 0, k, datetime(2024, 1, 1 + k), 0) for k in range(3)] + [(None, b"{", "t", 0, 9, datetime(2024, 2, 1), 0)]
    got = {tuple(r)[1:5]: r for r in fields.field_profile(spark.createDataFrame(rows, MESSAGE_DDL).repartition(3)).collect()}
    assert set(got) == {("key", "", "invalid", 3), ("key", "", "missing", 1), ("value", "", "object", 3), ("value", "", "invalid", 1),
                        ("value", "a", "array", 3), ("value", "a[]", "integer", 3)}
    found = got["value", "a[]", "integer", 3]
    assert (found.first_seen, found.last_seen) == (datetime(2024, 1, 1), datetime(2024, 1, 3))
    assert fields.field_profile(spark.createDataFrame([], MESSAGE_DDL)).collect() == []


def test_profile_of_all_logs(spark, small):
    counts = defaultdict(int)
    for r in streams.message_schema_profile(spark, small).filter("path = ''").collect():
        counts[r.topic, r.part] += r.n_records
    logs = [spark.read.parquet(f"{small}/{name}.parquet") for name in streams.MESSAGE_TABLES]
    sizes = {r.topic: r["count"] for log in logs for r in log.groupBy("topic").count().collect()}
    assert counts == {(topic, part): n for topic, n in sizes.items() for part in ("key", "value")}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_estimates_are_no_worse_than_the_median(spark, data_root, scale):
    got = postings.posting_pay_estimate(spark, f"{data_root}/{scale}").toPandas()
    jobs = spark.read.parquet(f"{data_root}/{scale}/postings.parquet").select("job_id").distinct().count()
    assert len(got) == jobs == got.job_id.nunique() and (got.estimate >= 0).all()
    paid = got.dropna()
    if len(paid) >= 100:
        assert (paid.estimate - paid.yearly_pay).abs().mean() <= 1.1 * (paid.yearly_pay - paid.yearly_pay.median()).abs().mean()


# Made-up postings: pay depends on the level alone, which the title repeats.
POSTING = ("job_id long, med_salary long, min_salary long, max_salary long, pay_period string, currency string, "
           "formatted_experience_level string, work_type string, location string, company_id long, title string")


def _posting(k, salary, currency="USD"):
    level = None if k % 3 == 0 else f"level {k % 3}"
    return (k, salary, None, None, "YEARLY", currency, level, None, "here", k % 7, level)


def test_estimates_learn_from_other_jobs_only(spark):
    skills = spark.createDataFrame([(k, s) for k in range(600) for s in ("a", f"s{k % 2}")], "job_id long, skill_abr string")
    rows = [_posting(k, 30_000 * (1 + k % 3) if k % 5 else None) for k in range(600)]

    def estimates(rows, skills=skills):
        return {r.job_id: r.estimate for r in pay.pay_estimates(spark.createDataFrame(rows, POSTING), skills).collect()}

    first = estimates(rows)
    assert all(abs(first[k] / (30_000 * (1 + k % 3)) - 1) < 0.25 for k in range(600))
    for other in (_posting(7, 9_000_000), _posting(7, None), _posting(7, 5, "EUR")):
        assert estimates([*rows[:7], other, *rows[8:]])[7] == pytest.approx(first[7], rel=1e-9)
    assert estimates(rows + rows[:50], skills.union(skills)) == pytest.approx(first, rel=1e-9)
    assert estimates([_posting(1, 10), _posting(2, None)]) == {1: None, 2: pytest.approx(10, rel=1e-4)}
    assert estimates([]) == {}
