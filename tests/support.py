"""Helpers to compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd


def duckdb_rows(tables_dir: str, tables: list[str], sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    df = con.execute(sql).df()
    return _normalise(df)


def spark_rows(df) -> list[tuple]:
    return _normalise(df.toPandas())


def _value(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "item"):
        return v.item()
    return v


def _normalise(pdf: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in pdf.astype(object).itertuples(index=False):
        rows.append(tuple(None if (x is pd.NaT or (not isinstance(x, (list, dict, str, bytes)) and pd.isna(x)))
                          else _value(x) for x in rec))
    return rows


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"{len(actual)} vs {len(expected)} rows; missing {missing}; extra {extra}"
