"""Which fields the JSON texts of message logs really hold, without a given schema."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TYPES = {dict: "object", list: "array", str: "string", int: "integer", float: "number", bool: "boolean", type(None): "null"}


class _Members(list):
    """An object's (name, value) pairs; a name may occur twice."""


def _no_constant(text: str) -> None:
    raise ValueError(f"{text} is no JSON")


# Numbers matter only by their kind, so very long ones aren't computed.
_READER = json.JSONDecoder(object_pairs_hook=_Members, parse_int=lambda _: 0, parse_float=lambda _: 0.0, parse_constant=_no_constant)


def typed_paths(text: bytes | None) -> set[tuple[str, str]]:
    """The paths of a JSON text with their types: names joined by dots, [] for the elements of an array.

    The top has the empty path. It is ``missing`` for a null text, and ``invalid`` for one that isn't JSON
    as a whole, isn't UTF-8 or is nested too deeply to be read.
    """
    if text is None:
        return {("", "missing")}
    try:
        waiting = [("", _READER.decode(text.decode("utf-8")))]
    except (ValueError, RecursionError):
        return {("", "invalid")}
    found = set()
    while waiting:
        path, value = waiting.pop()
        if isinstance(value, _Members):
            found.add((path, "object"))
            waiting += [(f"{path}.{name}" if path else name, member) for name, member in value]
        else:
            found.add((path, TYPES[type(value)]))
            if isinstance(value, list):
                waiting += [(f"{path}[]", element) for element in value]
    return found


def field_profile(messages: DataFrame) -> DataFrame:
    """Records, first and last arrival of each path and type in the keys and values of each topic.

    Each batch of records is summed up where it is read, so that only its distinct paths are shuffled.
    """
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: dict[tuple, list] = {}
            topics, times = batch.column("topic").to_pylist(), batch.column("micros").to_pylist()
            for part in ("key", "value"):
                for topic, time, text in zip(topics, times, batch.column(part).to_pylist()):
                    for path, kind in typed_paths(text):
                        held = seen.setdefault((topic, part, path, kind), [0, time, time])
                        held[0] += 1
                        held[1], held[2] = min(held[1], time), max(held[2], time)
            rows = [(*where, *held) for where, held in seen.items()]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate([pa.string()] * 4 + [pa.int64()] * 3)],
                                             names=["topic", "part", "path", "json_type", "n", "low", "high"])

    parts = messages.select("topic", "key", "value", F.unix_micros("timestamp").alias("micros")).mapInArrow(
        profile, "topic string, part string, path string, json_type string, n bigint, low bigint, high bigint")
    return parts.groupBy("topic", "part", "path", "json_type").agg(
        F.sum("n").alias("n_records"), F.timestamp_micros(F.min("low")).alias("first_seen"), F.timestamp_micros(F.max("high")).alias("last_seen"))
