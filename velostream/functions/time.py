"""Time parsing and the day/hour keys used to partition outputs (session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of snapshot and event times in the feeds.
FEED_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_feed_time(text: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text to TIMESTAMP; other formats give null."""
    return F.try_to_timestamp(text, F.lit(FEED_TIME_FORMAT))


def ymd(ts: Column) -> Column:
    """Day key ``yyyyMMdd`` as text."""
    return F.date_format(ts, "yyyyMMdd")


def hh(ts: Column) -> Column:
    """Hour key ``HH`` as two-digit text."""
    return F.date_format(ts, "HH")


def seconds_between(earlier: Column, later: Column) -> Column:
    """Whole seconds from ``earlier`` to ``later`` (true elapsed time, across days)."""
    return F.unix_seconds(later) - F.unix_seconds(earlier)


def day_bucket(ts: Column) -> Column:
    """The UTC day a time falls in, used to split ordered work into bounded tasks."""
    return F.to_date(ts)
