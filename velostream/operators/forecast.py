"""Forecast of the bikes that a station rents out in an hour, learned from earlier days.

The network's rhythm over the day, scaled to the station, is blended with what the station itself
did at that hour: the more days a station has, the more its own hours count. How much is learned: each
candidate forecasts the last day of the history from the days before it, and the one with the least
error is taken. Only then the day asked for is looked at.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Days of its own that a station's hour needs to count as much as the network's rhythm, and how much of that
# rhythm to believe; the first candidate is the station's mean alone.
CANDIDATES = [(float("inf"), 0.0), *((days, share) for days in (1.0, 3.0, 10.0, float("inf")) for share in (0.5, 1.0))]


def _expected(history: DataFrame, wanted: DataFrame) -> DataFrame:
    """``wanted`` (stt_id, hh and more) with the parts of the forecast that ``history`` gives."""
    network = history.agg(F.avg("rent_cnt").alias("network"))
    station = history.groupBy("stt_id").agg(F.avg("rent_cnt").alias("station"))
    hour = history.groupBy("hh").agg(F.avg("rent_cnt").alias("hour"))
    own = history.groupBy("stt_id", "hh").agg(F.avg("rent_cnt").alias("own"), F.count("*").alias("days"))
    return (wanted.join(station, "stt_id", "left").join(hour, "hh", "left").join(own, ["stt_id", "hh"], "left")
            .join(F.broadcast(network)))  # a single row


def _forecast(weight: float, share: float) -> Column:
    base = F.coalesce("station", "network")
    rhythm = F.coalesce(F.when(F.col("network") > 0, F.col("hour") / F.col("network")), F.lit(1.0))
    scaled = base * (1 - share + share * rhythm)
    if weight == float("inf"):
        return scaled
    days = F.coalesce("days", F.lit(0))
    return (days * F.coalesce("own", F.lit(0.0)) + weight * scaled) / (days + weight)


def forecast_last_day(hourly: DataFrame) -> DataFrame:
    """Actual and forecast rentals of each station and hour on the last day of ``hourly`` (stt_id, ymd, hh, rent_cnt).

    The forecast depends on the earlier days alone. With one day there is nothing to learn from, and no row.
    """
    days = [r.ymd for r in hourly.select("ymd").distinct().orderBy(F.desc("ymd")).limit(3).collect()]
    if len(days) < 2:
        return hourly.limit(0).select("stt_id", "ymd", "hh", "rent_cnt", F.lit(0.0).alias("forecast"))
    history, best = hourly.filter(F.col("ymd") < days[0]), CANDIDATES[0]
    if len(days) > 2:
        trial = _expected(history.filter(F.col("ymd") < days[1]), history.filter(F.col("ymd") == days[1]))
        errors = trial.agg(*(F.avg(F.abs(_forecast(*c) - F.col("rent_cnt"))) for c in CANDIDATES)).first()
        best = min(zip(errors, range(len(CANDIDATES)), CANDIDATES))[2]
    wanted = _expected(history, hourly.filter(F.col("ymd") == days[0]))
    return wanted.select("stt_id", "ymd", "hh", "rent_cnt", _forecast(*best).alias("forecast"))
