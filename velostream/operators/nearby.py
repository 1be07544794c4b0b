"""The nearest stations that have bikes, found ring by ring on a grid over the sphere.

Positions become points of the unit sphere in space, and the grid is one of cubes. So cells near a
pole or on either side of the date line are neighbours like any others. A station looks at its own
cube and the 26 around it: all that is nearer than the side of a cube lies there. Where that doesn't
settle the answer, it goes on to cubes of four times the side.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from velostream.operators.layout import materialize
from velostream.operators.sequence import rank_top

EARTH_RADIUS_M = 6_371_000
DECIMAL = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
FIRST_SIDE = 2.0 ** -14  # of a cube, in radii: about 390 m on the ground
WHOLE_SPHERE = 2.0  # with cubes of this side, all points lie in the cubes around any of them


def degrees(text: Column, limit: int) -> Column:
    """Decimal degrees; null unless a number from ``-limit`` to ``limit``."""
    value = F.when(text.rlike(DECIMAL), F.trim(text).try_cast("double"))
    return F.when(value.between(-limit, limit), value)


def positions(directory: DataFrame) -> DataFrame:
    """``stt_id``, ``lat`` and ``lon`` of the stations of a directory that have a valid position."""
    return (directory.select("stt_id", degrees(F.col("stt_lttd"), 90).alias("lat"), degrees(F.col("stt_lgtd"), 180).alias("lon"))
            .filter(F.col("lat").isNotNull() & F.col("lon").isNotNull()))


def half_chord(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Half the straight line between two points of the unit sphere (degrees)."""
    a, b = F.radians(lat1), F.radians(lat2)
    square = F.pow(F.sin((b - a) / 2), 2) + F.cos(a) * F.cos(b) * F.pow(F.sin(F.radians(lon2 - lon1) / 2), 2)
    return F.sqrt(F.least(square, F.lit(1.0)))


def _cube(lat: str, lon: str, side: float) -> Column:
    """The cube that a position lies in, as its three numbers."""
    a, b = F.radians(lat), F.radians(lon)
    return F.struct(*(F.floor(v / side).alias(c) for v, c in ((F.cos(a) * F.cos(b), "x"), (F.cos(a) * F.sin(b), "y"), (F.sin(a), "z"))))


def nearest_with_bikes(places: DataFrame, levels: DataFrame, n: int = 3) -> DataFrame:
    """For each of ``places`` (stt_id, lat, lon) the ``n`` nearest others whose level is above 0.

    Equal distances go by station id. Of stations at the very same position only the first ``n + 1``
    can be among anyone's nearest, so that a crowded position doesn't multiply.
    """
    stocked = places.join(levels.filter("lst_prk_cnt > 0").select("stt_id", "lst_prk_cnt"), "stt_id")
    goals = materialize(rank_top(stocked, ["lat", "lon"], [F.asc("stt_id")], n + 1).select(
        F.col("stt_id").alias("near_stt_id"), F.col("lat").alias("to_lat"), F.col("lon").alias("to_lon"), F.col("lst_prk_cnt").alias("bikes")))
    around = F.array(*(F.struct(*(F.lit(v).alias(c) for v, c in zip(step, "xyz"))) for step in product((-1, 0, 1), repeat=3)))
    waiting, found, side = materialize(places), None, FIRST_SIDE
    while not waiting.isEmpty():
        here = waiting.withColumn("at", _cube("lat", "lon", side)).withColumn("step", F.explode(around))
        cells = here.select("stt_id", "lat", "lon", *((F.col(f"at.{c}") + F.col(f"step.{c}")).alias(c) for c in "xyz"))
        there = goals.select("*", _cube("to_lat", "to_lon", side).alias("at")).select("*", "at.x", "at.y", "at.z")
        chord = half_chord(F.col("lat"), F.col("lon"), F.col("to_lat"), F.col("to_lon"))
        pairs = cells.join(there, list("xyz")).filter("stt_id <> near_stt_id").withColumn("half", chord)
        near = rank_top(pairs, ["stt_id"], [F.asc("half"), F.asc("near_stt_id")], n)
        last = near.groupBy("stt_id").agg(F.count("*").alias("found"), F.max("half").alias("farthest"))
        settled = last.filter(((F.col("found") == n) & (2 * F.col("farthest") <= side)) | F.lit(side >= WHOLE_SPHERE)).select("stt_id")
        near = materialize(near.join(settled, "stt_id", "left_semi").select(
            "stt_id", F.col("rank").cast("int").alias("rank"), "near_stt_id",
            (2 * EARTH_RADIUS_M * F.asin("half")).alias("distance_m"), "bikes"))
        found = near if found is None else found.unionByName(near)
        if side >= WHOLE_SPHERE:
            break
        waiting, side = materialize(waiting.join(near, "stt_id", "left_anti")), side * 4
    return found if found is not None else places.sparkSession.createDataFrame(
        [], "stt_id STRING, rank INT, near_stt_id STRING, distance_m DOUBLE, bikes INT")
