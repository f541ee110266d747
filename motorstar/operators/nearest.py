"""The nearest other point on the globe for every point of a group, at any distance.

Points lie in cubes of a grid around the globe. Whatever is within half a cube's side
of a point lies in its own cube or in those next to the point's own corner of it, so a
point that finds another that close is done. The others go on with cubes four times as
wide. These are far apart from each other by then, so a cube holds only a few of them,
and the pairs compared stay in proportion to the points however dense these are.

All joins are merge joins. The planner takes the points for smaller than they are, and
would otherwise gather them on the driver, to broadcast them again for every cube size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
#: Cube sides in earth radii, from about 24 m to twice the globe.
SIDES = [4.0 * 4.0 ** -k for k in range(10, -1, -1)]


def _place(side: float) -> list[Column]:
    """A point's three coordinates, counted in cubes."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    axes = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [(a / side).alias(n) for a, n in zip(axes, ("x", "y", "z"), strict=True)]


def _haversine(a: str, b: str) -> Column:
    """The square of half the straight distance between two points, in earth radii."""
    lat, lon = (F.radians(F.col(f"{b}.{c}") - F.col(f"{a}.{c}")) / 2 for c in ("latitude", "longitude"))
    return (F.pow(F.sin(lat), 2) + F.cos(F.radians(f"{a}.latitude")) * F.cos(F.radians(f"{b}.latitude"))
            * F.pow(F.sin(lon), 2))


def nearest_points(points: DataFrame, group: str) -> DataFrame:
    """Each point's nearest other point of its group, as (id, group, nearest_id, distance_km).

    ``points`` has a unique ``id``, ``latitude``, ``longitude`` and the group column,
    all without nulls. Equal distances go to the smaller id. A point alone in its
    group has nulls.
    """
    pole, edge = F.abs("latitude") == 90, F.col("longitude") == -180
    points = points.select("id", group, F.col("latitude") + 0.0, F.when(pole, 0.0).when(edge, 180.0).otherwise(
        F.col("longitude") + 0.0)).toDF("id", group, "latitude", "longitude").checkpoint()
    place = [group, "latitude", "longitude"]
    places = points.groupBy(place).agg(F.min("id").alias("first"), F.count("*").alias("n"))
    shared = points.join(places.where("n > 1").hint("merge"), place)
    second = shared.where("id <> first").groupBy(place).agg(F.min("id").alias("second"))
    found = [shared.join(second.hint("merge"), place).select(
        "id", F.when(F.col("id") == F.col("first"), F.col("second")).otherwise(F.col("first")).alias("nearest_id"),
        F.lit(0.0).alias("distance_km"))]
    places = places.checkpoint()
    waiting = places.where("n = 1").select(F.col("first").alias("id"), *place)
    for side in SIDES:
        near = waiting.select("id", *place, *_place(side))
        others = places.select(F.col("first").alias("id"), *place, *_place(side))
        for axis in ("x", "y", "z"):
            # Rounding gives the cube border next to the point; the cubes on both sides of it count.
            border = F.floor(F.col(axis) + 0.5)
            near = near.withColumn(axis, F.explode(F.array(border - 1, border)))
            others = others.withColumn(axis, F.floor(axis))
        pairs = near.alias("a").join(others.hint("merge").alias("b"), [F.col(f"a.{c}") == F.col(f"b.{c}") for c in (group, "x", "y", "z")])
        best = (pairs.where("a.id <> b.id").groupBy(F.col("a.id").alias("id"))
                .agg(F.min(F.struct(_haversine("a", "b").alias("h"), F.col("b.id").alias("id"))).alias("best")))
        # At the last side the cubes hold the whole globe.
        done = best.where(F.col("best.h") < ((side / 4) ** 2 if side < SIDES[-1] else 2.0)).checkpoint()
        found.append(done.select("id", F.col("best.id").alias("nearest_id"),
                                 (2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least("best.h", F.lit(1.0))))).alias("distance_km")))
        waiting = waiting.join(done.hint("merge"), "id", "left_anti").checkpoint()
        if waiting.isEmpty():
            break
    matches = found[0]
    for more in found[1:]:
        matches = matches.union(more)
    return points.select("id", group).join(matches.hint("merge"), "id", "left")
