"""Nearest points against a comparison of all pairs, on made-up places."""

import math
import random

import pytest

from motorstar.operators.nearest import nearest_points


def distance(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p[2:]) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(h)))


def test_matches_all_pairs(spark):
    rng = random.Random(5)
    places = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(60)]
    places += [(40 + rng.gauss(0, 0.001), -100 + rng.gauss(0, 0.001)) for _ in range(120)]  # a dense town
    places += [(10.0, 179.99), (10.0, -179.98), (5.0, 5.0), (5.0, 5.0), (5.0, 5.0)]
    points = [(i, "AB"[i % 2], *p) for i, p in enumerate(places)]
    points += [(900, "far", 0.0, 0.0), (901, "far", 0.0, 180.0), (902, "alone", 1.0, 1.0)]
    df = spark.createDataFrame(points, "id long, fuel string, latitude double, longitude double")
    got = {r["id"]: r for r in nearest_points(df, "fuel").collect()}
    assert len(got) == len(points)
    for p in points:
        others = [(distance(p, o), o[0]) for o in points if o[1] == p[1] and o[0] != p[0]]
        want = min(others, default=(None, None))
        assert got[p[0]]["nearest_id"] == want[1]
        assert got[p[0]]["distance_km"] == (None if want[0] is None else pytest.approx(want[0], abs=1e-6))


def test_no_points_are_broadcast(spark):
    points = [(i, "A", i / 7, i / 3) for i in range(50)] + [(50, "A", 0.0, 0.0)]
    df = spark.createDataFrame(points, "id long, fuel string, latitude double, longitude double")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")  # any broadcast fails
    try:
        assert nearest_points(df, "fuel").where("nearest_id is not null").count() == 51
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
