"""Nearest places on the globe, against a comparison with all of them."""

import math
import random

from fundweave.operators.nearby import nearest_place
from fundweave.plans import stations, stations_sql
from tests.compare import assert_same, duck


def metres(a, b):
    lat, lon, other_lat, other_lon = map(math.radians, (*a, *b))
    half = (math.sin((other_lat - lat) / 2) ** 2
            + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2)
    return int(2 * 6_371_000 * math.asin(math.sqrt(min(1.0, half))) + 0.5)


def test_station_neighbours_match_sql(spark, odd):
    assert_same(stations.neighbour_report(spark, odd), duck(odd), stations_sql.STATION_NEIGHBOURS)


def test_nearest_place_anywhere(spark):
    """Made-up places: towns, lonely islands, both sides of the date line, a pole and equal spots."""
    rng = random.Random(2)
    spots = [(lat + rng.gauss(0, 0.01), lon + rng.gauss(0, 0.01)) for lat, lon in ((48.1, 11.5), (-33.9, 151.2)) * 40]
    spots += [(0.0, 179.9999), (0.0, -179.9999), (89.9999, 10.0), (89.9999, -170.0), (-60.0, 0.0), spots[0], spots[0]]
    table = spark.createDataFrame([(f"s{i:03}", *spot) for i, spot in enumerate(spots)], "id string, lat double, lon double")
    offered = table.where("CAST(substr(id, 2) AS INT) % 3 = 0 OR id >= 's080'")
    ids = {r.id for r in offered.collect()}
    found = {r.id: (r.distance_m, r.nearest_id) for r in nearest_place(table, offered).collect()}
    assert found == {f"s{i:03}": min((metres(spot, other), f"s{j:03}") for j, other in enumerate(spots)
                                     if i != j and f"s{j:03}" in ids) for i, spot in enumerate(spots)}
    assert nearest_place(table, offered.limit(0)).count() == 0
