"""Compare grid-based spatial searches with brute force on clusters, a pole and the antimeridian."""

import math
import random

import pytest

from pedalflow.functions.geo import EARTH_RADIUS_METRES, to_cartesian
from pedalflow.operators.spatial import nearest_neighbours, proximity_groups
from tests.rows import tuples


def generate_locations():
    rng = random.Random(8)

    def make_cluster(latitude, longitude, degrees, count):
        return [
            (
                latitude + rng.uniform(-degrees, degrees),
                longitude + rng.uniform(-degrees, degrees),
            )
            for _ in range(count)
        ]

    locations = (
        make_cluster(41.35, -13.6, 0.02, 150) + [(41.35, -13.6)] * 120 + [(-30.0, 20.0)]
    )
    locations += make_cluster(41.351, -13.6, 0.0003, 80) + make_cluster(
        41.352, -13.61, 0.00001, 30
    )
    locations += [
        (lat, lon - 360 * (lon > 180)) for lat, lon in make_cluster(0, 180, 0.004, 25)
    ]
    locations += [
        (90 - rng.uniform(0, 0.005), rng.uniform(-180, 180)) for _ in range(20)
    ]
    locations += [(10 + step * 0.0018, 10.0) for step in range(70)]
    return dict(zip(rng.sample(range(10_000), len(locations)), locations))


def haversine_metres(origin, destination):
    (lat1, lon1), (lat2, lon2) = map(math.radians, origin), map(
        math.radians, destination
    )
    lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    half_chord = math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term)
    return round(2 * EARTH_RADIUS_METRES * math.asin(half_chord))


LOCATIONS = generate_locations()
NEIGHBOURS_BY_LOCATION = {
    location_id: sorted(
        (haversine_metres(coords, neighbour_coords), neighbour_id)
        for neighbour_id, neighbour_coords in LOCATIONS.items()
        if neighbour_id != location_id
    )
    for location_id, coords in sorted(LOCATIONS.items())
}


@pytest.fixture(scope="module")
def points(spark):
    rows = [(location_id, *coords) for location_id, coords in LOCATIONS.items()]
    locations_df = spark.createDataFrame(
        rows, "id bigint, latitude double, longitude double"
    )
    return locations_df.withColumn("point", to_cartesian("latitude", "longitude"))


@pytest.mark.parametrize("k, limit", [(3, 1_000), (1, 40)])
def test_nearest_neighbours(points, k, limit):
    assert tuples(nearest_neighbours(points, k, limit)) == [
        (location_id, rank, neighbour_id, distance)
        for location_id, neighbours in NEIGHBOURS_BY_LOCATION.items()
        for rank, (distance, neighbour_id) in enumerate(neighbours[:k], 1)
        if distance <= limit
    ]


def test_proximity_groups(points):
    groups = {}
    for root_id in NEIGHBOURS_BY_LOCATION:
        frontier = [root_id]
        while frontier:
            location_id = frontier.pop()
            if location_id not in groups:
                groups[location_id] = root_id
                frontier += [
                    neighbour_id
                    for distance, neighbour_id in NEIGHBOURS_BY_LOCATION[location_id]
                    if distance <= 200
                ]
    assert tuples(proximity_groups(points, 200)) == sorted(groups.items())
