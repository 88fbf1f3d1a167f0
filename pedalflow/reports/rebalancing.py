"""Plan the nightly rebalancing moves that offset each day's net bike flows.

Rides are pre-aggregated to one net balance per date and station, so each date has at most one row
per station regardless of ride volume. Dates are then planned in parallel, each by one task.
"""

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from pedalflow.functions.geo import AXES, EARTH_RADIUS_METRES
from pedalflow.operators.frequency import sums, value_counts
from pedalflow.reports.stations import station_points
from pedalflow.sources.trips import LEAVES_STATION, ROUTE_KEY, dated_rides
from pedalflow.storage.workspace import materialize

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOVES_SCHEMA = (
    "ride_date date, from_station bigint, to_station bigint, bikes bigint, metres int"
)


def plan_rebalancing(trips: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return ``ride_date, from_station, to_station, bikes, metres`` for each rebalancing move.

    On each date, stations with a surplus send exactly that surplus to stations with a deficit,
    matched greedily by nearest pair. Only rides between two stations with coordinates count.
    """
    points = materialize(station_points(snapshots))
    routes = value_counts(
        dated_rides(trips).where(LEAVES_STATION), "ride_date", *ROUTE_KEY
    )
    for join_key in ROUTE_KEY:
        routes = routes.join(
            points.selectExpr(f"id AS {join_key}"), join_key, "left_semi"
        )
    balances = (
        routes.selectExpr(
            "*", "stack(2, start_station, -rides, end_station, rides) AS (id, spare)"
        )
        .groupBy("ride_date", "id")
        .agg(*sums("spare"))
        .where("spare <> 0")
    )
    with_points = balances.join(points, "id").select(
        "ride_date", "id", "spare", "point.*"
    )
    # Each date is small but compute-heavy, so stop AQE from coalescing the partitions by size.
    num_partitions = int(trips.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_date = with_points.repartition(num_partitions, "ride_date").groupBy("ride_date")
    return by_date.applyInPandas(_match_nearest_stations, _MOVES_SCHEMA)


def _match_nearest_stations(stations: pd.DataFrame) -> pd.DataFrame:
    """Compute one date's moves with a nearest-neighbour chain, without enumerating all pairs.

    Repeatedly stepping to the nearest station with a balance of opposite sign ends at a pair of
    mutual nearest neighbours. Neither has a shorter move, so they can be matched immediately.
    """
    stations = stations.sort_values("id")
    ids = stations["id"].to_numpy()
    balances = stations["spare"].to_numpy(copy=True)
    points = stations[list(AXES)].to_numpy()
    ride_date = stations["ride_date"].iloc[0]
    moves, chain = [], []
    while balances.any():
        chain = chain or [balances.argmax()]
        candidates = np.flatnonzero(np.sign(balances) == -np.sign(balances[chain[-1]]))
        metres = _chords_to_metres(points[candidates] - points[chain[-1]])
        nearest = candidates[metres.argmin()]
        if chain[-2:-1] != [nearest]:
            chain.append(nearest)
            continue
        receiver, sender = sorted((chain.pop(), chain.pop()), key=balances.__getitem__)
        bikes = min(balances[sender], -balances[receiver])
        balances[[sender, receiver]] += [-bikes, bikes]
        moves.append((ride_date, ids[sender], ids[receiver], bikes, metres.min()))
    return pd.DataFrame(moves)


def _chords_to_metres(chords: np.ndarray) -> np.ndarray:
    half_chords = np.linalg.norm(chords, axis=1) / (2 * EARTH_RADIUS_METRES)
    half_angles = np.arcsin(np.minimum(1, half_chords))
    return np.floor(2 * EARTH_RADIUS_METRES * half_angles + 0.5).astype(np.int32)
