"""Graph analysis of rides between different stations.

Trips are first aggregated to one edge per route, so the iterative algorithms never rescan them.
"""

from pyspark.sql import DataFrame

from pedalflow.operators.communities import find_communities
from pedalflow.operators.frequency import value_counts
from pedalflow.operators.pagerank import pagerank
from pedalflow.operators.paths import shortest_paths
from pedalflow.operators.quantiles import distribution, lower_median
from pedalflow.reports.popularity import top_stations
from pedalflow.sources.trips import LEAVES_STATION, ROUTE_KEY


def _route_edges(trips: DataFrame) -> DataFrame:
    return value_counts(trips.filter(LEAVES_STATION), *ROUTE_KEY).toDF(
        "src", "dst", "weight"
    )


def station_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """Compute a PageRank ``score`` per ``station``, weighting edges by ride count."""
    return pagerank(_route_edges(trips), damping).toDF("station", "score")


def station_communities(trips: DataFrame) -> DataFrame:
    """Detect station communities and return ``station, degree, community, modularity``."""
    return find_communities(_route_edges(trips)).withColumnRenamed("node", "station")


def fastest_paths_from_hub(trips: DataFrame, min_seconds: int = 60) -> DataFrame:
    """Compute shortest paths from the busiest start station as ``station, seconds, legs``.

    Edge cost is the lower median of a route's travel times, ignoring those under ``min_seconds``.
    """
    hub_df = top_stations(trips.filter("start_station IS NOT NULL"), "start", k=1)
    valid_df = trips.filter(f"{LEAVES_STATION} AND travel_time >= {min_seconds}")
    edges_df = (
        distribution(valid_df, ROUTE_KEY, "travel_time")
        .groupBy(ROUTE_KEY)
        .agg(lower_median())
    )
    paths_df = shortest_paths(
        edges_df.toDF("src", "dst", "cost"), hub_df.selectExpr("station AS node")
    )
    return paths_df.toDF("station", "seconds", "legs")
