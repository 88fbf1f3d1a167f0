"""Cluster stations by their hourly departure profiles."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.operators.frequency import sums, value_counts
from pedalflow.sources.trips import dated_trips
from pedalflow.storage.workspace import materialize

# K-means samples its initial centres per partition, so reproducible runs need fixed partitioning.
_PARTITIONS = 8
_SEEDS = range(20)


def station_profile_clusters(trips: DataFrame, k: int = 4) -> DataFrame:
    """Cluster stations with k-means on their 24 hourly departure shares.

    Returns ``station, rides, cluster, distance``, with ``k`` clusters unless there are fewer
    distinct profiles. ``cluster`` is the lowest station id in the cluster, and ``distance`` is the
    Euclidean distance to its centre.
    """
    profiles = materialize(_hourly_profiles(trips))
    distinct = sorted(
        row.profile for row in profiles.select("profile").distinct().take(k + 1)
    )
    centres = distinct if len(distinct) <= k else _fit_centres(profiles, k)

    with_distances = profiles.withColumn("distances", _distances_to(centres))
    assignments = with_distances.selectExpr(
        "station",
        "rides",
        "array_position(distances, array_min(distances)) AS centre",
        "array_min(distances) AS distance",
    )
    cluster_ids = assignments.groupBy("centre").agg(F.min("station").alias("cluster"))
    labelled = assignments.join(F.broadcast(cluster_ids), "centre")
    return labelled.select("station", "rides", "cluster", "distance")


def _distances_to(centres: list[list[float]]) -> Column:
    def euclidean_distance(centre: Column) -> Column:
        squared_diffs = F.zip_with(
            "profile", centre, lambda share, mean: (share - mean) ** 2
        )
        return F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))

    return F.transform(F.lit(centres).cast("array<array<double>>"), euclidean_distance)


def _hourly_profiles(trips: DataFrame) -> DataFrame:
    hourly = value_counts(
        dated_trips(trips.filter("start_station IS NOT NULL")),
        F.col("start_station").alias("station"),
        F.hour("started_at").alias("hour"),
    )
    shares = ", ".join(
        f"sum(IF(hour = {hour}, rides, 0)) / sum(rides)" for hour in range(24)
    )
    return hourly.groupBy("station").agg(
        F.expr(f"array({shares}) AS profile"), *sums("rides")
    )


def _fit_centres(profiles: DataFrame, k: int) -> list[list[float]]:
    """Run k-means to convergence, retrying with a new seed in the rare case of an empty cluster."""
    partitioned = profiles.repartition(_PARTITIONS, "station").sortWithinPartitions(
        "station"
    )
    vectors = partitioned.select(array_to_vector(F.col("profile")).alias("features"))
    for seed in _SEEDS:
        model = KMeans(
            k=k, seed=seed, initSteps=2 + seed, tol=1e-12, maxIter=10_000
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == k:
            return [centre.tolist() for centre in model.clusterCenters()]
    raise RuntimeError(
        f"k-means found no {k} non-empty clusters in {len(_SEEDS)} attempts"
    )
