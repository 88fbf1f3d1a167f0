"""Geospatial proximity searches using equi-joins on a 3D grid.

Inputs have a unique ``id`` and a ``point`` from :func:`pedalflow.functions.geo.to_cartesian`.
Distances are rounded to whole metres. Euclidean distance never exceeds great-circle distance, so
searching the grid cells within a given radius finds every match.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.geo import AXES, great_circle_metres
from pedalflow.operators.components import connected_components
from pedalflow.operators.ranking import top_k
from pedalflow.storage.workspace import materialize

_FINEST_CELL_METRES = 0.25


def _grid_cell(cell_size: str) -> Column:
    return F.expr(
        f"struct({', '.join(f'floor(point.{a} / ({cell_size})) AS {a}' for a in AXES)})"
    )


def _explode_nearby_cells(df: DataFrame, radius: str, cell_size: str) -> DataFrame:
    """Replicate each row for every ``near_cell`` within ``radius`` of its point along each axis."""
    for axis in AXES:
        low, high = (
            f"floor((point.{axis} {sign} {radius}) / ({cell_size}))" for sign in "-+"
        )
        df = df.selectExpr("*", f"explode(sequence({low}, {high})) AS {axis}")
    return df.withColumn("near_cell", F.struct(*AXES)).drop(*AXES)


def _distance_metres() -> Column:
    return F.floor(great_circle_metres("point", "near_point") + 0.5).cast("int")


def nearest_neighbours(points: DataFrame, k: int, max_metres: int) -> DataFrame:
    """Find each point's ``k`` nearest neighbours within ``max_metres``, breaking ties by lowest id.

    Returns ``id, rank, neighbour, metres``. The result is exact, and two optimisations keep dense
    areas cheap. Among points with identical coordinates, only the ``k + 1`` lowest ids are
    candidates. The grid is also hierarchical, halving the cell size at each level: if a point's
    cell holds enough neighbours, that cell's diagonal bounds the search radius.
    """
    max_radius = max_metres + 1
    finest_level = math.ceil(math.log2(max_radius / _FINEST_CELL_METRES))
    cell_size = f"{max_radius} / pow(2, level)"

    def explode_grid_levels(df: DataFrame) -> DataFrame:
        levels = df.selectExpr(
            "id", "point", f"explode(sequence(0, {finest_level})) AS level"
        )
        return levels.withColumn("cell", _grid_cell(cell_size))

    points = materialize(points.select("id", "point"))
    targets = materialize(explode_grid_levels(top_k(points, ["point"], ["id"], k + 1)))
    eligible_cells = (
        targets.groupBy("level", "cell").count().filter(f"count > {k} OR level = 0")
    )

    # Pad the radius by one metre to include points that tie with the last neighbour after rounding.
    query_points = (
        explode_grid_levels(points)
        .join(eligible_cells, ["level", "cell"], "left_semi")
        .groupBy("id", "point")
        .agg(F.expr(f"least(min(sqrt(3) * {cell_size}) + 1, {max_radius}) AS reach"))
        .withColumn("level", F.expr(f"int(log2({max_radius} / reach))"))
    )
    candidates = _explode_nearby_cells(query_points, "reach", cell_size).join(
        targets.selectExpr(
            "level", "cell AS near_cell", "id AS neighbour", "point AS near_point"
        ),
        ["level", "near_cell"],
    )
    in_range = candidates.withColumn("metres", _distance_metres()).filter(
        f"id <> neighbour AND metres <= least(reach, {max_metres})"
    )
    nearest = top_k(in_range, ["id"], ["metres", "neighbour"], k)
    return nearest.select("id", "rank", "neighbour", "metres")


def proximity_groups(points: DataFrame, max_metres: int) -> DataFrame:
    """Cluster points that are transitively connected by distances of at most ``max_metres``.

    Returns ``id, group_id``, where ``group_id`` is the lowest id in the cluster. Cells are sized so
    that all their points are within range of each other, so only cells need linking. A semi-join
    stops at the first pair that links two cells, and point pairs are never emitted.
    """
    cell_size = (max_metres + 0.25) / math.sqrt(3)
    radius = max_metres + 0.5
    members = materialize(
        points.select("id", "point", _grid_cell(f"{cell_size}D").alias("cell"))
    )
    bounds = [
        F.expr(f"{agg}(point.{a}) AS {agg}_{a}") for a in AXES for agg in ("min", "max")
    ]
    cells = members.groupBy("cell").agg(F.min("id").alias("node"), *bounds)
    cell_nodes = cells.select("cell", "node")

    distinct_points = members.select("cell", "point").distinct()
    bbox_distance_sq = " + ".join(
        f"pow(greatest(min_{a} - point.{a}, point.{a} - max_{a}, 0), 2)" for a in AXES
    )
    candidates = (
        _explode_nearby_cells(
            distinct_points.join(cell_nodes, "cell"), f"{radius}D", f"{cell_size}D"
        )
        .join(
            cells.withColumnsRenamed({"cell": "near_cell", "node": "near_node"}),
            "near_cell",
        )
        .filter(f"node > near_node AND sqrt({bbox_distance_sq}) <= {radius}")
    )
    edges = candidates.join(
        distinct_points.toDF("target_cell", "near_point"),
        F.expr("near_cell = target_cell") & (_distance_metres() <= max_metres),
        "left_semi",
    )
    components = connected_components(
        edges.selectExpr("node AS src", "near_node AS dst")
    )
    return (
        members.join(cell_nodes, "cell")
        .join(components, "node", "left")
        .selectExpr("id", "coalesce(component, node) AS group_id")
    )
