"""Ride distance and speed metrics from the GPS tracks included in some raw trip lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions import json_text
from pedalflow.functions.geo import great_circle_metres, to_cartesian
from pedalflow.operators.projection import with_computed
from pedalflow.sources.trip_lines import check_trip_lines

_MPS_TO_KMH = 3.6


def ride_track_summary(lines: DataFrame) -> DataFrame:
    """Add ``points, path_metres, direct_metres, tracked_seconds, speed_kmh`` to each valid line
    whose ``track`` is an array, and drop the other lines.

    A valid point has a longitude and latitude in ``at`` and an integer ``second``; other elements
    are ignored. Points are connected in time order without smoothing. Metrics are computed within
    each row, so no shuffle is needed.
    """
    # Filter before parsing: a matching line must contain the literal key or a Unicode escape.
    raw_line = F.col("raw_line")
    checked = check_trip_lines(
        lines.filter(raw_line.contains('"track"') | raw_line.contains("\\u"))
    )
    valid_lines = checked.filter("reason IS NULL").select(lines.columns)
    parsed = with_computed(valid_lines, "track", _parse_track())
    tracks = with_computed(
        parsed.filter("track IS NOT NULL"),
        "fixes",
        _sorted_valid_points(F.col("track")),
    )

    first = F.get("fixes", 0)
    last = F.try_element_at("fixes", F.lit(-1))
    distances = F.transform(
        "fixes",
        lambda fix, i: great_circle_metres(
            fix["point"], F.get("fixes", i + 1)["point"]
        ),
    )
    path_metres = F.aggregate(
        F.array_compact(distances),
        F.when(first.isNotNull(), 0.0),
        lambda acc, x: acc + x,
    )
    metrics = tracks.select(
        *lines.columns,
        F.size("fixes").cast("bigint").alias("points"),
        path_metres.alias("path_metres"),
        great_circle_metres(first["point"], last["point"]).alias("direct_metres"),
        (last["second"].cast("bigint") - first["second"]).alias("tracked_seconds"),
    )
    speed = F.try_divide(_MPS_TO_KMH * F.col("path_metres"), "tracked_seconds")
    return metrics.withColumn("speed_kmh", speed)


def _parse_track() -> Column:
    """Parse ``track`` into an array of ``at, second`` structs, with null for mistyped values."""

    def parse_leniently(element: Column) -> Column:
        coords = F.transform(json_text.json_items(element["at"]), json_text.json_number)
        second = json_text.json_integer(element["second"], "int")
        return F.struct(coords.alias("at"), second.alias("second"))

    schema = "track: array<struct<at: array<double>, second: int>>"
    parsed = json_text.parse_object("raw_line", schema)
    elements = json_text.json_items(
        json_text.parse_untyped_object("raw_line", ["track"])["track"]
    )
    members = F.transform(
        elements, lambda item: json_text.json_members(item, ["at", "second"])
    )
    return F.coalesce(parsed["track"], F.transform(members, parse_leniently))


def _sorted_valid_points(track: Column) -> Column:
    """Return the valid points, sorted by ``second`` and then by array index."""

    def to_gps_fix(element: Column, index: Column) -> Column:
        coords, second = element["at"], element["second"]
        longitude = F.get(coords, 0)
        latitude = F.get(coords, 1)
        in_range = (
            (F.size(coords) == 2) & (F.abs(longitude) <= 180) & (F.abs(latitude) <= 90)
        )
        point = to_cartesian(latitude, longitude).alias("point")
        return F.when(
            in_range & second.isNotNull(),
            F.struct(second.alias("second"), index, point),
        )

    return F.sort_array(F.array_compact(F.transform(track, to_gps_fix)))
