"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql import functions as F

from pedalflow.operators.runs import find_runs
from pedalflow.operators.slices import slice_groups
from pedalflow.plans import catalog
from pedalflow.sources import tables
from pedalflow.sources.trips import distinct_rides

JOBS = catalog.jobs()


@pytest.fixture
def plan_of(capsys, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name, fields",
    [
        ("rides_by_user_type", {"user_type"}),
        ("monthly_demand", {"$date"}),
        ("seasonal_demand", {"$date"}),
        ("daily_demand_trend", {"$date"}),
        ("user_type_by_daypart", {"$date", "user_type"}),
        ("duration_by_daypart", {"$date", "travel_time"}),
        ("station_ranking", {"idunplug_station", "idplug_station"}),
        ("top_station_overlap", {"idunplug_station", "idplug_station"}),
        ("route_matrix", {"idunplug_station", "idplug_station", "travel_time"}),
        ("peak_bikes_in_use", {"_id", "source_file", "$date", "travel_time"}),
        ("snapshots_by_period", {"id", "source_file"}),
    ],
)
def test_report_scans_once_and_prunes_unused_columns(
    spark, sample_dir, plan_of, name, fields
):
    plan = plan_of(JOBS[name](spark, sample_dir))
    [schema] = re.findall(r"ReadSchema: (.*)", plan)
    assert set(re.findall(r"([\w$]+):(?!struct|array)", schema)) == fields
    assert "Python" not in plan and "Join" not in plan


def test_readings_prune_unused_nested_station_fields(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["station_availability"](spark, sample_dir))
    assert "dock_bikes:int" in plan and "address" not in plan


def test_text_is_parsed_once_per_row(spark, sample_dir, plan_of):
    assert plan_of(JOBS["station_net_flow"](spark, sample_dir)).count("RLIKE") == 1
    plan = plan_of(JOBS["invalid_trip_records"](spark, sample_dir))
    assert len(re.findall(r"transform\(array\(from_json\(", plan)) == 2
    assert re.search(
        r"CASE WHEN isnull\(typed#\d+\) THEN transform\(array\(from_json", plan
    )


def test_rides_are_partially_deduplicated_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(distinct_rides(tables.trips(spark, sample_dir)))
    assert re.search(r"Exchange hashpartitioning.*\n.*WindowGroupLimit.*Partial", plan)


def test_slice_filter_does_not_duplicate_binary_search(spark, plan_of):
    single_key_df = spark.range(200).selectExpr("0 AS key", "id")
    sliced_df = slice_groups(
        single_key_df, ["key"], ["id"], bucket=None, rows_per_slice=1
    )
    assert (
        plan_of(sliced_df.filter("_slice.part > 3")).count(" <= ") == (200).bit_length()
    )


def test_only_runs_at_slice_boundaries_are_reshuffled(spark, plan_of):
    runs_df = find_runs(
        spark.range(100).selectExpr("0 AS key", "id", "id DIV 2 AS pair"),
        key=["key"],
        order=["id"],
        bucket=F.expr("id DIV 20"),
        first=["pair"],
        last=["pair"],
        continues=lambda prev, row: prev["pair"] == row["pair"],
    )
    unshuffled_plan, shuffled_plan = plan_of(runs_df).split("Exchange")
    assert "NOT _at_edge" in unshuffled_plan
    assert "_at_edge" in shuffled_plan and "NOT _at_edge" not in shuffled_plan
    assert spark.read.parquet(*runs_df.inputFiles()).filter("_at_edge").count() == 10


def test_station_name_lookup_applies_semi_join_before_sort(spark, sample_dir, plan_of):
    plan = plan_of(JOBS["top_stations_named"](spark, sample_dir))
    above_join, below_join = plan.split("LeftSemi")
    snapshot_plan = below_join[: below_join.index("station_snapshots")]
    assert re.search(r"Sort \[.*taken_at", above_join)
    assert "Sort" not in snapshot_plan and "Exchange" not in snapshot_plan


def test_top_stations_named_scans_trips_once(spark, sample_dir, plan_of):
    result_df = JOBS["top_stations_named"](spark, sample_dir)
    result_df.collect()
    assert plan_of(result_df).split("== Initial Plan ==")[0].count("raw_trips") == 1
