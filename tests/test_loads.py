"""Tests for batch load idempotency, crash recovery and quarantine. Invalid lines are synthetic."""

import json
from datetime import date

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from pedalflow.loads import archive, feeds
from pedalflow.loads.deliveries import DeliveryTable
from pedalflow.loads.publish import publish_trips, read_published
from pedalflow.loads.resends import RideTable, StationDayCounts
from pedalflow.loads.screened import LOADED_STATION_COLUMNS, LOADED_TRIP_COLUMNS
from pedalflow.reports.stations import station_directory
from pedalflow.sources.files import monthly_file_names
from pedalflow.sources.snapshots import from_polls
from pedalflow.sources.trips import distinct_rides, normalize_trips, with_start
from pedalflow.storage import filesystem, keyed
from tests import rows
from tests.rows import make_df, station, make_trip, trip_line, tuples, write_lines


def write_year(input_dir, january_lines):
    for file_name in monthly_file_names(2018):
        write_lines(
            input_dir / file_name,
            january_lines if file_name.startswith("201801") else [],
        )
    return str(input_dir)


def make_resent_trips_df(spark, *trips):
    return with_start(normalize_trips(make_df(spark, "trip_resends", trips)))


def make_snapshot_line(taken_at, *stations):
    return json.dumps({"_id": taken_at, "stations": stations})


def test_every_input_line_is_loaded_or_quarantined(spark, tmp_path):
    input_dir = write_year(tmp_path / "in", [trip_line(), "", "{}", trip_line()])
    result = feeds.load_trip_year(spark, input_dir, 2018, str(tmp_path / "out"))
    assert tuples(result.loaded, "period") == [("201801",)] * 2
    assert distinct_rides(result.loaded).count() == 2
    assert all("/period=201801/" in path for path in result.loaded.inputFiles())
    assert tuples(result.quarantined) == [
        ("201801_Usage_Bikes.json", "malformed_json", ""),
        ("201801_Usage_Bikes.json", "missing_key", "{}"),
    ]


def test_load_fails_when_monthly_file_is_missing(spark, tmp_path):
    write_lines(tmp_path / "201801_Usage_Bikes.json", [trip_line()])
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        feeds.load_trip_year(spark, str(tmp_path), 2018, str(tmp_path / "out"))


@pytest.mark.parametrize(
    "load, columns",
    [
        (feeds.load_trip_files, LOADED_TRIP_COLUMNS),
        (feeds.load_station_files, LOADED_STATION_COLUMNS),
    ],
)
def test_loading_no_files_returns_empty_table_with_schema(
    spark, tmp_path, load, columns
):
    loaded_df, quarantined_df = load(spark, [], str(tmp_path))
    assert loaded_df.dtypes == list(columns.items())
    assert loaded_df.count() == quarantined_df.count() == 0


def test_rerun_overwrites_reports(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    for attempt, user_type in enumerate([1, 2]):
        input_dir = write_year(
            tmp_path / f"in{attempt}", [trip_line(user_type=user_type)]
        )
        report_df = feeds.run_yearly_report(spark, input_dir, 2018, output_dir)
    user_types_df = report_df.filter("report = 'user_type'").drop("report")
    assert tuples(user_types_df) == [("all", "2", 1, 1.0), ("day", "2", 1, 1.0)]
    assert spark.read.parquet(f"{output_dir}/reports").count() == report_df.count()
    assert tuples(spark.read.parquet(f"{output_dir}/trips"), "user_type") == [(2,)]


def test_station_report_lists_top_stations_and_is_idempotent(spark, tmp_path):
    lines = [trip_line(make_trip(start=start, end=2)) for start in (1, 1, None)]
    trips_dir = write_year(tmp_path / "trips", [*lines, "{"])
    output_dir = str(tmp_path / "out")
    poll_lines = [
        make_snapshot_line(
            "2018-03-01T10:00:00", station(1, dock_bikes=0), station(7, activate=0)
        ),
        make_snapshot_line(
            "2019-01-01T00:00:00.5", station(1, name="Renamed"), station(7, name=None)
        ),
        make_snapshot_line("2018-02-30T10:00:00", station(9)),
    ]
    write_lines(tmp_path / "polls" / "Bikes_Docks_201803.json", poll_lines)
    for _ in range(2):
        report = feeds.run_station_report(
            spark, trips_dir, str(tmp_path / "polls"), 2018, 1, output_dir
        )
    assert tuples(
        spark.read.parquet(f"{output_dir}/stations"), *report.stations.columns
    ) == [
        (1, "Renamed", 2, 0, 1, None, 1, 0, 1),
        (2, None, 0, 3, None, 1, 0, 0, 0),
        (7, "Station 7", 0, 0, None, None, 1, 1, 0),
        (None, None, 1, 0, 2, None, 0, 0, 0),
    ]
    assert tuples(report.top) == [("end", 1, 2, None, 3), ("start", 1, 1, "Renamed", 2)]
    quarantined_df = spark.read.parquet(f"{output_dir}/polls").filter(
        "outcome = 'quarantined'"
    )
    assert tuples(quarantined_df, "file_name", "reason") == [
        ("Bikes_Docks_201803.json", "bad_time")
    ]


def test_archive_reload_overwrites_only_the_reloaded_period(spark, tmp_path):
    def archive_period(subdir, period, *lines):
        path = write_lines(tmp_path / subdir / f"{period}_Usage_Bikes.json", lines)
        return archive.archive_trip_files(spark, [path], str(tmp_path / "archive"))

    def make_line(ride_id, seconds):
        return trip_line(make_trip(_id=ride_id, seconds=seconds))

    archive_period("first", 201802, make_line("a", 9), "{")
    archive_period(
        "first", 201801, make_line("a", 1), make_line(None, 2), make_line(None, 2)
    )
    result = archive_period("again", 201802, make_line("a", 4), make_line("a", 3))
    assert result.quarantined.count() == 0
    assert spark.read.parquet(str(tmp_path / "archive")).count() == 5
    latest_rides = tuples(
        archive.get_latest_rides(result.loaded),
        "ride_id",
        "period",
        "travel_time",
        "copies",
    )
    assert latest_rides == [
        ("a", "201802", 3, 3),
        (None, "201801", 2, 1),
        (None, "201801", 2, 1),
    ]


def test_station_directory_can_be_built_from_archived_polls(spark, tmp_path):
    line = make_snapshot_line(
        "2018-03-01T10:00:00",
        station(1, longitude=-1e-5),
        "junk",
        station(2, latitude=None),
    )
    path = write_lines(
        tmp_path / "Bikes_Stations_201803.json", [line, line, '{"error": 1}']
    )
    for _ in range(2):
        polls_df, quarantined_df = archive.archive_station_files(
            spark, [path], str(tmp_path / "out")
        )
    assert polls_df.count() == 2 and tuples(quarantined_df, "reason") == [
        ("no_stations",)
    ]
    directory = tuples(
        station_directory(from_polls(polls_df)), "station", "longitude", "readings"
    )
    assert directory == [(1, -1e-5, 1), (2, None, 1)]


def test_publish_compacts_late_rides_into_one_file_per_month(spark, tmp_path):
    trips_df = rows.make_trips_df(
        spark, [make_trip(f"2018-0{1 + n % 2}-05T10:00:00") for n in range(80)]
    )
    assert (
        len(publish_trips(trips_df.repartition(8), str(tmp_path)).loaded.inputFiles())
        == 2
    )


def test_rejected_file_loads_no_rows_and_reports_first_invalid_line(
    spark, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    valid_lines = [trip_line() for _ in range(60)]
    paths = [
        write_lines(tmp_path / "201801_a.json", valid_lines),
        write_lines(
            tmp_path / "201802_a.json", [*valid_lines[:41], "", *valid_lines[41:], "{"]
        ),
    ]
    report_df = feeds.load_valid_files(spark, paths, str(tmp_path / "out"))
    assert tuples(report_df) == [
        ("201801_a.json", "loaded", 60, 0, None, 60),
        ("201802_a.json", "refused", 62, 2, 42, 0),
    ]
    assert set(tuples(spark.read.parquet(str(tmp_path / "out")), "period")) == {
        ("201801",)
    }


def test_publish_is_idempotent_and_partitions_by_month(spark, tmp_path):
    trips_df = rows.make_trips_df(
        spark,
        [
            make_trip("2018-01-31T23:59:59"),
            make_trip("2018-02-01T00:00:00"),
            make_trip("?"),
        ],
    )
    first_run_rows = tuples(publish_trips(trips_df, str(tmp_path)).loaded)
    publish_trips(trips_df, str(tmp_path))
    published_df, quarantined_df = read_published(spark, str(tmp_path))
    assert tuples(published_df) == first_run_rows and len(first_run_rows) == 2
    assert spark.read.parquet(str(tmp_path)).count() == 3
    assert tuples(quarantined_df, "start_text") == [("?",)]
    [(path,)] = (
        published_df.filter("ride_month = '201802'")
        .select(F.input_file_name())
        .collect()
    )
    assert "/ride_month=201802/" in path


def test_deliveries_load_exactly_once_after_crash(spark, tmp_path, monkeypatch):
    january_trip = make_trip("2018-01-05T10:00:00", source_file="a")
    late_trip = make_trip("2018-01-06T10:00:00", seconds=None, source_file="b")
    trips_df = rows.make_trips_df(
        spark, [january_trip, january_trip, late_trip, make_trip("", source_file="c")]
    )
    assert DeliveryTable(spark, str(tmp_path)).load(trips_df, max_deliveries=1) == 1

    def simulate_crash(session, staging_path, _):
        """Fail and leave orphaned staging files, as a killed process would."""
        monkeypatch.undo()
        filesystem.move(session, staging_path, f"{staging_path}-abandoned")
        raise OSError("stopped")

    monkeypatch.setattr(filesystem, "move", simulate_crash)
    with pytest.raises(OSError, match="stopped"):
        DeliveryTable(spark, str(tmp_path)).load(trips_df)

    table = DeliveryTable(spark, str(tmp_path))
    assert [table.load(trips_df), table.load(trips_df)] == [2, 0]
    assert tuples(table.ledger()) == [("a",), ("b",), ("c",)]
    assert tuples(table.summary()) == [("201801", "a", 2, 600), ("201801", "b", 1, 0)]


def test_resend_upserts_are_idempotent_and_order_independent(spark, tmp_path):
    ride_table = RideTable(spark, str(tmp_path))
    ride_table.create(
        rows.make_trips_df(spark, [make_trip(_id="a"), make_trip(_id="b")]).select(
            "ride_id", "travel_time"
        )
    )
    batch1_df = make_resent_trips_df(
        spark,
        make_trip(_id="a", seconds=None, resend_id=5),
        make_trip(_id="c", resend_id=1),
    )
    batch2_df = make_resent_trips_df(
        spark,
        make_trip(_id="a", resend_id=4),
        make_trip(_id="c", seconds=7, resend_id=2),
    )
    assert [
        ride_table.merge(df) for df in (batch1_df, batch2_df, batch1_df, batch2_df)
    ] == [2, 1, 0, 0]
    assert ride_table.folder.versions() == [0, 1, 2]
    assert tuples(ride_table.read()) == [
        ("a", "updated", 5, None),
        ("b", "kept", None, 300),
        ("c", "inserted", 2, 7),
    ]


def test_count_refresh_applies_ride_corrections_exactly_once(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "FULL_COPY_EVERY", 2)
    ride_table = RideTable(spark, str(tmp_path / "rides"))
    counts_table = StationDayCounts(spark, str(tmp_path / "counts"))
    initial_df = with_start(
        rows.make_trips_df(
            spark,
            [make_trip(_id="a"), make_trip(_id="b"), make_trip(_id="c", start=None)],
        )
    )
    ride_table.create(initial_df.select("ride_id", "ride_date", "start_station"))
    ride_table.merge(
        make_resent_trips_df(
            spark,
            make_trip(_id="a", start=8, resend_id=1),
            make_trip("", _id="c", resend_id=2),
        )
    )
    ride_table.merge(
        make_resent_trips_df(
            spark, make_trip("2018-01-02T10:00:00", _id="a", resend_id=3)
        )
    )
    counts_table.refresh(ride_table)
    counts_table.refresh(ride_table)
    assert tuples(counts_table.compared_with(version=0)) == [
        (date(2018, 1, 1), 1, 2, 1),
        (date(2018, 1, 1), None, 1, 0),
        (date(2018, 1, 2), 1, 0, 1),
    ]
