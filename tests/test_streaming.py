"""Tests for streaming jobs with out-of-order data, restarts and replayed batches."""

import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from pedalflow.plans import catalog
from pedalflow.sources.files import stream_lines
from pedalflow.sources.tables import stream_table
from pedalflow.sources.trips import normalize_trips
from pedalflow.storage import dated
from pedalflow.streaming.backfill import backfill
from pedalflow.streaming.demand import (
    MonthlyDemand,
    StationHourlyFlow,
    WeeklyTopStations,
)
from pedalflow.streaming.ingest import TripIngest
from pedalflow.streaming.job import StreamJob
from pedalflow.streaming.sessions import RiderSessions
from pedalflow.streaming.stock import LowStockDemand, StationStatus
from tests import messy, rows
from tests.compare import assert_matches_sql
from tests.rows import make_df, make_snapshot, station, make_trip, trip_line, tuples


def open_stream(spark, data_dir, table):
    stream = stream_table(spark, str(data_dir), table)
    return normalize_trips(stream) if table == "raw_trips" else stream


def fail_before_batch_commit(job, streams):
    """Let the next batch write its tables and then fail, so that Spark will replay it."""
    original_apply = job.apply

    def apply_and_fail(batch, batch_id):
        original_apply(batch, batch_id)
        raise RuntimeError("stopped")

    job.apply = apply_and_fail
    with pytest.raises(StreamingQueryException, match="stopped"):
        job.catch_up(*streams)


@pytest.mark.parametrize(
    "name, kind, inputs",
    [
        ("stream_monthly_demand", MonthlyDemand, ["raw_trips"]),
        ("stream_weekly_top_stations", WeeklyTopStations, ["raw_trips"]),
        ("stream_station_hourly_flow", StationHourlyFlow, ["raw_trips"]),
        ("stream_rider_sessions", RiderSessions, ["raw_trips"]),
        ("stream_station_status", StationStatus, ["station_snapshots"]),
        ("stream_low_stock_demand", LowStockDemand, ["station_snapshots", "raw_trips"]),
    ],
)
def test_result_matches_sql_after_out_of_order_rows_and_batch_replay(
    spark, tmp_path, monkeypatch, name, kind, inputs
):
    monkeypatch.setattr(dated, "MAX_PIECES", 2)
    tables = messy.generate_tables(seed=2)
    output_dir = str(tmp_path / "job")
    num_chunks = 4
    for chunk in range(num_chunks):
        for table in inputs:
            chunk_rows = tables[table][chunk::num_chunks]
            rows.write_table(
                tmp_path / f"{table}.parquet/{chunk}.parquet", table, chunk_rows
            )
        streams = [open_stream(spark, tmp_path, table) for table in inputs]
        if chunk == 1:
            fail_before_batch_commit(kind(spark, output_dir), streams)
        else:
            kind(spark, output_dir).catch_up(*streams)
    data_dir = rows.write_tables(tmp_path / "whole", **tables)
    result = kind(spark, output_dir).result()
    assert assert_matches_sql(result, catalog.equivalent_sql()[name], data_dir) > 0


def test_ingest_processes_each_line_exactly_once_across_restart(spark, tmp_path):
    # The truncated JSON line is synthetic test data.
    for period in ("201801", "201802", "201803"):
        rows.write_lines(
            tmp_path / "inbox" / f"{period}_Usage_Bikes.json", [trip_line(), '{"_id']
        )
    lines = stream_lines(spark, str(tmp_path / "inbox"), files_per_batch=1)
    fail_before_batch_commit(TripIngest(spark, str(tmp_path / "job")), [lines])

    job = TripIngest(spark, str(tmp_path / "job"))
    job.catch_up(lines)
    assert job.table.folder.versions() == [0, 1, 2]
    assert tuples(job.result()) == [
        row
        for period in ("201801", "201802", "201803")
        for row in [(period, "loaded", 1, 300), (period, "malformed_json", 1, 0)]
    ]


@pytest.mark.parametrize("kind", [StationHourlyFlow, RiderSessions, LowStockDemand])
def test_single_day_batch_scans_only_nearby_week_partitions(
    spark, tmp_path, monkeypatch, kind
):
    def make_batch(*days):
        inputs = [
            rows.make_trips_df(spark, [make_trip(f"{day}T10:00:00") for day in days])
        ]
        if kind is LowStockDemand:
            snapshots = [
                make_snapshot(d.toordinal(), [station(1, dock_bikes=0)], f"{d} 09:30")
                for d in days[1:]
            ]
            inputs.insert(0, make_df(spark, "station_snapshots", snapshots))
        return job.prepare(*inputs)

    job = kind(spark, str(tmp_path))
    late_day = date(2018, 6, 6)
    job.apply(
        make_batch(*(date(2018, 1, 1) + timedelta(days=n) for n in range(365))), 0
    )

    scanned_files = []
    original_scan = dated.DatePartitionedTable._scan

    def spy_scan(table, segments, **options):
        scanned_files.extend(original_scan(table, segments).inputFiles())
        return original_scan(table, segments, **options)

    monkeypatch.setattr(dated.DatePartitionedTable, "_scan", spy_scan)
    job.apply(make_batch(late_day), 1)
    week = (late_day - date(1970, 1, 1)).days // 7
    assert (
        {week}
        <= {int(re.search(r"week=(\d+)", path)[1]) for path in scanned_files}
        <= {week, week + 1}
    )
    count_col = "rides" if kind is RiderSessions else "departures"
    assert job.result().filter(f"{count_col} = 2").count() == 1


class BatchRecorder(StreamJob):
    """Test job that records the source file months in each batch."""

    batches = ()

    def prepare(self, trips):
        return trips

    def apply(self, batch, batch_id):
        self.batches += (
            sorted({int(row.source_file[4:6]) for row in batch.collect()}),
        )

    def result(self):
        return list(self.batches)


@pytest.mark.parametrize(
    "batch_bytes, months",
    [(1 << 30, [[1, 2], [3, 4], [5]]), (1, [[n // 2] for n in range(2, 12)])],
)
def test_backfill_preserves_source_file_order_and_limits_batch_size(
    spark, tmp_path, batch_bytes, months
):
    history = spark.range(10, numPartitions=2).selectExpr(
        "'20180' || (5 - id % 5) AS source_file"
    )
    assert (
        backfill(BatchRecorder(spark, str(tmp_path)), [history], batch_bytes) == months
    )


def test_late_trip_merges_sessions_regardless_of_length(spark, tmp_path):
    hourly_trips = [
        make_trip(f"2018-05-0{d}T{h:02d}:00:00") for d in range(1, 8) for h in range(24)
    ]
    batches = [
        [*hourly_trips, make_trip("2018-05-08T01:00:00")],
        [make_trip("2018-05-08T00:00:00")],
    ]
    job = RiderSessions(spark, str(tmp_path))
    counts = []
    for batch_id, batch in enumerate(batches):
        job.apply(job.prepare(rows.make_trips_df(spark, batch)), batch_id)
        counts.append(tuples(job.result(), "rides"))
    assert counts == [[(1,), (168,)], [(170,)]]
    assert tuples(job.result(), "last_start") == [(datetime(2018, 5, 8, 1),)]


@pytest.mark.parametrize("alert_first", [True, False])
def test_alert_joins_next_day_trip_in_either_arrival_order(
    spark, tmp_path, alert_first
):
    alert_batch = (
        [make_snapshot(1, [station(1, dock_bikes=0)], "2018-05-01 23:30:00")],
        [],
    )
    trip_batch = (
        [],
        [make_trip("2018-05-02T00:29:59"), make_trip("2018-05-02T00:30:00")],
    )
    job = LowStockDemand(spark, str(tmp_path))
    for batch_id, (snapshots, trips) in enumerate(
        [alert_batch, trip_batch] if alert_first else [trip_batch, alert_batch]
    ):
        batch = job.prepare(
            make_df(spark, "station_snapshots", snapshots),
            rows.make_trips_df(spark, trips),
        )
        job.apply(batch, batch_id)
    assert tuples(job.result(), "station", "departures") == [(1, 1)]
