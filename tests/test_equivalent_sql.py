"""Compare each deterministic job with its equivalent SQL on sample, dirty and empty tables."""

import pytest

from pedalflow.operators import asof, slices
from pedalflow.plans import catalog
from pedalflow.reports.journeys import ride_chains
from pedalflow.reports.stock import stock_at_departure
from pedalflow.sources import tables
from tests.compare import assert_matches_sql

JOBS = catalog.jobs()
SQL = catalog.equivalent_sql()


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir", "empty_dir"])
@pytest.mark.parametrize("name", SQL)
def test_job_matches_equivalent_sql(spark, request, name, data):
    data_dir = request.getfixturevalue(data)
    row_count = assert_matches_sql(JOBS[name](spark, data_dir), SQL[name], data_dir)
    assert row_count > 0 or data == "empty_dir"


def test_ride_chains_match_sql_when_skewed_riders_are_sliced(spark, messy_dir):
    result_df = ride_chains(tables.trips(spark, messy_dir), rides_per_slice=3)
    assert_matches_sql(result_df, SQL["ride_chains"], messy_dir)


def test_stock_at_departure_matches_sql_when_skewed_station_is_sliced(
    spark, messy_dir, monkeypatch
):
    sliced_dfs = []

    def slice_groups_spy(*args):
        sliced_dfs.append(slices.slice_groups(*args))
        return sliced_dfs[-1]

    monkeypatch.setattr(asof, "slice_groups", slice_groups_spy)
    trips_df = tables.trips(spark, messy_dir)
    snapshots_df = tables.snapshots(spark, messy_dir)
    result_df = stock_at_departure(trips_df, snapshots_df, rows_per_slice=5)
    assert_matches_sql(result_df, SQL["stock_at_departure"], messy_dir)
    assert sliced_dfs[0].filter("station = 1 AND _slice.part > 5").count() > 0
