"""Compare approximate aggregations and samples with exact results."""

import random

import numpy as np
import pytest

from pedalflow.plans import estimates as jobs
from pedalflow.reports import estimates
from pedalflow.sources import tables
from tests import rows
from tests.compare import sql_frame
from tests.rows import make_trip, tuples


@pytest.fixture(params=["sample_dir", "messy_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_rider_estimates_are_within_tolerance_and_ride_counts_are_exact(
    spark, data_dir
):
    expected_pdf = sql_frame(
        """SELECT start_station AS station, coalesce(ride_month, 'all') AS span, count(*) AS n,
                  count(DISTINCT (ride_date, user_day_code)) AS truth
           FROM dated_trips WHERE user_day_code <> '' AND start_station IS NOT NULL
           GROUP BY start_station, ROLLUP (ride_month)""",
        data_dir,
    )
    result_pdf = jobs.approx_riders_by_station(spark, data_dir).toPandas()
    joined_pdf = result_pdf.rename(columns={"ride_month": "span"}).merge(
        expected_pdf, "outer"
    )
    abs_error = (joined_pdf.riders - joined_pdf.truth).abs()
    assert (joined_pdf.rides == joined_pdf.n).all()
    assert (abs_error <= np.maximum(0.05 * joined_pdf.truth, 1)).all()


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    durations_pdf = sql_frame(
        """SELECT daypart, coalesce(user_type, 99) AS user_type, travel_time FROM trips
           WHERE daypart IS NOT NULL AND travel_time IS NOT NULL""",
        data_dir,
    )
    groups = dict(list(durations_pdf.groupby(["daypart", "user_type"]).travel_time))
    results = (
        jobs.approx_duration_quantiles(spark, data_dir)
        .fillna({"user_type": 99})
        .collect()
    )
    assert len(results) == len(groups)
    for daypart, user_type, ride_count, *quantiles in results:
        values = groups[daypart, user_type]
        rank_tolerance = 0.001 * ride_count + 1
        assert ride_count == len(values)
        for fraction, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= fraction * ride_count + rank_tolerance
            assert (values <= estimate).sum() >= fraction * ride_count - rank_tolerance


def test_heavy_routes_include_route_at_threshold_among_many_rare_routes(spark):
    routes = (
        [(1, 1)] * 1_000
        + [(1, 2)] * 100
        + [(2, 1)] * 99
        + [(3, n) for n in range(3_801)]
    )
    random.Random(1).shuffle(routes)
    trips_df = rows.make_trips_df(
        spark, [make_trip(start=start, end=end) for start, end in routes]
    )
    heavy_routes_df = estimates.approx_heavy_routes(trips_df.repartition(5), one_in=50)
    assert tuples(heavy_routes_df) == [(1, 1, 1_000, 5_000), (1, 2, 100, 5_000)]


def test_stratified_sample_retains_small_strata_and_is_deterministic(spark, data_dir):
    sample_df = jobs.stratified_trip_sample(spark, data_dir)
    strata_pdf = sql_frame(
        """SELECT period, coalesce(user_type, 99) AS user_type, count(*) AS n
           FROM rides GROUP BY ALL""",
        data_dir,
    )
    counts_df = (
        sample_df.fillna({"user_type": 99})
        .groupBy("period", "user_type", "weight")
        .count()
    )
    joined_pdf = counts_df.toPandas().merge(strata_pdf, "outer")
    assert joined_pdf.weight.tolist() == pytest.approx(
        np.maximum(joined_pdf.n / 200, 1).tolist()
    )
    assert np.where(
        joined_pdf.n <= 200,
        joined_pdf["count"] == joined_pdf.n,
        joined_pdf["count"].between(130, 275),
    ).all()

    rerun_df = estimates.stratified_trip_sample(
        tables.trips(spark, data_dir).repartition(5)
    )
    assert tuples(rerun_df) == tuples(sample_df)
