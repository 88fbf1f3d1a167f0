"""Test the models for holdout accuracy, data leakage and robustness to dirty data."""

from datetime import date, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalflow.models import (
    clusters,
    demand,
    empty_stations,
    ride_outcomes,
    rider_traits,
)
from pedalflow.models.holdout import held_out
from pedalflow.plans import models as jobs
from pedalflow.sources import tables
from tests import rows
from tests.compare import sql_frame
from tests.rows import make_df, make_snapshot, station, make_trip, tuples
from tests.usage import measure_usage

IS_HOLDOUT_RIDE = "right(ride_id, 1) IN ('0', '1', '2')"
IS_HOLDOUT_RIDER = "coalesce(right(user_day_code, 1) IN ('0', '1', '2'), false)"
HAS_ROUTE = "start_station IS NOT NULL AND end_station IS NOT NULL"


def replace_values_where(df, column, condition, value):
    return df.withColumn(column, F.when(condition, value).otherwise(F.col(column)))


def assert_same_values(left_df, right_df, key_cols, column):
    left_rows = tuples(left_df, *key_cols, column)
    right_rows = tuples(right_df, *key_cols, column)
    assert left_rows and [row[:-1] for row in left_rows] == [
        row[:-1] for row in right_rows
    ]
    values = np.array([row[-1] for row in left_rows], dtype=float)
    np.testing.assert_allclose(
        values, np.array([row[-1] for row in right_rows], dtype=float), 1e-9
    )
    assert np.isfinite(values).all()
    return values


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_weather_model_matches_ordinary_least_squares(spark, request, data):
    data_dir = request.getfixturevalue(data)
    daily_pdf = sql_frame(
        """SELECT 1 AS intercept, temp_c, rain_mm, isodow(ride_date) > 5 AS weekend,
                  month(ride_date) = 8 AS august, count(*) AS n
           FROM dated_trips JOIN weather_days ON obs_date = ride_date
           WHERE isfinite(temp_c) AND isfinite(rain_mm) GROUP BY ride_date, temp_c, rain_mm""",
        data_dir,
    ).astype(float)
    features_pdf = daily_pdf.drop(columns="n")
    expected = dict(
        zip(features_pdf, np.linalg.lstsq(features_pdf, daily_pdf.n, rcond=None)[0])
    )
    result_df = jobs.weather_demand_model(spark, data_dir)
    assert dict(tuples(result_df, "term", "coefficient")) == pytest.approx(
        expected, rel=1e-9
    )
    assert set(tuples(result_df, "days")) == {(len(daily_pdf),)}


@pytest.mark.parametrize(
    "first_day, rain",
    [
        (date(2018, 1, 1), lambda n: n % 4),
        (date(2018, 7, 10), lambda n: 0.1 * (n % 9) + 0.3),
    ],
    ids=["no august", "rain follows temperature"],
)
def test_rank_deficient_fit_returns_null_coefficients(spark, first_day, rain):
    dates = [first_day + timedelta(days=n) for n in range(40)]
    weather = [
        {"obs_date": d, "temp_c": n % 9, "rain_mm": rain(n)}
        for n, d in enumerate(dates)
    ]
    trips_df = rows.make_trips_df(
        spark, [make_trip(f"{day}T10:00:00") for day in dates + dates[::3]]
    )
    result_df = demand.weather_demand_model(
        trips_df, make_df(spark, "weather_days", weather)
    )
    assert tuples(result_df, "coefficient", "days") == [(None, 40)] * 5


def test_demand_forecast_beats_station_daily_mean_baseline(spark, sample_dir):
    stations_pdf = sql_frame(
        """SELECT start_station AS station, count(*) FILTER (year(ride_date) = 2018) / 365 AS mean,
                  count(*) FILTER (ride_month IN ('201901', '201902')) AS later
           FROM dated_trips WHERE start_station IS NOT NULL GROUP BY ALL HAVING mean > 0""",
        sample_dir,
    )
    result_pdf = (
        jobs.forecast_station_demand(spark, sample_dir)
        .toPandas()
        .merge(stations_pdf, "outer")
    )
    assert (
        len(result_pdf) == 59 * len(stations_pdf)
        and result_pdf.actual.sum() == stations_pdf.later.sum()
    )
    mse = result_pdf[["predicted", "mean"]].sub(result_pdf.actual, axis=0).pow(2).mean()
    assert mse["predicted"] < mse["mean"]


@pytest.mark.parametrize("weather_data", ["messy_dir", "empty_dir"])
def test_future_rides_do_not_leak_into_demand_forecast(
    spark, request, messy_dir, weather_data
):
    trips_df = tables.trips(spark, messy_dir)
    weather_df = tables.weather(spark, request.getfixturevalue(weather_data))
    forecasts = [
        demand.forecast_station_demand(input_df, weather_df, 2018, date(2019, 2, 28))
        for input_df in (trips_df, trips_df.where("year = '2018'"))
    ]
    assert (
        assert_same_values(*forecasts, ["station", "ride_date"], "predicted").min() >= 0
    )


def test_empty_station_forecast_beats_historical_rate_baseline(spark, sample_dir):
    readings_pdf = sql_frame(
        """SELECT station, snapshot_id, year(taken_at) AS year, dock_bikes = 0 AS is_empty
           FROM readings WHERE activate = 1 AND no_available = 0 AND dock_bikes >= 0""",
        sample_dir,
    )
    train_pdf = readings_pdf[readings_pdf.year < 2019]
    test_pdf = readings_pdf[readings_pdf.year >= 2019]
    result_pdf = jobs.forecast_empty_stations(spark, sample_dir).toPandas()
    assert len(result_pdf) == len(test_pdf) == len(result_pdf.merge(test_pdf))
    baseline = result_pdf.station.map(
        train_pdf.groupby("station").is_empty.mean()
    ).fillna(train_pdf.is_empty.mean())
    brier_scores = [
        ((prob - result_pdf.is_empty) ** 2).mean()
        for prob in (result_pdf.probability, baseline)
    ]
    assert brier_scores[0] < 0.6 * brier_scores[1]


def test_empty_station_forecast_ignores_readings_from_last_three_hours(spark):
    def predict_probabilities(recent_stock):
        train = [
            (datetime(2018, 5, 1) + timedelta(hours=5 * n), n // 9 % 4 * 2)
            for n in range(200)
        ]
        poll_times = ["00:00:00", "06:00:00", "08:59:59", "09:00:00"]
        test = [
            (f"2019-01-01 {time}", recent_stock if n else 4)
            for n, time in enumerate(poll_times)
        ]
        snapshots = [
            make_snapshot(n, [station(1, dock_bikes=bikes)], ts)
            for n, (ts, bikes) in enumerate(train + test)
        ]
        snapshots.append(make_snapshot(999, [station(2)], "2019-01-02 00:00:00"))
        snapshots_df = make_df(spark, "station_snapshots", snapshots)
        result_df = empty_stations.forecast_empty_stations(
            snapshots_df, date(2019, 1, 1)
        )
        return [prob for _, prob in tuples(result_df, "snapshot_id", "probability")]

    probs_if_empty = predict_probabilities(0)
    probs_if_stocked = predict_probabilities(6)
    assert (
        probs_if_empty[:3] == pytest.approx(probs_if_stocked[:3])
        and probs_if_empty[3] > probs_if_stocked[3] + 0.3
    )
    assert 0 < probs_if_empty[4] < 1


def test_empty_station_forecast_does_not_sort_all_readings_in_one_task(
    spark, configure
):
    configure({"spark.sql.shuffle.partitions": "1"})
    reading_expr = "struct(s AS id, 1 AS activate, 0 AS no_available, int((id + s) % 9) AS dock_bikes)"
    snapshots_df = spark.range(15_000).selectExpr(
        "id AS snapshot_id",
        "timestampadd(HOUR, id, TIMESTAMP_NTZ '2018-01-01') AS taken_at",
        f"transform(sequence(1L, 100L), s -> {reading_expr}) AS stations",
    )
    forecast_count, usage = measure_usage(
        spark,
        lambda: empty_stations.forecast_empty_stations(
            snapshots_df, date(2019, 1, 1)
        ).count(),
    )
    assert forecast_count == (15_000 - 365 * 24) * 100
    assert usage.task_memory < 250_000_000


@pytest.mark.parametrize("data", ["sample_dir", "messy_dir"])
def test_kmeans_clusters_converge_and_are_deterministic(spark, request, data):
    data_dir = request.getfixturevalue(data)
    hourly_pdf = sql_frame(
        """SELECT start_station, hour(started_at) AS h, count(*) AS n FROM dated_trips
           WHERE start_station IS NOT NULL GROUP BY ALL""",
        data_dir,
    ).pivot_table("n", "start_station", "h", fill_value=0)
    result_df = jobs.station_profile_clusters(spark, data_dir)
    result_pdf = result_df.toPandas().set_index("station").sort_index()
    assert result_pdf.rides.tolist() == hourly_pdf.sum(axis=1).tolist()

    profiles = hourly_pdf.div(hourly_pdf.sum(axis=1), axis=0)
    centroids = profiles.groupby(result_pdf.cluster).mean()
    distances = np.linalg.norm(profiles.values[:, None] - centroids.values, axis=2)
    assigned_distances = np.linalg.norm(
        profiles.values - centroids.loc[result_pdf.cluster].values, axis=1
    )
    assert len(centroids) == 4
    assert all(
        label == members.index.min() for label, members in result_pdf.groupby("cluster")
    )
    np.testing.assert_allclose(result_pdf.distance, assigned_distances, atol=1e-9)
    np.testing.assert_allclose(distances.min(axis=1), assigned_distances, atol=1e-9)

    rerun_df = clusters.station_profile_clusters(
        tables.trips(spark, data_dir).repartition(3)
    )
    assert tuples(rerun_df, "station", "cluster") == tuples(
        result_df, "station", "cluster"
    )


@pytest.mark.parametrize("profiles", [2, 5])
def test_cluster_count_is_min_of_four_and_distinct_profiles(spark, profiles):
    trips = [
        make_trip(f"2018-01-01T0{min(n, profiles - 1)}:00:00", start=n)
        for n in range(60)
    ]
    result_df = clusters.station_profile_clusters(rows.make_trips_df(spark, trips))
    assert len(set(tuples(result_df, "cluster"))) == min(profiles, 4)


def test_travel_time_model_beats_training_median_baseline(spark, sample_dir):
    rides_pdf = sql_frame(
        f"""SELECT ride_id, travel_time, {IS_HOLDOUT_RIDE} AS held FROM rides
            WHERE {HAS_ROUTE} AND travel_time BETWEEN 60 AND 7200""",
        sample_dir,
    )
    result_pdf = jobs.predict_travel_time(spark, sample_dir).toPandas()
    assert sorted(result_pdf.ride_id) == sorted(rides_pdf[rides_pdf.held].ride_id)
    baseline_mae = (
        (result_pdf.travel_time - rides_pdf[~rides_pdf.held].travel_time.median())
        .abs()
        .mean()
    )
    assert (
        result_pdf.travel_time - result_pdf.predicted
    ).abs().mean() <= 0.8 * baseline_mae


def test_holdout_durations_do_not_leak_into_predictions(spark, messy_dir):
    trips_df = tables.trips(spark, messy_dir)
    snapshots_df = tables.snapshots(spark, messy_dir)
    is_test_row = held_out("ride_id") & F.col("travel_time").between(60, 7_200)
    results = [
        ride_outcomes.predict_travel_time(input_df, snapshots_df)
        for input_df in (
            trips_df,
            replace_values_where(trips_df, "travel_time", is_test_row, 61),
        )
    ]
    assert assert_same_values(*results, ["ride_id"], "predicted").min() > 0


def test_destination_model_beats_popularity_baseline(spark, sample_dir):
    rides_pdf = sql_frame(
        f"SELECT ride_id, end_station, {IS_HOLDOUT_RIDE} AS held FROM rides WHERE {HAS_ROUTE}",
        sample_dir,
    )
    ranked_destinations = rides_pdf[~rides_pdf.held].end_station.value_counts().index
    predictions = jobs.predict_destination(spark, sample_dir).collect()
    assert sorted(row.ride_id for row in predictions) == sorted(
        rides_pdf[rides_pdf.held].ride_id
    )
    assert all(
        len(set(row.guesses) & set(ranked_destinations)) == len(row.guesses) == 3
        for row in predictions
    )
    hits = sum(row.end_station in row.guesses for row in predictions)
    assert hits >= 1.4 * sum(
        row.end_station in ranked_destinations[:3] for row in predictions
    )


def test_predicts_only_training_destinations_even_for_unseen_origin(spark):
    rides = [make_trip(start=1, end=5, _id="a9"), make_trip(start=2, end=6, _id="b9")]
    rides += [make_trip(start=2, end=7, _id="c0"), make_trip(start=3, end=7, _id="d1")]
    result_df = ride_outcomes.predict_destination(rows.make_trips_df(spark, rides))
    assert tuples(result_df) == [("c0", 7, [6, 5]), ("d1", 7, [5, 6])]


def test_user_type_model_meets_balanced_accuracy_threshold(spark, sample_dir):
    result_pdf = jobs.infer_user_type(spark, sample_dir).toPandas()
    expected_pdf = sql_frame(
        f"""SELECT ride_id, CASE WHEN user_type IN (1, 2, 3) THEN 'test' ELSE 'unknown' END AS split
            FROM rides WHERE split = 'unknown' OR {IS_HOLDOUT_RIDER}""",
        sample_dir,
    )
    assert len(result_pdf) == len(expected_pdf) == len(result_pdf.merge(expected_pdf))
    test_pdf = result_pdf[result_pdf.split == "test"]
    assert (test_pdf.predicted == test_pdf.user_type).groupby(
        test_pdf.user_type
    ).mean().mean() >= 0.55


def test_age_probabilities_beat_class_prior_baseline(spark, sample_dir):
    train_pdf = sql_frame(
        f"SELECT age FROM rides WHERE age BETWEEN 1 AND 6 AND NOT {IS_HOLDOUT_RIDER}",
        sample_dir,
    )
    priors = train_pdf.age.value_counts(normalize=True)
    test_rows = jobs.infer_age_band(spark, sample_dir).where("split = 'test'").collect()
    assert (
        np.mean(
            [
                np.log(row.probabilities[row.age - 1] / priors[row.age])
                for row in test_rows
            ]
        )
        > 0
    )


def test_holdout_user_types_do_not_leak_into_predictions(spark, messy_dir):
    trips_df = tables.trips(spark, messy_dir)
    is_test_row = held_out("user_day_code") & F.col("user_type").between(1, 3)
    results = map(
        rider_traits.infer_user_type,
        (trips_df, replace_values_where(trips_df, "user_type", is_test_row, 2)),
    )
    assert set(assert_same_values(*results, ["ride_id"], "predicted")) <= {1, 2, 3}


def test_holdout_ages_do_not_leak_into_predictions(spark, messy_dir):
    trips_df = tables.trips(spark, messy_dir)
    is_test_row = held_out("user_day_code") & F.col("age").between(1, 6)
    results = map(
        rider_traits.infer_age_band,
        (trips_df, replace_values_where(trips_df, "age", is_test_row, 2)),
    )
    probabilities = assert_same_values(*results, ["ride_id"], "probabilities")
    assert probabilities.shape[1] == 6 and probabilities.min() > 0
    np.testing.assert_allclose(probabilities.sum(axis=1), 1)


def test_models_score_rides_with_empty_training_set(spark):
    trips_df = rows.make_trips_df(
        spark, [make_trip(_id="a0", user_day_code="u0", agerange=3)]
    )
    empty_snapshots_df = make_df(spark, "station_snapshots", [])
    assert (
        ride_outcomes.predict_travel_time(trips_df, empty_snapshots_df)
        .first()
        .predicted
        > 0
    )
    assert ride_outcomes.predict_destination(trips_df).first().guesses == []
    assert rider_traits.infer_user_type(trips_df).first().predicted == 1
    assert rider_traits.infer_age_band(trips_df).first().probabilities == pytest.approx(
        [1 / 6] * 6
    )
