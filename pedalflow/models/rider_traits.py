"""Impute missing rider attributes from ride features.

Labelled rides are split by rider code, so no rider leaks between the training and test sets. Each
result contains the held-out rides for evaluation (split ``test``) and the unlabelled rides to
impute (split ``unknown``).
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.text import postal_code
from pedalflow.functions.times import is_weekend
from pedalflow.models.holdout import held_out
from pedalflow.models.naive_bayes import NaiveBayes
from pedalflow.operators.frequency import value_counts
from pedalflow.operators.skew import find_hot_keys, skew_safe_lookup
from pedalflow.sources.trips import (
    HAS_RIDER,
    PLAUSIBLE_DURATION,
    ROUTE_KEY,
    distinct_rides,
    with_start,
)
from pedalflow.storage.workspace import materialize

KNOWN_USER_TYPES = (1, 2, 3)
KNOWN_AGES = (1, 2, 3, 4, 5, 6)

_TIME_OF_WEEK = "struct(start_hour, weekend)"
# Duration relative to the route's typical duration, bucketed in steps of about 20%.
_PACE = "floor(5 * (ln(travel_time) - usual_log_seconds))"


def infer_user_type(trips: DataFrame) -> DataFrame:
    """Predict user types, returning ``ride_id, split, user_type, predicted``.

    Annual users are the majority class, so the prior is omitted to balance recall across types.
    """
    rides = _split_rides(trips, "user_type", KNOWN_USER_TYPES)
    rides_per_rider = value_counts(
        rides.filter("rider IS NOT NULL"), "rider", name="rider_rides"
    )
    repeat_riders = materialize(rides_per_rider.filter("rider_rides > 1"))
    features_df = materialize(
        skew_safe_lookup(
            _with_usual_duration(rides),
            repeat_riders,
            ["rider"],
            find_hot_keys(rides, ["rider"]),
        )
    )
    activity = "IF(rider IS NULL, NULL, least(coalesce(rider_rides, 1), 12))"
    features = [activity, _PACE, _TIME_OF_WEEK, "struct(age, zip IS NULL)"]
    train_df = features_df.filter("split = 'train'")
    model = NaiveBayes.fit(train_df, "user_type", KNOWN_USER_TYPES, features)
    argmax = "int(array_position(evidence, array_max(evidence)))"
    return model.with_evidence(features_df.filter("split <> 'train'")).selectExpr(
        "ride_id",
        "split",
        "user_type",
        f"element_at(array{KNOWN_USER_TYPES}, {argmax}) AS predicted",
    )


def infer_age_band(trips: DataFrame) -> DataFrame:
    """Return ``ride_id, split, age, probabilities``, with one probability per age band (1 to 6)."""
    features_df = materialize(
        _with_usual_duration(_split_rides(trips, "age", KNOWN_AGES))
    )
    features = [_PACE, _TIME_OF_WEEK, "start_station", "user_type", "zip"]
    model = NaiveBayes.fit(
        features_df.filter("split = 'train'"), "age", KNOWN_AGES, features
    )
    scored = model.with_probabilities(features_df.filter("split <> 'train'"))
    return scored.select("ride_id", "split", "age", "probabilities")


def _split_rides(trips: DataFrame, label: str, classes: Sequence[int]) -> DataFrame:
    """Materialize deduplicated rides with their ``split`` and the feature input columns."""
    split = (
        F.when(F.expr(f"({label} IN {tuple(classes)}) IS NOT TRUE"), "unknown")
        .when(held_out("user_day_code"), "test")
        .otherwise("train")
    )
    derived_cols = {
        "split": split,
        "rider": F.expr(f"IF({HAS_RIDER}, xxhash64(user_day_code), NULL)"),
        "start_hour": F.hour("started_at"),
        "weekend": is_weekend("ride_date"),
        "zip": postal_code("zip_code").cast("int"),
    }
    rides = distinct_rides(with_start(trips).withColumns(derived_cols))
    source_cols = ["ride_id", "user_type", "age", "travel_time", *ROUTE_KEY]
    return materialize(rides.selectExpr(*source_cols, *derived_cols))


def _with_usual_duration(rides: DataFrame) -> DataFrame:
    train_df = rides.filter(f"split = 'train' AND {PLAUSIBLE_DURATION}")
    route_means = train_df.groupBy(ROUTE_KEY).agg(
        F.expr("IF(count(*) >= 3, avg(ln(travel_time)), NULL) AS usual_log_seconds")
    )
    return skew_safe_lookup(rides, materialize(route_means.dropna()), ROUTE_KEY)
