"""Compare skew-safe joins with standard joins, and test the jobs that rely on them."""

import pytest
from pyspark.sql import functions as F

from pedalflow.models import ride_outcomes
from pedalflow.models.naive_bayes import NaiveBayes
from pedalflow.operators.skew import Salts, find_hot_keys, skew_safe_lookup, salted_join
from pedalflow.operators.slices import slice_groups
from pedalflow.reports import routes
from tests.rows import make_trip, make_trips_df, tuples


@pytest.fixture(autouse=True)
def plain_shuffle_joins(configure):
    """Disable automatic broadcast joins and adaptive query execution so they cannot mask skew."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
        }
    )


def assert_balanced_partitions(df):
    sizes = [
        size for (size,) in tuples(df.groupBy(F.spark_partition_id()).count(), "count")
    ]
    assert max(sizes) < sum(sizes) / 6


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_balances_hot_key_without_adaptive_execution(spark, how):
    df = spark.range(9_000).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id, 1)) AS key", "id AS _salt"
    )
    lookup_df = spark.range(8_000).selectExpr("id % 7000 AS key", "id AS value")
    joined_df = salted_join(df, lookup_df, ["key"], "_salt", how)
    assert tuples(joined_df) == tuples(df.join(lookup_df, "key", how))
    assert_balanced_partitions(joined_df)


def test_only_salted_keys_are_replicated(spark):
    salt_counts_df = spark.range(4).selectExpr("id AS key", "id AS salt")
    salts = Salts.of_heaviest(salt_counts_df, ["key"], "salt")
    replicated_df = salts.copy(spark.range(5).selectExpr("id AS key"))
    assert tuples(replicated_df) == [
        (0, 0),
        (1, 0),
        (2, 0),
        (2, 1),
        (3, 0),
        (3, 1),
        (3, 2),
        (4, 0),
    ]
    salted_df = salts.deal(spark.range(500).selectExpr("id % 5 AS key", "id"), "id")
    assert tuples(salted_df.select("key", "salt").distinct()) == tuples(replicated_df)


def test_slice_boundary_join_distributes_hot_key_across_partitions(spark):
    df = spark.range(30_000).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    sliced_df = slice_groups(df, ["key"], ["id"], bucket=None, rows_per_slice=10)
    assert_balanced_partitions(sliced_df)
    parts = [
        part for _, part in tuples(sliced_df.filter("key = 0"), "id", "_slice.part")
    ]
    assert len(parts) == 10_000 and parts == sorted(parts) and len(set(parts)) > 500


def test_lookup_balances_matched_unmatched_and_null_hot_keys(spark):
    key_expr = (
        "CASE id % 4 WHEN 0 THEN 0 WHEN 1 THEN -1 WHEN 2 THEN NULL ELSE id END AS key"
    )
    df = spark.range(9_000).selectExpr(key_expr, "'a' AS kind", "id AS _route")
    lookup_df = spark.range(7_000).selectExpr(
        "int(nullif(id, 1)) AS key",
        "'a' AS kind",
        "nullif(id, 7) AS value",
        "-id AS _early",
    )
    join_keys = ["key", "kind"]
    joined_df = skew_safe_lookup(
        df, lookup_df, join_keys, find_hot_keys(df, join_keys, count=5)
    )
    assert tuples(joined_df) == tuples(df.join(lookup_df, join_keys, "left"))
    assert_balanced_partitions(joined_df)
    assert (
        skew_safe_lookup(df, lookup_df.limit(0), join_keys)
        .filter("value IS NULL")
        .count()
        == 9_000
    )


@pytest.mark.parametrize(
    "job", [routes.duration_outliers, ride_outcomes.predict_destination]
)
def test_hot_route_is_distributed_across_partitions(spark, job):
    assert_balanced_partitions(
        job(
            make_trips_df(
                spark,
                [make_trip(start=0 if n % 3 == 0 else n % 100) for n in range(9_000)],
            )
        )
    )


def test_duration_outliers_preserves_row_count_with_hot_route(spark):
    rides_df = make_trips_df(
        spark, [make_trip(start=0 if n % 3 == 0 else n % 100) for n in range(9_000)]
    )
    assert len(routes.duration_outliers(rides_df).collect()) == 9_000


def test_binary_feature_scoring_keeps_partitions_balanced(spark):
    df = spark.range(3_000).selectExpr("id", "id % 2 AS label")
    scored_df = NaiveBayes.fit(df, "label", [0, 1], ["id % 5", "id % 2"]).with_evidence(
        df
    )
    assert (
        scored_df.filter("evidence[int(label)] > evidence[int(1 - label)]").count()
        == 3_000
    )
    assert_balanced_partitions(scored_df)
