"""Tests for Bloom filter pre-filtering of join inputs."""

from pyspark.sql import functions as F

from pedalflow.llm import bloom
from tests.rows import tuples


def test_split_preserves_rows_and_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(bloom, "_MAX_WORDS", 64)
    df = spark.range(-5_000, 5_000).selectExpr("nullif(id, 1) AS key", "id AS _bits")
    candidates, non_matches = map(
        tuples,
        bloom.split_by_bloom_filter(df, F.col("key"), spark.range(-5_000, 5_000, 25)),
    )
    assert sorted(row[1] for row in candidates + non_matches) == list(
        range(-5_000, 5_000)
    )
    assert non_matches[-1] == (None, 1) and all(
        row_id % 25 for _, row_id in non_matches
    )
    assert 400 < len(candidates) < 1_600
