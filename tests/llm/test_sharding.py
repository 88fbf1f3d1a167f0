"""Tests for the Feistel permutation and the shard assignment derived from it."""

import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from pedalflow.llm import queries
from pedalflow.llm.sharding import FeistelPermutation, assign_shards, write_shards
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.rows import tuples


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 1_000, 4_097])
def test_permutation_is_bijective_and_round_trips(size):
    permutation = FeistelPermutation(size, seed=-7)
    indices = np.arange(size)
    positions = permutation.forward(indices)
    assert (
        sorted(positions) == permutation.inverse(positions).tolist() == indices.tolist()
    )


def test_permutation_supports_max_int64_size_and_rejects_out_of_range_indices():
    permutation = FeistelPermutation(2**63 - 1)
    indices = np.array([0, 5, 2**63 - 2])
    assert (
        permutation.inverse(permutation.forward(indices)).tolist() == indices.tolist()
    )
    with pytest.raises(ValueError):
        FeistelPermutation(5).forward(np.array([5]))


def test_positions_are_uncorrelated_with_input_order_neighbours_and_other_seeds():
    indices = np.arange(20_000)
    positions, other_positions = (
        FeistelPermutation(len(indices), seed).forward(indices) for seed in (0, 1)
    )
    correlations = np.corrcoef(
        [indices, positions, np.roll(positions, 1), other_positions]
    ) - np.eye(4)
    assert np.abs(correlations).max() < 0.03


def test_shard_and_slot_derive_from_rank_regardless_of_partitioning(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    ids = np.sort(np.random.default_rng(1).choice(10**9, 1_003, replace=False)).tolist()
    slots, shards = np.divmod(
        FeistelPermutation(len(ids), seed=4).forward(np.arange(len(ids))), 7
    )
    sharded_df = assign_shards(
        table(spark, zip(ids), "doc_id long").repartition(5), 7, seed=4
    )
    assert tuples(sharded_df) == list(zip(ids, shards, slots))


def test_assigns_unique_slots_to_edge_case_duplicate_and_long_texts(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = (
        [(None, text) for text in EDGE_CASE_TEXTS]
        + [(1, "same")] * 200
        + [(1, "long " * 400_000)]
    )
    docs_df = corpus.with_clashing_columns(table(spark, rows))
    docs_df = docs_df.selectExpr("*", "'old' AS shard", "map('k', 1) AS `meta.data`")
    first, second = (
        assign_shards(df, 3).collect() for df in (docs_df, docs_df.repartition(4))
    )
    corpus.assert_conflicting_columns_preserved(first)
    assert Counter(row[:2] for row in first) == Counter(rows)
    assert sorted(row.slot * 3 + row.shard for row in first) == list(range(len(rows)))
    assert {(r.shard, r.slot): r.text for r in first} == {
        (r.shard, r.slot): r.text for r in second
    }
    assert assign_shards(table(spark, []), 3).count() == 0


def test_written_shards_are_sorted_by_slot(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    write_shards(assign_shards(spark.range(1_000), 3, ["id"]), str(tmp_path / "out"))
    files = sorted((tmp_path / "out" / "shard=0").glob("*.parquet"))
    assert len(files) > 1
    assert pd.concat(map(pd.read_parquet, files)).slot.tolist() == list(range(334))


def test_sample_data_is_split_into_eight_balanced_shards(spark, sample_dir):
    texts = corpus.read_sample_table(sample_dir, "documents").set_index("doc_id").text
    actual = queries.document_shards(spark, sample_dir).collect()
    assert sorted(row.slot * 8 + row.shard for row in actual) == list(range(len(texts)))
    for row in actual:
        encoded = (texts[row.doc_id] or "").encode()
        assert row[1:4] == (len(encoded) + 1, zlib.crc32(encoded), "rows")
        assert row.grown_shard is None
