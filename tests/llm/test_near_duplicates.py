"""Tests for SetSketch and near-duplicate grouping, using an all-pairs comparison as reference."""

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from pedalflow.llm import equivalent_sql, near_duplicates, queries, setsketch
from pedalflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_random_words, table, words_of
from tests.rows import tuples


def compute_exact_groups(texts, shingle_size, threshold):
    """Group texts by exact Jaccard similarity into ``(id, shingle count, group's min id)`` rows."""
    shingles = {}
    for doc_id, words in zip(texts, map(words_of, texts.values())):
        starts = range(max(1, len(words) - shingle_size + 1))
        shingles[doc_id] = {tuple(words[i : i + shingle_size]) for i in starts} - {()}
    groups = {doc_id: {doc_id} for doc_id in texts}
    for left, right in itertools.combinations(texts, 2):
        overlap = len(shingles[left] & shingles[right])
        union = len(shingles[left]) + len(shingles[right]) - overlap
        if (
            overlap
            and groups[left] is not groups[right]
            and overlap >= Fraction(threshold) * union
        ):
            merged = groups[left] | groups[right]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingles[doc_id]), min(groups[doc_id])) for doc_id in texts
    )


def generate_random_hashes(rng, size):
    return rng.integers(0, 2**64, size, np.uint64)


def test_sketches_are_mergeable_and_batch_independent():
    rng = np.random.default_rng(1)
    small = generate_random_hashes(rng, 1)
    large = generate_random_hashes(rng, 5_000)
    sketches = setsketch.sketch([small, large, np.r_[large, small], small[:0]])
    assert (setsketch.merge(sketches[0], sketches[1]) == sketches[2]).all()
    assert (setsketch.sketch([small])[0] == sketches[0]).all() and not sketches[3].any()


@pytest.mark.parametrize(
    "shared, left, right", [(850, 75, 75), (80, 20, 0), (30, 35, 35), (9, 0, 0)]
)
def test_jaccard_estimate_is_unbiased_and_rarely_rejects_true_value(
    shared, left, right
):
    rng = np.random.default_rng(2)
    num_pairs = 200
    true_jaccard = shared / (shared + left + right)
    shared_hashes = [generate_random_hashes(rng, shared) for _ in range(num_pairs)]
    sketches = [
        setsketch.sketch(
            [np.r_[h, generate_random_hashes(rng, n)] for h in shared_hashes]
        )
        for n in (left, right)
    ]
    sizes = [
        np.full(num_pairs, shared + num_exclusive) for num_exclusive in (left, right)
    ]
    estimates, evidence = setsketch.estimate_jaccard(*sketches, *sizes, at=true_jaccard)
    assert (
        estimates.mean() == pytest.approx(true_jaccard, abs=0.01)
        and estimates.std() < 0.04
    )
    assert (
        evidence.max() < 7 and (sketches[0] == sketches[1]).mean() > true_jaccard - 0.01
    )


def test_groups_match_brute_force_when_buckets_span_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK_WEIGHT", 40_000)
    monkeypatch.setattr(near_duplicates, "_TILES_PER_SALT", 8)
    rng = random.Random(3)
    base_words, chain_words, boundary_words = (
        generate_random_words(rng, size) for size in (120, 400, 104)
    )

    def mutate(num_edits):
        positions = rng.sample(range(len(base_words)), num_edits)
        return [
            f"x{rng.random()}" if i in positions else word
            for i, word in enumerate(base_words)
        ]

    variants = [mutate(rng.choice([1, 2, 2, 3, 4])) for _ in range(220)] + [
        mutate(1)
    ] * 100
    windows = [chain_words[i : i + 100] for i in range(0, 300, 10)]
    boundary_cases = [boundary_words, boundary_words[:84], boundary_words[21:]]
    texts = [
        " ".join(words) for words in variants + windows + boundary_cases
    ] + EDGE_CASE_TEXTS * 2
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))

    actual = near_duplicate_groups(table(spark, texts.items())).collect()
    expected = compute_exact_groups(texts, 5, "0.8")
    assert sorted(row[:3] for row in actual) == expected
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)
    assert 20 < sum(row.kept for row in actual) < 220


def test_groups_skewed_data_without_aqe_or_auto_broadcast(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    rng = random.Random(5)
    base_words = generate_random_words(rng, 60)
    texts = [
        generate_random_words(rng, 60) if doc_id % 3 else [*base_words, str(doc_id)]
        for doc_id in range(1_800)
    ]
    groups_df = near_duplicate_groups(table(spark, enumerate(map(" ".join, texts))))
    expected = [(doc_id, doc_id if doc_id % 3 else 0) for doc_id in range(len(texts))]
    assert tuples(groups_df, "doc_id", "component_id") == expected


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    long_words = generate_random_words(random.Random(4), 150_000)
    long_text = " ".join(long_words)
    truncated_text = " ".join(long_words[:100_000] + ["end"])
    rows = [
        (1, long_text),
        (2, long_text + " more"),
        (3, truncated_text),
        (4, None),
        (5, None),
    ]
    rows += [(6, "same row")] * 3 + [
        (7, "SAME  row"),
        (None, "same row"),
        (8, ""),
        (8, "fuller"),
    ]
    docs_df = corpus.with_clashing_columns(table(spark, rows))
    deduplicated_df = drop_near_duplicates(docs_df)
    actual = deduplicated_df.collect()
    assert deduplicated_df.columns == docs_df.columns and len(actual) == 7
    corpus.assert_conflicting_columns_preserved(actual)
    assert {row[:2] for row in actual} == {*rows} - {rows[1], (7, "SAME  row"), (8, "")}


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, [])).count() == 0


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError):
        SimilarityConfig(threshold=85)


def test_sample_groups_match_equivalent_sql(spark, sample_dir):
    actual = tuples(queries.near_duplicate_groups(spark, sample_dir))
    assert actual == corpus.sql_rows(equivalent_sql.NEAR_DUPLICATE_GROUPS, sample_dir)
    assert not all(kept for *_, kept in actual)
