"""Tests for the quality classifier. Low-quality texts are synthetic and deliberately corrupted."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pedalflow.llm import queries
from pedalflow.llm.quality import (
    FourierFeatures,
    drop_low_quality,
    isotonic_fit,
    score_quality,
    train_quality_model,
)
from pedalflow.llm.text_statistics import STATISTICS, text_statistics
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_random_words, table
from tests.rows import tuples

LABELS_SCHEMA = "doc_id long, quality int"


def generate_labelled_texts(rng, count):
    for _ in range(count):
        words = generate_random_words(rng, rng.randrange(20, 200))
        corrupted_texts = [
            " | ".join(words),
            "!! ".join(words).upper(),
            " ".join(words[:3] * 30),
        ]
        yield (
            (rng.choice(corrupted_texts), 0)
            if rng.random() < 0.3
            else (" ".join(words), 1)
        )


@pytest.fixture(scope="module")
def training():
    return list(generate_labelled_texts(random.Random(1), 300))


@pytest.fixture(scope="module")
def model(spark, training):
    docs = [(doc_id, text) for doc_id, (text, _) in enumerate(training)]
    docs += [(None, "a"), (900, "b"), (901, "")]
    labels = [(doc_id, label) for doc_id, (_, label) in enumerate(training)]
    labels += [(None, 0), (900, 7), (901, None)]
    docs = table(spark, docs + docs[:9])
    labels = table(spark, labels + labels[:20], LABELS_SCHEMA)
    return train_quality_model(*map(corpus.with_clashing_columns, (docs, labels)))


def test_text_statistics_match_hand_computed_values():
    actual = dict(
        zip(STATISTICS, text_statistics(pa.array(["Go go go go!\n#1 é."]))[0])
    )
    assert actual == pytest.approx(
        {
            "letter_share": 9 / 19,
            "capital_share": 1 / 19,
            "digit_share": 1 / 19,
            "space_share": 5 / 19,
            "stop_share": 1 / 19,
            "shout_share": 1 / 19,
            "symbol_share": 1 / 19,
            "log_words": np.log(7),
            "log_word_length": np.log1p(13 / 6),
            "short_word_share": 1,
            "distinct_word_share": 4 / 6,
            "top_word_share": 2 / 6,
            "repeated_triple_share": 0,
            "log_words_per_line": np.log(4),
        }
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).normal(size=(30, 3))
    scales = np.array([1.0, 2.0, 3.0])
    features = FourierFeatures.draw(-np.inf, np.inf, scales, 20_000, seed=0)(points)[
        :, :-1
    ]
    kernel = np.exp(-(((points[:, None] - points) / scales) ** 2).sum(axis=2) / 2)
    assert features @ features.T == pytest.approx(kernel, abs=0.03)


def test_isotonic_fit_matches_min_max_formula():
    rng = np.random.default_rng(2)
    rates = rng.random(25)
    weights = rng.integers(1, 9, 25)

    def mean(first, last):
        return np.average(rates[first : last + 1], weights=weights[first : last + 1])

    expected = [
        max(min(mean(a, b) for b in range(i, 25)) for a in range(i + 1))
        for i in range(25)
    ]
    assert isotonic_fit(rates, weights) == pytest.approx(expected)


def test_distributed_fit_matches_local_ridge_fit_on_distinct_valid_labels(
    model, training
):
    texts, labels = zip(*training)
    features = model.features(text_statistics(pa.array(texts)))
    regularized_gram = features.T @ features + 0.05 * np.eye(features.shape[1])
    expected = np.linalg.solve(
        regularized_gram, features.T @ (2 * np.array(labels) - 1)
    )
    assert model.weights == pytest.approx(expected, abs=1e-7)


def test_quality_filter_generalizes_to_unseen_texts(spark, model):
    test_rows = list(generate_labelled_texts(random.Random(2), 200))
    filtered_df = drop_low_quality(
        table(spark, test_rows, "text string, good int"), model
    )
    assert tuples(filtered_df) == sorted(row for row in test_rows if row[1])


def test_scores_edge_case_duplicate_and_long_texts(spark, model):
    rng = random.Random(3)
    prose = " ".join(generate_random_words(rng, 150_000))
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, prose, prose + " SPAM!!" * 400_000]),
        (None, prose),
    ]
    docs_df = corpus.with_clashing_columns(table(spark, rows)).selectExpr(
        "*", "'old' AS score"
    )
    actual = score_quality(docs_df, model).drop("text").collect()
    corpus.assert_conflicting_columns_preserved(actual)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in actual
    )
    scores = {row.doc_id: row.score for row in actual}
    assert scores[0] == pytest.approx(scores[1]) and scores[None] == pytest.approx(
        scores[7]
    )
    assert scores[8] < 0.5 < scores[7]


def test_score_defaults_to_one_half_without_labels(spark):
    model = train_quality_model(table(spark, []), table(spark, [], LABELS_SCHEMA))
    assert tuples(score_quality(table(spark, [(1, "a")]), model)) == [(1, "a", 0.5, 1)]
    assert score_quality(table(spark, []), model).count() == 0


def test_per_class_recall_and_brier_score_on_held_out_sample(spark, sample_dir):
    scores = queries.quality_scores(spark, sample_dir).toPandas()
    assert scores.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in scores.doc_id
    ]
    held_out = scores[scores.held_out].merge(
        corpus.read_sample_table(sample_dir, "labels")
    )
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.9
    assert ((held_out.score - held_out.quality) ** 2).mean() < 0.02
