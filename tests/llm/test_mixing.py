"""Tests for temperature-based source mixing: exponent selection, token budgets and sampling."""

import random
from collections import Counter

import numpy as np
import pytest

from pedalflow.llm import queries
from pedalflow.llm.mixing import (
    MixTarget,
    mix_sources,
    plan_mixture,
    compute_source_weights,
)
from tests.llm import corpus
from tests.llm.corpus import table
from tests.rows import tuples

TOKEN_COUNTS = np.array([10, 300, 900, 20_000])
SOURCE_DOCS_SCHEMA = "doc_id long, text string, source string"


def compute_weights(spark, target):
    source_sizes = table(spark, zip(TOKEN_COUNTS.tolist()), "tokens long")
    rows = tuples(
        compute_source_weights(source_sizes, target), "tokens", "weight", "exponent"
    )
    _, weights, exponents = np.array(rows).T
    assert weights == pytest.approx(
        TOKEN_COUNTS ** exponents[0] / (TOKEN_COUNTS ** exponents[0]).sum()
    )
    return weights


def test_exponent_meets_target_entropy(spark):
    weights = compute_weights(spark, MixTarget(entropy=0.8))
    assert 0.8 <= -(weights * np.log(weights)).sum() / np.log(4) < 0.80001


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    epochs = (
        compute_weights(spark, MixTarget(max_epochs=3, budget=0.5))
        * TOKEN_COUNTS.sum()
        / 2
        / TOKEN_COUNTS
    )
    assert 2.9999 < epochs.max() <= 3


def test_keeps_source_proportions_when_target_entropy_is_already_met(spark):
    assert compute_weights(spark, MixTarget(entropy=0.1)) == pytest.approx(
        TOKEN_COUNTS / TOKEN_COUNTS.sum()
    )


def test_rejects_budget_above_max_epochs():
    with pytest.raises(ValueError):
        MixTarget(max_epochs=2, budget=3)


def test_source_budgets_are_met_within_one_document_regardless_of_partitioning(spark):
    rng = random.Random(1)
    sources = rng.choices(["hot", "b", "c", None], [20, 5, 2, 1], k=3_000)
    rows = [(n, source, rng.randrange(1, 50)) for n, source in enumerate(sources)]
    docs = table(spark, rows, "doc_id long, source string, n long")
    target = MixTarget(0.95)
    plan = plan_mixture(docs, target, "n").toPandas()
    assert len(plan) == len(rows)
    for _, source_plan in plan.groupby("source", dropna=False):
        assert (
            0
            <= source_plan.token_budget.iloc[0]
            - (source_plan.n * source_plan.copies).sum()
            < 50
        )
        assert source_plan.copies.max() - source_plan.copies.min() == 1
    assert plan.copies.min() == 0 and plan.copies.max() > 2
    repartitioned_plan = plan_mixture(docs.repartition(5), target, "n")
    assert tuples(repartitioned_plan, "doc_id", "copies") == sorted(
        zip(plan.doc_id, plan.copies)
    )


def test_mixing_preserves_values_of_null_duplicate_and_long_rows(spark):
    long_text = "word " * 300_000
    rows = [
        (1, long_text, "long"),
        (2, None, "long"),
        (3, "", "wordless"),
        (4, None, "wordless"),
    ]
    rows += [(None, "word " * 50_000, None)] * 2
    docs = corpus.with_clashing_columns(table(spark, rows, SOURCE_DOCS_SCHEMA))
    mixed = mix_sources(docs, MixTarget(budget=1.6))
    actual = mixed.collect()
    assert mixed.columns == docs.columns
    corpus.assert_conflicting_columns_preserved(actual)
    assert Counter(row[:3] for row in actual) == {rows[0]: 1, rows[4]: 6} | {
        rows[1]: pytest.approx(1.5, abs=0.5)
    }


def test_empty_input_returns_empty_mixture(spark):
    assert mix_sources(table(spark, [], SOURCE_DOCS_SCHEMA), MixTarget()).count() == 0


def test_sample_data_mixture_meets_token_budgets(spark, sample_dir):
    plan = queries.source_mixture(spark, sample_dir).toPandas()
    texts = corpus.read_sample_table(sample_dir, "documents").set_index("doc_id").text
    assert plan.n_tokens.tolist() == [
        len(corpus.words_of(text)) for text in texts[plan.doc_id]
    ]
    assert plan.groupby("source").weight.first().sum() == pytest.approx(1)
    for _, source_plan in plan.groupby("source"):
        remaining_budget = (
            source_plan.token_budget.iloc[0]
            - (source_plan.n_tokens * source_plan.copies).sum()
        )
        assert 0 <= remaining_budget < source_plan.n_tokens.max()
