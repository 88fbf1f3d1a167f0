"""Tests for the corpus pipeline, validating each stage's output against its own input."""

from collections import Counter

import pytest

import corpus_pipeline
from pedalflow.llm.tables import read_table
from pedalflow.storage.workspace import materialize
from tests.llm import corpus
from tests.llm.test_decontamination import tokenize
from tests.llm.test_near_duplicates import compute_exact_groups


@pytest.fixture(scope="module")
def stages(spark, sample_dir):
    """Return each stage's input and output for sample data with extra columns and edge cases."""
    docs_df = read_table(spark, sample_dir, "documents")
    edge_cases_df = corpus.table(
        spark, enumerate(corpus.EDGE_CASE_TEXTS, -len(corpus.EDGE_CASE_TEXTS))
    )
    docs_df = corpus.with_clashing_columns(
        docs_df.unionByName(edge_cases_df, allowMissingColumns=True)
    )
    results, before = {}, docs_df.toPandas()
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, sample_dir))
        results[name] = before, docs_df.toPandas()
        before = results[name][1]
    return results


def test_only_sharding_stage_changes_columns(stages):
    for name, (before, after) in stages.items():
        assert list(after) == list(before) + ["shard", "slot"] * (name == "sharding")


def test_quality_stage_drops_low_quality_and_keeps_high_quality_documents(
    stages, sample_dir
):
    labels = corpus.read_sample_table(sample_dir, "labels")
    retention_rates = (
        labels.doc_id.isin(stages["quality"][1].doc_id).groupby(labels.quality).mean()
    )
    assert retention_rates[0] < 0.1 and retention_rates[1] > 0.99


def test_deduplication_keeps_one_document_per_group(stages):
    before, after = stages["near_duplicates"]
    groups = compute_exact_groups(dict(zip(before.doc_id, before.text)), 5, "0.8")
    assert sorted(after.doc_id) == sorted({min_id for *_, min_id in groups})
    assert len(after) < len(before)


def test_decontamination_drops_exactly_the_documents_with_benchmark_ngrams(
    stages, sample_dir
):
    def extract_ngrams(text):
        words = tokenize(text)
        return {tuple(words[i : i + 10]) for i in range(len(words) - 9)}

    before, after = stages["decontamination"]
    benchmark_ngrams = set().union(
        *map(extract_ngrams, corpus.read_sample_table(sample_dir, "benchmark").text)
    )
    clean_docs = before[
        [benchmark_ngrams.isdisjoint(extract_ngrams(text)) for text in before.text]
    ]
    assert sorted(after.doc_id) == sorted(clean_docs.doc_id) != sorted(before.doc_id)


def test_mixing_approaches_token_budget_without_exceeding_it(stages):
    before, after = (
        sum(len(corpus.words_of(t)) for t in docs.text) for docs in stages["mixing"]
    )
    assert 0.8 * before < after <= 0.9 * before


def test_sharding_assigns_unique_slot_to_each_row(stages):
    before, after = stages["sharding"]
    assert Counter(after.doc_id) == Counter(before.doc_id)
    assert sorted(after.slot * 8 + after.shard) == list(range(len(before)))


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        empty_df = read_table(spark, sample_dir, name).limit(0)
        empty_df.write.parquet(str(tmp_path / f"{name}.parquet"))
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "shards")])
    assert (
        spark.read.schema("doc_id long").parquet(str(tmp_path / "shards")).count() == 0
    )
