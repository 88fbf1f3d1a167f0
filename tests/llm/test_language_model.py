"""Tests for the suffix tree language model against a dictionary-based reference model."""

import random
import zlib
from collections import Counter, defaultdict
from math import log, log10

import pytest

from pedalflow.llm import language_model, queries
from pedalflow.llm.language_model import score_texts, train_language_model
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, table, words_of
from tests.rows import tuples
from tests.usage import measure_usage

END_TOKEN = None


class ReferenceModel:
    """Pure-Python implementation of the same backoff model, trained one context at a time."""

    def __init__(self, texts, depth=0):
        self.depth, self.states = depth, {}
        counts_by_context = defaultdict(Counter)
        for history, token in (pair for text in texts for pair in self.histories(text)):
            for start in range(len(history) + 1):
                counts_by_context[history[start:]][token] += 1
        self.counts = counts_by_context.pop((), Counter())
        self.total = self.counts.total()
        for context in sorted(counts_by_context, key=len):
            next_counts = counts_by_context[context]
            probs = {
                word: (n - 0.75) / next_counts.total()
                for word, n in next_counts.items()
                if n >= 2
            }
            if not probs:
                continue
            lower_order_probs = {
                word: self.probability(context[1:], word) for word in probs
            }
            backoff = (1 - sum(probs.values())) / (1 - sum(lower_order_probs.values()))
            gain = sum(
                n * log(probs[w] / lower_order_probs[w] if w in probs else backoff)
                for w, n in next_counts.items()
            )
            if gain > len(probs) * log(self.total) / 2:
                self.states[context] = probs, backoff

    def histories(self, text):
        tokens = (END_TOKEN, *words_of(text), END_TOKEN)
        return [
            (tokens[max(0, pos - self.depth) : pos], tokens[pos])
            for pos in range(1, len(tokens))
        ]

    def probability(self, context, word):
        if not context:
            return (self.counts[word] + 0.5) / (
                self.total + 0.5 * (len(self.counts) + 1)
            )
        probs, backoff = self.states.get(context, ({}, 1))
        return probs.get(word) or backoff * self.probability(context[1:], word)

    def scores(self, text):
        pairs = self.histories(text)
        return (
            len(pairs),
            sum(word in self.counts for _, word in pairs),
            sum(log10(self.probability((), word)) for _, word in pairs),
            sum(log10(self.probability(*pair)) for pair in pairs),
        )


def generate_texts(rng, count):
    """Generate texts where the next word depends on a three-word context, with some rare words."""
    phrases = ["the Big red bike", "a big red bus", "big blue sky", "the", "red"]
    return [
        " ".join(
            rng.choice([*phrases, f"w{rng.randrange(900)}"])
            for _ in range(rng.randrange(30))
        )
        for _ in range(count)
    ]


def test_scores_match_normalized_reference_model(spark):
    rng = random.Random(1)
    train_texts = generate_texts(rng, 300) + EDGE_CASE_TEXTS * 2
    unseen_texts = generate_texts(rng, 40) + ["never seen"]
    reference = ReferenceModel(train_texts, depth=3)
    assert {len(context) for context in reference.states} == {1, 2, 3}
    for context in reference.states:
        vocabulary = [*reference.counts, "unseen"]
        assert sum(
            reference.probability(context, word) for word in vocabulary
        ) == pytest.approx(1)

    model = train_language_model(table(spark, enumerate(train_texts)))
    assert model.tree.filter("is_state").count() == len(reference.states)
    texts = train_texts + unseen_texts
    for hot_share in (0.0, 0.002, 1.0):
        actual = tuples(
            score_texts(table(spark, enumerate(texts)), model, hot_share=hot_share)
        )
        assert [row[1:] for row in actual] == [
            pytest.approx(reference.scores(text)) for text in texts
        ]


def test_waves_reduce_per_stage_shuffle_without_changing_scores(spark, monkeypatch):
    rng = random.Random(3)
    words = corpus.generate_random_words(rng, 2_000)
    texts = [
        " ".join(rng.choices(words, k=500)) for _ in range(60)
    ] * 2 + generate_texts(rng, 100)
    docs = table(spark, enumerate(texts))
    reference = ReferenceModel(texts, depth=2)

    def train_and_score():
        return tuples(
            score_texts(docs, train_language_model(docs, max_depth=2), hot_share=0.001)
        )

    _, baseline_usage = measure_usage(spark, train_and_score)
    monkeypatch.setattr(language_model, "_MIN_WAVE_KEYS", 1, raising=False)
    actual, multi_wave_usage = measure_usage(spark, train_and_score)
    assert [row[1:] for row in actual] == [
        pytest.approx(reference.scores(text)) for text in texts
    ]
    assert multi_wave_usage.stage_shuffle < 0.7 * baseline_usage.stage_shuffle


def test_training_does_not_shuffle_one_row_per_repeated_ngram(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr(language_model, "_part_count", lambda *_: 8)
    rng = random.Random(4)
    words = corpus.generate_random_words(rng, 200)
    texts = [
        " ".join(rng.choices(words, k=500)) for _ in range(40)
    ] * 2 + generate_texts(rng, 50)
    docs = table(spark, enumerate(texts))
    reference = ReferenceModel(texts, depth=2)
    model, usage = measure_usage(spark, lambda: train_language_model(docs, max_depth=2))
    log_backoffs = sorted(row.lift for row in model.tree.filter("is_state").collect())
    assert log_backoffs == pytest.approx(
        sorted(log10(backoff) for _, backoff in reference.states.values())
    )
    assert log_backoffs and usage.task_shuffle_rows < 1_000


def test_learns_phrase_seen_twice_in_large_corpus(spark):
    train_texts = ["filler " * 100_000] * 45 + ["rare phrase"] * 2
    model = train_language_model(table(spark, enumerate(train_texts)))
    [actual] = score_texts(table(spark, [(1, "rare phrase")]), model).collect()
    assert actual.score == pytest.approx(log10(1.25 / 47) + 2 * log10(1.25 / 2))


def test_scores_rows_independently_without_truncation(spark):
    long_text = " ".join(corpus.generate_random_words(random.Random(2), 200_000))
    rows = [
        (None, "a b"),
        (None, "c"),
        (1, long_text),
        (2, "a b c"),
        (2, "a b c"),
        (2, None),
    ]
    docs = corpus.with_clashing_columns(table(spark, rows))
    reference = ReferenceModel([text for _, text in rows])
    actual = score_texts(docs, train_language_model(docs, max_depth=1)).collect()
    expected = sorted(
        ((doc_id, *reference.scores(text)[:3]) for doc_id, text in rows),
        key=lambda r: r[1],
    )
    actual = sorted((row[:4] for row in actual), key=lambda r: r[1])
    assert actual == [pytest.approx(row) for row in expected]


def test_model_trained_on_empty_corpus_has_no_known_words(spark):
    model = train_language_model(table(spark, []))
    assert tuples(score_texts(table(spark, [(1, "a b")]), model)) == [
        (1, 3, 0, 0.0, 0.0)
    ]
    assert score_texts(table(spark, []), model).count() == 0


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, sample_dir):
    texts = corpus.read_sample_table(sample_dir, "documents").set_index("doc_id").text
    held_out_ids = {
        doc_id for doc_id in texts.index if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    reference = ReferenceModel(texts.drop(held_out_ids), depth=3)
    actual = queries.language_model_scores(spark, sample_dir).collect()
    assert (
        len(actual) == len(texts)
        and {row.doc_id for row in actual if row.held_out} == held_out_ids
    )
    for row in actual:
        expected = (reference.total, *reference.scores(texts[row.doc_id]))
        reported = (
            row.train_tokens,
            row.n_tokens,
            row.n_known,
            row.base_score,
            row.score,
        )
        assert reported == pytest.approx(expected)
    gains = [row.score - row.base_score for row in actual if row.held_out]
    assert sum(gains) > 0 and sum(gain > 0 for gain in gains) > 0.6 * len(gains)
