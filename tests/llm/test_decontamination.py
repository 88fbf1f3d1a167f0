"""Tests for the prefix-filtered decontamination join against a brute-force reference."""

import random

import pytest

from pedalflow.llm import equivalent_sql, queries
from pedalflow.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, table
from tests.rows import tuples

ITEMS_SCHEMA = "item_id long, text string"


def tokenize(text):
    return corpus.words_of(text, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected_contamination(text, items, overlap):
    words = tokenize(text)
    covered = set()
    matched_ids = set()
    for item_id, item in items:
        item = tokenize(item)
        width = min(len(item), overlap.window_words)
        tolerance = min(overlap.changed_words, max(0, width - 2) // 2)
        for start in range(len(item) - width + 1 if item else 0):
            for pos in range(len(words) - width + 1):
                pairs = zip(words[pos : pos + width], item[start:])
                if (
                    sum(doc_word != item_word for doc_word, item_word in pairs)
                    <= tolerance
                ):
                    covered.update(range(pos, pos + width))
                    matched_ids.add(item_id)
    starts = sorted(covered - {pos + 1 for pos in covered})
    ends = sorted({pos + 1 for pos in covered} - covered)
    return len(words), list(zip(starts, ends)), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    "overlap", [OverlapConfig(), OverlapConfig(7, changed_words=1, lot_bytes=20_000)]
)
def test_find_contamination_matches_brute_force(spark, overlap):
    rng = random.Random(1)

    def generate_text(n_words):
        words = rng.choices(
            ["ab", "AB", "é", "É", "7", "rare"], [20, 20, 30, 9, 3, 1], k=n_words
        )
        return "".join(
            word + rng.choice([" ", ", ", "_", "\n", "\x00", "`{"]) for word in words
        )

    items = [(n, generate_text(rng.randrange(8, 18))) for n in range(10)]
    items += [
        (10, "Rare"),
        (11, "7 7"),
        (12, "7 é 7"),
        (None, "É É É"),
        (13, None),
        (14, "?!"),
    ]
    items += items[:2]
    texts = (
        [generate_text(rng.randrange(90)) for _ in range(120)]
        + EDGE_CASE_TEXTS
        + [item for _, item in items]
    )
    actual = find_contamination(
        table(spark, enumerate(texts)), table(spark, items, ITEMS_SCHEMA), overlap
    )
    expected = [
        (n, *expected_contamination(text, items, overlap))
        for n, text in enumerate(texts)
    ]
    assert tuples(actual) == expected
    assert 30 < sum(bool(spans) for _, _, spans, _ in expected) < len(texts) - 10


def test_drops_rows_by_full_text_regardless_of_doc_id(spark):
    item = "one two three four five six seven eight nine ten eleven"
    filler = "some other words " * 100_000
    clean = [
        (1, "one two three four five six seven eight nine"),
        (None, None),
        (3, filler),
    ]
    contaminated = [
        (1, item),
        (None, item.upper()),
        (2, filler + item),
        (2, filler + item),
    ]
    docs = corpus.with_clashing_columns(table(spark, clean * 2 + contaminated))
    decontaminated = drop_contaminated(
        docs, corpus.with_clashing_columns(table(spark, [(0, item)], ITEMS_SCHEMA))
    )
    actual = decontaminated.collect()
    corpus.assert_conflicting_columns_preserved(actual)
    assert len(actual) == 6 and {row[:2] for row in actual} == set(clean)


def test_empty_tables(spark):
    docs = table(spark, [(1, "a b")])
    items = table(spark, [(1, "a b")], ITEMS_SCHEMA)
    assert tuples(find_contamination(docs, table(spark, [], ITEMS_SCHEMA))) == [
        (1, 2, [], [])
    ]
    assert find_contamination(table(spark, []), items).count() == 0


def test_sample_data_matches_equivalent_sql(spark, sample_dir):
    actual = tuples(queries.benchmark_contamination(spark, sample_dir))
    assert actual == corpus.sql_rows(equivalent_sql.BENCHMARK_CONTAMINATION, sample_dir)
    assert any(contaminated for *_, contaminated in actual)
