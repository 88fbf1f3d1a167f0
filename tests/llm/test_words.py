"""Tests for tokenization, shingling and batching, using pure Python as reference."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pedalflow.llm.batches import limit_batch_bytes, iter_text_chunks
from pedalflow.llm.words import shingle_sets, split_words
from tests.llm.corpus import words_of

TEXTS = st.lists(
    st.text("aAbÉé\x00\x1f\u00a0 \t\n\x0b", max_size=40), min_size=1, max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS, st.integers(1, 5))
def test_shingle_hashes_match_if_and_only_if_words_match(texts, shingle_size):
    def get_shingles(text):
        words = words_of(text)
        starts = range(max(1, len(words) - shingle_size + 1))
        return {tuple(words[i : i + shingle_size]) for i in starts} - {()}

    batched = shingle_sets(split_words(pa.array(texts)), shingle_size)
    for text, hashes in zip(texts, batched):
        [unbatched] = shingle_sets(split_words(pa.array([text])), shingle_size)
        assert unbatched.tolist() == hashes.tolist() and len(hashes) == len(
            get_shingles(text)
        )
        assert len(set(hashes) & set(batched[0])) == len(
            get_shingles(text) & get_shingles(texts[0])
        )


def test_chunks_contain_each_text_exactly_once_without_splitting():
    texts = ["a b " * 150_000, None, "c " * 2_000_000, "", *["d"] * 3_000]
    chunks = list(iter_text_chunks(pa.array(texts)))
    assert len(chunks) > 3
    assert [text for _, chunk in chunks for text in chunk.to_pylist()] == [
        t or "" for t in texts
    ]
    for row_slice, chunk in chunks:
        assert split_words(chunk).counts.tolist() == [
            len(words_of(t)) for t in texts[row_slice]
        ]
    assert not list(iter_text_chunks(pa.array([], pa.string())))


def test_configured_batch_size_is_not_overridden(spark, configure):
    configure({"spark.sql.execution.arrow.maxBytesPerBatch": "9m"})
    limit_batch_bytes(spark)
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "9m"
