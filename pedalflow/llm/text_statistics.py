"""Language-independent document statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from pedalflow.llm.words import shingle_sets, split_words

# ASCII character classes. Other ASCII characters count as symbols, and non-ASCII bytes as letters.
_CHARACTER_CLASSES = {
    "letter": string.ascii_lowercase,
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "space": string.whitespace,
    "stop": ".,;:",
    "shout": "!?",
}
STATISTICS = (
    *(f"{name}_share" for name in (*_CHARACTER_CLASSES, "symbol")),
    "log_words",
    "log_word_length",
    "short_word_share",
    "distinct_word_share",
    "top_word_share",
    "repeated_triple_share",
    "log_words_per_line",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of ``STATISTICS`` per non-null text. Ratios with a zero denominator are 0."""
    words = split_words(texts)
    n_words = np.maximum(words.counts, 1)

    def mean_per_word(
        values: np.ndarray | None, text_ids: np.ndarray = words.owners
    ) -> np.ndarray:
        return np.bincount(text_ids, values, minlength=len(texts)) / n_words

    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
    text_word_keys, term_counts = np.unique(
        (words.owners << 32) | words.codes, return_counts=True
    )
    max_repeats = np.zeros(len(texts), np.int64)
    np.maximum.at(max_repeats, text_word_keys >> 32, term_counts - 1)
    n_trigrams = np.maximum(words.counts - 2, words.counts > 0)
    n_distinct_trigrams = np.array(
        [len(shingles) for shingles in shingle_sets(words, 3)]
    )
    n_lines = pc.count_substring(texts, "\n").to_numpy() + 1
    return np.column_stack(
        [
            _character_class_ratios(texts),
            np.log1p(words.counts),
            np.log1p(mean_per_word(word_lengths)),
            mean_per_word(word_lengths <= 3),
            mean_per_word(None, text_word_keys >> 32),
            max_repeats / n_words,
            (n_trigrams - n_distinct_trigrams) / np.maximum(n_trigrams, 1),
            np.log1p(words.counts / n_lines),
        ]
    )


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    byte_classes = np.where(np.arange(256) < 128, len(_CHARACTER_CLASSES), 0)
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values()):
        byte_classes[list(characters.encode())] = class_id
    encoded = texts.cast(pa.large_binary()).to_pylist()
    byte_counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in encoded]
    )
    class_counts = byte_counts @ np.eye(len(_CHARACTER_CLASSES) + 1)[byte_classes]
    return class_counts / np.maximum(class_counts.sum(axis=1, keepdims=True), 1)
