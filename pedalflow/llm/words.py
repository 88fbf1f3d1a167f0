"""Vectorized tokenization and word shingling for batches of text, using flat arrays.

Words are split on ASCII whitespace and only A-Z is lower-cased. Other letters keep their case, so
results do not depend on the locale or Unicode version.
"""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from pedalflow.functions.columns import ColumnOrName

_WHITE_SPACE = r"\x20\x09-\x0D"


def ascii_lower(text: ColumnOrName) -> Column:
    """Lower-case A-Z, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_list(text: ColumnOrName, separators: str = _WHITE_SPACE) -> Column:
    """Split text into non-empty words. ``separators`` is the body of a regex character class."""
    return F.array_remove(F.split(text, f"[{separators}]+"), "")


def count_words(text: ColumnOrName, separators: str = _WHITE_SPACE) -> Column:
    """Count words (0 for null) via :func:`word_list`, which is far faster than ``regexp_count``."""
    return F.coalesce(F.array_size(word_list(text, separators)), F.lit(0)).cast("long")


class Words(NamedTuple):
    """Dictionary-encoded words for a batch of texts, in their original order."""

    vocabulary: pa.Array
    codes: np.ndarray  # vocabulary index of each word
    owners: np.ndarray  # source text index of each word
    counts: np.ndarray  # word count of each text

    def vocabulary_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word, deterministic across tasks.

        The hash is the sum of the word's 8-byte chunks, each mixed with its offset from the end of
        the word.
        """
        lengths = pc.binary_length(self.vocabulary).to_numpy().astype(np.int64)
        if not len(lengths):
            return np.empty(0, np.uint64)
        padded_bytes = self.vocabulary.buffers()[2].to_pybytes() + bytes(8)
        sliding_view = np.ndarray(len(padded_bytes) - 7, "<u8", padded_bytes, strides=1)
        num_chunks = (lengths + 7) // 8
        offsets = np.cumsum(num_chunks) - num_chunks
        bytes_left = np.repeat(lengths + 8 * offsets, num_chunks) - 8 * np.arange(
            num_chunks.sum()
        )
        chunks = sliding_view[np.repeat(np.cumsum(lengths), num_chunks) - bytes_left]
        chunks <<= (8 * np.maximum(8 - bytes_left, 0)).astype(np.uint64)
        return np.add.reduceat(
            mix64(mix64(chunks) + bytes_left.astype(np.uint64)), offsets
        )


def split_words(texts: pa.Array) -> Words:
    """Tokenize a batch of texts, which must not contain nulls."""
    token_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    tokens = token_lists.flatten()
    is_non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = pc.dictionary_encode(tokens.filter(is_non_empty))
    text_indices = pc.list_parent_indices(token_lists).filter(is_non_empty).to_numpy()
    counts = np.bincount(text_indices, minlength=len(texts))
    return Words(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom bijection on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_sets(words: Words, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer words yields one shingle covering all of them. A text with no words yields
    no shingles.
    """
    hashes = words.vocabulary_hashes()[words.codes]
    ends = np.cumsum(words.counts)
    remaining = ends[words.owners] - np.arange(len(hashes))
    shingles = hashes
    for step in range(1, width):
        shingles = np.where(
            remaining > step, mix64(shingles) + np.roll(hashes, -step), shingles
        )
    starts = ends - words.counts
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    return [
        _sorted_unique(shingles[start : start + size])
        for start, size in zip(starts, sizes)
    ]


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]
