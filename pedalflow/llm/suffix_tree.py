"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, 1996), stored in DataFrames.

The root is the unigram distribution of the corpus. Level ``d`` lists the words that repeatedly
follow a context of ``d`` words. A context becomes a state only if its distribution diverges from
that of its longest suffix state. Each state discounts its listed words and distributes the
remaining probability mass by backing off to its suffix state, so every distribution sums to 1.

A *lift* is an entry's additive contribution to a log10 probability. A state's lift is its log
backoff weight, and a listed word's lift is the remaining difference to its own log probability. A
token's score in its longest matching state is therefore the root score plus the lifts along the
path, and a text's score is a sum over its n-grams.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from pedalflow.llm.batches import rebatch_arrays
from pedalflow.llm.packed_keys import (
    packed_table,
    find_key_indices,
    unpack,
    unpack_column,
)
from pedalflow.llm.words import mix64

END = 0  # sentinel hash for the end-of-text token
PSEUDO_COUNT = 0.5
MIN_COUNT = 2
BY_SUFFIX_SCHEMA = "part long, context binary, suffix binary, n binary"
_BY_CONTEXT_SCHEMA = "part long, context binary, key binary, n binary, inherited binary"
_BY_KEY_SCHEMA = "part long, key binary, n binary, probability binary"
_LEVEL_SCHEMA = f"{_BY_KEY_SCHEMA}, lift binary, is_state boolean, uses long"
_BUFFERED_ENTRIES = 500_000
_DISCOUNT = 0.75
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Tokens(NamedTuple):
    """The hashed words of a batch of texts, with ``END`` after each text."""

    keys: np.ndarray  # hash of each token
    starts: np.ndarray  # index of each text's first token


def tokenize(texts: pa.Array) -> Tokens:
    """Tokenize non-null texts, hashing words directly from one buffer without copying them."""
    lowered = pc.ascii_lower(texts).cast(pa.large_binary()).to_pylist()
    buffer = b" ".join([b"", *lowered, b" " * 8])
    byte_values = np.frombuffer(buffer, np.uint8)
    is_space = (byte_values == 0x20) | (byte_values >= 0x09) & (byte_values <= 0x0D)
    word_starts, word_ends = (
        (np.flatnonzero(is_space[1:] != is_space[:-1]) + 1).reshape(-1, 2).T
    )
    text_ends = np.searchsorted(
        word_starts, np.cumsum([len(text) + 1 for text in lowered])
    )
    keys = np.insert(_hash_words(buffer, word_starts, word_ends), text_ends, END)
    return Tokens(keys, np.r_[0, text_ends[:-1]] + np.arange(len(texts)))


def _hash_words(buffer: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing position-dependent hashes of its eight-byte blocks."""
    windows = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=1)

    def hash_blocks(positions: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        values = windows[positions] << (8 * np.maximum(8 - remaining, 0)).view(
            np.uint64
        )
        return mix64(values + remaining.view(np.uint64) * _HASH_MULTIPLIER)

    lengths = ends - starts
    keys = hash_blocks(starts, lengths)
    long_words = np.flatnonzero(lengths > 8)
    extra_blocks = (lengths[long_words] - 1) // 8
    offsets = np.cumsum(extra_blocks) - extra_blocks
    remaining = np.repeat(
        lengths[long_words] + 8 * offsets, extra_blocks
    ) - 8 * np.arange(1, extra_blocks.sum() + 1)
    keys[long_words] += np.add.reduceat(
        hash_blocks(np.repeat(ends[long_words], extra_blocks) - remaining, remaining),
        offsets,
    )
    return keys.view(np.int64)


def sequence_keys(contexts: np.ndarray, suffixes: np.ndarray) -> np.ndarray:
    """Hash n-grams from their context (last word dropped) and suffix (first word dropped) keys."""
    combined = contexts.view(np.uint64) * _HASH_MULTIPLIER
    # Both inputs are already hashes, so a single xorshift mixes them sufficiently.
    combined ^= combined >> np.uint64(32)
    combined += suffixes.view(np.uint64)
    combined += _HASH_MULTIPLIER
    return combined.view(np.int64)


def sequence_keys_by_level(
    tokens: Tokens, depth: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each level up to ``depth``, return the key of the n-gram ending at each token and
    whether it lies within the text. Each text is treated as preceded by one ``END``."""
    keys = tokens.keys
    in_bounds = np.ones(len(tokens.keys), bool)
    levels = [(keys, in_bounds)]
    for level in range(1, depth + 1):
        keys = sequence_keys(np.roll(keys, 1), keys)
        in_bounds = np.roll(in_bounds, 1)
        in_bounds[tokens.starts] = level == 1
        levels.append((keys, in_bounds))
    return levels


def build_next_level(
    parent_level: DataFrame, counts: DataFrame, penalty: float, num_parts: int
) -> DataFrame:
    """Build the next tree level from n-gram counts packed by :func:`pack_by_suffix`.

    A level is a packed table of ``key, n, probability, lift``, partitioned by key. It has one entry
    per n-gram, whose lift is NaN unless a state lists it. Rows flagged ``is_state`` have one entry
    per retained context, and ``uses`` is the sum of a row's counts. ``parent_level`` holds the
    previous level's n-grams, also in ``num_parts`` partitions. ``counts`` may cover a subset of
    contexts, but must include all the n-grams of each.

    A context is retained if its log-likelihood gain (its count times its divergence from its suffix
    state) exceeds ``penalty`` times the number of words it lists.

    Each n-gram is joined to the parent level twice, first on its suffix and then on its context.
    Both sides stay packed because shuffling and sorting one row per n-gram would cost more than the
    divergence test itself.
    """

    def join_suffixes(ngram_counts: pa.Table, parents: pa.Table) -> pa.Table:
        return _join_suffix_probabilities(ngram_counts, parents, num_parts)

    def select_states(ngrams: pa.Table, parents: pa.Table) -> pa.Table:
        return _test_contexts(ngrams, parents, penalty, num_parts)

    parents = parent_level.select("part", "key", "n", "probability").groupBy("part")
    ngrams = (
        counts.groupBy("part")
        .cogroup(parents)
        .applyInArrow(join_suffixes, _BY_CONTEXT_SCHEMA)
    )
    return (
        ngrams.groupBy("part")
        .cogroup(parents)
        .applyInArrow(select_states, _LEVEL_SCHEMA)
    )


def pack_by_key(words: DataFrame, num_parts: int) -> DataFrame:
    """Pack ``key, n, probability`` rows as a parent level for :func:`build_next_level`."""

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        arrays = (
            tuple(column.to_numpy() for column in batch.columns) for batch in batches
        )
        for key, n, probability in rebatch_arrays(arrays, _BUFFERED_ENTRIES):
            yield from packed_table(
                key, num_parts, key=key, n=n, probability=probability
            ).to_batches()

    return words.select("key", "n", "probability").mapInArrow(
        pack_batches, _BY_KEY_SCHEMA
    )


def unpack_level(level: DataFrame) -> DataFrame:
    """Unpack a level into one ``key, n, lift, is_state`` row per entry. Missing lifts are null."""

    def unpack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, n = (unpack_column(batch, name) for name in ("key", "n"))
            lift = pa.array(unpack_column(batch, "lift", np.float64), from_pandas=True)
            sizes = pc.binary_length(batch["key"]).to_numpy() // key.itemsize
            is_state = np.repeat(
                batch["is_state"].to_numpy(zero_copy_only=False), sizes
            )
            yield pa.record_batch(
                {"key": key, "n": n, "lift": lift, "is_state": is_state}
            )

    projected = level.select("key", "n", "lift", "is_state")
    return projected.mapInArrow(
        unpack_batches, "key long, n long, lift double, is_state boolean"
    )


def pack_by_suffix(
    num_parts: int, context: np.ndarray, suffix: np.ndarray, n: np.ndarray
) -> pa.Table:
    """Pack n-grams and their counts into one ``BY_SUFFIX_SCHEMA`` row per suffix partition."""
    return packed_table(suffix, num_parts, context=context, suffix=suffix, n=n)


def _join_suffix_probabilities(
    counts: pa.Table, parents: pa.Table, num_parts: int
) -> pa.Table:
    """Join one partition's n-grams to their suffix probabilities and repack them by context."""
    indices = find_key_indices(
        unpack_column(counts, "suffix"), unpack_column(parents, "key")
    )
    matched = indices >= 0
    context, suffix, n = (
        unpack_column(counts, name)[matched] for name in ("context", "suffix", "n")
    )
    suffix_prob = unpack_column(parents, "probability", np.float64)[indices[matched]]
    key = sequence_keys(context, suffix)
    return packed_table(
        context, num_parts, context=context, key=key, n=n, inherited=suffix_prob
    )


def _test_contexts(
    ngrams: pa.Table, parents: pa.Table, penalty: float, num_parts: int
) -> pa.Table:
    """Test one partition's contexts for divergence and build level rows from all their n-grams."""
    contexts, totals = (unpack_column(parents, name) for name in ("key", "n"))
    indices = find_key_indices(unpack_column(ngrams, "context"), contexts)
    matched = indices >= 0
    key, n = (unpack_column(ngrams, name)[matched] for name in ("key", "n"))
    suffix_prob = unpack_column(ngrams, "inherited", np.float64)[matched]
    context_ids, parent_indices = pd.factorize(indices[matched])
    contexts = contexts[parent_indices]
    totals = totals[parent_indices]

    discounted_prob = (n - _DISCOUNT) / totals[context_ids]
    n_words = np.bincount(context_ids)
    unlisted_counts = totals - np.bincount(context_ids, n)
    backoff_mass = (unlisted_counts + _DISCOUNT * n_words) / totals
    backoff = backoff_mass / np.maximum(
        1 - np.bincount(context_ids, suffix_prob), 1e-15
    )
    gain = np.bincount(
        context_ids, n * np.log(discounted_prob / suffix_prob)
    ) + unlisted_counts * np.log(backoff)
    retained = gain > penalty * n_words

    in_state = retained[context_ids]
    log_backoff = np.log10(backoff)
    lift = np.where(
        in_state,
        np.log10(discounted_prob / suffix_prob) - log_backoff[context_ids],
        np.nan,
    )
    states = (
        contexts[retained],
        totals[retained],
        np.full(retained.sum(), np.nan),
        log_backoff[retained],
    )
    continuations = key, n, np.where(in_state, discounted_prob, suffix_prob), lift
    return pa.concat_tables(
        [
            _pack_level(continuations, False, num_parts),
            _pack_level(states, True, num_parts),
        ]
    )


def _pack_level(entries: tuple, is_state: bool, num_parts: int) -> pa.Table:
    key, n, probability, lift = entries
    packed = packed_table(
        key, num_parts, key=key, n=n, probability=probability, lift=lift
    )
    totals = pa.array(
        [unpack([counts]).sum() for counts in packed["n"].to_pylist()], pa.int64()
    )
    flagged = packed.append_column("is_state", pa.repeat(is_state, len(packed)))
    return flagged.append_column("uses", totals)
