"""Helpers for shuffling 64-bit hashes as packed arrays, which is far cheaper than a row per hash."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from pedalflow.llm.batches import rebatch_arrays

_FILTER_PARTS, _PART_WORDS = 1 << 8, 1 << 14
_BUFFERED_KEYS = 500_000


def pack(
    keys: np.ndarray, num_partitions: int, *columns: np.ndarray
) -> Iterator[tuple]:
    """Serialise columns into one binary row per key range. The input must be sorted by ``keys``."""
    range_ids = assign_key_ranges(keys, num_partitions)
    boundaries = [*np.flatnonzero(np.diff(range_ids, prepend=-1)).tolist(), len(keys)]
    for start, stop in zip(boundaries, boundaries[1:]):
        yield int(range_ids[start]), *(
            column[start:stop].tobytes() for column in columns
        )


def deal(
    keys: np.ndarray, num_partitions: int, *columns: np.ndarray
) -> Iterator[tuple]:
    """Range-partition and :func:`pack` unsorted input, preserving its order within each range."""
    order = np.argsort(
        assign_key_ranges(keys, num_partitions).astype(
            np.min_scalar_type(num_partitions)
        ),
        kind="stable",
    )
    return pack(keys[order], num_partitions, *(column[order] for column in columns))


def unpack(packed: Iterable[bytes], dtype: type = np.int64) -> np.ndarray:
    """Deserialise one column of packed rows into a single array."""
    return np.frombuffer(b"".join(packed), dtype)


def packed_table(
    keys: np.ndarray, num_partitions: int, **columns: np.ndarray
) -> pa.Table:
    """Return the output of :func:`deal` as an Arrow table with ``part`` and the named columns."""
    schema = pa.schema({"part": pa.int64()} | dict.fromkeys(columns, pa.binary()))
    rows = [
        dict(zip(schema.names, row))
        for row in deal(keys, num_partitions, *columns.values())
    ]
    return pa.Table.from_pylist(rows, schema)


def unpack_column(
    table: pa.Table | pa.RecordBatch, name: str, dtype: type = np.int64
) -> np.ndarray:
    """Apply :func:`unpack` to a column of an Arrow table or record batch."""
    return unpack(table[name].to_pylist(), dtype)


def find_key_indices(lookup_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return an index into ``keys`` for each lookup key, or -1 if absent. Duplicates are allowed."""
    codes, unique_keys = pd.factorize(np.concatenate([keys, lookup_keys]))
    indices = np.full(len(unique_keys), -1)
    indices[codes[: len(keys)]] = np.arange(len(keys))
    return indices[codes[len(keys) :]]


@dataclass(frozen=True)
class KeyFilter:
    """A 32 MB Bloom filter for Python tasks, used only to reduce shuffle volume. With hundreds of
    millions of keys most non-members are false positives, but there are never false negatives.
    """

    compressed: bytes
    leak: float  # Estimated false positive rate

    @classmethod
    def of(cls, df: DataFrame, packed: bool = False) -> "KeyFilter":
        """Build a filter from the hashes in the ``key`` column, which may be ``packed``."""

        def partition_keys(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            key_batches = (
                (unpack_column(batch, "key") if packed else batch["key"].to_numpy(),)
                for batch in batches
            )
            for [keys] in rebatch_arrays(key_batches, _BUFFERED_KEYS):
                columns = zip(*deal(keys, _FILTER_PARTS, keys))
                yield pa.record_batch(list(map(pa.array, columns)), ["part", "keys"])

        def build_bitsets(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            bitsets = defaultdict(lambda: np.zeros(_PART_WORDS, np.int64))
            for batch in batches:
                keys = np.sort(unpack(batch["keys"].to_pylist()))
                for part, word_indices, masks in pack(
                    keys, _FILTER_PARTS, *_bloom_positions(keys)
                ):
                    np.bitwise_or.at(
                        bitsets[part],
                        unpack([word_indices]) % _PART_WORDS,
                        unpack([masks]),
                    )
            for part, bitset in bitsets.items():
                yield pa.record_batch({"part": [part], "words": [bitset.tobytes()]})

        partitioned = (
            df.select("key")
            .mapInArrow(partition_keys, "part long, keys binary")
            .repartition("part")
        )
        words = np.zeros((_FILTER_PARTS, _PART_WORDS), np.int64)
        for part, bitset in partitioned.mapInArrow(
            build_bitsets, "part long, words binary"
        ).collect():
            words[part] = unpack([bitset])
        fill_ratio = np.unpackbits(words[0].view(np.uint8)).mean()
        return cls(zstandard.compress(words.tobytes(), 1), float(fill_ratio**3))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the keys that may be in the filter."""
        word_indices, masks = _bloom_positions(keys)
        return self._words.take(word_indices) & masks == masks

    @cached_property
    def _words(self) -> np.ndarray:
        # Copy because NumPy requests huge pages for arrays it allocates, speeding up random access.
        return unpack([zstandard.decompress(self.compressed)]).copy()


def assign_key_ranges(keys: np.ndarray, num_ranges: int) -> np.ndarray:
    """Split the 64-bit key space into equal, contiguous ranges and return each key's range index."""
    return ((keys >> 32) + (1 << 31)) * num_ranges >> 32


def _bloom_positions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index in the filter and the mask of its three bits in that word."""
    masks = 1 << (keys & 63) | 1 << (keys >> 6 & 63) | 1 << (keys >> 12 & 63)
    return assign_key_ranges(keys, _FILTER_PARTS * _PART_WORDS), masks
