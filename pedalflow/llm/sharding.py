"""Deterministic shuffling into equal shards, using a Feistel permutation of global row numbers.

The permutation is computed rather than stored: the row count and seed are enough to map a row
number to its shuffled position and back.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.columns import unique_column_name
from pedalflow.llm.words import mix64
from pedalflow.storage.workspace import materialize_with_metrics

_FEISTEL_ROUNDS = 8
_ROW_BITS = 33  # monotonically_increasing_id() stores the partition ID above these bits


@dataclass(frozen=True)
class FeistelPermutation:
    """A seeded bijection of ``0 .. size - 1``.

    The network permutes the smallest domain with an even bit width that covers the range.
    Out-of-range values are permuted again until they are in range (cycle walking), which takes at
    most four steps on average.
    """

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Map row numbers to shuffled positions."""
        return self._walk(row_numbers, self._keys())

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(seed + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64))

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.asarray(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only 0 to {self.size - 1} are permuted")
        half_bits = np.uint64(max(1, ((self.size - 1).bit_length() + 1) // 2))
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right ^ key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)


def assign_shards(
    df: DataFrame, num_shards: int, order_by: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add ``shard`` and ``slot`` columns.

    Rows are numbered in ``order_by`` order, and the row at shuffled position ``p`` gets shard
    ``p % num_shards`` and slot ``p // num_shards``. Shard sizes therefore differ by at most one
    row, slots are contiguous from 0, and the result is independent of input partitioning.

    Nulls sort first, and ties are broken by row content. Duplicate rows each get their own slot.
    Existing ``shard`` and ``slot`` columns are replaced, and all other columns are preserved. Empty
    input yields an empty result.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    index_col = unique_column_name("number", df)
    indexed_df, row_count = number_rows(df, order_by, index_col)
    permutation = FeistelPermutation(row_count, seed)

    @F.arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    shard_cols = {
        "shard": (F.col(index_col) % num_shards).cast("int"),
        "slot": F.expr(f"{index_col} DIV {num_shards}"),
    }
    return (
        indexed_df.withColumn(index_col, permute(index_col))
        .withColumns(shard_cols)
        .drop(index_col)
    )


def sort_by_shard(sharded_df: DataFrame) -> DataFrame:
    """Sort rows by shard and slot. A large shard can span multiple partitions and files."""
    return sharded_df.orderBy("shard", "slot")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with file names sorting in slot order."""
    sort_by_shard(sharded_df).write.partitionBy("shard").parquet(path)


def number_rows(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> tuple[DataFrame, int]:
    """Return the DataFrame with zero-based row numbers in ``index_col``, and its row count.

    Range partitions are sorted and numbered in parallel, then materialized so that executor loss
    cannot change the numbering. Only the counts, one row per partition, are moved to a single
    partition to compute the broadcast offsets.
    """
    hash_col = unique_column_name("content", df)
    input_partition_col = unique_column_name("origin", df)
    hashable_cols = [
        F.to_json(F.struct(column)) if "map<" in dtype or "variant" in dtype else column
        for column, dtype in ((df[f"`{name}`"], dtype) for name, dtype in df.dtypes)
    ]
    # Identical rows are interchangeable, so large groups can be split by input partition ID to
    # reduce skew.
    tiebreakers = {
        hash_col: F.xxhash64(
            *hashable_cols, *(column.isNull() for column in hashable_cols)
        ),
        input_partition_col: F.spark_partition_id(),
    }
    sorted_df = (
        df.withColumns(tiebreakers).orderBy(*order_by, *tiebreakers).drop(*tiebreakers)
    )
    sorted_df, metrics = materialize_with_metrics(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id()),
        rows=F.count("*"),
    )

    partition_col = unique_column_name("task", sorted_df)
    offset_col = unique_column_name("shift", sorted_df)
    sorted_df = sorted_df.withColumn(partition_col, F.shiftright(index_col, _ROW_BITS))
    rows_before = F.sum("count").over(Window.orderBy(partition_col)) - F.col("count")
    offsets = sorted_df.groupBy(partition_col).count()
    offsets = offsets.select(
        partition_col,
        (rows_before - F.shiftleft(partition_col, _ROW_BITS)).alias(offset_col),
    )
    indexed_df = sorted_df.join(F.broadcast(offsets), partition_col).withColumn(
        index_col, F.col(index_col) + F.col(offset_col)
    )
    return indexed_df.drop(partition_col, offset_col), metrics["rows"]
