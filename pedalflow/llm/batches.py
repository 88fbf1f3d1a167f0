"""Helpers for processing Arrow batches in bounded memory."""

from collections import namedtuple
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_CHUNK_BYTES = 1 << 20
_ROW_BYTES = 1 << 10
_OUTPUT_ROWS = 1_000
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_batch_bytes(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 4 MB, unless the session already sets a limit.

    Spark's default is 64 MB, and a task holds about six copies of a batch outside the JVM heap.
    DataFrames are evaluated lazily, so the setting must remain on the session.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, "4m")


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, pa.Array]]:
    """Yield consecutive ~1 MB chunks of whole texts with their row slices. Nulls become ``""``."""
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    bounds = [
        0,
        *(np.flatnonzero(np.diff(end_offsets // _CHUNK_BYTES)) + 1).tolist(),
        len(texts),
    ]
    for row_slice in map(slice, bounds, bounds[1:]):
        if row_slice.stop > row_slice.start:
            yield row_slice, texts[row_slice].fill_null("")


def map_groups(
    df: DataFrame,
    keys: list[str],
    func: Callable[[list[tuple]], Iterable[tuple]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to the rows of each group, passed as a list of named tuples.

    ``func`` must yield tuples matching ``schema``. Unlike ``applyInArrow``, this packs many groups
    into one Arrow batch, which matters when most are small. The caller must bound the group size.
    """
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )

    def map_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = groupby(batches_to_rows(batches), attrgetter(*keys))
        return rows_to_batches(
            (row for _, group in groups for row in func(list(group))), arrow_schema
        )

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(map_partition, schema)
    )


def batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield the rows of Arrow batches as named tuples, converting one small slice at a time."""
    for batch in batches:
        row_type = namedtuple("Row", batch.schema.names)
        for start in range(0, batch.num_rows, _OUTPUT_ROWS):
            columns = batch.slice(start, _OUTPUT_ROWS).columns
            yield from map(row_type, *(column.to_pylist() for column in columns))


def rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert tuples to Arrow batches with the given schema."""
    while chunk := list(islice(rows, _OUTPUT_ROWS)):
        yield pa.record_batch(
            list(map(pa.array, zip(*chunk), schema.types)), schema=schema
        )


def rebatch_arrays(
    array_tuples: Iterable[tuple], batch_size: int
) -> Iterator[list[np.ndarray]]:
    """Concatenate tuples of arrays until the longest array has about ``batch_size`` items.

    Never yields a batch in which all arrays are empty.
    """
    buffer, count = [], 0
    for arrays in array_tuples:
        buffer.append(arrays)
        count += max(map(len, arrays))
        if count >= batch_size:
            batch = list(map(np.concatenate, zip(*buffer)))
            buffer = []
            count = 0
            yield batch
    if count:
        yield list(map(np.concatenate, zip(*buffer)))


def list_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Split a flat array into consecutive lists of the given sizes."""
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(sizes)].astype(np.int32), values)


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)
