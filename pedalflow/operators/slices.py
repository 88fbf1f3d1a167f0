"""Range partitioning of groups into slices, by time bucket and then by sampled split points."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.operators.projection import with_computed
from pedalflow.operators.skew import Salts
from pedalflow.storage.workspace import materialize, materialize_with_metrics

ROWS_PER_SLICE = 50_000
_SLICES_PER_SALT = 20


def slice_groups(
    df: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add a ``_slice`` struct that splits each key into contiguous ranges sorted by ``order``.

    If ``_slice.whole`` is true, the key has no other slice. ``bucket`` is a time bucket, or any
    other value that is non-decreasing in ``order``. It may be None if the key already includes one.

    Within a bucket, about one row in ``rows_per_slice`` is sampled as a split point. Sampling
    hashes the last ``order`` column, which must be unique within a key, so slices stay small
    despite ties in other columns. Spark pushes the sampling filter down to the scan, which makes
    finding split points far cheaper than computing the full DataFrame.

    The join with the split points is salted to avoid skew when they are too large to broadcast.
    """
    bucket_expr = F.lit(0) if bucket is None else bucket
    keyed = df.withColumns(
        {"_group": F.xxhash64(*key, bucket_expr), "_place": F.struct(*order)}
    )
    sampled = keyed.filter(F.pmod(F.xxhash64(order[-1]), rows_per_slice) == 0)
    group_samples = sampled.groupBy("_group").agg(
        F.expr("sort_array(collect_list(_place)) AS _cuts")
    )

    # Skip groups with a single sample, since any small group can be sampled once by chance.
    split_points, metrics = materialize_with_metrics(
        group_samples.filter("size(_cuts) > 1"),
        most=F.expr("coalesce(max(size(_cuts)), 1)"),
    )
    sort_key_type = split_points.schema["_cuts"].dataType.elementType.simpleString()
    salt_counts = split_points.withColumn(
        "_salt", F.ceil(F.size("_cuts") / _SLICES_PER_SALT)
    )
    salts = Salts.of_heaviest(salt_counts, ["_group"], "_salt")
    salted_rows = salts.deal(keyed, order[-1])
    salted_splits = materialize(salts.copy(split_points))
    joined = salted_rows.join(salted_splits, ["_group", "_salt"], "left").withColumns(
        {"_place": F.col("_place").cast(sort_key_type), "_passed": F.lit(0)}
    )
    # Binary search for the number of split points at or before each row, one projection per bit.
    for bit in reversed(range(metrics["most"].bit_length())):
        next_index = f"IF(get(_cuts, _passed + {2**bit - 1}) <= _place, _passed + {2**bit}, _passed)"
        joined = joined.withColumn("_passed", F.expr(next_index))

    is_only_slice = F.lit(bucket is None) & F.isnull("_cuts")
    slice_id = F.struct(
        bucket_expr.alias("bucket"),
        F.col("_passed").alias("part"),
        is_only_slice.alias("whole"),
    )
    # Block predicate pushdown: a filter would triple in size with each of these projections.
    return with_computed(joined, "_slice", slice_id).select(*df.columns, "_slice")


def with_row_number(
    df: DataFrame, key: str, order: Sequence[str], bucket: Column, name: str
) -> DataFrame:
    """Add a 1-based row number per key without shuffling an entire key to one task.

    Rows are numbered within their slice and offset by the row count of the preceding slices. The
    key must not be null.
    """
    sliced = slice_groups(materialize(df), [key], order, bucket)
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy("_slice"))
    slice_sizes = sliced.groupBy(key, "_slice").count()
    offsets = slice_sizes.select(
        key, "_slice", (running_count - F.col("count")).alias("_offset")
    )
    row_number = F.row_number().over(Window.partitionBy(key, "_slice").orderBy(*order))
    numbered = sliced.join(offsets, [key, "_slice"]).withColumn(
        name, row_number + F.col("_offset")
    )
    return numbered.drop("_slice", "_offset")
