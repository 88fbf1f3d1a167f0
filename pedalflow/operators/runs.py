"""Detection of consecutive runs (gaps and islands) without sorting an entire key in one task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.operators.ranking import hash_partitioned_window
from pedalflow.operators.slices import ROWS_PER_SLICE, slice_groups
from pedalflow.storage.workspace import materialize

RunPredicate = Callable[[Column, Column], Column]


def find_runs(
    df: DataFrame,
    *,
    key: Sequence[str],
    order: Sequence[str],
    bucket: Column | None,
    first: Sequence[str],
    last: Sequence[str],
    continues: RunPredicate,
    totals: Sequence[str] = (),
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Collapse each key's rows, sorted by ``order``, into one row per maximal run.

    ``continues(previous, current)`` returns whether a row extends the previous row's run; null
    counts as false. ``previous`` has the ``last`` columns, and ``current`` has the ``order`` and
    ``first`` columns.

    The result has the key, the structs ``first`` and ``last`` from the run's first and last rows,
    ``following`` (the ``first`` of the key's next run, or null), ``length``, and the sum of each
    ``totals`` column. The ``totals`` columns must not contain nulls.

    Runs are first detected within each slice from :func:`.slices.slice_groups`. Only the first and
    last runs of a slice are shuffled again for merging, and only if the key may have other slices.
    """
    sliced = slice_groups(df, key, order, bucket, rows_per_slice)

    # Initialise each row as a run of length 1 with no known successor.
    first_struct = F.struct(*order, *first)
    initial_runs = sliced.select(
        *key,
        "_slice",
        first_struct.alias("first"),
        F.struct(*last).alias("last"),
        F.when(F.lit(False), first_struct).alias("following"),
        F.expr("1L AS length"),
        *totals,
    )
    sum_cols = ["length", *totals]
    is_boundary = F.expr("NOT _slice.whole AND (_leads_slice OR following IS NULL)")
    runs = _merge_adjacent_runs(initial_runs, key, continues, sum_cols).withColumn(
        "_at_edge", is_boundary
    )
    runs = materialize(runs.drop("_slice", "_leads_slice"))
    boundary_runs = _merge_adjacent_runs(
        runs.filter("_at_edge").withColumn("_slice", F.lit(0)), key, continues, sum_cols
    )
    complete_runs = runs.filter("NOT _at_edge").drop("_at_edge")
    return complete_runs.union(boundary_runs.select(complete_runs.columns))


def _merge_adjacent_runs(
    runs: DataFrame,
    key: Sequence[str],
    continues: RunPredicate,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge adjacent runs per key and slice. A run with ``following`` set cannot be extended."""
    hashed, window = hash_partitioned_window(runs, [*key, "_slice"])
    ordered_window = window.orderBy("first")
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    cumulative = hashed.select(
        "*",
        F.lead("first").over(ordered_window).alias("_next"),
        *(F.sum(name).over(running_window).alias(f"_{name}") for name in sum_cols),
    )
    can_extend = F.expr("following IS NULL AND _next IS NOT NULL")
    is_extended = (can_extend & continues(F.col("last"), F.col("_next"))).eqNullSafe(
        True
    )

    # Keep only each slice's first row and each run's last row. The latter holds the next run's
    # start, and a run's totals are the difference between the running sums at consecutive run ends.
    endpoints = cumulative.withColumn("_ends", ~is_extended).filter(
        "_ends OR _length = length"
    )
    next_run_state = F.expr(
        "struct(IF(_ends, _next, first) AS first, _ends AS ended, "
        + ", ".join(f"IF(_ends, _{name}, 0) AS {name}" for name in sum_cols)
        + ")"
    )
    return (
        endpoints.withColumn("_before", F.lag(next_run_state).over(ordered_window))
        .filter("_ends")
        .selectExpr(
            *key,
            "_slice",
            "NOT coalesce(_before.ended, false) AS _leads_slice",
            "coalesce(_before.first, first) AS first",
            "last",
            "coalesce(following, _next) AS following",
            *(f"_{name} - coalesce(_before.{name}, 0) AS {name}" for name in sum_cols),
        )
    )
