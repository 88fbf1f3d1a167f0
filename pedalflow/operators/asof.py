"""As-of join: match each event to the latest state of its key at the event time."""

from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions.times import WEEK, time_bucket
from pedalflow.operators.ranking import hash_partitioned_window, latest_per_key
from pedalflow.operators.slices import ROWS_PER_SLICE, slice_groups
from pedalflow.storage.workspace import materialize_with_metrics

_ORDER = ["_time", "_is_event", "_serial"]
_ROWS_PER_TASK = 250_000
_ROWS_PER_FILE = 50_000


def asof_join(
    events: DataFrame,
    states: DataFrame,
    *,
    key: str,
    event_time: str,
    event_id: str,
    state_time: str,
    state_serial: str,
    rows_per_slice: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Left-join each event to its key's latest state at or before the event time.

    Ties on state time go to the highest integer ``state_serial``. Timestamps and state keys must be
    non-null, and the DataFrames must share no column except the join key.

    Both sides are unioned into one sorted timeline, so the join never fans out. The timeline is
    split into slices, each seeded with the last state of the preceding slices. The partition count
    scales with the row count, so a longer timeline does not increase the sort size per task. The
    shuffle map tasks buffer their entire input, so their row counts are bounded too.
    """
    state_cols = [name for name in states.columns if name != key]
    event_rows = events.withColumns(
        {
            "_time": F.col(event_time),
            "_is_event": F.lit(True),
            "_serial": F.xxhash64(event_id),
        }
    )
    state_rows = states.select(
        key, state_time, F.lit(False), state_serial, F.struct(*state_cols)
    )
    timeline = event_rows.unionByName(
        state_rows.toDF(key, *_ORDER, "_state"), allowMissingColumns=True
    )

    timeline, metrics = materialize_with_metrics(
        timeline, _ROWS_PER_FILE, rows=F.count("*")
    )
    parallelism = events.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, ceil(metrics["rows"] / _ROWS_PER_TASK))

    week = time_bucket("_time", WEEK)
    sliced = slice_groups(timeline, [key], _ORDER, week, rows_per_slice)
    seeded = sliced.unionByName(
        _carry_forward_states(sliced, key, num_partitions), allowMissingColumns=True
    )

    hashed, slice_window = hash_partitioned_window(
        seeded.repartition(num_partitions, key, "_slice"), [key, "_slice"]
    )
    running_window = slice_window.orderBy(_ORDER).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        hashed.withColumn(
            "_match", F.last("_state", ignorenulls=True).over(running_window)
        )
        .filter("_is_event")
        .select(*events.columns, "_match.*")
    )


def _carry_forward_states(
    sliced: DataFrame, key: str, num_partitions: int
) -> DataFrame:
    """Return a seed row for each slice with events, holding the last state of the preceding slices.

    The window sorts only per-slice summary rows. Seeds have a null time, so they sort first in
    their slice.
    """
    columns = [key, "_slice", "_is_event"]
    # Repartition: states compress so well that one input split has far too many rows to sort.
    states = sliced.filter("NOT _is_event").repartition(num_partitions, key, "_slice")
    last_states = latest_per_key(states, [key, "_slice"], _ORDER)
    event_slices = sliced.filter("_is_event").select(columns).distinct()
    key_window = Window.partitionBy(key).orderBy("_slice", F.desc("_is_event"))
    return (
        event_slices.unionByName(
            last_states.select(*columns, "_state"), allowMissingColumns=True
        )
        .withColumn("_state", F.last("_state", ignorenulls=True).over(key_window))
        .filter("_is_event AND _state IS NOT NULL")
        .drop("_is_event")
    )
