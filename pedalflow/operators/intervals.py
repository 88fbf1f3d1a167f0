"""Time interval aggregations that use running sums instead of range joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pedalflow.functions import times
from pedalflow.functions.times import DAY
from pedalflow.operators.frequency import sums
from pedalflow.operators.ranking import hash_partitioned_window


def daily_peak_overlap(intervals: DataFrame, start: str, seconds: str) -> DataFrame:
    """Compute the peak number of concurrent intervals for each date on which one starts.

    Returns ``date, starts, peak, peak_at``. Intervals include their start, exclude their end, and
    must last from one second to one day. They are split at midnight so that dates are independent,
    and each date's window partition has at most 86,400 rows to sort.
    """
    bounds = intervals.select(times.to_seconds(start).alias("opens"), seconds)
    bounds = bounds.selectExpr("opens", f"opens + {seconds} AS closes")
    midnight = f"closes - pmod(closes, {DAY})"
    deltas = bounds.selectExpr(
        f"""stack(3, opens, 1, 1, closes, -1, 0, {midnight}, int({midnight} > opens), 0)
            AS (second, change, starts)"""
    )
    per_second = (
        deltas.filter("change <> 0").groupBy("second").agg(*sums("change", "starts"))
    )
    timestamped = per_second.withColumn("at", times.from_seconds("second"))
    concurrency = F.sum("change").over(Window.partitionBy("date").orderBy("second"))
    return (
        timestamped.selectExpr("*", "CAST(at AS date) AS date")
        .withColumn("level", concurrency)
        .groupBy("date")
        .agg(
            *sums("starts"),
            F.max("level").alias("peak"),
            F.expr(f"max_by(at, level * {DAY} - second) AS peak_at"),
        )
        .filter("starts > 0")
    )


def sum_forward_window(
    events: DataFrame,
    *,
    key: str,
    time: str,
    marker: Sequence[str],
    amounts: Sequence[str],
    seconds: int,
) -> DataFrame:
    """For each marker row, sum its key's ``amounts`` over ``[time, time + seconds)``.

    A row is a marker if the first ``marker`` column is not null; markers must be unique. Time is
    split into buckets as long as the window, so each sum is the remainder of the marker's bucket
    plus the start of the next. This avoids joining markers to amount rows.
    """
    is_marker = f"{marker[0]} IS NOT NULL"
    probes = events.selectExpr(
        "*", f"explode(IF({is_marker}, array(0, 1), array(0))) AS _ahead"
    )
    probe_time = times.plus_seconds(time, F.col("_ahead") * seconds)
    bucketed = probes.withColumns(
        {"_at": probe_time, "_slice": times.time_bucket(probe_time, seconds)}
    )

    hashed, window = hash_partitioned_window(bucketed, [key, "_slice"])
    ordered_window = window.orderBy("_at", F.asc_nulls_last(marker[0]))
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    partial_sums = {}
    for name in amounts:
        amount = F.expr(f"sum(IF({is_marker}, 0, {name}))")
        prefix_sum = amount.over(running_window)
        suffix_sum = amount.over(full_window) - amount.over(running_window)
        partial_sums[name] = F.when(F.col("_ahead") == 1, prefix_sum).otherwise(
            suffix_sum
        )
    markers = hashed.withColumns(partial_sums).filter(is_marker)
    return markers.groupBy(key, time, *marker).agg(*sums(*amounts))
