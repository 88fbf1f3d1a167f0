"""Compare ordered operators with plain Python references on random data with ties and a hot key."""

import random
import statistics
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from pedalflow.operators.asof import asof_join
from pedalflow.operators.intervals import daily_peak_overlap, sum_forward_window
from pedalflow.operators.quantiles import distribution, lower_median, quantile
from pedalflow.operators.runs import find_runs
from pedalflow.operators.slices import with_row_number, slice_groups
from tests.rows import tuples
from tests.usage import measure_usage

KEYS = [1, 1, 1, 2, 3, 4]


@pytest.fixture
def rng():
    return random.Random(5)


def random_timestamp(rng, days):
    return datetime(2018, 3, 23) + timedelta(minutes=30 * rng.randrange(48 * days))


def test_quantiles_are_exact(spark, rng):
    choices = [None, -(2**31), 2**31 - 1, *range(12)]
    rows = [(key, rng.choice(choices)) for key in range(25) for _ in range(key)] + [
        (99, None)
    ]
    result_df = (
        distribution(spark.createDataFrame(rows, "key int, n int"), ["key"], "n")
        .groupBy("key")
        .agg(lower_median(), *map(quantile, (0, 0.25, 0.5, 0.9, 1)))
    )
    for key, median_low, *quantiles in result_df.collect():
        values = [n for k, n in rows if k == key and n is not None]
        if values:
            assert median_low == statistics.median_low(values)
            assert quantiles == pytest.approx(
                np.quantile(values, (0, 0.25, 0.5, 0.9, 1))
            )
        else:
            assert {median_low, *quantiles} == {None}


@pytest.mark.parametrize(
    "bucket_width, rows_per_slice",
    [
        (60, 4),
        *(
            pair
            for size in (1, 7, 60, 10_000)
            for pair in [(None, size), (size, 10_000)]
        ),
    ],
)
def test_find_runs_is_independent_of_slicing(spark, rng, bucket_width, rows_per_slice):
    rows = [
        (rng.choice(KEYS), ts, rng.choice("aaaaab_"), rng.randrange(9))
        for ts in range(600)
    ]
    rows = [(key, ts, None if state == "_" else state, n) for key, ts, state, n in rows]

    expected = defaultdict(list)
    for key, ts, state, n in rows:
        runs = expected[key]
        if runs and state is not None and runs[-1]["state"] == state:
            runs[-1].update(last=ts, length=runs[-1]["length"] + 1, n=runs[-1]["n"] + n)
            continue
        if runs:
            runs[-1]["following"] = ts
        runs.append(
            dict(key=key, first=ts, last=ts, following=None, state=state, length=1, n=n)
        )

    result_df = find_runs(
        spark.createDataFrame(rows, "key int, at int, state string, n int"),
        key=["key"],
        order=["at"],
        bucket=bucket_width and F.floor(F.col("at") / bucket_width),
        rows_per_slice=rows_per_slice,
        first=["state"],
        last=["at", "state"],
        continues=lambda prev, row: row["state"] == prev["state"],
        totals=["n"],
    )
    columns = [
        "key",
        "first.at",
        "last.at",
        "following.at",
        "first.state",
        "length",
        "n",
    ]
    assert set(tuples(result_df, *columns)) == {
        tuple(run.values()) for runs in expected.values() for run in runs
    }


def test_hot_key_is_sliced_even_when_all_timestamps_tie(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "0 AS at", "id"
    )
    sliced_df = slice_groups(df, ["key"], ["at", "id"], bucket=None, rows_per_slice=200)
    sizes = [
        size for (size,) in tuples(sliced_df.groupBy("key", "_slice").count(), "count")
    ]
    assert sum(sizes) == 30_000 and max(sizes) < 1_500
    assert tuples(sliced_df.filter("NOT _slice.whole").select("key").distinct()) == [
        (None,)
    ]


def test_row_numbers_continue_across_slices(spark, rng):
    rows = sorted((rng.choice(KEYS), ts) for ts in range(200))
    df = spark.createDataFrame(rows, "key int, at int")
    result_df = with_row_number(df, "key", ["at"], F.floor(F.col("at") / 9), "place")
    row_numbers = [sum(k == key and t <= ts for k, t in rows) for key, ts in rows]
    assert tuples(result_df, "key", "at", "place") == [
        (*row, n) for row, n in zip(rows, row_numbers)
    ]


@pytest.mark.parametrize("rows_per_slice", [1, 20, 100_000])
def test_asof_join_returns_latest_state_for_any_slice_size(spark, rng, rows_per_slice):
    events = [
        (n, rng.choice([*KEYS, 9, None]), random_timestamp(rng, 12)) for n in range(500)
    ]
    states = [
        (rng.choice(KEYS), random_timestamp(rng, 12), n, rng.choice([1, 2, None]))
        for n in range(40)
    ]
    states += [(key, ts, 100 + n, 7) for key, ts, n, _ in states[:10]]

    def get_latest_state(key, ts):
        return max(
            (s[1:] for s in states if s[0] == key and s[1] <= ts), default=(None,) * 3
        )

    result_df = asof_join(
        spark.createDataFrame(events, "id int, key int, at timestamp_ntz"),
        spark.createDataFrame(
            states, "key int, since timestamp_ntz, serial int, value int"
        ),
        key="key",
        event_time="at",
        event_id="id",
        state_time="since",
        state_serial="serial",
        rows_per_slice=rows_per_slice,
    )
    assert tuples(result_df) == [
        (n, key, ts, *get_latest_state(key, ts)) for n, key, ts in events
    ]


def test_asof_join_task_memory_stays_bounded_as_timeline_grows(spark, configure):
    configure({"spark.sql.shuffle.partitions": "1"})
    ts_expr = "timestampadd(SECOND, id, TIMESTAMP_NTZ '2018-01-01')"

    def measure_task_memory(num_rows):
        def run_join():
            return asof_join(
                spark.range(0, num_rows, 999).selectExpr(
                    "id", "id % 100 AS key", f"{ts_expr} AS at"
                ),
                spark.range(num_rows).selectExpr(
                    "id % 100 AS key", f"{ts_expr} AS since", "id AS serial"
                ),
                key="key",
                event_time="at",
                event_id="id",
                state_time="since",
                state_serial="serial",
            ).collect()

        actual, usage = measure_usage(spark, run_join)
        assert {row.id: row.serial for row in actual} == {
            n: n for n in range(0, num_rows, 999)
        }
        return usage.task_memory

    assert measure_task_memory(4_000_000) < 2 * measure_task_memory(1_000_000)


def test_asof_join_bounds_shuffle_rows_per_task_for_small_byte_size_input(
    spark, configure
):
    configure({"spark.sql.files.minPartitionNum": "1"})
    ts_expr = "timestampadd(MINUTE, id DIV 100, TIMESTAMP_NTZ '2018-01-01')"
    states_df = spark.range(2_400_000).selectExpr(
        "id % 100 AS key", f"{ts_expr} AS since", "id DIV 100 AS serial"
    )
    events_df = spark.range(0, 2_400_000, 2_399).selectExpr(
        "id % 100 AS key", f"{ts_expr} AS at", "id"
    )

    def run_join():
        return asof_join(
            events_df,
            states_df,
            key="key",
            event_time="at",
            event_id="id",
            state_time="since",
            state_serial="serial",
        ).collect()

    actual, usage = measure_usage(spark, run_join)
    expected = [(event_id, event_id // 100) for event_id in range(0, 2_400_000, 2_399)]
    assert sorted((row.id, row.serial) for row in actual) == expected
    assert usage.task_shuffle_rows <= 1_600_000


def test_peak_overlap_counts_intervals_from_previous_day(spark, rng):
    intervals = [
        (random_timestamp(rng, 6), rng.choice([1, 1_800, 7_200, 86_400]))
        for _ in range(80)
    ]

    def count_active(ts):
        return sum(
            start <= ts < start + timedelta(seconds=length)
            for start, length in intervals
        )

    expected = []
    for day in sorted({start.date() for start, _ in intervals}):
        starts = sorted(start for start, _ in intervals if start.date() == day)
        peak_at = max([starts[0].replace(hour=0, minute=0), *starts], key=count_active)
        expected.append((day, len(starts), count_active(peak_at), peak_at))
    df = spark.createDataFrame(intervals, "start timestamp_ntz, length int")
    assert tuples(daily_peak_overlap(df, "start", "length")) == expected


def test_sum_forward_window_includes_start_and_excludes_end(spark, rng):
    amounts = [
        (rng.choice(KEYS), random_timestamp(rng, 3), None, rng.randrange(5))
        for _ in range(400)
    ]
    offsets = [
        timedelta(0),
        timedelta(0),
        timedelta(microseconds=1),
        timedelta(microseconds=-1),
    ]
    markers = [
        (rng.choice(KEYS), random_timestamp(rng, 3) + rng.choice(offsets), n, 9)
        for n in range(90)
    ]

    def sum_next_hour(key, ts):
        return sum(
            n
            for k, t, _, n in amounts
            if k == key and ts <= t < ts + timedelta(hours=1)
        )

    timeline_df = spark.createDataFrame(
        amounts + markers, "key int, at timestamp_ntz, id int, n int"
    )
    result_df = sum_forward_window(
        timeline_df, key="key", time="at", marker=["id"], amounts=["n"], seconds=3_600
    )
    assert tuples(result_df, "id", "n") == [
        (n, sum_next_hour(key, ts)) for key, ts, n, _ in markers
    ]
