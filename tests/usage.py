"""Measure the peak memory and shuffle usage of a Spark workload."""

from collections.abc import Callable
from typing import NamedTuple


class ResourceUsage(NamedTuple):
    task_memory: (
        int  # Peak execution memory (sorting and aggregation) of any task, in bytes
    )
    stage_shuffle: int  # Maximum shuffle bytes written by any stage
    task_shuffle_rows: int  # Maximum shuffle rows written by any task


def measure_usage(spark, workload: Callable):
    """Run ``workload`` and return its result and resource usage."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    status_store = context.statusStore()
    quantiles = spark.sparkContext._gateway.new_array(jvm.double, 1)
    quantiles[0] = 1.0

    def iter_stages_newest_first():
        context.listenerBus().waitUntilEmpty()
        stage_iterator = status_store.stageList(
            None, False, False, quantiles, None
        ).iterator()
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    last_stage_id = next((stage.stageId() for stage in iter_stages_newest_first()), -1)
    result = workload()
    peak_memory = 0
    max_shuffle_bytes = 0
    max_shuffle_rows = 0
    for stage in iter_stages_newest_first():
        if stage.stageId() <= last_stage_id:
            break
        max_shuffle_bytes = max(max_shuffle_bytes, stage.shuffleWriteBytes())
        task_summary = status_store.taskSummary(
            stage.stageId(), stage.attemptId(), quantiles
        )
        if task_summary.isDefined():
            peak_memory = max(
                peak_memory, int(task_summary.get().peakExecutionMemory().head())
            )
            max_shuffle_rows = max(
                max_shuffle_rows,
                int(task_summary.get().shuffleWriteMetrics().writeRecords().head()),
            )
    return result, ResourceUsage(peak_memory, max_shuffle_bytes, max_shuffle_rows)
