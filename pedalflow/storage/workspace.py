"""Materialize intermediate results on shared storage so that they survive executor loss."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from pedalflow.storage.filesystem import temporary_folder, unique_path

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_disposable_workspace: ContextVar[str | None] = ContextVar(
    "disposable_workspace", default=None
)


def workspace(spark: SparkSession) -> str:
    """The shared folder that ``spark.checkpoint.dir`` names.

    A session without one works in ``_workspace`` inside its warehouse, which is shared as well.
    """
    return (
        _disposable_workspace.get()
        or spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_workspace"
    )


@contextmanager
def disposable_workspace(spark: SparkSession) -> Iterator[None]:
    """Run a block in a temporary subdirectory of the workspace, which is deleted on exit.

    DataFrames are lazy and may read from it, so write or collect them inside the block.
    """
    with temporary_folder(spark, workspace(spark), "run") as temp_dir:
        token = _disposable_workspace.set(temp_dir)
        try:
            yield
        finally:
            _disposable_workspace.reset(token)


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the workspace."""
    return unique_path(workspace(spark), prefix)


def materialize(df: DataFrame, rows_per_file: int | None = None) -> DataFrame:
    """Write a DataFrame to a workspace table and return a scan of that table.

    This truncates the lineage and gives Spark the actual size of the result. Joins broadcast it if
    it is under ``spark.sql.autoBroadcastJoinThreshold``, and otherwise use a plain shuffle join,
    the only kind whose skewed keys adaptive query execution can split.

    Spark partitions a scan by bytes, so a task can get arbitrarily many rows if they compress well.
    By default, however, each file has an open cost of 4 MB against a task's 128 MB. With
    ``rows_per_file``, a scan task therefore reads at most 32 times that many rows.
    """
    path = work_folder(df.sparkSession, "step")
    write_options = {"maxRecordsPerFile": rows_per_file} if rows_per_file else {}
    df.write.options(**write_options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """:func:`materialize` the result of ``build`` and clean up its intermediate data.

    Intermediate tables are deleted at the end, and Spark removes shuffle files after each step
    instead of waiting for garbage collection.
    """
    path = work_folder(spark, "step")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        with disposable_workspace(spark):
            df = build()
            df.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, rows_per_file: int | None = None, **totals: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return aggregate metrics observed in the same pass."""
    observation = Observation()
    observed = df.observe(
        observation, *(metric.alias(name) for name, metric in totals.items())
    )
    return materialize(observed, rows_per_file), observation.get
