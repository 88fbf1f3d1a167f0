"""Backfill a streaming job by replaying historical data in delivery order.

Deliveries are replayed in chunks of at most about ``batch_bytes``. The job stops after each chunk
and resumes from its checkpoint, exactly as it would between scheduled runs. A single delivery over
that limit is read in several batches. Each batch is therefore bounded and covers few dates.
"""

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalflow.sources import files
from pedalflow.storage import filesystem
from pedalflow.storage.workspace import workspace
from pedalflow.streaming.job import StreamJob

BATCH_BYTES = 64 << 30
_MIN_WAVES = 3


def backfill(
    job: StreamJob, tables: Sequence[DataFrame], batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Run a new job over ``tables``, one per input stream, and return its result.

    Rows are grouped into deliveries by the period in their ``source_file`` name.
    """
    spark = job.spark
    streams = []
    deliveries = defaultdict(dict)
    period = F.regexp_extract("source_file", r"\d{6}", 0)
    with filesystem.temporary_folder(spark, workspace(spark), "backfill") as temp_dir:
        for index, table in enumerate(tables):
            staging_dir, input_dir = (
                f"{temp_dir}/held/{index}",
                f"{temp_dir}/inbox/{index}",
            )
            table.withColumn("delivery", period).write.partitionBy("delivery").parquet(
                staging_dir
            )
            for name in filesystem.list_names(spark, staging_dir):
                if name.startswith("delivery="):
                    deliveries[name][f"{staging_dir}/{name}"] = f"{input_dir}/{name}"
            filesystem.make_folder(spark, input_dir)
            reader = spark.readStream.schema(table.schema).option(
                "maxBytesPerTrigger", batch_bytes
            )
            streams.append(reader.parquet(input_dir, recursiveFileLookup=True))
        _replay_deliveries(
            job, streams, [deliveries[name] for name in sorted(deliveries)], batch_bytes
        )
    return job.result()


def backfill_lines(
    job: StreamJob, lines: DataFrame, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Replay archived lines as files in a new job's input directory, and return its result."""
    spark = job.spark
    with filesystem.temporary_folder(spark, workspace(spark), "backfill") as temp_dir:
        paths = files.restore_files(lines, f"{temp_dir}/held")
        filesystem.make_folder(spark, f"{temp_dir}/inbox")
        stream = files.stream_lines(
            spark, f"{temp_dir}/inbox", bytes_per_batch=batch_bytes
        )
        deliveries = [
            {path: f"{temp_dir}/inbox/{path.rsplit('/', 1)[1]}"} for path in paths
        ]
        _replay_deliveries(job, [stream], deliveries, batch_bytes)
    return job.result()


def _replay_deliveries(
    job: StreamJob,
    streams: Sequence[DataFrame],
    deliveries: Sequence[Mapping[str, str]],
    batch_bytes: int,
) -> None:
    """Move staged deliveries to their input directories, running the job after each full chunk."""
    sizes = [
        sum(filesystem.size(job.spark, path) for path in delivery)
        for delivery in deliveries
    ]
    chunk_bytes = sum(sizes) / _MIN_WAVES
    pending_bytes = 0
    for delivery, size, next_size in zip(
        deliveries, sizes, [*sizes[1:], batch_bytes + 1]
    ):
        for staged_path, input_path in delivery.items():
            filesystem.move(job.spark, staged_path, input_path)
        pending_bytes += size
        if pending_bytes >= chunk_bytes or pending_bytes + next_size > batch_bytes:
            job.catch_up(*streams)
            pending_bytes = 0
