"""Read and restore monthly feed files.

A monthly "file" is either a plain file or a folder of that name holding ``part-*`` files, so that
a large month can be written and read in parallel. Every reader here accepts both.
"""

import re
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.functions.json_text import parse_object
from pedalflow.operators.projection import with_computed
from pedalflow.storage import filesystem

TRIP_FILE_PATTERN = "{period}_Usage_Bikes.json"
ALL_MONTHS = range(1, 13)
SPLIT_TYPE = "struct<length: int, file_path: string, file_block_start: bigint>"


def monthly_file_names(
    year: int, months: Iterable[int] = ALL_MONTHS, pattern: str = TRIP_FILE_PATTERN
) -> list[str]:
    """Return a year's monthly file names, replacing ``{period}`` in the pattern with ``YYYYMM``."""
    return [pattern.format(period=f"{year:04d}{month:02d}") for month in months]


def source_file_name() -> Column:
    """Return the name of the monthly source file for each row of a file scan."""
    basename = F.col("_metadata.file_name")
    folder = F.expr(
        "substring_index(substring_index(_metadata.file_path, '/', -2), '/', 1)"
    )
    # Decode folder names twice: Spark escapes them on write, and paths are also URI-encoded.
    return F.when(basename.startswith("part-"), _unescape(folder, 2)).otherwise(
        _unescape(basename, 1)
    )


def _unescape(name: Column, num_passes: int) -> Column:
    decoded = name
    for _ in range(num_passes):
        decoded = F.try_url_decode(F.replace(decoded, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(name.contains("%"), decoded), name)


def list_monthly_files(spark: SparkSession, folder: str) -> list[str]:
    """List the monthly file paths in a folder, which must exist. Hidden entries are skipped."""
    if not filesystem.exists(spark, folder):
        raise FileNotFoundError(folder)
    names = filesystem.list_names(spark, folder)
    return [f"{folder}/{name}" for name in names if not name.startswith(("_", "."))]


def read_json(spark: SparkSession, paths: Sequence[str], schema: str) -> DataFrame:
    """Read JSON Lines files with the DDL ``schema`` and add a ``source_file`` column.

    Fails if a file is missing or a line is not exactly one JSON object matching the schema.
    """
    error_message = F.expr(
        "'unreadable line in ' || file_name || ': ' || left(raw_line, 200)"
    )
    record = F.coalesce(parse_object("raw_line", schema), F.raise_error(error_message))
    parsed = with_computed(read_lines(spark, paths), "record", record)
    return parsed.selectExpr("record.*", "file_name AS source_file")


def read_lines(
    spark: SparkSession, paths: Sequence[str], with_position: bool = False
) -> DataFrame:
    """Read text files as ``file_name`` and ``raw_line`` rows. Fails if a file is missing.

    ``with_position`` adds ``split``, a sort key for a file's input splits, and ``position``,
    which increases by one per line within a split.
    """
    path = F.col("_metadata.file_path")
    position_columns = [
        # Sort by path length first because part numbers can exceed their zero-padded width.
        F.struct(F.octet_length(path), path, "_metadata.file_block_start")
        .cast(SPLIT_TYPE)
        .alias("split"),
        F.monotonically_increasing_id().alias("position"),
    ]
    text_df = spark.read.text(list(paths), lineSep="\n")
    return _select_line_columns(text_df, *(position_columns if with_position else ()))


def stream_lines(
    spark: SparkSession,
    folder: str,
    files_per_batch: int | None = None,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the lines of files that land in a folder, in the format of :func:`read_lines`.

    ``files_per_batch`` and ``bytes_per_batch`` are mutually exclusive.
    """
    limits = {
        "maxFilesPerTrigger": files_per_batch,
        "maxBytesPerTrigger": bytes_per_batch,
    }
    reader = spark.readStream.options(
        **{name: limit for name, limit in limits.items() if limit}
    )
    return _select_line_columns(
        reader.text(folder, lineSep="\n", recursiveFileLookup=True)
    )


def _select_line_columns(text_df: DataFrame, *extra_columns: Column) -> DataFrame:
    file_name = source_file_name().alias("file_name")
    return text_df.select(file_name, F.col("value").alias("raw_line"), *extra_columns)


def restore_files(
    lines: DataFrame,
    folder: str,
    names: Sequence[str] | None = None,
    keep_order: bool = False,
) -> list[str]:
    """Write archived lines (``file_name``, ``raw_line``) back out as files; return their paths.

    ``names`` restores only those files, creating an empty one for any name with no lines.
    ``keep_order`` sorts each file by ``line_id`` across its parts, which requires a shuffle.
    """
    spark = lines.sparkSession
    if names is not None:
        lines = lines.filter(F.col("file_name").isin(list(names)))
    if keep_order:
        sort_keys = ["file_name", "line_id"]
        lines = lines.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)

    restored = set(names or ())
    with filesystem.temporary_folder(spark, folder, "_pending") as staging_dir:
        lines.select("file_name", "raw_line").write.partitionBy("file_name").text(
            staging_dir
        )
        for partition in filesystem.list_names(spark, staging_dir):
            if partition.startswith("file_name="):
                name = _escape_folder_name(partition.removeprefix("file_name="))
                filesystem.move(spark, f"{staging_dir}/{partition}", f"{folder}/{name}")
                restored.add(name)
    for name in names or ():
        filesystem.make_folder(spark, f"{folder}/{name}")
    return [f"{folder}/{name}" for name in sorted(restored)]


def _escape_folder_name(name: str) -> str:
    """Percent-encode characters that make Spark treat a folder as hidden or as a glob pattern."""
    return re.sub(r"^[_.]|}", lambda match: f"%{ord(match.group()):02X}", name)


def union_periods(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames of one or more periods by column name, keeping duplicate rows."""
    if not dfs:
        raise ValueError(
            "at least one frame is needed; read an empty file list to get one"
        )
    return reduce(DataFrame.unionByName, dfs)
