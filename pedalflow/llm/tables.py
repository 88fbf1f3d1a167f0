"""Read Parquet tables from a corpus directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory.

    A corpus directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality,
    toxic), ``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``embeddings``
    (vec_id, embedding). Each table may have additional columns.
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
