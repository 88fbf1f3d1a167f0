"""Pipeline that turns raw documents into shuffled training shards.

Each stage takes the previous stage's output, plus the corpus directory for any other tables.
Results are materialized as Parquet between stages, so no stage depends on another's executors.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from pedalflow.llm import (
    decontamination,
    mixing,
    near_duplicates,
    quality,
    queries,
    sharding,
)
from pedalflow.llm.tables import read_table
from pedalflow.storage.workspace import disposable_workspace, materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return quality.drop_low_quality(docs, queries.quality_model(docs, sf_dir))


def keep_one_of_near_copies(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (80% similarity on five-word shingles)."""
    return near_duplicates.drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a word 10-gram of a benchmark item, or all of a shorter item."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, repeating a document at most once."""
    return mixing.mix_sources(docs, queries.MIX_TARGET)


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document a ``shard`` and ``slot``, and sort by them."""
    return sharding.sort_by_shard(sharding.assign_shards(docs, queries.SHARDS))


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_copies),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's ``documents`` table. The caller writes the final result."""
    docs = read_table(spark, sf_dir, "documents")
    for index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if index else docs, sf_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline, write the output partitioned by shard, and clean up intermediate tables."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument("corpus_dir")
    parser.add_argument("output_dir", help="a new folder")
    arguments = parser.parse_args(argv)
    spark = SparkSession.builder.appName("corpus-pipeline").getOrCreate()
    with disposable_workspace(spark):
        run(spark, arguments.corpus_dir).write.partitionBy("shard").parquet(
            arguments.output_dir
        )


if __name__ == "__main__":
    main()
