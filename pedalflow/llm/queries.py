"""Queries that run each operator with its production settings on a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm import (
    decontamination,
    language_model,
    main_text,
    mixing,
    near_duplicates,
    neighbours,
    quality,
    secret_scan,
    sharding,
    url_filter,
)
from pedalflow.llm.tables import read_table
from pedalflow.llm.urls import url_path
from pedalflow.llm.words import count_words

MIX_TARGET = mixing.MixTarget(entropy=0.97, max_epochs=2, budget=0.9)
SHARDS = 8
URL_RULES = (
    url_filter.Rule("allow", "org", "/"),
    url_filter.Rule("block", "example.org", "/es/"),
    url_filter.Rule("block", "example.org", "/en/1"),
    url_filter.Rule("allow", "com", "/fr/"),
    url_filter.Rule("block", "com", "/de/"),
)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, counts and a pattern-match digest."""
    scanned = secret_scan.find_secrets(
        read_table(spark, data_dir, "documents"), whole_matches=True
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")

    return scanned.select(
        "doc_id",
        *map(count_spans, secret_scan.SECRET_PATTERNS),
        F.sha2(format_spans(filter_by_kind(*secret_scan.SECRET_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans("random"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using an 85% similarity threshold on three-word shingles."""
    config = near_duplicates.SimilarityConfig(shingle_words=3, threshold=0.85)
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.near_duplicate_groups(docs, config)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each document occurs in a mixture with flattened source weights."""
    docs = read_table(spark, data_dir, "documents")
    token_counts = docs.select(
        "doc_id", "source", count_words("text").alias("n_tokens")
    )
    return mixing.plan_mixture(token_counts, MIX_TARGET, "n_tokens")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a model trained on 80% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = language_model.train_language_model(docs.filter(~held_out(5)))
    return language_model.score_texts(docs, model).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in ten-word benchmark matches and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    n_hit = F.aggregate(
        "spans", F.lit(0).cast("long"), lambda acc, s: acc + s["end"] - s["start"]
    )
    item_ids = F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ",")
    return decontamination.find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(item_ids, 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing its host's template and other boilerplate."""
    return main_text.extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "n_blocks",
        "n_repeated",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.score_quality(docs, quality_model(docs, data_dir))
    return scored.select("doc_id", held_out(3).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose ``vec_id`` is a multiple of 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(vectors)
    return neighbours.nearest_neighbours(index, vectors.filter("vec_id % 50 = 0"), k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked by URL rule, falling back to host reputation.

    A page's URL path ends in the ID of its document. The page counts as bad if that document is
    labelled as toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    doc_id = F.regexp_extract(url_path("url"), r"/([0-9]+)(/|\.[a-z]+)?\z", 1).try_cast(
        "long"
    )
    is_bad = F.expr("quality = 0 OR toxic = 1").alias("bad")
    labels = read_table(spark, data_dir, "labels").select("doc_id", is_bad)
    labelled_pages = pages.withColumn("doc_id", doc_id).join(labels, "doc_id")
    return url_filter.classify_urls(pages, labelled_pages, URL_RULES).drop("url")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shuffled shard and slot, balancing eight shards by row count."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    doc_metadata = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
    )
    sharded = sharding.assign_shards(doc_metadata, SHARDS)
    return sharded.withColumn("grown_shard", F.lit(None).cast("int"))


def held_out(num_folds: int) -> Column:
    """Return whether a document is in the one fold of ``num_folds`` held out from training."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(1)


def quality_model(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Train the quality classifier on two thirds of the documents, using the corpus labels."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.train_quality_model(docs.filter(~held_out(3)), labels)
