"""Near-duplicate detection using SetSketch LSH banding, verified on the full shingle sets.

1. Deduplicate documents with identical shingle sets, so exact duplicates add no further work.
2. Bucket documents whose registers match within a band.
3. Compare each bucket's minimum id with its other members. This connects a large group of near
   duplicates with a number of comparisons that is linear in its size.
4. In buckets that still contain several groups, compare every document outside the largest group
   with all members. After that, any two similar members of a bucket are in the same group.

Comparisons run in tiles of bounded size. Registers are compared first, and texts are fetched only
for pairs that pass the likelihood test. A tile emits only edges that merge two groups.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.columns import unique_column_name
from pedalflow.llm import setsketch
from pedalflow.llm.batches import limit_batch_bytes, map_groups, iter_text_chunks
from pedalflow.llm.bloom import split_by_bloom_filter
from pedalflow.llm.words import shingle_sets, split_words
from pedalflow.operators.components import connected_components
from pedalflow.operators.skew import (
    Salts,
    top_keys_by_weight,
    skew_safe_lookup,
    salted_join,
)
from pedalflow.storage.workspace import materialize

# A tile is two blocks. A block holds about this many shingles, and at most about 256 documents.
_BLOCK_WEIGHT = 1 << 19
_MIN_WEIGHT = 1 << 11
_TILES_PER_SALT = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Texts match if their shingle Jaccard similarity is >= ``threshold``.

    ``miss_rate`` bounds the false negative rate for a pair exactly at the threshold, separately for
    LSH banding and for the likelihood test. The rate drops sharply for more similar pairs.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 5e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or not 0 < self.miss_rate < 1
        ):
            raise ValueError(f"out of range: {self}")

    @property
    def band_width(self) -> int:
        return setsketch.band_width(self.threshold, self.miss_rate)


def near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Group near duplicates and return ``key, n_shingles, component_id, kept`` for each document.

    ``component_id`` is the minimum integer id in the connected component, and ``kept`` flags that
    document. Null, empty or wordless texts have no shingles and never match. Rows with the same id
    count as one document, using the text with the most shingles. Rows with a null id are dropped.
    Other columns are ignored, and empty input gives empty output.
    """
    return _group(docs, similarity, key, text).select(
        F.col("id").alias(key),
        F.col("size").alias("n_shingles"),
        F.col("group").alias("component_id"),
        (F.col("id") == F.col("group")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one row, with all its columns, per group found by :func:`near_duplicate_groups`.

    Rows with a null id cannot be matched and are always kept.
    """
    id_col = unique_column_name("listed", docs)
    hash_col = unique_column_name("stamp", docs)
    duplicates = materialize(
        _group(docs, similarity, key, text)
        .filter("id <> group OR rows > 1")
        .selectExpr(f"id AS {id_col}", f"IF(id = group, stamp, NULL) AS {hash_col}")
    )
    candidates, unaffected = split_by_bloom_filter(
        docs, F.col(key).cast("long"), duplicates.select(id_col)
    )
    should_keep = F.isnull(id_col) | (F.col(hash_col) == F.xxhash64(text))
    retained = candidates.join(duplicates, F.col(key) == F.col(id_col), "left").filter(
        should_keep
    )
    return unaffected.union(retained.drop(id_col, hash_col).dropDuplicates([key]))


def _group(
    docs: DataFrame, similarity: SimilarityConfig, key: str, text: str
) -> DataFrame:
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(
        F.col(key).cast("long").alias("id"),
        F.xxhash64(text).alias("stamp"),
        F.col(text).alias("text"),
    ).filter("id IS NOT NULL")
    sketches = materialize(_compute_sketches(texts, similarity.shingle_words))
    min_id_sketch = F.min(F.struct("id", "stamp", "size", "registers")).alias("lowest")
    unique_sketches = (
        sketches.filter("size > 0").groupBy("fingerprint").agg(min_id_sketch)
    )
    unique_sketches = materialize(unique_sketches.select("fingerprint", "lowest.*"))
    components = _find_duplicate_components(unique_sketches, texts, similarity)
    groups = _with_group(unique_sketches, components).select("fingerprint", "group")
    doc_groups = salted_join(
        sketches.drop("registers"), groups, ["fingerprint"], "id", "left"
    )
    return doc_groups.withColumn("group", F.coalesce("group", "id"))


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Compute the sketch registers, size and 128-bit fingerprint of each id's shingle set."""
    column_names = ["id", "stamp", "size", "fingerprint", "registers"]

    def sketch_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, chunk in iter_text_chunks(batch["text"]):
                doc_shingles = shingle_sets(split_words(chunk), shingle_words)
                columns = [
                    pa.array([len(shingles) for shingles in doc_shingles], pa.int64()),
                    pa.array(
                        [xxhash.xxh3_128_digest(shingles) for shingles in doc_shingles]
                    ),
                    pa.array(
                        [
                            registers.tobytes()
                            for registers in setsketch.sketch(doc_shingles)
                        ]
                    ),
                ]
                yield pa.record_batch(
                    [batch["id"][rows], batch["stamp"][rows], *columns], column_names
                )

    schema = "id long, stamp long, size long, fingerprint binary, registers binary"
    max_by_size = F.max(F.struct("size", "stamp", "fingerprint", "registers"))
    per_id = texts.mapInArrow(sketch_batches, schema).groupBy("id")
    return per_id.agg(F.count("*").alias("rows"), max_by_size.alias("of")).select(
        "id", "rows", "of.*"
    )


def _find_duplicate_components(
    sketches: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node, component`` for each sketched document that has a near duplicate."""
    members = materialize(_find_candidate_buckets(sketches, similarity.band_width))
    candidates = split_by_bloom_filter(
        sketches, F.col("id"), members.select("id")
    ).maybe
    candidates = candidates.join(members.select("id").distinct(), "id", "left_semi")
    candidates = materialize(candidates.select("id", "stamp", "size", "registers"))
    candidate_texts = split_by_bloom_filter(
        texts, F.col("id"), candidates.select("id")
    ).maybe
    candidate_texts = candidate_texts.join(
        candidates.select("id", "stamp"), ["id", "stamp"], "left_semi"
    )
    texts = materialize(candidate_texts.dropDuplicates(["id", "stamp"]).drop("stamp"))

    def find_verified_edges(probe_plan: DataFrame) -> DataFrame:
        salts = _build_salts(probe_plan)
        tiles = _join_documents(
            _assign_tiles(probe_plan), candidates.drop("stamp"), salts
        )
        screen = partial(_screen_candidates, similarity, similarity.band_width)
        schema = "tile long, id long, group long, partners array<long>"
        screened = _join_documents(
            map_groups(tiles, ["tile"], screen, schema), texts, salts
        )
        return map_groups(
            screened, ["tile"], partial(_verify_pairs, similarity), "src long, dst long"
        )

    initial_components = materialize(
        connected_components(find_verified_edges(_plan_min_id_probes(members)))
    )
    extra_edges = find_verified_edges(
        _plan_minority_probes(materialize(_with_group(members, initial_components)))
    )
    return connected_components(
        extra_edges.union(initial_components.select("node", "component"))
    )


def _find_candidate_buckets(sketches: DataFrame, width: int) -> DataFrame:
    """Return the members of non-singleton LSH buckets, keeping the first bucket per member set."""
    band_hashes = F.transform(
        F.sequence(F.lit(0), F.lit(setsketch.REGISTERS // width - 1)),
        lambda band: F.xxhash64(
            band, F.substr("registers", band * width + 1, F.lit(width))
        ),
    )
    weight = F.greatest("size", F.lit(_MIN_WEIGHT)).alias("weight")
    banded = sketches.select(
        "id", weight, F.posexplode(band_hashes).alias("band", "bucket")
    )
    buckets = (
        banded.groupBy("band", "bucket")
        .agg(
            F.min("id").alias("lowest"),
            F.sum("weight").alias("total"),
            F.bit_xor(F.xxhash64("id")).alias("roster"),
        )
        .filter(F.col("roster") != F.xxhash64("lowest"))
        .groupBy("lowest", "total", "roster")
        .agg(F.min_by("bucket", "band").alias("bucket"))
    )
    buckets = materialize(buckets.drop("roster"))
    return _join_bucket_members(
        split_by_bloom_filter(banded, F.col("bucket"), buckets.select("bucket")).maybe,
        buckets,
    )


def _join_bucket_members(members: DataFrame, buckets: DataFrame) -> DataFrame:
    """Inner join ``members`` to ``buckets``, keeping skewed buckets spread across tasks."""
    hot_keys = top_keys_by_weight(buckets, ["bucket"], "total")
    return skew_safe_lookup(members, buckets, ["bucket"], hot_keys).filter(
        "total IS NOT NULL"
    )


def _with_group(rows: DataFrame, components: DataFrame) -> DataFrame:
    groups = components.select(
        F.col("node").alias("id"), F.col("component").alias("group")
    )
    return rows.join(groups, "id", "left").withColumn(
        "group", F.coalesce("group", "id")
    )


def _num_blocks(weight: Column) -> Column:
    return F.ceil(weight / _BLOCK_WEIGHT)


def _plan_min_id_probes(members: DataFrame) -> DataFrame:
    return members.withColumns(
        {
            "group": F.col("id"),
            "probe": F.col("id") == F.col("lowest"),
            "probe_blocks": F.lit(1),
            "other_blocks": _num_blocks(F.col("total")),
        }
    )


def _plan_minority_probes(members: DataFrame) -> DataFrame:
    multi_group_buckets = (
        members.groupBy("bucket", "group")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("bucket")
        .agg(
            F.max(F.struct("weight", "group")).alias("largest"),
            F.sum("weight").alias("total"),
            F.count("*").alias("groups"),
        )
        .filter("groups > 1")
    )
    return _join_bucket_members(
        members.drop("total"), materialize(multi_group_buckets)
    ).withColumns(
        {
            "probe": F.col("group") != F.col("largest.group"),
            "probe_blocks": _num_blocks(F.col("total") - F.col("largest.weight")),
            "other_blocks": _num_blocks(F.col("largest.weight")),
        }
    )


def _tiles_per_member() -> Column:
    return F.expr("probe_blocks + IF(probe, other_blocks, 0)")


def _build_salts(probe_plan: DataFrame) -> Salts:
    """Build salts for hot ids, which arise when a probe is replicated to a large bucket's tiles."""
    num_salts = F.ceil(F.sum(_tiles_per_member()) / _TILES_PER_SALT).alias("salt")
    salt_counts = (
        probe_plan.filter(_tiles_per_member() > 1).groupBy("id").agg(num_salts)
    )
    return Salts.of_heaviest(salt_counts, ["id"], "salt")


def _join_documents(tiles: DataFrame, docs: DataFrame, salts: Salts) -> DataFrame:
    return salts.deal(tiles, "tile").join(salts.copy(docs), ["id", "salt"]).drop("salt")


def _assign_tiles(probe_plan: DataFrame) -> DataFrame:
    """Split each bucket into tiles, pairing each probe with every other member exactly once."""
    is_probe = F.col("probe")
    probe_blocks = F.col("probe_blocks")
    other_blocks = F.col("other_blocks")
    id_hash = F.xxhash64("id")
    block = F.when(is_probe, F.pmod(id_hash, probe_blocks)).otherwise(
        probe_blocks + F.pmod(id_hash, other_blocks)
    )
    paired_blocks = F.sequence(F.lit(0), _tiles_per_member() - 1)
    return probe_plan.select(
        "*", block.alias("own"), F.explode(paired_blocks).alias("met")
    ).select(
        F.xxhash64("bucket", F.least("own", "met"), F.greatest("own", "met")).alias(
            "tile"
        ),
        F.sign(F.col("own") - F.col("met")).cast("int").alias("side"),
        "band",
        "id",
        "group",
    )


def _screen_candidates(
    similarity: SimilarityConfig, width: int, tile: list[tuple]
) -> Iterator[tuple]:
    """Yield the documents that may have a near duplicate in another group within the tile.

    Each pair is screened only in its first matching band to avoid repeated work.
    """
    if len(tile) < 2:
        return
    ids, groups, sizes, sides = np.array(
        [(d.id, d.group, d.size, d.side) for d in tile]
    ).T
    registers = np.frombuffer(b"".join(d.registers for d in tile), np.uint8).reshape(
        len(tile), -1
    )
    pair_mask = sides[:, None] < sides if sides.any() else ids[:, None] < ids
    left, right = np.nonzero(pair_mask & (groups[:, None] != groups))

    band = tile[0].band
    prior_bands = registers[:, : band * width]
    seen = (
        (prior_bands[left] == prior_bands[right])
        .reshape(len(left), band, width)
        .all(2)
        .any(1)
    )
    max_jaccard = np.minimum(sizes[left], sizes[right]) / np.maximum(
        sizes[left], sizes[right]
    )
    is_candidate = ~seen & (max_jaccard >= similarity.threshold)
    left = left[is_candidate]
    right = right[is_candidate]
    if not len(left):
        return

    estimate, log_likelihood_ratio = setsketch.estimate_jaccard(
        registers[left],
        registers[right],
        sizes[left],
        sizes[right],
        similarity.threshold,
    )
    may_match = (estimate >= similarity.threshold) | (
        log_likelihood_ratio <= -log(similarity.miss_rate)
    )
    left, right = left[may_match], right[may_match]
    for i in np.union1d(left, right):
        yield tile[i].tile, tile[i].id, tile[i].group, ids[right[left == i]].tolist()


def _verify_pairs(
    similarity: SimilarityConfig, tile: list[tuple]
) -> Iterator[tuple[int, int]]:
    """Verify a tile's candidate pairs by exact Jaccard similarity, skipping those already connected."""
    words = split_words(pa.array([doc.text for doc in tile], pa.large_string()))
    shingles_by_id = dict(
        zip((doc.id for doc in tile), shingle_sets(words, similarity.shingle_words))
    )
    group_by_id = {doc.id: doc.group for doc in tile}
    numerator, denominator = Fraction(str(similarity.threshold)).as_integer_ratio()
    parents: dict[int, int] = {}

    def find_root(doc_id: int) -> int:
        while group_by_id[doc_id] in parents:
            group_by_id[doc_id] = parents[group_by_id[doc_id]]
        return group_by_id[doc_id]

    for doc in tile:
        for candidate_id in doc.partners:
            min_root, max_root = sorted((find_root(doc.id), find_root(candidate_id)))
            if min_root == max_root:
                continue
            left_set = shingles_by_id[doc.id]
            right_set = shingles_by_id[candidate_id]
            overlap = len(np.intersect1d(left_set, right_set, assume_unique=True))
            if denominator * overlap >= numerator * (
                len(left_set) + len(right_set) - overlap
            ):
                parents[max_root] = min_root
                yield max_root, min_root
