"""Train a probabilistic suffix tree on a corpus and score texts with it.

All counts are exact and cover the full training set. The tree grows with the corpus, so it is
stored as a table, and scoring joins each text's rare n-grams against it. Frequent n-grams are
looked up in a size-bounded broadcast instead, so the join has no hot keys.

A text's n-gram hashes are several times larger than the text itself. Training and scoring therefore
run in multiple passes (``waves``), each of which shuffles a subset of the keys and frees its
shuffle files before the next starts.
"""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from math import ceil, log, log10
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from pedalflow.llm.batches import (
    rebatch_arrays,
    limit_batch_bytes,
    iter_text_chunks,
    batches_to_rows,
)
from pedalflow.llm.packed_keys import KeyFilter, deal, pack, unpack
from pedalflow.llm.suffix_tree import (
    BY_SUFFIX_SCHEMA,
    MIN_COUNT,
    PSEUDO_COUNT,
    Tokens,
    pack_by_key,
    pack_by_suffix,
    unpack_level,
    build_next_level,
    sequence_keys,
    sequence_keys_by_level,
    tokenize,
)
from pedalflow.storage.workspace import (
    materialize,
    materialize_and_cleanup,
    materialize_with_metrics,
)

_BUFFERED_KEYS = 4_000_000
_BUFFERED_SEQUENCES = 1_000_000
_KEYS_PER_PARTITION = 1_000_000
# A pass shuffles about one key per two tokens, but small corpora are not worth splitting.
_TOKENS_PER_PASS_KEY = 2
_MIN_WAVE_KEYS = 10_000_000
_TOKEN_BYTES = 5
# An n-gram that affects no score is kept only if it may be a hot key, so it can bypass the join.
_MIN_IDLE_COUNT = 8
_PACKED_COUNTS_SCHEMA = "part long, contexts binary, suffixes binary, counts binary"
_SUM_COLUMNS = ["copies", "n_tokens", "n_known", "worth", "lift"]
_PACKED_SUMS_SCHEMA = "part long, rows binary, sums binary"
# Shared schema for co-partitioned records: tree entries, lookup requests and partial sums.
_LOOKUP_SCHEMA = pa.schema(
    {"part": pa.int64()}
    | dict.fromkeys(["keys", "worths", "lifts", "rows", "sums"], pa.binary())
)


@dataclass(frozen=True)
class LanguageModel:
    """A trained suffix ``tree`` with the total and distinct training token counts.

    The tree has columns ``key, n, worth, lift, is_state``. Only unigrams have a ``worth``: the
    log10 ratio of their root probability to that of an unseen word. Rare n-grams that belong to no
    state do not affect any score and are pruned.
    """

    tree: DataFrame
    depth: int
    tokens: int
    distinct: int


def train_language_model(
    docs: DataFrame, text: str = "text", max_depth: int = 3
) -> LanguageModel:
    """Train a suffix tree with contexts of up to ``max_depth`` words, using a few scans per level.

    Regardless of corpus size, every context is tested and stores the words that follow it at least
    twice. The divergence test penalizes each stored word according to the Bayesian information
    criterion.

    Null text is treated as empty and yields a single end token. Duplicate rows are each counted.
    Empty input produces a model with an empty vocabulary.
    """
    spark = docs.sparkSession
    limit_batch_bytes(spark)
    texts = docs.select(F.col(text).alias("text"))
    vocabulary, corpus_stats = materialize_with_metrics(
        _count_words(texts),
        tokens=F.coalesce(F.sum("n"), F.lit(0)),
        distinct=F.count("*"),
    )
    total_tokens = corpus_stats["tokens"]
    root = vocabulary.select(
        "*",
        ((F.col("n") + PSEUDO_COUNT) / _smoothing_denominator(**corpus_stats)).alias(
            "probability"
        ),
        F.log10(1 + F.col("n") / PSEUDO_COUNT).alias("worth"),
        F.lit(0.0).alias("lift"),
        F.lit(False).alias("is_state"),
    )
    parts = _part_count(
        spark, total_tokens / _num_passes(total_tokens, keys_per_token=1)
    )

    def build_level_pass(
        prev_level: DataFrame, key_filter: Broadcast, depth: int, wave: _KeyPass
    ) -> DataFrame:
        counts = _count_sequences(texts, depth, key_filter, parts, wave)
        next_level = build_next_level(prev_level, counts, log(total_tokens) / 2, parts)
        return next_level if depth < max_depth else next_level.drop("probability")

    def build_tree() -> DataFrame:
        tree, occurrences = root, total_tokens
        prev_level = materialize(
            pack_by_key(root.where(F.col("n") >= MIN_COUNT), parts)
        )
        for depth in range(1, max_depth + 1) if total_tokens else ():
            # An n-gram is counted only at positions where one from the previous level ends.
            num_passes = _num_passes(
                total_tokens, keys_per_token=occurrences / total_tokens
            )
            with _scoped_broadcast(
                spark, KeyFilter.of(prev_level, packed=True)
            ) as key_filter:
                level = _run_passes(
                    spark,
                    partial(build_level_pass, prev_level, key_filter, depth),
                    num_passes,
                )
            tree = tree.unionByName(unpack_level(level), allowMissingColumns=True)
            prev_level = level.where(~F.col("is_state"))
            [occurrences] = prev_level.selectExpr("nvl(sum(uses), 0)").first()
        is_needed = F.col("lift").isNotNull() | (F.col("n") >= _MIN_IDLE_COUNT)
        return tree.where(is_needed).drop("probability")

    return LanguageModel(
        materialize_and_cleanup(spark, build_tree), max_depth, **corpus_stats
    )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    key: str = "doc_id",
    text: str = "text",
    hot_share: float = 5e-7,
) -> DataFrame:
    """Return ``key, n_tokens, n_known, base_score, score`` for every input row.

    ``score`` is the log10 probability of the whole text, including its end token, under the tree.
    ``base_score`` uses only the root (unigram) model, and ``n_known`` counts in-vocabulary tokens.

    N-grams whose count is at least ``hot_share`` of the training tokens are broadcast, at most
    ``1 / hot_share`` of each length. The rest are joined. The threshold does not affect scores.

    Null text is treated as empty. Each row is scored independently, even if its id is null or
    duplicated. Other columns are ignored, and empty input produces empty output.
    """
    limit_batch_bytes(docs.sparkSession)
    texts = docs.select(F.col(key).alias("id"), F.col(text).alias("text"))
    scores = materialize_and_cleanup(
        docs.sparkSession, partial(_compute_scores, texts, model, hot_share)
    )
    return scores.withColumnRenamed("id", key)


def _smoothing_denominator(tokens: int, distinct: int) -> float:
    """Return the additive smoothing denominator, with one extra entry for all unseen words."""
    return tokens + PSEUDO_COUNT * (distinct + 1)


def _num_passes(tokens: float, keys_per_token: float) -> int:
    return max(
        1, ceil(keys_per_token * min(_TOKENS_PER_PASS_KEY, tokens / _MIN_WAVE_KEYS))
    )


def _part_count(spark: SparkSession, keys: float) -> int:
    return max(
        4 * spark.sparkContext.defaultParallelism, ceil(keys / _KEYS_PER_PARTITION)
    )


class _KeyPass(NamedTuple):
    """The subset of keys processed in one pass. The key space is split evenly across passes."""

    number: int
    of: int

    def holds(self, keys: np.ndarray) -> np.ndarray:
        return keys.astype(np.uint8).astype(np.int32) * self.of >> 8 == self.number

    def holds_column(self, key: str) -> Column:
        return F.shiftright(F.col(key).bitwiseAND(255) * self.of, 8) == self.number


def _run_passes(
    spark: SparkSession, build: Callable[[_KeyPass], DataFrame], waves: int
) -> DataFrame:
    """Run the passes in turn and union their results, cleaning up intermediate data after each."""
    results = [
        materialize_and_cleanup(spark, partial(build, _KeyPass(i, waves)))
        for i in range(waves)
    ]
    return reduce(DataFrame.unionByName, results)


@contextmanager
def _scoped_broadcast(spark: SparkSession, value: object) -> Iterator[Broadcast]:
    """Broadcast a value for all jobs in a ``with`` block and destroy it on exit."""
    broadcast = spark.sparkContext.broadcast(value)
    try:
        yield broadcast
    finally:
        broadcast.destroy()


def _tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Tokens]:
    return (
        tokenize(chunk)
        for batch in batches
        for _, chunk in iter_text_chunks(batch["text"])
    )


def _count_words(texts: DataFrame) -> DataFrame:
    """Return ``key, n`` for each distinct token, pre-aggregating within each task."""

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = ((tokens.keys,) for tokens in _tokenize_batches(batches))
        for [buffered_keys] in rebatch_arrays(words, _BUFFERED_KEYS):
            keys, counts = np.unique(buffered_keys, return_counts=True)
            yield pa.record_batch({"key": keys, "n": counts})

    return (
        texts.mapInArrow(count_partition, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )


def _count_sequences(
    texts: DataFrame, depth: int, key_filter: Broadcast, parts: int, wave: _KeyPass
) -> DataFrame:
    """Count the repeated n-grams of ``depth + 1`` tokens whose context belongs to this pass, and
    pack them by suffix.

    An n-gram can repeat only if both its prefix and its suffix of ``depth`` tokens repeat.
    """

    def extract_candidates(tokens: Tokens) -> tuple[np.ndarray, np.ndarray]:
        *_, (prev_keys, _), (_, in_bounds) = sequence_keys_by_level(tokens, depth)
        ends = np.flatnonzero(in_bounds & np.roll(wave.holds(prev_keys), 1))
        for offset in (1, 0):
            ends = ends.compress(key_filter.value.may_hold(prev_keys[ends - offset]))
        return prev_keys[ends - 1], prev_keys[ends]

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for contexts, suffixes in rebatch_arrays(
            map(extract_candidates, _tokenize_batches(batches)), _BUFFERED_SEQUENCES
        ):
            keys, *columns = _merge_sequence_counts(
                contexts, suffixes, np.ones(len(contexts), np.int32)
            )
            packed = list(map(pa.array, zip(*pack(keys, parts, *columns))))
            yield pa.record_batch(packed, ["part", "contexts", "suffixes", "counts"])

    def merge_counts(part: pa.Table) -> pa.Table:
        contexts, suffixes = (
            unpack(part[name].to_pylist()) for name in ("contexts", "suffixes")
        )
        counts = unpack(part["counts"].to_pylist(), np.int32).astype(np.int64)
        _, *columns = _merge_sequence_counts(contexts, suffixes, counts)
        meets_min_count = columns[-1] >= MIN_COUNT
        return pack_by_suffix(parts, *(column[meets_min_count] for column in columns))

    return (
        texts.mapInArrow(count_partition, _PACKED_COUNTS_SCHEMA)
        .groupBy("part")
        .applyInArrow(merge_counts, BY_SUFFIX_SCHEMA)
    )


def _merge_sequence_counts(
    contexts: np.ndarray, suffixes: np.ndarray, counts: np.ndarray
) -> tuple:
    """Return the sorted distinct n-gram keys with their contexts, suffixes and summed counts."""
    keys = sequence_keys(contexts, suffixes)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
    sums = np.add.reduceat(counts[order], starts, dtype=counts.dtype)
    return keys[starts], contexts[order[starts]], suffixes[order[starts]], sums


class _Amounts(NamedTuple):
    """Lookup table of score contributions by key. Missing keys map to index -1, which is zero."""

    keys: pd.Index
    worths: np.ndarray
    lifts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, worths: np.ndarray, lifts: np.ndarray) -> "_Amounts":
        codes, unique_keys = pd.factorize(keys)
        sums = (
            np.bincount(codes, weights, len(unique_keys) + 1)
            for weights in (worths, lifts)
        )
        return cls(pd.Index(unique_keys), *sums)

    def sums(
        self, indices: np.ndarray, group_ids: np.ndarray, count: int
    ) -> list[np.ndarray]:
        """Aggregate the entries at ``indices`` to ``n_known, worth, lift`` for ``count`` groups."""
        worths = self.worths[indices]
        unigrams = np.flatnonzero(worths > 0)
        return [
            np.bincount(group_ids[unigrams], minlength=count),
            np.bincount(group_ids[unigrams], worths[unigrams], count),
            np.bincount(group_ids, self.lifts[indices], count),
        ]


def _compute_scores(
    texts: DataFrame, model: LanguageModel, hot_share: float
) -> DataFrame:
    spark = texts.sparkSession
    # Use a hash as the row id because, unlike a sequential id, it is stable across task retries.
    texts = texts.withColumn("row", F.xxhash64("id", "text"))
    text_sizes = texts.select(
        "id", "row", F.expr("nvl(octet_length(text), 0) AS bytes")
    )
    ids, metrics = materialize_with_metrics(
        text_sizes, tokens=F.expr(f"nvl(sum(bytes / {_TOKEN_BYTES} + 1), 0)")
    )

    tree = model.tree.fillna(0.0, "worth")
    is_hot = F.col("n") >= max(MIN_COUNT, ceil(hot_share * model.tokens))
    hot_entries = tree.where(is_hot).select("key", "worth", "lift").fillna(0.0)
    hot_lookup = _Amounts.of(
        *(column.to_numpy() for column in hot_entries.toArrow().columns)
    )
    scoring_entries = tree.where(F.col("lift").isNotNull())
    rare_entries = scoring_entries.where(~is_hot)
    key_filter = KeyFilter.of(scoring_entries)
    num_entries, occurrences = rare_entries.selectExpr(
        "count(*)", "nvl(sum(n), 0)"
    ).first()
    lookups_per_token = min(
        model.depth, occurrences / max(1, model.tokens) + model.depth * key_filter.leak
    )
    num_passes = _num_passes(metrics["tokens"], keys_per_token=lookups_per_token)
    parts = _part_count(
        spark, max(2 * num_entries, metrics["tokens"] * lookups_per_token) / num_passes
    )
    lookup_schema = from_arrow_schema(_LOOKUP_SCHEMA)

    def score_pass(known: Broadcast, wave: _KeyPass) -> DataFrame:
        pass_entries = rare_entries.where(wave.holds_column("key")).select(
            "key", "worth", "lift"
        )
        return (
            texts.select("row", "text")
            .mapInArrow(
                partial(_emit_lookup_requests, known, model.depth, wave, parts),
                lookup_schema,
            )
            .union(
                pass_entries.mapInArrow(
                    partial(_pack_tree_entries, parts), lookup_schema
                )
            )
            .repartition("part")
            .withColumn("is_asking", F.isnull("lifts"))
            .sortWithinPartitions("part", "is_asking")
            .mapInArrow(partial(_resolve_lookup_requests, parts), _PACKED_SUMS_SCHEMA)
            .groupBy("part")
            .applyInArrow(
                _aggregate_partition_sums,
                ", ".join(["row long", *(f"{name} double" for name in _SUM_COLUMNS)]),
            )
        )

    with _scoped_broadcast(spark, (hot_lookup, key_filter)) as lookup_broadcast:
        sums = _run_passes(spark, partial(score_pass, lookup_broadcast), num_passes)
    sums = sums.groupBy("row").agg(*(F.sum(name).alias(name) for name in _SUM_COLUMNS))
    oov_log_prob = log10(
        PSEUDO_COUNT / _smoothing_denominator(model.tokens, model.distinct)
    )
    base_score = (F.col("n_tokens") * oov_log_prob + F.col("worth")) / F.col("copies")
    return ids.join(sums, "row").select(
        "id",
        F.expr("bigint(n_tokens / copies) AS n_tokens"),
        F.expr("bigint(n_known / copies) AS n_known"),
        base_score.alias("base_score"),
        (base_score + F.col("lift") / F.col("copies")).alias("score"),
    )


def _to_lookup_batch(packed: Iterable[tuple], *names: str) -> pa.RecordBatch:
    """Build a lookup batch from ``part`` and the named columns, leaving the other columns null."""
    return pa.RecordBatch.from_pylist(
        [dict(zip(["part", *names], row)) for row in packed], _LOOKUP_SCHEMA
    )


def _pack_tree_entries(
    parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack the tree's ``key, worth, lift`` entries by partition."""
    entries = (
        tuple(column.to_numpy() for column in batch.columns) for batch in batches
    )
    for columns in rebatch_arrays(entries, _BUFFERED_SEQUENCES):
        yield _to_lookup_batch(
            deal(columns[0], parts, *columns), "keys", "worths", "lifts"
        )


def _emit_lookup_requests(
    known: Broadcast,
    depth: int,
    wave: _KeyPass,
    parts: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-text sums for hot n-grams and lookup requests for the rest, packed by partition."""
    partial_scores = (
        _compute_partial_scores(
            tokenize(chunk), np.array(batch["row"][rows]), depth, wave, *known.value
        )
        for batch in batches
        for rows, chunk in iter_text_chunks(batch["text"])
    )
    for request_keys, request_rows, rows, sums in rebatch_arrays(
        partial_scores, _BUFFERED_SEQUENCES
    ):
        yield _to_lookup_batch(deal(rows, parts, rows, sums), "rows", "sums")
        yield _to_lookup_batch(
            deal(request_keys, parts, request_keys, request_rows), "keys", "rows"
        )


def _compute_partial_scores(
    tokens: Tokens,
    rows: np.ndarray,
    depth: int,
    wave: _KeyPass,
    hot_lookup: _Amounts,
    key_filter: KeyFilter,
) -> tuple:
    """Score this pass's hot n-grams and collect the keys that may match rare tree entries.

    Returns the keys to look up and their row ids, followed by all row ids and their partial sums.
    Rows and tokens are counted only in the first pass.
    """
    token_counts = np.diff(tokens.starts, append=len(tokens.keys))
    text_indices = np.repeat(np.arange(len(rows)), token_counts)
    request_keys = []
    request_rows = []
    sums = np.zeros((len(rows), len(_SUM_COLUMNS)))
    copies, n_tokens, n_known, worth, lift = sums.T
    if wave.number == 0:
        copies[:], n_tokens[:] = 1, token_counts
    for level, (keys, in_bounds) in enumerate(sequence_keys_by_level(tokens, depth)):
        ends = np.flatnonzero(in_bounds & wave.holds(keys))
        # Pre-filter only longer n-grams: most are not in the tree, whereas most unigrams are hot.
        if level:
            ends = ends.compress(key_filter.may_hold(keys[ends]))
        indices = hot_lookup.keys.get_indexer(keys[ends])
        starts = np.searchsorted(ends, tokens.starts)
        rare_ends = ends.compress(indices < 0)
        lift += _sum_segments(hot_lookup.lifts.take(indices), starts)
        if not level:
            worths = hot_lookup.worths.take(indices)
            n_known += _sum_segments(np.sign(worths), starts)
            worth += _sum_segments(worths, starts)
            rare_ends = rare_ends.compress(key_filter.may_hold(keys[rare_ends]))
        request_keys.append(keys[rare_ends])
        request_rows.append(rows[text_indices[rare_ends]])
    return np.concatenate(request_keys), np.concatenate(request_rows), rows, sums


def _sum_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum ``values`` from each start offset to the next, or to the end. Segments may be empty."""
    sums = np.zeros(len(starts))
    non_empty = np.diff(starts, append=len(values)) > 0
    sums[non_empty] = np.add.reduceat(values, starts[non_empty])
    return sums


def _resolve_lookup_requests(
    parts: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Resolve a task's lookup requests and yield packed per-row sums, partitioned by row id."""
    for partial_sums in rebatch_arrays(
        _look_up_entries(batches), _BUFFERED_SEQUENCES // len(_SUM_COLUMNS)
    ):
        rows, sums = _sum_by_row(*partial_sums)
        yield _to_lookup_batch(deal(rows, parts, rows, sums), "rows", "sums").select(
            ["part", "rows", "sums"]
        )


def _look_up_entries(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Join lookup requests to tree entries and yield per-row sums. Existing sums pass through.

    Only one partition's entries are held in memory. Its requests are sorted after the entries and
    streamed batch by batch.
    """
    current_part, entries, lookup = None, [], None
    for batch in batches:
        for part, group in groupby(batches_to_rows([batch]), attrgetter("part")):
            if part != current_part:
                current_part, entries, lookup = part, [], None
            requests = []
            for packed in group:
                if packed.sums:
                    yield _unpack_sums([packed.rows], [packed.sums])
                else:
                    (requests if packed.is_asking else entries).append(packed)
            if requests:
                lookup = lookup or _Amounts.of(
                    unpack(entry.keys for entry in entries),
                    unpack((entry.worths for entry in entries), np.float64),
                    unpack((entry.lifts for entry in entries), np.float64),
                )
                yield _sum_matched_entries(requests, lookup)


def _sum_matched_entries(
    requests: list[tuple], amounts: _Amounts
) -> tuple[np.ndarray, np.ndarray]:
    indices = amounts.keys.get_indexer(unpack(request.keys for request in requests))
    row_codes, rows = pd.factorize(
        unpack(request.rows for request in requests).compress(indices >= 0)
    )
    contributions = amounts.sums(indices.compress(indices >= 0), row_codes, len(rows))
    return rows, np.column_stack([np.zeros((len(rows), 2)), *contributions])


def _aggregate_partition_sums(part: pa.Table) -> pa.Table:
    rows, sums = _sum_by_row(
        *_unpack_sums(part["rows"].to_pylist(), part["sums"].to_pylist())
    )
    return pa.table([rows, *sums.T], ["row", *_SUM_COLUMNS])


def _unpack_sums(rows: list[bytes], sums: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return unpack(rows), unpack(sums, np.float64).reshape(-1, len(_SUM_COLUMNS))


def _sum_by_row(rows: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    codes, unique_rows = pd.factorize(rows)
    return unique_rows, np.column_stack(
        [np.bincount(codes, column) for column in sums.T]
    )
