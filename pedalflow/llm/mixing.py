"""Temperature sampling: smooth the token shares of a corpus's sources and resample to match.

A source with share ``p`` gets the weight ``p ** exponent``, normalised. An exponent of 1 leaves the
corpus as it is, and 0 gives every source the same number of tokens.
"""

from collections.abc import Callable
from dataclasses import dataclass
from math import log

import numpy as np
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from pedalflow.functions.columns import ColumnOrName, as_column, unique_column_name
from pedalflow.llm.words import count_words
from pedalflow.operators.skew import salted_join
from pedalflow.storage.workspace import materialize, materialize_with_metrics

_HALVINGS_PER_JOB = 7
_BISECTION_JOBS = 3
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixTarget:
    """Target distribution and size constraints for a mixture.

    ``entropy`` is the target entropy of the weights, relative to a uniform distribution. The shares
    are smoothed just enough to reach it. ``max_epochs`` caps how often any source is repeated and
    takes precedence over ``entropy``. ``budget`` is the output size as a multiple of the corpus size.
    """

    entropy: float = 1.0
    max_epochs: float = float("inf")
    budget: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if not 0 <= self.entropy <= 1 or not 0 < self.budget <= self.max_epochs:
            raise ValueError(f"no mixture can meet {self}")


def compute_source_weights(source_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Add ``exponent``, ``weight`` and ``budget`` to a DataFrame of ``tokens`` per source.

    Sources with no tokens are dropped. The per-source rows are never collected to the driver.
    """
    source_sizes, metrics = materialize_with_metrics(
        source_sizes.filter("tokens > 0"), sources=F.count("*"), tokens=F.sum("tokens")
    )
    total_tokens = metrics["tokens"] or 1
    share = F.col("tokens") / total_tokens
    shares = source_sizes.select(share.alias("share"))
    exponent, norm = 1.0, 1.0
    if metrics["sources"] > 1:
        min_entropy = target.entropy * log(metrics["sources"]) - _TOLERANCE
        max_boost = target.max_epochs / target.budget + _TOLERANCE
        entropy_mix = _bisect(shares, 1.0, 0.0, lambda mix: mix.entropy >= min_entropy)
        capped_mix = _bisect(
            shares, entropy_mix.exponent, 1.0, lambda mix: mix.boost <= max_boost
        )
        exponent = capped_mix.exponent
        norm = capped_mix.norm
    weight = F.pow(share, exponent) / norm
    budget = F.round(weight * (target.budget * total_tokens)).cast("long")
    return source_sizes.withColumns(
        {"exponent": F.lit(exponent), "weight": weight, "budget": budget}
    )


def plan_mixture(
    docs: DataFrame,
    target: MixTarget,
    tokens: ColumnOrName | None = None,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Add each row's repeat count as ``copies``, along with its source's ``weight``,
    ``token_budget`` and ``exponent``.

    A source's budget is allocated to full epochs first. For the remainder, its documents are hashed
    into blocks, which are sampled in a seeded random order, the last one partially. Each source
    therefore falls short of its budget by less than one document, regardless of input partitioning.

    ``tokens`` is a row's token count and defaults to the word count of ``text``; null counts as 0.
    Null is treated as a source of its own, and a source with no tokens gets weight 0 and no copies.
    Within a source, rows with the same id (including null) are sampled together. The four output
    columns are overwritten if present; other columns pass through. Empty input gives empty output.
    """
    token_count = (
        count_words("text")
        if tokens is None
        else F.greatest(as_column(tokens), F.lit(0))
    )
    join_key = unique_column_name("origin", docs)
    plan_col = unique_column_name("plan", docs)
    # Wrap the source in a struct for a null-safe join: structs with null fields compare equal.
    keyed_docs = docs.withColumn(join_key, F.struct(F.col(source).alias("name")))
    doc_hash = F.xxhash64(F.lit(target.seed), key)
    doc_sizes = keyed_docs.select(
        F.col(join_key).alias("origin"),
        doc_hash.alias("draw"),
        token_count.cast("long").alias("size"),
    )
    plans = _plan_sources(materialize(doc_sizes), target)
    plans = plans.select(F.col("origin").alias(join_key), F.struct("*").alias(plan_col))

    source_plan = F.col(plan_col)
    in_last_epoch = (
        _shuffle_key(doc_hash, source_plan["blocks"], target.seed)
        <= source_plan["last"]
    )
    copies = source_plan["epochs"] + F.when(in_last_epoch, 1).otherwise(0)
    new_cols = {
        "copies": F.coalesce(copies, F.lit(0)),
        "weight": F.coalesce(source_plan["weight"], F.lit(0.0)),
        "token_budget": F.coalesce(source_plan["budget"], F.lit(0)),
        "exponent": source_plan["exponent"],
    }
    return (
        salted_join(keyed_docs, plans, [join_key], key, "left")
        .withColumns(new_cols)
        .drop(join_key, plan_col)
    )


def mix_sources(
    docs: DataFrame,
    target: MixTarget,
    tokens: ColumnOrName | None = None,
    key: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """Resample ``docs``, repeating each row unchanged by its count from :func:`plan_mixture`."""
    token_count = count_words("text") if tokens is None else as_column(tokens)
    packed = docs.select(
        F.struct("*").alias("row"),
        token_count.alias("size"),
        docs[key].alias("id"),
        docs[source].alias("of"),
    )
    planned = plan_mixture(packed, target, "size", "id", "of")
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return planned.select("row", repeats).select("row.*")


def _bisect(
    shares: DataFrame, start: float, stop: float, predicate: Callable[[Row], bool]
) -> Row:
    """Find the mixture with the exponent closest to ``start`` that satisfies ``predicate``.

    The predicate must hold at ``stop``. Each job evaluates all midpoints for seven bisection steps.
    """
    raw_weight = F.pow("share", "exponent")
    norm = F.sum(raw_weight)
    agg_exprs = [
        norm.alias("norm"),
        (F.log(norm) - F.sum(raw_weight * F.log(raw_weight)) / norm).alias("entropy"),
        (F.max(raw_weight / F.col("share")) / norm).alias("boost"),
    ]
    for _ in range(_BISECTION_JOBS):
        exponents = F.lit(np.linspace(start, stop, 2**_HALVINGS_PER_JOB + 1))
        candidates = shares.select(
            "share", F.posexplode(exponents).alias("step", "exponent")
        )
        mixtures = sorted(
            candidates.groupBy("step", "exponent").agg(*agg_exprs).collect()
        )
        best = next(filter(predicate, mixtures), mixtures[-1])
        if best.step == 0:
            break
        start = mixtures[best.step - 1].exponent
        stop = best.exponent
    return best


def _shuffle_key(doc_hash: Column, num_blocks: Column, seed: int) -> Column:
    """Build the sort key that permutes a source's documents: block hash, then document hash."""
    block_hash = F.xxhash64(F.lit(seed), F.pmod(doc_hash, num_blocks))
    return F.struct(block_hash.alias("block"), doc_hash.alias("draw"))


def _plan_sources(doc_sizes: DataFrame, target: MixTarget) -> DataFrame:
    """Compute each source's full ``epochs`` and ``last``, the inclusive cutoff of its partial epoch.

    A source with n documents has sqrt(n) blocks, limiting each running sum to about sqrt(n) rows.
    """
    source_sizes = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("tokens"), F.ceil(F.sqrt(F.count("*"))).alias("blocks")
    )
    sources = materialize(
        compute_source_weights(source_sizes, target).selectExpr(
            "*", "budget DIV tokens AS epochs", "budget % tokens AS rest"
        )
    )
    candidates = salted_join(doc_sizes, sources.filter("rest > 0"), ["origin"], "draw")
    sort_key = _shuffle_key(F.col("draw"), F.col("blocks"), target.seed)
    candidates = candidates.withColumn("block", sort_key["block"])

    def running_total(order_col: str) -> Column:
        return F.sum("size").over(Window.partitionBy("origin").orderBy(order_col))

    cutoff_blocks = materialize(
        candidates.groupBy("origin", "rest", "block")
        .agg(F.sum("size").alias("size"))
        .withColumn("left", F.col("rest") - running_total("block") + F.col("size"))
        .filter("left >= 0 AND left < size")
        .select("origin", "block", "left")
    )
    cutoff_keys = (
        candidates.join(cutoff_blocks, ["origin", "block"])
        .groupBy("origin", "block", "left", "draw")
        .agg(F.sum("size").alias("size"))
        .withColumn("bought", running_total("draw") <= F.col("left"))
        .filter("NOT bought")
        .groupBy("origin", "block")
        .agg((F.min("draw") - 1).alias("draw"))
        .select("origin", F.struct("block", "draw").alias("last"))
    )
    return materialize(sources.join(cutoff_keys, "origin", "left"))
