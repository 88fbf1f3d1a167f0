"""URL filtering by explicit rules and host reputation, implemented entirely in Spark SQL.

Reputation is a hierarchical beta-binomial model. A host's bad-page rate has a beta prior centred
on its registered domain, a domain's on its public suffix, and a suffix's on the whole crawl. Each
prior's strength is estimated from the overdispersion among siblings. Hosts with few labels shrink
towards their parent's rate, while hosts with many labels are dominated by their own data.
"""

from collections.abc import Collection, Sequence
from statistics import NormalDist
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pedalflow.functions.columns import unique_column_name
from pedalflow.llm import urls
from pedalflow.operators.skew import salted_join
from pedalflow.storage.workspace import materialize

_LEVELS = ("host", "domain", "suffix", "crawl")
_JEFFREYS_PRIOR = 0.5
# Bounds on the intraclass correlation, and the default used when it cannot be estimated.
_MIN_CORRELATION = 0.001
_MAX_CORRELATION = 0.8
_DEFAULT_CORRELATION = 0.1


class Rule(NamedTuple):
    """An allow or block rule for a path prefix on a lower-case host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[Rule] = (),
    max_bad_rate: float = 0.5,
    confidence: float = 0.95,
    suffixes: Collection[str] = urls.PUBLIC_SUFFIXES,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host, path, rule, verdict, bad_rate, bad_rate_bound`` to every row.

    The longest matching rule applies, with ties broken by rule order. If none matches, ``rule`` is
    null and the page is blocked if its host's bad-page rate exceeds ``max_bad_rate`` with the given
    posterior ``confidence``. ``outcomes`` has ``url`` and the boolean ``bad`` for labelled pages.

    A null URL, or one without ``://``, gets an empty host and path. Duplicate rows get the same
    verdict. If ``outcomes`` is empty, only rules can block. The six output columns are overwritten
    if present, and all other columns pass through. Empty input returns an empty result.
    """
    unlabelled = pages.select(
        F.col(url_col).alias("url"), F.lit(None).cast("boolean").alias("bad")
    )
    reputation = host_reputation(
        outcomes.select("url", "bad").union(unlabelled), suffixes
    )
    join_key = unique_column_name("site", pages)
    posterior_col = unique_column_name("belief", pages)
    posteriors = reputation.select(
        F.col("host").alias(join_key), F.struct("alpha", "beta").alias(posterior_col)
    )
    parsed = pages.withColumns(
        {"host": urls.url_host(url_col), "path": urls.url_path(url_col)}
    )
    parsed = parsed.withColumn(join_key, urls.bare_host("host"))

    alpha = F.col(posterior_col)["alpha"]
    beta = F.col(posterior_col)["beta"]
    lower_bound = beta_lower_bound(alpha, beta, confidence)
    rule = _match_longest_rule(F.col("host"), F.col("path"), rules)
    reputation_verdict = F.when(lower_bound > max_bad_rate, "block").otherwise("allow")
    output_columns = {
        "rule": rule["name"],
        "verdict": F.coalesce(rule["verdict"], reputation_verdict),
        "bad_rate": alpha / (alpha + beta),
        "bad_rate_bound": lower_bound,
    }
    return (
        salted_join(parsed, posteriors, [join_key], url_col)
        .withColumns(output_columns)
        .drop(join_key, posterior_col)
    )


def host_reputation(
    outcomes: DataFrame, suffixes: Collection[str] = urls.PUBLIC_SUFFIXES
) -> DataFrame:
    """Return the beta posterior of each bare host's bad-page rate as ``host, alpha, beta``.

    Each ``url, bad`` row is one page. A null ``bad`` includes the host without adding evidence.
    """
    hosts = (
        outcomes.groupBy(urls.bare_host(urls.url_host("url")).alias("host"))
        .agg(F.expr("double(count(bad)) AS n"), F.expr("double(count_if(bad)) AS bad"))
        .withColumn("domain", urls.registered_domain(F.col("host"), suffixes))
        .withColumn("suffix", urls.public_suffix(F.col("host"), suffixes))
        .withColumn("crawl", F.lit(""))
    )
    level_counts = [materialize(hosts)]
    correlations = []
    for depth in range(1, len(_LEVELS)):
        correlations.append(_intraclass_correlation(level_counts[-1], _LEVELS[depth]))
        level_counts.append(
            materialize(
                _pool_counts(level_counts[-1], _LEVELS[depth:], correlations[-1])
            )
        )

    posterior = _update_posterior(
        level_counts.pop(), F.lit(_JEFFREYS_PRIOR), F.lit(_JEFFREYS_PRIOR)
    )
    for parent_col in reversed(_LEVELS[1:]):
        child_col = _LEVELS[len(level_counts) - 1]
        parents = posterior.select(parent_col, "alpha", "beta")
        children = salted_join(level_counts.pop(), parents, [parent_col], child_col)
        posterior = materialize(_shrink_to_parent(children, correlations.pop()))
    return posterior.select("host", "alpha", "beta")


def beta_lower_bound(alpha: Column, beta: Column, confidence: float) -> Column:
    """Return the one-sided lower bound of a beta distribution, for ``confidence`` >= 0.5.

    Uses Paulson's approximation (1942), which treats cube roots of gamma variables as normal. If a
    parameter is too small for the approximation, the bound is conservatively low.
    """
    z = NormalDist().inv_cdf(confidence)
    beta = F.greatest(beta, F.lit(1 / 9))
    a, b = 1 / (9 * alpha), 1 / (9 * beta)
    numerator = (1 - a) ** 2 - z**2 * a
    root = numerator / (
        (1 - a) * (1 - b) + z * F.sqrt(numerator * b + (1 - b) ** 2 * a)
    )
    return F.when(
        (a < 1) & (numerator > 0), 1 - beta / (beta + alpha * root**3)
    ).otherwise(0.0)


def _match_longest_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    match_exprs = []
    for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path)):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(f"a rule must allow or block: {rule}")
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        match_exprs.append(
            F.when(is_match, F.struct(name.alias("name"), verdict.alias("verdict")))
        )
    return F.coalesce(
        *match_exprs, F.lit(None).cast("struct<name: string, verdict: string>")
    )


def _intraclass_correlation(children: DataFrame, parent_col: str) -> float:
    """Estimate the beta-binomial intraclass correlation among siblings by the method of moments."""
    n, bad = F.col("n"), F.col("bad")
    rate = F.sum(bad) / F.sum(n)
    variance = rate * (1 - rate)
    dof = F.count("*") - 1
    by_parent = children.filter(n > 0).groupBy(parent_col)
    moments = by_parent.agg(
        (F.sum(bad * bad / n) - rate * F.sum(bad) - variance * dof).alias("excess"),
        (variance * (F.sum(n) - F.sum(n * n) / F.sum(n) - dof)).alias("room"),
    )
    numerator, denominator = moments.agg(F.sum("excess"), F.sum("room")).first()
    if denominator is None or denominator < 1:
        return _DEFAULT_CORRELATION
    return min(max(numerator / denominator, _MIN_CORRELATION), _MAX_CORRELATION)


def _effective_sample_weight(correlation: float) -> Column:
    """Return the inverse design effect, which stops a large child from dominating its parent."""
    return 1 / (1 + (F.col("n") - 1) * correlation)


def _pool_counts(
    children: DataFrame, ancestor_cols: Sequence[str], correlation: float
) -> DataFrame:
    weight = _effective_sample_weight(correlation)
    return children.groupBy(*ancestor_cols).agg(
        F.sum(F.col("n") * weight).alias("n"), F.sum(F.col("bad") * weight).alias("bad")
    )


def _shrink_to_parent(children: DataFrame, correlation: float) -> DataFrame:
    """Compute each child's posterior, basing its prior on the parent's leave-one-out posterior."""
    weight = _effective_sample_weight(correlation)
    alpha = F.col("alpha") - F.col("bad") * weight
    beta = F.col("beta") - (F.col("n") - F.col("bad")) * weight
    strength = 1 / (correlation + (1 - correlation) / (alpha + beta + 1)) - 1
    return _update_posterior(
        children, strength * alpha / (alpha + beta), strength * beta / (alpha + beta)
    )


def _update_posterior(counts: DataFrame, alpha: Column, beta: Column) -> DataFrame:
    bad = F.col("bad")
    good = F.col("n") - F.col("bad")
    return counts.withColumns({"alpha": alpha + bad, "beta": beta + good})
