"""Tests for URL rules and host reputation. All hosts and outcomes are synthetic."""

import numpy as np
import pytest

from pedalflow.llm import queries, urls
from pedalflow.llm.url_filter import beta_lower_bound, host_reputation, classify_urls
from tests.llm import corpus
from tests.llm.corpus import table
from tests.rows import tuples

OUTCOMES_SCHEMA = "url string, bad boolean"
PAGES_SCHEMA = "page_id long, url string"


def make_host_outcomes(host, num_bad, num_good):
    return [(f"http://{host}/{i}", i < num_bad) for i in range(num_bad + num_good)]


def test_extracts_registered_domain_and_public_suffix(spark):
    cases = [
        ("", "", ""),
        ("10.0.0.1:80", "10.0.0.1", ""),
        ("[::1]:8080", "[::1]", ""),
        ("a.b.example.co.uk.", "example.co.uk", "co.uk"),
        ("localhost", "localhost", "localhost"),
        ("me:pw@www.example.com:443", "example.com", "com"),
    ]
    host = urls.bare_host("host")
    hosts_df = table(spark, cases, "host string")
    assert (
        tuples(hosts_df, "host", urls.registered_domain(host), urls.public_suffix(host))
        == cases
    )


def test_longest_matching_rule_takes_precedence(spark):
    cases = [
        (
            "https://W.Example.ORG/es/X?y#z",
            "w.example.org",
            "/es/X",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/15",
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/en/2", "example.org", "/en/2", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
        ("://com/de/\n://x", "com", "/de/\n://x", "com/de/", "block"),
        ("http://É.com/DE/", "É.com", "/DE/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (
            f"http://a.com/fr/{'x' * 500_000}",
            "a.com",
            f"/fr/{'x' * 500_000}",
            "com/fr/",
            "allow",
        ),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = table(
        spark, [(i, case[0]) for i, case in enumerate(cases)], PAGES_SCHEMA
    )
    pages_df = corpus.with_clashing_columns(pages_df).selectExpr(
        "*", "1 AS host", "2 AS verdict"
    )
    actual = sorted(
        classify_urls(
            pages_df, table(spark, [], OUTCOMES_SCHEMA), queries.URL_RULES
        ).collect()
    )
    corpus.assert_conflicting_columns_preserved(actual)
    assert [
        (row.url, row.host, row.path, row.rule, row.verdict) for row in actual
    ] == cases


def test_verdict_uses_host_history_and_falls_back_to_domain_prior(spark):
    outcomes = [
        row for i in range(12) for row in make_host_outcomes(f"h{i}.spam.com", 19, 1)
    ]
    for domain_id in range(8):
        outcomes += [
            row
            for i in range(6)
            for row in make_host_outcomes(f"h{i}.fine{domain_id}.com", 2, 18)
        ]
    outcomes += make_host_outcomes("unlucky.fine0.com", 1, 0) + make_host_outcomes(
        "rogue.fine1.com", 60, 0
    )
    outcomes += [(None, True), ("http://new.spam.com/", None)]
    expected = {
        "http://new.fine1.com/": "allow",
        "http://new.spam.com/": "block",
        "http://new.spam.com/fr/": "allow",
        "http://rogue.fine1.com:8080/": "block",
        "http://unknown.net/": "allow",
        "http://unlucky.fine0.com/": "allow",
    }
    pages_df = table(spark, enumerate(expected), PAGES_SCHEMA)
    verdicts_df = classify_urls(
        pages_df, table(spark, outcomes, OUTCOMES_SCHEMA), queries.URL_RULES
    )
    assert dict(tuples(verdicts_df, "url", "verdict")) == expected


def test_shrinkage_reduces_error_and_lower_bounds_are_calibrated(spark):
    rng = np.random.default_rng(1)
    true_rates = {}
    raw_rates = {}
    outcomes = []
    for domain_id, mean in enumerate(rng.beta(3, 5, 60)):
        for host_id, rate in enumerate(rng.beta(20 * mean, 20 * (1 - mean), 10)):
            host = f"h{host_id}.d{domain_id}.com"
            num_pages = int(rng.integers(1, 25))
            num_bad = int(rng.binomial(num_pages, rate))
            true_rates[host], raw_rates[host] = rate, num_bad / num_pages
            outcomes += make_host_outcomes(host, num_bad, num_pages - num_bad)
    actual = host_reputation(table(spark, outcomes, OUTCOMES_SCHEMA))
    actual = actual.withColumn(
        "low", beta_lower_bound(actual.alpha, actual.beta, 0.95)
    ).toPandas()
    expected = actual.host.map(true_rates)
    posterior_means = actual.alpha / (actual.alpha + actual.beta)
    assert ((posterior_means - expected) ** 2).mean() < 0.4 * (
        (actual.host.map(raw_rates) - expected) ** 2
    ).mean()
    assert 0.9 < (actual.low < expected).mean() < 0.99
    sampled_bounds = np.quantile(
        rng.beta(actual.alpha, actual.beta, (4_000, len(actual))), 0.05, axis=0
    )
    assert actual.low.tolist() == pytest.approx(sampled_bounds, abs=0.02)


def test_empty_input_returns_no_verdicts(spark):
    assert (
        classify_urls(
            table(spark, [], PAGES_SCHEMA), table(spark, [], OUTCOMES_SCHEMA)
        ).count()
        == 0
    )


def test_classifies_all_sample_pages_from_labels_without_python_udfs(
    spark, sample_dir, capsys
):
    verdicts_df = queries.url_verdicts(spark, sample_dir)
    verdicts_df.explain()
    assert "Python" not in capsys.readouterr().out
    actual = verdicts_df.toPandas()
    labels = corpus.read_sample_table(sample_dir, "labels")
    assert sorted(actual.page_id) == sorted(
        corpus.read_sample_table(sample_dir, "pages").page_id
    )
    overall_bad_rate = ((labels.quality == 0) | (labels.toxic == 1)).mean()
    assert actual.bad_rate.mean() == pytest.approx(overall_bad_rate, abs=0.1)
    assert set(actual.verdict) == {"allow", "block"}
