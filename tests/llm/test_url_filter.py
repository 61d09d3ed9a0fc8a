"""Tests for URL filter rules and host reputation scoring. All hosts and pages are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from coverlake.llm import queries
from coverlake.llm.host_reputation import beta_lower_bound, score_hosts
from coverlake.llm.url_filter import classify_urls
from tests.llm.corpus import LARGE_DATA_CONF, make_df, generate_text, write_corpus
from tests.support import collect_sorted_rows, settings

RULES_SCHEMA = {"host": "string", "path": "string", "verdict": "string"}
OUTCOMES_SCHEMA = {"url": "string", "is_bad": "boolean"}

URL_VERDICT_CASES = {
    "http://A.Example.NET/en/X?q=/#f": (
        "a.example.net",
        "/en/X",
        "example.net/en/",
        "allow",
    ),
    "http://example.net/en": ("example.net", "/en", "net/", "block"),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
    "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
    "http://net/": ("net", "/", "net/", "block"),
    "http://example.net?x=/en/": ("example.net", "", None, "allow"),
    "http://example.net:80/": ("example.net:80", "/", None, "allow"),
    "x://example.com/de/\n://net/": (
        "example.com",
        "/de/\n://net/",
        "example.com/de/",
        "block",
    ),
    "https://É.internet/": ("É.internet", "/", None, "allow"),
    "https://bad.org/fr/1": ("bad.org", "/fr/1", "org/fr/", "allow"),
    "https://bad.org/en/1": ("bad.org", "/en/1", None, "block"),
    "file:///net/": ("", "/net/", None, "allow"),
    "example.net/": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
}


def test_applies_longest_matching_rule_with_reputation_fallback(spark, tmp_path):
    clean_html = f"<script>$$$</script><p>{generate_text(1)}</p>"
    spam_html = f"<p>{generate_text(2)} Casino</p>"
    pages = [(n, url, None) for n, url in enumerate(URL_VERDICT_CASES)]
    pages += [
        (-1, "http://bad.org/", spam_html),
        (-1, "http://good.org/", clean_html),
    ] * 30
    with settings(spark, LARGE_DATA_CONF):
        verdicts_df = queries.url_verdicts(spark, write_corpus(tmp_path, pages=pages))
    assert [
        row[1:5] for row in collect_sorted_rows(verdicts_df.filter("page_id >= 0"))
    ] == list(URL_VERDICT_CASES.values())
    assert verdicts_df.count() == len(pages)


def test_host_scores_shrink_towards_domain_prior(spark):
    host_counts = [(f"h{n}.farm.co.uk", 19, 20) for n in range(10)] + [
        ("once.site0.com", 1, 1)
    ]
    host_counts += [(f"h{n}.site{n % 5}.com", 1, 20) for n in range(20)] + [
        ("shop.co.uk", 1, 40)
    ]
    outcomes = [
        (f"http://{host}/{n}", n < n_bad)
        for host, n_bad, n_pages in host_counts
        for n in range(n_pages)
    ]
    expected = {
        "new.farm.co.uk": ("block", "farm.co.uk"),
        "me@h1.farm.co.uk.:8080": ("block", "farm.co.uk"),
        "new.co.uk": ("allow", "new.co.uk"),
        "once.site0.com": ("allow", "site0.com"),
        "10.0.0.1": ("allow", "10.0.0.1"),
        "a." * 5000 + "com": ("allow", "a.com"),
    }
    verdicts_df = classify_urls(
        make_df(
            spark, "pages", [(n, f"http://{host}/") for n, host in enumerate(expected)]
        ),
        make_df(
            spark,
            OUTCOMES_SCHEMA,
            [*outcomes, (None, True), ("http://new.co.uk", None)],
        ),
        make_df(spark, RULES_SCHEMA, [("uk", None, "allow")]),
    )
    actual = collect_sorted_rows(verdicts_df.select("page_id", "verdict", "domain"))
    assert [row[1:] for row in actual] == list(expected.values())


def test_shrinkage_reduces_error_and_bounds_cover_true_rates(spark):
    rng = np.random.default_rng(1)
    domain_rates = rng.beta(2, 4, 60).repeat(15)
    true_rates = rng.beta(30 * domain_rates, 30 * (1 - domain_rates))
    page_counts = rng.integers(1, 30, 900)
    bad_counts = rng.binomial(page_counts, true_rates)
    hosts = [f"h{n:03d}.d{n // 15}.com" for n in range(900)]
    schema = {"host": "string", "pages": "bigint", "bad": "bigint"}
    scores = collect_sorted_rows(
        score_hosts(make_df(spark, schema, zip(hosts, page_counts, bad_counts)))
    )
    means, lower_bounds = np.array([row[2:] for row in scores]).T
    assert np.mean((means - true_rates) ** 2) < 0.35 * np.mean(
        (bad_counts / page_counts - true_rates) ** 2
    )
    assert 0.9 <= np.mean(true_rates >= lower_bounds) <= 0.99


def test_beta_lower_bound_approximates_quantile(spark):
    shape_params = [
        (a, b) for a in (0.01, 0.5, 2.0, 9.0, 400.0) for b in (1.0, 3.0, 50.0)
    ]
    lower_bound = beta_lower_bound(F.col("a"), F.col("b"), 0.95)
    bounds_df = make_df(spark, {"a": "double", "b": "double"}, shape_params).select(
        "a", "b", lower_bound
    )
    for a, b, value in collect_sorted_rows(bounds_df):
        samples = np.random.default_rng(0).beta(a, b, 100_000)
        assert value == pytest.approx(np.quantile(samples, 0.05), abs=0.01)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(queries.url_verdicts(spark, write_corpus(tmp_path))) == []
    )
