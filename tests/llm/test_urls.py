"""Test URL rules on hand-computed cases and host reputation against the beta-binomial model.

All hosts are fictitious.
"""

import numpy as np
import pytest
from pyspark.sql import functions as F

from mailyield.llm.queries import URL_RULES
from mailyield.llm.reputation import compute_host_reputation, parse_host_hierarchy
from mailyield.llm.urls import classify_urls, outcomes_from_labels
from mailyield.sources.literals import create_literal_df
from tests.comparing import collect_rows
from tests.llm.corpus import add_conflicting_columns


def collect_url_verdicts(spark, urls, outcomes=(), rules=()):
    pages_df = add_conflicting_columns(
        create_literal_df(spark, enumerate(urls), "page_id long, url string")
    )
    outcomes_df = add_conflicting_columns(
        create_literal_df(spark, outcomes, "url string, bad boolean")
    )
    return classify_urls(pages_df, outcomes_df, rules).orderBy("page_id").collect()


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.COM/en/X?q=/#f": (
            "a.example.com",
            "/en/X",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?u=http://a.net/es/": ("example.com", "", None, "allow"),
        "http://É.net/fr/a\nb": ("É.net", "/fr/a\nb", "net/fr/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "allow"),
        "http://a.org/" + "x" * 100_000: ("a.org", "/" + "x" * 100_000, None, "allow"),
        "example.com/en/": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    assert [
        row[1:5] for row in collect_url_verdicts(spark, cases, rules=URL_RULES)
    ] == list(cases.values())


def test_hosts_with_few_labels_inherit_domain_reputation(spark):
    outcomes = [
        (None, True),
        ("http://a.good0.org/", None),
        ("http://once.good0.org/", True),
    ]
    for host in "abc":
        outcomes += [(f"http://{host}.spam.org/", n > 0) for n in range(30)]
        outcomes += [
            (f"http://{host}.good{d}.org/", n == 0) for n in range(30) for d in range(8)
        ]
    urls = [
        f"http://{host}.org/"
        for host in ("a.spam", "new.spam", "once.good0", "unknown")
    ]
    rows = collect_url_verdicts(spark, urls * 2, outcomes)
    assert [row.verdict for row in rows] == ["block", "block", "allow", "allow"] * 2
    assert [row.labelled_pages for row in rows[:4]] == [30, 0, 1, 0]


def test_pages_are_not_double_counted_across_hierarchy_levels(spark):
    outcomes = [
        (f"http://site{d}.org/", n < d % 4) for n in range(20) for d in range(30)
    ]
    outcomes += [("http://few.org/", True)] * 3 + [("http://many.org/", True)] * 40
    small_host, large_host = collect_url_verdicts(
        spark, ["http://few.org/", "http://many.org/"], outcomes
    )
    assert (small_host.verdict, large_host.verdict) == ("allow", "block")
    assert small_host.bad_rate_high - small_host.bad_rate_low > 0.3


def test_shrinkage_reduces_error_and_intervals_are_calibrated(spark):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(3, 9, size=600)
    labels = rng.random((600, 8)) < true_rates[:, None]
    outcomes = [
        (f"h{n:03}.example.org", bool(is_bad))
        for n, host_labels in enumerate(labels)
        for is_bad in host_labels
    ]
    reputation = compute_host_reputation(
        create_literal_df(spark, outcomes, "host string, bad boolean")
    )
    estimates, lower, upper = np.array([row[2:] for row in collect_rows(reputation)]).T
    assert estimates == pytest.approx((labels.sum(axis=1) + 3) / (8 + 12), abs=0.05)
    assert ((estimates - true_rates) ** 2).mean() < 0.5 * (
        (labels.mean(axis=1) - true_rates) ** 2
    ).mean()
    assert 0.85 < ((lower <= true_rates) & (true_rates <= upper)).mean() < 0.95


def test_parses_registered_domains_and_suffixes(spark):
    cases = {
        "a.b.example.com": ("com", "example.com", "a.b.example.com"),
        "me@shop.example.co.uk.:8080": ("co.uk", "example.co.uk", "shop.example.co.uk"),
        "ann.pages.example": (
            "pages.example",
            "ann.pages.example",
            "ann.pages.example",
        ),
        "192.0.2.1:80": ("(address)", "192.0.2.1", "192.0.2.1"),
        "localhost": ("localhost",) * 3,
    }
    hosts = create_literal_df(spark, zip(cases), "host string")
    rows = collect_rows(
        hosts.withColumns(parse_host_hierarchy(F.col("host"), ["pages.example"]))
    )
    assert {row[0]: row[1:] for row in rows} == cases


def test_page_inherits_label_from_matching_document(spark):
    def make_html(body):
        return f"<nav>menu</nav><article><h1>Title</h1><p>{body}</p></article><footer>x</footer>"

    pages = [
        ("bad", make_html("a &amp; b<br>c")),
        ("good", make_html("d")),
        ("none", make_html("e")),
        ("x", None),
    ]
    docs = [(1, "a & b\nc"), (2, "a & b c"), (3, "d"), (4, None)]
    labels = [(1, 1, 0), (2, None, 1), (3, 1, None), (4, 0, 0)]
    outcomes = outcomes_from_labels(
        create_literal_df(spark, pages, "url string, html string"),
        create_literal_df(spark, docs, "doc_id long, text string"),
        create_literal_df(spark, labels, "doc_id long, quality int, toxic int"),
    )
    assert collect_rows(outcomes) == [("bad", True), ("good", False)]


def test_empty_input_returns_no_verdicts(spark):
    assert collect_url_verdicts(spark, []) == []
