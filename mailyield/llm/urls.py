"""URL filtering with manual allow/block rules, falling back to host reputation."""

from collections.abc import Collection, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyield.llm.reputation import compute_host_reputation
from mailyield.operators.joins import join_lookup
from mailyield.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
MAX_BAD_RATE = 0.5

# HTML entities to unescape. The ampersand comes last to avoid double unescaping.
_HTML_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#x27;": "'",
    "&#39;": "'",
    "&amp;": "&",
}


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and all its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: Column) -> dict[str, Column]:
    """Extract the ASCII-lowercased ``host`` and the ``path``. Both are empty without ``://``."""
    host, path = (
        F.coalesce(F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group), F.lit(""))
        for group in (1, 2)
    )
    return {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}


def classify_urls(
    pages: DataFrame,
    outcomes: DataFrame,
    rules: Sequence[UrlRule] = (),
    max_bad_rate: float = MAX_BAD_RATE,
    suffixes: Collection[str] = (),
) -> DataFrame:
    """Assign a verdict to every row of ``pages`` (page_id, url), including duplicates.

    The longest matching rule applies, with ties broken by rule order. A page that matches no rule
    is blocked if the lower bound of its host's bad-page rate, estimated from ``outcomes``
    (url, bad), exceeds ``max_bad_rate``. A page with no host (e.g. a null URL) cannot be
    attributed to a site and is blocked. URLs are never truncated, extra columns are ignored, and
    empty input produces an empty result.

    Returns page_id, host, path, rule, verdict and the columns of ``compute_host_reputation``.
    """
    url_parts = split_url(F.col("url"))
    parsed_pages = pages.select(
        "page_id", *(part.alias(name) for name, part in url_parts.items())
    )
    labelled_hosts = outcomes.select(url_parts["host"].alias("host"), "bad")
    observations = labelled_hosts.unionByName(
        parsed_pages.select("host"), allowMissingColumns=True
    )
    reputation = materialize(compute_host_reputation(observations, suffixes=suffixes))

    matched_rule = _match_longest_rule(rules, F.col("host"), F.col("path"))
    is_untrusted = (F.col("host") == "") | (F.col("bad_rate_low") > max_bad_rate)
    verdict = F.coalesce(
        matched_rule["verdict"], F.when(is_untrusted, BLOCK).otherwise(ALLOW)
    )
    return join_lookup(parsed_pages, reputation, ["host"]).select(
        *parsed_pages.columns,
        matched_rule["rule"].alias("rule"),
        verdict.alias("verdict"),
        *reputation.drop("host").columns,
    )


def outcomes_from_labels(
    pages: DataFrame, docs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Return (url, bad) for pages whose article text matches a labelled document.

    Labels (doc_id, quality, toxic) belong to documents, which share no id with pages, so a text
    fingerprint is the join key. A text is bad if any matching document is low quality or toxic.
    """
    is_bad = F.greatest(F.col("quality") == 0, F.col("toxic") == 1)
    fingerprint_labels = (
        docs.select("doc_id", _fingerprint(F.col("text")))
        .join(labels.select("doc_id", is_bad.alias("bad")), "doc_id")
        .groupBy("fingerprint")
        .agg(F.max("bad").alias("bad"))
    )
    articles = pages.select("url", _fingerprint(_extract_article_text(F.col("html"))))
    return join_lookup(
        articles, materialize(fingerprint_labels), ["fingerprint"], "inner"
    ).select("url", "bad")


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    matches = (
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    )
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _extract_article_text(html: Column) -> Column:
    """Extract the text of the first ``article`` element, excluding its heading."""
    article = F.regexp_extract(
        F.substring_index(html, "</article>", 1), r"(?s)<article\b.*", 0
    )
    text = F.regexp_replace(article, r"<h1\b[^<>]*>[^<]*|<[^<>]*>", "")
    for entity, character in _HTML_ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return text


def _fingerprint(text: Column) -> Column:
    """Hash the text with whitespace removed, returning null for blank text."""
    text_hash = F.when(
        text.rlike(r"\S"), F.xxhash64(F.regexp_replace(text, r"\s+", ""))
    )
    return text_hash.alias("fingerprint")
