"""Empirical-Bayes reputation of web hosts, from pages that were labelled good or bad.

Estimates for hosts with few labelled pages are noisy, so a host's bad-page rate is shrunk towards
its registered domain's, the domain's towards its suffix's, and the suffix's towards the global
rate. Each level is a beta-binomial model. A group's prior is its parent's posterior, excluding the
group's own pages to avoid double counting, widened by the overdispersion at that level.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyield.llm.tables import broadcast_if_few_rows
from mailyield.operators.joins import join_lookup
from mailyield.sources.scratch import materialize

HOST_LEVELS = ("suffix", "domain", "site")

# Second-level labels under which many countries register domains, as in co.uk or com.br.
_REGISTRY_LABELS = ("ac", "co", "com", "edu", "go", "gov", "ne", "net", "or", "org")
# A beta distribution's dispersion is its variance over p(1 - p), or 1 / (1 + its weight in pages).
# Each level's estimate is clamped to these bounds; the third value is the default without data.
_LEAST_DISPERSION = 0.005
_MOST_DISPERSION = 0.33
_USUAL_DISPERSION = 0.1


def parse_host_hierarchy(
    host: Column, suffixes: Collection[str] = ()
) -> dict[str, Column]:
    """Parse a host into its public suffix, registered domain and hostname.

    User info, port and trailing dot are stripped. ``suffixes`` lists additional two-label public
    suffixes. An IP address is treated as its own domain.
    """
    site = F.regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
    last_two_labels = F.substring_index(site, ".", -2)
    is_registry = last_two_labels.rlike(
        rf"^({'|'.join(_REGISTRY_LABELS)})\.[a-z]{{2}}\z"
    )
    has_two_label_suffix = is_registry | last_two_labels.isin(list(suffixes))
    is_ip_address = site.rlike(r"^([0-9.]+|\[.*\])\z")
    suffix = F.when(is_ip_address, "(address)").when(
        has_two_label_suffix, last_two_labels
    )
    domain = F.when(is_ip_address, site).when(
        has_two_label_suffix, F.substring_index(site, ".", -3)
    )
    return {
        "suffix": suffix.otherwise(F.substring_index(site, ".", -1)),
        "domain": domain.otherwise(last_two_labels),
        "site": site,
    }


def compute_host_reputation(
    outcomes: DataFrame, z: float = 1.645, suffixes: Collection[str] = ()
) -> DataFrame:
    """Compute the posterior bad-page rate for every host in ``outcomes`` (host, bad).

    A null ``bad`` marks an unlabelled page. A host without labels falls back to the prior from its
    domain and suffix, or 1/2 if no page has a label. Duplicate rows are counted, and a null host
    is treated as the empty string.

    Returns host, labelled_pages, bad_rate (the posterior mean), and bad_rate_low and bad_rate_high,
    the bounds of the Wilson score interval at ``z`` standard deviations.
    """
    is_bad = F.col("bad").cast("boolean")
    hierarchy = parse_host_hierarchy(F.col("host"), suffixes)
    host_counts = materialize(
        outcomes.groupBy(F.coalesce("host", F.lit("")).alias("host"))
        .agg(F.count(is_bad).alias("pages"), F.count_if(is_bad).alias("bad"))
        .withColumns({level: F.xxhash64(name) for level, name in hierarchy.items()})
    )
    sum_exprs = [
        F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("pages", "bad")
    ]
    totals = host_counts.agg(*sum_exprs).first()
    # Smooth the global rate with the Jeffreys prior, Beta(0.5, 0.5).
    weight = totals.pages + 1.0
    root = {
        "parent_rate": F.lit((totals.bad + 0.5) / weight),
        "parent_weight": F.lit(weight),
    }
    posteriors = _add_beta_posterior(
        host_counts.groupBy(HOST_LEVELS[0]).agg(*sum_exprs).withColumns(root)
    )
    for depth in range(1, len(HOST_LEVELS)):
        parent_keys = HOST_LEVELS[:depth]
        parents = posteriors.selectExpr(
            *parent_keys, "rate AS parent_rate", "weight AS parent_weight"
        )
        groups = host_counts.groupBy(*parent_keys, HOST_LEVELS[depth]).agg(*sum_exprs)
        posteriors = _add_beta_posterior(
            join_lookup(groups, broadcast_if_few_rows(parents), parent_keys, "inner")
        )

    rate = F.col("rate")
    z2_over_n = z * z / (F.col("weight") + 1)
    margin = F.sqrt(z2_over_n * rate * (1 - rate) + z2_over_n * z2_over_n / 4)
    return join_lookup(
        host_counts.select("host", *HOST_LEVELS), posteriors, HOST_LEVELS, "inner"
    ).select(
        "host",
        F.col("pages").alias("labelled_pages"),
        rate.alias("bad_rate"),
        ((rate + z2_over_n / 2 - margin) / (1 + z2_over_n)).alias("bad_rate_low"),
        ((rate + z2_over_n / 2 + margin) / (1 + z2_over_n)).alias("bad_rate_high"),
    )


def _add_beta_posterior(groups: DataFrame) -> DataFrame:
    """Add the mean ``rate`` and the ``weight`` of each group's beta posterior."""
    leave_one_out_weight = F.col("parent_weight") - F.col("pages")
    prior = (
        F.col("parent_rate") * F.col("parent_weight") - F.col("bad")
    ) / leave_one_out_weight
    groups = materialize(
        groups.withColumns({"prior": prior, "doubt": 1 / (leave_one_out_weight + 1)})
    )
    dispersion = _estimate_dispersion(groups)
    prior_weight = 1 / (dispersion + (1 - dispersion) * F.col("doubt")) - 1
    weight = F.col("pages") + prior_weight
    rate = (F.col("bad") + prior_weight * F.col("prior")) / weight
    return groups.withColumns({"rate": rate, "weight": weight})


def _estimate_dispersion(groups: DataFrame) -> float:
    """Estimate the between-group dispersion by the method of moments.

    The bad-page count of n pages has variance n p (1 - p) (1 + (n - 1) dispersion). The part due to
    uncertainty in the prior itself (``doubt``) is subtracted. A group's influence saturates with
    its size, so that one huge site cannot dominate the estimate.
    """
    pages = F.col("pages")
    prior = F.col("prior")
    prior_dispersion = F.col("doubt")
    binomial_var = pages * prior * (1 - prior)
    excess_var = F.pow(F.col("bad") - pages * prior, 2) - binomial_var * (
        1 + (pages - 1) * prior_dispersion
    )
    scale = binomial_var * (pages - 1) * (1 - prior_dispersion)
    weight = F.pow(pages + 1 / _USUAL_DISPERSION, -2)
    (estimate,) = groups.agg(
        F.try_divide(F.sum(weight * excess_var), F.sum(weight * scale))
    ).first()
    if estimate is None:
        return _USUAL_DISPERSION
    return min(max(estimate, _LEAST_DISPERSION), _MOST_DISPERSION)
