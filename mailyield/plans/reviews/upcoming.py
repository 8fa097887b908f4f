"""Reports on upcoming sends that use an offer or creative flagged by the reviews."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.rates import per_hundred
from mailyield.operators.baselines import (
    get_list_history,
    vertical_ctr,
    vertical_totals,
)
from mailyield.operators.flags import (
    CREATIVE_KEYS,
    OFFER_KEYS,
    compute_flags,
    get_flagged_keys,
)
from mailyield.operators.joins import join_lookup, filter_by_keys
from mailyield.operators.lookups import (
    join_accounts,
    join_campaign_rep,
    join_offer_attributes,
)
from mailyield.operators.substrings import find_patterns, find_substrings
from mailyield.operators.trailing import get_latest_send_ts, filter_upcoming
from mailyield.settings import (
    CREATIVE_HISTORY_DAYS,
    OFFER_HISTORY_DAYS,
    REVIEW_RULES,
    LossRules,
)
from mailyield.sources.literals import create_literal_df
from mailyield.sources.readers import Source, load_tables
from mailyield.sources.schemas import ACCOUNTS, OFFERS, PLANNED_SENDS, SENDS
from mailyield.sources.scratch import materialize

# Columns of the offer and creative reports, in output order.
PLAN_COLUMNS = ["scheduled_ts", "dataset", "drop_slot", "send_strategy", "campaign_id"]
_OWNER_COLUMNS = ["analyst", "account_rep", "emailer"]
_OFFER_HISTORY_COLUMNS = ["revenue", "ecpm", "delivered", "opportunity_cost", "cto"]
_CREATIVE_HISTORY_COLUMNS = [
    "revenue",
    "delivered",
    "creative_ecpm",
    "opportunity_cost",
    "vertical_ctr",
]


@dataclass
class ReviewInputs:
    """Input tables for a review of upcoming sends."""

    sends: DataFrame
    offers: DataFrame
    accounts: DataFrame
    planned_sends: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, source: Source) -> "ReviewInputs":
        """Load and validate all four tables."""
        return cls(*load_tables(spark, source, SENDS, OFFERS, ACCOUNTS, PLANNED_SENDS))

    @cached_property
    def anchor(self) -> datetime | None:
        """The latest send timestamp, cached on first access."""
        return get_latest_send_ts(self.sends)


def match_creatives(
    plans: DataFrame,
    flags: DataFrame,
    *,
    regex: bool = False,
    empty_matches_all: bool = False,
    how: str = "inner",
) -> DataFrame:
    """Return planned sends whose free-text creative contains a flagged one, regardless of offer.

    Planners add suffixes and notes, so matching is by substring: ``CC1`` matches ``CC1 v2``, but
    also ``CC12``. Adds ``match_count``, the number of distinct flagged creatives matched, and
    ``matched_creative``, the longest of them.

    Args:
        regex: treat the flagged creatives as regular expressions instead of literals.
        empty_matches_all: if nothing is flagged, match every planned send that has a creative.
        how: join type; ``"left"`` also keeps unmatched planned sends.
    """
    patterns = get_flagged_keys(flags, "creative_type").toDF("needle")
    if empty_matches_all and patterns.isEmpty():
        patterns = create_literal_df(flags.sparkSession, [("",)], "needle string")
    find_matches = find_patterns if regex else find_substrings
    longest_match = F.min(F.struct(-F.length("needle"), "needle"))["needle"]
    matches = (
        find_matches(plans.select("creative_type"), patterns)
        .groupBy("creative_type")
        .agg(
            longest_match.alias("matched_creative"),
            F.count("*").cast("int").alias("match_count"),
        )
    )
    return join_lookup(plans, matches, ["creative_type"], how)


def _join_owners_and_history(
    plans: DataFrame, inputs: ReviewInputs, keys: Sequence[str], history_days: int
) -> DataFrame:
    """Join owners and recent list history to planned sends, aggregating only the matching keys.

    Planned sends with history also get the offer's ``vertical``, once per active ``offers`` row.
    """
    join_keys = ["dp_pub", *keys]
    plans = materialize(join_accounts(plans, inputs.accounts))
    history = get_list_history(
        filter_by_keys(inputs.sends, plans, join_keys),
        keys,
        inputs.anchor,
        history_days,
    )
    history = join_offer_attributes(history, inputs.offers, ["vertical"])
    return join_campaign_rep(join_lookup(plans, history, join_keys), inputs.offers)


def build_upcoming_offer_report(
    inputs: ReviewInputs, flags: DataFrame, as_of: datetime | None
) -> DataFrame:
    """Return upcoming sends of the offers in ``flags``, with list history and owners."""
    plans = filter_by_keys(
        filter_upcoming(inputs.planned_sends, as_of), flags, OFFER_KEYS
    )
    plans = _join_owners_and_history(plans, inputs, OFFER_KEYS, OFFER_HISTORY_DAYS)
    return plans.select(*PLAN_COLUMNS, *_OFFER_HISTORY_COLUMNS, *_OWNER_COLUMNS)


def build_upcoming_creative_report(
    inputs: ReviewInputs,
    flags: DataFrame,
    verticals: DataFrame,
    as_of: datetime | None,
    *,
    regex: bool = False,
) -> DataFrame:
    """Return upcoming sends of the creatives in ``flags``, with list history and owners.

    The history join requires an exact match on the logged creative. The vertical CTR is a baseline
    for that history, so it is null for rows without history.
    """
    plans = filter_upcoming(inputs.planned_sends, as_of)
    plans = match_creatives(plans, flags, regex=regex, empty_matches_all=regex)
    plans = _join_owners_and_history(
        plans, inputs, CREATIVE_KEYS, CREATIVE_HISTORY_DAYS
    )
    plans = plans.withColumnRenamed("ecpm", "creative_ecpm")
    plans = join_lookup(plans, vertical_ctr(verticals, per_hundred), ["vertical"])
    return plans.select(
        *PLAN_COLUMNS,
        "creative_type",
        "content_type",
        *_CREATIVE_HISTORY_COLUMNS,
        *_OWNER_COLUMNS,
    )


def upcoming_offer_sends(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime | None = None,
    rules: LossRules = REVIEW_RULES,
) -> DataFrame:
    """List upcoming sends of flagged offers, with 30-day list history and owners.

    ``as_of`` is treated as the current time. ``source`` may be a ``Folder`` whose ``headers``
    map source headers to column names.
    """
    inputs = ReviewInputs.load(spark, source)
    flags = compute_flags(inputs.sends, inputs.offers, OFFER_KEYS, inputs.anchor, rules)
    return build_upcoming_offer_report(inputs, flags, as_of)


def upcoming_creative_sends(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime | None = None,
    rules: LossRules = REVIEW_RULES,
    regex: bool = False,
) -> DataFrame:
    """List upcoming sends of flagged creatives, with 120-day list history and owners.

    ``as_of`` is treated as the current time. ``source`` may be a ``Folder`` whose ``headers``
    map source headers to column names. ``regex`` matches creatives as
    ``upcoming_creative_regex_match`` does.
    """
    inputs = ReviewInputs.load(spark, source)
    flags = materialize(
        compute_flags(inputs.sends, inputs.offers, CREATIVE_KEYS, inputs.anchor, rules)
    )
    verticals = vertical_totals(inputs.sends)
    return build_upcoming_creative_report(inputs, flags, verticals, as_of, regex=regex)


def upcoming_creative_regex_match(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime | None = None,
    rules: LossRules = REVIEW_RULES,
) -> DataFrame:
    """Find upcoming sends that match a regex alternation of the flagged creatives.

    The creatives are not escaped: ``CC7+B`` matches ``CC77B`` but not itself. If nothing is
    flagged, the pattern is empty and matches every planned send that has a creative.
    Returns the planned send columns, ``matched_creative`` and ``match_count``.
    """
    sends, offers, planned_sends = load_tables(
        spark, source, SENDS, OFFERS, PLANNED_SENDS
    )
    flags = materialize(
        compute_flags(sends, offers, CREATIVE_KEYS, get_latest_send_ts(sends), rules)
    )
    plans = filter_upcoming(planned_sends, as_of)
    return match_creatives(plans, flags, regex=True, empty_matches_all=True)
