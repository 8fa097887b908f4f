"""Flag offers and creatives that lose money."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailyield.functions.rates import ecpm
from mailyield.operators.joins import join_lookup
from mailyield.operators.lookups import get_active_offers, join_offer_attributes
from mailyield.operators.totals import LOSS_MEASURES, aggregate_measures
from mailyield.operators.trailing import explode_trailing_windows
from mailyield.settings import LossRules

# Grouping keys for the offer and creative reviews.
OFFER_KEYS = ("offer_id",)
CREATIVE_KEYS = ("offer_id", "creative_type")


def is_underperforming(rules: LossRules) -> Column:
    """Check whether opportunity cost and eCPM are both below their thresholds.

    The cost threshold depends on ``window_days``. A null eCPM never satisfies the condition.
    """
    window_days = F.col("window_days")
    cost_limit = F.coalesce(
        *(
            F.when(window_days == days, limit)
            for days, limit in rules.cost_limits.items()
        )
    )
    return (F.col("opportunity_cost") < cost_limit) & (ecpm() < rules.ecpm_below)


def _is_exempt(rules: LossRules) -> Column:
    return F.col("payout_type").eqNullSafe(rules.exempt_payout)


def exclude_exempt_offers(
    df: DataFrame, offers: DataFrame, rules: LossRules
) -> DataFrame:
    """Drop rows for offers whose active records all have the exempt payout type.

    Canceled and unknown offers have no active payout type, so they are never exempt.
    """
    exempt_offers = (
        get_active_offers(offers)
        .groupBy("offer_id")
        .agg(F.bool_and(_is_exempt(rules)).alias("exempt"))
        .filter("exempt")
    )
    return join_lookup(df, exempt_offers, OFFER_KEYS, "left_anti")


def flag_losses(
    window_totals: DataFrame, offers: DataFrame, rules: LossRules
) -> DataFrame:
    """Return the underperforming totals of non-exempt offers without duplicating rows."""
    return exclude_exempt_offers(
        window_totals.filter(is_underperforming(rules)), offers, rules
    )


def flag_losses_with_attributes(
    window_totals: DataFrame, offers: DataFrame, rules: LossRules
) -> DataFrame:
    """Return the ``flag_losses`` rows with offer attributes, once per non-exempt offer record."""
    underperforming = window_totals.filter(is_underperforming(rules))
    return join_offer_attributes(underperforming, offers).filter(~_is_exempt(rules))


def aggregate_by_window(
    sends: DataFrame,
    keys: Sequence[str],
    anchor: datetime | None,
    windows: Sequence[int],
    measures: Sequence[str] = LOSS_MEASURES,
) -> DataFrame:
    """Aggregate the measures by ``window_days`` and ``keys``."""
    return aggregate_measures(
        explode_trailing_windows(sends, anchor, windows),
        ["window_days", *keys],
        measures,
    )


def compute_flags(
    sends: DataFrame,
    offers: DataFrame,
    keys: Sequence[str],
    anchor: datetime | None,
    rules: LossRules,
) -> DataFrame:
    """Return flagged totals, one row per ``window_days`` and ``OFFER_KEYS``/``CREATIVE_KEYS``."""
    return flag_losses(
        aggregate_by_window(sends, keys, anchor, rules.windows), offers, rules
    )


def get_flagged_keys(flags: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct keys flagged in any window."""
    return flags.select(*keys).distinct()
