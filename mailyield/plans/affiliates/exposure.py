"""Exposure of low-performing affiliates to the offers and creatives flagged by the reviews."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import month_of
from mailyield.functions.scores import LOW_PERFORMING_LABEL
from mailyield.operators.flags import (
    CREATIVE_KEYS,
    OFFER_KEYS,
    flag_losses,
    get_flagged_keys,
)
from mailyield.operators.joins import join_lookup
from mailyield.operators.lookups import (
    get_affiliate_sends,
    join_list,
    apply_affiliate_overrides,
)
from mailyield.operators.totals import (
    LOSS_MEASURES,
    cast_measure,
    sum_measures,
    aggregate_measures,
)
from mailyield.operators.trailing import (
    get_latest_send_ts,
    explode_trailing_windows,
    filter_upcoming,
)
from mailyield.plans.affiliates.health import (
    TREND_MEASURES,
    get_latest_labels,
    compute_monthly_trend,
    score_health,
)
from mailyield.plans.reviews.upcoming import match_creatives
from mailyield.settings import REVIEW_RULES, TREND_RULES, LossRules, TrendRules
from mailyield.sources.readers import Source, load_tables
from mailyield.sources.schemas import (
    ACCOUNTS,
    AFFILIATE_OVERRIDES,
    OFFERS,
    PLANNED_SENDS,
    SENDS,
)
from mailyield.sources.scratch import materialize_all

_MEASURES = ("drops", "revenue", "opportunity_cost")
_PLAN_COUNT_COLUMNS = (
    "upcoming_mailings",
    "upcoming_offer_mailings",
    "upcoming_creative_mailings",
)


def recent_losses(
    recent: DataFrame, bad_offers: DataFrame, bad_creatives: DataFrame
) -> DataFrame:
    """Aggregate all recent sends (``recent_*``) and flagged sends (``flagged_*``) by affiliate."""
    with_flags = join_lookup(
        recent, bad_offers.withColumn("bad_offer", F.lit(True)), OFFER_KEYS
    )
    with_flags = join_lookup(
        with_flags, bad_creatives.withColumn("bad_creative", F.lit(True)), CREATIVE_KEYS
    )
    return with_flags.groupBy("affiliate_id").agg(
        *sum_measures(_MEASURES, name="recent_{}"),
        *sum_measures(_MEASURES, "bad_offer OR bad_creative", "flagged_{}"),
    )


def aggregate_by_list_month(sends: DataFrame) -> DataFrame:
    """Aggregate sends by mailing list, affiliate and month.

    The result includes the latest ``send_ts``, so it can be used in place of raw sends.
    """
    return sends.groupBy(
        "dp_pub", "affiliate_id", month_of("send_ts").alias("month_start")
    ).agg(F.max("send_ts").alias("send_ts"), *sum_measures(TREND_MEASURES))


def get_current_affiliates(monthly_totals: DataFrame) -> DataFrame:
    """Return the affiliate ID of each mailing list's latest send."""
    latest = F.max(F.struct("send_ts", "affiliate_id"))
    return monthly_totals.groupBy("dp_pub").agg(
        latest["affiliate_id"].alias("affiliate_id")
    )


def planned_losses(
    plans: DataFrame, bad_offers: DataFrame, bad_creatives: DataFrame
) -> DataFrame:
    """Count each affiliate's planned sends that use a flagged offer or creative."""
    with_flags = join_lookup(
        plans, bad_offers.withColumn("bad_offer", F.lit(True)), OFFER_KEYS
    )
    with_flags = match_creatives(with_flags, bad_creatives, how="left")
    return (
        with_flags.filter("bad_offer OR match_count > 0")
        .groupBy("affiliate_id")
        .agg(
            F.count("*").alias("upcoming_mailings"),
            F.count("bad_offer").alias("upcoming_offer_mailings"),
            F.count("match_count").alias("upcoming_creative_mailings"),
            F.min("scheduled_ts").alias("next_ts"),
        )
    )


def low_health_loss_exposure(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime | None = None,
    rules: LossRules = REVIEW_RULES,
    trend_rules: TrendRules = TREND_RULES,
) -> DataFrame:
    """Summarize recent and upcoming flagged sends for each affiliate currently labeled Low.

    Returns one row per affiliate whose latest label is Low, with that month and its ``streak``.
    The ``recent_*`` columns cover all its sends in the longest review window. The ``flagged_*``
    columns cover those with a flagged offer or creative, counting each send once.
    ``upcoming_mailings`` counts the planned sends that either review would report, on mailing lists
    whose latest send belongs to this affiliate. ``next_ts`` is their earliest scheduled time.
    """
    sends, overrides, offers, accounts, planned_sends = load_tables(
        spark, source, SENDS, AFFILIATE_OVERRIDES, OFFERS, ACCOUNTS, PLANNED_SENDS
    )
    windowed_sends = explode_trailing_windows(
        sends, get_latest_send_ts(sends), rules.windows
    )
    grain = ["window_days", "affiliate_id", *CREATIVE_KEYS]
    window_totals, monthly_totals = materialize_all(
        aggregate_measures(
            apply_affiliate_overrides(windowed_sends, overrides),
            grain,
            LOSS_MEASURES,
            keep_null_keys=True,
        ),
        aggregate_by_list_month(
            get_affiliate_sends(sends, overrides, trend_rules.since)
        ),
    )

    def find_underperforming(keys: Sequence[str]) -> DataFrame:
        totals = aggregate_measures(
            window_totals, ["window_days", *keys], LOSS_MEASURES
        )
        return get_flagged_keys(flag_losses(totals, offers, rules), *keys)

    plans = join_list(filter_upcoming(planned_sends, as_of), accounts)
    plans = join_lookup(
        plans, get_current_affiliates(monthly_totals), ["dp_pub"], "inner"
    )
    bad_offers, bad_creatives, plans = materialize_all(
        find_underperforming(OFFER_KEYS), find_underperforming(CREATIVE_KEYS), plans
    )
    recent_totals = window_totals.filter(F.col("window_days") == max(rules.windows))

    labels = get_latest_labels(
        score_health(compute_monthly_trend(monthly_totals, overrides, trend_rules))
    )
    exposure = labels.filter(F.col("health_label") == LOW_PERFORMING_LABEL).drop(
        "low_months"
    )
    for summarize, df in [(recent_losses, recent_totals), (planned_losses, plans)]:
        summary = summarize(df, bad_offers, bad_creatives)
        exposure = join_lookup(exposure, summary, ["affiliate_id"])
    zero_filled = {name: F.zeroifnull(name) for name in _PLAN_COUNT_COLUMNS} | {
        f"{prefix}_{measure}": cast_measure(f"{prefix}_{measure}", measure)
        for prefix in ("recent", "flagged")
        for measure in _MEASURES
    }
    return exposure.withColumns(zero_filled)
