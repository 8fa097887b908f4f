"""Reports on offers and creatives that lost money over the review windows."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.rates import cto, ctr, difference, ecpm, per_hundred
from mailyield.operators.baselines import (
    offer_year_baseline,
    segment_rates,
    segment_rollup_exprs,
    segment_totals,
    vertical_ctr,
    vertical_totals,
)
from mailyield.operators.flags import (
    CREATIVE_KEYS,
    OFFER_KEYS,
    flag_losses_with_attributes,
    flag_losses,
)
from mailyield.operators.inventory import join_inventory
from mailyield.operators.joins import join_lookup, filter_by_keys
from mailyield.operators.lookups import OFFER_ATTRIBUTES
from mailyield.operators.totals import (
    ALL_MEASURES,
    LOSS_MEASURES,
    RATE_MEASURES,
    filter_not_null,
    sum_measures,
    aggregate_measures,
)
from mailyield.operators.trailing import get_latest_send_ts, explode_trailing_windows
from mailyield.settings import REVIEW_RULES, LossRules
from mailyield.sources.readers import Source, load_tables
from mailyield.sources.schemas import CONTENT_CATALOG, OFFERS, SENDS
from mailyield.sources.scratch import materialize, materialize_all

# Columns of the offer and creative reports, in output order.
_COMMON_TRAILING_COLUMNS = """
    drops vertical account_rep payout_type advertiser_name delayed_reporting operational_status
"""
OFFER_COLUMNS = f"""
    offer_id offer_name revenue ecpm delivered opportunity_cost cto {_COMMON_TRAILING_COLUMNS}
""".split()
CREATIVE_COLUMNS = f"""
    offer_id offer_name creative_type creative_revenue offer_revenue
    offer_ecpm creative_ecpm ecpm_diff
    dkim_creative_ecpm non_dkim_creative_ecpm dkim_ecpm non_dkim_ecpm
    offer_ctr creative_ctr ctr_diff
    dkim_creative_ctr non_dkim_creative_ctr dkim_ctr non_dkim_ctr
    content_inventory year_offer_ecpm year_offer_ctr vertical_ctr
    delivered opportunity_cost {_COMMON_TRAILING_COLUMNS}
""".split()


def compute_review_totals(
    sends: DataFrame, anchor_ts: datetime | None, rules: LossRules
) -> DataFrame:
    """Aggregate by window, offer and creative, keeping null creatives to serve both reviews."""
    windowed = explode_trailing_windows(
        filter_not_null(sends, *OFFER_KEYS), anchor_ts, rules.windows
    )
    return materialize(
        segment_totals(windowed, ["window_days", *CREATIVE_KEYS], ALL_MEASURES)
    )


def build_offer_report(
    windowed: DataFrame, offers: DataFrame, rules: LossRules
) -> DataFrame:
    """Return flagged offers with their attributes, from sends or totals with ``window_days``."""
    offer_totals = aggregate_measures(
        windowed, ["window_days", *OFFER_KEYS], ALL_MEASURES
    )
    return (
        flag_losses_with_attributes(offer_totals, offers, rules)
        .withColumns({"ecpm": ecpm(), "cto": cto()})
        .select("window_days", *OFFER_COLUMNS)
    )


@dataclass(frozen=True)
class CreativeTotals:
    """Materialized ``compute_review_totals`` output, its flagged rows, and ``vertical_totals``."""

    results: DataFrame
    losing: DataFrame
    verticals: DataFrame

    @classmethod
    def of(
        cls,
        review_totals: DataFrame,
        sends: DataFrame,
        offers: DataFrame,
        rules: LossRules,
    ) -> "CreativeTotals":
        """Build from review totals, materializing flagged rows and vertical totals concurrently."""
        flagged = flag_losses(
            filter_not_null(review_totals, "creative_type"), offers, rules
        )
        return cls(review_totals, *materialize_all(flagged, vertical_totals(sends)))


def build_creative_report(
    totals: CreativeTotals,
    sends: DataFrame,
    offers: DataFrame,
    content_catalog: DataFrame,
    anchor_ts: datetime | None,
    rules: LossRules,
    *,
    merge_inventory: bool = False,
) -> DataFrame:
    """Return the flagged creatives for each ``window_days``, joined to their baselines.

    Only the small set of flagged rows is joined, and the one-year baseline is aggregated only for
    their offers. Offer-level metrics include sends with a null creative.
    """
    report = flag_losses_with_attributes(totals.losing, offers, rules).select(
        "window_days",
        *CREATIVE_KEYS,
        *OFFER_ATTRIBUTES,
        *LOSS_MEASURES,
        F.col("revenue").alias("creative_revenue"),
        ecpm().alias("creative_ecpm"),
        ctr().alias("creative_ctr"),
        *segment_rates("{segment}_creative_{rate}"),
    )
    by_offer = totals.results.groupBy("window_days", *OFFER_KEYS)
    offer_baseline = by_offer.agg(
        *sum_measures(RATE_MEASURES), *segment_rollup_exprs()
    ).select(
        "window_days",
        *OFFER_KEYS,
        F.col("revenue").alias("offer_revenue"),
        ecpm().alias("offer_ecpm"),
        per_hundred("clicks", "delivered").alias("offer_ctr"),
        *segment_rates(),
    )

    year_baseline = offer_year_baseline(
        filter_by_keys(sends, totals.losing, OFFER_KEYS), anchor_ts
    )
    report = join_lookup(report, year_baseline, OFFER_KEYS)
    report = join_lookup(report, offer_baseline, ["window_days", *OFFER_KEYS])
    report = join_lookup(report, vertical_ctr(totals.verticals), ["vertical"])
    report = join_inventory(report, content_catalog, merged=merge_inventory)
    diff_columns = {
        "ecpm_diff": difference("creative_ecpm", "offer_ecpm"),
        "ctr_diff": difference("creative_ctr", "offer_ctr"),
    }
    return report.withColumns(diff_columns).select("window_days", *CREATIVE_COLUMNS)


def offer_underperformers(
    spark: SparkSession, source: Source, *, rules: LossRules = REVIEW_RULES
) -> DataFrame:
    """List the offers that lost money over the last 14 or 30 days, with their attributes.

    ``rules`` sets the windows and thresholds. An offer listed twice in ``offers`` yields two rows.
    """
    sends, offers = load_tables(spark, source, SENDS, OFFERS)
    return build_offer_report(
        explode_trailing_windows(sends, get_latest_send_ts(sends), rules.windows),
        offers,
        rules,
    )


def creative_underperformers(
    spark: SparkSession,
    source: Source,
    *,
    rules: LossRules = REVIEW_RULES,
    merge_inventory: bool = False,
) -> DataFrame:
    """List the creatives that lost money, with their baselines and content inventory.

    The baselines (offer, DKIM and non-DKIM segments, past year and vertical) show whether the
    creative or the whole offer is underperforming. ``rules`` sets the windows and thresholds. A row
    is repeated for every catalog ID list that contains its offer, unless ``merge_inventory`` is set
    to aggregate the inventory to one count per offer.
    """
    sends, offers, content_catalog = load_tables(
        spark, source, SENDS, OFFERS, CONTENT_CATALOG
    )
    anchor_ts = get_latest_send_ts(sends)
    totals = CreativeTotals.of(
        compute_review_totals(sends, anchor_ts, rules), sends, offers, rules
    )
    return build_creative_report(
        totals,
        sends,
        offers,
        content_catalog,
        anchor_ts,
        rules,
        merge_inventory=merge_inventory,
    )
