"""Review follow-up reports: the watchlist, owner digests and replacement creatives."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.rates import ecpm
from mailyield.functions.text import id_to_text
from mailyield.operators.flags import (
    CREATIVE_KEYS,
    OFFER_KEYS,
    flag_losses,
    compute_flags,
    get_flagged_keys,
)
from mailyield.operators.joins import join_lookup
from mailyield.operators.lookups import get_primary_accounts
from mailyield.operators.totals import (
    LOSS_MEASURES,
    filter_not_null,
    sum_measures,
    aggregate_measures,
)
from mailyield.operators.trailing import (
    get_latest_send_ts,
    filter_trailing_window,
    explode_trailing_windows,
    filter_upcoming,
)
from mailyield.settings import CREATIVE_HISTORY_DAYS, REVIEW_RULES, LossRules
from mailyield.sources.readers import Source, load_tables
from mailyield.sources.schemas import ACCOUNTS, OFFERS, PLANNED_SENDS, SENDS


def build_watchlist(sends: DataFrame, offers: DataFrame, rules: LossRules) -> DataFrame:
    """Return one row per flagged offer and one per creative flagged under any offer.

    Both reviews share a single scan: offer totals are rolled up from creative totals, including
    sends with a null creative.
    """
    keys = ["window_days", *CREATIVE_KEYS]
    windowed = explode_trailing_windows(
        filter_not_null(sends, *OFFER_KEYS), get_latest_send_ts(sends), rules.windows
    )
    totals = (
        aggregate_measures(windowed, keys, LOSS_MEASURES, keep_null_keys=True)
        .groupingSets([keys, ["window_days", *OFFER_KEYS]], *keys)
        .agg(
            (F.grouping("creative_type") == 1).alias("is_offer"),
            *sum_measures(LOSS_MEASURES),
        )
        .filter("is_offer OR creative_type IS NOT NULL")
    )
    kind = F.when(F.col("is_offer"), "offer").otherwise("creative")
    flagged_key = F.coalesce("creative_type", id_to_text("offer_id"))
    return (
        flag_losses(totals, offers, rules)
        .groupBy(kind.alias("kind"), flagged_key.alias("flagged_key"))
        .agg(
            *(
                F.bool_or(F.col("window_days") == days).alias(f"in_{days}")
                for days in rules.windows
            ),
            F.count_distinct("offer_id").alias("offer_count"),
        )
    )


def propose_replacements(
    sends: DataFrame, offers: DataFrame, rules: LossRules, history_days: int
) -> DataFrame:
    """Pair each creative flagged in the longest window with its offer's best unflagged creative."""
    anchor = get_latest_send_ts(sends)
    flags = compute_flags(
        sends, offers, CREATIVE_KEYS, anchor, rules.only(max(rules.windows))
    )
    history = aggregate_measures(
        filter_trailing_window(sends, anchor, history_days),
        CREATIVE_KEYS,
        LOSS_MEASURES,
    )
    candidates = history.withColumn("ecpm", ecpm()).filter(
        (F.col("delivered") > 0) & (F.col("ecpm") >= rules.ecpm_below)
    )
    replacements = (
        join_lookup(
            candidates, flags.select(*CREATIVE_KEYS), CREATIVE_KEYS, "left_anti"
        )
        .groupBy(*OFFER_KEYS)
        .agg(
            F.min(F.struct(-F.col("ecpm"), "creative_type", "ecpm", "drops")).alias(
                "best"
            )
        )
    )
    return join_lookup(flags, replacements, OFFER_KEYS).select(
        *CREATIVE_KEYS,
        ecpm().alias("creative_ecpm"),
        "opportunity_cost",
        F.col("best.creative_type").alias("replacement"),
        F.col("best.ecpm").alias("replacement_ecpm"),
        F.col("best.drops").alias("replacement_drops"),
    )


def count_flagged_plans_by_owner(
    planned_sends: DataFrame, flags: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Count planned sends of flagged offers per list analyst and emailer, each send once."""
    planned_counts = planned_sends.groupBy("dataset", *OFFER_KEYS).agg(
        F.count("*").alias("mailings"), F.min("scheduled_ts").alias("next_ts")
    )
    flagged_counts = join_lookup(
        planned_counts, get_flagged_keys(flags, *OFFER_KEYS), OFFER_KEYS, "left_semi"
    )
    owners = get_primary_accounts(accounts).unpivot(
        "dataset", ["analyst", "emailer"], "owner_role", "owner_name"
    )
    owners = filter_not_null(owners, "owner_name").distinct()
    return (
        join_lookup(flagged_counts, owners, ["dataset"], "inner", nulls_match=True)
        .groupBy("owner_role", "owner_name")
        .agg(
            F.sum("mailings").alias("mailings"),
            F.count_distinct("offer_id").alias("offer_count"),
            F.min("next_ts").alias("next_ts"),
        )
    )


def flagged_watchlist(
    spark: SparkSession, source: Source, *, rules: LossRules = REVIEW_RULES
) -> DataFrame:
    """List the distinct offers and creatives flagged across both reviews and all windows."""
    return build_watchlist(*load_tables(spark, source, SENDS, OFFERS), rules)


def creative_replacements(
    spark: SparkSession,
    source: Source,
    *,
    rules: LossRules = REVIEW_RULES,
    history_days: int = CREATIVE_HISTORY_DAYS,
) -> DataFrame:
    """Suggest the same offer's highest-eCPM unflagged creative to replace each flagged creative.

    A replacement must meet the eCPM threshold over ``history_days``. If none does, the replacement
    columns are null.
    """
    return propose_replacements(
        *load_tables(spark, source, SENDS, OFFERS), rules, history_days
    )


def owner_review_digest(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime | None = None,
    rules: LossRules = REVIEW_RULES,
) -> DataFrame:
    """Count upcoming sends of flagged offers per analyst and emailer, with the next send time."""
    sends, offers, accounts, planned_sends = load_tables(
        spark, source, SENDS, OFFERS, ACCOUNTS, PLANNED_SENDS
    )
    flags = compute_flags(sends, offers, OFFER_KEYS, get_latest_send_ts(sends), rules)
    return count_flagged_plans_by_owner(
        filter_upcoming(planned_sends, as_of), flags, accounts
    )
