"""Replacement offers for planned sends flagged by the offer review."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import day_of
from mailyield.operators.baselines import get_list_history
from mailyield.operators.flags import OFFER_KEYS, compute_flags, get_flagged_keys
from mailyield.operators.joins import join_lookup
from mailyield.operators.lookups import LIVE, join_list
from mailyield.operators.ranking import top_n_per_group
from mailyield.operators.trailing import filter_upcoming
from mailyield.plans.reviews.upcoming import ReviewInputs
from mailyield.settings import CREATIVE_HISTORY_DAYS, REVIEW_RULES, LossRules
from mailyield.sources.readers import Source
from mailyield.sources.schemas import PLAN_KEYS
from mailyield.sources.scratch import materialize


def build_shortlists(
    history: DataFrame, eligible_offers: DataFrame, min_ecpm: float, choices: int
) -> DataFrame:
    """Build a ``shortlist`` of up to ``choices`` eligible offers per list, ranked by eCPM."""
    candidates = history.filter((F.col("delivered") > 0) & (F.col("ecpm") >= min_ecpm))
    candidates = join_lookup(candidates, eligible_offers, OFFER_KEYS, "left_semi")
    top_offers = top_n_per_group(
        candidates, ["dp_pub"], [F.desc("ecpm"), *OFFER_KEYS], choices, "choice"
    )
    entries = F.collect_list(F.struct("choice", *OFFER_KEYS, "ecpm", "delivered"))
    return top_offers.groupBy("dp_pub").agg(F.sort_array(entries).alias("shortlist"))


def assign_swaps(plans: DataFrame, shortlists: DataFrame, choices: int) -> DataFrame:
    """Assign each list's shortlisted offers to its planned sends, round-robin by slot and day.

    No offer is assigned to two slots of the same list and day; slots beyond the shortlist get null.
    """
    slot_keys = ["dp_pub", "day", "drop_slot"]
    plans = plans.withColumn("day", F.unix_date(day_of("scheduled_ts")))
    ranked_slots = top_n_per_group(
        plans.select(*slot_keys).distinct(),
        slot_keys[:2],
        slot_keys[2:],
        choices,
        "place",
    )
    plans = join_lookup(plans, ranked_slots, slot_keys, nulls_match=True)
    slot_rank = F.col("place")
    size = F.array_size("shortlist")
    swap = F.when(
        slot_rank <= size,
        F.get("shortlist", F.pmod(F.col("day") + slot_rank - 1, size)),
    )
    return join_lookup(plans, shortlists, ["dp_pub"]).select(
        *PLAN_KEYS,
        *OFFER_KEYS,
        "dp_pub",
        *(
            swap[name].alias(f"swap_{name}")
            for name in (*OFFER_KEYS, "ecpm", "delivered")
        ),
    )


def upcoming_offer_swaps(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime | None = None,
    rules: LossRules = REVIEW_RULES,
    history_days: int = CREATIVE_HISTORY_DAYS,
    choices: int = 3,
) -> DataFrame:
    """Suggest one of the list's top offers to replace each upcoming send of a flagged offer.

    A replacement must be live, unflagged, and meet the eCPM threshold on that list over
    ``history_days``; ``swap_ecpm`` and ``swap_delivered`` cover that period. The top ``choices``
    offers are rotated so that the list does not receive the same offer every day. The three
    ``swap_*`` columns are null if there is no candidate.
    """
    inputs = ReviewInputs.load(spark, source)
    flags = compute_flags(inputs.sends, inputs.offers, OFFER_KEYS, inputs.anchor, rules)
    flagged_offers = materialize(get_flagged_keys(flags, *OFFER_KEYS))
    live_offers = (
        inputs.offers.filter(F.col("operational_status") == LIVE)
        .select(*OFFER_KEYS)
        .distinct()
    )
    eligible_offers = live_offers.join(flagged_offers, list(OFFER_KEYS), "left_anti")
    history = get_list_history(inputs.sends, OFFER_KEYS, inputs.anchor, history_days)

    plans = join_lookup(
        filter_upcoming(inputs.planned_sends, as_of),
        flagged_offers,
        OFFER_KEYS,
        "left_semi",
    )
    shortlists = build_shortlists(history, eligible_offers, rules.ecpm_below, choices)
    return assign_swaps(join_list(plans, inputs.accounts), shortlists, choices)
