"""Recommend offers that a list has not mailed yet, based on what similar lists are mailing.

Lists are similar if they mail the same verticals. An offer's score for a list is the list's share
of sends in the offer's vertical, times the offer's share of that vertical's current audience of
lists. All active offers also form a low-weight common pool, which is a fallback for lists that have
exhausted their own verticals.

Candidate generation avoids a cross join of lists and offers. The ranking within a pool is the same
for every list, so a list that has already mailed M of the pool's offers will find its top N new
ones among the first N + M.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.functions.dates import timestamp_ntz_lit
from mailyield.models.holdout import HOLDOUT_DAYS, get_holdout_cutoff
from mailyield.operators.joins import join_lookup
from mailyield.operators.ranking import rank_in_group, top_n_per_group
from mailyield.operators.repeats import repeat_rows
from mailyield.operators.totals import filter_not_null
from mailyield.operators.trailing import within
from mailyield.settings import NONE_LABEL
from mailyield.sources.readers import Source, load
from mailyield.sources.schemas import SENDS
from mailyield.sources.scratch import materialize

ACTIVE_DAYS = 30
COMMON_POOL_WEIGHT = 0.05
_LIST_OFFER_KEYS = ["dp_pub", "offer_id"]


def _assign_pools(df: DataFrame) -> DataFrame:
    """Explode each row into its vertical's ``pool`` and the common pool, whose key is null."""
    return df.withColumn("pool", F.explode(F.array("vertical", F.lit(None))))


def build_offer_profiles(history: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return each offer's most frequent ``vertical`` and its ``audience`` (recent list count)."""
    vertical_counts = (
        history.fillna({"vertical": NONE_LABEL}).groupBy("offer_id", "vertical").count()
    )
    top_vertical = F.max(F.struct("count", "vertical"))["vertical"]
    audiences = interactions.groupBy("offer_id").agg(
        F.count_if("is_recent").alias("audience")
    )
    return (
        vertical_counts.groupBy("offer_id")
        .agg(top_vertical.alias("vertical"))
        .join(audiences, "offer_id")
    )


def rank_running_offers(offers: DataFrame) -> DataFrame:
    """Return each active offer's ``rank`` and audience share (``appeal``) within each pool."""
    tiebreaker = F.pmod(F.xxhash64("offer_id"), F.lit(2**32)) / 2**32
    active_offers = offers.filter("audience > 0").withColumn(
        "order", tiebreaker + F.col("audience")
    )
    pooled_offers = _assign_pools(active_offers)
    pool_totals = pooled_offers.groupBy("pool").agg(
        F.sum("audience").alias("pool_audience")
    )
    ranked_offers = rank_in_group(pooled_offers, ["pool"], "order")
    ranked_offers = join_lookup(ranked_offers, pool_totals, ["pool"], nulls_match=True)
    return ranked_offers.selectExpr(
        "pool", "rank", "offer_id", "audience / pool_audience AS appeal"
    )


def compute_list_preferences(interactions: DataFrame, offers: DataFrame) -> DataFrame:
    """Compute each active list's preference weight (``taste``) per pool.

    ``tried`` counts the pool's active offers that the list has already mailed.
    """
    active_lists = (
        interactions.groupBy("dp_pub")
        .agg(
            F.sum("drops").alias("list_drops"),
            F.bool_or("is_recent").alias("is_active"),
        )
        .filter("is_active")
    )
    list_pool_totals = (
        _assign_pools(join_lookup(interactions, offers, ["offer_id"], "inner"))
        .groupBy("dp_pub", "pool")
        .agg(
            F.sum("drops").alias("drops"),
            F.count_if(F.col("audience") > 0).alias("tried"),
        )
    )
    share = F.col("drops") / F.col("list_drops")
    preference = F.when(F.isnull("pool"), COMMON_POOL_WEIGHT).otherwise(share)
    return join_lookup(list_pool_totals, active_lists, ["dp_pub"], "inner").withColumn(
        "taste", preference
    )


def recommend_offers(
    sends: DataFrame, cutoff: datetime | None, count: int
) -> DataFrame:
    """Return each active list's top untried active offers, based on sends before ``cutoff``."""
    history = filter_not_null(sends, *_LIST_OFFER_KEYS).filter(
        F.col("send_ts") < timestamp_ntz_lit(cutoff)
    )
    interactions = materialize(
        history.groupBy(*_LIST_OFFER_KEYS).agg(
            F.count("*").alias("drops"),
            F.bool_or(within(cutoff, ACTIVE_DAYS)).alias("is_recent"),
        )
    )
    offers = materialize(build_offer_profiles(history, interactions))
    candidate_ranks = repeat_rows(
        compute_list_preferences(interactions, offers), F.col("tried") + count, "rank"
    )
    ranked_offers = rank_running_offers(offers)
    candidates = (
        join_lookup(
            candidate_ranks, ranked_offers, ["pool", "rank"], "inner", nulls_match=True
        )
        .groupBy(*_LIST_OFFER_KEYS)
        .agg(F.max(F.col("taste") * F.col("appeal")).alias("score"))
        .join(interactions, _LIST_OFFER_KEYS, "left_anti")
    )
    recommendations = top_n_per_group(
        candidates, ["dp_pub"], [F.desc("score"), "offer_id"], count, "pick"
    )
    return recommendations.select("dp_pub", "pick", "offer_id", "score")


def list_offer_recommendations(
    spark: SparkSession,
    source: Source,
    *,
    count: int = 5,
    holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Recommend active offers that each list has not yet mailed, based on similar lists.

    The last ``holdout_days`` are excluded from training, so they can be used to check which
    recommended offers the lists went on to mail.
    """
    sends = load(spark, source, SENDS)
    return recommend_offers(sends, get_holdout_cutoff(sends, holdout_days), count)
