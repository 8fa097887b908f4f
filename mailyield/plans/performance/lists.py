"""Performance metrics per mailing list."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyield.functions.rates import ecpm, ratio
from mailyield.operators.baselines import get_list_history
from mailyield.operators.flags import CREATIVE_KEYS, OFFER_KEYS
from mailyield.operators.ranking import top_n_per_group
from mailyield.operators.totals import (
    LOSS_MEASURES,
    filter_not_null,
    aggregate_measures,
)
from mailyield.operators.trailing import (
    get_latest_send_ts,
    get_recent_sends,
    add_send_date,
)
from mailyield.settings import CREATIVE_HISTORY_DAYS, OFFER_HISTORY_DAYS
from mailyield.sources.readers import Source, load
from mailyield.sources.schemas import SENDS
from mailyield.sources.scratch import materialize


def rank_losses(sends: DataFrame, count: int) -> DataFrame:
    """Return each list's top ``count`` offers by loss, with their share of its total losses."""
    totals = aggregate_measures(sends, ["dp_pub", *OFFER_KEYS], LOSS_MEASURES)
    losses = materialize(totals.filter("opportunity_cost < 0"))
    list_losses = losses.groupBy("dp_pub").agg(
        F.sum("opportunity_cost").alias("list_loss")
    )
    top_losses = top_n_per_group(
        losses, ["dp_pub"], ["opportunity_cost", *OFFER_KEYS], count, "loss_rank"
    )
    return top_losses.join(list_losses, "dp_pub").select(
        "dp_pub",
        "loss_rank",
        *OFFER_KEYS,
        *LOSS_MEASURES,
        ecpm().alias("ecpm"),
        ratio("opportunity_cost", "list_loss").alias("loss_share"),
    )


def find_volume_drops(
    sends: DataFrame, days: int, min_drops: int, share: float
) -> DataFrame:
    """Return the days when a list's mean volume per send fell below ``share`` of its baseline."""
    valid_sends = add_send_date(filter_not_null(sends, "delivered"))
    daily_totals = aggregate_measures(
        valid_sends, ["dp_pub", "send_date"], ["drops", "delivered"]
    )
    baseline_window = (
        Window.partitionBy("dp_pub").orderBy("day_number").rangeBetween(-days, -1)
    )
    baseline_drops = F.sum("drops").over(baseline_window)
    with_baseline = daily_totals.withColumn(
        "day_number", F.unix_date("send_date")
    ).select(
        "dp_pub",
        "send_date",
        "drops",
        F.try_divide("delivered", "drops").alias("mean_delivered"),
        baseline_drops.alias("baseline_drops"),
        F.try_divide(F.sum("delivered").over(baseline_window), baseline_drops).alias(
            "baseline_delivered"
        ),
    )
    return with_baseline.filter(
        (F.col("baseline_drops") >= min_drops)
        & (F.col("mean_delivered") < F.col("baseline_delivered") * share)
    )


def publisher_creative_history(
    spark: SparkSession, source: Source, *, days: int = CREATIVE_HISTORY_DAYS
) -> DataFrame:
    """Build each list's 120-day history by offer and creative, as a reference for planners."""
    sends = load(spark, source, SENDS)
    return get_list_history(sends, CREATIVE_KEYS, get_latest_send_ts(sends), days)


def publisher_offer_history(
    spark: SparkSession, source: Source, *, days: int = OFFER_HISTORY_DAYS
) -> DataFrame:
    """Build each list's 30-day history by offer, aggregated across creatives."""
    sends = load(spark, source, SENDS)
    return get_list_history(sends, OFFER_KEYS, get_latest_send_ts(sends), days)


def worst_offers_per_list(
    spark: SparkSession,
    source: Source,
    *,
    days: int = OFFER_HISTORY_DAYS,
    count: int = 3
) -> DataFrame:
    """Find the offers with the largest losses per list over the trailing window."""
    return rank_losses(get_recent_sends(load(spark, source, SENDS), days), count)


def delivery_drop_alerts(
    spark: SparkSession,
    source: Source,
    *,
    days: int = 30,
    min_drops: int = 3,
    share: float = 0.5
) -> DataFrame:
    """Detect days of unusually low delivery volume before they show in a list's monthly score.

    The baseline is the mean over the preceding ``days`` and requires at least ``min_drops`` sends.
    """
    return find_volume_drops(load(spark, source, SENDS), days, min_drops, share)
