"""Backtest review thresholds to find which ones identify offers that keep losing money."""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyield.functions.dates import timestamp_ntz_lit
from mailyield.functions.rates import ecpm, ratio
from mailyield.operators.flags import OFFER_KEYS, exclude_exempt_offers
from mailyield.operators.totals import LOSS_MEASURES, sum_measures, aggregate_measures
from mailyield.operators.trailing import get_latest_send_ts
from mailyield.settings import REVIEW_RULES, LossRules
from mailyield.sources.readers import Source, load_tables
from mailyield.sources.schemas import OFFERS, SENDS

_OUTCOME_MEASURES = ("drops", "revenue", "opportunity_cost")


def build_backtest_periods(sends: DataFrame, window_days: int) -> DataFrame:
    """Compute ``seen_ecpm``, ``seen_cost`` and next-period totals per offer and past review.

    Review windows are contiguous and non-overlapping, so no send counts toward two outcomes.
    """
    period = F.floor(
        F.date_diff(timestamp_ntz_lit(get_latest_send_ts(sends)), "send_ts")
        / (window_days + 1)
    )
    with_period = sends.withColumn("periods_back", period)
    totals = aggregate_measures(
        with_period, [*OFFER_KEYS, "periods_back"], LOSS_MEASURES
    )
    window_spec = Window.partitionBy(*OFFER_KEYS).orderBy(F.desc("periods_back"))
    is_consecutive = (
        F.lead("periods_back").over(window_spec) == F.col("periods_back") - 1
    )
    return totals.select(
        *OFFER_KEYS,
        "periods_back",
        ecpm().alias("seen_ecpm"),
        F.col("opportunity_cost").alias("seen_cost"),
        *(
            F.when(is_consecutive, F.lead(name).over(window_spec)).alias(name)
            for name in _OUTCOME_MEASURES
        ),
    ).filter("periods_back > 0")


def backtest_thresholds(
    periods: DataFrame, ecpm_limits: Sequence[float], cost_limits: Sequence[float]
) -> DataFrame:
    """Count the flags each threshold pair would have raised, with their next-period outcomes."""
    threshold_grid = F.lit(
        [[float(limit) for limit in pair] for pair in product(ecpm_limits, cost_limits)]
    )
    return (
        periods.withColumn("pair", F.explode(threshold_grid))
        .withColumns({"ecpm_below": F.col("pair")[0], "cost_below": F.col("pair")[1]})
        .withColumn(
            "is_flagged", F.expr("seen_ecpm < ecpm_below AND seen_cost < cost_below")
        )
        .groupBy("ecpm_below", "cost_below")
        .agg(
            F.count_if("is_flagged").alias("flags"),
            F.count_if(F.expr("is_flagged AND drops > 0")).alias("mailed_again"),
            F.count_if(F.expr("is_flagged AND opportunity_cost < 0")).alias(
                "lost_again"
            ),
            *sum_measures(_OUTCOME_MEASURES, "is_flagged", "later_{}"),
        )
        .withColumn("lost_again_share", ratio("lost_again", "mailed_again"))
    )


def loss_limit_backtest(
    spark: SparkSession,
    source: Source,
    *,
    ecpm_limits: Sequence[float] = (0.5, 1.0, 1.5, 2.0),
    cost_limits: Sequence[float] = (-250.0, -500.0, -1000.0, -2500.0),
    rules: LossRules = REVIEW_RULES,
) -> DataFrame:
    """Compare thresholds for the 14-day review by the next-period performance of flagged offers.

    Pausing every flagged offer for the next period would have saved ``later_opportunity_cost`` and
    forgone ``later_revenue``. ``rules`` supplies the window and the exempt payout type.
    """
    sends, offers = load_tables(spark, source, SENDS, OFFERS)
    periods = exclude_exempt_offers(
        build_backtest_periods(sends, min(rules.windows)), offers, rules
    )
    return backtest_thresholds(periods, ecpm_limits, cost_limits)
