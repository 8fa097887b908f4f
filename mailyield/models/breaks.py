"""Change point detection for the most significant decline in each offer's eCPM."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyield.functions.rates import ecpm
from mailyield.functions.series import preceding_window
from mailyield.operators.flags import OFFER_KEYS
from mailyield.operators.ranking import top_n_per_group
from mailyield.operators.totals import aggregate_measures
from mailyield.operators.trailing import add_send_date
from mailyield.sources.readers import Source, load
from mailyield.sources.schemas import SENDS

_MEASURES = ("revenue", "delivered")


def find_change_points(sends: DataFrame, side_days: int) -> DataFrame:
    """Find each offer's top-scoring split with at least ``side_days`` delivery days on each side.

    Splits are scored from running sums over the offer's daily totals, so each window partition has
    at most one row per calendar day. Ties are broken by the earliest date.
    """
    daily_totals = aggregate_measures(
        add_send_date(sends.filter("delivered > 0")),
        [*OFFER_KEYS, "send_date"],
        _MEASURES,
    )
    offer_window = Window.partitionBy(*OFFER_KEYS)
    prior_window = preceding_window(offer_window.orderBy("send_date"))
    splits = daily_totals.select(
        *OFFER_KEYS,
        F.count("*").over(offer_window).cast("int").alias("send_days"),
        F.col("send_date").alias("break_date"),
        F.count("*").over(prior_window).alias("days_before"),
        *(F.sum(name).over(prior_window).alias(f"{name}_before") for name in _MEASURES),
        *(F.sum(name).over(offer_window).alias(name) for name in _MEASURES),
    ).filter(F.col("days_before").between(side_days, F.col("send_days") - side_days))

    totals_after = [F.col(name) - F.col(f"{name}_before") for name in _MEASURES]
    volume_weight = F.sqrt(
        F.col("delivered_before") / F.col("delivered") * totals_after[1]
    )
    scored_splits = splits.withColumns(
        {
            "ecpm_before": ecpm("revenue_before", "delivered_before"),
            "ecpm_after": ecpm(*totals_after),
        }
    ).withColumn("score", (F.col("ecpm_before") - F.col("ecpm_after")) * volume_weight)
    best_splits = top_n_per_group(
        scored_splits, OFFER_KEYS, [F.desc("score"), "break_date"], 1, "place"
    )
    return best_splits.select(
        *OFFER_KEYS, "send_days", "break_date", "ecpm_before", "ecpm_after", "score"
    )


def offer_ecpm_breaks(
    spark: SparkSession, source: Source, *, side_days: int = 7
) -> DataFrame:
    """Find each offer's eCPM change point, to separate declining offers from always weak ones.

    ``score`` is the decrease in eCPM, weighted by the volume on both sides as in a two-sample test.
    It is negative for an offer whose eCPM only increased.
    """
    return find_change_points(load(spark, source, SENDS), side_days)
