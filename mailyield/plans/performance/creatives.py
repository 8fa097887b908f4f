"""Creative performance and fatigue reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailyield.functions.rates import ctr, ecpm
from mailyield.operators.flags import CREATIVE_KEYS, OFFER_KEYS
from mailyield.operators.joins import join_lookup, union_all
from mailyield.operators.totals import (
    ALL_MEASURES,
    RATE_MEASURES,
    filter_not_null,
    aggregate_measures,
)
from mailyield.operators.trailing import get_latest_send_ts, explode_trailing_windows
from mailyield.settings import NONE_LABEL, REVIEW_RULES
from mailyield.sources.readers import Source, load
from mailyield.sources.schemas import SENDS
from mailyield.sources.scratch import materialize


def compute_creative_metrics(sends: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Compute totals and rates by trailing window and creative, plus the offer's overall eCPM."""
    windowed = explode_trailing_windows(
        filter_not_null(sends, *OFFER_KEYS), get_latest_send_ts(sends), windows
    )
    totals = materialize(
        aggregate_measures(
            windowed, ["window_days", *CREATIVE_KEYS], ALL_MEASURES, keep_null_keys=True
        )
    )
    creative_metrics = filter_not_null(totals, "creative_type").withColumns(
        {"creative_ecpm": ecpm(), "creative_ctr": ctr()}
    )
    offer_metrics = aggregate_measures(
        totals, ["window_days", *OFFER_KEYS], ["revenue", "delivered"]
    ).select("window_days", *OFFER_KEYS, ecpm().alias("offer_ecpm"))
    return join_lookup(creative_metrics, offer_metrics, ["window_days", *OFFER_KEYS])


def compute_rates_by_exposure(sends: DataFrame, last_exposure: int) -> DataFrame:
    """Compute rates by vertical and exposure number (1 for a creative's first send to a list).

    Only the earliest timestamps per list and creative are ranked. Spark applies this limit before
    the shuffle, so heavily mailed creatives cause no skew. All totals start in the ``last_exposure``
    bucket; the ranked totals are then subtracted from it and added to their own exposure buckets.
    """
    partition_keys = ["dp_pub", *CREATIVE_KEYS]
    valid_sends = filter_not_null(sends, "send_ts", *partition_keys).fillna(
        {"vertical": NONE_LABEL}
    )
    exposure = F.dense_rank().over(
        Window.partitionBy(*partition_keys).orderBy("send_ts")
    )
    ranked = valid_sends.withColumn("exposure", exposure).filter(
        F.col("exposure") < last_exposure
    )

    adjustments = aggregate_measures(
        ranked, ["vertical", "exposure"], RATE_MEASURES
    ).selectExpr(
        "vertical",
        *RATE_MEASURES,
        f"stack(2, exposure, 1, {last_exposure}, -1) AS (exposure, sign)",
    )
    adjustments = adjustments.withColumns(
        {name: F.col(name) * F.col("sign") for name in RATE_MEASURES}
    )
    vertical_totals = aggregate_measures(
        valid_sends, ["vertical"], RATE_MEASURES
    ).withColumn("exposure", F.lit(last_exposure))
    return (
        aggregate_measures(
            union_all([vertical_totals, adjustments.drop("sign")]),
            ["vertical", "exposure"],
            RATE_MEASURES,
        )
        .filter("drops > 0")
        .withColumns({"ecpm": ecpm(), "ctr": ctr()})
        .drop("revenue", "clicks")
    )


def creative_performance(
    spark: SparkSession,
    source: Source,
    *,
    windows: Sequence[int] = tuple(REVIEW_RULES.windows),
) -> DataFrame:
    """Report recent metrics for every creative, profitable or not, alongside its offer's eCPM."""
    return compute_creative_metrics(load(spark, source, SENDS), windows)


def creative_fatigue(
    spark: SparkSession, source: Source, *, last_exposure: int = 10
) -> DataFrame:
    """Measure how CTR and eCPM decline as a creative is repeatedly sent to the same list.

    Sends with the same timestamp are one exposure. Exposures >= ``last_exposure`` share one bucket.
    """
    return compute_rates_by_exposure(load(spark, source, SENDS), last_exposure)
