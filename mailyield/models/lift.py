"""Stratified estimates of the lift of DKIM mail over production mail.

The two segments use different lists and offers, which confounds their overall rates. They are
therefore compared only within each (list, offer) stratum, and the results are pooled as in Mantel
and Haenszel (1959).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailyield.operators.baselines import segment_totals
from mailyield.operators.totals import filter_not_null
from mailyield.sources.readers import Source, load
from mailyield.sources.schemas import SENDS

LIFTS = {"click_lift": "clicks", "revenue_lift": "revenue"}
# The z-score for a 95% confidence interval, and the minimum number of strata for a reliable one.
CONFIDENCE_Z_SCORE = 1.96
MIN_COMPARISONS = 10


def _pooled_ratio(measure: str, output_col: str) -> list[Column]:
    """Build aggregates for the pooled ratio of per-delivery rates and its confidence bounds.

    Clicks within a send are highly correlated, so the standard error is estimated from the
    variation between strata rather than from the number of e-mails.
    """
    dkim_delivered = F.col("dkim_delivered")
    non_dkim_delivered = F.col("non_dkim_delivered")
    dkim_term = (
        F.col(f"dkim_{measure}").cast("double")
        * non_dkim_delivered
        / (dkim_delivered + non_dkim_delivered)
    )
    non_dkim_term = (
        F.col(f"non_dkim_{measure}").cast("double")
        * dkim_delivered
        / (dkim_delivered + non_dkim_delivered)
    )
    numerator, denominator = (
        F.when(F.sum(term) > 0, F.sum(term)) for term in (dkim_term, non_dkim_term)
    )
    lift = numerator / denominator
    residual_sum_sq = (
        F.sum(dkim_term**2)
        - 2 * lift * F.sum(dkim_term * non_dkim_term)
        + lift**2 * F.sum(non_dkim_term**2)
    )
    log_lift_stderr = F.sqrt(F.greatest(residual_sum_sq, F.lit(0.0))) / numerator
    margin = F.when(
        F.count("*") >= MIN_COMPARISONS, F.exp(CONFIDENCE_Z_SCORE * log_lift_stderr)
    )
    bounds = [
        (lift / margin).alias(f"{output_col}_low"),
        (lift * margin).alias(f"{output_col}_high"),
    ]
    return [lift.alias(output_col), *bounds]


def estimate_lift(sends: DataFrame) -> DataFrame:
    """Count the (list, offer) strata with both segments and pool their lifts, per vertical."""
    keys = ["vertical", "dp_pub", "offer_id"]
    strata = segment_totals(
        filter_not_null(sends, *keys).filter("delivered > 0"), keys, measures=[]
    )
    lift_cols = [
        column
        for name, measure in LIFTS.items()
        for column in _pooled_ratio(measure, name)
    ]
    return (
        strata.filter("dkim_drops > 0 AND non_dkim_drops > 0")
        .groupBy("vertical")
        .agg(F.count("*").alias("comparisons"), *lift_cols)
    )


def dkim_lift(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate DKIM click and revenue lift by vertical, controlling for list and offer.

    A lift of 1.1 means 10% more per delivered e-mail. It is null unless both segments have a
    positive total. Its 95% confidence bounds, ``_low`` and ``_high``, are null with too few strata.
    """
    return estimate_lift(load(spark, source, SENDS))
